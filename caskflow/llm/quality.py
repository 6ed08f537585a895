"""Quality classification by co-training two views of a document.

One classifier reads the text, the other the page's metadata.  In each round
either one labels the unlabelled documents of which it is sure, for the other
to learn from.  In the end both are calibrated on documents held back from
training, and their combination scores every document.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.text import codepoints, pieces, word_hashes

# Rows read for training, on average at most: labelled ones, and in each round others that a view is sure of.
LABELLED_ROWS = 12_000
TAUGHT_ROWS = 12_000
ROUNDS = 4
SURE = 0.95
ACCEPT = 0.5

# Marks that are told apart from other punctuation, in groups that count as one class each.
MARKS = (".", ",", ":;", "!", "?", "|", "*#$%&@^~`", "+=<>/\\_", "-", "'\"", "()[]{}")
CLASSES = 7 + len(MARKS)
TEXT_FEATURES = CLASSES * CLASSES + 4
# Words among which distinct ones are counted, so that the share does not depend on a text's length.
WINDOW = 200
SOURCES, LANGUAGES, LENGTHS = 64, 32, 24
PAGE_FEATURES = SOURCES + LANGUAGES + LENGTHS
TEXT_AND_PAGE = ("text", "lang", "source", "n_chars")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For every code point its class: lower or upper case, digit, space, line end, other mark, other, or a group of MARKS."""
    table = np.full(0x110000, 6, dtype=np.int16)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))
        table[c] = 0 if kind in ("Ll", "Lo", "Lm") else 1 if kind in ("Lu", "Lt") else 2 if kind[0] == "N" else 3 if kind == "Zs" else 5 if kind[0] in "PS" else 6
    table[ord("\n")] = table[ord("\r")] = 4
    for group, marks in enumerate(MARKS, 7):
        table[[ord(mark) for mark in marks]] = group
    table[[ord(c) for c in string.whitespace if c not in "\r\n"]] = 3
    return table


def distinct_shares(words: np.ndarray) -> tuple[float, float]:
    """Mean and lowest share of distinct words over windows that cover the whole text; the last one ends with it."""
    if len(words) <= WINDOW:
        share = len(np.unique(words)) / max(1, len(words))
        return share, share
    whole = len(words) // WINDOW * WINDOW
    windows = words[:whole].reshape(-1, WINDOW)
    if whole < len(words):
        windows = np.concatenate([windows, words[None, -WINDOW:]])
    windows = np.sort(windows, axis=1)
    shares = (1 + np.count_nonzero(windows[:, 1:] != windows[:, :-1], axis=1)) / WINDOW
    return shares.mean(), shares.min()


def text_view(text: str | None) -> np.ndarray:
    """How often each class of character follows another, and how much its words repeat."""
    counts = np.zeros(CLASSES * CLASSES)
    for piece in pieces(text or ""):
        classes = character_classes()[codepoints(piece)]
        counts += np.bincount(classes[:-1] * np.int16(CLASSES) + classes[1:], minlength=len(counts))
    words = word_hashes(text)
    again = np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words) - 1)
    return np.concatenate([np.sqrt(counts / max(1, counts.sum())), [again, *distinct_shares(words), 1.0]])


def page_view(lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Language, source and length of a page as indicators; NULL is a value of its own."""
    features = np.zeros(PAGE_FEATURES)
    features[crc32(repr(source).encode("utf-8", "replace")) % SOURCES] = 1
    features[SOURCES + crc32(repr(lang).encode("utf-8", "replace")) % LANGUAGES] = 1
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    features[SOURCES + LANGUAGES + (min(LENGTHS - 1, 1 + int(np.log2(n_chars + 1))) if known else 0)] = 1
    return features


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        slope, curve = penalty * weights, penalty * np.eye(len(weights))
        # In parts, as the driver can be small.
        for start in range(0, len(features), 2048):
            part = features[start : start + 2048].astype(float)
            chance = chances(part, weights)
            slope += part.T @ (chance - labels[start : start + 2048])
            curve += (part * (chance * (1 - chance))[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class Model(NamedTuple):
    """Weights of both views, and the bias and weights that calibrate and combine them."""

    text: np.ndarray
    page: np.ndarray
    joint: np.ndarray


def chances(view: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of good quality by one view."""
    return 1 / (1 + np.exp(-np.clip(view @ weights, -30, 30)))


def sure_labels(chance: np.ndarray) -> np.ndarray:
    """1 or 0 where a teacher is sure, else NaN."""
    return np.where(chance >= SURE, 1.0, np.where(chance <= 1 - SURE, 0.0, np.nan))


def _fit(view: np.ndarray, labels: np.ndarray, taught_view: np.ndarray, taught: np.ndarray) -> np.ndarray:
    known = ~np.isnan(taught)
    return fit_logistic(np.concatenate([view, taught_view[known]]), np.concatenate([labels, taught[known]]))


def _share(salt: str) -> F.Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _views(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both views of some documents."""
    text = np.array([text_view(t) for t in frame["text"]]).reshape(-1, TEXT_FEATURES)
    page = np.array([page_view(*row) for row in zip(frame["lang"], frame["source"], frame["n_chars"], strict=True)]).reshape(-1, PAGE_FEATURES)
    return text, page


def _collected_views(docs: DataFrame, weights: list[np.ndarray] | None = None) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The views of a bounded number of documents, brought to the driver in order of ``doc_id``.

    With ``weights``, only documents that a view is sure of are brought.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            views = _views(batch)
            kept = _sure(views, weights) if weights else np.ones(len(batch), dtype=bool)
            text, page = ([row.tobytes() for row in view[kept].astype(np.float32)] for view in views)
            yield pd.DataFrame({"doc_id": batch["doc_id"][kept], "quality": batch["quality"][kept]}).assign(text=text, page=page)

    columns = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "quality", *TEXT_AND_PAGE)
    rows = columns.mapInPandas(read, "doc_id string, quality double, text binary, page binary").toPandas().sort_values(["doc_id", "text"])
    sizes = {"text": TEXT_FEATURES, "page": PAGE_FEATURES}
    # The bytes are given back as soon as they are read, as the driver can be small.
    text, page = (np.frombuffer(b"".join(rows.pop(c)), dtype=np.float32).reshape(-1, size) for c, size in sizes.items())
    return rows, text, page


def _sure(views: tuple[np.ndarray, np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """Which documents at least one view is sure of."""
    return (~np.isnan([sure_labels(chances(view, own)) for view, own in zip(views, weights, strict=True)])).any(axis=0)


def _count_sure(docs: DataFrame, weights: list[np.ndarray]) -> int:
    """How many documents at least one view is sure of."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"n": [int(_sure(_views(batch), weights).sum())]})

    return docs.select(*TEXT_AND_PAGE).mapInPandas(count, "n bigint").agg(F.sum("n")).first()[0] or 0


def train(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, taught_rows: int = TAUGHT_ROWS) -> Model | None:
    """Fit both views on ``labels`` (doc_id, quality 0 or 1) and on labels that they give each other.

    About ``labelled_rows`` labelled documents are read.  In each round all
    others are judged, and about ``taught_rows`` of those that a view is sure of
    teach the other one.  Returns None if the labels do not
    hold both qualities.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = labels.where(_share("labelled") * F.lit(labels.count()) < labelled_rows)
    rows, text, page = _collected_views(docs.select("doc_id", *TEXT_AND_PAGE).join(F.broadcast(chosen), "doc_id"))
    quality = rows["quality"].to_numpy(dtype=float)
    held = np.array([crc32(i.encode()) % 4 == 0 for i in rows["doc_id"]], dtype=bool)
    if len(np.unique(quality[~held])) < 2:
        return None
    own = [view[~held] for view in (text, page)]
    weights = [fit_logistic(view, quality[~held]) for view in own]
    others = docs.select("doc_id", *TEXT_AND_PAGE).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti").withColumn("quality", F.lit(None).cast("double"))
    for turn in range(ROUNDS):
        sure = _count_sure(others, weights)
        if not sure:
            break
        _, *views = _collected_views(others.where(_share(f"round {turn}") * F.lit(sure) < taught_rows), weights)
        by_text, by_page = (sure_labels(chances(view, w)) for view, w in zip(views, weights, strict=True))
        weights = [_fit(own[0], quality[~held], views[0], by_page), _fit(own[1], quality[~held], views[1], by_text)]
    both = np.stack([np.ones(len(quality)), text @ weights[0], page @ weights[1]], axis=1)
    fold = held if len(np.unique(quality[held])) == 2 else np.ones(len(quality), dtype=bool)
    return Model(*weights, fit_logistic(both[fold], quality[fold], penalty=0.01))


def _judged(docs: DataFrame, model: Model) -> F.Column:
    """Score and acceptance of each row, as a column."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        own = shipped.value
        for columns in batches:
            text, page = _views(pd.DataFrame(dict(zip(TEXT_AND_PAGE, columns, strict=True))))
            score = chances(np.stack([np.ones(len(text)), text @ own.text, page @ own.page], axis=1), own.joint)
            yield pd.DataFrame({"score": score, "accepted": score >= ACCEPT})

    return F.pandas_udf(run, "score double, accepted boolean")(*TEXT_AND_PAGE)


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Score every row from its whole text and its metadata.

    Returns ``doc_id``, ``score`` (probability of good quality) and
    ``accepted`` (score of at least a half).  Any column may be NULL, which
    counts as an empty text or a value of its own; without a model every
    document is accepted with score 1.
    """
    if model is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("accepted"))
    return docs.select("doc_id", _judged(docs, model).alias("judged")).select("doc_id", "judged.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier trained on ``labels`` accepts; each row is judged by itself."""
    model = train(docs, labels)
    return docs if model is None else docs.where(_judged(docs, model)["accepted"])

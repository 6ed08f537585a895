"""Language identification of mixed-language text.

Languages are learned as letter-trigram frequencies.  The script of a word
narrows the languages that it can belong to, each word gets a score for each
of them, and Viterbi decoding with a penalty for switching cuts the text into
spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.text import blocks, codepoints, lower_case, mix, with_findings

# Texts per language that training reads at most, on average.
TRAINING_TEXTS = 2_000
TRIGRAMS = 1 << 16
SWITCH_PENALTY = 8.0
FOREIGN_SCRIPT = -40.0
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
BLOCK_SCORES = 8_000_000

# First code point of each run of letters that belong to one script; "" is any other.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, ""), (0x0B80, "Tamil"),
    (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, ""),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, ""), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, ""), (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""),
    (0xF900, "Han"), (0xFB00, ""), (0x20000, "Han"), (0x33480, ""),
)
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_CODES = np.array([_NAMES.index(name) for _, name in SCRIPTS])


class Model(NamedTuple):
    """Log frequencies of trigrams by language, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def words_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram bucket of every letter; the first letter's place among these, the length and the script of every word."""
    points = lower_case()[codepoints(text or "")]
    inside = np.zeros(len(points) + 2, dtype=bool)
    inside[1:-1] = letters()[points]
    padded = np.zeros(len(points) + 2, dtype=np.uint64)
    padded[1:-1] = points
    padded *= inside
    at = np.flatnonzero(inside)
    grams = mix((padded[at - 1] << np.uint64(42)) ^ (padded[at] << np.uint64(21)) ^ padded[at + 1]) % np.uint64(TRIGRAMS)
    first = np.flatnonzero(~inside[at - 1])
    lengths = np.diff(np.append(first, len(at)))
    scripts = _CODES[np.searchsorted(_STARTS, padded[at[first]].astype(np.int64), side="right") - 1]
    return grams.astype(np.int64), first, lengths, scripts


def train(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> Model:
    """Learn from ``text`` and ``lang`` of the given rows (``doc_id`` only picks the sample).

    Reads about ``texts_per_language`` texts of each language, chosen by a hash
    of the id, and all of a rarer one.  Rows without text or language are skipped.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(sizes), "lang").where(share * F.col("n") < texts_per_language).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                grams, _, lengths, scripts = words_of(text)
                counts = found.setdefault(lang, np.zeros(TRIGRAMS + len(_NAMES), dtype=np.int64))
                counts[:TRIGRAMS] += np.bincount(grams, minlength=TRIGRAMS)
                counts[TRIGRAMS:] += np.bincount(scripts, lengths, minlength=len(_NAMES)).astype(np.int64)
        for lang, counts in found.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})

    table = sample.mapInPandas(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((TRIGRAMS + len(_NAMES), len(languages)))
    counts[table["gram"], np.searchsorted(languages, table["lang"])] = table["n"]
    grams, scripts = counts[:TRIGRAMS] + 0.1, counts[TRIGRAMS:]
    used = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    used |= ~used.any(axis=1, keepdims=True)  # a script of no language rules none out
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), used)


def word_scores(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of all words of all texts by language, their lengths, and the number of words in each text."""
    scores, lengths, counts = [], [], []
    for text in texts:
        grams, first, length, scripts = words_of(text)
        counts.append(len(first))
        if len(first):
            total = np.add.reduceat(model.scores[grams], first, axis=0)
            scores.append(np.where(model.scripts[scripts], total, FOREIGN_SCRIPT * length[:, None]).astype(np.float32))
            lengths.append(length)
    none = np.zeros((0, len(model.languages)), dtype=np.float32)
    return np.concatenate([none, *scores]), np.concatenate([np.zeros(0, dtype=np.int64), *lengths]), np.array(counts, dtype=np.int64)


def decode(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word, when a change of language within a text costs ``penalty``.

    All texts advance together, word by word, the longest first.
    """
    offsets = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    starts = offsets[order]
    best = np.zeros((len(counts), scores.shape[1]), dtype=np.float32)
    origin = np.zeros(scores.shape, dtype=np.int16)
    languages = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(active):
        rows = starts[:n] + step
        if step:
            before = best[:n]
            top = before.argmax(axis=1)
            least = before[np.arange(n), top][:, None] - penalty
            origin[rows] = np.where(before >= least, languages, top[:, None])
            best[:n] = np.maximum(before, least)
        best[:n] += scores[rows]
    labels = np.zeros(len(scores), dtype=np.int16)
    state = best.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = starts[:n] + step
        labels[rows] = state[:n]
        state[:n] = origin[rows, state[:n]] if step else state[:n]
    return labels


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Label the whole ``text`` of every row.

    Returns ``doc_id``, ``lang_pred`` (the language that holds most letters;
    of equal ones the first by name), ``score`` (its share of the letters) and
    ``spans`` (language and number of words of each stretch, in order).  A
    text that is NULL or has no letter gets ``und``, score 0 and no spans.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shipped.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts, found = list(batch) if known.languages else [None] * len(batch), []
            for start, end in blocks([t or "" for t in texts], 6 * BLOCK_SCORES // max(4, len(known.languages))):
                scores, lengths, counts = word_scores(known, texts[start:end])
                labels = decode(scores, counts) if len(scores) else np.zeros(0, dtype=np.int16)
                owner = np.repeat(np.arange(end - start), counts)
                held = np.bincount(owner * len(names) + labels, lengths, (end - start) * len(names)).reshape(end - start, len(names))
                total = held.sum(axis=1)
                held[total == 0, -1] = 1
                top = held.argmax(axis=1)
                cuts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                spans: list[list[dict]] = [[] for _ in range(end - start)]
                for at, words in zip(cuts, np.diff(np.append(cuts, len(labels))), strict=True):
                    spans[owner[at]].append({"lang": names[labels[at]], "words": int(words)})
                share = np.where(total > 0, held[np.arange(end - start), top] / np.maximum(total, 1), 0.0)
                found.append(pd.DataFrame({"lang_pred": names[top], "score": share, "spans": spans}))
            yield pd.concat(found) if found else pd.DataFrame({"lang_pred": [], "score": [], "spans": []})

    return with_findings(docs, run, "lang_pred string, score double, spans array<struct<lang:string,words:int>>")

"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning.

Texts with the same set of five-word shingles form one class at once.  Classes
that share a band of MinHash values are candidates.  Candidates are compared
in blocks: their MinHash values are read a few at a time, a pair is dropped as
soon as the posterior probability of reaching the threshold falls below a
tolerance, and the rest is verified on the full shingle sets.  Blocks return
link counts and spanning links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.graph import connected_components, local_roots
from caskflow.llm.text import mix, shingle_set, word_hashes
from caskflow.session import materialize

THRESHOLD = 0.8
# 24 bands of 4 values miss a pair at the threshold with probability 3e-6.
BANDS, BAND_VALUES = 24, 4
HASHES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-6

# A block holds about this many shingles; each text counts as at least TEXT_WEIGHT of them.
BLOCK_SHINGLES = 1_000_000
TEXT_WEIGHT = 2_000
MATRIX_CELLS = 1 << 22

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingles."""
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        part = shingles[start : start + (1 << 14)]
        np.minimum(least, ((part[None, :] * _MULTIPLIERS[:, None]) >> np.uint64(32)).min(axis=1), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of MinHash values, different between bands."""
    grouped = values.reshape(BANDS, BAND_VALUES)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, column])
    return keys.view(np.int64)


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """After each STEP of compared values, the fewest matches that keep a pair.

    With a uniform prior on the similarity s, seeing m matches in n values
    leaves P(s >= t) = P(Binomial(n + 1, t) <= m).
    """
    fewest = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        fewest.append(m)
    return tuple(fewest)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, mark, text in zip(batch["doc_id"], batch["mark"], batch["text"], strict=True):
            shingles = shingle_set(word_hashes(text))
            if len(shingles):
                # Two independent sums over the set stand for it: 128 bits.
                sums = (int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64)) for salt in (1, 2))
                rows.append((doc_id, mark, "%016x%016x" % tuple(sums), len(shingles), band_keys(minhash(shingles))))
            else:
                rows.append((doc_id, mark, None, 0, None))
        yield pd.DataFrame(rows, columns=["doc_id", "mark", "same", "size", "bands"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sorted sets share, as a square matrix."""
    if len(sets) == 2:
        joint = np.concatenate(sets)
        joint.sort()
        both = np.count_nonzero(joint[1:] == joint[:-1])
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    width = max(1, MATRIX_CELLS // len(sets))
    shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, int(place[-1]) + 1, width):
        low, high = np.searchsorted(place, [start, start + width])
        cells = np.zeros((len(sets), width), dtype=np.float32)
        cells[owner[low:high], place[low:high] - start] = 1
        shared += (cells @ cells.T).astype(np.int64)
    return shared


def linked_pairs(sets: list[np.ndarray], sides: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all candidate pairs whose Jaccard similarity reaches the threshold.

    Pairs are taken within one side if there is only one, else between sides.
    """
    values = np.array([minhash(s) for s in sets])
    keys = np.array([band_keys(v) for v in values])
    maybe = np.zeros((len(sets), len(sets)), dtype=bool)
    for band in range(BANDS):
        maybe |= keys[:, band, None] == keys[None, :, band]
    if sides.any() and not sides.all():
        maybe &= sides[:, None] != sides[None, :]
    left, right = np.nonzero(np.triu(maybe, 1))
    matches = np.zeros(len(left), dtype=np.int64)
    for step, fewest in enumerate(fewest_matches(threshold, TOLERANCE)):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (values[left, part] == values[right, part]).sum(axis=1)
        keep = matches >= fewest
        left, right, matches = left[keep], right[keep], matches[keep]
    if not len(left):
        return left, right
    roots = local_roots(len(sets), left, right)
    order = np.argsort(roots[left], kind="stable")
    left, right = left[order], right[order]
    passed = np.zeros(len(left), dtype=bool)
    cuts = np.flatnonzero(np.diff(roots[left])) + 1
    sizes = np.array([len(s) for s in sets])
    for start, end in zip([0, *cuts], [*cuts, len(left)], strict=True):
        a, b = left[start:end], right[start:end]
        members = np.unique(np.concatenate([a, b]))
        shared = common_counts([sets[m] for m in members])[np.searchsorted(members, a), np.searchsorted(members, b)]
        passed[start:end] = shared / (sizes[a] + sizes[b] - shared) >= threshold
    return left[passed], right[passed]


def _compare(threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(word_hashes(text)) for text in group["text"]]
        left, right = linked_pairs(sets, (group["block"] != group["low"]).to_numpy(), threshold)
        ids, marks, copies = (group[name].to_numpy() for name in ("doc_id", "mark", "copies"))
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        order = np.lexsort((marks, ids))
        rank = np.empty(len(ids), dtype=np.int64)
        rank[order] = np.arange(len(ids))
        roots = order[local_roots(len(ids), rank[left], rank[right])[rank]]
        linked = links > 0
        found = {"doc_id": ids, "mark": marks, "links": links.astype(np.int64), "root_id": ids[roots], "root_mark": marks[roots]}
        return pd.DataFrame({name: values[linked] for name, values in found.items()})

    return run


# A text is known by its row's id and a hash of it, as an id can have several texts.
TEXT = ["doc_id", "mark"]


def _grouped(docs: DataFrame, threshold: float) -> DataFrame:
    """For each row of ``docs`` (doc_id, mark, text) its class, its number of links and its component.

    ``class`` and ``component`` are structs of doc_id and mark: the smallest row
    with the same shingle set, and the smallest one reachable by links.
    """
    sketches = materialize(docs.mapInPandas(_sketch, "doc_id bigint, mark bigint, same string, size bigint, bands array<bigint>"))
    classes = materialize(
        sketches.where("same is not null")
        .groupBy("same")
        .agg(F.min(F.struct(*TEXT, "size", "bands")).alias("first"), F.count("*").alias("copies"))
        .select("same", "copies", "first.*")
    )
    keyed = classes.select(*TEXT, F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(*TEXT)).alias("lead")).where("n > 1")
    members = materialize(keyed.join(shared.drop("n"), "key"))
    # Texts with the same lead go to one block, or to several if they are too many.
    weight = F.col("size") + F.lit(TEXT_WEIGHT)
    leads = members.groupBy(*TEXT).agg(F.min("lead").alias("lead")).join(classes.select(*TEXT, "size", "copies"), TEXT)
    leads = materialize(leads.withColumn("weight", weight))
    total = leads.agg(F.sum("weight")).first()[0] or 0
    groups = max(1, 2 * total // BLOCK_SHINGLES)
    parts = leads.groupBy("lead").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("parts"))
    block = F.when(F.col("parts") <= 1, F.pmod(F.xxhash64("lead"), F.lit(groups))).otherwise(
        F.xxhash64("lead", F.pmod(F.xxhash64(*TEXT), F.col("parts")))
    )
    placed = materialize(leads.join(parts, "lead").select(*TEXT, "copies", block.alias("block")))
    # Texts of different blocks that share a band meet in a comparison of their own.
    located = members.select(*TEXT, "key").join(placed, TEXT)
    spread = located.groupBy("key").agg(F.collect_set("block").alias("blocks")).where("size(blocks) > 1")
    across = (
        located.join(spread, "key")
        .groupBy(*TEXT, "copies", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"))
        .select(*TEXT, "copies", "block", F.explode(F.array_remove("blocks", F.col("block"))).alias("other"))
    )
    tasks = placed.withColumn("other", F.col("block")).union(across).select(
        *TEXT, "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    texts = docs.join(placed.select(*TEXT), TEXT).groupBy(*TEXT).agg(F.min("text").alias("text"))
    schema = "doc_id bigint, mark bigint, links bigint, root_id bigint, root_mark bigint"
    found = materialize(tasks.join(texts, TEXT).groupBy("low", "high").applyInPandas(_compare(threshold), schema))
    links = found.groupBy(*TEXT).agg(F.sum("links").alias("links"))
    root = F.struct(F.col("root_id").alias("doc_id"), F.col("root_mark").alias("mark"))
    joined = connected_components(found.select(F.struct(*TEXT).alias("a"), root.alias("b")))
    result = materialize(
        classes.select("same", "copies", *TEXT)
        .join(links, TEXT, "left")
        .join(joined.select("node.*", "component"), TEXT, "left")
        .select("same", "copies", "links", "component", F.struct(*TEXT).alias("class"))
    )
    own = F.struct(*TEXT)
    return sketches.select(*TEXT, "same").join(result, "same", "left").select(
        *TEXT,
        F.coalesce("class", own).alias("class"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class", own).alias("component"),
    )


def _marked(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row for each row of ``docs``: ``doc_id`` (long), ``class_id``
    (the smallest id among texts with the same shingle set), ``n_links``
    (other rows whose text is similar enough) and ``component_id`` (the
    smallest id reachable by links).  A text of fewer than five words is one
    shingle; a text that is NULL or has no word links with nothing.  A row
    whose ``doc_id`` is NULL is left out; a repeated row is a copy of itself.
    If an id has several texts, each row has the links of its own text.
    """
    found = _grouped(_marked(docs), threshold)
    return found.select("doc_id", F.col("class.doc_id").alias("class_id"), "n_links", F.col("component.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Each text of an id is judged by itself.  Rows that repeat both id and text
    stay once; rows whose ``doc_id`` is NULL all stay.
    """
    rows = _grouped(_marked(docs), threshold).groupBy(*TEXT).agg(
        F.max(F.col("component") != F.struct(*TEXT)).alias("dropped"), F.count("*").alias("n")
    )
    found = materialize(rows.where("dropped or n > 1").select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), "dropped"))
    same = (docs["doc_id"].cast("long") == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_mark"))
    kept = docs.join(found, same, "left_anti")
    repeated = found.where("not dropped")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))

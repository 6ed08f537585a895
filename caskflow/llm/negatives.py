"""Hard negatives for contrastive training, with anchors compared along a spanning tree.

The anchors of a block are linked by a minimum spanning tree.  The score of a
row with an anchor differs from its score with the anchor's parent by at most
the length of their edge times the row's length, so most rows that lie
outside an anchor's window are known to do so without another product.  Only
the others are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.operators._common import join_small
from caskflow.session import materialize

SCALE = 256
POSITIVES = NEGATIVES = 5
LOWEST, HIGHEST = 80, 100

# Anchors are compared with rows in blocks of about these sizes.
BLOCK_ANCHORS, BLOCK_ROWS = 2048, 32_768

# Scores are whole numbers below 2**53, which double precision holds exactly.
LONGEST = 2**26


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: each vector's parent (-1 for the root), the length of that edge, and an order from the root.

    Each vector comes after its parent, and the largest branch of a vector comes last,
    so that few parents wait for a child at any time.
    """
    n = len(vectors)
    parent, length = np.full(n, -1), np.zeros(n)
    nearest, distance = np.zeros(n, dtype=np.int64), np.full(n, np.inf)
    open_, last, grown = np.ones(n, dtype=bool), 0, [0]
    open_[0] = False
    for _ in range(n - 1):
        away = np.linalg.norm(vectors - vectors[last], axis=1)
        nearer = open_ & (away < distance)
        distance[nearer], nearest[nearer] = away[nearer], last
        last = int(np.where(open_, distance, np.inf).argmin())
        open_[last] = False
        parent[last], length[last] = nearest[last], distance[last]
        grown.append(last)
    size, children = np.ones(n, dtype=np.int64), [[] for _ in range(n)]
    for node in reversed(grown[1:]):
        size[parent[node]] += size[node]
        children[parent[node]].append(node)
    order, waiting = [], [0]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting.extend(sorted(children[node], key=lambda child: -size[child]))
    return parent, length, np.array(order)


def scores_along_tree(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, its position, the positions of the rows that can be wanted, and their exact scores.

    ``wanted(anchor, low, high)`` tells which rows can be wanted if their scores lie between the bounds.
    """
    parent, length, order = spanning_tree(anchors)
    left = np.bincount(parent[parent >= 0], minlength=len(anchors))
    reach = np.linalg.norm(rows, axis=1) * (1 + 1e-9)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor in order:
        above = parent[anchor]
        if above < 0:
            low = high = rows @ anchors[anchor]
            near = np.flatnonzero(wanted(anchor, low, high))
        else:
            low, high = bounds[above]
            slack = reach * length[anchor] + 1e-3
            low, high = low - slack, high + slack
            near = np.flatnonzero(wanted(anchor, low, high))
            if 4 * len(near) > len(rows):
                low = high = rows @ anchors[anchor]
            else:
                low[near] = high[near] = rows[near] @ anchors[anchor]
            left[above] -= 1
            if not left[above]:
                del bounds[above]
        if left[anchor]:
            bounds[anchor] = low, high
        yield anchor, near, low[near].astype(np.int64)


def _stack(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.float64)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first ``count`` by score, the largest first, and then by id."""
    if len(scores) > 4 * count:
        close = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return close[np.lexsort((ids[close], -scores[close]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _find_positives(count: int):
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                # One more than asked for, as the anchor itself may be among the rows.
                return high >= np.partition(low, -count - 1)[-count - 1] if len(low) > count + 1 else np.ones(len(low), dtype=bool)

            for anchor, near, scores in scores_along_tree(_stack(anchors["vector"]), _stack(rows["vector"]), wanted):
                other = ids[near] != own[anchor]
                near, scores = near[other], scores[other]
                best = _best(scores, ids[near], count)
                found.append(pd.DataFrame({"anchor_id": own[anchor], "positive_id": ids[near[best]], "positive_score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})

    return run


def _find_negatives(count: int, lowest: int, highest: int):
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            ids, own = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            labels = pd.factorize(pd.concat([anchors["label"], rows["label"]]))[0]
            own_labels, labels = labels[: len(own)], labels[len(own) :]
            positives = [sorted({(p["positive_score"], p["positive_id"]) for p in some}) for some in anchors["positives"]]

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                # Windows of negative scores are empty, and of the others the highest ends last.
                first, last = (positives[anchor][i][0] for i in (0, -1))
                return (labels != own_labels[anchor]) & (100 * high >= lowest * max(first, 0)) & (100 * low <= highest * last)

            for anchor, near, scores in scores_along_tree(_stack(anchors["vector"]), _stack(rows["vector"]), wanted):
                for score, positive in positives[anchor]:
                    inside = np.flatnonzero((lowest * score <= 100 * scores) & (100 * scores <= highest * score))
                    best = inside[_best(scores[inside], ids[near[inside]], count)]
                    found.append((own[anchor], positive, score, ids[near[best]], scores[best]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.DataFrame(found, columns=names).explode(names[3:]).dropna()

    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str], run, schema: str) -> DataFrame:
    """Compare the anchors with all rows of the same ``keys``, a block of anchors and a block of rows at a time."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
    blocks = anchors.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_ANCHORS).cast("int").alias("anchor_blocks"))
    grid = materialize(sizes.join(blocks, keys))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = join_small(side, grid, keys, "inner").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_blocks", "anchor_blocks")
        return placed.toDF(*placed.columns)  # new columns, as both sides come from one table

    by = [*keys, "anchor_block", "row_block"]
    left = dealt(anchors, "anchor_block", "row_block").groupBy(*by)
    return left.cogroup(dealt(rows, "row_block", "anchor_block").groupBy(*by)).applyInPandas(run, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that are not too close.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``embedding`` (array of
    float or double); ``is_anchor`` is a condition on these columns.  Components
    are rounded down to multiples of 1/256, and scores are inner products of
    these multiples, so they are exact whole numbers.  The positives of an anchor
    are the ``positives`` other rows of its label with the highest scores.  A
    negative has another label and a score of ``lowest`` to ``highest`` percent of
    the positive's; the ``negatives`` highest are returned, numbered by ``rank``
    from 1.  Of equal scores the smaller id comes first.

    Rows without an id, a label or a vector take no part, nor do those with a
    component that is NULL or not finite, or with a length of 262,144 or more,
    whose scores would not be exact.  Vectors of different size are not compared.
    If an id repeats, its smallest row counts.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    usable = vectors.where(f"vec_id is not null and label is not null and size(embedding) > 0 and {finite}")
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", is_anchor.alias("anchor"))
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.*")
    scaled = usable.select(
        "vec_id", "label", "anchor", F.size("embedding").alias("size"),
        F.expr(f"transform(embedding, x -> floor(least(greatest({SCALE} * double(x), -{LONGEST}D), {LONGEST}D)))").alias("vector"),
    )
    short = F.expr(f"aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < {LONGEST}D * {LONGEST}D")
    rows = materialize(scaled.where(short)).select("vec_id", "label", "size", "vector", "anchor")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    close = _in_blocks(anchors, rows, ["size", "label"], _find_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = close.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    close = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    paired = materialize(anchors.join(close, "vec_id"))
    found = _in_blocks(paired, rows, ["size"], _find_negatives(negatives, lowest, highest), schema)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

"""Near-duplicate embeddings by int8 tile products with error bounds.

Vectors are dealt into tiles around pivots.  A vector can only be linked with
those of a tile if its angle to the pivot exceeds the tile's radius by no more
than the angle of the threshold, so it is sent to such tiles only, and these
are multiplied in int8.  Each vector's quantisation error is known exactly, which bounds the error of
every product; only pairs whose bounds straddle the threshold are multiplied
again in double precision.  A tile pair returns link counts and spanning
links, so a group of many copies never becomes a list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.llm.graph import connected_components, local_roots
from caskflow.operators._common import join_small
from caskflow.session import materialize

THRESHOLD = 0.95
TILE_ROWS = 4096
STRIP_ROWS = 1024
ROUNDING = 1e-6
# Pivots are known to every task, so their number has a limit; larger cells are cut into several tiles.
PIVOTS = 4096


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 with one scale each, and the exact length of each one's error."""
    scale = np.abs(units).max(axis=1) / 127
    small = np.rint(units / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(units - small * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors whose product reaches the threshold; each pair once if ``same``.

    With x = x' + e and y = y' + f, the product xy differs from x'y' by at
    most |e| + |f| + |e||f|, as x and y have length 1.  Sums of int8 products
    stay below 2**24 for up to 1,040 dimensions at a time, so the float32 product of
    the int8 values is exact.
    """
    (a, a_scale, a_error), (b, b_scale, b_error) = quantise(left), quantise(right)
    b_wide = b.astype(np.float32).T
    found = []
    for start in range(0, len(a), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        wide = a[strip].astype(np.float32)
        product = np.zeros((len(wide), len(b)), dtype=np.float32)
        for k in range(0, a.shape[1], 1024):
            product += wide[:, k : k + 1024] @ b_wide[k : k + 1024]
        # Compare sums of products with the lowest sum that any pair of this strip would need.
        slack = a_error[strip].max() + b_error.max() + a_error[strip].max() * b_error.max() + ROUNDING
        product *= b_scale.astype(np.float32)
        i, j = np.nonzero(product >= ((threshold - slack) / a_scale[strip]).astype(np.float32)[:, None] - ROUNDING)
        near = product[i, j] * a_scale[strip][i]
        i += start
        keep = i < j if same else slice(None)
        i, j, near = i[keep], j[keep], near[keep]
        bound = a_error[i] + b_error[j] + a_error[i] * b_error[j] + ROUNDING
        linked = near - bound >= threshold
        unsure = np.flatnonzero(~linked & (near + bound >= threshold))
        for part in range(0, len(unsure), 1 << 16):
            at = unsure[part : part + (1 << 16)]
            linked[at] = np.einsum("ij,ij->i", left[i[at]], right[j[at]]) >= threshold
        found.append((i[linked], j[linked]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _multiply(threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        ids = group["vec_id"].to_numpy()
        units = np.stack(group["embedding"].to_numpy()).astype(np.float64)
        units /= np.linalg.norm(units, axis=1)[:, None]
        if group["same"].iloc[0]:
            left, right = linked_pairs(units, units, threshold, same=True)
        else:
            side = group["first"].to_numpy()
            first, second = np.flatnonzero(side), np.flatnonzero(~side)
            if not len(first) or not len(second):
                return pd.DataFrame({"vec_id": [], "links": [], "root": []})
            left, right = linked_pairs(units[first], units[second], threshold, same=False)
            left, right = first[left], second[right]
        links = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
        roots = ids[local_roots(len(ids), left, right)]
        linked = links > 0
        return pd.DataFrame({"vec_id": ids[linked], "links": links[linked], "root": roots[linked]})

    return run


def _angles(values: pd.Series, pivots: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit pivots."""
    vectors = np.stack(values.to_numpy()).astype(np.float64)
    return np.arccos(np.clip(vectors @ pivots.T / np.linalg.norm(vectors, axis=1)[:, None], -1, 1))


def deal_tiles(usable: DataFrame, threshold: float) -> DataFrame:
    """Add to each vector its ``tile`` and ``others``, the tiles that can hold vectors linked with it.

    ``usable`` has ``vec_id``, ``embedding`` and ``size``.  Vectors of a size
    without a pivot form one cell, which is cut into tiles like any other.
    """
    spark = usable.sparkSession
    wanted = min(PIVOTS, usable.count() // TILE_ROWS + 1)
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("size", "embedding").toPandas()
    pivots = {size: np.stack(group["embedding"].to_numpy()).astype(np.float64) for size, group in chosen.groupby("size")}
    pivots = {int(size): own / np.linalg.norm(own, axis=1)[:, None] for size, own in pivots.items()}
    shipped = spark.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby("size"):
                cell, angle = np.zeros(len(group), dtype=np.int64), np.zeros(len(group))
                if size in shipped.value:
                    angles = _angles(group["embedding"], shipped.value[size])
                    cell = angles.argmin(axis=1)
                    angle = angles[np.arange(len(group)), cell]
                yield group.assign(cell=cell, angle=angle)

    placed = materialize(usable.mapInPandas(place, f"{_schema(usable)}, cell bigint, angle double"))
    cells = placed.groupBy("size", "cell").agg(F.max("angle").alias("radius"), F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    # At most one cell for each pivot; sizes without one have a single cell and are not listed here.
    known = cells.where(F.col("size").isin([int(size) for size in pivots])).toPandas()
    radii = {size: np.full(len(own), -np.inf) for size, own in pivots.items()}
    for row in known.itertuples():
        radii[row.size][row.cell] = row.radius
    reach = spark.sparkContext.broadcast((radii, float(np.arccos(threshold)) + ROUNDING))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        radii, widest = reach.value
        for batch in batches:
            for size, group in batch.groupby("size"):
                near = [[0]] * len(group)
                if size in shipped.value:
                    close = _angles(group["embedding"], shipped.value[size]) <= radii[size] + widest
                    near = [np.flatnonzero(row) for row in close]
                yield group.drop(columns="angle").assign(near=near)

    met = placed.mapInPandas(meet, f"{_schema(usable)}, cell bigint, near array<bigint>")
    cut = cells.select("size", "cell", "tiles")
    tile = F.struct("cell", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).alias("part"))
    met = join_small(met, cut, ["size", "cell"], "inner").withColumn("tile", tile).drop("cell", "tiles")
    met = join_small(met.withColumn("cell", F.explode("near")).drop("near"), cut, ["size", "cell"], "inner")
    parts = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda part: F.struct(F.col("cell"), part.cast("long").alias("part")))
    return met.withColumn("others", parts).drop("cell", "tiles")


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link all vectors whose cosine in double precision is ``threshold`` or more.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of float or
    double).  Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether it
    is the row's own).  A vector that is NULL, empty, all zero or holds a NULL
    or non-finite component links with nothing, nor do vectors of different
    length with each other.  Rows whose id is NULL are left out; a repeated row
    is linked with its copy.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    usable = vectors.where(f"size(embedding) > 0 and {finite} and exists(embedding, x -> x <> 0)")
    usable = materialize(usable.withColumn("size", F.size("embedding")))
    paired = deal_tiles(usable, threshold).withColumn("other", F.explode("others")).drop("others")
    paired = paired.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("other")
    paired = paired.withColumn("first", F.col("tile") == F.col("low")).withColumn("same", F.col("low") == F.col("high")).drop("tile")
    found = materialize(paired.groupBy("size", "low", "high").applyInPandas(_multiply(threshold), "vec_id bigint, links bigint, root bigint"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("vec_id", "component_id")
    result = vectors.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))

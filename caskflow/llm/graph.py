"""Connected components of link tables, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.session import materialize


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 joined by the given edges, the smallest node of each one's component."""
    roots = np.arange(size)
    while True:
        a, b = roots[left], roots[right]
        if np.array_equal(a, b):
            return roots
        low = np.minimum(a, b)
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        while not np.array_equal(roots, up := roots[roots]):
            roots = up


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``edges`` (columns ``a`` and ``b``, ids).

    Returns ``node`` and ``component``, the smallest id that the node reaches.
    Each round links every node's larger neighbours, then its smaller ones, to
    its smallest neighbour, until no link changes; the number of rounds grows
    with the logarithm of a component's size.  Only minima are gathered by
    node, so a node with very many links stays spread over tasks.  Rounds are
    written to the checkpoint folder.  Edges with a NULL end are ignored.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    nodes = None
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        larger = both.where("other > node").join(least, "node")
        large_star = larger.select(F.col("other").alias("hi"), F.least("node", "low").alias("lo")).distinct()
        least = large_star.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = large_star.join(least, "hi")
        links = materialize(
            smaller.select(F.when(F.col("lo") == F.col("low"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("low").alias("lo"))
            .union(least.select("hi", F.col("low")))
            .distinct()
        )
    nodes = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.union(links.select("lo", "lo").distinct())

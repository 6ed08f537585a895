"""The prefix trie of conversations: how often each opening occurs, and what sharing it saves.

Conversations become rows of turn ids and are dealt to shards by ranges of
these rows.  A shard sorts its rows as padded matrices, a few columns at a
time; a row starts a new node wherever it differs from the row before it, and
every depth is summed up in one pass over these starts.  The rows next to a
shard come along from its neighbours, so that each row is counted once, and
the nodes that reach over a shard's ends are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.llm.text import mix
from caskflow.operators._common import join_small
from caskflow.session import materialize

# About this many turns and conversations go to a shard.
SHARD_TURNS = 500_000

# Columns of a padded matrix.
COLUMNS = 8

# Ids are odd, so this one stands for the turns that a shorter row lacks, and sorts first.
NO_TURN = np.iinfo(np.int64).min

# Ending conversations listed in one piece of text.
LISTED = 1000

NODE = "conv_id bigint, depth int, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
SHARD_NODE = f"{NODE}, ends_sha256 string, parent bigint, part boolean, key_a bigint, key_b bigint, under boolean, above_a bigint, above_b bigint, shard bigint, ends array<string>"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``ids`` (two for each turn) and ``sizes`` (code points of each text)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Two hashes of a turn are its id: 126 bits, all odd.
    odd = [F.xxhash64(F.lit(salt), role, text).bitwiseOR(F.lit(1)) for salt in (1, 2)]
    place = F.struct("turn", role.alias("role"), F.xxhash64(text).alias("text"), *(h.alias(f"id_{i}") for i, h in enumerate(odd)), F.char_length(text).alias("size"))
    named = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), place.alias("turn"))
    if conversations is not None:
        named = named.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = named.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.expr("flatten(transform(turns, t -> array(t.id_0, t.id_1)))").alias("ids"), F.expr("transform(turns, t -> t.size)").alias("sizes"))


class Rows:
    """Rows of turn ids, sorted, with the number of turns that each shares with the row before it."""

    def __init__(self, conv_ids: np.ndarray, ids: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        self.lengths = np.array([len(s) for s in sizes], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.ids = np.concatenate(ids).astype(np.int64).reshape(-1, 2)
        # Code points before each turn, over all rows.
        self.before = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        self.conv_ids = conv_ids
        self.order, self.shared = self.sort()

    def matrix(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """The ids of the next turns of some rows, padded where a row has ended."""
        at = depth + np.arange(COLUMNS)
        there = at[None, :] < self.lengths[rows][:, None]
        padded = np.full((len(rows), COLUMNS, 2), NO_TURN)
        padded[there] = self.ids[(self.starts[rows][:, None] + at[None, :])[there]]
        return padded

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows in order of their ids and then of conv_id, and how many first turns each shares with the one before."""
        order = np.argsort(self.conv_ids, kind="stable")
        shared = np.zeros(len(order), dtype=np.int64)
        group = np.zeros(len(order), dtype=np.int64)
        places, depth = np.arange(len(order)), 0
        while len(places):
            rows = order[places]
            padded = self.matrix(rows, depth)
            keys = [padded[:, column, half] for column in reversed(range(COLUMNS)) for half in (1, 0)]
            sorted_ = np.lexsort([self.conv_ids[rows], *keys, group[places]])
            order[places], padded = rows[sorted_], padded[sorted_]
            changed = np.ones((len(places), COLUMNS), dtype=bool)
            changed[1:] = (padded[1:] != padded[:-1]).any(axis=2)
            first = np.concatenate([[True], group[places[1:]] != group[places[:-1]]])
            changed[first] = True
            started = np.logical_or.accumulate(changed, axis=1)
            shared[places[~first]] += COLUMNS - started[~first].sum(axis=1)
            # Rows that are still alike stay together, as long as one of them goes on.
            new = started[:, -1]
            group[places] = np.cumsum(new)
            bounds = np.flatnonzero(new)
            alike = np.diff(np.append(bounds, len(places)))
            depth += COLUMNS
            goes_on = np.maximum.reduceat(self.lengths[order[places]], bounds) > depth
            places = places[np.repeat((alike > 1) & goes_on, alike)]
        lengths = self.lengths[order]
        shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
        return order, shared


def _prefix_keys(ids: np.ndarray) -> np.ndarray:
    """Two 64-bit keys for each opening of a row of ids, from none to all of its turns."""
    place = mix(np.arange(1, len(ids) + 1, dtype=np.uint64))[:, None]
    keys = np.zeros((len(ids) + 1, 2), dtype=np.uint64)
    np.cumsum(mix(ids.view(np.uint64) ^ place), axis=0, out=keys[1:])
    return keys.view(np.int64)


def _listed(conv_ids: np.ndarray) -> list[str]:
    ids = list(map(str, conv_ids.tolist()))
    return [",".join(ids[start : start + LISTED]) for start in range(0, len(ids), LISTED)]


def _shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard.  Those that reach over its ends are parts and have keys, as have nodes below them."""
    rows = Rows(shard["conv_id"].to_numpy(), list(shard["ids"]), list(shard["sizes"]))
    own = np.flatnonzero(shard["own"].to_numpy()[rows.order])
    lengths, starts, conv_ids, shared = rows.lengths[rows.order], rows.starts[rows.order], rows.conv_ids[rows.order], rows.shared
    shared[0] = -1
    # A leaf's last row is one that the next row neither continues nor repeats.
    leaf = np.append(shared[1:] < lengths[:-1], True).astype(np.int64)
    # Down to these depths, the first and the last node go on in a neighbouring shard.
    first, last = own[0], own[-1]
    reach = int(shared[first]), int(shared[last + 1]) if last + 1 < len(shared) else -1
    keys = [_prefix_keys(rows.ids[starts[row] : starts[row] + lengths[row]]) for row in (first, last)]
    parent = np.zeros(len(lengths), dtype=np.int64)
    above = np.zeros((len(lengths), 2), dtype=np.int64)
    under = np.zeros(len(lengths), dtype=bool)
    found = []
    kept = own
    for depth in range(int(lengths[own].max()) + 1):
        kept = kept[lengths[kept] >= depth]
        new = shared[kept] < depth
        new[0] = True
        at = np.flatnonzero(new)
        heads = kept[at]
        n_convs = np.diff(np.append(at, len(kept)))
        smallest = np.minimum.reduceat(conv_ids[kept], at)
        # Texts from this depth on that a row shares with the row before it are saved.
        own_text = max(depth, 1) - 1
        saved = rows.before[starts[kept] + np.maximum(shared[kept], own_text)] - rows.before[starts[kept] + own_text]
        ends = np.add.reduceat((lengths[kept] == depth).astype(np.int64), at)
        digests, listed = np.full(len(at), NO_ENDS, dtype=object), np.full(len(at), None, dtype=object)
        part, key = np.zeros(len(at), dtype=bool), np.zeros((len(at), 2), dtype=np.int64)
        for node, side in ((0, 0), (-1, 1)):
            if depth <= reach[side]:
                part[node], key[node] = True, keys[side][depth]
        for node in np.flatnonzero(ends):
            names = _listed(conv_ids[kept[at[node] : at[node] + ends[node]]])
            if part[node]:
                listed[node] = names
            else:
                digests[node] = hashlib.sha256(",".join(names).encode()).hexdigest()
        found.append((
            smallest, np.full(len(at), depth), n_convs,
            np.add.reduceat(((shared[kept] <= depth) & (lengths[kept] > depth)).astype(np.int64), at),
            np.add.reduceat(leaf[kept], at), np.add.reduceat(saved, at), digests,
            parent[heads], part, key[:, 0], key[:, 1], under[heads], above[heads, 0], above[heads, 1],
            np.full(len(at), shard["shard"].iloc[0]), listed,
        ))
        parent[kept], under[kept], above[kept] = (np.repeat(values, n_convs, axis=0) for values in (smallest, part, key))
    names = [column.split()[0] for column in SHARD_NODE.split(", ")]
    return pd.DataFrame({name: np.concatenate(values) for name, values in zip(names, zip(*found, strict=True), strict=True)})


def _digest_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of lists that arrive in pieces, those of one node one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, key_a, key_b, names in zip(batch["depth"], batch["key_a"], batch["key_b"], batch["names"], strict=True):
            if node == (depth, key_a, key_b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, key_a, key_b), hashlib.sha256()
            digest.update(names.encode())
        yield pd.DataFrame(done, columns=["depth", "key_a", "key_b", "digest"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "key_a", "key_b", "digest"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations, as the nodes of a trie.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``.  The turns of a
    conversation are ordered by ``turn``, NULL first, and equal ones by role and
    then by a hash of the text.  A NULL role or text counts as empty, a repeated
    row as another turn, and rows without ``conv_id`` are left out.
    ``conversations`` can name more conversations (``conv_id``) that have no turns.

    A node stands for the first ``depth`` turns of the conversations that start
    with them, its members; the root has depth 0.  Returns for each node
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, NULL for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (code points that need not be read again if each text in
    its subtree is read once) and ``ends_sha256`` (digest of the ascending ids of
    the members that end here, joined by commas).  Without conversations there
    is no node.

    A conversation is handled as one row of 16 bytes a turn.  A list of members
    that end at one node is digested in order, so its text passes through one
    task as a stream; all else about a node is added up from parts.
    """
    rows = materialize(turn_rows(turns, conversations))
    total = rows.agg(F.sum(F.size("sizes") + F.lit(1))).first()[0] or 0
    dealt = rows.repartitionByRange(-(-total // SHARD_TURNS) or 1, "ids", "conv_id").withColumn("shard", F.spark_partition_id().cast("long"))
    dealt = materialize(dealt.select("ids", "conv_id", "sizes", "shard"))
    # One row from either side of each shard, so that its first and last row can be compared with them.
    row = F.struct("ids", "conv_id", "sizes")
    ends = materialize(dealt.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last")))
    by_shard = Window.orderBy("shard")
    near = ends.select("shard", F.array(F.lag("last").over(by_shard), F.lead("first").over(by_shard)).alias("rows"))
    near = near.select("shard", F.explode("rows").alias("row")).where("row is not null")
    joined = dealt.withColumn("own", F.lit(True)).unionByName(near.select("row.*", "shard", F.lit(False).alias("own")))
    nodes = materialize(joined.groupBy("shard").applyInPandas(_shard_nodes, SHARD_NODE))

    key = ["depth", "key_a", "key_b"]
    parts = nodes.where("part")
    sums = parts.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        *(F.min(name).alias(name) for name in ("above_a", "above_b")),
    )
    lists = parts.select(*key, "shard", F.posexplode("ends").alias("piece", "names"))
    digests = lists.repartition(*key).sortWithinPartitions(*key, "shard", "piece").mapInPandas(_digest_lists, "depth int, key_a bigint, key_b bigint, digest string")
    whole = materialize(sums.join(digests, key, "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS))).drop("digest"))

    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = whole.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("conv_id").alias("found"))
    below = nodes.where("under and not part").select(*columns, "above_a", "above_b").unionByName(whole.drop("key_a", "key_b"))
    below = join_small(below, parents, ["depth", "above_a", "above_b"], "left").select(*columns, F.col("found").alias("parent_conv_id"))
    inside = nodes.where("not under and not part").select(*columns, F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"))
    return inside.unionByName(below).select("conv_id", "depth", "parent_conv_id", *columns[2:])

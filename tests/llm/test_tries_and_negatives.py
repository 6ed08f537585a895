"""Conversation tries, hard negatives and SentencePiece encoding, against brute-force versions and the library.

All texts, chat turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from caskflow.llm import conversations, negatives, pieces

MODEL = "piece_bpe_32k.model"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def trie_by_hand(talks):
    """Nodes of the conversations in ``talks`` (id to list of turns), straight from their definition."""
    members = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def below(node):
        return [node, *(n for child in children[node] for n in below(child))]

    found = set()
    for node, ids in members.items():
        subtree = below(node)
        ends = sorted(i for i in ids if len(talks[i]) == len(node))
        found.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n), sha(",".join(map(str, ends))),
        ))
    return found


@pytest.mark.parametrize("shard_turns", [7, 60, 500_000])
def test_trie_equals_its_definition_however_it_is_sharded(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversations, "LISTED", 3)
    rng = random.Random(3)
    talks = {}
    for conv_id in rng.sample(range(-50, 10_000), 90):
        talks[conv_id] = [(rng.choice("ua"), rng.choice(["hi", "ünter", ""])) for _ in range(rng.choice([1, 2, 3, 9]))]
    talks |= {20_000 + i: [("u", "same")] * 3 for i in range(25)} | {30_000: [("u", "same")] * 40, 30_001: [("u", "same")] * 19}
    rows = [(i, n, *turn, "x", 5) for i, turns in talks.items() for n, turn in enumerate(turns)]
    # Columns whose names clash with those used inside.
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, ids string, depth int")
    talks |= {40_000: [], 40_001: []}
    named = spark.createDataFrame([(i,) for i in talks], "conv_id bigint")
    found = [tuple(row) for row in conversations.prefix_trie(turns, named).collect()]
    assert len(found) == len(set(found)) and set(found) == trie_by_hand(talks)


def test_trie_of_odd_turns(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, 5, None, "b"), (1, None, "u", None), (1, 5, None, "b"), (2, 1, "u", ""), (2, 3, "", "b"), (None, 1, "u", "x"), (3, 1, "u", "z" * 100_000)]
    found = {tuple(row) for row in conversations.prefix_trie(spark.createDataFrame(rows, schema)).collect()}
    talks = {1: [("u", ""), ("", "b"), ("", "b")], 2: [("u", ""), ("", "b")], 3: [("u", "z" * 100_000)]}
    assert found == trie_by_hand(talks)
    assert conversations.prefix_trie(spark.createDataFrame([], schema)).collect() == []


def negatives_by_hand(rows):
    """All anchors, positives and negatives, scored pair by pair."""
    usable = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for anchor in (i for i in usable if i % 10 == 0):
        label, own = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other == label) for i, (other, v) in usable.items() if i != anchor)
        for positive, at, _ in [s for s in scores if s[2]][:5]:
            close = [(i, -s) for s, i, same in scores if not same and 80 * -positive <= 100 * -s <= 100 * -positive]
            found |= {(anchor, at, rank, i, -positive, s) for rank, (i, s) in enumerate(close[:5], 1)}
    return found


@pytest.mark.parametrize("block", [7, 50_000])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 3 * block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=12) * (i % 3) / 5).tolist()) for i in range(150)]
    rows += [(160 + i, i % 2, [0.5] * 12) for i in range(12)]
    rows += [(200, None, [1.0] * 12), (210, 1, None), (220, 1, [None] + [1.0] * 11), (230, 1, [float("nan")] * 12), (240, 1, [float("-inf")] * 12), (None, 1, [1.0] * 12), (250, 1, [0.0] * 12)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:3]], "vec_id bigint, label int, embedding array<double>, size int, anchor string")
    found = [tuple(r) for r in negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == negatives_by_hand(rows)
    assert negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_tree_bounds_spare_most_products_of_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16)) * 200
    anchors, rows = (np.floor(centres[rng.integers(0, 20, n)] + rng.normal(size=(n, 16))) for n in (200, 3000))
    scored = 0
    for anchor, near, scores in negatives.scores_along_tree(anchors, rows, lambda anchor, low, high: high >= 400_000):
        exact = rows @ anchors[anchor]
        assert set(np.flatnonzero(exact >= 400_000)) <= set(near) and (scores == exact[near]).all()
        scored += len(near)
    assert scored < 0.2 * len(anchors) * len(rows)


@pytest.fixture(scope="module")
def model():
    with open(f"{os.environ['TOKENIZER_DIR']}/{MODEL}", "rb") as file:
        return file.read()


def test_backtracking_gives_the_ids_of_the_library(model):
    coder, library = pieces.PieceBpe(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    texts = ["", " ", "   ", "▁", "a▁ b", "\n\n", "\0", "x" * 3000, "漢字" * 200, "😀\U00010999", "<s> </s> <unk> <0x41>", " " * 333 + "a"]
    texts += ["".join(rng.choice("aabcdeé▁  \n漢<>0x_tionsing") for _ in range(rng.randint(1, 300))) for _ in range(500)]
    assert [coder.encode(t).tolist() for t in texts] == library.encode(texts, add_bos=True, add_eos=True)


def test_encoded_texts_keep_their_ids_and_decode(spark, model):
    rows = [(None, "a  b"), (2**60 + 1, None), (3, ""), (3, "twice"), (3, "twice"), (4, "long text " * 50_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, n_tokens string")
    found = pieces.encode_texts(docs, model).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    wanted = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        wanted.append((doc_id, len(ids), hashlib.sha256(np.array(ids, dtype="<u4")).hexdigest(), sha(library.decode(ids)), ids))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert pieces.encode_texts(docs.limit(0), model).collect() == []

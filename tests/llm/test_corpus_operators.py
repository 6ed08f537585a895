"""Operators that compare rows with each other or with other tables, against brute-force versions.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest

from caskflow.llm import contamination, jaccard, quality, urls, vectors
from caskflow.llm.graph import connected_components
from caskflow.llm.text import shingle_set, word_hashes

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, links int, block string, items int"


def documents(spark, texts):
    """Documents with the given texts, and columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, t, None, None, None, 1, "x", 2) for i, t in enumerate(texts)], DOCS)


def components(n, pairs):
    low = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    rows = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    found = {r.node: r.component for r in rows}
    assert len(rows) == len(found) == 41 + 60 + 2
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 160)} == {100} and found[201] == 200


def near_copies(rng, n, words=120):
    base = [f"w{i}" for i in rng.integers(0, 5000, words)]
    texts = []
    for _ in range(n):
        copy = list(base)
        for at in rng.integers(0, words, rng.integers(0, 5)):
            copy[at] = f"x{rng.integers(0, 9999)}"
        texts.append(" ".join(copy))
    return texts


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    texts = [t for n in (1, 2, 5, 60, 3) for t in near_copies(rng, n)]
    texts += [texts[3], texts[3], None, "", "...", "two words", "Two, words!", "one two three four five"]
    sets = [set(shingle_set(word_hashes(t)).tolist()) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    low = components(len(texts), pairs)
    # Small blocks, so that groups are split and compared across blocks.
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 20_000)
    rows = {r.doc_id: r for r in jaccard.similar_documents(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].n_links for i in range(len(texts))] == [sum(i in p for p in pairs) for i in range(len(texts))]
    assert [rows[i].component_id for i in range(len(texts))] == low
    kept = jaccard.keep_one_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, c in enumerate(low) if i == c]
    assert jaccard.similar_documents(documents(spark, [])).count() == 0


def test_repeated_rows_stay_once(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven", None]
    docs = documents(spark, texts)
    kept = jaccard.keep_one_of_each(docs.union(docs).union(documents(spark, texts[:1])))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    assert kept.columns == docs.columns


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    rows = [(c + rng.normal(size=24) * s) * rng.uniform(0.1, 9) for c in centres for s in rng.uniform(0.05, 0.35, 12)]
    rows = [r.tolist() for r in rows]
    rows += [rows[0], None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    usable = [r is not None and len(r) > 0 and None not in r and np.isfinite(r).all() and any(r) for r in rows]
    units = [np.array(r) / np.linalg.norm(r) if u else None for r, u in zip(rows, usable, strict=True)]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if usable[i] and usable[j] and len(rows[i]) == len(rows[j]) and units[i] @ units[j] >= 0.95]
    monkeypatch.setattr(vectors, "TILE_ROWS", 40)
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in vectors.similar_vectors(table).collect()}
    low = components(len(rows), pairs)
    assert [found[i].n_links for i in range(len(rows))] == [sum(i in p for p in pairs) for i in range(len(rows))]
    assert [found[i].component_id for i in range(len(rows))] == low and all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def contaminated_by_hand(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(13, len(w))
        for i in range(len(w) - size + 1) if size else ():
            for k in range(len(own) - size + 1):
                if own[k : k + size] == w[i : i + size]:
                    hit.update(range(k, k + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [0, contamination.BROADCAST_BYTES])
def test_contamination_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(7)
    vocabulary = ["red", "White", "rosé", "É", "42", "cask", "barrel", "oak", "dry", "old", "new", "vat", "tun", "keg"]
    items = [(i, " ".join(rng.choice(vocabulary, n))) for i, n in enumerate((30, 13, 14, 25, 3, 1, 12, 6, 2))]
    items = [(i, t.replace("oak", "unique") if i == 5 else t) for i, t in items] + [(90, None), (91, "--"), (0, items[0][1])]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 60))) for _ in range(40)]
    for at in range(30):
        passage = items[at % 9][1].split(" ")
        cut = passage[rng.integers(0, 3) :]
        texts[at] = texts[at] + ", " + "! ".join(cut).upper().replace("É", "É") + " end " + texts[at]
    texts += [None, "", "...", texts[0]]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = {r.doc_id: r for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in rows.items()} == {i: contaminated_by_hand(t, items) for i, t in enumerate(texts)}
    assert contamination.find_contamination(documents(spark, []), benchmark).count() == 0
    nothing = contamination.find_contamination(documents(spark, texts), benchmark.limit(0)).collect()
    assert len(nothing) == len(texts) and not any(r.n_hit for r in nothing)


def test_benchmark_passages_are_cut_out(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    filler = " ".join(f"f{i}" for i in range(100))
    docs = documents(spark, [f"before {passage.upper()} after.", "clean.", None, filler])
    assert [r.text for r in contamination.cut_passages(docs, benchmark).orderBy("doc_id").collect()] == ["before after", "clean.", None, filler]
    assert sorted(r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()) == [1, 2, 3]


def test_repetition_is_seen_wherever_it_starts():
    fresh = " ".join(f"w{i}" for i in range(400))
    late = quality.text_view(fresh + " buy our fine red wine today" * 1000)
    assert quality.text_view(fresh)[-3:].tolist() == [1.0, 1.0, 1.0]
    assert late[-3] < 0.1 and late[-2] == 6 / 200
    assert quality.text_view(fresh + " end" * 30)[-2] < 0.9


def test_quality_on_held_out_labels(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 4 > 0"))
    rows = quality.score_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(r.accepted == bool(r.quality) for r in rows) >= 0.95 * len(rows) > 50
    odd = quality.score_quality(documents(spark, [None, "", "wine"]), model).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)
    assert quality.train(docs, labels.where("quality = 1")) is None
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()


RULES = (urls.Rule("allow", "com", "/"), urls.Rule("block", "shop.com", "/en/"), urls.Rule("block", "net", "/"))


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://Www.Shop.COM/en/1?x=/de/#y", "www.shop.com", "/en/1", "shop.com/en/", "block"),
        ("https://myshop.com/en/1", "myshop.com", "/en/1", "com/", "allow"),
        ("https://shop.com?q=://a.net/", "shop.com", "", None, None),
        ("http://a.net/://b.com/", "a.net", "/://b.com/", "net/", "block"),
        ("a.net/x", "", "", None, None),
        (None, "", "", None, None),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = [(0, url), (1, "http://x.com/a"), (2, "http://y.net/spam/1234567?a=1&b=2"), (3, "http://z.net/spam/99?a=1")]
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), RULES).where("page_id = 0").collect()
    assert len(rows) == 1 and (rows[0].host, rows[0].path, rows[0].rule) == (host, path, rule)
    assert rows[0].verdict == verdict or (verdict is None and rows[0].verdict in ("allow", "block"))


def test_trees_learn_lexical_features_from_ruled_urls(spark):
    rng = np.random.default_rng(8)
    good = [f"http://site{i % 7}.com/story/title-{i}" for i in range(200)]
    bad = [f"http://x{rng.integers(1e9)}.net/{rng.integers(1e12)}?a={i}&b={i}&c=1" for i in range(200)]
    unknown = ["http://site.org/story/title-900", "http://x123456789.org/829384756123?a=1&b=7&c=1"]
    pages = spark.createDataFrame(list(enumerate(good + bad + unknown)), "page_id bigint, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, RULES).collect()}
    assert [rows[i].verdict for i in (400, 401)] == ["allow", "block"] and rows[400].rule is None
    assert urls.judge_urls(pages.where("page_id >= 400"), RULES).select("verdict").distinct().first().verdict == "allow"
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_each_text_of_an_id_has_its_own_links(spark):
    a, b, clean = ("".join(f"{letter}{i} " for i in range(60)) for letter in "abc")
    rows = [(1, a), (1, b), (2, b + "end"), (3, a + "end"), (4, clean), (4, a + "last")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted(map(tuple, jaccard.similar_documents(docs).select("doc_id", "n_links", "component_id").collect()))
    assert found == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (4, 0, 4), (4, 2, 1)]
    assert sorted(map(tuple, jaccard.keep_one_of_each(docs).collect())) == [(1, a), (1, b), (4, clean)]


def test_filters_keep_the_clean_text_of_a_shared_id(spark):
    passage, clean = " ".join(f"p{i}" for i in range(20)), " ".join(f"c{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (1, clean), (None, passage), (None, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("x", passage)], "item_id string, text string")
    assert sorted(map(tuple, contamination.drop_contaminated(docs, benchmark).collect()), key=str) == [(1, clean), (None, None)]


def test_most_tiles_of_clustered_vectors_are_never_compared(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, 32))
    rows = centres[rng.integers(0, 25, 1500)] + rng.normal(size=(1500, 32)) * 0.15
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = units @ units.T >= 0.95
    monkeypatch.setattr(vectors, "TILE_ROWS", 15)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vectors.similar_vectors(table).collect()}
    assert [found[i] for i in range(1500)] == (near.sum(axis=1) - 1).tolist()
    dealt = vectors.deal_tiles(table.selectExpr("*", "size(embedding) as size"), 0.95)
    tiles = dealt.select("tile").distinct().count()
    assert dealt.selectExpr("size(others) as n").groupBy().sum("n").first()[0] < 0.4 * 1500 * tiles

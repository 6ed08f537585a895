"""The registered queries against plain versions of what they promise, over the tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from caskflow.llm import bpe, language, licenses, pii, quality, queries, secrets, urls
from tests.llm.test_corpus_operators import contaminated_by_hand
from tests.llm.test_text_operators import personal_data_by_regex


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def test_personal_data_counts_and_digests(spark, odd, texts):
    for row in queries.personal_data(spark, odd).collect():
        base = personal_data_by_regex(texts[row.doc_id])
        counts = [sum(kind == k for kind, *_ in base) for k in pii.KINDS]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts and row.base_sha256 == sha(listed(base))
        spans = [s.split(":") for s in row.spans.split(",") if s]
        assert set(listed(base).split(",")) <= set(row.spans.split(",")) and spans == sorted(spans, key=lambda s: (int(s[1]), pii.KINDS.index(s[0])))


def test_secret_counts_and_digests(spark, odd, texts):
    for row in queries.leaked_secrets(spark, odd).collect():
        base = [s for s in secrets.find_secrets(texts[row.doc_id]) if s[0] in ("assign", "access", "hex")]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == k for s in base) for k in ("assign", "access", "hex")]
        assert row.base_sha256 == sha(listed(base))


def test_benchmark_leaks(spark, odd, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    rows = {r.doc_id: r for r in queries.benchmark_leaks(spark, odd).collect()}
    assert set(rows) == set(texts)
    for doc_id in sorted(texts)[::40]:
        n_words, n_hit, found = contaminated_by_hand(texts[doc_id], items)
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (n_words, n_hit, len(found), sha(",".join(sorted(found))))
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_languages_tell_which_documents_are_held_out(spark, odd, texts):
    rows = queries.document_languages(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[row.doc_id]))


def test_pages_outside_the_rules_are_not_blocked_for_their_suffix(spark, sf0001):
    rows = queries.crawl_verdicts(spark, sf0001).where("rule is null and host like '%.net'").collect()
    assert rows and sum(r.verdict == "block" for r in rows) <= 0.2 * len(rows)


def test_url_verdicts_on_hosts_not_seen_in_training(spark):
    rng = np.random.default_rng(1)
    good = [f"http://site{i}.com/story/title-{i}" for i in range(300)]
    bad = [f"http://x{i}.net/{rng.integers(1e12)}?a={i}&b={i}&c=1" for i in range(900)]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id bigint, url string")
    assert min(urls.held_out_accuracy(pages, [urls.Rule("allow", "com", "/"), urls.Rule("block", "net", "/")])) > 0.95


def test_ids_come_back_unchanged(spark):
    ids = [None, 2**60 + 1, 7]
    docs = spark.createDataFrame([(i, "some text, with words", "en", "web", 21) for i in ids], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    judge = quality.Model(np.zeros(quality.TEXT_FEATURES), np.zeros(quality.PAGE_FEATURES), np.zeros(3))
    vocabulary = bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY}")
    for found in (
        pii.scan_personal_data(docs), secrets.scan_secrets(docs), bpe.encode_texts(docs, vocabulary), quality.score_quality(docs, judge),
        licenses.scan_licenses(docs), language.identify(docs, language.train(docs)),
    ):
        assert {r.doc_id for r in found.collect()} == set(ids)

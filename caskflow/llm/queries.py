"""Each operator applied to its whole table: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm import bpe, contamination, jaccard, language, licenses, pieces, pii, quality, secrets, urls, vectors

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

# Sites that the crawl must keep or leave out.
SITE_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _listed(spans: str) -> str:
    """SQL that writes spans as ``kind:start:end``, joined by commas."""
    return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"


def _number(spans: str, kind: str) -> Column:
    return F.expr(f"cast(size(filter({spans}, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")


def _in_order(spans: str, kinds: tuple[str, ...]) -> str:
    """SQL that sorts spans by start and then by the order of their kinds."""
    order = "array(" + ", ".join(f"'{kind}'" for kind in kinds) + ")"
    keyed = f"transform({spans}, s -> named_struct('start', s.start, 'place', array_position({order}, s.kind), 'end', s.end, 'kind', s.kind))"
    return f"array_sort({keyed})"


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = pii.scan_personal_data(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(_number("base", kind) for kind in pii.KINDS),
        F.sha2(F.expr(_listed("base")), 256).alias("base_sha256"),
        F.expr(_listed(_in_order("concat(base, added)", pii.KINDS))).alias("spans"),
    )


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = secrets.scan_secrets(_table(spark, tables_dir, "documents"))
    found = found.withColumn("base", F.expr("filter(spans, s -> s.kind in ('assign', 'access', 'hex'))"))
    return found.select(
        "doc_id",
        *(_number("base", kind) for kind in ("assign", "access", "hex")),
        F.sha2(F.expr(_listed("base")), 256).alias("base_sha256"),
        F.expr(_listed("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded as byte-level BPE tokens and decoded again, as digests of ids and bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.read_ranks(spark, f"{folder}/{VOCABULARY}")
    return bpe.encode_texts(_table(spark, tables_dir, "documents"), vocabulary, keep_ids=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents")
    return quality.score_quality(docs, quality.train(docs, _table(spark, tables_dir, "labels")))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with each vector's number of links."""
    return vectors.similar_vectors(_table(spark, tables_dir, "embeddings"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes, with their positions and coverage."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with each one's number of links."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out to measure accuracy."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl may keep each page, by site rules or else by what its URL looks like."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), SITE_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words covered, items found, and whether it counts as contaminated."""
    found = contamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def piece_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with a SentencePiece model and decoded again, as digests of ids and text."""
    model = pieces.read_model(spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")
    return pieces.encode_texts(_table(spark, tables_dir, "documents"), model, keep_ids=False)

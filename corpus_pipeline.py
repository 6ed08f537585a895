"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact, tokenise.

Each stage takes the documents that the previous one kept and the folder of
the other tables.  All but the last return documents with their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caskflow.llm import bpe, contamination, jaccard, pii, quality
from caskflow.llm.queries import VOCABULARY
from caskflow.session import work_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages in at least a twentieth of their words."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as byte-level BPE token ids, with the vocabulary in the folder TOKENIZER_DIR."""
    vocabulary = bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    return bpe.encode_texts(docs, vocabulary)


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{work_dir(spark, name)}/result.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

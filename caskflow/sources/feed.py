"""The raw feed as a table of CSV records, and which deliveries of it count.

A feed file is identified by ``(file_name, delivered_at)``; a file can be
delivered again under the same name.  Choosing deliveries works on the
small table of distinct files and then keeps the matching records with a
semi-join, so records are never shuffled by file name (a large file would
otherwise land in a single task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.operators._common import join_small
from caskflow.schema import FEED_FILE_KEY, RAW_FIELDS


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (file or folder)."""
    return spark.read.parquet(path)


def raw_records(feed: DataFrame) -> DataFrame:
    """Only the nine raw text fields, so the scan reads no other column."""
    return feed.select(*RAW_FIELDS)


def feed_files(feed: DataFrame) -> DataFrame:
    """Distinct delivered files ``(file_name, delivered_at)`` of the feed."""
    return feed.select(*FEED_FILE_KEY).distinct()


def _keep_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Records of ``feed`` whose file is in ``files`` (a semi-join).

    The file list is broadcast only after its size is checked; a larger
    list falls back to a shuffled join.
    """
    return join_small(feed, files, FEED_FILE_KEY, "left_semi")


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Records of the latest delivery of each file name (a resend replaces its file)."""
    files = feed_files(feed).groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return _keep_files(feed, files)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Records of the first delivery of each file name (later resends ignored)."""
    files = feed_files(feed).groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    return _keep_files(feed, files)


def raw_csv_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feed records of a folder of raw CSV files, in the feed-table layout.

    A file's path names it and its modification time is its delivery time.
    """
    from caskflow.sources.csv_io import csv_scan_quoted

    rows = csv_scan_quoted(spark, raw_dir)
    return rows.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        *RAW_FIELDS,
    )


def as_feed(spark: SparkSession, feed) -> DataFrame:
    """A feed DataFrame as given, or the records of a raw CSV folder path."""
    return raw_csv_records(spark, feed) if isinstance(feed, str) else feed

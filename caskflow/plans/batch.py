"""Batch jobs of the daily flow: clean the raw feed, stage and load it, refresh the table.

Every job writes with Spark's file committers, so a lost executor only
re-runs its tasks; loads record which staged file each row came from, so a
re-run never loads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskflow.operators._common import join_small
from caskflow.operators.cleaning import clean_sales
from caskflow.schema import CLEAN_COLUMNS, MEASURE_TYPE, clean_schema
from caskflow.sources import csv_io
from caskflow.sources.feed import as_feed, latest_deliveries, raw_records
from caskflow.sources.versions import publish

SOURCE_COL = "_source_file"
BAD_COL = "bad_record"


def preprocess_raw_feed(
    spark: SparkSession, raw_dir: str, out_dir: str, num_files: int = 1, measure_type: str = MEASURE_TYPE
) -> DataFrame:
    """Clean every record of the raw CSV folder and write it as quoted CSV.

    Reads all raw files with the nine-text-column schema, drops records with
    a NULL field, cleans the rest and replaces ``out_dir`` with
    ``num_files`` fully quoted CSV files (month as two digits).  Returns the
    rows read back from the written files.
    """
    cleaned = clean_sales(csv_io.csv_scan_quoted(spark, raw_dir), measure_type)
    csv_io.csv_sink_compacted(cleaned, out_dir, num_files=num_files)
    return csv_io.csv_scan_glob(spark, f"{out_dir.rstrip('/')}/*.csv", clean_schema(measure_type))


def stage_gzip(spark: SparkSession, processed_dir: str, staging_dir: str) -> str:
    """Rewrite processed CSV as load-ready gzip CSV (header, minimal quoting).

    Fields are carried as text, so a value that would not load stays visible
    in the staged file instead of being dropped here.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in CLEAN_COLUMNS])
    rows = csv_io.csv_scan_glob(spark, f"{processed_dir.rstrip('/')}/*.csv", text)
    csv_io.csv_sink_gzip(rows, staging_dir, pad_month=False)
    return staging_dir


def _loaded_files(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path).select(SOURCE_COL).distinct()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def load_staged(
    spark: SparkSession, staging_dir: str, table_path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Append staged CSV files to the typed table by position, keeping rejects.

    A record whose fields do not fit the types is stored with its text in
    ``bad_record`` and NULL values, so accepted plus rejected equals the
    records read.  Each row also names its staged file by content (number of
    records and sum of their hashes); files already in the table are skipped,
    so loading the same records again adds nothing, even if staged anew.  One append job writes both
    kinds of rows, so a failed load leaves nothing half-written.

    Returns the table's accepted rows.
    """
    schema = schema or clean_schema()
    rows = csv_io.load_skip_bad_rows(spark, staging_dir, schema, with_source=SOURCE_COL)
    records = F.sum(F.xxhash64(*[c for c in rows.columns if c != SOURCE_COL]).cast("decimal(38,0)"))
    contents = rows.groupBy(SOURCE_COL).agg(F.concat_ws(":", F.count(F.lit(1)), records).alias("_content"))
    rows = join_small(rows, contents, SOURCE_COL, "inner").withColumn(SOURCE_COL, F.col("_content")).drop("_content")
    done = _loaded_files(spark, table_path)
    if done is not None:
        rows = join_small(rows, done, SOURCE_COL, "left_anti")
    rows.write.mode("append").parquet(table_path)
    return accepted_rows(spark, table_path, schema)


def accepted_rows(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The loaded rows of a staged-load table, in the ten clean columns."""
    schema = schema or clean_schema()
    table = spark.read.parquet(table_path)
    return table.filter(F.col(BAD_COL).isNull()).select(*schema.fieldNames())


def rejected_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The rejected records of a staged-load table, with their source file and text."""
    return spark.read.parquet(table_path).filter(F.col(BAD_COL).isNotNull()).select(SOURCE_COL, BAD_COL)


def load_processed_to_table(
    spark: SparkSession, processed_dir: str, staging_dir: str, table_path: str
) -> DataFrame:
    """Stage processed CSV as gzip and append it to the typed table by position.

    A load is known by its content, so repeating it adds nothing.
    """
    stage_gzip(spark, processed_dir, staging_dir)
    return load_staged(spark, staging_dir, table_path)


def refresh_snapshot(
    spark: SparkSession, feed: DataFrame | str, table_path: str, measure_type: str = MEASURE_TYPE
) -> DataFrame:
    """Replace the stored sales table with the cleaned latest snapshot of the feed.

    ``feed`` is a DataFrame of feed records or the path of a raw CSV folder.

    For each file name only its latest delivery counts, so a resend replaces
    the file it repeats; repeats inside a file are kept.  The table is
    stored partitioned by year (NULL years in their own partition), and
    running the job twice gives the same table.  Returns the table read back.

    Each refresh writes a folder of its own under ``table_path`` and only then
    makes it the current one, so readers see the old or the new table and never
    a mixture.  Read it with :func:`caskflow.sources.csv_io.table_scan`.
    """
    table = clean_sales(raw_records(latest_deliveries(as_feed(spark, feed))), measure_type)
    # Rows are brought together by year before the write, and large years
    # split, so that files have a sensible size.
    publish(spark, table_path, table.hint("rebalance", F.col("year")).write.partitionBy("year").parquet)
    return csv_io.table_scan(spark, table_path, clean_schema(measure_type))

"""Incremental ingestion: append only newly arrived feed files to the sales table.

The feed is read as a Structured Streaming source of records (feed-table
Parquet files, or raw CSV files landing in a folder).  Each micro-batch
finds the feed files ``(file_name, delivered_at)`` it contains, keeps the first
delivery of each name, cleans those records and appends them.  Further parts
of that delivery are appended when they arrive; a resend under a known name
has another delivery time and is skipped, even if its content changed.

Exactly-once: the stream's checkpoint records which source files each
batch covered, and every batch writes its rows and its ledger of ingested
file names into partitions keyed by the batch id, replacing them if the
batch is re-run after a failure.  Stopping after any batch and starting
again therefore neither loses nor repeats a file.

Every so many batches their small files are merged into a folder of large
ones, each row once.  Readers go on with the old files until the merged ones are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.operators.cleaning import clean_sales
from caskflow.schema import FEED_FILE_KEY, FEED_SCHEMA, MEASURE_TYPE, RAW_FIELDS, RAW_SCHEMA, clean_schema
from caskflow.sources.csv_io import READ_OPTIONS
from caskflow.sources.versions import publish, published, read_or_none

BATCH_COL = "_batch_id"
COMPACT_EVERY = 100


def feed_record_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed records from Parquet files of the feed table.

    ``feed_path`` is a folder that new Parquet files arrive in, or a single
    Parquet file.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    path = feed_path.rstrip("/")
    if path.endswith(".parquet"):
        # A single file: as a one-name glob the source lists just that file
        # instead of treating the path as the folder to watch.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def raw_csv_stream(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed records from raw CSV files landing in ``raw_dir``.

    The file's path names it and its modification time is its delivery time.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).options(**READ_OPTIONS).option("multiLine", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(raw_dir)
    return rows.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        *RAW_FIELDS,
    )


def _merged(path: str) -> str:
    return f"{path.rstrip('/')}__merged"


def _batches_path(spark: SparkSession, path: str) -> str:
    """Where batches are written: a new folder after each merge."""
    merged = published(spark, _merged(path))
    return f"{_merged(path)}/after-{merged[-1].number}" if merged else path


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches of a table, merged or not; None if there is none yet."""
    merged = published(spark, _merged(path))
    recent = read_or_none(spark, _batches_path(spark, path))
    if not merged:
        return recent
    old = spark.read.parquet(*[entry.folder for entry in merged])
    return old if recent is None else old.unionByName(recent)


def merge_batches(spark: SparkSession, path: str, until: int | None = None) -> None:
    """Merge the files of all batches up to ``until`` that have not been merged yet.

    ``until`` is the last batch but one if it is not given, as the last one may
    be written again after a failure.  Don't call this while the stream is running;
    it merges by itself.  The small files stay where they were, unread.
    """
    recent = read_or_none(spark, _batches_path(spark, path))
    if recent is None:
        return
    if until is None:
        until = recent.agg(F.max(BATCH_COL)).first()[0] - 1
    done = recent.where(F.col(BATCH_COL) <= until)
    left = recent.where(F.col(BATCH_COL) > until)
    if done.isEmpty():
        return
    if not left.isEmpty():
        # Batches that stay single move along to the next folder.
        left.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(f"{_merged(path)}/after-{until}")
    publish(spark, _merged(path), done.hint("rebalance").write.parquet, number=until)


def _ingest_batch(table_path: str, ledger_path: str, measure_type: str, compact_every: int | None):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = published(spark, _merged(ledger_path))
        if compact_every and batch_id - (merged[-1].number if merged else -1) > compact_every:
            # All earlier batches are complete, as this one has begun.
            merge_batches(spark, table_path, batch_id - 1)
            merge_batches(spark, ledger_path, batch_id - 1)
        files = batch.select(*FEED_FILE_KEY).distinct()
        ledger = read_batches(spark, ledger_path)
        if ledger is None:
            known = files.select("file_name", F.col("delivered_at").alias("_first")).limit(0)
        else:
            known = ledger.filter(F.col(BATCH_COL) < batch_id).groupBy("file_name").agg(F.min("delivered_at").alias("_first"))
        # A delivery can be spread over several batches: its later parts carry
        # the delivery time that the ledger has for the name, a resend another.
        first = files.groupBy("file_name").agg(F.min("delivered_at").alias("_earliest"))
        new = (
            files.join(first, "file_name")
            .join(known, "file_name", "left")
            .filter(F.col("delivered_at") == F.coalesce("_first", "_earliest"))
            .select(*FEED_FILE_KEY)
        )
        # The new-file list is small (files, not records) and written first;
        # the records are kept with a semi-join against the stored list, whose
        # size Spark knows from its files.
        (
            new.withColumn(BATCH_COL, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(_batches_path(spark, ledger_path))
        )
        stored = read_or_none(spark, _batches_path(spark, ledger_path))
        if stored is None:
            return  # no file has arrived yet
        new_files = stored.filter(F.col(BATCH_COL) == batch_id).select(*FEED_FILE_KEY)
        rows = batch.join(new_files, FEED_FILE_KEY, "left_semi").select(*RAW_FIELDS)
        (
            clean_sales(rows, measure_type)
            .withColumn(BATCH_COL, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(_batches_path(spark, table_path))
        )

    return run


def ingested_table(spark: SparkSession, table_path: str, measure_type: str = MEASURE_TYPE) -> DataFrame:
    """The ingested sales table in its ten clean columns."""
    schema = clean_schema(measure_type)
    table = read_batches(spark, table_path)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.select(*schema.fieldNames())


def ingest_new_files(
    spark: SparkSession,
    records: DataFrame | str,
    table_path: str,
    checkpoint_path: str,
    measure_type: str = MEASURE_TYPE,
    ledger_path: str | None = None,
    every: str | None = None,
    compact_every: int | None = COMPACT_EVERY,
):
    """Clean and append the feed files that arrived since the last run.

    ``records`` is a streaming DataFrame of feed records (see
    :func:`feed_record_stream` and :func:`raw_csv_stream`) or the path of
    a folder that raw CSV files land in.

    By default it processes everything available now, then stops and
    returns the table; run it again (same ``checkpoint_path``) to pick up
    later files.  With ``every`` (e.g. ``"10 minutes"``) it keeps running,
    checking for new files at that interval, and returns the running
    :class:`~pyspark.sql.streaming.StreamingQuery`.

    After ``compact_every`` batches their files are merged (None: never).  Read
    the table with :func:`ingested_table`.
    """
    ledger_path = ledger_path or f"{table_path.rstrip('/')}__ingested_files"
    if isinstance(records, str):
        records = raw_csv_stream(spark, records)
    writer = records.writeStream.foreachBatch(_ingest_batch(table_path, ledger_path, measure_type, compact_every)).option(
        "checkpointLocation", checkpoint_path
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return ingested_table(spark, table_path, measure_type)

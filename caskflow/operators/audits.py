"""Data-quality audits of the raw feed: per-file counts and repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.casts import int_part, lower_trim_spaces, measure_value
from caskflow.schema import FEED_FILE_KEY, MEASURE_TYPE, RAW_FIELDS


def feed_quality_audit(feed: DataFrame, measure_type: str = MEASURE_TYPE) -> DataFrame:
    """Per delivered feed file: records read, records dropped, and unparseable values.

    ``n_dropped`` counts records with a NULL among the nine fields (the ones
    cleaning drops).  Among the rest, ``n_bad_period`` counts a year or
    month that does not cast or a month outside 1-12, ``n_bad_measure`` a
    measure that does not cast, ``n_blank_supplier`` a supplier that is
    empty after trimming.  Partial aggregation keeps a large file from
    landing in one task.
    """
    has_null = F.lit(False)
    for c in RAW_FIELDS:
        has_null = has_null | F.col(c).isNull()
    kept = ~has_null
    year, month = int_part("raw_year"), int_part("raw_month")
    bad_period = year.isNull() | month.isNull() | ~month.between(1, 12)
    bad_measure = F.lit(False)
    for c in ("raw_retail_sales", "raw_retail_transfers", "raw_warehouse_sales"):
        bad_measure = bad_measure | measure_value(c, measure_type).isNull()
    blank_supplier = lower_trim_spaces("raw_supplier") == ""
    return feed.groupBy(*FEED_FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(has_null).alias("n_dropped"),
        F.count_if(kept & bad_period).alias("n_bad_period"),
        F.count_if(kept & bad_measure).alias("n_bad_measure"),
        F.count_if(kept & blank_supplier).alias("n_blank_supplier"),
    )


# Bits that mark the hashes of repeated records: 16 MB, in rows of 4 KB.
MARKS = 1 << 27


def _marked(df: DataFrame, hashes: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``_h`` is in ``hashes``, and a few others.

    Each hash sets one of ``MARKS`` bits.  However many hashes there are, the
    bits are small enough for every task, so no row is moved.
    """
    slot = F.pmod("_h", F.lit(MARKS)) + 1
    bits = hashes.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket")
    return found.where(F.getbit(byte, (position % 8).cast("int")) == 1).drop("_bucket", "_bits")


def duplicate_feed_records(feed: DataFrame) -> DataFrame:
    """Raw records whose nine fields repeat exactly, with copy and file counts.

    Fields compare as stored (case and spaces count, NULL equals NULL).
    Most records are unique, so the job first finds candidate repeats by a
    64-bit hash of the nine fields, shuffling only the hash with map-side
    combining (a record copied into a third of the feed still moves one
    partial count per task).  Records without a candidate's mark are left
    out where they are read, so only few are moved however many candidates
    there are.  The rest are then grouped exactly by their fields; a hash
    collision or a shared mark merely adds a record, so the result is exact.
    """
    hashed = feed.withColumn("_h", F.xxhash64(*RAW_FIELDS))
    candidates = (
        hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= 2).select("_h")
    )
    records = _marked(hashed, candidates)
    per_file = records.groupBy(*RAW_FIELDS, *FEED_FILE_KEY).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_file.groupBy(*RAW_FIELDS)
        .agg(F.sum("c").cast("bigint").alias("n_copies"), F.count(F.lit(1)).alias("n_files"))
        .filter(F.col("n_copies") >= 2)
    )

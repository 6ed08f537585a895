"""What late files changed, and what can be saved of the records that cleaning drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.casts import lower_trim_spaces
from caskflow.operators._common import join_small
from caskflow.operators.cleaning import clean_columns, clean_sales
from caskflow.operators.items import CATALOG_TEXTS, item_catalog
from caskflow.schema import CLEAN_COLUMNS, FEED_FILE_KEY, FEED_RECORD_KEY, GAP_TYPE, RAW_FIELDS, TOTAL_TYPE
from caskflow.session import materialize
from caskflow.sources.feed import feed_files, latest_deliveries, raw_records


def sales_restatements(feed: DataFrame) -> DataFrame:
    """How each month's retail sales changed with every delivery that changed them.

    A delivery adds its own records and takes away those of the delivery of
    the same file that it replaces.  Both are summed per month first, so only
    one row per file and month is ordered in time.
    """
    table = feed.dropna(subset=RAW_FIELDS).select(*FEED_FILE_KEY, *clean_columns()).where("date is not null")
    contents = table.groupBy(*FEED_FILE_KEY, "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("retail_sales"), F.lit(0)).cast(TOTAL_TYPE).alias("s")
    )
    in_time = Window.partitionBy("file_name").orderBy("delivered_at")
    files = feed_files(feed).dropna().withColumn("replaced_at", F.lead("delivered_at").over(in_time))
    effects = join_small(contents, files, FEED_FILE_KEY, "inner").select(
        "year",
        "month",
        F.inline(
            F.array(
                F.struct(F.col("delivered_at").alias("at"), F.col("n").alias("n"), F.col("s").alias("s")),
                F.struct(F.col("replaced_at").alias("at"), (-F.col("n")).alias("n"), (-F.col("s")).alias("s")),
            )
        ),
    )
    changes = (
        effects.where("at is not null")
        .groupBy("year", "month", F.col("at").alias("delivered_at"))
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .where("n <> 0 or s <> 0")
    )
    so_far = Window.partitionBy("year", "month").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "year",
        "month",
        "delivered_at",
        F.sum("n").over(so_far).alias("n_rows"),
        F.sum("s").over(so_far).cast(TOTAL_TYPE).alias("retail_sales"),
        F.col("s").cast(GAP_TYPE).alias("change"),
    )


def recover_dropped_records(feed: DataFrame, aside_path: str) -> DataFrame:
    """Complete records that lack only a supplier, description or type from the item's other records.

    Of each file the latest delivery counts.  A missing field takes the value
    of :func:`item_catalog`; blank text is not missing.  Returns the completed
    records with the names of their ``filled`` columns.  All other records
    with a NULL field are written to the new folder ``aside_path`` unchanged.
    """
    snapshot = latest_deliveries(feed)
    catalog = item_catalog(clean_sales(raw_records(snapshot)))
    catalog = catalog.select(F.col("item_code").alias("_code"), F.struct(*CATALOG_TEXTS).alias("_known"))
    dropped = snapshot.where(" or ".join(f"{c} is null" for c in RAW_FIELDS))
    needed = [c for c in RAW_FIELDS if c not in {f"raw_{text}" for text in CATALOG_TEXTS}]
    complete = " and ".join(f"{c} is not null" for c in needed)
    candidates = dropped.where(complete)
    looked_up = materialize(candidates.join(catalog, lower_trim_spaces("raw_item_code") == F.col("_code"), "left"))
    has_all = F.lit(True)
    for text in CATALOG_TEXTS:
        has_all &= F.col(f"raw_{text}").isNotNull() | F.col(f"_known.{text}").isNotNull()
    columns = [*FEED_RECORD_KEY, *RAW_FIELDS]
    dropped.where(f"not ({complete})").select(*columns).union(looked_up.where(~has_all).select(*columns)).write.parquet(aside_path)
    in_order = [c for c in CLEAN_COLUMNS if c in CATALOG_TEXTS]
    filled = F.concat_ws(",", *[F.when(F.col(f"raw_{c}").isNull(), c) for c in in_order]).alias("filled")
    cleaned = looked_up.where(has_all).select(*FEED_RECORD_KEY, *clean_columns(), filled, "_known")
    return cleaned.withColumns({c: F.coalesce(c, f"_known.{c}") for c in CATALOG_TEXTS}).drop("_known")

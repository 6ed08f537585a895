"""What each delivery changes: rows of the sales table, and the summaries kept up to date with them.

A delivery adds the records of its files and withdraws those of the files
that it repeats.  The changed rows are stored once for each delivery; the
summaries are sums over rows, so the changes alone bring them up to date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskflow.operators._common import join_small
from caskflow.operators.cleaning import clean_columns, drop_null_rows
from caskflow.operators.summaries import SET_COLUMNS, SETS, bundle_of_groups, set_flag
from caskflow.schema import CLEAN_SCHEMA, FEED_FILE_KEY, MEASURES, RAW_FIELDS, TOTAL_TYPE
from caskflow.session import materialize
from caskflow.sources.feed import feed_files
from caskflow.sources.versions import publish, published

CHANGE_SCHEMA = "delivered_at timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA) + ", copies bigint"

# Running totals: retail sales, transfers, warehouse sales, rows with retail sales, rows.
TOTALS = ["r", "t", "w", "n_retail", "n_rows"]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    folders = [entry.folder for entry in published(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def stored_changes(spark: SparkSession, path: str) -> DataFrame:
    """All changes that :func:`store_changes` has stored."""
    return _read(spark, path, CHANGE_SCHEMA)


def store_changes(spark: SparkSession, feed: DataFrame, path: str, until: datetime | None = None) -> DataFrame:
    """Store the rows that each new delivery adds to the sales table or removes from it.

    The sales table holds the cleaned records of each file's latest delivery.
    Files delivered at one time are one delivery.  For each delivery later than
    the last stored one (and not after ``until``), and for each distinct table
    row of which it changes the number, ``copies`` is the number of rows to add,
    or negative the number to remove.  A resend without changes gives no row.
    Running again without new files stores nothing.  Returns all stored changes.
    """
    done = published(spark, path)
    by_name = Window.partitionBy("file_name").orderBy("delivered_at")
    files = feed_files(feed).withColumn("replaced_at", F.lead("delivered_at").over(by_name))
    effects = F.array(F.struct(F.col("delivered_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))
    effects = files.select(*FEED_FILE_KEY, F.inline(effects)).where("at is not null")
    if done:
        effects = effects.where(F.col("at") > F.lit(done[-1].until))
    if until:
        effects = effects.where(F.col("at") <= F.lit(until))
    effects = materialize(effects)
    span = effects.agg(F.min("delivered_at").alias("first"), F.max("at").alias("last")).first()
    if span.last is not None:
        # Only files delivered since the oldest one that is added or replaced are read.
        records = join_small(feed.where(F.col("delivered_at") >= F.lit(span.first)), effects, FEED_FILE_KEY, "inner")
        rows = drop_null_rows(records, RAW_FIELDS).select(F.col("at").alias("delivered_at"), "sign", *clean_columns())
        changes = rows.groupBy("delivered_at", *CLEAN_SCHEMA.fieldNames()).agg(F.sum("sign").alias("copies")).where("copies <> 0")
        publish(spark, path, changes.write.parquet, until=span.last)
    return stored_changes(spark, path)


# What names a group.  Sorts compare the description first, as it tells most groups apart.
KEY = ["item_description", "supplier", "month", "year", "item_type", "set_name"]

# ``is_last``: no later delivery of the same run changed the group.
TOTALS_SCHEMA = "delivered_at timestamp_ntz, set_name string, year int, month int, supplier string, item_type string, item_description string, " + (
    f"r {TOTAL_TYPE}, t {TOTAL_TYPE}, w {TOTAL_TYPE}, n_retail bigint, n_rows bigint, is_last boolean"
)


def _latest(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEY).agg(F.max_by(F.struct(*TOTALS), "delivered_at").alias("latest")).select(*KEY, "latest.*")


def _last_of_runs(totals: DataFrame) -> DataFrame:
    """The totals that can be a group's latest; those stored without the mark all can."""
    return totals.where(F.coalesce("is_last", F.lit(True)))


def _changes_of_groups(changes: DataFrame) -> DataFrame:
    """What each delivery adds to the totals of each group of the summaries.

    Descriptions are nearly as many as the rows.  The other groups are summed from
    one row for each supplier, type and month.
    """
    copies = F.col("copies").cast("decimal(10,0)")
    sums = [F.sum(F.col(m) * copies).alias(name) for m, name in zip(MEASURES, TOTALS)]
    sums += [F.sum(F.when(F.col("retail_sales").isNotNull(), F.col("copies"))).alias("n_retail"), F.sum("copies").alias("n_rows")]
    descriptions = changes.groupBy("delivered_at", "item_description").agg(*sums).withColumn("set_name", F.lit("description"))
    others = {name: columns for name, columns in SETS.items() if name != "description"}
    columns = [c for c in SET_COLUMNS if c != "item_description"]
    set_name = F.coalesce(*[F.when(set_flag(name), name) for name in others]).alias("set_name")
    fine = changes.groupBy("delivered_at", *columns).agg(*sums).withColumn("item_description", F.lit(None).cast("string"))
    grouped = fine.groupingSets([["delivered_at", *c] for c in others.values()], "delivered_at", *SET_COLUMNS).agg(*[F.sum(name).alias(name) for name in TOTALS], set_name)
    totals = [F.coalesce(name, F.lit(0)).cast(TOTAL_TYPE if name in TOTALS[:3] else "bigint").alias(name) for name in TOTALS]
    return grouped.unionByName(descriptions, allowMissingColumns=True).select("delivered_at", *KEY, *totals)


def summaries_as_of(spark: SparkSession, path: str, at: datetime | None = None) -> DataFrame:
    """The stored summaries as they were after the delivery at ``at`` (default: the last one), laid out as the summary bundle."""
    totals = _read(spark, path, TOTALS_SCHEMA)
    totals = totals.where(F.col("delivered_at") <= F.lit(at)) if at else _last_of_runs(totals)
    flags = {f"is_{name}": F.col("set_name") == name for name in SETS}
    mean = F.try_divide(F.col("r").cast("double"), F.col("n_retail"))
    groups = _latest(totals).where("n_rows > 0").withColumns({**flags, "avg_r": mean})
    return bundle_of_groups(groups).drop("amount", "period")


def update_summaries(spark: SparkSession, feed: DataFrame, changes_path: str, path: str, until: datetime | None = None) -> DataFrame:
    """Bring the nine stored summaries up to date with the deliveries that are new in the feed.

    The changes of each delivery are stored first (:func:`store_changes`).
    Of every group that a delivery changes, the new totals are stored under that
    delivery, so the summaries can be read as of any of them; a group without
    rows is no longer shown.  The work grows with what is new, not with
    the table.  A run that stops on the way, or runs again without new files,
    leaves nothing out and counts nothing twice.  Returns the summaries.
    """
    changes = store_changes(spark, feed, changes_path, until)
    covered, done = published(spark, changes_path), published(spark, path)
    if covered and (not done or done[-1].until < covered[-1].until):
        new = changes.where(F.col("delivered_at") > F.lit(done[-1].until)) if done else changes
        before = _latest(_last_of_runs(_read(spark, path, TOTALS_SCHEMA))).withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
        # Earlier totals come first, as their delivery is NULL here.
        in_order = Window.partitionBy(*KEY).orderBy("delivered_at")
        running = in_order.rowsBetween(Window.unboundedPreceding, 0)
        totals = _changes_of_groups(new).unionByName(before)
        is_last = F.lead(F.lit(True)).over(in_order).isNull().alias("is_last")
        totals = totals.select("delivered_at", *KEY, *[F.sum(name).over(running).alias(name) for name in TOTALS], is_last)
        totals = totals.where("delivered_at is not null").withColumns({name: F.col(name).cast(TOTAL_TYPE) for name in TOTALS[:3]})
        publish(spark, path, totals.write.parquet, until=covered[-1].until)
    return summaries_as_of(spark, path)

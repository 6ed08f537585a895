"""Small building blocks shared by the analytic operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.casts import month_index
from caskflow.session import materialize, work_dir


def with_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose group keys are all non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def dated(df: DataFrame) -> DataFrame:
    """Rows with a real first-of-month date, plus the month index ``p``.

    A NULL date means the year or month was unreadable or out of range; such
    rows would alias other months in month arithmetic, so time-series
    operators start from here.
    """
    return df.filter(F.col("date").isNotNull()).withColumn("p", month_index())


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate to every row of ``df``.

    ``totals`` must be an aggregate without grouping keys, so it has
    exactly one row; it is broadcast through an equi-join on a constant,
    which keeps ``df`` where it is instead of moving it to one task.
    """
    key = "__one"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(totals.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so nothing large moves; the
    numbering window then runs over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def join_small(big: DataFrame, small: DataFrame, on, how: str) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is computed once into the shared checkpoint folder and
    read back, so Spark knows its size in bytes: below the session's
    broadcast limit ``big`` stays where it is, beyond it both are shuffled.
    """
    path = f"{work_dir(big.sparkSession, 'join')}/side"
    small.write.parquet(path)
    return big.join(big.sparkSession.read.schema(small.schema).parquet(path), on, how)


def global_positions(df: DataFrame, value: str, tie: str, ranges: int = 64) -> DataFrame:
    """Rank and running total in the order (``value`` desc, ``tie`` asc), spread over tasks.

    Adds ``_rank`` (``rank()``: equal values share a rank, gaps follow) and
    ``_before`` (the sum of ``value`` over the rows strictly earlier in the
    order).  ``tie`` must be unique.  A sample of at most 16 rows per range
    gives the cuts, on value and tie together, so that many rows of equal
    value are spread as well.  Each range is ordered in its own task, and the
    counts and sums of the earlier ranges (one row per range) are added.
    """
    place = F.struct((-F.col(value)).alias("v"), F.col(tie).alias("t"))
    sample = df.select(place.alias("s")).orderBy(F.xxhash64("s")).limit(16 * ranges)
    cuts = sample.agg(F.array_sort(F.collect_list("s")).alias("_cuts")).select(
        F.filter("_cuts", lambda x, i: i % 16 == 15).alias("_cuts")
    )
    earlier_cuts = F.filter("_cuts", lambda x: x < place)
    assigned = materialize(attach_totals(df, cuts).withColumn("_b", F.size(earlier_cuts)).drop("_cuts"))
    per_value = assigned.groupBy("_b", value).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    per_range = per_value.groupBy("_b").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.max(value).alias("_first"), F.min(value).alias("_last"), F.min_by("_n", value).alias("_n_last")
    )
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # A value that earlier ranges end with has its first place there.
    begun = F.filter(F.collect_list(F.struct("_last", (F.col("_n1") - F.col("_n_last") + 1).alias("place"))).over(earlier), lambda x: x["_last"] == F.col("_first"))
    offsets = (
        per_range.withColumn("_n0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_s0", F.coalesce(F.sum("_s").over(earlier), F.lit(0)))
        .withColumn("_n1", F.col("_n0") + F.col("_n"))
        .withColumn("_begun", F.array_min(F.transform(begun, lambda x: x["place"])))
        .select("_b", "_n0", "_s0", "_first", "_begun")
    )
    in_range = Window.partitionBy("_b").orderBy(F.col(value).desc(), F.col(tie).asc())
    local_before = F.coalesce(F.sum(value).over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rank = F.col("_n0") + F.rank().over(Window.partitionBy("_b").orderBy(F.col(value).desc()))
    return materialize(
        assigned.join(F.broadcast(offsets), "_b")
        .withColumn("_rank", F.when(F.col(value) == F.col("_first"), F.coalesce("_begun", rank)).otherwise(rank).cast("bigint"))
        .withColumn("_before", F.col("_s0") + local_before)
        .drop("_b", "_n0", "_s0", "_first", "_begun")
    )

"""Exact versions of the findings people usually read off the summaries.

Shares, coverage, gaps in the calendar, spikes, negative values, channel
mix, supplier rankings and tiers.  As elsewhere, everything aggregates
first; one-row grand totals are broadcast instead of moving rows to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.stats import exact, safe_ratio, total
from caskflow.operators._common import attach_totals, dated, global_positions, top_k, with_keys
from caskflow.schema import MEASURES, TOTAL_TYPE
from caskflow.session import materialize


def _tot(c: str, alias: str | None = None):
    return total(c).cast(TOTAL_TYPE).alias(alias or c)


def _supplier_totals(df: DataFrame, measures: Sequence[str] = ("retail_sales",)) -> DataFrame:
    names = {"retail_sales": "total_retail_sales", "warehouse_sales": "total_warehouse_sales"}
    return (
        with_keys(df, ["supplier"])
        .groupBy("supplier")
        .agg(*[_tot(m, names[m]) for m in measures])
    )


def item_type_sales_share(df: DataFrame) -> DataFrame:
    """Each item type's percentage of total retail sales."""
    totals = materialize(with_keys(df, ["item_type"]).groupBy("item_type").agg(_tot("retail_sales", "total_retail_sales")))
    grand = totals.agg(F.sum("total_retail_sales").alias("_all"))
    return attach_totals(totals, grand).select(
        "item_type",
        "total_retail_sales",
        safe_ratio(F.col("total_retail_sales") * 100, F.col("_all")).alias("share_pct"),
    )


def year_coverage(df: DataFrame) -> DataFrame:
    """Per year: sales, rank, months observed, completeness, and sales per observed month."""
    per_month = dated(df).groupBy("year", "month").agg(_tot("retail_sales", "r"))
    per_year = per_month.groupBy("year").agg(
        F.sum("r").cast(TOTAL_TYPE).alias("total_retail_sales"),
        F.count(F.lit(1)).alias("months_observed"),
    )
    w = Window.orderBy(F.col("total_retail_sales").desc())
    return per_year.select(
        "year",
        "total_retail_sales",
        F.rank().over(w).cast("bigint").alias("sales_rank"),
        "months_observed",
        (F.col("months_observed") == 12).alias("complete_year"),
        safe_ratio("total_retail_sales", "months_observed").alias("retail_per_month"),
    )


def missing_months(df: DataFrame) -> DataFrame:
    """First-of-month dates between the first and last month with no rows.

    The calendar is generated from the one-row date range, and observed
    months (one row each) are removed with an anti-join.
    """
    observed = materialize(dated(df).select("date").distinct())
    span = observed.agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.count(F.lit(1)).alias("n"))
    calendar = span.filter(F.col("n") > 0).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("date")
    )
    return calendar.join(observed, "date", "left_anti").select(
        "date", F.year("date").alias("year"), F.month("date").alias("month")
    )


def peak_and_trough_months(df: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` strongest and ``k`` weakest year-months by retail sales."""
    monthly = materialize(dated(df).groupBy("year", "month").agg(_tot("retail_sales")))
    earlier = [F.col("year").asc(), F.col("month").asc()]
    peaks = top_k(monthly, k, [F.col("retail_sales").desc(), *earlier]).withColumn("label", F.lit("peak"))
    troughs = top_k(monthly, k, [F.col("retail_sales").asc(), *earlier]).withColumn("label", F.lit("trough"))
    cols = ["label", "rank", "year", "month", "retail_sales"]
    return peaks.select(*cols).unionByName(troughs.select(*cols))


def monthly_spikes(df: DataFrame, z: float = 2) -> DataFrame:
    """Months whose sales lie at least ``z`` sample deviations from the type's monthly mean."""
    monthly = with_keys(dated(df), ["item_type"]).groupBy("item_type", "year", "month").agg(_tot("retail_sales"))
    w = Window.partitionBy("item_type")
    n, total = F.count(F.lit(1)).over(w), F.sum("retail_sales").over(w)
    # Deviations times n, in cents, are whole numbers, so the limit is decided without rounding
    # unless their squares have more than 38 digits.
    whole = ((F.col("retail_sales") * n - total) * 100).cast("decimal(38,0)")
    limit = Decimal(str(z)) ** 2
    far = F.try_multiply(F.try_multiply("_d", "_d"), (F.col("_n") - 1).cast("decimal(10,0)")) >= F.try_multiply("_all", F.lit(limit))
    rounded = F.pow(F.col("_d").cast("double"), 2)
    stats = (
        monthly.withColumn("_n", n)
        .withColumn("mean", F.try_divide(total.cast("double"), n))
        .withColumn("stddev", F.stddev_samp(F.col("retail_sales").cast("double")).over(w))
        .withColumn("_d", whole)
        .withColumn("_all", F.try_sum(F.try_multiply("_d", "_d")).over(w))
        .withColumn("_far", F.coalesce(far, rounded * (F.col("_n") - 1) >= float(limit) * F.sum(rounded).over(w)))
    )
    return stats.filter("_far and stddev > 0 and coalesce(_all > 0, true)").select(
        "item_type",
        "year",
        "month",
        "retail_sales",
        "mean",
        "stddev",
        ((F.col("retail_sales").cast("double") - F.col("mean")) / F.col("stddev")).alias("z_score"),
    )


def negative_value_audit(df: DataFrame, by: str = "supplier") -> DataFrame:
    """Per key and measure with negative rows: their count and sum, and the net total.

    One grouped pass computes all three figures for all three measures;
    only the small result is unpivoted to one row per measure.
    """
    aggs = []
    for m in MEASURES:
        neg = F.col(m) < 0
        aggs += [
            F.count_if(neg).alias(f"{m}__n"),
            F.coalesce(F.sum(F.when(neg, F.col(m))), F.lit(0)).cast(TOTAL_TYPE).alias(f"{m}__neg"),
            _tot(m, f"{m}__net"),
        ]
    wide = with_keys(df, [by]).groupBy(by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__n").alias("n_negative"),
                F.col(f"{m}__neg").alias("negative_sum"),
                F.col(f"{m}__net").alias("net_total"),
            )
            for m in MEASURES
        ]
    )
    return (
        wide.select(by, F.explode(rows).alias("r"))
        .select(by, "r.*")
        .filter(F.col("n_negative") > 0)
    )


def channel_mix(df: DataFrame) -> DataFrame:
    """Per item type: retail share of retail plus warehouse sales, and a channel label."""
    t = (
        with_keys(df, ["item_type"])
        .groupBy("item_type")
        .agg(_tot("retail_sales"), _tot("warehouse_sales"))
        .withColumn("retail_share", safe_ratio("retail_sales", F.col("retail_sales") + F.col("warehouse_sales")))
    )
    retail, warehouse = F.col("retail_sales"), F.col("warehouse_sales")
    # With positive retail sales the share is negative if the sum is; else its
    # limits of 2/3 and 1/3 mean twice the other channel's sales.
    channel = (
        F.when(retail <= 0, "no-retail")
        .when(retail + warehouse == 0, "balanced")
        .when(retail + warehouse < 0, "warehouse-led")
        .when(retail >= 2 * warehouse, "retail-led")
        .when(2 * retail <= warehouse, "warehouse-led")
        .otherwise("balanced")
    )
    return t.withColumn("channel", channel)


def top_suppliers_by_channel(df: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` suppliers by retail sales and the top ``k`` by warehouse sales.

    Both totals are unpivoted to (channel, supplier, total) and ranked per
    channel with ``row_number() <= k``, which each task applies before the
    shuffle.
    """
    t = _supplier_totals(df, ("retail_sales", "warehouse_sales"))
    both = F.array(
        F.struct(F.lit("retail").alias("channel"), F.col("total_retail_sales").alias("total")),
        F.struct(F.lit("warehouse").alias("channel"), F.col("total_warehouse_sales").alias("total")),
    )
    long = t.select("supplier", F.explode(both).alias("e")).select("e.channel", "supplier", "e.total")
    w = Window.partitionBy("channel").orderBy(F.col("total").desc(), F.col("supplier").asc())
    return (
        long.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("channel", "rank", "supplier", "total")
    )


def warehouse_heavy_suppliers(df: DataFrame, ratio: float = 10) -> DataFrame:
    """Suppliers whose warehouse sales are positive and at least ``ratio`` times retail."""
    t = _supplier_totals(df, ("retail_sales", "warehouse_sales"))
    r = F.lit(ratio).cast("decimal(20,6)")
    return t.filter(
        (F.col("total_warehouse_sales") > 0)
        & (F.col("total_warehouse_sales") >= r * F.col("total_retail_sales"))
    ).withColumn("warehouse_to_retail", safe_ratio("total_warehouse_sales", "total_retail_sales"))


def low_volume_suppliers(df: DataFrame, max_share: float = 0.001) -> DataFrame:
    """Suppliers with less than ``max_share`` of total retail sales (zero and negative included)."""
    t = materialize(_supplier_totals(df))
    grand = t.agg(F.sum("total_retail_sales").alias("_all"))
    return (
        attach_totals(t, grand)
        .withColumn("share", safe_ratio("total_retail_sales", "_all"))
        .filter(
            F.when(F.col("_all") > 0, F.col("total_retail_sales") < exact(max_share) * F.col("_all").cast(TOTAL_TYPE))
            .when(F.col("_all") < 0, F.col("total_retail_sales") > exact(max_share) * F.col("_all").cast(TOTAL_TYPE))
        )
        .select("supplier", "total_retail_sales", "share")
    )


def placeholder_supplier_sales(df: DataFrame, names: Sequence[str] = ("default",)) -> DataFrame:
    """Rows and retail sales booked to placeholder suppliers, per item type.

    The supplier filter is pushed into the scan.
    """
    return (
        with_keys(df.filter(F.col("supplier").isin(*names)), ["item_type"])
        .groupBy("supplier", "item_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), _tot("retail_sales", "total_retail_sales"))
    )


def supplier_concentration(df: DataFrame, k: int = 10) -> DataFrame:
    """Share of total retail sales held by the top ``k`` suppliers (one row)."""
    t = materialize(_supplier_totals(df))
    top = top_k(t, k, [F.col("total_retail_sales").desc(), F.col("supplier").asc()]).agg(
        F.coalesce(F.sum("total_retail_sales"), F.lit(0)).cast(TOTAL_TYPE).alias("top_k_retail_sales")
    )
    grand = t.agg(F.coalesce(F.sum("total_retail_sales"), F.lit(0)).cast(TOTAL_TYPE).alias("total_retail_sales"))
    return attach_totals(top, grand).select(
        F.lit(k).cast("int").alias("k"),
        "top_k_retail_sales",
        "total_retail_sales",
        safe_ratio("top_k_retail_sales", "total_retail_sales").alias("top_k_share"),
    )


def supplier_abc_tiers(df: DataFrame, cuts: Sequence[float] = (0.80, 0.95)) -> DataFrame:
    """ABC tiers by the cumulative share of the suppliers ranked before each one.

    The running total is computed over value ranges of the supplier totals
    in separate tasks (:func:`caskflow.operators._common.global_positions`).
    """
    placed = global_positions(_supplier_totals(df), "total_retail_sales", "supplier")
    # The grand total comes from the placed rows (stored once), not the feed.
    grand = placed.agg(F.sum("total_retail_sales").alias("_all"))
    share = F.when(F.col("_all") > 0, safe_ratio(F.col("_before"), F.col("_all")))
    a_cut, b_cut = cuts
    before, everything = F.col("_before").cast(TOTAL_TYPE), F.col("_all").cast(TOTAL_TYPE)
    tier = F.when(
        everything > 0,
        F.when(before < exact(a_cut) * everything, "A").when(before < exact(b_cut) * everything, "B").otherwise("C"),
    )
    return (
        attach_totals(placed, grand)
        .withColumn("share_before", share)
        .withColumn("tier", tier)
        .select("supplier", "total_retail_sales", "share_before", "tier")
    )


def item_fragmentation(df: DataFrame, k: int = 5) -> DataFrame:
    """Per item type: number of item codes and the share held by its top ``k`` codes.

    The top ``k`` codes come from a ``row_number() <= k`` filter, which each
    task applies before the shuffle (a window group limit), so only ``k``
    rows per type and task move; counts and totals are a plain aggregate.
    """
    per_code = materialize(with_keys(df, ["item_type"]).groupBy("item_type", "item_code").agg(_tot("retail_sales", "r")))
    per_type = per_code.groupBy("item_type").agg(
        F.count("item_code").alias("n_item_codes"),
        F.sum("r").cast(TOTAL_TYPE).alias("total_retail_sales"),
    )
    w = Window.partitionBy("item_type").orderBy(F.col("r").desc(), F.col("item_code").asc())
    top = (
        per_code.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .groupBy("item_type")
        .agg(F.sum("r").alias("_top"))
    )
    return per_type.join(top, "item_type").select(
        "item_type",
        "n_item_codes",
        "total_retail_sales",
        safe_ratio("_top", "total_retail_sales").alias("top_k_share"),
    )


def item_supplier_shares(df: DataFrame, min_suppliers: int = 2) -> DataFrame:
    """Item codes sold by at least ``min_suppliers`` suppliers, with each one's share.

    One row per such item and supplier: the supplier's retail sales of the
    item, its share of the item's total (NULL when that is 0) and the
    item's number of suppliers.  The window runs over one row per item and
    supplier.
    """
    per_pair = with_keys(df, ["item_code", "supplier"]).groupBy("item_code", "supplier").agg(
        _tot("retail_sales")
    )
    w = Window.partitionBy("item_code")
    return (
        per_pair.withColumn("n_suppliers", F.count(F.lit(1)).over(w))
        .withColumn("_item_total", F.sum("retail_sales").over(w))
        .filter(F.col("n_suppliers") >= min_suppliers)
        .select(
            "item_code",
            "supplier",
            "retail_sales",
            safe_ratio("retail_sales", "_item_total").alias("share_of_item"),
            "n_suppliers",
        )
    )

"""Exact answers to the business questions asked about the sales table.

Every operator aggregates to the grain it needs (type, supplier, item or
month) before any window or join, so windows only ever see one row per
month, supplier or item, never raw rows.  Time-series operators work on
the dated rows (``caskflow.operators._common.dated``) and the month index
``p = year*12 + month - 1``; gaps in the calendar are handled with range
frames and joins on ``p``, never with ``lag``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.casts import month_index
from caskflow.functions.stats import exact, exact_mean, nonneg_zero, pearson, safe_ratio, slope_and_r2, total
from caskflow.operators._common import attach_totals, dated, global_positions, top_k, with_keys
from caskflow.schema import GAP_TYPE, TOTAL_TYPE
from caskflow.session import materialize


def _tot(c: str, alias: str | None = None):
    return total(c).cast(TOTAL_TYPE).alias(alias or c)


def _monthly(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sums of ``measures`` per ``keys`` and month over the dated rows.

    Rows are grouped by date alone, which names the month in a third of the space.
    """
    sums = with_keys(df, [*keys, "date"]).groupBy(*keys, "date").agg(*[_tot(m) for m in measures])
    months = sums.withColumns({"year": F.year("date"), "month": F.month("date")})
    return months.select(*keys, "year", "month", month_index().alias("p"), *measures)


def sales_by_type_and_year(df: DataFrame) -> DataFrame:
    """Total retail sales per item type and year."""
    return (
        with_keys(df, ["item_type", "year"])
        .groupBy("item_type", "year")
        .agg(_tot("retail_sales", "total_retail_sales"))
    )


def top_supplier_per_month(df: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """The supplier(s) with the highest retail sales in each month; ties all kept.

    With ``year`` and ``month`` given, only that month (the filters reach
    the scan, and prune partitions of a year-partitioned table).
    """
    src = df
    if year is not None:
        src = src.filter(F.col("year") == year)
    if month is not None:
        src = src.filter(F.col("month") == month)
    monthly = _monthly(src, ["supplier"], ["retail_sales"]).withColumnRenamed(
        "retail_sales", "total_retail_sales"
    )
    # rank() == 1 keeps every supplier tied at the top, and is planned as a
    # window group limit: each task forwards only its best suppliers per month.
    w = Window.partitionBy("year", "month").orderBy(F.col("total_retail_sales").desc())
    return (
        monthly.withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .select("year", "month", "supplier", "total_retail_sales")
    )


def channel_sales_over_time(df: DataFrame) -> DataFrame:
    """Retail and warehouse sales and their signed difference per type and month."""
    m = _monthly(df, ["item_type"], ["retail_sales", "warehouse_sales"])
    return m.select(
        "item_type",
        "year",
        "month",
        "retail_sales",
        "warehouse_sales",
        (F.col("retail_sales") - F.col("warehouse_sales")).cast(GAP_TYPE).alias("retail_minus_warehouse"),
    )


def top_items_per_year(df: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` descriptions by retail sales within each year, ranked 1..k.

    The ``row_number() <= k`` filter is planned as a window group limit,
    so each map task forwards at most ``k`` rows per year to the shuffle.
    """
    totals = (
        with_keys(df, ["year", "item_description"])
        .groupBy("year", "item_description")
        .agg(_tot("retail_sales", "total_retail_sales"))
    )
    w = Window.partitionBy("year").orderBy(F.col("total_retail_sales").desc(), F.col("item_description"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("year", "rank", "item_description", "total_retail_sales")
    )


def seasonal_trend_by_type(df: DataFrame) -> DataFrame:
    """Per item type and calendar month: total sales, years observed, sales per year."""
    per_year = (
        with_keys(dated(df), ["item_type"])
        .groupBy("item_type", "month", "year")
        .agg(_tot("retail_sales", "r"))
    )
    return (
        per_year.groupBy("item_type", "month")
        .agg(
            F.sum("r").cast(TOTAL_TYPE).alias("total_retail_sales"),
            F.count(F.lit(1)).alias("years_observed"),
        )
        .withColumn("retail_per_year", safe_ratio("total_retail_sales", "years_observed"))
    )


def supplier_comparison(df: DataFrame) -> DataFrame:
    """Per supplier: total, rank (ties share, gaps follow), gaps to leader and mean.

    The rank is computed over value ranges of the supplier totals in
    separate tasks (:func:`caskflow.operators._common.global_positions`).
    """
    totals = (
        with_keys(df, ["supplier"]).groupBy("supplier").agg(_tot("retail_sales", "total_retail_sales"))
    )
    ranked = global_positions(totals, "total_retail_sales", "supplier")
    # Leader and mean come from the ranked rows (stored once), not the feed.
    stats = ranked.agg(
        F.max("total_retail_sales").alias("_leader"),
        F.try_divide(F.sum("total_retail_sales").cast("double"), F.count(F.lit(1))).alias("_mean"),
    )
    return attach_totals(ranked, stats).select(
        "supplier",
        "total_retail_sales",
        F.col("_rank").alias("sales_rank"),
        (F.col("_leader") - F.col("total_retail_sales")).cast(GAP_TYPE).alias("gap_to_leader"),
        (F.col("total_retail_sales").cast("double") - F.col("_mean")).alias("gap_to_mean"),
    )


def avg_transfer_by_supplier_type(df: DataFrame) -> DataFrame:
    """Mean retail transfer per row for each supplier and item type."""
    return (
        with_keys(df, ["supplier", "item_type"])
        .groupBy("supplier", "item_type")
        .agg(exact_mean("retail_transfers").alias("avg_retail_transfers"))
    )


def volume_by_month_and_year(df: DataFrame) -> DataFrame:
    """Retail and warehouse sales per year-month, year subtotals and a grand total.

    ``level`` is the grouping id: 0 for a month, 1 for a year, 3 for the total.
    """
    return (
        dated(df)
        .rollup("year", "month")
        .agg(
            F.grouping_id().cast("bigint").alias("level"),
            _tot("retail_sales"),
            _tot("warehouse_sales"),
        )
        .select("year", "month", "level", "retail_sales", "warehouse_sales")
    )


def warehouse_retail_lag_correlation(df: DataFrame, max_lag: int = 3) -> DataFrame:
    """Per item type and lag ``k``: correlation of W(p) with R(p+k), and pair count.

    Positive ``k`` means warehouse sales lead.  Each monthly row is exploded
    into, for every lag, a warehouse entry at month ``p + k`` and a retail
    entry at month ``p``; grouping on (type, lag, month) pairs W(p) with
    R(p+k) where both months are present, so missing months pair with
    nothing.  One scan, no self-join.
    """
    monthly = _monthly(df, ["item_type"], ["retail_sales", "warehouse_sales"])
    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    entries = F.flatten(
        F.transform(
            lags,
            lambda k: F.array(
                F.struct(
                    k.alias("lag"),
                    (F.col("p") + k).alias("t"),
                    F.col("warehouse_sales").alias("w"),
                    F.lit(None).cast(TOTAL_TYPE).alias("r"),
                ),
                F.struct(
                    k.alias("lag"),
                    F.col("p").alias("t"),
                    F.lit(None).cast(TOTAL_TYPE).alias("w"),
                    F.col("retail_sales").alias("r"),
                ),
            ),
        )
    )
    sides = monthly.select("item_type", F.explode(entries).alias("e")).select("item_type", "e.*")
    pairs = sides.groupBy("item_type", "lag", "t").agg(F.max("w").alias("w"), F.max("r").alias("r"))
    matched = F.col("w").isNotNull() & F.col("r").isNotNull()
    return pairs.groupBy("item_type", "lag").agg(
        F.count(F.when(matched, 1)).alias("n_pairs"),
        pearson("w", "r").alias("correlation"),
    ).select("item_type", F.col("lag").cast("int"), "n_pairs", "correlation")


def retail_trend(df: DataFrame, months: int = 3) -> DataFrame:
    """Monthly retail sales, year-to-date sales, and a trailing mean of present months.

    The trailing mean ranges over ``p`` (not rows), so after a gap it
    averages fewer months instead of reaching back past the gap.
    """
    m = _monthly(df, [], ["retail_sales"])
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    trail = Window.orderBy("p").rangeBetween(-(months - 1), 0)
    return m.select(
        "year",
        "month",
        "retail_sales",
        F.sum("retail_sales").over(ytd).cast(TOTAL_TYPE).alias("ytd_retail_sales"),
        F.try_divide(
            F.sum("retail_sales").over(trail).cast("double"), F.count("retail_sales").over(trail)
        ).alias("trailing_avg"),
    )


def _growth(cur, prior):
    return nonneg_zero(F.try_divide((cur - prior).cast("double"), F.abs(prior).cast("double")))


def item_growth_rates(df: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year retail growth per item code.

    The prior value is the item's sum at exactly ``p-1`` or ``p-12`` (a
    one-month range frame), NULL when that month is absent or zero.
    """
    m = _monthly(df, ["item_code"], ["retail_sales"])
    base = Window.partitionBy("item_code").orderBy("p")
    prev = F.max("retail_sales").over(base.rangeBetween(-1, -1))
    prev_year = F.max("retail_sales").over(base.rangeBetween(-12, -12))
    return m.select(
        "item_code",
        "year",
        "month",
        "retail_sales",
        _growth(F.col("retail_sales"), prev).alias("mom_growth"),
        _growth(F.col("retail_sales"), prev_year).alias("yoy_growth"),
    )


def peak_month_for_most_items(df: DataFrame) -> DataFrame:
    """Count, per calendar month, the item codes whose best month it is.

    An item's score in month ``m`` is its sales in ``m`` over the number of
    years the table covers ``m``; the peak is the best score (ties to the
    smaller month) and items whose best score is not positive are left out.
    Both the scores and the coverage come from one (item, month, year)
    aggregate; the coverage table has at most twelve rows and is broadcast.
    """
    base = materialize(with_keys(dated(df), ["item_code"]).groupBy("item_code", "month", "year").agg(_tot("retail_sales", "r")))
    coverage = (
        base.groupBy("month", "year")
        .agg(F.sum("r").alias("_r"))
        .groupBy("month")
        .agg(F.count(F.when(F.col("_r").isNotNull(), 1)).alias("coverage"))
    )
    item_month = base.groupBy("item_code", "month").agg(F.sum("r").alias("r"))
    # A month is observed in at most 9,999 years, so scores that differ do so within these 12 decimal places.
    score = F.col("r").cast("decimal(26,2)") / F.col("coverage").cast("decimal(9,0)")
    scored = item_month.join(F.broadcast(coverage), "month").select("item_code", score.alias("score"), (-F.col("month")).alias("minus_month"))
    peaks = scored.groupBy("item_code").agg(F.max(F.struct("score", "minus_month")).alias("_best")).filter("_best.score > 0")
    peaks = peaks.select((-F.col("_best.minus_month")).alias("month"))
    return peaks.groupBy("month").agg(F.count(F.lit(1)).alias("n_items"))


def seasonal_index_by_type(df: DataFrame) -> DataFrame:
    """Sales per observed year over the type's mean across its present months.

    Whether that mean is 0 is decided exactly, by bringing the months' sums to
    the smallest number of years that all their numbers of years divide.
    """
    w = Window.partitionBy("item_type")
    s = seasonal_trend_by_type(df).withColumn("_years", F.array_distinct(F.collect_list("years_observed").over(w)))
    common = """aggregate(_years, 1L, (all, years) ->
        all * element_at(filter(sequence(1L, years), k -> all * k % years = 0), 1))"""
    scaled = F.col("total_retail_sales").cast("decimal(25,2)") * F.expr(f"{common} div years_observed").cast("decimal(12,0)")
    some = F.sum(scaled).over(w) != 0
    return s.select(
        "item_type",
        "month",
        "retail_per_year",
        F.when(some, F.try_divide(F.col("retail_per_year"), F.avg("retail_per_year").over(w))).alias("seasonal_index"),
    )


def avg_sales_by_description(df: DataFrame) -> DataFrame:
    """Mean retail sales per row for each item description."""
    return (
        with_keys(df, ["item_description"])
        .groupBy("item_description")
        .agg(exact_mean("retail_sales").alias("avg_retail_sales"))
    )


def top_item_code(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` item codes with the most retail sales, with their supplier counts.

    Two-level aggregate (item and supplier, then item) instead of a
    distinct count, so a hot supplier is combined map-side.
    """
    per_supplier = (
        with_keys(df, ["item_code"]).groupBy("item_code", "supplier").agg(_tot("retail_sales", "r"))
    )
    per_item = per_supplier.groupBy("item_code").agg(
        F.sum("r").cast(TOTAL_TYPE).alias("total_retail_sales"),
        F.count("supplier").alias("n_suppliers"),
    )
    order = [F.col("total_retail_sales").desc(), F.col("item_code").asc()]
    return top_k(per_item, k, order).select("rank", "item_code", "total_retail_sales", "n_suppliers")


def top_items_by_transfers(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` descriptions with the highest total retail transfers."""
    totals = (
        with_keys(df, ["item_description"])
        .groupBy("item_description")
        .agg(_tot("retail_transfers", "total_retail_transfers"))
    )
    order = [F.col("total_retail_transfers").desc(), F.col("item_description").asc()]
    return top_k(totals, k, order).select("rank", "item_description", "total_retail_transfers")


def item_channel_discrepancy(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` item codes with the largest ``abs(retail - warehouse)``, signed gap kept."""
    totals = (
        with_keys(df, ["item_code"])
        .groupBy("item_code")
        .agg(_tot("retail_sales", "total_retail_sales"), _tot("warehouse_sales", "total_warehouse_sales"))
        .withColumn("gap", (F.col("total_retail_sales") - F.col("total_warehouse_sales")).cast(GAP_TYPE))
    )
    order = [F.abs("gap").desc(), F.col("item_code").asc()]
    return top_k(totals, k, order).select(
        "rank", "item_code", "total_retail_sales", "total_warehouse_sales", "gap"
    )


def item_type_frequency(df: DataFrame) -> DataFrame:
    """Rows, share of rows and distinct item codes per item type."""
    per_code = (
        with_keys(df, ["item_type"]).groupBy("item_type", "item_code").agg(F.count(F.lit(1)).alias("n"))
    )
    per_type = per_code.groupBy("item_type").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("item_code").alias("n_item_codes")
    )
    per_type = materialize(per_type)
    grand = per_type.agg(F.sum("n_rows").alias("_all"))
    return attach_totals(per_type, grand).select(
        "item_type", "n_rows", safe_ratio("n_rows", "_all").alias("row_share"), "n_item_codes"
    )


def _supplier_totals(df: DataFrame) -> DataFrame:
    return with_keys(df, ["supplier"]).groupBy("supplier").agg(_tot("retail_sales", "total_retail_sales"))


def top_supplier(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` suppliers with the most retail sales."""
    order = [F.col("total_retail_sales").desc(), F.col("supplier").asc()]
    return top_k(_supplier_totals(df), k, order).select("rank", "supplier", "total_retail_sales")


def supplier_sales_share(df: DataFrame) -> DataFrame:
    """Each supplier's percentage of total retail sales (retail only)."""
    totals = materialize(_supplier_totals(df))
    grand = totals.agg(F.sum("total_retail_sales").alias("_all"))
    return attach_totals(totals, grand).select(
        "supplier",
        "total_retail_sales",
        safe_ratio(F.col("total_retail_sales") * 100, F.col("_all")).alias("share_pct"),
    )


def steady_transfer_low_retail(
    df: DataFrame, min_active: float = 0.75, max_ratio: float = 0.25
) -> DataFrame:
    """Suppliers that transfer stock in most months while selling little at retail.

    Kept when monthly transfers are positive in at least ``min_active`` of
    the table's observed months, total transfers are positive, and total
    retail is at most ``max_ratio`` times total transfers.
    """
    monthly = materialize(_monthly(df, ["supplier"], ["retail_transfers", "retail_sales"]))
    per_month = monthly.groupBy("p").agg(F.sum("retail_transfers").alias("_t"), F.sum("retail_sales").alias("_r"))
    n_months = per_month.agg(
        F.count(F.when(F.col("_t").isNotNull() | F.col("_r").isNotNull(), 1)).alias("n_months")
    )
    per_supplier = monthly.groupBy("supplier").agg(
        F.count_if(F.col("retail_transfers") > 0).alias("active_months"),
        F.sum("retail_transfers").cast(TOTAL_TYPE).alias("total_retail_transfers"),
        F.sum("retail_sales").cast(TOTAL_TYPE).alias("total_retail_sales"),
    )
    return (
        attach_totals(per_supplier, n_months)
        .filter(
            (F.col("active_months") >= exact(min_active) * F.col("n_months"))
            & (F.col("total_retail_transfers") > 0)
            & (F.col("total_retail_sales") <= exact(max_ratio) * F.col("total_retail_transfers"))
        )
        .select(
            "supplier",
            "active_months",
            safe_ratio("active_months", "n_months").alias("active_share"),
            "total_retail_transfers",
            "total_retail_sales",
            safe_ratio("total_retail_sales", "total_retail_transfers").alias("retail_to_transfer"),
        )
    )


def supplier_monthly_trend(df: DataFrame) -> DataFrame:
    """Monthly retail and warehouse sales per supplier with its linear retail trend.

    ``slope`` and ``r_squared`` are the least-squares fit of monthly retail
    sales on ``p`` over the supplier's present months, computed as window
    aggregates over one row per supplier-month.
    """
    m = _monthly(df, ["supplier"], ["retail_sales", "warehouse_sales"])
    slope, r2 = slope_and_r2("p", "retail_sales", Window.partitionBy("supplier"))
    return m.select(
        "supplier",
        "year",
        "month",
        "retail_sales",
        "warehouse_sales",
        slope.alias("slope"),
        r2.alias("r_squared"),
    )


def supplier_yearly_growth(df: DataFrame) -> DataFrame:
    """Per supplier and year: retail sales and growth over exactly the year before.

    Growth is ``(sales - prior) / abs(prior)`` with the prior taken from the
    previous calendar year only (a one-year range frame), NULL when that
    year has no rows or sums to 0.  Windows run over one row per supplier
    and year.
    """
    per_year = with_keys(dated(df), ["supplier"]).groupBy("supplier", "year").agg(_tot("retail_sales"))
    prior = F.max("retail_sales").over(Window.partitionBy("supplier").orderBy("year").rangeBetween(-1, -1))
    return per_year.select(
        "supplier",
        "year",
        "retail_sales",
        prior.alias("prior_year_retail_sales"),
        _growth(F.col("retail_sales"), prior).alias("yoy_growth"),
    )


def item_seasonal_profile(df: DataFrame) -> DataFrame:
    """Per item code and calendar month: retail sales and share of the item's total."""
    per_month = (
        with_keys(dated(df), ["item_code"])
        .groupBy("item_code", "month")
        .agg(_tot("retail_sales"))
    )
    w = Window.partitionBy("item_code")
    return per_month.select(
        "item_code",
        "month",
        "retail_sales",
        safe_ratio(F.col("retail_sales"), F.sum("retail_sales").over(w)).alias("share_of_item"),
    )


def item_transfer_warehouse_correlation(df: DataFrame, min_periods: int = 3) -> DataFrame:
    """Per item code: correlation of monthly transfers with monthly warehouse sales."""
    m = _monthly(df, ["item_code"], ["retail_transfers", "warehouse_sales"])
    return m.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("n_months"),
        pearson("retail_transfers", "warehouse_sales", min_pairs=min_periods).alias("correlation"),
    )


def warehouse_uplift_after_threshold(
    df: DataFrame, threshold: float = 75, min_uplift: float = 0.2, min_periods: int = 3
) -> DataFrame:
    """Items whose warehouse sales rise after retail sales first reach ``threshold``.

    ``p0`` is the item's first month with retail at or above the threshold;
    the mean monthly warehouse sales strictly after it are compared with
    the mean strictly before.  An effect size, not a significance test.
    """
    m = _monthly(df, ["item_code"], ["retail_sales", "warehouse_sales"])
    thr = F.lit(threshold).cast("decimal(28,2)")
    w = Window.partitionBy("item_code")
    marked = m.withColumn("p0", F.min(F.when(F.col("retail_sales") >= thr, F.col("p"))).over(w)).filter(
        F.col("p0").isNotNull()
    )
    before = F.col("p") < F.col("p0")
    after = F.col("p") > F.col("p0")
    per_item = marked.groupBy("item_code", "p0").agg(
        F.count_if(before).alias("months_before"),
        F.count_if(after).alias("months_after"),
        F.sum(F.when(before, F.col("warehouse_sales"))).alias("_wb"),
        F.sum(F.when(after, F.col("warehouse_sales"))).alias("_wa"),
    )
    mean_before = F.try_divide(F.col("_wb").cast("double"), F.col("months_before"))
    mean_after = F.try_divide(F.col("_wa").cast("double"), F.col("months_after"))
    # mean_after / mean_before - 1 >= min_uplift, without dividing.
    before_sum, after_sum = F.col("_wb").cast("decimal(20,2)"), F.col("_wa").cast("decimal(20,2)")
    needed = before_sum * F.col("months_after").cast("decimal(6,0)") * (exact(min_uplift) + 1)
    enough = (before_sum > 0) & (after_sum * F.col("months_before").cast("decimal(6,0)") >= needed)
    out = per_item.select(
        "item_code",
        F.floor(F.col("p0") / 12).cast("int").alias("threshold_year"),
        (F.col("p0") % 12 + 1).cast("int").alias("threshold_month"),
        "months_before",
        "months_after",
        mean_before.alias("mean_warehouse_before"),
        mean_after.alias("mean_warehouse_after"),
        enough.alias("_enough"),
    ).withColumn("uplift", F.try_divide(F.col("mean_warehouse_after"), F.col("mean_warehouse_before")) - 1)
    return out.filter(
        (F.col("months_before") >= min_periods)
        & (F.col("months_after") >= min_periods)
        & F.col("_enough")
    ).drop("_enough")


def yearly_totals(df: DataFrame) -> DataFrame:
    """Retail sales, warehouse sales and retail transfers per year."""
    return (
        with_keys(df, ["year"])
        .groupBy("year")
        .agg(_tot("retail_sales"), _tot("warehouse_sales"), _tot("retail_transfers"))
    )


QUARTILES = (0.25, 0.5, 0.75)


def _range_number(value: Column, bounds: list[float], first: int = 0) -> Column:
    """How many of the ascending ``bounds`` are below the value, found by halving them."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    above = _range_number(value, bounds[half + 1 :], first + half + 1)
    return F.when(value > bounds[half], above).otherwise(_range_number(value, bounds[:half], first))


def sales_distribution(
    df: DataFrame, exact: bool = True, buckets: int = 64
) -> DataFrame:
    """Distribution of retail sales per (item type, supplier).

    Count, min, quartiles, max, mean and sample deviation.  The quartiles
    interpolate linearly between the sorted values at position ``(n-1)*q``.
    With ``exact=False`` they come from a fixed-size sketch instead
    (:func:`sales_distribution_approx`).

    One scan reduces the rows to ``(group, value, count)``, from which all
    else is derived.  The values are cut into ``buckets`` ranges that hold about
    equal numbers of these counts, so that no task sorts a whole group.  Sums
    per range give the group's figures and each range's starting position, and
    the running count inside it gives every value's exact positions.
    """
    if not exact:
        return sales_distribution_approx(df)
    keys = ["item_type", "supplier"]
    rows = with_keys(df, keys + ["retail_sales"]).select(*keys, F.col("retail_sales").alias("v"))
    counts = materialize(rows.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = counts.agg(F.percentile_approx(F.col("v").cast("double"), shares, 10 * buckets)).first()[0]
    in_range = counts.withColumn("b", _range_number(F.col("v").cast("double"), sorted(set(bounds or []))))
    amount = F.col("v").cast("decimal(20,2)") * F.col("c").cast("decimal(17,0)")
    per_range = in_range.groupBy(*keys, "b").agg(
        F.sum("c").alias("bn"), F.min("v").alias("bmin"), F.max("v").alias("bmax"), F.sum(amount).alias("bsum")
    )
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_range.select(
        *keys,
        "b",
        F.sum("bn").over(group).alias("n"),
        F.min("bmin").over(group).alias("min"),
        F.max("bmax").over(group).alias("max"),
        F.try_divide(F.sum("bsum").over(group).cast("double"), F.sum("bn").over(group)).alias("mean"),
        F.coalesce(F.sum("bn").over(earlier), F.lit(0)).alias("base"),
    )
    running = Window.partitionBy(*keys, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        in_range.withColumn("_place", F.sum("c").over(running))
        .join(ranges, keys + ["b"])
        .withColumn("hi_idx", F.col("base") + F.col("_place"))
        .withColumn("lo_idx", F.col("hi_idx") - F.col("c"))
    )
    picks = []
    for i, q in enumerate(QUARTILES):
        pos = (F.col("n") - 1) * F.lit(q)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("lo_idx") <= idx) & (idx < F.col("hi_idx"))
            picks.append(F.max(F.when(hit, F.col("v").cast("double"))).alias(f"q{i}_{side}"))
    spread = F.sum(F.col("c") * F.pow(F.col("v").cast("double") - F.col("mean"), 2))
    stats = ["n", "min", "max", "mean"]
    out = ranked.groupBy(*keys, *stats).agg(*picks, F.sqrt(F.try_divide(spread, F.max("n") - 1)).alias("stddev"))
    quart = []
    for i, (q, name) in enumerate(zip(QUARTILES, ("q1", "median", "q3"))):
        pos = (F.col("n") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"q{i}_lo"), F.col(f"q{i}_hi")
        quart.append((lo + (hi - lo) * frac).alias(name))
    return out.select(*keys, "n", "min", *quart, "max", "mean", "stddev")


def sales_distribution_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The same distribution with approximate quartiles for very large groups.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory
    does not grow with the group; each quartile is a value of the group
    whose rank is within ``n / accuracy`` of the exact one.
    """
    keys = ["item_type", "supplier"]
    rows = with_keys(df, keys + ["retail_sales"])
    q = F.percentile_approx(F.col("retail_sales").cast("double"), list(QUARTILES), accuracy)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("retail_sales").alias("min"),
        q.alias("_q"),
        F.max("retail_sales").alias("max"),
        exact_mean("retail_sales").alias("mean"),
        F.stddev_samp(F.col("retail_sales").cast("double")).alias("stddev"),
    ).select(
        *keys,
        "n",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
        "mean",
        "stddev",
    )

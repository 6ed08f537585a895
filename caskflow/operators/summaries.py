"""The nine standard sales summaries, their combined bundle, and table samples.

Each summary is one grouped aggregate over the cleaned sales table.
Rows whose group key is NULL are left out, sums ignore NULL values and are
0 when nothing is summed, and means are exact sums over counts.
:func:`summary_bundle` computes all nine from one scan with grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskflow.functions.stats import exact_mean, total
from caskflow.operators._common import top_k, with_keys
from caskflow.schema import TOTAL_TYPE
from caskflow.session import materialize

SECTIONS = [
    "total_retail_sales_by_item_type",
    "total_retail_sales_by_year",
    "top_5_items_by_sales",
    "monthly_sales_trend",
    "retail_sales_by_supplier",
    "retail_transfers_by_item_type",
    "warehouse_vs_retail_sales",
    "seasonal_trends",
    "supplier_performance",
]


def _sum_by(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    aggs = [total(src).cast(TOTAL_TYPE).alias(dst) for dst, src in measures.items()]
    return with_keys(df, keys).groupBy(*keys).agg(*aggs)


def total_retail_sales_by_item_type(df: DataFrame) -> DataFrame:
    """Total retail sales per item type."""
    return _sum_by(df, ["item_type"], {"total_retail_sales": "retail_sales"})


def total_retail_sales_by_year(df: DataFrame) -> DataFrame:
    """Total retail sales per year (rows with an unreadable month included)."""
    return _sum_by(df, ["year"], {"total_retail_sales": "retail_sales"})


def monthly_sales_trend(df: DataFrame) -> DataFrame:
    """Total retail sales per observed (year, month); absent months are absent."""
    return _sum_by(df, ["year", "month"], {"total_retail_sales": "retail_sales"})


def retail_sales_by_supplier(df: DataFrame) -> DataFrame:
    """Total retail sales per supplier, placeholders and blanks included."""
    return _sum_by(df, ["supplier"], {"total_retail_sales": "retail_sales"})


def retail_transfers_by_item_type(df: DataFrame) -> DataFrame:
    """Total retail transfers per item type, negative values included."""
    return _sum_by(df, ["item_type"], {"total_retail_transfers": "retail_transfers"})


def warehouse_vs_retail_sales(df: DataFrame) -> DataFrame:
    """Warehouse and retail sales totals side by side per item type."""
    return _sum_by(
        df,
        ["item_type"],
        {"total_warehouse_sales": "warehouse_sales", "total_retail_sales": "retail_sales"},
    )


def seasonal_trends(df: DataFrame) -> DataFrame:
    """Mean retail sales per row for each calendar month, years pooled."""
    return (
        with_keys(df, ["month"])
        .groupBy("month")
        .agg(exact_mean("retail_sales").alias("avg_retail_sales"))
    )


def supplier_performance(df: DataFrame) -> DataFrame:
    """Retail and warehouse sales totals per supplier."""
    return _sum_by(
        df,
        ["supplier"],
        {"total_retail_sales": "retail_sales", "total_warehouse_sales": "warehouse_sales"},
    )


def top_5_items_by_sales(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` descriptions with the largest retail totals.

    Item codes sharing a description merge; ties go to the description
    first in code-point order.
    """
    totals = _sum_by(df, ["item_description"], {"total_retail_sales": "retail_sales"})
    order = [F.col("total_retail_sales").desc(), F.col("item_description").asc()]
    return top_k(totals, k, order).select("rank", "item_description", "total_retail_sales")


def table_profile(df: DataFrame) -> DataFrame:
    """One row: the row count (repeats counted) and the ordered column names."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "columns", F.array(*[F.lit(c) for c in df.columns])
    )


def head_sample(df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


# Grouping sets of the bundle and the sections each one feeds.
SET_COLUMNS = ["item_type", "year", "month", "supplier", "item_description"]
SETS = {
    "type": ["item_type"],
    "year": ["year"],
    "description": ["item_description"],
    "year_month": ["year", "month"],
    "supplier": ["supplier"],
    "month": ["month"],
}


def set_flag(name: str):
    """Whether a row of the grouping sets belongs to the named one."""
    cols = SETS[name]
    cond = F.lit(True)
    for c in SET_COLUMNS:
        cond = cond & (F.grouping(c) == (0 if c in cols else 1))
    return cond


def _entry(section: str, key, measure: str, value, exact: bool = True):
    return F.struct(
        F.lit(section).alias("section"),
        key.cast("string").alias("key"),
        F.lit(measure).alias("measure"),
        value.cast("double").alias("value"),
        (value if exact else F.lit(None)).cast(TOTAL_TYPE).alias("amount"),
    )


def summary_bundle(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All nine summaries as long rows ``(section, key, measure, value, rank)``.

    ``by`` adds segment columns, giving one bundle per segment.  See
    :func:`bundle_with_amounts` for how the bundle is computed.
    """
    return bundle_with_amounts(df, by).drop("amount", "period")


def bundle_with_amounts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The summary bundle plus ``amount``, each sum as an exact decimal, and ``period`` (year, month).

    One scan feeds six grouping sets (type, year, description, year-month,
    supplier, month) through a single Expand and one shuffle of partial
    aggregates, stored once.  ``by`` adds segment columns to every set, giving one
    bundle per segment.  ``rank`` is the top-5 rank in the
    ``top_5_items_by_sales`` section and NULL elsewhere.
    """
    by = list(by)
    # Segment columns are copied, as they can also be columns of the summaries.
    segment = [f"_segment_{c}" for c in by]
    sets = [segment + cols for cols in SETS.values()]
    grouped = materialize(
        with_keys(df, by).withColumns({own: F.col(c) for own, c in zip(segment, by)})
        .groupingSets(sets, *(segment + SET_COLUMNS))
        .agg(
            total("retail_sales").cast(TOTAL_TYPE).alias("r"),
            total("retail_transfers").cast(TOTAL_TYPE).alias("t"),
            total("warehouse_sales").cast(TOTAL_TYPE).alias("w"),
            exact_mean("retail_sales").alias("avg_r"),
            *[set_flag(name).alias(f"is_{name}") for name in SETS],
        )
    )
    return bundle_of_groups(grouped, by)


def bundle_of_groups(grouped: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The bundle of sums that are already grouped.

    ``grouped`` has the columns of the grouping sets, for each set a flag
    ``is_<set>``, the sums ``r``, ``t`` and ``w`` of the three measures and
    ``avg_r``, the mean of retail sales.  Segment columns are named
    ``_segment_<column>``.
    """
    segment = [f"_segment_{c}" for c in by]
    month_key = F.format_string("%d-%02d", F.col("year"), F.col("month"))
    entries = F.array(
        F.when(
            F.col("is_type") & F.col("item_type").isNotNull(),
            F.array(
                _entry(SECTIONS[0], F.col("item_type"), "retail_sales", F.col("r")),
                _entry(SECTIONS[5], F.col("item_type"), "retail_transfers", F.col("t")),
                _entry(SECTIONS[6], F.col("item_type"), "warehouse_sales", F.col("w")),
                _entry(SECTIONS[6], F.col("item_type"), "retail_sales", F.col("r")),
            ),
        ),
        F.when(
            F.col("is_year") & F.col("year").isNotNull(),
            F.array(_entry(SECTIONS[1], F.col("year"), "retail_sales", F.col("r"))),
        ),
        F.when(
            F.col("is_description") & F.col("item_description").isNotNull(),
            F.array(_entry(SECTIONS[2], F.col("item_description"), "retail_sales", F.col("r"))),
        ),
        F.when(
            F.col("is_year_month") & F.col("year").isNotNull() & F.col("month").isNotNull(),
            F.array(_entry(SECTIONS[3], month_key, "retail_sales", F.col("r"))),
        ),
        F.when(
            F.col("is_supplier") & F.col("supplier").isNotNull(),
            F.array(
                _entry(SECTIONS[4], F.col("supplier"), "retail_sales", F.col("r")),
                _entry(SECTIONS[8], F.col("supplier"), "retail_sales", F.col("r")),
                _entry(SECTIONS[8], F.col("supplier"), "warehouse_sales", F.col("w")),
            ),
        ),
        F.when(
            F.col("is_month") & F.col("month").isNotNull(),
            F.array(_entry(SECTIONS[7], F.col("month"), "avg_retail_sales", F.col("avg_r"), exact=False)),
        ),
    )
    long = grouped.select(
        *[F.col(own).alias(c) for own, c in zip(segment, by)],
        F.struct("year", "month").alias("period"),
        F.explode(F.flatten(F.filter(entries, lambda e: e.isNotNull()))).alias("e"),
    ).select(*by, "period", "e.*")
    # Only descriptions are ranked; each task passes on its first five at most.
    w = Window.partitionBy(*by).orderBy(F.col("amount").desc(), F.col("key").asc())
    columns = [*by, "section", "key", "measure", "value", "amount", "rank", "period"]
    is_top = F.col("section") == SECTIONS[2]
    top = long.filter(is_top).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 5)
    top = top.withColumn("rank", F.col("rank").cast("bigint"))
    rest = long.filter(~is_top).withColumn("rank", F.lit(None).cast("bigint"))
    return rest.select(*columns).union(top.select(*columns))

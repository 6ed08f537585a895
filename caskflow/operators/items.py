"""Tables about items: their catalog, what drives yearly changes, and sales forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.operators._common import dated, join_small
from caskflow.schema import GAP_TYPE, TOTAL_TYPE
from caskflow.session import materialize

CATALOG_TEXTS = ("item_description", "item_type", "supplier")


def _retail(rows: Column | None = None) -> Column:
    """Summed retail sales, 0.00 if there are none, of all rows or of those where ``rows`` holds."""
    value = F.col("retail_sales") if rows is None else F.when(rows, F.col("retail_sales"))
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def item_catalog(df: DataFrame) -> DataFrame:
    """One description, type and supplier per item code, with its first and last month.

    Each of the three is the value that most of the code's rows have, blank
    text left out; ties go to the smallest value, and a code with only blank
    text has NULL.  Rows are counted by combination of values before anything
    else, so a code with very many rows is combined inside each task.
    """
    combined = df.groupBy("item_code", *CATALOG_TEXTS).agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CATALOG_TEXTS])
    values = (
        combined.select("item_code", "n", "first", "last", F.inline(fields))
        .groupBy("item_code", "field", "value")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    )

    def given(field: str) -> Column:
        return (F.col("field") == field) & (F.col("value") != "")

    def commonest(field: str) -> Column:
        return F.min(F.when(given(field), F.struct(-F.col("n"), F.col("value"))))["value"].alias(field)

    return values.groupBy("item_code").agg(
        *[commonest(c) for c in CATALOG_TEXTS],
        F.count_if(given("item_description")).alias("n_descriptions"),
        F.count_if(given("supplier")).alias("n_suppliers"),
        F.min("first").alias("first_month"),
        F.max("last").alias("last_month"),
    )


def yearly_change_drivers(df: DataFrame) -> DataFrame:
    """Each year's change in retail sales, split into new, lost and continuing items.

    A year is compared with the one before over the calendar months in which
    both have rows, so a partly reported year is compared fairly.
    """
    cells = materialize(dated(df).groupBy("year", "month", "item_type", "item_code").agg(_retail().alias("retail_sales")))
    months = cells.select("year", "month").distinct()
    shared = months.join(months.select((F.col("year") + 1).alias("year"), "month"), ["year", "month"])
    # Each cell takes part in its own year's comparison and in the next year's.
    sides = cells.withColumn("later", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "year", F.when(F.col("later"), F.col("year")).otherwise(F.col("year") + 1)
    )
    items = join_small(sides, shared, ["year", "month"], "left_semi").groupBy("year", "item_type", "item_code").agg(
        F.when(F.every("later"), "new").when(F.some("later"), "continuing").otherwise("lost").alias("driver"),
        _retail(~F.col("later")).alias("prior"),
        _retail(F.col("later")).alias("retail_sales"),
    )
    return (
        items.groupBy("year", "item_type", "driver")
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum("prior").cast(TOTAL_TYPE).alias("prior_sales"), _retail().alias("retail_sales"))
        .withColumn("change", (F.col("retail_sales") - F.col("prior_sales")).cast(GAP_TYPE))
    )


# Ways to forecast an item from its latest months with sales figures: the mean
# or the median of so many of them. The mean of one repeats the latest sales.
FORECASTS = (("mean", 1), ("mean", 3), ("mean", 6), ("mean", 12), ("mean", 24), ("median", 3), ("median", 6), ("median", 12), ("median", 24))
HORIZON = 3
# Earlier spans of so many months on which a method is chosen.
SPANS = 3


def _forecasts(histories: DataFrame) -> DataFrame:
    """Add the array ``by_method``, one forecast for each entry of FORECASTS, from an item's ``months``, latest first."""
    longest = max(months for _, months in FORECASTS)
    recent = histories.withColumn("recent", F.transform(F.slice("months", 1, longest), lambda s: s["sales"].cast("double")))

    def forecast(kind: str, months: int) -> Column:
        part = F.slice("recent", 1, months)
        if kind == "median":
            part = F.array_sort(part)
            middle = F.floor((F.size(part) - 1) / 2).cast("int") + 1
            part = F.slice(part, middle, F.when(F.size(part) % 2 == 0, 2).otherwise(1))
        return F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / F.size(part)

    return recent.withColumn("by_method", F.array(*[forecast(*method) for method in FORECASTS])).drop("recent")


def _backtest(histories: DataFrame, held: list[int]) -> DataFrame:
    """Forecasts of the ``held`` months from the months before them, for items that have rows in both."""
    both = histories.select(
        "item_code",
        F.filter("months", lambda s: s["p"].isin(held)).alias("actual"),
        F.filter("months", lambda s: s["p"] < min(held)).alias("months"),
    )
    both = both.where(F.col("item_code").isNotNull() & (F.size("actual") > 0) & (F.size("months") > 0))
    return _forecasts(both).select("item_code", F.inline("actual"), "by_method")


def _errors(tested: DataFrame) -> list[float]:
    """Sum of absolute errors of each method."""
    errors = [F.sum(F.abs(F.col("by_method")[i] - F.col("sales").cast("double"))) for i in range(len(FORECASTS))]
    return [error or 0.0 for error in tested.agg(*errors).first()]


def _best_method(windows: list[list[float]]) -> int:
    """Position of the method with the smallest errors among those that beat repeating the latest sales in every window.

    Without one, or without windows, the latest sales are repeated (the first method).
    """
    better = [i for i in range(1, len(FORECASTS)) if windows and all(errors[i] < errors[0] for errors in windows)]
    return min(better, key=lambda i: sum(errors[i] for errors in windows), default=0)


def forecast_item_sales(df: DataFrame) -> DataFrame:
    """Retail sales of each item for the next three months, and how well past months were forecast.

    ``forecast`` rows cover the three calendar months after the table's last
    one.  ``backtest`` rows forecast the last three months with data from the
    months before them.  The method is chosen on up to three spans of three
    months before those to be forecast, so no month helps to choose its own
    forecast; unless another did better in each of them, it repeats the latest sales.  Months without rows are unknown, not zero.  An
    item's history is one number a month, so it fits in one row, and no forecast
    has to bring an item's months together again.
    """
    monthly = dated(df).groupBy("item_code", "p").agg(_retail().alias("sales"))
    latest_first = F.sort_array(F.collect_list(F.struct("p", "sales")), asc=False)
    histories = materialize(monthly.groupBy("item_code").agg(latest_first.alias("months")))
    known_months = histories.select(F.explode("months.p").alias("p"))
    months = [r.p for r in known_months.distinct().orderBy(F.desc("p")).limit((SPANS + 1) * HORIZON).collect()]
    spans = [months[i : i + HORIZON] for i in range(0, len(months), HORIZON)]
    tested = materialize(_backtest(histories, spans[0])) if len(spans) > 1 else None
    # The oldest months have none before them to forecast from.
    known = known_months.agg(F.min("p")).first()[0]
    errors = [_errors(tested if i == 0 else _backtest(histories, span)) for i, span in enumerate(spans) if min(span) > known]
    method_for_held, method = _best_method(errors[1:]), _best_method(errors[:SPANS])
    ahead = [months[0] + i for i in range(1, HORIZON + 1)] if months else []
    result = _forecasts(histories).select(
        "item_code",
        F.explode(F.array(*[F.lit(p) for p in ahead]).cast("array<bigint>")).alias("p"),
        F.lit("forecast").alias("kind"),
        F.col("by_method")[method].alias("forecast"),
        F.lit(None).cast(TOTAL_TYPE).alias("actual"),
    )
    if tested is not None:
        result = result.union(
            tested.select("item_code", "p", F.lit("backtest"), F.col("by_method")[method_for_held], "sales")
        )
    return result.select(
        "item_code",
        F.floor(F.col("p") / 12).cast("int").alias("year"),
        (F.col("p") % 12 + 1).cast("int").alias("month"),
        "kind",
        "forecast",
        "actual",
    )

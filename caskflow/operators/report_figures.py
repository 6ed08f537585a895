"""Sales figures that written reports state, checked against the sales records.

A stated figure is one line of a report, such as
``- Retail sales of supplier **Acme** in 2019-03: $1,204.50``.  It may be
rounded, and given in thousands (``$1.2K``) or millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.casts import lower_trim_spaces, month_text
from caskflow.operators._common import join_small
from caskflow.operators.cleaning import clean_columns, drop_null_rows
from caskflow.schema import MEASURES, RAW_FIELDS, TOTAL_TYPE
from caskflow.session import materialize

FIGURE = r"^\s*[-*]\s+(Retail sales|Retail transfers|Warehouse sales) of (supplier|item type|item code) \*\*(.*)\*\* in (all years|\d{4}|\d{4}-\d{2}): (-?\$?-?[\d,]*\.?\d+)([KM]?)\s*$"
ALL_YEARS = "all years"
SUBJECTS = {"supplier": "supplier", "item type": "item_type", "item code": "item_code"}
CELL = ["subject", "name", "period", "measure"]


def stated_figures(reports: DataFrame) -> DataFrame:
    """Every figure that the reports state, one row for each line: what it is about, its text, value and precision.

    ``reports`` has ``report_id`` and ``report``.  ``unit`` is the value of the
    last digit given, so a rounded figure lies within half of it.  Lines
    are numbered from 1; lines of another form state no figure.
    """
    lines = reports.select("report_id", F.posexplode(F.split("report", r"\r?\n")).alias("line_no", "line")).where(F.col("line").rlike(FIGURE))

    def part(i: int):
        return F.regexp_extract("line", FIGURE, i)

    factor = F.when(part(6) == "K", 1_000).when(part(6) == "M", 1_000_000).otherwise(1).cast("decimal(7,0)")
    digits = F.regexp_replace(part(5), r"[$,]", "")
    decimals = F.length(F.regexp_extract(digits, r"\.(\d+)$", 1))
    return lines.select(
        "report_id",
        (F.col("line_no") + 1).alias("line_no"),
        part(2).alias("subject"),
        lower_trim_spaces(part(3)).alias("name"),
        part(4).alias("period"),
        F.replace(F.lower(part(1)), F.lit(" "), F.lit("_")).alias("measure"),
        F.concat(part(5), part(6)).alias("stated"),
        (digits.try_cast("decimal(24,6)") * factor).cast(TOTAL_TYPE).alias("stated_value"),
        (factor.cast("double") / F.pow(F.lit(10.0), decimals)).cast("decimal(16,6)").alias("unit"),
    )


def wrong_figures(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """The stated figures that the sales records don't bear out, with the right ones.

    ``feed`` holds the raw records that count, with their ``file_name``; the
    folder of a file names its district.  A figure is right if the actual total
    rounds to it.  ``finding`` tells what is wrong with the others:
    ``unknown name`` (no record has it), ``no sales then`` (none in that
    period), ``one district`` (the total of ``district`` alone) or ``wrong value``.
    """
    figures = materialize(stated_figures(reports))
    district = F.regexp_extract("file_name", "^(.*)/[^/]*$", 1).alias("district")
    rows = drop_null_rows(feed, RAW_FIELDS).select(district, *clean_columns())
    # Combined to months first, so that a name with very many rows is added up inside each task.
    named = F.array(*[F.struct(F.lit(subject).alias("subject"), F.col(column).alias("name")) for subject, column in SUBJECTS.items()])
    asked = figures.select("subject", "name").distinct()
    monthly = join_small(rows.select("district", "year", "month", *MEASURES, F.inline(named)), asked, ["subject", "name"], "left_semi")
    monthly = monthly.groupBy("district", "subject", "name", "year", "month").agg(*[F.sum(m).alias(m) for m in MEASURES])
    periods = F.array(F.lit(ALL_YEARS), F.col("year").cast("string"), F.concat_ws("-", F.col("year").cast("string"), month_text("month")))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    spread = monthly.withColumn("period", F.explode(F.array_distinct(periods))).select("district", "subject", "name", "period", F.inline(values))
    by_district = materialize(spread.groupBy("district", *CELL).agg(F.coalesce(F.sum("value"), F.lit(0)).cast(TOTAL_TYPE).alias("value")))
    totals = by_district.groupBy(*CELL).agg(F.sum("value").cast(TOTAL_TYPE).alias("actual_value"))

    def rounds_to(value: str):
        return 2 * F.abs(F.col(value) - F.col("stated_value")) <= F.col("unit")

    wrong = materialize(figures.join(totals, CELL, "left").where(F.col("actual_value").isNull() | ~rounds_to("actual_value")))
    place = ["report_id", "line_no"]
    single = wrong.join(by_district, CELL).where(rounds_to("value")).groupBy(*place).agg(F.min("district").alias("district"))
    known = totals.select("subject", "name").distinct().withColumn("known", F.lit(True))
    finding = (
        F.when(F.col("known").isNull(), "unknown name")
        .when(F.col("actual_value").isNull(), "no sales then")
        .when(F.col("district").isNotNull(), "one district")
        .otherwise("wrong value")
    )
    found = wrong.join(single, place, "left").join(known, ["subject", "name"], "left")
    return found.select(*place, *CELL, "stated", "stated_value", "actual_value", finding.alias("finding"), "district")

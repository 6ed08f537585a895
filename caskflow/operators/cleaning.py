"""Cleaning: raw feed text to the typed ten-column sales table.

Every step is a narrow projection or filter, so the whole chain compiles
into one whole-stage-codegen stage with the scan: no shuffle, no Python.
Raw frames use the ``raw_*`` names of :data:`caskflow.schema.RAW_FIELDS`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.functions.casts import (
    first_of_month,
    int_part,
    lower_trim_spaces,
    measure_value,
    month_text,
    period_text,
)
from caskflow.schema import MEASURE_TYPE, RAW_FIELDS, RAW_TO_CLEAN

RAW_TEXT = {
    "raw_supplier": "supplier",
    "raw_item_code": "item_code",
    "raw_item_description": "item_description",
    "raw_item_type": "item_type",
}
RAW_PERIOD = {"raw_year": "year", "raw_month": "month"}
RAW_MEASURES = {
    "raw_retail_sales": "retail_sales",
    "raw_retail_transfers": "retail_transfers",
    "raw_warehouse_sales": "warehouse_sales",
}


def drop_null_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (default: the nine raw fields).

    Runs before any trimming or casting, so a field of spaces keeps its row.
    """
    cols = list(subset) if subset is not None else [c for c in RAW_FIELDS if c in df.columns]
    return df.dropna(how="any", subset=cols or None)


def cast_text(df: DataFrame, cols: Mapping[str, str] | None = None) -> DataFrame:
    """Cast text columns to STRING under new names (a no-op on CSV text)."""
    cols = cols or {"raw_item_description": "item_description"}
    return df.withColumns({dst: F.col(src).cast("string") for src, dst in cols.items()})


def cast_period(df: DataFrame, cols: Mapping[str, str] | None = None) -> DataFrame:
    """Integer year and month from their raw text (integer part, truncated)."""
    cols = cols or RAW_PERIOD
    return df.withColumns({dst: int_part(src) for src, dst in cols.items()})


def cast_measures(
    df: DataFrame, measure_type: str = MEASURE_TYPE, cols: Mapping[str, str] | None = None
) -> DataFrame:
    """The three measures as exact decimals (or ``double``) from their raw text."""
    cols = cols or RAW_MEASURES
    return df.withColumns({dst: measure_value(src, measure_type) for src, dst in cols.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename the nine raw fields to their clean names; other columns pass through."""
    mapping = mapping or RAW_TO_CLEAN
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def normalize_text(df: DataFrame, cols: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case and strip end spaces of the four text columns."""
    cols = cols or RAW_TEXT
    return df.withColumns({dst: lower_trim_spaces(src) for src, dst in cols.items()})


def zero_pad_month(df: DataFrame, month: str = "month", out: str = "month_text") -> DataFrame:
    """Add the month as text padded to two digits (NULL stays NULL)."""
    return df.withColumn(out, month_text(month))


def period_string(
    df: DataFrame, year: str = "year", month: str = "month", out: str = "period"
) -> DataFrame:
    """Add ``yyyy-MM-01`` built from year and padded month."""
    return df.withColumn(out, period_text(year, month))


def month_start_date(
    df: DataFrame, year: str = "year", month: str = "month", out: str = "date"
) -> DataFrame:
    """Add the first-of-month date; impossible periods give NULL, never an error."""
    return df.withColumn(out, first_of_month(year, month))


def clean_columns(measure_type: str = MEASURE_TYPE) -> list:
    """The ten clean columns as expressions over the nine raw fields."""
    year = int_part("raw_year")
    month = int_part("raw_month")
    return [
        year.alias("year"),
        month.alias("month"),
        lower_trim_spaces("raw_supplier").alias("supplier"),
        lower_trim_spaces("raw_item_code").alias("item_code"),
        lower_trim_spaces(F.col("raw_item_description").cast("string")).alias("item_description"),
        lower_trim_spaces("raw_item_type").alias("item_type"),
        measure_value("raw_retail_sales", measure_type).alias("retail_sales"),
        measure_value("raw_retail_transfers", measure_type).alias("retail_transfers"),
        measure_value("raw_warehouse_sales", measure_type).alias("warehouse_sales"),
        first_of_month(year, month).alias("date"),
    ]


def clean_sales(raw: DataFrame, measure_type: str = MEASURE_TYPE) -> DataFrame:
    """Raw feed records to the typed sales table.

    Drops records with a NULL field (before any trimming), then lower-cases
    and trims the text, casts period and measures, and adds the month's
    first day.  Repeats are kept; values that fail to cast become NULL and
    their rows stay.  One filter and one projection, fused with the scan.
    """
    return drop_null_rows(raw, RAW_FIELDS).select(*clean_columns(measure_type))

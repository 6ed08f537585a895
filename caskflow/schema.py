"""Column names and types of the raw feed and of the cleaned sales table."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Header fields of a feed CSV file, in file order.
CSV_HEADER = [
    "YEAR",
    "MONTH",
    "SUPPLIER",
    "ITEM CODE",
    "ITEM DESCRIPTION",
    "ITEM TYPE",
    "RETAIL SALES",
    "RETAIL TRANSFERS",
    "WAREHOUSE SALES",
]

# The nine raw text fields as stored in the feed table, in header order.
RAW_FIELDS = [
    "raw_year",
    "raw_month",
    "raw_supplier",
    "raw_item_code",
    "raw_item_description",
    "raw_item_type",
    "raw_retail_sales",
    "raw_retail_transfers",
    "raw_warehouse_sales",
]

# Clean names of the nine fields, in the same order.
CLEAN_FIELDS = [
    "year",
    "month",
    "supplier",
    "item_code",
    "item_description",
    "item_type",
    "retail_sales",
    "retail_transfers",
    "warehouse_sales",
]

RAW_TO_CLEAN = dict(zip(RAW_FIELDS, CLEAN_FIELDS))

TEXT_COLUMNS = ["supplier", "item_code", "item_description", "item_type"]
MEASURES = ["retail_sales", "retail_transfers", "warehouse_sales"]

# Identity of one delivered feed file and of one record inside it.
FEED_FILE_KEY = ["file_name", "delivered_at"]
FEED_RECORD_KEY = ["file_name", "delivered_at", "line_no"]

MEASURE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
GAP_TYPE = "decimal(29,2)"

CLEAN_COLUMNS = CLEAN_FIELDS + ["date"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
    + list(RAW_SCHEMA.fields)
)


def measure_data_type(measure_type: str = MEASURE_TYPE) -> T.DataType:
    """Spark type of a measure column: ``decimal(p,s)`` or ``double``."""
    m = re.fullmatch(r"\s*decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)\s*", measure_type, re.I)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    if measure_type.strip().lower() == "double":
        return T.DoubleType()
    raise ValueError(f"unsupported measure type: {measure_type!r}")


def clean_schema(measure_type: str = MEASURE_TYPE) -> T.StructType:
    """The ten-column schema of the cleaned sales table."""
    measure = measure_data_type(measure_type)
    return T.StructType(
        [
            T.StructField("year", T.IntegerType(), True),
            T.StructField("month", T.IntegerType(), True),
            T.StructField("supplier", T.StringType(), True),
            T.StructField("item_code", T.StringType(), True),
            T.StructField("item_description", T.StringType(), True),
            T.StructField("item_type", T.StringType(), True),
            T.StructField("retail_sales", measure, True),
            T.StructField("retail_transfers", measure, True),
            T.StructField("warehouse_sales", measure, True),
            T.StructField("date", T.DateType(), True),
        ]
    )


CLEAN_SCHEMA = clean_schema()


# Typed columns of an uploaded feed file loaded by position (no date column).
UPLOAD_SCHEMA = T.StructType(CLEAN_SCHEMA.fields[:9])

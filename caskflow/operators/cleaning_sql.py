"""SQL statements (DuckDB dialect) for the cleaning steps.

These state, independently of the DataFrame code, what the cleaning
operators compute over a ``sales_feed`` view; the tests compare the two.
``SALES_CTES`` defines ``c`` (the cleaned table) and ``v`` (its dated rows
with the month index ``p``) for the other SQL statements to build on.
"""

from __future__ import annotations

RAW_NINE = [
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

KEY = "file_name, delivered_at, line_no"


def int_part_sql(col: str) -> str:
    return rf"TRY_CAST(regexp_extract(trim({col}, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)"


def measure_sql(col: str) -> str:
    t = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


def text_sql(col: str) -> str:
    return f"trim(lower({col}), ' ')"


def date_sql(year: str, month: str) -> str:
    return f"CASE WHEN {month} BETWEEN 1 AND 12 AND {year} BETWEEN 1 AND 9999 THEN make_date({year}, {month}, 1) END"


def month_text_sql(month: str) -> str:
    return f"CASE WHEN {month} IS NOT NULL THEN printf('%02d', {month}) END"


NOT_NULL_NINE = " AND ".join(f"{c} IS NOT NULL" for c in RAW_NINE)

CLEAN_SELECT = f"""
    SELECT year, month, supplier, item_code, item_description, item_type,
           retail_sales, retail_transfers, warehouse_sales,
           {date_sql('year', 'month')} AS date
    FROM (
      SELECT {int_part_sql('raw_year')} AS year,
             {int_part_sql('raw_month')} AS month,
             {text_sql('raw_supplier')} AS supplier,
             {text_sql('raw_item_code')} AS item_code,
             {text_sql('CAST(raw_item_description AS VARCHAR)')} AS item_description,
             {text_sql('raw_item_type')} AS item_type,
             {measure_sql('raw_retail_sales')} AS retail_sales,
             {measure_sql('raw_retail_transfers')} AS retail_transfers,
             {measure_sql('raw_warehouse_sales')} AS warehouse_sales
      FROM {{source}}
      WHERE {NOT_NULL_NINE}
    )"""

# The cleaned table ``c`` and its dated rows ``v`` over the whole feed.
SALES_CTES = f"""WITH c AS ({CLEAN_SELECT.format(source='sales_feed')}),
v AS (SELECT *, CAST(year AS BIGINT) * 12 + month - 1 AS p FROM c WHERE date IS NOT NULL)
"""

CLEAN_SALES_SQL = SALES_CTES + "SELECT * FROM c"

DROP_NULL_ROWS_SQL = f"SELECT * FROM sales_feed WHERE {NOT_NULL_NINE}"

CAST_TEXT_SQL = f"SELECT {KEY}, CAST(raw_item_description AS VARCHAR) AS item_description FROM sales_feed"

CAST_PERIOD_SQL = (
    f"SELECT {KEY}, {int_part_sql('raw_year')} AS year, {int_part_sql('raw_month')} AS month FROM sales_feed"
)

CAST_MEASURES_SQL = f"""SELECT {KEY},
  {measure_sql('raw_retail_sales')} AS retail_sales,
  {measure_sql('raw_retail_transfers')} AS retail_transfers,
  {measure_sql('raw_warehouse_sales')} AS warehouse_sales
FROM sales_feed"""

RENAME_COLUMNS_SQL = f"""SELECT {KEY}, raw_year AS year, raw_month AS month, raw_supplier AS supplier,
  raw_item_code AS item_code, raw_item_description AS item_description, raw_item_type AS item_type,
  raw_retail_sales AS retail_sales, raw_retail_transfers AS retail_transfers,
  raw_warehouse_sales AS warehouse_sales
FROM sales_feed"""

NORMALIZE_TEXT_SQL = f"""SELECT {KEY}, {text_sql('raw_supplier')} AS supplier, {text_sql('raw_item_code')} AS item_code,
  {text_sql('raw_item_description')} AS item_description, {text_sql('raw_item_type')} AS item_type
FROM sales_feed"""

_PERIOD = f"SELECT {KEY}, {int_part_sql('raw_year')} AS year, {int_part_sql('raw_month')} AS month FROM sales_feed"

ZERO_PAD_MONTH_SQL = f"SELECT {KEY}, {month_text_sql('month')} AS month_text FROM ({_PERIOD})"

PERIOD_STRING_SQL = f"""SELECT {KEY},
  CASE WHEN year IS NOT NULL AND month IS NOT NULL
       THEN CAST(year AS VARCHAR) || '-' || printf('%02d', month) || '-01' END AS period
FROM ({_PERIOD})"""

MONTH_START_DATE_SQL = f"SELECT {KEY}, {date_sql('year', 'month')} AS date FROM ({_PERIOD})"


def clean_rows_sql(source: str) -> str:
    """The cleaned rows of any relation with the nine raw fields."""
    return CLEAN_SELECT.format(source=source)


# Latest delivery of each file name: what a snapshot refresh stores.
LATEST_DELIVERIES_SQL = """(SELECT f.* FROM sales_feed f
   JOIN (SELECT file_name, max(delivered_at) AS delivered_at FROM sales_feed GROUP BY file_name) l
   USING (file_name, delivered_at))"""

# First delivery of each file name: what incremental ingestion keeps.
FIRST_DELIVERIES_SQL = """(SELECT f.* FROM sales_feed f
   JOIN (SELECT file_name, min(delivered_at) AS delivered_at FROM sales_feed GROUP BY file_name) l
   USING (file_name, delivered_at))"""

REFRESHED_TABLE_SQL = clean_rows_sql(LATEST_DELIVERIES_SQL)

INGESTED_TABLE_SQL = clean_rows_sql(FIRST_DELIVERIES_SQL)

# Clean rows after a CSV round trip: empty text reads back as NULL.
CSV_ROUND_TRIP_SQL = f"""SELECT year, month, NULLIF(supplier, '') AS supplier, NULLIF(item_code, '') AS item_code,
  NULLIF(item_description, '') AS item_description, NULLIF(item_type, '') AS item_type,
  retail_sales, retail_transfers, warehouse_sales, date
FROM ({clean_rows_sql('sales_feed')})"""

"""SQL statements (DuckDB dialect) for the tables the batch and streaming jobs store.

A snapshot refresh stores the cleaned latest delivery of each file name;
incremental ingestion stores the cleaned first delivery; a CSV export read
back gives the cleaned rows with empty text as NULL.
"""

from __future__ import annotations

from caskflow.operators.cleaning_sql import (
    CSV_ROUND_TRIP_SQL,
    INGESTED_TABLE_SQL,
    NOT_NULL_NINE,
    REFRESHED_TABLE_SQL,
    SALES_CTES,
    date_sql,
    int_part_sql,
    measure_sql,
    text_sql,
)
from caskflow.operators.summaries_sql import SUMMARY_BUNDLE_SQL

REFRESH_SNAPSHOT_SQL = REFRESHED_TABLE_SQL
TABLE_SCAN_SQL = REFRESHED_TABLE_SQL
DAILY_SALES_RUN_SQL = REFRESHED_TABLE_SQL
INGEST_NEW_FILES_SQL = INGESTED_TABLE_SQL
CSV_SINK_QUOTED_SQL = CSV_ROUND_TRIP_SQL
CSV_SINK_COMPACTED_SQL = CSV_ROUND_TRIP_SQL
CSV_SCAN_GLOB_SQL = CSV_ROUND_TRIP_SQL
CSV_SINK_GZIP_SQL = CSV_ROUND_TRIP_SQL
BULK_LOAD_CSV_SQL = CSV_ROUND_TRIP_SQL

_TEXTS = ("supplier", "item_code", "item_description", "item_type")
_MEASURES = ("retail_sales", "retail_transfers", "warehouse_sales")

# Every file adds its rows when it is delivered and takes them back when it is delivered again.
SALES_TABLE_CHANGES_SQL = f"""WITH files AS (
  SELECT file_name, delivered_at, lead(delivered_at) OVER (PARTITION BY file_name ORDER BY delivered_at) AS replaced_at
  FROM (SELECT DISTINCT file_name, delivered_at FROM sales_feed)),
effects AS (
  SELECT file_name, delivered_at, delivered_at AS changed_at, 1 AS sign FROM files
  UNION ALL SELECT file_name, delivered_at, replaced_at, -1 FROM files WHERE replaced_at IS NOT NULL),
rows AS (
  SELECT changed_at, sign, {int_part_sql('raw_year')} AS year, {int_part_sql('raw_month')} AS month,
    {', '.join(f"{text_sql(f'raw_{c}')} AS {c}" for c in _TEXTS)},
    {', '.join(f"{measure_sql(f'raw_{c}')} AS {c}" for c in _MEASURES)}
  FROM sales_feed JOIN effects USING (file_name, delivered_at) WHERE {NOT_NULL_NINE})
SELECT changed_at AS delivered_at, year, month, {', '.join(_TEXTS + _MEASURES)}, {date_sql('year', 'month')} AS date, CAST(sum(sign) AS BIGINT) AS copies
FROM rows GROUP BY ALL HAVING sum(sign) <> 0"""

CURRENT_SUMMARIES_SQL = SUMMARY_BUNDLE_SQL.replace(SALES_CTES, f"WITH c AS ({REFRESHED_TABLE_SQL})")

"""SQL statements (DuckDB dialect) for the feed audits over a ``sales_feed`` view."""

from __future__ import annotations

from caskflow.operators.cleaning_sql import NOT_NULL_NINE, RAW_NINE, int_part_sql, measure_sql, text_sql

_Y, _M = int_part_sql("raw_year"), int_part_sql("raw_month")
_BAD_PERIOD = f"({_Y} IS NULL OR {_M} IS NULL OR NOT ({_M} BETWEEN 1 AND 12))"
_BAD_MEASURE = " OR ".join(
    f"{measure_sql(c)} IS NULL" for c in ("raw_retail_sales", "raw_retail_transfers", "raw_warehouse_sales")
)

FEED_QUALITY_AUDIT_SQL = f"""
SELECT file_name, delivered_at, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE NOT ({NOT_NULL_NINE})) AS BIGINT) AS n_dropped,
       CAST(count(*) FILTER (WHERE ({NOT_NULL_NINE}) AND {_BAD_PERIOD}) AS BIGINT) AS n_bad_period,
       CAST(count(*) FILTER (WHERE ({NOT_NULL_NINE}) AND ({_BAD_MEASURE})) AS BIGINT) AS n_bad_measure,
       CAST(count(*) FILTER (WHERE ({NOT_NULL_NINE}) AND {text_sql('raw_supplier')} = '') AS BIGINT) AS n_blank_supplier
FROM sales_feed GROUP BY file_name, delivered_at"""

_NINE = ", ".join(RAW_NINE)

DUPLICATE_FEED_RECORDS_SQL = f"""
SELECT {_NINE}, CAST(count(*) AS BIGINT) AS n_copies,
       CAST(count(DISTINCT (file_name, delivered_at)) AS BIGINT) AS n_files
FROM sales_feed GROUP BY {_NINE} HAVING count(*) >= 2"""

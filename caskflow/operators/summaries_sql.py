"""SQL statements (DuckDB dialect) for the standard summaries over a ``sales_feed`` view."""

from __future__ import annotations

from caskflow.operators.cleaning_sql import SALES_CTES

T = "DECIMAL(28,2)"


def _sum(col: str) -> str:
    return f"CAST(coalesce(sum({col}), 0) AS {T})"


def _mean(col: str) -> str:
    return f"CASE WHEN count({col}) > 0 THEN CAST(sum({col}) AS DOUBLE) / count({col}) END"


TOTAL_RETAIL_SALES_BY_ITEM_TYPE_SQL = SALES_CTES + f"""
SELECT item_type, {_sum('retail_sales')} AS total_retail_sales FROM c WHERE item_type IS NOT NULL GROUP BY item_type"""

TOTAL_RETAIL_SALES_BY_YEAR_SQL = SALES_CTES + f"""
SELECT year, {_sum('retail_sales')} AS total_retail_sales FROM c WHERE year IS NOT NULL GROUP BY year"""

MONTHLY_SALES_TREND_SQL = SALES_CTES + f"""
SELECT year, month, {_sum('retail_sales')} AS total_retail_sales FROM c
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""

RETAIL_SALES_BY_SUPPLIER_SQL = SALES_CTES + f"""
SELECT supplier, {_sum('retail_sales')} AS total_retail_sales FROM c WHERE supplier IS NOT NULL GROUP BY supplier"""

RETAIL_TRANSFERS_BY_ITEM_TYPE_SQL = SALES_CTES + f"""
SELECT item_type, {_sum('retail_transfers')} AS total_retail_transfers FROM c
WHERE item_type IS NOT NULL GROUP BY item_type"""

WAREHOUSE_VS_RETAIL_SALES_SQL = SALES_CTES + f"""
SELECT item_type, {_sum('warehouse_sales')} AS total_warehouse_sales, {_sum('retail_sales')} AS total_retail_sales
FROM c WHERE item_type IS NOT NULL GROUP BY item_type"""

SEASONAL_TRENDS_SQL = SALES_CTES + f"""
SELECT month, {_mean('retail_sales')} AS avg_retail_sales FROM c WHERE month IS NOT NULL GROUP BY month"""

SUPPLIER_PERFORMANCE_SQL = SALES_CTES + f"""
SELECT supplier, {_sum('retail_sales')} AS total_retail_sales, {_sum('warehouse_sales')} AS total_warehouse_sales
FROM c WHERE supplier IS NOT NULL GROUP BY supplier"""

TOP_5_ITEMS_BY_SALES_SQL = SALES_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY total_retail_sales DESC, item_description) AS BIGINT) AS rank,
       item_description, total_retail_sales
FROM (SELECT item_description, {_sum('retail_sales')} AS total_retail_sales FROM c
      WHERE item_description IS NOT NULL GROUP BY item_description)
QUALIFY rank <= 5"""

TABLE_PROFILE_SQL = SALES_CTES + """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       ['year', 'month', 'supplier', 'item_code', 'item_description', 'item_type',
        'retail_sales', 'retail_transfers', 'warehouse_sales', 'date'] AS columns
FROM c"""

HEAD_SAMPLE_SQL = SALES_CTES + """
SELECT * FROM c
ORDER BY year NULLS FIRST, month NULLS FIRST, supplier NULLS FIRST, item_code NULLS FIRST,
         item_description NULLS FIRST, item_type NULLS FIRST, retail_sales NULLS FIRST,
         retail_transfers NULLS FIRST, warehouse_sales NULLS FIRST, date NULLS FIRST
LIMIT 100"""

SUMMARY_BUNDLE_SQL = SALES_CTES + f"""
SELECT 'total_retail_sales_by_item_type' AS section, item_type AS key, 'retail_sales' AS measure,
       CAST({_sum('retail_sales')} AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS rank
FROM c WHERE item_type IS NOT NULL GROUP BY item_type
UNION ALL
SELECT 'total_retail_sales_by_year', CAST(year AS VARCHAR), 'retail_sales', CAST({_sum('retail_sales')} AS DOUBLE), NULL
FROM c WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'top_5_items_by_sales', item_description, 'retail_sales', CAST(t AS DOUBLE), rank FROM (
  SELECT item_description, t, CAST(row_number() OVER (ORDER BY t DESC, item_description) AS BIGINT) AS rank
  FROM (SELECT item_description, {_sum('retail_sales')} AS t FROM c WHERE item_description IS NOT NULL
        GROUP BY item_description)
  QUALIFY rank <= 5)
UNION ALL
SELECT 'monthly_sales_trend', printf('%d-%02d', year, month), 'retail_sales', CAST({_sum('retail_sales')} AS DOUBLE), NULL
FROM c WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
UNION ALL
SELECT 'retail_sales_by_supplier', supplier, 'retail_sales', CAST({_sum('retail_sales')} AS DOUBLE), NULL
FROM c WHERE supplier IS NOT NULL GROUP BY supplier
UNION ALL
SELECT 'retail_transfers_by_item_type', item_type, 'retail_transfers', CAST({_sum('retail_transfers')} AS DOUBLE), NULL
FROM c WHERE item_type IS NOT NULL GROUP BY item_type
UNION ALL
SELECT 'warehouse_vs_retail_sales', item_type, 'warehouse_sales', CAST({_sum('warehouse_sales')} AS DOUBLE), NULL
FROM c WHERE item_type IS NOT NULL GROUP BY item_type
UNION ALL
SELECT 'warehouse_vs_retail_sales', item_type, 'retail_sales', CAST({_sum('retail_sales')} AS DOUBLE), NULL
FROM c WHERE item_type IS NOT NULL GROUP BY item_type
UNION ALL
SELECT 'seasonal_trends', CAST(month AS VARCHAR), 'avg_retail_sales', {_mean('retail_sales')}, NULL
FROM c WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT 'supplier_performance', supplier, 'retail_sales', CAST({_sum('retail_sales')} AS DOUBLE), NULL
FROM c WHERE supplier IS NOT NULL GROUP BY supplier
UNION ALL
SELECT 'supplier_performance', supplier, 'warehouse_sales', CAST({_sum('warehouse_sales')} AS DOUBLE), NULL
FROM c WHERE supplier IS NOT NULL GROUP BY supplier"""

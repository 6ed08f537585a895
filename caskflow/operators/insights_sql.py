"""SQL statements (DuckDB dialect) for the insight operators, default parameters."""

from __future__ import annotations

from caskflow.operators.cleaning_sql import SALES_CTES

T = "DECIMAL(28,2)"


def _sum(col: str) -> str:
    return f"CAST(coalesce(sum({col}), 0) AS {T})"


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END + 0.0)"


_SUPPLIERS = f"(SELECT supplier, {_sum('retail_sales')} AS t FROM c WHERE supplier IS NOT NULL GROUP BY supplier)"

ITEM_TYPE_SALES_SHARE_SQL = SALES_CTES + f"""
SELECT item_type, t AS total_retail_sales, {_ratio('t * 100', 'sum(t) OVER ()')} AS share_pct
FROM (SELECT item_type, {_sum('retail_sales')} AS t FROM c WHERE item_type IS NOT NULL GROUP BY item_type)"""

YEAR_COVERAGE_SQL = SALES_CTES + f"""
SELECT year, t AS total_retail_sales, CAST(rank() OVER (ORDER BY t DESC) AS BIGINT) AS sales_rank,
       months_observed, months_observed = 12 AS complete_year, {_ratio('t', 'months_observed')} AS retail_per_month
FROM (SELECT year, {_sum('retail_sales')} AS t, CAST(count(DISTINCT month) AS BIGINT) AS months_observed
      FROM v GROUP BY year)"""

MISSING_MONTHS_SQL = SALES_CTES + """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH)) AS d FROM v HAVING count(*) > 0)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM v)"""

PEAK_AND_TROUGH_MONTHS_SQL = SALES_CTES + f"""
, m AS (SELECT year, month, {_sum('retail_sales')} AS retail_sales FROM v GROUP BY year, month)
SELECT 'peak' AS label, CAST(row_number() OVER (ORDER BY retail_sales DESC, year, month) AS BIGINT) AS rank,
       year, month, retail_sales FROM m QUALIFY rank <= 2
UNION ALL
SELECT 'trough', CAST(row_number() OVER (ORDER BY retail_sales ASC, year, month) AS BIGINT) AS rank,
       year, month, retail_sales FROM m QUALIFY rank <= 2"""

MONTHLY_SPIKES_SQL = SALES_CTES + f"""
SELECT item_type, year, month, retail_sales, mean, stddev, (CAST(retail_sales AS DOUBLE) - mean) / stddev AS z_score
FROM (SELECT item_type, year, month, retail_sales,
             CAST(sum(retail_sales) OVER w AS DOUBLE) / count(*) OVER w AS mean,
             stddev_samp(CAST(retail_sales AS DOUBLE)) OVER w AS stddev
      FROM (SELECT item_type, year, month, {_sum('retail_sales')} AS retail_sales FROM v
            WHERE item_type IS NOT NULL GROUP BY item_type, year, month)
      WINDOW w AS (PARTITION BY item_type))
WHERE stddev > 0 AND abs(CAST(retail_sales AS DOUBLE) - mean) >= 2 * stddev"""


def _negatives(measure: str) -> str:
    return f"""SELECT supplier, '{measure}' AS measure, CAST(count(*) FILTER (WHERE {measure} < 0) AS BIGINT) AS n_negative,
       CAST(coalesce(sum({measure}) FILTER (WHERE {measure} < 0), 0) AS {T}) AS negative_sum,
       {_sum(measure)} AS net_total
FROM c WHERE supplier IS NOT NULL GROUP BY supplier HAVING count(*) FILTER (WHERE {measure} < 0) > 0"""


NEGATIVE_VALUE_AUDIT_SQL = SALES_CTES + "\nUNION ALL\n".join(
    _negatives(m) for m in ("retail_sales", "retail_transfers", "warehouse_sales")
)

CHANNEL_MIX_SQL = SALES_CTES + f"""
SELECT item_type, r AS retail_sales, w AS warehouse_sales, share AS retail_share,
       CASE WHEN r <= 0 THEN 'no-retail' WHEN share >= 2.0 / 3 THEN 'retail-led'
            WHEN share <= 1.0 / 3 THEN 'warehouse-led' ELSE 'balanced' END AS channel
FROM (SELECT item_type, r, w, {_ratio('r', 'r + w')} AS share
      FROM (SELECT item_type, {_sum('retail_sales')} AS r, {_sum('warehouse_sales')} AS w FROM c
            WHERE item_type IS NOT NULL GROUP BY item_type))"""

_SUPPLIER_RW = f"""(SELECT supplier, {_sum('retail_sales')} AS r, {_sum('warehouse_sales')} AS w FROM c
   WHERE supplier IS NOT NULL GROUP BY supplier)"""

TOP_SUPPLIERS_BY_CHANNEL_SQL = SALES_CTES + f"""
SELECT 'retail' AS channel, CAST(row_number() OVER (ORDER BY r DESC, supplier) AS BIGINT) AS rank,
       supplier, r AS total FROM {_SUPPLIER_RW} QUALIFY rank <= 3
UNION ALL
SELECT 'warehouse', CAST(row_number() OVER (ORDER BY w DESC, supplier) AS BIGINT) AS rank,
       supplier, w FROM {_SUPPLIER_RW} QUALIFY rank <= 3"""

WAREHOUSE_HEAVY_SUPPLIERS_SQL = SALES_CTES + f"""
SELECT supplier, r AS total_retail_sales, w AS total_warehouse_sales, {_ratio('w', 'r')} AS warehouse_to_retail
FROM {_SUPPLIER_RW} WHERE w > 0 AND w >= 10 * r"""

LOW_VOLUME_SUPPLIERS_SQL = SALES_CTES + f"""
SELECT supplier, total_retail_sales, share FROM (
  SELECT supplier, t AS total_retail_sales, {_ratio('t', 'sum(t) OVER ()')} AS share FROM {_SUPPLIERS})
WHERE share < 0.001"""

PLACEHOLDER_SUPPLIER_SALES_SQL = SALES_CTES + f"""
SELECT supplier, item_type, CAST(count(*) AS BIGINT) AS n_rows, {_sum('retail_sales')} AS total_retail_sales
FROM c WHERE supplier IN ('default') AND item_type IS NOT NULL GROUP BY supplier, item_type"""

SUPPLIER_CONCENTRATION_SQL = SALES_CTES + f"""
, s AS {_SUPPLIERS}
, top AS (SELECT CAST(coalesce(sum(t), 0) AS {T}) AS top_k_retail_sales FROM (
            SELECT t FROM s ORDER BY t DESC, supplier LIMIT 10))
, tot AS (SELECT CAST(coalesce(sum(t), 0) AS {T}) AS total_retail_sales FROM s)
SELECT CAST(10 AS INTEGER) AS k, top_k_retail_sales, total_retail_sales,
       {_ratio('top_k_retail_sales', 'total_retail_sales')} AS top_k_share
FROM top, tot"""

SUPPLIER_ABC_TIERS_SQL = SALES_CTES + f"""
SELECT supplier, total_retail_sales, share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B'
            WHEN share_before IS NOT NULL THEN 'C' END AS tier
FROM (SELECT supplier, t AS total_retail_sales,
             CASE WHEN sum(t) OVER () > 0 THEN
               CAST(coalesce(sum(t) OVER (ORDER BY t DESC, supplier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                    AS DOUBLE) / CAST(sum(t) OVER () AS DOUBLE) + 0.0 END AS share_before
      FROM {_SUPPLIERS})"""

ITEM_FRAGMENTATION_SQL = SALES_CTES + f"""
SELECT item_type, CAST(count(*) AS BIGINT) AS n_item_codes, CAST(sum(r) AS {T}) AS total_retail_sales,
       {_ratio('coalesce(sum(r) FILTER (WHERE rn <= 5), 0)', 'sum(r)')} AS top_k_share
FROM (SELECT item_type, item_code, r, row_number() OVER (PARTITION BY item_type ORDER BY r DESC, item_code) AS rn
      FROM (SELECT item_type, item_code, {_sum('retail_sales')} AS r FROM c
            WHERE item_type IS NOT NULL GROUP BY item_type, item_code))
GROUP BY item_type"""

ITEM_SUPPLIER_SHARES_SQL = SALES_CTES + f"""
SELECT item_code, supplier, r AS retail_sales, {_ratio('r', 'sum(r) OVER (PARTITION BY item_code)')} AS share_of_item,
       CAST(count(*) OVER (PARTITION BY item_code) AS BIGINT) AS n_suppliers
FROM (SELECT item_code, supplier, {_sum('retail_sales')} AS r FROM c
      WHERE item_code IS NOT NULL AND supplier IS NOT NULL GROUP BY item_code, supplier)
QUALIFY count(*) OVER (PARTITION BY item_code) >= 2"""

"""SQL statements (DuckDB dialect) for the business-question operators.

Each constant answers one question with the operator's default
parameters over a ``sales_feed`` view.  Correlations, slopes and
quantiles are written out from their definitions so that both engines
evaluate the same formula.
"""

from __future__ import annotations

from caskflow.operators.cleaning_sql import SALES_CTES

T = "DECIMAL(28,2)"
G = "DECIMAL(29,2)"


def _sum(col: str) -> str:
    return f"CAST(coalesce(sum({col}), 0) AS {T})"


def _mean(col: str) -> str:
    return f"CASE WHEN count({col}) > 0 THEN CAST(sum({col}) AS DOUBLE) / count({col}) END"


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END + 0.0)"


def _pearson(x: str, y: str, n_min: int) -> str:
    return (
        f"CASE WHEN count({x}) >= {n_min} AND min({x}) < max({x}) AND min({y}) < max({y}) "
        f"THEN round(covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y})), 12) + 0.0 END"
    )


SALES_BY_TYPE_AND_YEAR_SQL = SALES_CTES + f"""
SELECT item_type, year, {_sum('retail_sales')} AS total_retail_sales FROM c
WHERE item_type IS NOT NULL AND year IS NOT NULL GROUP BY item_type, year"""

TOP_SUPPLIER_PER_MONTH_SQL = SALES_CTES + f"""
SELECT year, month, supplier, total_retail_sales FROM (
  SELECT year, month, supplier, {_sum('retail_sales')} AS total_retail_sales FROM v
  WHERE supplier IS NOT NULL GROUP BY year, month, supplier)
QUALIFY total_retail_sales = max(total_retail_sales) OVER (PARTITION BY year, month)"""

CHANNEL_SALES_OVER_TIME_SQL = SALES_CTES + f"""
SELECT item_type, year, month, r AS retail_sales, w AS warehouse_sales,
       CAST(r - w AS {G}) AS retail_minus_warehouse
FROM (SELECT item_type, year, month, {_sum('retail_sales')} AS r, {_sum('warehouse_sales')} AS w
      FROM v WHERE item_type IS NOT NULL GROUP BY item_type, year, month)"""

TOP_ITEMS_PER_YEAR_SQL = SALES_CTES + f"""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_retail_sales DESC, item_description) AS BIGINT) AS rank,
       item_description, total_retail_sales
FROM (SELECT year, item_description, {_sum('retail_sales')} AS total_retail_sales FROM c
      WHERE year IS NOT NULL AND item_description IS NOT NULL GROUP BY year, item_description)
QUALIFY rank <= 5"""

_SEASONAL = f"""(SELECT item_type, month, CAST(sum(r) AS {T}) AS total_retail_sales,
        CAST(count(*) AS BIGINT) AS years_observed,
        CAST(sum(r) AS DOUBLE) / count(*) + 0.0 AS retail_per_year
 FROM (SELECT item_type, month, year, {_sum('retail_sales')} AS r FROM v
       WHERE item_type IS NOT NULL GROUP BY item_type, month, year)
 GROUP BY item_type, month)"""

SEASONAL_TREND_BY_TYPE_SQL = SALES_CTES + f"SELECT * FROM {_SEASONAL}"

SUPPLIER_COMPARISON_SQL = SALES_CTES + f"""
SELECT supplier, t AS total_retail_sales,
       CAST(rank() OVER (ORDER BY t DESC) AS BIGINT) AS sales_rank,
       CAST(max(t) OVER () - t AS {G}) AS gap_to_leader,
       CAST(t AS DOUBLE) - CAST(sum(t) OVER () AS DOUBLE) / count(*) OVER () AS gap_to_mean
FROM (SELECT supplier, {_sum('retail_sales')} AS t FROM c WHERE supplier IS NOT NULL GROUP BY supplier)"""

AVG_TRANSFER_BY_SUPPLIER_TYPE_SQL = SALES_CTES + f"""
SELECT supplier, item_type, {_mean('retail_transfers')} AS avg_retail_transfers FROM c
WHERE supplier IS NOT NULL AND item_type IS NOT NULL GROUP BY supplier, item_type"""

VOLUME_BY_MONTH_AND_YEAR_SQL = SALES_CTES + f"""
SELECT year, month, CAST(grouping(year, month) AS BIGINT) AS level,
       {_sum('retail_sales')} AS retail_sales, {_sum('warehouse_sales')} AS warehouse_sales
FROM v GROUP BY ROLLUP (year, month)"""

WAREHOUSE_RETAIL_LAG_CORRELATION_SQL = SALES_CTES + f"""
, m AS (SELECT item_type, p, {_sum('retail_sales')} AS r, {_sum('warehouse_sales')} AS w FROM v
        WHERE item_type IS NOT NULL GROUP BY item_type, p)
, l AS (SELECT item_type, p, w, unnest(generate_series(-3, 3)) AS lag FROM m)
, pairs AS (SELECT l.item_type, l.lag, CASE WHEN m2.r IS NOT NULL THEN CAST(l.w AS DOUBLE) END AS x,
                   CAST(m2.r AS DOUBLE) AS y
            FROM l LEFT JOIN m m2 ON m2.item_type = l.item_type AND m2.p = l.p + l.lag)
SELECT item_type, CAST(lag AS INTEGER) AS lag, CAST(count(y) AS BIGINT) AS n_pairs,
       {_pearson('x', 'y', 2)} AS correlation
FROM pairs GROUP BY item_type, lag"""

RETAIL_TREND_SQL = SALES_CTES + f"""
SELECT year, month, r AS retail_sales,
       CAST(sum(r) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {T})
         AS ytd_retail_sales,
       CAST(sum(r) OVER (ORDER BY p RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         / count(*) OVER (ORDER BY p RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_avg
FROM (SELECT year, month, p, {_sum('retail_sales')} AS r FROM v GROUP BY year, month, p)"""

ITEM_GROWTH_RATES_SQL = SALES_CTES + f"""
, m AS (SELECT item_code, year, month, p, {_sum('retail_sales')} AS r FROM v
        WHERE item_code IS NOT NULL GROUP BY item_code, year, month, p)
SELECT m.item_code, m.year, m.month, m.r AS retail_sales,
       CASE WHEN a.r <> 0 THEN CAST(m.r - a.r AS DOUBLE) / CAST(abs(a.r) AS DOUBLE) + 0.0 END AS mom_growth,
       CASE WHEN b.r <> 0 THEN CAST(m.r - b.r AS DOUBLE) / CAST(abs(b.r) AS DOUBLE) + 0.0 END AS yoy_growth
FROM m
LEFT JOIN m a ON a.item_code = m.item_code AND a.p = m.p - 1
LEFT JOIN m b ON b.item_code = m.item_code AND b.p = m.p - 12"""

PEAK_MONTH_FOR_MOST_ITEMS_SQL = SALES_CTES + f"""
, cov AS (SELECT month, count(DISTINCT year) AS coverage FROM v GROUP BY month)
, s AS (SELECT i.item_code, i.month, CAST(i.r AS DOUBLE) / cov.coverage AS score
        FROM (SELECT item_code, month, {_sum('retail_sales')} AS r FROM v
              WHERE item_code IS NOT NULL GROUP BY item_code, month) i
        JOIN cov USING (month))
SELECT month, CAST(count(*) AS BIGINT) AS n_items FROM (
  SELECT item_code, month, score FROM s
  QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY score DESC, month) = 1)
WHERE score > 0 GROUP BY month"""

SEASONAL_INDEX_BY_TYPE_SQL = SALES_CTES + f"""
SELECT item_type, month, retail_per_year,
       CASE WHEN avg(retail_per_year) OVER (PARTITION BY item_type) <> 0
            THEN retail_per_year / avg(retail_per_year) OVER (PARTITION BY item_type) END AS seasonal_index
FROM {_SEASONAL}"""

AVG_SALES_BY_DESCRIPTION_SQL = SALES_CTES + f"""
SELECT item_description, {_mean('retail_sales')} AS avg_retail_sales FROM c
WHERE item_description IS NOT NULL GROUP BY item_description"""

TOP_ITEM_CODE_SQL = SALES_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY total_retail_sales DESC, item_code) AS BIGINT) AS rank,
       item_code, total_retail_sales, n_suppliers
FROM (SELECT item_code, {_sum('retail_sales')} AS total_retail_sales,
             CAST(count(DISTINCT supplier) AS BIGINT) AS n_suppliers
      FROM c WHERE item_code IS NOT NULL GROUP BY item_code)
QUALIFY rank <= 1"""

TOP_ITEMS_BY_TRANSFERS_SQL = SALES_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY total_retail_transfers DESC, item_description) AS BIGINT) AS rank,
       item_description, total_retail_transfers
FROM (SELECT item_description, {_sum('retail_transfers')} AS total_retail_transfers FROM c
      WHERE item_description IS NOT NULL GROUP BY item_description)
QUALIFY rank <= 10"""

ITEM_CHANNEL_DISCREPANCY_SQL = SALES_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY abs(gap) DESC, item_code) AS BIGINT) AS rank,
       item_code, total_retail_sales, total_warehouse_sales, gap
FROM (SELECT item_code, {_sum('retail_sales')} AS total_retail_sales,
             {_sum('warehouse_sales')} AS total_warehouse_sales,
             CAST({_sum('retail_sales')} - {_sum('warehouse_sales')} AS {G}) AS gap
      FROM c WHERE item_code IS NOT NULL GROUP BY item_code)
QUALIFY rank <= 10"""

ITEM_TYPE_FREQUENCY_SQL = SALES_CTES + """
SELECT item_type, n_rows, CAST(n_rows AS DOUBLE) / CAST(sum(n_rows) OVER () AS DOUBLE) + 0.0 AS row_share, n_item_codes
FROM (SELECT item_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT item_code) AS BIGINT) AS n_item_codes
      FROM c WHERE item_type IS NOT NULL GROUP BY item_type)"""

TOP_SUPPLIER_SQL = SALES_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY total_retail_sales DESC, supplier) AS BIGINT) AS rank,
       supplier, total_retail_sales
FROM (SELECT supplier, {_sum('retail_sales')} AS total_retail_sales FROM c WHERE supplier IS NOT NULL GROUP BY supplier)
QUALIFY rank <= 1"""

SUPPLIER_SALES_SHARE_SQL = SALES_CTES + f"""
SELECT supplier, t AS total_retail_sales, {_ratio('t * 100', 'sum(t) OVER ()')} AS share_pct
FROM (SELECT supplier, {_sum('retail_sales')} AS t FROM c WHERE supplier IS NOT NULL GROUP BY supplier)"""

STEADY_TRANSFER_LOW_RETAIL_SQL = SALES_CTES + f"""
, m AS (SELECT supplier, p, {_sum('retail_transfers')} AS t, {_sum('retail_sales')} AS r FROM v
        WHERE supplier IS NOT NULL GROUP BY supplier, p)
, n AS (SELECT count(DISTINCT p) AS n_months FROM v)
, s AS (SELECT supplier, CAST(count(*) FILTER (WHERE t > 0) AS BIGINT) AS active_months,
               CAST(sum(t) AS {T}) AS total_retail_transfers, CAST(sum(r) AS {T}) AS total_retail_sales
        FROM m GROUP BY supplier)
SELECT supplier, active_months, {_ratio('active_months', 'n_months')} AS active_share,
       total_retail_transfers, total_retail_sales,
       {_ratio('total_retail_sales', 'total_retail_transfers')} AS retail_to_transfer
FROM s, n
WHERE active_months >= 0.75 * n_months AND total_retail_transfers > 0
  AND total_retail_sales <= 0.25 * total_retail_transfers"""

SUPPLIER_MONTHLY_TREND_SQL = SALES_CTES + f"""
, m AS (SELECT supplier, year, month, CAST(p AS DOUBLE) AS x, {_sum('retail_sales')} AS retail_sales,
               {_sum('warehouse_sales')} AS warehouse_sales
        FROM v WHERE supplier IS NOT NULL GROUP BY supplier, year, month, p)
, s AS (SELECT *, CAST(retail_sales AS DOUBLE) AS y FROM m)
SELECT supplier, year, month, retail_sales, warehouse_sales,
  CASE WHEN min(x) OVER w < max(x) OVER w
       THEN covar_pop(x, y) OVER w / var_pop(x) OVER w + 0.0 END AS slope,
  CASE WHEN min(x) OVER w < max(x) OVER w THEN
       CASE WHEN min(y) OVER w < max(y) OVER w
            THEN (covar_pop(x, y) OVER w * covar_pop(x, y) OVER w) / (var_pop(x) OVER w * var_pop(y) OVER w)
            ELSE 1.0 END END AS r_squared
FROM s WINDOW w AS (PARTITION BY supplier)"""

ITEM_SEASONAL_PROFILE_SQL = SALES_CTES + f"""
SELECT item_code, month, r AS retail_sales, {_ratio('r', 'sum(r) OVER (PARTITION BY item_code)')} AS share_of_item
FROM (SELECT item_code, month, {_sum('retail_sales')} AS r FROM v WHERE item_code IS NOT NULL GROUP BY item_code, month)"""

ITEM_TRANSFER_WAREHOUSE_CORRELATION_SQL = SALES_CTES + f"""
SELECT item_code, CAST(count(*) AS BIGINT) AS n_months, {_pearson('x', 'y', 3)} AS correlation
FROM (SELECT item_code, p, CAST({_sum('retail_transfers')} AS DOUBLE) AS x,
             CAST({_sum('warehouse_sales')} AS DOUBLE) AS y
      FROM v WHERE item_code IS NOT NULL GROUP BY item_code, p)
GROUP BY item_code"""

WAREHOUSE_UPLIFT_AFTER_THRESHOLD_SQL = SALES_CTES + f"""
, m AS (SELECT item_code, p, {_sum('retail_sales')} AS r, {_sum('warehouse_sales')} AS w FROM v
        WHERE item_code IS NOT NULL GROUP BY item_code, p)
, t AS (SELECT *, min(CASE WHEN r >= 75 THEN p END) OVER (PARTITION BY item_code) AS p0 FROM m)
, s AS (SELECT item_code, p0,
               CAST(count(*) FILTER (WHERE p < p0) AS BIGINT) AS months_before,
               CAST(count(*) FILTER (WHERE p > p0) AS BIGINT) AS months_after,
               CAST(sum(w) FILTER (WHERE p < p0) AS DOUBLE) / count(*) FILTER (WHERE p < p0) AS mean_warehouse_before,
               CAST(sum(w) FILTER (WHERE p > p0) AS DOUBLE) / count(*) FILTER (WHERE p > p0) AS mean_warehouse_after
        FROM t WHERE p0 IS NOT NULL GROUP BY item_code, p0)
SELECT item_code, CAST(floor(p0 / 12) AS INTEGER) AS threshold_year, CAST(p0 % 12 + 1 AS INTEGER) AS threshold_month,
       months_before, months_after, mean_warehouse_before, mean_warehouse_after,
       mean_warehouse_after / mean_warehouse_before - 1 AS uplift
FROM s
WHERE months_before >= 3 AND months_after >= 3 AND mean_warehouse_before > 0
  AND mean_warehouse_after / mean_warehouse_before - 1 >= 0.2"""

YEARLY_TOTALS_SQL = SALES_CTES + f"""
SELECT year, {_sum('retail_sales')} AS retail_sales, {_sum('warehouse_sales')} AS warehouse_sales,
       {_sum('retail_transfers')} AS retail_transfers
FROM c WHERE year IS NOT NULL GROUP BY year"""


def _quantile(q: float) -> str:
    pos = f"(CAST(n - 1 AS DOUBLE) * {q})"
    lo = f"l[CAST(floor({pos}) AS BIGINT) + 1]"
    hi = f"l[CAST(ceil({pos}) AS BIGINT) + 1]"
    return f"{lo} + ({hi} - {lo}) * ({pos} - floor({pos}))"


SALES_DISTRIBUTION_SQL = SALES_CTES + f"""
SELECT item_type, supplier, n, mn AS min, {_quantile(0.25)} AS q1, {_quantile(0.5)} AS median,
       {_quantile(0.75)} AS q3, mx AS max, mean, sd AS stddev
FROM (SELECT item_type, supplier, CAST(count(*) AS BIGINT) AS n, min(retail_sales) AS mn, max(retail_sales) AS mx,
             CAST(sum(retail_sales) AS DOUBLE) / count(*) AS mean,
             stddev_samp(CAST(retail_sales AS DOUBLE)) AS sd,
             list_sort(list(CAST(retail_sales AS DOUBLE))) AS l
      FROM c WHERE item_type IS NOT NULL AND supplier IS NOT NULL AND retail_sales IS NOT NULL
      GROUP BY item_type, supplier)"""

SUPPLIER_YEARLY_GROWTH_SQL = SALES_CTES + f"""
, y AS (SELECT supplier, year, {_sum('retail_sales')} AS r FROM v WHERE supplier IS NOT NULL GROUP BY supplier, year)
SELECT y.supplier, y.year, y.r AS retail_sales, b.r AS prior_year_retail_sales,
       CASE WHEN b.r <> 0 THEN CAST(y.r - b.r AS DOUBLE) / CAST(abs(b.r) AS DOUBLE) + 0.0 END AS yoy_growth
FROM y LEFT JOIN y b ON b.supplier = y.supplier AND b.year = y.year - 1"""

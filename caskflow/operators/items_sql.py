"""SQL statements (DuckDB dialect) for the item tables and the corrections of the feed."""

from __future__ import annotations

from caskflow.operators.cleaning_sql import (
    LATEST_DELIVERIES_SQL,
    NOT_NULL_NINE,
    REFRESHED_TABLE_SQL,
    clean_rows_sql,
    date_sql,
    int_part_sql,
    measure_sql,
    text_sql,
)

T = "DECIMAL(28,2)"


def _commonest(column: str) -> str:
    return f"""(SELECT {column} FROM t WHERE t.item_code = i.item_code AND {column} <> ''
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS {column}"""


_CATALOG = f"""SELECT item_code, {_commonest('item_description')}, {_commonest('item_type')}, {_commonest('supplier')},
  n_descriptions, n_suppliers, first_month, last_month
FROM (SELECT item_code, count(DISTINCT NULLIF(item_description, '')) AS n_descriptions,
        count(DISTINCT NULLIF(supplier, '')) AS n_suppliers, min(date) AS first_month, max(date) AS last_month
      FROM t GROUP BY item_code) i"""

ITEM_CATALOG_SQL = f"WITH t AS ({REFRESHED_TABLE_SQL}) {_CATALOG}"

YEARLY_CHANGE_DRIVERS_SQL = f"""WITH t AS (SELECT * FROM ({REFRESHED_TABLE_SQL}) WHERE date IS NOT NULL),
m AS (SELECT DISTINCT year, month FROM t),
k AS (SELECT a.year, a.month FROM m a JOIN m b ON b.year = a.year - 1 AND b.month = a.month),
later AS (SELECT year, item_type, item_code, coalesce(sum(retail_sales), 0) AS s
          FROM t SEMI JOIN k USING (year, month) GROUP BY ALL),
prior AS (SELECT k.year, item_type, item_code, coalesce(sum(retail_sales), 0) AS s
          FROM t JOIN k ON k.year = t.year + 1 AND k.month = t.month GROUP BY ALL)
SELECT year, item_type,
  CASE WHEN p.s IS NULL THEN 'new' WHEN l.s IS NULL THEN 'lost' ELSE 'continuing' END AS driver,
  count(*) AS n_items, CAST(coalesce(sum(p.s), 0) AS {T}) AS prior_sales, CAST(coalesce(sum(l.s), 0) AS {T}) AS retail_sales,
  CAST(coalesce(sum(l.s), 0) - coalesce(sum(p.s), 0) AS DECIMAL(29,2)) AS change
FROM later l FULL JOIN prior p USING (year, item_type, item_code) GROUP BY ALL"""

# The table as of every delivery, compared with the one before.
SALES_RESTATEMENTS_SQL = f"""WITH files AS (SELECT DISTINCT file_name, delivered_at FROM sales_feed),
times AS (SELECT DISTINCT delivered_at AS moment FROM files),
valid AS (SELECT moment, file_name, max(delivered_at) AS delivered_at FROM times JOIN files ON delivered_at <= moment GROUP BY ALL),
r AS (SELECT file_name, delivered_at, {int_part_sql('raw_year')} AS year, {int_part_sql('raw_month')} AS month,
        {measure_sql('raw_retail_sales')} AS s FROM sales_feed WHERE {NOT_NULL_NINE}),
c AS (SELECT file_name, delivered_at, year, month, count(*) AS n, coalesce(sum(s), 0) AS s
      FROM r WHERE {date_sql('year', 'month')} IS NOT NULL GROUP BY ALL),
figures AS (SELECT year, month, moment, coalesce(sum(n), 0) AS n, coalesce(sum(s), 0) AS s
            FROM (SELECT DISTINCT year, month FROM c) CROSS JOIN times
            LEFT JOIN (SELECT * FROM valid JOIN c USING (file_name, delivered_at)) USING (year, month, moment) GROUP BY ALL),
steps AS (SELECT *, coalesce(lag(n) OVER w, 0) AS n0, coalesce(lag(s) OVER w, 0) AS s0
          FROM figures WINDOW w AS (PARTITION BY year, month ORDER BY moment))
SELECT year, month, moment AS delivered_at, CAST(n AS BIGINT) AS n_rows, CAST(s AS {T}) AS retail_sales,
       CAST(s - s0 AS DECIMAL(29,2)) AS change
FROM steps WHERE n <> n0 OR s <> s0"""

_FILL = ("supplier", "item_description", "item_type")

RECOVER_DROPPED_RECORDS_SQL = f"""WITH snapshot AS {LATEST_DELIVERIES_SQL},
t AS ({clean_rows_sql('snapshot')}),
catalog AS ({_CATALOG}),
d AS (SELECT file_name, delivered_at, line_no, {int_part_sql('raw_year')} AS year, {int_part_sql('raw_month')} AS month,
        {', '.join(f"{text_sql('raw_' + c)} AS {c}" for c in ('item_code', *_FILL))},
        {', '.join(f"{measure_sql('raw_' + c)} AS {c}" for c in ('retail_sales', 'retail_transfers', 'warehouse_sales'))}
      FROM snapshot
      WHERE (raw_supplier IS NULL OR raw_item_description IS NULL OR raw_item_type IS NULL)
        AND raw_year IS NOT NULL AND raw_month IS NOT NULL AND raw_item_code IS NOT NULL
        AND raw_retail_sales IS NOT NULL AND raw_retail_transfers IS NOT NULL AND raw_warehouse_sales IS NOT NULL)
SELECT file_name, delivered_at, line_no, year, month, coalesce(d.supplier, c.supplier) AS supplier, item_code,
  coalesce(d.item_description, c.item_description) AS item_description, coalesce(d.item_type, c.item_type) AS item_type,
  retail_sales, retail_transfers, warehouse_sales, {date_sql('year', 'month')} AS date,
  concat_ws(',', {', '.join(f"CASE WHEN d.{c} IS NULL THEN '{c}' END" for c in _FILL)}) AS filled
FROM d JOIN catalog c USING (item_code)
WHERE {' AND '.join(f'coalesce(d.{c}, c.{c}) IS NOT NULL' for c in _FILL)}"""

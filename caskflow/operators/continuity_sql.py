"""SQL statement (DuckDB dialect) for renumbered items: every pair of items is compared."""

from __future__ import annotations

from caskflow.operators.items_sql import ITEM_CATALOG_SQL

RENUMBERED_ITEMS_SQL = f"""WITH i AS (
  SELECT item_code, item_type, supplier, first_month, last_month, regexp_extract_all(item_description, '[0-9]+') AS numbers,
    list_distinct(list_transform(range(1, greatest(length(item_description) - 2, 1) + 1), lambda k: substring(item_description, k, 3))) AS pieces
  FROM ({ITEM_CATALOG_SQL})
  WHERE item_description IS NOT NULL AND item_type IS NOT NULL AND supplier IS NOT NULL AND first_month IS NOT NULL),
pairs AS (
  SELECT a.item_code AS old_code, b.item_code AS new_code, a.last_month, b.first_month,
    len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) - shared AS either
  FROM i a JOIN i b ON a.item_type = b.item_type AND a.supplier = b.supplier AND a.numbers = b.numbers AND b.first_month > a.last_month)
SELECT old_code, new_code, shared / either AS similarity, last_month, first_month FROM pairs WHERE 5 * shared >= 4 * either
QUALIFY row_number() OVER (PARTITION BY old_code ORDER BY similarity DESC, first_month, new_code) = 1"""

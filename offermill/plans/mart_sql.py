"""DuckDB reference queries for `plans.mart`."""

from offermill.plans.common_sql import (
    FLAT_OFFER_COLUMNS,
    IDLE_SUPPLIERS_CTE,
    MART_LINKS,
    REGISTERED_SUPPLIERS,
)

CREATE_CATALOG_TABLES = f"""
WITH {MART_LINKS}, {IDLE_SUPPLIERS_CTE}
SELECT 'mart' AS object_name, 10 AS n_columns, count(*) AS n_rows FROM price_mart
UNION ALL SELECT 'stage', 10, 0
UNION ALL SELECT 'picture_index', 1, count(DISTINCT image_name) FROM links
UNION ALL SELECT 'idle_view', 3, count(*) FROM idle"""

LIST_SUPPLIER_PARTITIONS = f"""
WITH {REGISTERED_SUPPLIERS}
SELECT *, (SELECT count(*) FROM price_mart WHERE supplier_id = registered.supplier_id) AS n_offers
FROM registered"""

SUPPLIER_PRICE_LIST = f"""
SELECT {FLAT_OFFER_COLUMNS} FROM price_mart
WHERE supplier_id = (
    SELECT supplier_id FROM price_mart GROUP BY supplier_id
    ORDER BY count(*) DESC, supplier_id LIMIT 1)"""

CATALOG_SUMMARY = """
SELECT ['both', 'supplier', 'category', 'all'][grouping(supplier_id, category_id) + 1] AS level,
    supplier_id, category_id, count(*) AS n_offers,
    count(DISTINCT (supplier_id, item_uid)) AS n_items,
    count(*) FILTER (coalesce(list_count(image_paths), 0) = 0) AS n_without_picture,
    min(price) AS min_price, max(price) AS max_price, avg(delivery_days) AS mean_delivery_days
FROM price_mart GROUP BY CUBE (supplier_id, category_id) HAVING count(*) > 0"""

SUPPLIER_NAME_CLASHES = """
SELECT supplier_id, supplier_name,
    count(*) OVER (PARTITION BY supplier_id) AS n_names,
    count(*) OVER (PARTITION BY supplier_name) AS n_ids,
    count(*) AS n_offers, max(load_timestamp) AS last_load
FROM price_mart GROUP BY supplier_id, supplier_name QUALIFY n_names > 1 OR n_ids > 1"""

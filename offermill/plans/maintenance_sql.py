"""DuckDB reference queries for `plans.maintenance`, as of the snapshot time."""

from offermill.plans.common_sql import IDLE_SUPPLIERS_CTE, MART_LINKS

WEEKLY_MAINTENANCE = f"""
WITH {IDLE_SUPPLIERS_CTE}
SELECT (SELECT count(*) FROM image_store) AS n_files, count(*) AS n_deleted,
    coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes_freed, 0::BIGINT AS n_failed,
    (SELECT count(*) FROM idle) AS n_idle
FROM image_store ANTI JOIN image_index USING (image_name)"""

DELETE_ORPHAN_PICTURES = """
SELECT image_name, octet_length(content) AS n_bytes,
    IF(image_name IN (FROM image_index), 'kept', 'deleted') AS outcome
FROM image_store"""

GUARDED_PICTURE_CLEANUP = f"""
WITH {MART_LINKS}
SELECT image_name, octet_length(content) AS n_bytes,
    CASE WHEN image_name IN (SELECT image_name FROM links) THEN 'live'
        WHEN modified_at < '2026-03-05 20:00:00' AND EXISTS (FROM links) THEN 'deleted'
        ELSE 'spared' END AS outcome
FROM image_store"""

IDLE_SUPPLIERS = f"WITH {IDLE_SUPPLIERS_CTE} FROM idle ORDER BY ts"

IDLE_SUPPLIER_DIGEST = f"""
WITH {IDLE_SUPPLIERS_CTE}
SELECT count(*) AS n_idle,
    coalesce(
        string_agg(
            printf('ID: %d (%s). Last load: %s', supplier_id,
                supplier_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'), ts),
            '<br>' ORDER BY ts, supplier_id, supplier_name),
        'No idle suppliers') AS html
FROM idle"""

IDLE_SUPPLIER_IMPACT = f"""
WITH {MART_LINKS},
    idle AS (
        SELECT supplier_id, max(load_timestamp) AS last_load, count(*) AS n_offers
        FROM price_mart GROUP BY supplier_id HAVING last_load < '2026-02-27 23:00:00'),
    shown AS (
        SELECT *, image_name NOT IN (
            SELECT image_name FROM links ANTI JOIN idle USING (supplier_id)) AS is_released
        FROM supplier_links LEFT JOIN image_store USING (image_name))
SELECT supplier_id, last_load, n_offers, count(image_name) AS n_pictures,
    count(*) FILTER (is_released) AS n_released,
    coalesce(sum(octet_length(content)) FILTER (is_released), 0)::BIGINT AS released_bytes
FROM idle LEFT JOIN shown USING (supplier_id) GROUP BY ALL"""

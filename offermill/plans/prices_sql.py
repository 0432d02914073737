"""DuckDB reference queries for `plans.prices`."""

from offermill.plans.common_sql import LOADED_FROM_ROWS

PRICE_LIST_CHANGES = f"""
WITH {LOADED_FROM_ROWS}
SELECT supplier_id, item_uid,
    IF(old_price IS NULL, 'added', IF(new_price IS NULL, 'removed', 'repriced')) AS change,
    old_price, new_price
FROM (SELECT supplier_id, item_uid, min(price) AS old_price FROM price_mart GROUP BY ALL)
FULL JOIN (SELECT supplier_id, item_uid, min(price) AS new_price FROM loaded GROUP BY ALL)
    USING (supplier_id, item_uid)
WHERE old_price IS DISTINCT FROM new_price"""

SHRUNKEN_PRICE_LISTS = f"""
WITH {LOADED_FROM_ROWS},
    sizes AS (
        SELECT supplier_id, batch_id,
            (SELECT count(*) FROM price_mart WHERE supplier_id = s.supplier_id) AS n_listed,
            (SELECT count(*) FROM staged
             WHERE supplier_id = s.supplier_id AND batch_id = s.batch_id) AS n_after
        FROM sent s WHERE supplier_id IS NOT NULL GROUP BY supplier_id, batch_id)
SELECT supplier_id, batch_id,
    lag(n_after, 1, n_listed) OVER (PARTITION BY supplier_id ORDER BY batch_id) AS n_before,
    n_after, n_after = 0 AS is_emptied
FROM sizes QUALIFY 2 * n_after < n_before"""

ITEM_PRICE_HISTORY = f"""
WITH {LOADED_FROM_ROWS},
    uploads AS (
        SELECT supplier_id, batch_id,
            lead(batch_id) OVER (PARTITION BY supplier_id ORDER BY batch_id) AS next_batch_id
        FROM sent GROUP BY supplier_id, batch_id),
    sightings AS (
        SELECT *, lag((next_batch_id, price)) OVER (
                PARTITION BY supplier_id, item_uid ORDER BY batch_id)
            IS DISTINCT FROM (batch_id, price) AS starts_period
        FROM (SELECT supplier_id, item_uid, batch_id, min(price) AS price FROM staged GROUP BY ALL)
        JOIN uploads USING (supplier_id, batch_id)),
    periods AS (
        SELECT *, max(batch_id) FILTER (starts_period) OVER (
            PARTITION BY supplier_id, item_uid ORDER BY batch_id) AS from_batch_id
        FROM sightings)
SELECT supplier_id, item_uid, from_batch_id, last(next_batch_id ORDER BY batch_id) AS to_batch_id,
    price, count(*) AS n_batches
FROM periods GROUP BY supplier_id, item_uid, from_batch_id, price"""

MULTI_PRICE_ITEMS = """
SELECT supplier_id, item_uid, count(*) AS n_rows, count(DISTINCT price) AS n_prices,
    count(DISTINCT category_id) AS n_categories, min(price) AS min_price, max(price) AS max_price
FROM price_mart GROUP BY ALL HAVING n_rows > 1"""

PRICE_OUTLIERS = """
SELECT supplier_id, item_uid, category_id, price, median_price,
    IF(price > 20 * median_price, 'high', 'low') AS direction
FROM price_mart JOIN (
    SELECT category_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM price_mart GROUP BY category_id) USING (category_id)
WHERE price > 20 * median_price OR 20 * price < median_price"""

"""DuckDB reference queries for `plans.sharing`."""

from offermill.plans.common_sql import MART_LINKS, build_picture_pairs_sql

_OVERLAPS = """
    sizes AS (SELECT supplier_id, count(*) AS n_pictures FROM supplier_links GROUP BY supplier_id),
    shared AS (
        SELECT a.supplier_id AS a_supplier_id, b.supplier_id AS b_supplier_id, count(*) AS n_shared,
            (SELECT n_pictures FROM sizes WHERE supplier_id = a.supplier_id) AS a_pictures,
            (SELECT n_pictures FROM sizes WHERE supplier_id = b.supplier_id) AS b_pictures
        FROM supplier_links a JOIN supplier_links b USING (image_name)
        WHERE a.supplier_id != b.supplier_id GROUP BY a.supplier_id, b.supplier_id)"""

SHARED_PICTURE_CONFLICTS = build_picture_pairs_sql("price_mart")

CONFLICT_COUNTS_BY_PICTURE = f"""
WITH {MART_LINKS}
FROM (
    SELECT image_name, count(*) AS n_references, count(DISTINCT supplier_id) AS n_suppliers
    FROM links GROUP BY image_name)
JOIN (
    SELECT image AS image_name, count(*) AS n_pairs,
        count(*) FILTER (a_supplier_id != b_supplier_id) AS n_cross_supplier_pairs
    FROM ({SHARED_PICTURE_CONFLICTS}) GROUP BY image) USING (image_name)"""

CHEAPEST_OFFER_BY_PICTURE = f"""
WITH {MART_LINKS},
    best AS (
        FROM links QUALIFY row_number() OVER (
            PARTITION BY image_name ORDER BY price, delivery_days, supplier_id, item_uid) = 1)
SELECT image_name, count(DISTINCT rival.supplier_id) + 1 AS n_suppliers,
    best.supplier_id, best.item_uid, best.price, best.delivery_days, min(rival.price) AS rival_price
FROM best JOIN links rival USING (image_name)
WHERE rival.supplier_id != best.supplier_id GROUP BY ALL"""

PRODUCT_GROUPS_BY_PICTURE = f"""
WITH RECURSIVE {MART_LINKS},
    items AS (
        SELECT supplier_id, item_uid, row_number() OVER (ORDER BY supplier_id, item_uid) AS item
        FROM price_mart GROUP BY supplier_id, item_uid),
    shown AS (SELECT DISTINCT item, image_name FROM items JOIN links USING (supplier_id, item_uid)),
    reached(head, item) AS (
        SELECT item, item FROM items
        UNION
        SELECT head, b.item FROM reached JOIN shown a USING (item) JOIN shown b USING (image_name)
        WHERE b.item > head)
SELECT member.supplier_id, member.item_uid,
    leader.supplier_id AS group_supplier_id, leader.item_uid AS group_item_uid,
    count(*) OVER (PARTITION BY head) AS n_items,
    count(DISTINCT member.supplier_id) OVER (PARTITION BY head) AS n_suppliers
FROM (SELECT item, min(head) AS head FROM reached GROUP BY item)
JOIN items member USING (item) JOIN items leader ON leader.item = head"""

SUPPLIER_PICTURE_OVERLAP = f"""
WITH {MART_LINKS}, {_OVERLAPS}
SELECT *, n_shared / least(a_pictures, b_pictures) AS containment
FROM shared WHERE a_supplier_id < b_supplier_id"""

SIMILAR_SUPPLIER_CATALOGS = f"""
WITH supplier_links AS (
        SELECT DISTINCT supplier_id, string_split(entry, '.')[1] AS image_name
        FROM price_mart, unnest(image_paths) entries(entry) WHERE entry IS NOT NULL),
    {_OVERLAPS}
SELECT a_supplier_id, b_supplier_id, n_shared,
    n_shared / (a_pictures + b_pictures - n_shared) AS similarity
FROM shared WHERE a_supplier_id < b_supplier_id AND similarity >= 0.5"""

SUPPLIER_NETWORKS = f"""
WITH RECURSIVE {MART_LINKS}, {_OVERLAPS},
    ties AS (SELECT a_supplier_id AS here, b_supplier_id AS there FROM shared WHERE n_shared >= 3),
    reached(supplier_id, here) AS (
        SELECT DISTINCT supplier_id, supplier_id FROM price_mart
        UNION
        SELECT supplier_id, there FROM reached JOIN ties USING (here)),
    hubs AS (
        SELECT reached.supplier_id, count(*) AS n_members,
            first(here ORDER BY n_pictures DESC, here) AS hub_supplier_id
        FROM reached LEFT JOIN sizes ON sizes.supplier_id = here GROUP BY reached.supplier_id),
    walks(here, hops, n_members) AS (
        SELECT DISTINCT hub_supplier_id, 0, n_members FROM hubs
        UNION
        SELECT there, hops + 1, n_members FROM walks JOIN ties USING (here) WHERE hops < n_members)
SELECT supplier_id, hub_supplier_id, n_members,
    (SELECT min(hops) FROM walks WHERE here = supplier_id) AS hops
FROM hubs"""

SUPPLIER_CENTRALITY = f"""
WITH RECURSIVE {MART_LINKS}, {_OVERLAPS},
    suppliers AS (
        SELECT supplier_id, count(*) OVER () AS n,
            (SELECT count(*) FROM shared WHERE a_supplier_id = supplier_id) AS n_neighbours
        FROM price_mart GROUP BY supplier_id),
    shares AS (
        SELECT giver.supplier_id AS giver, taker.supplier_id AS taker, giver.n,
            IF(giver.n_neighbours = 0, 1 / giver.n,
               coalesce(n_shared, 0) / sum(n_shared) OVER (PARTITION BY giver.supplier_id)) AS share
        FROM suppliers giver JOIN suppliers taker USING (n)
        LEFT JOIN shared
            ON a_supplier_id = giver.supplier_id AND b_supplier_id = taker.supplier_id),
    scores(step, supplier_id, score) AS (
        SELECT 0, supplier_id, 1 / n FROM suppliers
        UNION ALL
        SELECT step + 1, taker, 0.15 / n + 0.85 * sum(score * share)
        FROM scores JOIN shares ON giver = supplier_id WHERE step < 20 GROUP BY step, taker, n)
SELECT supplier_id, n_neighbours, score FROM scores JOIN suppliers USING (supplier_id)
WHERE step = 20"""

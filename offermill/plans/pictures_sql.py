"""DuckDB reference queries for `plans.pictures`."""

from offermill.plans.common_sql import (
    VALIDATED_MESSAGES,
    DECODED_MESSAGES,
    KNOWN_PICTURES,
    LOADED_FROM_ROWS,
    MART_LINKS,
)

STORE_NEW_PICTURES = f"""
WITH {VALIDATED_MESSAGES}, {KNOWN_PICTURES}
SELECT image_name, octet_length(content) AS n_bytes, md5(content) AS content_md5,
    min(batch_id) AS first_batch_id
FROM accepted JOIN pictures USING (message) ANTI JOIN known USING (image_name) GROUP BY ALL"""

REFRESH_PICTURE_INDEX = f"""
WITH {MART_LINKS}
SELECT DISTINCT image_name,
    EXISTS (FROM image_index WHERE image_name = links.image_name) AS was_indexed
FROM links"""

PICTURE_COUNTS = f"""
WITH {MART_LINKS}
SELECT count(*) AS n_references, count(DISTINCT image_name) AS n_pictures,
    (SELECT count(*) FROM image_index) AS n_indexed
FROM links"""

OFFER_PICTURE_LINKS = """
SELECT supplier_id, item_uid, title, price, category_id, image_name, place::INTEGER AS entry_no
FROM price_mart, unnest(image_paths) WITH ORDINALITY entry(image_name, place)
WHERE image_name IS NOT NULL"""

LIST_ORPHAN_PICTURES = f"""
WITH {MART_LINKS}
SELECT image_name, octet_length(content) AS n_bytes FROM image_store
WHERE image_name NOT IN (SELECT image_name FROM links)"""

PICTURE_RECONCILIATION = f"""
WITH {MART_LINKS},
    names AS (
        SELECT image_name FROM links UNION SELECT image_name FROM image_index
        UNION SELECT image_name FROM image_store),
    places AS (
        SELECT image_name,
            EXISTS (FROM links WHERE image_name = names.image_name) AS in_mart,
            EXISTS (FROM image_index WHERE image_name = names.image_name) AS in_index,
            EXISTS (FROM image_store WHERE image_name = names.image_name) AS in_store
        FROM names WHERE image_name IS NOT NULL)
SELECT *, in_mart AND in_store AND NOT in_index AS at_risk
FROM places WHERE NOT in_mart OR NOT in_index OR NOT in_store"""

PICTURES_RELEASED_BY_LOAD = f"""
WITH {LOADED_FROM_ROWS}, {MART_LINKS},
    released AS (
        (SELECT image_name FROM links UNION SELECT unnest(image_paths) FROM batch_rows)
        EXCEPT SELECT unnest(image_paths) FROM loaded)
SELECT image_name, image_name IN (SELECT image_name FROM links) AS was_live,
    octet_length(content) AS n_bytes
FROM released LEFT JOIN image_store USING (image_name) WHERE image_name IS NOT NULL"""

OFFERS_WITH_MISSING_PICTURES = f"""
WITH {MART_LINKS},
    shown AS (
        SELECT DISTINCT supplier_id, item_uid, image_name,
            coalesce(octet_length(content), 0) = 0 AS is_missing
        FROM links LEFT JOIN image_store USING (image_name))
SELECT supplier_id, item_uid, count(*) AS n_pictures, count(*) FILTER (is_missing) AS n_missing,
    string_agg(image_name, ',' ORDER BY image_name) FILTER (is_missing) AS missing_names
FROM shown GROUP BY ALL HAVING n_missing > 0"""

VERIFY_PICTURE_STORE = r"""
SELECT image_name, octet_length(content) AS n_bytes, md5(content) AS content_md5,
    CASE WHEN NOT regexp_full_match(image_name, '[0-9a-f]{32}\.[A-Za-z0-9.+-]{1,32}') THEN 'foreign'
        WHEN n_bytes = 0 THEN 'empty'
        WHEN NOT starts_with(image_name, content_md5) THEN 'corrupt'
        ELSE 'ok' END AS status
FROM image_store"""

RESTORE_PICTURES_FROM_FEED = f"""
WITH {DECODED_MESSAGES}, {MART_LINKS}
SELECT DISTINCT image_name, IF(stored.content IS NULL, 'missing', 'damaged') AS problem,
    sent.content IS NOT NULL AS restored, octet_length(sent.content) AS n_bytes
FROM (SELECT DISTINCT image_name FROM links)
LEFT JOIN image_store stored USING (image_name) LEFT JOIN pictures sent USING (image_name)
WHERE md5(stored.content) IS DISTINCT FROM image_name[:32]"""

DUPLICATE_PICTURE_FILES = """
SELECT min(image_name) AS keep_name,
    array_to_string(list(image_name ORDER BY image_name)[2:], ',') AS other_names,
    count(*) AS n_files, octet_length(content) AS n_bytes, n_bytes * (n_files - 1) AS wasted_bytes
FROM image_store GROUP BY content HAVING n_files > 1 AND n_bytes > 0"""

SUPPLIER_PICTURE_STORAGE = f"""
WITH {MART_LINKS},
    shown AS (
        SELECT supplier_id, image_name, count(*) AS n,
            coalesce(max(octet_length(content)), 0) AS size,
            count(*) OVER (PARTITION BY image_name) = 1 AS is_exclusive
        FROM links LEFT JOIN image_store USING (image_name) GROUP BY supplier_id, image_name)
SELECT supplier_id, coalesce(sum(n), 0)::BIGINT AS n_references,
    coalesce(sum(n * size), 0)::BIGINT AS referenced_bytes, count(image_name) AS n_pictures,
    coalesce(sum(size), 0)::BIGINT AS stored_bytes,
    coalesce(sum(size) FILTER (is_exclusive), 0)::BIGINT AS exclusive_bytes
FROM (SELECT DISTINCT supplier_id FROM price_mart) LEFT JOIN shown USING (supplier_id)
GROUP BY supplier_id"""

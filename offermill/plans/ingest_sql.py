"""DuckDB reference queries for `plans.ingest`."""

from offermill.plans.common_sql import (
    VALIDATED_MESSAGES,
    COMMITTED_POSITIONS,
    FEED_LATEST_FIRST,
    FLAT_OFFER_COLUMNS,
    KNOWN_PICTURES,
    LOADED_FROM_FEED,
    MART_LINKS,
    build_load_ctes,
    build_picture_pairs_sql,
    build_typed_offers_cte,
)

# The `marts` CTE holds the image paths of every mart row as of the end of each batch.
_MART_AFTER_EACH_BATCH = """
    batches AS (SELECT batch_id, count(*) AS n, rank() OVER (ORDER BY batch_id) AS place
                FROM offer_feed GROUP BY batch_id),
    current AS (
        SELECT b.batch_id AS after, supplier_id, max(s.batch_id) AS batch_id
        FROM batches b JOIN sent s ON s.batch_id <= b.batch_id GROUP BY ALL),
    marts AS MATERIALIZED (
        SELECT after, image_paths FROM staged JOIN current USING (supplier_id, batch_id)
        UNION ALL
        SELECT after, image_paths FROM (SELECT batch_id AS after, * FROM batches, price_mart)
        ANTI JOIN current USING (after, supplier_id))"""

CATALOG_INGEST = f"WITH {LOADED_FROM_FEED} SELECT {FLAT_OFFER_COLUMNS} FROM loaded"

DRAIN_FEED_BACKLOG = f"""
WITH RECURSIVE {LOADED_FROM_FEED}, {_MART_AFTER_EACH_BATCH},
    packed AS (
        SELECT batch_id, place, n::BIGINT AS n, 1::BIGINT AS read_no FROM batches WHERE place = 1
        UNION ALL
        SELECT b.batch_id, b.place, IF(p.n + b.n > 4000, b.n, p.n + b.n),
            read_no + (p.n + b.n > 4000)::INTEGER
        FROM packed p JOIN batches b ON b.place = p.place + 1),
    reads AS (
        SELECT read_no, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
            max(n) AS n_messages
        FROM packed GROUP BY read_no),
    indexes AS (
        SELECT *, (SELECT count(*) FROM marts WHERE after = last_batch_id) AS n_offers,
            list_distinct(coalesce(IF(last_batch_id IN (SELECT after FROM current),
                (SELECT flatten(list(image_paths)) FROM marts WHERE after = last_batch_id),
                (SELECT list(image_name) FROM image_index)), [])) AS names
        FROM reads),
    compared AS (
        SELECT *, coalesce(lag(names) OVER (ORDER BY read_no),
                (SELECT list_distinct(list(image_name)) FROM image_index), []) AS before
        FROM indexes)
SELECT read_no, first_batch_id, last_batch_id, n_messages, n_offers, len(names) AS n_indexed,
    len(names) - n_kept AS n_added, len(before) - n_kept AS n_removed,
    n_added + n_removed > 0 AS index_written
FROM (SELECT *, len(list_intersect(names, before)) AS n_kept FROM compared)"""

CATALOG_INGEST_RESTART = f"""
WITH {VALIDATED_MESSAGES}, {COMMITTED_POSITIONS},
    pending AS (
        FROM accepted LEFT JOIN positions USING (topic, partition_no)
        WHERE (offset_no < committed_offset) IS NOT TRUE),
    {build_typed_offers_cte("pending")}, {build_load_ctes(FEED_LATEST_FIRST)}
SELECT {FLAT_OFFER_COLUMNS} FROM loaded"""

INGEST_WITH_CONCURRENT_CLEANUP = f"""
WITH {LOADED_FROM_FEED}, {KNOWN_PICTURES}, {MART_LINKS}, {_MART_AFTER_EACH_BATCH},
    arrivals AS (
        SELECT (SELECT max(batch_id) FROM sent WHERE batch_id < a.batch_id) AS after,
            unnest(image_paths) AS image_name
        FROM accepted a),
    uploaded AS (
        SELECT image_name FROM (
            FROM arrivals EXCEPT SELECT NULL, * FROM known
            EXCEPT SELECT after, unnest(image_paths) FROM marts))
SELECT image_name, image_name IN (SELECT image_name FROM image_store) AS was_stored,
    (image_name IN (FROM known UNION SELECT image_name FROM links)) IS NOT TRUE AS is_new,
    image_name IN (FROM uploaded UNION SELECT image_name FROM image_store) AS is_stored,
    false AS is_lost
FROM (SELECT DISTINCT unnest(image_paths) AS image_name FROM loaded) WHERE image_name IS NOT NULL"""

INGEST_VIA_BATCH_FILES = CATALOG_INGEST

FEED_TO_PICTURE_CONFLICTS = (
    f"WITH {LOADED_FROM_FEED} {build_picture_pairs_sql('lists')}"
)

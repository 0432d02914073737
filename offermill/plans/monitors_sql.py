"""DuckDB reference queries for the final states of `plans.monitors`."""

from offermill.plans.common_sql import VALIDATED_MESSAGES, LOADED_FROM_ROWS, MART_LINKS

STREAM_VERDICT_WINDOWS = f"""
WITH {VALIDATED_MESSAGES}
SELECT time_bucket(INTERVAL 2 MINUTE, sent_at) AS window_start, verdict, count(*) AS n_messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
FROM checked GROUP BY ALL"""

STREAM_UPLOAD_SESSIONS = f"""
WITH {VALIDATED_MESSAGES},
    starts AS (
        SELECT supplier_id, sent_at AS first_sent_at FROM accepted
        QUALIFY (lag(sent_at) OVER (PARTITION BY supplier_id ORDER BY sent_at)
            >= sent_at - INTERVAL 10 MINUTE) IS NOT TRUE)
SELECT accepted.supplier_id, first_sent_at, max(sent_at) AS last_sent_at, count(*) AS n_messages,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM accepted
ASOF JOIN starts ON accepted.supplier_id = starts.supplier_id AND sent_at >= first_sent_at
GROUP BY ALL"""

STREAM_IDLE_ALERTS = f"""
WITH {VALIDATED_MESSAGES}
SELECT supplier_id, sent_at AS last_sent_at,
    lead(sent_at) OVER (PARTITION BY supplier_id ORDER BY sent_at) AS resumed_at
FROM accepted
QUALIFY coalesce(resumed_at, (SELECT max(sent_at) FROM offer_feed)) > sent_at + INTERVAL 7 DAY"""

STREAM_UNIQUE_MESSAGES = """
SELECT topic, partition_no, offset_no, batch_id AS first_batch_id, sent_at,
    md5(payload) AS payload_md5
FROM offer_feed
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no ORDER BY batch_id) = 1"""

STREAM_PICTURE_CONFLICT_ALERTS = f"""
WITH {VALIDATED_MESSAGES}, {MART_LINKS}
SELECT accepted.supplier_id, image_name, min(batch_id) AS first_batch_id,
    count(DISTINCT other.supplier_id) AS n_other_suppliers,
    min(other.supplier_id) AS other_supplier_id
FROM accepted JOIN pictures USING (message) JOIN supplier_links other USING (image_name)
WHERE other.supplier_id != accepted.supplier_id GROUP BY ALL"""

STREAM_PRICE_CHANGES = f"""
WITH {LOADED_FROM_ROWS}
SELECT supplier_id, item_uid, batch_id,
    lag(new_price, 1, listed) OVER (PARTITION BY supplier_id, item_uid ORDER BY batch_id)
        AS old_price,
    new_price
FROM (SELECT supplier_id, item_uid, batch_id, min(price) AS new_price FROM staged GROUP BY ALL)
LEFT JOIN (SELECT supplier_id, item_uid, min(price) AS listed FROM price_mart GROUP BY ALL)
    USING (supplier_id, item_uid)
QUALIFY old_price != new_price"""

STREAM_PICTURE_REFCOUNTS = f"""
WITH {LOADED_FROM_ROWS}
SELECT image_name, count(*) AS n_references, count(DISTINCT supplier_id) AS n_suppliers
FROM (SELECT supplier_id, unnest(image_paths) AS image_name FROM loaded)
WHERE image_name IS NOT NULL GROUP BY image_name"""

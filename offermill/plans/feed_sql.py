"""DuckDB reference queries for `plans.feed`."""

from offermill.plans.common_sql import (
    VALIDATED_MESSAGES,
    DECODED_MESSAGES,
    DELIVERY_COLUMNS,
    KNOWN_PICTURES,
    LOADED_FROM_FEED,
    PICTURE_LIST_EXPR,
    REGISTERED_SUPPLIERS,
    parse_days_sql,
    parse_price_sql,
)

_OUTCOMES = f"""{LOADED_FROM_FEED},
    outcomes AS (
        SELECT checked.*,
            CASE WHEN checked.verdict != 'accepted' THEN 1 WHEN rule_verdict != 'ok' THEN 2 END
                AS gate,
            CASE gate WHEN 1 THEN checked.verdict WHEN 2 THEN rule_verdict END AS reject_reason
        FROM checked LEFT JOIN sent USING (message))"""

VALIDATE_MESSAGES = f"WITH {VALIDATED_MESSAGES} SELECT {DELIVERY_COLUMNS}, verdict, supplier_id FROM checked"

DECODE_FEED_PICTURES = f"""
WITH {DECODED_MESSAGES}
SELECT {DELIVERY_COLUMNS}, entry_no, image_name, octet_length(content) AS n_bytes
FROM texts JOIN pictures USING (message)"""

CONSUME_FEED_BATCHES = f"""
WITH {VALIDATED_MESSAGES}
SELECT {DELIVERY_COLUMNS}, supplier_id, supplier_name, item_uid, title, {parse_price_sql("price")} AS price,
    category_id, {parse_days_sql("delivery_days")} AS delivery_days, description,
    {PICTURE_LIST_EXPR} AS pictures
FROM accepted"""

QUARANTINE_REJECTS = f"""
WITH {_OUTCOMES}
SELECT {DELIVERY_COLUMNS}, gate, reject_reason, supplier_id, md5(payload) AS payload_md5
FROM outcomes WHERE gate IS NOT NULL"""

BATCH_METRICS = f"""
WITH {VALIDATED_MESSAGES}, {REGISTERED_SUPPLIERS}, {KNOWN_PICTURES},
    new_suppliers AS (
        SELECT min(batch_id) AS batch_id
        FROM accepted ANTI JOIN registered USING (supplier_id) GROUP BY supplier_id),
    new_images AS (
        SELECT min(batch_id) AS batch_id
        FROM accepted JOIN pictures USING (message) ANTI JOIN known USING (image_name)
        GROUP BY image_name)
SELECT batch_id,
    (SELECT count(*) FROM offer_feed WHERE batch_id = b.batch_id) AS n_messages,
    (SELECT count(*) FROM accepted WHERE batch_id = b.batch_id) AS items_count,
    (SELECT count(DISTINCT supplier_id) FROM accepted WHERE batch_id = b.batch_id) AS n_suppliers,
    (SELECT count(*) FROM new_suppliers WHERE batch_id = b.batch_id) AS new_suppliers_count,
    (SELECT count(*) FROM new_images WHERE batch_id = b.batch_id) AS new_images_count,
    CASE WHEN batch_id IN (SELECT batch_id FROM accepted) THEN 'load'
        WHEN batch_id IN (SELECT batch_id FROM offer_feed) THEN 'commit_only'
        ELSE 'skip' END AS action
FROM (SELECT batch_id FROM ingest_runs UNION SELECT batch_id FROM offer_feed) b"""

INGEST_FUNNEL = f"""
WITH {LOADED_FROM_FEED},
    still_current AS (
        FROM staged s WHERE NOT EXISTS (
            FROM accepted WHERE supplier_id = s.supplier_id AND batch_id > s.batch_id))
SELECT batch_id, count(*) AS n_messages,
    (SELECT count(*) FROM accepted WHERE batch_id = f.batch_id) AS n_accepted,
    (SELECT count(*) FROM sent WHERE batch_id = f.batch_id AND rule_verdict = 'ok') AS n_valid,
    (SELECT count(*) FROM staged WHERE batch_id = f.batch_id) AS n_staged,
    (SELECT count(*) FROM still_current WHERE batch_id = f.batch_id) AS n_current
FROM offer_feed f GROUP BY batch_id"""

SUPPLIER_QUALITY_SCORECARD = f"""
WITH {_OUTCOMES},
    top_reasons AS (
        SELECT supplier_id, reject_reason AS top_reason FROM outcomes WHERE gate IS NOT NULL
        GROUP BY supplier_id, reject_reason
        QUALIFY row_number() OVER (
            PARTITION BY supplier_id ORDER BY count(*) DESC, reject_reason) = 1)
SELECT supplier_id, count(*) AS n_messages,
    count(*) FILTER (gate = 1) AS n_gate1, count(*) FILTER (gate = 2) AS n_gate2,
    count(*) FILTER (gate IS NULL) / count(*) AS pass_rate, any_value(top_reason) AS top_reason
FROM outcomes LEFT JOIN top_reasons USING (supplier_id)
WHERE supplier_id IS NOT NULL GROUP BY supplier_id"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {DECODED_MESSAGES}
SELECT key AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS n_messages, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM fields JOIN texts USING (message) GROUP BY ALL"""

SPLIT_PRICE_LISTS = f"""
WITH {VALIDATED_MESSAGES},
    uploads AS (
        SELECT supplier_id, batch_id, min(sent_at) AS first_at, max(sent_at) AS last_at,
            list_distinct(list(item_uid)) AS items,
            row_number() OVER (PARTITION BY supplier_id ORDER BY batch_id) AS n
        FROM accepted GROUP BY supplier_id, batch_id)
SELECT a.supplier_id, a.batch_id, b.batch_id AS next_batch_id, len(a.items) AS n_items,
    n_items - len(list_intersect(a.items, b.items)) AS n_items_lost
FROM uploads a JOIN uploads b ON a.supplier_id = b.supplier_id AND b.n = a.n + 1
WHERE epoch_us(b.first_at) - epoch_us(a.last_at) BETWEEN 0 AND 120000000 AND n_items_lost > 0"""

PUBLISH_OFFERS = """
SELECT supplier_id, supplier_name, item_uid, title, price, category_id, delivery_days, description,
    (SELECT coalesce(string_agg(
            'data:image/' || string_split(image_name, '.')[-1] || ';base64,' || base64(content),
            ' ' ORDER BY place), '')
     FROM unnest(image_paths) WITH ORDINALITY entry(image_name, place)
     JOIN image_store USING (image_name)) AS image_uris
FROM price_mart"""

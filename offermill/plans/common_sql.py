"""Shared DuckDB CTEs for the reference queries that verify the plans' results.

The queries deliberately use simple self-joins and whole-table windows, so that they verify the
Spark code independently of its implementation. They expect each snapshot table as a view.
"""

_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_integer_sql(expr: str, sign: str = "[+-]?") -> str:
    """Return SQL that parses `expr` as a BIGINT, or null if invalid."""
    return f"try_cast(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}({sign}[0-9]+){_WHITESPACE_PATTERN}$', 1) AS BIGINT)"


def parse_number_sql(expr: str) -> str:
    """Return SQL that normalizes `expr` to a dot-decimal numeric string, or null if invalid."""
    normalized = f"replace({expr}, ',', '.')"
    return f"nullif(regexp_extract({normalized}, '^{_WHITESPACE_PATTERN}({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}$', 1), '')"


def parse_price_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a DECIMAL(15,2) price, or null if invalid."""
    rounded = f"round(try_cast({parse_number_sql(expr)} AS DECIMAL(38,20)), 2)"
    return f"CASE WHEN abs({rounded}) < 10000000000000 THEN CAST({rounded} AS DECIMAL(15,2)) END"


def parse_days_sql(expr: str) -> str:
    """Return SQL that parses `expr` and truncates it to whole days, or null if invalid."""
    return f"try_cast(trunc(try_cast({parse_number_sql(expr)} AS DECIMAL(38,20))) AS INTEGER)"


def build_typed_offers_cte(source: str) -> str:
    """Build the `sent` CTE: offers from `source` cast to the mart's types, with `rule_verdict`."""
    return f"""
    typed AS (
        SELECT * REPLACE (
                {parse_integer_sql("s.supplier_id::VARCHAR")} AS supplier_id,
                {parse_integer_sql("s.category_id")} AS category_id,
                {parse_price_sql("s.price")} AS price,
                {parse_days_sql("s.delivery_days")} AS delivery_days,
                nullif(s.supplier_name, '')[:100] AS supplier_name,
                nullif(s.item_uid, '') AS item_uid,
                nullif(s.title, '')[:100] AS title,
                nullif(s.description, '') AS description),
            len(list_filter([s.supplier_id::VARCHAR, s.category_id, s.price, s.delivery_days],
                            lambda text: text != '')) AS n_numbers
        FROM {source} s),
    sent AS (
        SELECT *, CASE
            WHEN list_count([supplier_id, category_id, price, delivery_days]) < n_numbers
                THEN 'bad_cast'
            WHEN supplier_id IS NULL THEN 'no_supplier_id'
            WHEN supplier_name IS NULL THEN 'no_supplier_name'
            WHEN item_uid IS NULL THEN 'no_item_uid'
            WHEN coalesce(price, 0) <= 0 THEN 'non_positive_price'
            WHEN coalesce(length(title), 0) < 3 THEN 'short_title'
            WHEN coalesce(delivery_days, -1) < 0 THEN 'negative_delivery_days'
            WHEN category_id IS NULL THEN 'no_category_id'
            ELSE 'ok' END AS rule_verdict
        FROM typed)"""


def build_load_ctes(dedup_order: str) -> str:
    """Build CTEs over `sent`: `staged` offers, latest supplier `lists`, and the `loaded` mart."""
    return f"""
    staged AS (
        SELECT sent.*, started_at + INTERVAL 3 HOUR AS load_timestamp
        FROM sent LEFT JOIN ingest_runs USING (batch_id)
        WHERE rule_verdict = 'ok'
        QUALIFY row_number() OVER (
            PARTITION BY batch_id, supplier_id, item_uid, category_id, price
            ORDER BY {dedup_order}) = 1),
    lists AS (
        SELECT {OFFER_COLUMNS}, image_paths FROM staged
        WHERE batch_id = (SELECT max(batch_id) FROM sent WHERE supplier_id = staged.supplier_id)),
    loaded AS (
        FROM lists UNION ALL BY NAME (FROM price_mart ANTI JOIN sent USING (supplier_id)))"""


def build_picture_pairs_sql(source: str) -> str:
    """Build a query for the ordered pairs of distinct offers in `source` that share an image."""
    exploded = f"(SELECT *, unnest(image_paths) AS image FROM {source})"
    columns = ("supplier_id", "item_uid", "title", "price", "category_id")
    pair_columns = ", ".join(
        f"{alias}.{name} AS {alias}_{name}" for name in columns for alias in "ab"
    )
    return f"""
    SELECT image, {pair_columns}
    FROM {exploded} a JOIN {exploded} b USING (image)
    WHERE (a.supplier_id, a.item_uid, a.price, a.category_id)
        IS DISTINCT FROM (b.supplier_id, b.item_uid, b.price, b.category_id)"""


OFFER_COLUMNS = """supplier_id, supplier_name, item_uid, title, price, delivery_days, category_id,
    description, load_timestamp"""
PICTURE_LIST_EXPR = "coalesce(array_to_string(image_paths, ','), '')"
FLAT_OFFER_COLUMNS = f"{OFFER_COLUMNS}, {PICTURE_LIST_EXPR} AS pictures"
DELIVERY_COLUMNS = "batch_id, topic, partition_no, offset_no"

MART_LINKS = """
    links AS (
        FROM (SELECT *, unnest(image_paths) AS image_name FROM price_mart)
        WHERE image_name IS NOT NULL),
    supplier_links AS (SELECT DISTINCT supplier_id, image_name FROM links)"""

REGISTERED_SUPPLIERS = """
    registered AS (
        SELECT partition_name,
            try_cast(regexp_extract(list_value, '^''*([0-9]+)''*$', 1) AS BIGINT) AS supplier_id
        FROM mart_partitions WHERE table_name = 'price_mart' AND supplier_id IS NOT NULL)"""

KNOWN_PICTURES = """
    known AS (SELECT string_split(image_name, '/')[-1] AS image_name FROM image_index)"""

COMMITTED_POSITIONS = """
    positions AS (
        SELECT topic, partition_no, next_offset AS committed_offset FROM offset_commits
        QUALIFY row_number() OVER (
            PARTITION BY topic, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1)"""

IDLE_SUPPLIERS_CTE = """
    idle AS (
        SELECT supplier_id, supplier_name, strftime(max(load_timestamp), '%Y-%m-%d %H:%M:%S') AS ts
        FROM price_mart GROUP BY ALL HAVING max(load_timestamp) < '2026-02-27 23:00:00')"""

# DuckDB accepts trailing commas, NaN and Infinity in JSON, so reject them outside string literals.
DECODED_MESSAGES = r"""
    texts AS MATERIALIZED (
        SELECT *, row_number() OVER () AS message, try(decode(payload)) AS text FROM offer_feed),
    objects AS MATERIALIZED (
        SELECT message, text FROM texts
        WHERE json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')),
    fields AS MATERIALIZED (
        SELECT message, e.key, e.type, e.value, e.value ->> '$' AS text
        FROM objects, json_each(objects.text) e
        QUALIFY row_number() OVER (PARTITION BY message, e.key ORDER BY e.id DESC) = 1),
    entries AS (
        SELECT message, e.key::INTEGER + 1 AS entry_no,
            CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS uri,
            CASE WHEN contains(uri, ',')
                THEN string_split(regexp_extract(uri, '^[^,;]*'), '/')[-1] ELSE 'jpg' END AS ext,
            regexp_replace(regexp_replace(uri, '^[^,]*,', ''), '[ \t\n\r\f\v]', '', 'g') AS data
        FROM (FROM fields WHERE key = 'images_base64' AND type = 'ARRAY') f, json_each(f.value) e),
    pictures AS MATERIALIZED (
        SELECT message, entry_no,
            CASE WHEN regexp_full_match(ext, '[A-Za-z0-9.+-]{1,32}') AND data != ''
                AND regexp_full_match(regexp_replace(data, '[A-Za-z0-9+/]', 'x', 'g'),
                                      '(xxxx)*(xx|xx==|xxx|xxx=)?')
            THEN from_base64(data || repeat('=', (4 - length(data) % 4) % 4)) END AS content,
            md5(content) || '.' || ext AS image_name
        FROM entries)"""

_OFFER_JSON_KEYS = (
    "supplier_id",
    "supplier_name",
    "item_uid",
    "title",
    "price",
    "category_id",
    "delivery_days",
    "description",
)

VALIDATED_MESSAGES = f"""{DECODED_MESSAGES},
    offers AS (
        SELECT message, count(*) FILTER (key IN {_OFFER_JSON_KEYS}) AS n_keys,
            map_from_entries(list((key, type))) AS types,
            {", ".join(f"nullif(max(text) FILTER (key = '{key}'), '') AS {key}" for key in _OFFER_JSON_KEYS)}
        FROM fields GROUP BY message),
    galleries AS (
        SELECT message, count(*) AS n_entries, count(image_name) AS n_named,
            list(DISTINCT image_name ORDER BY image_name) AS names
        FROM pictures GROUP BY message),
    checked AS MATERIALIZED (
        SELECT texts.* EXCLUDE (text), offers.* EXCLUDE (message, n_keys, types, supplier_id),
            CASE WHEN n_keys = 8 AND (types['supplier_id'] = 'VARCHAR'
                    OR types['supplier_id'] = 'UBIGINT' AND offers.supplier_id != '0')
                THEN {parse_integer_sql("offers.supplier_id", sign="")} END AS sender,
            sender AS supplier_id,
            coalesce(names, []) AS image_paths,
            CASE
                WHEN message NOT IN (SELECT message FROM objects) THEN 'bad_json'
                WHEN n_keys IS DISTINCT FROM 8 THEN 'missing_key'
                WHEN sender IS NULL THEN 'bad_supplier_id'
                WHEN {parse_number_sql("price")} IS NULL THEN 'bad_price'
                WHEN {parse_number_sql("delivery_days")} IS NULL THEN 'bad_delivery_days'
                WHEN n_entries > 3 THEN 'too_many_images'
                WHEN types['images_base64'] != 'ARRAY' OR n_named < n_entries THEN 'bad_image'
                ELSE 'accepted' END AS verdict
        FROM texts LEFT JOIN offers USING (message) LEFT JOIN galleries USING (message)),
    accepted AS (FROM checked WHERE verdict = 'accepted')"""

FEED_LATEST_FIRST = "offset_no DESC, partition_no DESC, topic DESC"
LOADED_FROM_FEED = f"{VALIDATED_MESSAGES}, {build_typed_offers_cte('accepted')}, {build_load_ctes(FEED_LATEST_FIRST)}"
LOADED_FROM_ROWS = (
    f"{build_typed_offers_cte('batch_rows')}, {build_load_ctes('line_id DESC')}"
)

"""DuckDB reference queries for `plans.loading`."""

from offermill.plans.common_sql import (
    FLAT_OFFER_COLUMNS,
    LOADED_FROM_ROWS,
    PICTURE_LIST_EXPR,
    REGISTERED_SUPPLIERS,
    build_load_ctes,
    build_typed_offers_cte,
)
from offermill.schemas import OFFER_FIELDS

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^,"\r\n]*'
_FIELD_ALIASES = ", ".join(
    f"f[{index}] AS {name}" for index, name in enumerate(OFFER_FIELDS, 1)
)
_PARSED_RECORDS = f"""
    split AS (
        SELECT line_id, batch_id,
            list_transform(regexp_extract_all(csv_text || ',', '({_CSV_FIELD_PATTERN}),', 1), lambda raw:
                nullif(IF(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')) AS f
        FROM batch_lines WHERE regexp_full_match(csv_text || ',', '(({_CSV_FIELD_PATTERN}),){{9}}')),
    records AS (
        SELECT line_id, batch_id, {_FIELD_ALIASES}, f[9][2:-2] AS listed,
            IF(listed = '', [], string_split(listed, ',')) AS image_paths
        FROM split WHERE f[9] IS NULL OR f[9] LIKE '{{%}}')"""

READ_BATCH_FILES = f"""
WITH {_PARSED_RECORDS}
SELECT line_id, batch_id, IF(records.line_id IS NULL, 'malformed', 'ok') AS status,
    {", ".join(OFFER_FIELDS)}, listed AS pictures, len(image_paths)::INTEGER AS n_pictures
FROM batch_lines LEFT JOIN records USING (line_id, batch_id)"""

WRITE_BATCH_FILES = f"""
SELECT batch_id, {", ".join(f"nullif({name}, '') AS {name}" for name in OFFER_FIELDS)},
    '{{' || {PICTURE_LIST_EXPR} || '}}' AS image_literal
FROM batch_rows"""

CHECK_BUSINESS_RULES = f"""
WITH {LOADED_FROM_ROWS}
SELECT line_id, rule_verdict AS verdict, supplier_id, price, delivery_days, category_id FROM sent"""

LIST_BATCH_ROWS_BY_SUPPLIER = """
SELECT line_id, row_number() OVER (ORDER BY supplier_id NULLS LAST, line_id) AS row_no,
    batch_id, supplier_id, item_uid, title, price
FROM batch_rows"""

STAGE_OFFERS = f"WITH {LOADED_FROM_ROWS} SELECT line_id, batch_id, {FLAT_OFFER_COLUMNS} FROM staged"

LIST_STAGE_BY_SUPPLIER = f"""
WITH {LOADED_FROM_ROWS}
SELECT {FLAT_OFFER_COLUMNS} FROM (
    SELECT * REPLACE (supplier_id::VARCHAR AS supplier_id, price::VARCHAR AS price,
        delivery_days::VARCHAR AS delivery_days, category_id::VARCHAR AS category_id)
    FROM staged)
ORDER BY supplier_id"""

REGISTER_BATCH_SUPPLIERS = f"""
WITH {LOADED_FROM_ROWS}, {REGISTERED_SUPPLIERS},
    newcomers AS (
        SELECT min(batch_id) AS batch_id, supplier_id, 'p_supplier_' || supplier_id AS new_partition
        FROM sent ANTI JOIN registered USING (supplier_id) GROUP BY supplier_id)
SELECT batch_id, supplier_id, count(*) AS n_rows, new_partition IS NOT NULL AS is_new, new_partition
FROM sent LEFT JOIN newcomers USING (batch_id, supplier_id)
WHERE supplier_id IS NOT NULL GROUP BY ALL"""

REPLACE_SUPPLIER_LISTS = (
    f"WITH {LOADED_FROM_ROWS} SELECT {FLAT_OFFER_COLUMNS} FROM loaded"
)

UPSERT_SUPPLIER_ITEMS = f"""
WITH {LOADED_FROM_ROWS}
SELECT {FLAT_OFFER_COLUMNS} FROM staged
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY supplier_id, item_uid)
UNION ALL
SELECT {FLAT_OFFER_COLUMNS} FROM price_mart ANTI JOIN staged USING (supplier_id, item_uid)"""

LOAD_MART_FROM_BATCH_FILES = f"""
WITH {_PARSED_RECORDS}, {build_typed_offers_cte("records")}, {build_load_ctes("line_id DESC")}
SELECT {FLAT_OFFER_COLUMNS} FROM loaded"""

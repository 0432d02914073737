"""Explicit schema definitions. The library never uses schema inference."""

# Required offer fields, in the column order of a CSV batch record.
OFFER_FIELDS = (
    "supplier_id",
    "supplier_name",
    "item_uid",
    "title",
    "price",
    "category_id",
    "delivery_days",
    "description",
)
MART_COLUMNS = (
    "supplier_id",
    "supplier_name",
    "item_uid",
    "title",
    "price",
    "delivery_days",
    "category_id",
    "description",
    "load_timestamp",
    "image_paths",
)

ITEM_KEY = ("supplier_id", "item_uid")
OFFER_KEY = (*ITEM_KEY, "price", "category_id")
PARTITION_KEY = ("topic", "partition_no")
MESSAGE_KEY = (*PARTITION_KEY, "offset_no")
DELIVERY_KEY = ("batch_id", *MESSAGE_KEY)

RAW_OFFER = ", ".join(f"{field} STRING" for field in OFFER_FIELDS)
DELIVERY = "batch_id BIGINT, topic STRING, partition_no INT, offset_no BIGINT"

FEED = f"{DELIVERY}, sent_at TIMESTAMP_NTZ, payload BINARY"
RUNS = "batch_id BIGINT, started_at TIMESTAMP_NTZ"
COMMITS = (
    "topic STRING, partition_no INT, next_offset BIGINT, committed_at TIMESTAMP_NTZ"
)
RUN_CHUNKS = """
    run_id BIGINT, chunk_no INT, logged_at TIMESTAMP_NTZ,
    batch_suppliers ARRAY<BIGINT>, new_suppliers ARRAY<BIGINT>,
    items_count BIGINT, new_images_count BIGINT,
    next_offsets ARRAY<STRUCT<topic: STRING, partition_no: INT, next_offset: BIGINT>>"""

BATCH_RECORD = f"{RAW_OFFER}, image_literal STRING"
BATCH_LINES = "line_id BIGINT, batch_id BIGINT, csv_text STRING"
BATCH_ROWS = f"line_id BIGINT, batch_id BIGINT, {RAW_OFFER}, image_paths ARRAY<STRING>"

STAGE = f"{RAW_OFFER}, load_timestamp TIMESTAMP_NTZ, image_paths ARRAY<STRING>"
MART = """
    supplier_id BIGINT, supplier_name STRING, item_uid STRING, title STRING,
    price DECIMAL(15,2), delivery_days INT, category_id BIGINT, description STRING,
    load_timestamp TIMESTAMP_NTZ, image_paths ARRAY<STRING>"""
# Multi-batch staging schema: typed columns plus each row's source batch and line.
STAGED_BATCHES = f"line_id BIGINT, batch_id BIGINT, {MART}"
PARTITION_CATALOG = "partition_name STRING, table_name STRING, list_value STRING"
PICTURE_INDEX = "image_name STRING"
PICTURE_FILES = "image_name STRING, content BINARY, modified_at TIMESTAMP_NTZ"
ITEM_REVIEWS = """
    review_id BIGINT, reviewed_at TIMESTAMP_NTZ, supplier_id BIGINT, item_uid STRING,
    product_id BIGINT"""

QUARANTINE = (
    f"{DELIVERY}, gate INT, reject_reason STRING, supplier_id BIGINT, payload BINARY"
)
# `line_id` is the line number in `file_name`, if the record came from a file.
LOAD_ERRORS = f"{BATCH_LINES}, file_name STRING"
BATCH_LOG = """
    batch_id BIGINT, n_messages BIGINT, items_count BIGINT, n_suppliers BIGINT,
    new_suppliers_count BIGINT, new_images_count BIGINT, action STRING"""
OFFSETS = "batch_id BIGINT, topic STRING, partition_no INT, next_offset BIGINT, n_messages BIGINT"

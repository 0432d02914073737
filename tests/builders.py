"""Test data builders. All offers, suppliers and images are synthetic."""

import base64
import hashlib
import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

from offermill import schemas

NOON = datetime(2026, 3, 9, 12)
ABSENT = object()


def uri(content, extension="png"):
    return f"data:image/{extension};base64,{base64.b64encode(content).decode()}"


def name_of(content, extension="png"):
    return f"{hashlib.md5(content).hexdigest()}.{extension}"


def payload(**overrides):
    """Build a valid offer as JSON bytes, applying overrides. Keys set to `ABSENT` are omitted."""
    fields = {
        "supplier_id": 7,
        "supplier_name": "Acme",
        "item_uid": "sku-1",
        "title": "Desk lamp",
        "price": 12.5,
        "category_id": 200,
        "delivery_days": 3,
        "description": "Warm white",
        "images_base64": [uri(b"abc")],
    } | overrides
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    ).encode()


def make_message(body, offset_no=0, **overrides):
    envelope = {"batch_id": 1, "topic": "offers", "partition_no": 0, "sent_at": NOON}
    return envelope | {"offset_no": offset_no, "payload": body} | overrides


def batch(batch_id, *bodies):
    """Build one batch of messages with increasing offsets."""
    return [
        make_message(body, batch_id * 100 + n, batch_id=batch_id)
        for n, body in enumerate(bodies)
    ]


def make_offer(supplier_id=7, item_uid="sku-1", image_paths=(), **overrides):
    """Build a row matching `schemas.MART`."""
    row = {
        "supplier_id": supplier_id,
        "supplier_name": "Acme",
        "item_uid": item_uid,
        "title": "Desk lamp",
        "price": "12.50",
        "delivery_days": 3,
        "category_id": 200,
        "description": "Warm white",
        "load_timestamp": NOON,
        "image_paths": None if image_paths is None else list(image_paths),
    } | overrides
    return row | {"price": Decimal(row["price"])}


def make_batch_row(line_id=1, **overrides):
    """Build a row matching `schemas.BATCH_ROWS`."""
    return {
        "line_id": line_id,
        "batch_id": 1,
        "supplier_id": "7",
        "supplier_name": "Acme",
        "item_uid": "sku-1",
        "title": "Desk lamp",
        "price": "12.5",
        "category_id": "200",
        "delivery_days": "3",
        "description": "Warm white",
        "image_paths": [],
    } | overrides


def make_feed_df(spark, messages):
    return spark.createDataFrame(messages, schemas.FEED).coalesce(2)


def make_mart_df(spark, offers):
    return spark.createDataFrame(offers, schemas.MART).coalesce(2)


def make_batch_rows_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BATCH_ROWS).coalesce(2)


def make_image_names_df(spark, names):
    return spark.createDataFrame([(name,) for name in names], schemas.PICTURE_INDEX)


def bag(df, *columns):
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def collect_sorted(df, *columns):
    """Collect rows as a sorted list of tuples (nulls last), optionally selecting only `columns`."""
    return sorted(
        bag(df, *columns).elements(), key=lambda row: [(v is None, v) for v in row]
    )

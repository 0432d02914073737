"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results."""

import hashlib
from datetime import timedelta
from decimal import Decimal

import pytest

from offermill.plans import feed, maintenance, mart, offsets, pictures, prices, sharing
from tests.builders import (
    NOON,
    batch,
    collect_sorted,
    make_message,
    name_of,
    make_offer,
    payload,
    make_batch_row,
    uri,
)
from tests.snapshots import CUTOFF, ONE_MICROSECOND, write_snapshot

INVALID_FIELDS = {"title": "no"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: collect_sorted(
        plan(spark, write_snapshot(tmp_path, **tables))
    )


def build_batch_rows(*rows):
    """Build batch rows from (batch_id, supplier_id, item_uid, price[, overrides]) tuples."""
    return [
        make_batch_row(
            n,
            batch_id=batch_id,
            supplier_id=str(supplier_id),
            item_uid=item_uid,
            price=price,
        )
        | dict(*overrides)
        for n, (batch_id, supplier_id, item_uid, price, *overrides) in enumerate(rows)
    ]


def files(contents):
    return [
        {"image_name": n, "content": c, "modified_at": NOON}
        for n, c in contents.items()
    ]


def index(*names):
    return [{"image_name": name} for name in names]


def md5(content):
    return hashlib.md5(content).hexdigest()


def test_price_list_changes(run):
    offers = [
        make_offer(1, "same", price="5"),
        make_offer(1, "same", price="9"),
        make_offer(1, "up", price="1"),
    ]
    offers += [make_offer(2, "gone", price="3"), make_offer(3, "silent")]
    rows = build_batch_rows(
        (1, 1, "superseded", "1"),
        (2, 1, "same", "5,004"),
        (2, 1, "up", "1.005"),
        (2, 1, "new", "2"),
        (2, 2, "gone", "3", INVALID_FIELDS),
    )
    assert run(prices.price_list_changes, price_mart=offers, batch_rows=rows) == [
        (1, "new", "added", None, 2),
        (1, "up", "repriced", 1, Decimal("1.01")),
        (2, "gone", "removed", 3, None),
    ]


def test_shrunken_price_lists(run):
    rows = build_batch_rows(
        (1, 1, "a", "1"),
        (1, 2, "a", "1"),
        (1, 2, "a", "1.00"),
        (5, 2, "a", "1", INVALID_FIELDS),
        (5, 3, "a", "1", INVALID_FIELDS),
    )
    offers = [make_offer(1)] * 2 + [make_offer(2)] * 3
    assert run(prices.shrunken_price_lists, price_mart=offers, batch_rows=rows) == [
        (2, 1, 3, 1, False),
        (2, 5, 1, 0, True),
    ]


def test_item_price_history(run):
    rows = build_batch_rows(
        (1, 1, "a", "5"),
        (2, 2, "b", "1"),
        (3, 1, "a", "5"),
        (3, 1, "a", "8"),
        (4, 1, "a", "5", INVALID_FIELDS),
        (6, 1, "a", "5"),
        (7, 1, "a", "6"),
    )
    assert run(prices.item_price_history, batch_rows=rows) == [
        (1, "a", 1, 4, 5, 2),
        (1, "a", 6, 7, 5, 1),
        (1, "a", 7, None, 6, 1),
        (2, "b", 2, None, 1, 1),
    ]


def test_multi_price_items(run):
    offers = [
        make_offer(1, "a", price="1"),
        make_offer(1, "a", price="2", category_id=1),
        make_offer(1, "A"),
    ]
    offers += [make_offer(2, "a", price="3")] * 2
    assert run(prices.multi_price_items, price_mart=offers) == [
        (1, "a", 2, 2, 2, 1, 2),
        (2, "a", 2, 1, 1, 3, 3),
    ]


def test_price_outliers(run):
    amounts = ("0.99", "1", "20", "21", "400", "400.01")
    assert run(
        prices.price_outliers, price_mart=[make_offer(1, p, price=p) for p in amounts]
    ) == [
        (1, "0.99", 200, Decimal("0.99"), 20, "low"),
        (1, "400.01", 200, Decimal("400.01"), 20, "high"),
    ]


def test_picture_reconciliation(run):
    tables = {
        "price_mart": [make_offer(1, "a", ["fine", "risky", None, ""])],
        "image_index": index("fine", "old/risky", None),
        "image_store": files({"fine": b"1", "risky": b"2"}),
    }
    assert run(pictures.picture_reconciliation, **tables) == [
        ("", True, False, False, False),
        ("old/risky", False, True, False, False),
        ("risky", True, False, True, True),
    ]


def test_pictures_released_by_load(run):
    tables = {
        "price_mart": [
            make_offer(1, "a", ["dropped", "shared"]),
            make_offer(2, "a", ["shared"]),
        ],
        "batch_rows": build_batch_rows(
            (1, 1, "a", "1", {"image_paths": ["duplicate"]}),
            (1, 1, "a", "1", {"image_paths": ["new"]}),
        ),
        "image_store": files({"dropped": b"123"}),
    }
    assert run(pictures.pictures_released_by_load, **tables) == [
        ("dropped", True, 3),
        ("duplicate", False, None),
    ]


def test_offers_with_missing_pictures(run):
    offers = [make_offer(1, "a", ["ok", "empty"]), make_offer(1, "a", ["Z", "Z", None])]
    offers.append(make_offer(1, "b", ["ok"]))
    image_store = files({"ok": b"1", "empty": b""})
    assert run(
        pictures.offers_with_missing_pictures,
        price_mart=offers,
        image_store=image_store,
    ) == [(1, "a", 3, 2, "Z,empty")]


def test_verify_picture_store(run):
    cases = {
        name_of(b"a"): (b"a", "ok"),
        name_of(b"a").upper(): (b"a", "foreign"),
        name_of(b"a", "x" * 33): (b"", "foreign"),
        name_of(b""): (b"", "empty"),
        name_of(b"abc"): (b"ab", "corrupt"),
    }
    image_store = files({name: content for name, (content, _) in cases.items()})
    assert run(pictures.verify_picture_store, image_store=image_store) == sorted(
        (name, len(content), md5(content), status)
        for name, (content, status) in cases.items()
    )


def test_duplicate_picture_files(run):
    image_store = files(
        {"b": b"xy", "a": b"xy", "C": b"xy", "d": b"x", "e": b"", "f": b""}
    )
    assert run(pictures.duplicate_picture_files, image_store=image_store) == [
        ("C", "a,b", 3, 2, 4)
    ]


def test_supplier_picture_storage(run):
    offers = [make_offer(1, "a", ["own", "own", "both", "lost", None])]
    offers += [make_offer(2, "a", ["both"]), make_offer(3)]
    image_store = files({"own": b"1", "both": b"0123456789"})
    assert run(
        pictures.supplier_picture_storage, price_mart=offers, image_store=image_store
    ) == [
        (1, 4, 12, 3, 11, 1),
        (2, 1, 10, 1, 10, 0),
        (3, 0, 0, 0, 0, 0),
    ]


def test_store_new_pictures(run):
    messages = batch(
        2, payload(images_base64=[uri(b"a"), uri(b"known")], **INVALID_FIELDS)
    )
    messages += batch(
        1, payload(images_base64=[uri(b"a"), uri(b"rejected")], price="?")
    )
    messages += batch(3, payload(images_base64=[uri(b"a"), uri(b"a", "gif")]))
    image_index = index(f"old/{name_of(b'known')}", name_of(b"a").upper())
    assert run(
        pictures.store_new_pictures, offer_feed=messages, image_index=image_index
    ) == [
        (name_of(b"a", "gif"), 1, md5(b"a"), 3),
        (name_of(b"a"), 1, md5(b"a"), 2),
    ]


def test_restore_pictures_from_feed(run):
    tables = {
        "price_mart": [
            make_offer(1, "a", map(name_of, (b"sound", b"cut off", b"lost")))
        ],
        "image_store": files(
            {name_of(b"sound"): b"sound", name_of(b"cut off"): b"cut"}
        ),
        "offer_feed": batch(
            1, payload(images_base64=[uri(b"cut off"), uri(b"lost", "gif")], price="?")
        ),
    }
    assert run(pictures.restore_pictures_from_feed, **tables) == sorted(
        [
            (name_of(b"cut off"), "damaged", True, 7),
            (name_of(b"lost"), "missing", False, None),
        ]
    )


def test_ingest_funnel(run):
    duplicates = [payload(supplier_id=1, price=price) for price in (5, "5,001")]
    messages = batch(
        1, *duplicates, payload(supplier_id=2), payload(**INVALID_FIELDS), b""
    )
    messages += batch(
        2, payload(supplier_id=1, **INVALID_FIELDS), payload(supplier_id=2, price="?")
    )
    assert run(feed.ingest_funnel, offer_feed=messages) == [
        (1, 5, 4, 3, 2, 1),
        (2, 2, 1, 0, 0, 0),
    ]


def test_supplier_quality_scorecard(run):
    payloads = [payload(), payload(), payload(price="?"), payload(**INVALID_FIELDS)]
    messages = batch(1, *payloads, payload(supplier_id="08"), payload(supplier_id="?"))
    assert run(feed.supplier_quality_scorecard, offer_feed=messages) == [
        (7, 4, 1, 1, 0.5, "bad_price"),
        (8, 1, 0, 0, 1.0, None),
    ]


def test_payload_field_profile(run):
    messages = batch(1, b'{"a": "1", "a": 1e0, "A": {"inner": 1}}', b"[]")
    messages += batch(4, b'{"a": 2, "b": null}', b'{"a": "2", "b": [], "": true}')
    assert run(feed.payload_field_profile, offer_feed=messages) == [
        ("", "boolean", 1, 4, 4),
        ("A", "object", 1, 1, 1),
        ("a", "number", 2, 1, 4),
        ("a", "string", 1, 4, 4),
        ("b", "array", 1, 4, 4),
        ("b", "null", 1, 4, 4),
    ]


def test_split_price_lists(run):
    two_minutes, messages = timedelta(minutes=2), []
    for supplier_id, gap in enumerate(
        (-ONE_MICROSECOND, timedelta(), two_minutes, two_minutes + ONE_MICROSECOND), 1
    ):
        first, second = (
            payload(supplier_id=supplier_id, item_uid=item_uid) for item_uid in "ab"
        )
        next_batch_message = make_message(second, batch_id=3, sent_at=NOON + gap)
        messages += [make_message(first), make_message(second), next_batch_message]
    assert run(feed.split_price_lists, offer_feed=messages) == [
        (2, 1, 3, 2, 1),
        (3, 1, 3, 2, 1),
    ]


def test_merge_run_metadata(run):
    def make_chunk(run_id, chunk_no, *partition_offsets, **metadata):
        next_offsets = [
            {"topic": "t", "partition_no": p, "next_offset": n}
            for p, n in partition_offsets
        ]
        base_fields = {"run_id": run_id, "chunk_no": chunk_no, "logged_at": NOON}
        return base_fields | metadata | {"next_offsets": next_offsets}

    first = make_chunk(
        1, 1, (10, 5), (2, 9), batch_suppliers=[10, 2], new_suppliers=[2], items_count=3
    )
    second = make_chunk(
        1, 2, (2, 4), (3, None), batch_suppliers=[2, None], new_images_count=4
    )
    assert run(
        offsets.merge_run_metadata, run_chunks=[first, first, second, make_chunk(2, 1)]
    ) == [
        (1, 2, 3, 4, "2,10", "2", 1, "t:2=9,t:10=5"),
        (2, 1, 0, 0, "", "", 0, ""),
    ]


def test_consumer_lag(run):
    commits = [
        {
            "topic": "offers",
            "partition_no": partition,
            "next_offset": offset,
            "committed_at": timestamp,
        }
        for partition, offset, timestamp in (
            (0, 9, CUTOFF),
            (0, 4, NOON),
            (0, 5, NOON),
            (2, 1, NOON),
        )
    ]
    messages = [
        make_message(None, 4, sent_at=CUTOFF),
        *[make_message(None, n) for n in (5, 5, 8)],
    ]
    messages.append(make_message(None, 0, partition_no=1))
    assert run(offsets.consumer_lag, offer_feed=messages, offset_commits=commits) == [
        ("offers", 0, 5, 9, 2, NOON),
        ("offers", 1, None, 1, 1, NOON),
        ("offers", 2, 1, None, 0, None),
    ]


def test_idle_supplier_impact(run):
    before_cutoff = CUTOFF - ONE_MICROSECOND
    offers = [
        make_offer(
            1,
            "a",
            ["both idle", "still shown", "no file"],
            load_timestamp=before_cutoff,
        ),
        make_offer(2, "a", ["both idle"], load_timestamp=before_cutoff),
        make_offer(3, "a", ["still shown"], load_timestamp=CUTOFF),
        make_offer(3, "b", load_timestamp=before_cutoff, supplier_name="Old name"),
    ]
    image_store = files({"both idle": b"12", "still shown": b"1"})
    assert run(
        maintenance.idle_supplier_impact, price_mart=offers, image_store=image_store
    ) == [
        (1, before_cutoff, 1, 3, 2, 2),
        (2, before_cutoff, 1, 1, 1, 2),
    ]


def test_catalog_summary(run):
    offers = [make_offer(1, "a", [None], price="1", delivery_days=1)] * 2
    offers.append(make_offer(2, "a", ["p"], price="4", delivery_days=4))
    assert run(mart.catalog_summary, price_mart=offers) == [
        ("all", None, None, 3, 2, 2, 1, 4, 2.0),
        ("both", 1, 200, 2, 1, 2, 1, 1, 1.0),
        ("both", 2, 200, 1, 1, 0, 4, 4, 4.0),
        ("category", None, 200, 3, 2, 2, 1, 4, 2.0),
        ("supplier", 1, None, 2, 1, 2, 1, 1, 1.0),
        ("supplier", 2, None, 1, 1, 0, 4, 4, 4.0),
    ]


def test_supplier_name_clashes(run):
    supplier_names = ((1, "Acme"), (1, "Acme"), (1, "acme"), (2, "Acme"), (3, "Acme "))
    offers = [
        make_offer(supplier_id, supplier_name=name)
        for supplier_id, name in supplier_names
    ]
    assert run(mart.supplier_name_clashes, price_mart=offers) == [
        (1, "Acme", 2, 2, 2, NOON),
        (1, "acme", 2, 1, 1, NOON),
        (2, "Acme", 1, 2, 1, NOON),
    ]


def test_cheapest_offer_by_picture(run):
    offers = [
        make_offer(1, "slow", ["tie", "own"], price="5", delivery_days=9),
        make_offer(2, "b", ["tie", "gap"], price="5"),
        make_offer(2, "a", ["tie", "gap"], price="5"),
        make_offer(3, "a", ["gap"], price="7"),
    ]
    assert run(sharing.cheapest_offer_by_picture, price_mart=offers) == [
        ("gap", 2, 2, "a", 5, 3, 7),
        ("tie", 2, 2, "a", 5, 3, 5),
    ]

"""Test message validation (gate 1). The malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from offermill.operators.messages import (
    validate_payloads,
    encode_messages,
    extract_feed_images,
    screen_messages,
    split_rejects,
)
from offermill.schemas import OFFER_FIELDS
from tests import brute_force
from tests.builders import (
    ABSENT,
    bag,
    batch,
    make_feed_df,
    collect_sorted,
    make_mart_df,
    name_of,
    make_offer,
    payload,
    uri,
)


def build_payload_with_raw_value(key, raw_value):
    """Build a payload with `key` set to a raw literal that `json.dumps` would not produce."""
    return payload(**{key: "@"}).replace(b'"@"', raw_value.encode())


CASES = {
    "accepted": [
        payload(),
        b" \n" + payload() + b"\r\n",
        payload(description=None, title=None, category_id={"id": 1}, extra=[1]),
        b'{"price": "junk", ' + payload()[1:],
        *[payload(supplier_id=value) for value in ("0", "007", " 7\t", 2**63 - 1)],
        *[
            payload(price=value)
            for value in ("12,5", ".5", "5.", "+1e3", -1, 1e13, 10**40)
        ],
        build_payload_with_raw_value("price", "1e999"),
        payload(delivery_days="3.7"),
        *[
            payload(images_base64=value)
            for value in (ABSENT, [], ["YQ"], ["Y Q=\n="] * 3)
        ],
    ],
    "bad_json": [
        None,
        *(b"", b"null", b"[]", b'"{}"', b"7", b"[" + payload() + b"]"),
        *[payload() + suffix for suffix in (b"x", b"{}", b",1", b"]", b",0]", b"\0")],
        payload()[:-1],
        payload()[:-1] + b",}",
        payload().replace(b'"', b"'"),
        payload().replace(b"Acme", b"\xf1\xea"),
        payload().replace(b"Acme", b"\xed\xa0\x80"),
        payload().replace(b"Acme", b"a\tb"),
        b"\xef\xbb\xbf" + payload(),
        *[
            build_payload_with_raw_value("price", raw_value)
            for raw_value in ("NaN", "Infinity", "01", "+1", ".5", "/**/1")
        ],
    ],
    "missing_key": [
        b"{}",
        payload(price=ABSENT, Price=1),
        *[payload(**{field: ABSENT}) for field in OFFER_FIELDS],
    ],
    "bad_supplier_id": [
        *[payload(supplier_id=value) for value in (0, -1, 7.0, None, True, [7], 2**63)],
        *[
            payload(supplier_id=value)
            for value in ("", "abc", "+7", "７", "\xa07", "9" * 19)
        ],
        build_payload_with_raw_value("supplier_id", "7e0"),
        payload(supplier_id=0, price="junk"),
    ],
    "bad_price": [
        *[
            payload(price=value)
            for value in (None, True, [1], {"net": 1}, "", ".", "1 200")
        ],
        *[
            payload(price=value)
            for value in ("NaN", "inf", "15d", "1_000", "1,200.50", "0x10")
        ],
        payload()[:-1] + b', "price": "junk"}',
    ],
    "bad_delivery_days": [
        payload(delivery_days=value) for value in ("soon", "3-5", None)
    ],
    "too_many_images": [
        payload(images_base64=["YQ=="] * 4),
        payload(images_base64=[None] * 4),
    ],
    "bad_image": [
        *[payload(images_base64=value) for value in (None, "", "[]", {}, 3)],
        *[
            payload(images_base64=["YWJj", entry])
            for entry in (None, 1234, ["YQ"], "", "Y")
        ],
        *[
            payload(images_base64=[f"YW{invalid_chars}Jj"])
            for invalid_chars in ("*", "\u2003", "\x1c", "==")
        ],
        *[
            payload(images_base64=[uri(b"a", subtype)])
            for subtype in ("", "p ng", "x" * 33, "png\n")
        ],
    ],
}


@pytest.mark.parametrize("verdict", CASES)
def test_validation_returns_expected_verdict(spark, verdict):
    validated_rows = validate_payloads(
        make_feed_df(spark, batch(1, *CASES[verdict]))
    ).collect()
    assert len(validated_rows) == len(CASES[verdict])
    assert [
        (row.payload, row.verdict) for row in validated_rows if row.verdict != verdict
    ] == []
    assert {brute_force.validate_message(body)[0] for body in CASES[verdict]} == {
        verdict
    }


NUMBER_LIKE_STRATEGY = st.one_of(
    st.integers(-2, 2**64),
    st.floats(),
    st.text("0123456789.,e+- \t", max_size=6),
    st.none(),
)
IMAGE_ENTRY_STRATEGY = st.builds(
    str.__add__,
    st.sampled_from(["", "data:image/png;base64,", "a/b/SVG+x;y/z,", ",", "gif,"]),
    st.text("YQWJj+/= \n", max_size=8),
)
MESSAGE_BODY_STRATEGY = st.builds(
    lambda overrides, truncate_at: payload(**overrides)[:truncate_at],
    st.fixed_dictionaries(
        {},
        optional={
            "supplier_id": NUMBER_LIKE_STRATEGY,
            "price": NUMBER_LIKE_STRATEGY,
            "delivery_days": NUMBER_LIKE_STRATEGY,
            "title": st.text(max_size=5),
            "images_base64": st.lists(IMAGE_ENTRY_STRATEGY, max_size=4),
        },
    ),
    st.sampled_from([None] * 9 + [-1]),
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(MESSAGE_BODY_STRATEGY, min_size=100, max_size=100))
def test_verdicts_match_python_reference(spark, bodies):
    validated_df = validate_payloads(make_feed_df(spark, batch(1, *bodies)))
    actual = collect_sorted(
        validated_df, "offset_no", "verdict", "supplier_id", "image_paths"
    )
    assert [row[1:] for row in actual] == [
        brute_force.validate_message(body) for body in bodies
    ]


def test_picture_limit_is_configurable(spark):
    feed_df = make_feed_df(spark, batch(1, payload(images_base64=["YQ=="] * 4)))
    validated_df = validate_payloads(feed_df, max_pictures=4)
    assert collect_sorted(validated_df, "verdict", "image_paths") == [
        ("accepted", (name_of(b"a", "jpg"),))
    ]


def test_accepts_16_mib_picture(spark):
    content = bytes(range(256)) * (1 << 16)
    validated_df = validate_payloads(
        make_feed_df(spark, batch(1, payload(images_base64=[uri(content)])))
    )
    assert collect_sorted(validated_df, "verdict", "image_paths") == [
        ("accepted", (name_of(content),))
    ]


def test_parsing_preserves_numeric_precision(spark):
    item_uids = ["1" * 39 + "2", "1" * 39 + "3", "1" + "0" * 25, "-" + "7" * 38]
    bodies = [
        *[build_payload_with_raw_value("item_uid", item_uid) for item_uid in item_uids],
        build_payload_with_raw_value("price", "1.00499999999999999999e0").replace(
            b"sku-1", rb"a\"1e5\\"
        ),
        build_payload_with_raw_value("delivery_days", "2.99999999999999999999e0"),
        b'{"price": 1e0, ' + build_payload_with_raw_value("price", "2005e-3")[1:],
        build_payload_with_raw_value("price", "9" * 1001),
    ]
    screened_df = screen_messages(make_feed_df(spark, batch(1, *bodies)))
    actual = collect_sorted(
        screened_df, "offset_no", "item_uid", "price", "delivery_days", "rule_verdict"
    )
    assert [row[1:] for row in actual] == [
        *[(item_uid, Decimal("12.50"), 3, "ok") for item_uid in item_uids],
        ('a"1e5\\', Decimal("1.00"), 3, "ok"),
        ("sku-1", Decimal("12.50"), 2, "ok"),
        ("sku-1", Decimal("2.01"), 3, "ok"),
        ("sku-1", None, 3, "bad_cast"),
    ]


def test_rejects_include_validation_stage_and_raw_payload(spark):
    bodies = [
        payload(),
        b"\xff\x00",
        payload(title="ab"),
        build_payload_with_raw_value("price", "1e999"),
    ]
    accepted_df, rejected_df = split_rejects(
        screen_messages(make_feed_df(spark, batch(1, *bodies)))
    )
    assert collect_sorted(accepted_df, "offset_no") == [(100,), (102,), (103,)]
    assert collect_sorted(
        rejected_df, "offset_no", "gate", "reject_reason", "supplier_id", "payload"
    ) == [
        (101, 1, "bad_json", None, bodies[1]),
        (102, 2, "short_title", 7, bodies[2]),
        (103, 2, "bad_cast", 7, bodies[3]),
    ]


def test_decodes_pictures_from_rejected_messages(spark):
    body = json.dumps(
        {"images_base64": [uri(b"a", "PNG"), 5, "YQ", uri(b"a", "?")]}
    ).encode()
    pictures_df = extract_feed_images(make_feed_df(spark, batch(1, body)))
    assert collect_sorted(pictures_df, "entry_no", "image_name", "content") == [
        (1, name_of(b"a", "PNG"), b"a"),
        (2, None, None),
        (3, name_of(b"a", "jpg"), b"a"),
        (4, None, None),
    ]


def test_encoded_offers_round_trip_through_both_validation_stages(spark):
    contents = [bytes(range(256)) * 300, b"a"]
    files_df = spark.createDataFrame(
        [(name_of(c), c) for c in contents], ["image_name", "content"]
    )
    image_names = sorted(map(name_of, contents))
    offers = [
        make_offer(1, 'é "\\\n', image_names, price="9999999999999.99"),
        *[make_offer(description=None)] * 2,
    ]
    mart_df = make_mart_df(spark, offers)
    payloads_df = encode_messages(mart_df, files_df)
    columns = (*OFFER_FIELDS, "image_paths")
    assert bag(screen_messages(payloads_df), *columns) == bag(mart_df, *columns)
    for (body,) in payloads_df.collect():
        assert list(json.loads(body)) == [*OFFER_FIELDS, "images_base64"]
        assert b"\\r" not in body

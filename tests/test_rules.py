"""Tests for numeric string parsing and business rule validation."""

import random
from decimal import Decimal

from offermill.functions.numbers import to_days, to_id, to_price
from offermill.operators.rules import apply_business_rules, with_rule_verdict
from tests.brute_force import read_days, read_id, read_price
from tests.builders import make_batch_rows_df, collect_sorted, make_batch_row

EXTREME_NUMBERS = [
    *(
        "0.005",
        "-0.005",
        "0.00499999999999999999999999999999999999999999",
        "1.005e0",
        "2,675",
    ),
    *(
        "9999999999999.994",
        "9999999999999.995",
        "2147483647.99",
        "-2147483648.99",
        "2147483648",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 50 + "7",
    ),
    *(
        "0e999999999999",
        "1e999999999999",
        "1e-999999999999",
        "1e-2147483647",
        "1e2147483647",
    ),
    *(
        "2." + "9" * 60,
        "2" + "9" * 60 + "e-60",
        "999999999." + "9" * 40,
        "0." + "0" * 60 + "7e61",
    ),
    *(
        "7\n",
        "\v7\f",
        "\x1c7",
        "7\0",
        "\xa07",
        "٧",
        "NaN",
        "Infinity",
        "1f",
        "1d",
        "",
        None,
    ),
]


def test_numeric_parsing_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(1)
    alphabet = "00123455999.,e+- "
    fuzz_inputs = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(5000)
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in EXTREME_NUMBERS + fuzz_inputs], "text STRING"
    )
    rows = input_df.selectExpr(
        "text", to_id("text"), to_price("text"), to_days("text")
    ).collect()
    reference_parsers = (read_id, read_price, read_days)
    assert [
        row
        for row in rows
        if list(row[1:]) != [parse(row.text) for parse in reference_parsers]
    ] == []


def test_reports_first_rule_violation(spark):
    cases = [
        ({}, "ok"),
        (
            {
                "price": "0.005",
                "delivery_days": "-0.5",
                "title": " a ",
                "supplier_id": "-4",
            },
            "ok",
        ),
        ({"price": "1e13", "supplier_id": None}, "bad_cast"),
        ({"category_id": "1.0"}, "bad_cast"),
        ({"delivery_days": " "}, "bad_cast"),
        ({"supplier_id": "", "supplier_name": ""}, "no_supplier_id"),
        ({"supplier_name": "", "item_uid": None}, "no_supplier_name"),
        ({"item_uid": "", "price": "0"}, "no_item_uid"),
        ({"price": "0.004", "title": "ab"}, "non_positive_price"),
        ({"price": None}, "non_positive_price"),
        ({"title": "😀😀", "delivery_days": "-1"}, "short_title"),
        ({"delivery_days": "", "category_id": ""}, "negative_delivery_days"),
        ({"category_id": None}, "no_category_id"),
    ]
    input_df = make_batch_rows_df(
        spark,
        [make_batch_row(n, **overrides) for n, (overrides, _) in enumerate(cases)],
    )
    verdicts = collect_sorted(with_rule_verdict(input_df), "line_id", "rule_verdict")
    assert verdicts == [(n, verdict) for n, (_, verdict) in enumerate(cases)]


def test_casts_columns_by_name_and_truncates_labels(spark):
    oversized_row = make_batch_row(
        1, supplier_name="😀" * 120, title="я" * 120, item_uid="u" * 120, description=""
    )
    (row,) = apply_business_rules(
        make_batch_rows_df(spark, [oversized_row, make_batch_row(2, price="0")])
    ).collect()
    assert (row.supplier_name, row.title, row.item_uid) == (
        "😀" * 100,
        "я" * 100,
        "u" * 120,
    )
    assert (row.category_id, row.delivery_days) == (200, 3)
    assert (row.price, row.description) == (Decimal("12.50"), None)

"""Business rules (validation stage 2) that a well-formed offer must pass to enter the mart."""

from pyspark.sql import DataFrame

from offermill.functions.numbers import to_days, to_id, to_price
from offermill.operators.distribution import with_column_no_pushdown
from offermill.policy import MAX_LABEL_LENGTH, MIN_TITLE_LENGTH
from offermill.schemas import OFFER_FIELDS

_NUMERIC_PARSERS = {
    "supplier_id": to_id,
    "price": to_price,
    "category_id": to_id,
    "delivery_days": to_days,
}

# Maps each verdict to its failure condition. The first match is reported.
RULES = {
    "bad_cast": "has_bad_cast",
    "no_supplier_id": "supplier_id IS NULL",
    "no_supplier_name": "supplier_name IS NULL",
    "no_item_uid": "item_uid IS NULL",
    "non_positive_price": "price IS NULL OR price <= 0",
    "short_title": f"title IS NULL OR length(title) < {MIN_TITLE_LENGTH}",
    "negative_delivery_days": "delivery_days IS NULL OR delivery_days < 0",
    "no_category_id": "category_id IS NULL",
}


def to_mart_types(offers: DataFrame) -> DataFrame:
    """Cast the offer fields by name to the mart's types; other columns pass through.

    Empty strings become null, and supplier name and title are truncated to the mart's length limit.
    `has_bad_cast` is true if a numeric field is present but cannot be parsed or overflows.
    """
    passthrough_cols = [name for name in offers.columns if name not in OFFER_FIELDS]
    typed = offers.selectExpr(
        *passthrough_cols,
        *[
            f"{parse(f'string({name})')} AS {name}"
            for name, parse in _NUMERIC_PARSERS.items()
        ],
        *[
            f"coalesce(string({name}), '') != '' AS has_{name}"
            for name in _NUMERIC_PARSERS
        ],
        f"left(nullif(supplier_name, ''), {MAX_LABEL_LENGTH}) AS supplier_name",
        "nullif(item_uid, '') AS item_uid",
        f"left(nullif(title, ''), {MAX_LABEL_LENGTH}) AS title",
        "nullif(description, '') AS description",
    )
    cast_failed = " OR ".join(
        f"(has_{name} AND {name} IS NULL)" for name in _NUMERIC_PARSERS
    )
    return typed.selectExpr(
        *passthrough_cols, *OFFER_FIELDS, f"{cast_failed} AS has_bad_cast"
    )


def with_rule_verdict(offers: DataFrame, precondition: str = "true") -> DataFrame:
    """Cast the offers to mart types and add `rule_verdict`: `ok` or the first failed rule.

    The verdict is null for rows where the SQL expression `precondition` is false.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{verdict}'" for verdict, condition in RULES.items()
    )
    verdict = f"CASE WHEN NOT ({precondition}) THEN NULL {when_clauses} ELSE 'ok' END"
    return with_column_no_pushdown(to_mart_types(offers), "rule_verdict", verdict).drop(
        "has_bad_cast"
    )


def apply_business_rules(offers: DataFrame) -> DataFrame:
    """Return the offers that pass every rule, cast to mart types."""
    return with_rule_verdict(offers).filter("rule_verdict = 'ok'")

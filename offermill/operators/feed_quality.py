"""Data quality reports for the offer feed. Each report parses the messages once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.clock import interval_literal
from offermill.functions.payloads import json_type
from offermill.functions.sql import to_columns, struct_of
from offermill.operators.messages import decode_messages
from offermill.operators.price_lists import ITEM_BATCH_WINDOW, SUPPLIER_BATCH_WINDOW
from offermill.schemas import ITEM_KEY, OFFER_KEY


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last batch for each top-level key and JSON type."""
    return (
        decode_messages(messages)
        .selectExpr("batch_id", "explode(fields) AS (field_name, value)")
        .selectExpr("batch_id", "field_name", f"{json_type('value')} AS json_type")
        .groupBy("field_name", "json_type")
        .agg(
            *to_columns(
                "count(*) AS n_messages",
                "min(batch_id) AS first_batch_id",
                "max(batch_id) AS last_batch_id",
            )
        )
    )


def compute_validation_funnel(screened: DataFrame) -> DataFrame:
    """Count messages (total and passing each gate) and offers (distinct and current) per batch."""
    supplier_counts = (
        screened.selectExpr(
            "batch_id",
            "IF(verdict = 'accepted', supplier_id, NULL) AS sender",
            f"IF(rule_verdict = 'ok', {struct_of(OFFER_KEY)}, NULL) AS offer",
        )
        .groupBy("batch_id", "sender")
        .agg(
            *to_columns(
                "count(*) AS n",
                "count(offer) AS n_valid",
                "count(DISTINCT offer) AS n_staged",
            )
        )
        .selectExpr(
            "*", "batch_id = max(batch_id) OVER (PARTITION BY sender) AS is_last"
        )
    )
    return supplier_counts.groupBy("batch_id").agg(
        *to_columns(
            "sum(n) AS n_messages",
            "sum(IF(sender IS NULL, 0, n)) AS n_accepted",
            "sum(n_valid) AS n_valid",
            "sum(n_staged) AS n_staged",
            "sum(IF(is_last, n_staged, 0)) AS n_current",
        )
    )


def build_supplier_scorecard(screened: DataFrame) -> DataFrame:
    """Return each supplier's reject count per gate, overall pass rate and top reject reason."""
    reason_counts = (
        screened.filter("supplier_id IS NOT NULL")
        .groupBy("supplier_id", "verdict", "rule_verdict")
        .agg(expr("count(*) AS n"))
        .selectExpr("*", "coalesce(rule_verdict, verdict) AS reason")
    )
    return reason_counts.groupBy("supplier_id").agg(
        *to_columns(
            "sum(n) AS n_messages",
            "sum(IF(verdict != 'accepted', n, 0)) AS n_gate1",
            "sum(IF(rule_verdict != 'ok', n, 0)) AS n_gate2",
            "sum(IF(reason = 'ok', n, 0)) / sum(n) AS pass_rate",
            "min_by(reason, struct(-n, reason)) FILTER (WHERE reason != 'ok') AS top_reason",
        )
    )


def find_split_uploads(
    accepted: DataFrame, max_gap: timedelta = timedelta(seconds=120)
) -> DataFrame:
    """Find uploads split across batches where the later batch's overwrite dropped earlier items.

    An upload counts as split if the supplier's next batch starts within `max_gap` of its end.
    """
    items = (
        accepted.groupBy(*ITEM_KEY, "batch_id")
        .agg(*to_columns("min(sent_at) AS first_at", "max(sent_at) AS last_at"))
        .selectExpr("*", f"lead(batch_id) OVER {ITEM_BATCH_WINDOW} AS back_in")
    )
    # Items cannot reappear before the supplier's next batch, so only the earliest `back_in` matters.
    batches = (
        items.groupBy("supplier_id", "batch_id", "back_in")
        .agg(
            *to_columns(
                "count(item_uid) AS n",
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
            )
        )
        .groupBy("supplier_id", "batch_id")
        .agg(
            *to_columns(
                "sum(n) AS n_items",
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "min(back_in) AS back_in",
                "min_by(n, back_in) AS n_back",
            )
        )
    )
    next_batch_expr = f"lead(struct(batch_id, first_at)) OVER {SUPPLIER_BATCH_WINDOW}"
    return (
        batches.selectExpr("*", f"{next_batch_expr} AS later")
        .filter(
            f"later.first_at BETWEEN last_at AND last_at + {interval_literal(max_gap)}"
        )
        .selectExpr(
            "supplier_id",
            "batch_id",
            "later.batch_id AS next_batch_id",
            "n_items",
            "n_items - IF(back_in = later.batch_id, n_back, 0) AS n_items_lost",
        )
        .filter("n_items_lost > 0")
    )

"""Prediction of which suppliers the next weekly report will list as idle.

Each past supplier-day is a training example. The features describe activity up to that day, and the
label is whether a report at the same forecast horizon would have found the last load stale.
Messages use arrival time because sender timestamps are unreliable.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, greatest, least, when

from offermill.functions.clock import (
    interval_literal,
    next_weekly_report_time,
    to_micros,
    utc_time,
)
from offermill.functions.sql import to_columns
from offermill.operators.distribution import AdaptiveLookup
from offermill.policy import IDLE_THRESHOLD, WAREHOUSE_UTC_OFFSET
from offermill.workspace import checkpointed

_FEATURES = (
    "ln(1 + days_silent)",
    "ln(0.01 + active_share)",
    "active_share",
    "least(days_silent * active_share, 3)",
    "ln(1 + daily_messages)",
    "reject_rate",
    "ln(1 + n_offers)",
)
_COUNTERS = ("n_messages", "n_accepted", "n_offers")
_IDLE_DAYS = IDLE_THRESHOLD.total_seconds() / 86_400


def with_arrival_time(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `received_at`, the start time of the run that polled the message.

    If that run is missing from `runs`, fall back to `sent_at`, clamped to the range of start times.
    """
    run_starts = AdaptiveLookup(runs.select("batch_id", "started_at"))
    min_start, max_start = (
        run_starts.table.select(agg("started_at")).scalar() for agg in (F.min, F.max)
    )
    received_at = coalesce(
        "started_at", least(greatest("sent_at", min_start), max_start)
    )
    return run_starts.join_to(messages, ["batch_id"], "left").withColumn(
        "received_at", received_at
    )


def aggregate_daily_activity(
    validated_messages: DataFrame, mart: DataFrame, now: datetime
) -> DataFrame:
    """Count messages, accepted messages and loaded offers per supplier and integer `days_ago`.

    `newest_load` and `oldest_load` are ages in fractional days. Messages after `now` are excluded.
    """

    def age_in_days(timestamp: str) -> str:
        return f"({to_micros(utc_time(now))} - {to_micros(timestamp)}) / 86400e6"

    message_events = validated_messages.filter("supplier_id IS NOT NULL").selectExpr(
        "supplier_id",
        f"{age_in_days('received_at')} AS age",
        "1 AS n_messages",
        "int(verdict = 'accepted') AS n_accepted",
        "0 AS n_offers",
    )
    load_age = age_in_days(
        f"(load_timestamp - {interval_literal(WAREHOUSE_UTC_OFFSET)})"
    )
    load_events = mart.selectExpr(
        "supplier_id", f"greatest({load_age}, 0)", "0", "0", "1"
    )
    aggregates = to_columns(
        *[f"sum({name}) AS {name}" for name in _COUNTERS],
        "min(age) FILTER (WHERE n_accepted + n_offers > 0) AS newest_load",
        "max(age) FILTER (WHERE n_accepted + n_offers > 0) AS oldest_load",
    )
    events = message_events.filter("age >= 0").union(load_events)
    return events.groupBy("supplier_id", expr("floor(age) AS days_ago")).agg(
        *aggregates
    )


def build_activity_features(activity: DataFrame, days_to_report: float) -> DataFrame:
    """Build cumulative point-in-time features per supplier, as of now and each earlier feed day.

    `can_go_idle` is false if the last load will still be fresh at report time. The `went_idle`
    label is null if that report is in the future. The windows run over one row per supplier-day.
    """
    feed_days = (
        activity.selectExpr("max(days_ago) FILTER (WHERE n_messages > 0)").first()[0]
        or 0
    )
    date_spine = activity.groupBy("supplier_id").agg(
        expr(f"least(max(days_ago), {feed_days}) AS n")
    )
    date_spine = date_spine.selectExpr(
        "supplier_id", "explode(sequence(0, n)) AS days_ago"
    )
    window_spec = "PARTITION BY supplier_id ORDER BY days_ago"
    history_window = f"({window_spec} DESC)"
    future_window = f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_totals = date_spine.join(
        activity, ["supplier_id", "days_ago"], "full"
    ).selectExpr(
        "supplier_id",
        "days_ago",
        f"max(days_ago) OVER {history_window} AS first_seen",
        f"min(newest_load) OVER {history_window} AS last_load",
        f"max(oldest_load) OVER {future_window} AS next_load",
        f"count_if(n_accepted > 0) OVER {history_window} AS n_active_days",
        *[
            f"sum(coalesce({name}, 0)) OVER {history_window} AS {name}"
            for name in _COUNTERS
        ],
    )
    n_days = f"(least(first_seen, {feed_days}) - days_ago + 1)"
    report_days_ago = f"(days_ago - {days_to_report!r}D)"
    return running_totals.filter(f"days_ago <= {feed_days}").selectExpr(
        "supplier_id",
        "days_ago",
        "coalesce(last_load, first_seen) - days_ago AS days_silent",
        f"n_active_days / {n_days} AS active_share",
        f"n_messages / {n_days} AS daily_messages",
        "(n_messages - n_accepted) / greatest(n_messages, 1) AS reject_rate",
        "n_offers",
        f"coalesce(last_load - {report_days_ago} > {_IDLE_DAYS}, true) AS can_go_idle",
        f"IF({report_days_ago} >= 0, coalesce(next_load < {report_days_ago}, true), NULL) AS went_idle",
    )


def predict_idle_risk(
    validated_messages: DataFrame,
    mart: DataFrame,
    now: datetime,
    report_at: datetime | None = None,
) -> DataFrame:
    """Return each supplier's current features, `idle_probability` and `is_at_risk`.

    `validated_messages` must include `verdict` and `received_at`. `report_at` defaults to the next
    weekly report. Fitting requires training examples of both classes. Without them, fall back to
    the probability of no message before the report, using `active_share` as the daily probability.
    """
    days_to_report = (
        (report_at or next_weekly_report_time(now)) - now
    ).total_seconds() / 86_400
    activity = checkpointed(aggregate_daily_activity(validated_messages, mart, now))
    features = checkpointed(build_activity_features(activity, days_to_report))
    assembled = features.withColumn(
        "features", array_to_vector(array(*to_columns(*_FEATURES)))
    )
    training_data = assembled.filter(
        "can_go_idle AND went_idle IS NOT NULL"
    ).selectExpr("features", "double(went_idle) AS label")
    current = assembled.filter("days_ago = 0")
    if training_data.select("label").distinct().count() == 2:
        current = (
            LogisticRegression(regParam=0.001, maxIter=20)
            .fit(training_data)
            .transform(current)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = expr(f"pow(1 - active_share, {days_to_report!r}D)")
    probability = when(col("can_go_idle"), probability).otherwise(0.0)
    output_cols = features.drop("days_ago", "can_go_idle", "went_idle").columns
    return current.select(
        *output_cols, probability.alias("idle_probability")
    ).selectExpr("*", "idle_probability >= 0.5 AS is_at_risk")

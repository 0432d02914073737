"""Event-time activity metrics: traffic per window, upload sessions and idle periods.

Messages can arrive days late and must still be counted, so no watermark is used. To keep state
small, jobs store mergeable aggregates per tumbling window (slot) rather than individual messages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.functions.clock import interval_literal
from offermill.functions.sql import to_columns
from offermill.operators.messages import filter_accepted_messages, validate_payloads
from offermill.policy import IDLE_THRESHOLD
from offermill.sources.warehouse import Warehouse
from offermill.streaming.changelog import Changelog
from offermill.streaming.job import StreamJob, with_batch_id

_SUPPLIER_SLOT_WINDOW = "(PARTITION BY supplier_id ORDER BY slot)"
_SLOT_BOUNDS_AGGS = ("min(sent_at) AS first_sent_at", "max(sent_at) AS last_sent_at")
_SUPPLIER_SLOT_SCHEMA = """supplier_id BIGINT, slot TIMESTAMP_NTZ,
    first_sent_at TIMESTAMP_NTZ, last_sent_at TIMESTAMP_NTZ"""


class SlotAggregationJob(StreamJob):
    """Stateful aggregation by `key` and `sent_at` slot, persisted to the `slots` changelog."""

    key: str
    schema: str

    def __init__(self, warehouse: Warehouse, slot_length: timedelta):
        super().__init__(warehouse)
        self.slot_length = slot_length
        self.slots = Changelog(
            warehouse, f"{self.name}_slots", self.schema, ("slot", self.key)
        )

    def store(self, batch_df: DataFrame, read_no: int) -> None:
        self.slots.update(batch_df, read_no)

    def totals(self, messages: DataFrame, *agg_exprs: str) -> DataFrame:
        """Compute running aggregates of the messages per key and slot."""
        slot = F.window(
            "sent_at", f"{self.slot_length // timedelta.resolution} microseconds"
        )
        aggregated_df = messages.groupBy(self.key, slot).agg(*to_columns(*agg_exprs))
        return aggregated_df.selectExpr("window.start AS slot", "* EXCEPT (window)")


class VerdictWindows(SlotAggregationJob):
    """Counts messages and bytes per window and verdict."""

    name = "verdict_windows"
    key = "verdict"
    schema = "slot TIMESTAMP_NTZ, verdict STRING, n_messages BIGINT, n_bytes BIGINT"

    def __init__(self, warehouse: Warehouse, window: timedelta = timedelta(minutes=2)):
        super().__init__(warehouse, window)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.totals(
            validate_payloads(
                stream.selectExpr("*", "coalesce(length(payload), 0) AS n_bytes")
            ),
            "count(*) AS n_messages",
            "sum(n_bytes) AS n_bytes",
        )

    def result(self) -> DataFrame:
        """Return one row per window and verdict with at least one message."""
        return self.slots.current().withColumnRenamed("slot", "window_start")


class UploadSessions(SlotAggregationJob):
    """Sessionizes each supplier's accepted messages, splitting on gaps longer than `session_gap`.

    The slot length equals the gap, so a slot never contains two sessions. Sessions are built by
    merging slots, which bounds the rows per day even for the busiest supplier.
    """

    name = "upload_sessions"
    key = "supplier_id"
    schema = f"{_SUPPLIER_SLOT_SCHEMA}, n_messages BIGINT, first_batch_id BIGINT, last_batch_id BIGINT"

    def __init__(
        self, warehouse: Warehouse, session_gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(warehouse, session_gap)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.totals(
            filter_accepted_messages(with_batch_id(stream, None)),
            *_SLOT_BOUNDS_AGGS,
            "count(*) AS n_messages",
            "min(batch_id) AS first_batch_id",
            "max(batch_id) AS last_batch_id",
        )

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        gap_expr = f"first_sent_at - lag(last_sent_at) OVER {_SUPPLIER_SLOT_WINDOW}"
        return (
            self.slots.current()
            .selectExpr(
                "*", f"{gap_expr} > {interval_literal(self.slot_length)} AS starts_anew"
            )
            .selectExpr(
                "*", f"count_if(starts_anew) OVER {_SUPPLIER_SLOT_WINDOW} AS session_no"
            )
            .groupBy("supplier_id", "session_no")
            .agg(
                *to_columns(
                    "min(first_sent_at) AS first_sent_at",
                    "max(last_sent_at) AS last_sent_at",
                    "sum(n_messages) AS n_messages",
                    "min(first_batch_id) AS first_batch_id",
                    "max(last_batch_id) AS last_batch_id",
                )
            )
            .drop("session_no")
        )


class IdleAlerts(SlotAggregationJob):
    """Detects periods longer than `idle_threshold` in which a supplier had no accepted message.

    The slot length equals the threshold, so no idle period fits inside a slot and only its first
    and last timestamps are needed. Rejected messages are kept under a null supplier because they
    still advance event time.
    """

    name = "idle_alerts"
    key = "supplier_id"
    schema = _SUPPLIER_SLOT_SCHEMA

    def __init__(
        self, warehouse: Warehouse, idle_threshold: timedelta = IDLE_THRESHOLD
    ):
        super().__init__(warehouse, idle_threshold)

    def prepare(self, stream: DataFrame) -> DataFrame:
        supplier_events = validate_payloads(stream).selectExpr(
            "sent_at", "IF(verdict = 'accepted', supplier_id, NULL) AS supplier_id"
        )
        return self.totals(supplier_events, *_SLOT_BOUNDS_AGGS)

    def result(self) -> DataFrame:
        """Return one row per idle period; `resumed_at` is null if ongoing at the latest message."""
        slots = self.slots.current()
        return (
            slots.filter("supplier_id IS NOT NULL")
            .selectExpr(
                "supplier_id",
                "last_sent_at",
                f"lead(first_sent_at) OVER {_SUPPLIER_SLOT_WINDOW} AS resumed_at",
            )
            .withColumn("clock", slots.selectExpr("max(last_sent_at)").scalar())
            .filter(
                f"coalesce(resumed_at, clock) - last_sent_at > {interval_literal(self.slot_length)}"
            )
            .drop("clock")
        )

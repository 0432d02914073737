"""Offset tracking for the message log. None of these operators reads payloads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offermill.functions.sql import to_columns
from offermill.operators.distribution import AdaptiveLookup, with_row_number
from offermill.policy import POLL_SIZE
from offermill.schemas import MESSAGE_KEY, PARTITION_KEY

_IS_PENDING = "committed_offset IS NULL OR offset_no >= committed_offset"
_BLOCK_BITS = 22


def next_offsets(messages: DataFrame) -> DataFrame:
    """Return the next offset per batch and partition, including rejects to avoid redelivery."""
    return messages.groupBy("batch_id", *PARTITION_KEY).agg(
        *to_columns("max(offset_no) + 1 AS next_offset", "count(*) AS n_messages")
    )


def mark_final_offsets(offsets: DataFrame) -> DataFrame:
    """Add `is_final` to the output of `next_offsets`, marking each partition's restart offset."""
    return offsets.selectExpr(
        "*",
        "batch_id = max(batch_id) OVER (PARTITION BY topic, partition_no) AS is_final",
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's latest `committed_offset`, even if that commit rewinds the offset."""
    return commits.groupBy(*PARTITION_KEY).agg(
        expr("max(struct(committed_at, next_offset)).next_offset AS committed_offset")
    )


def filter_pending_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return messages at or after their partition's committed offset. Supports streaming input."""
    committed_offsets = AdaptiveLookup(get_committed_offsets(commits))
    joined = committed_offsets.join_to(messages, PARTITION_KEY, "left")
    return joined.filter(_IS_PENDING).selectExpr(*messages.columns)


def compute_partition_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return per-partition committed and end offsets, distinct pending count and oldest pending time."""
    committed_offsets = AdaptiveLookup(get_committed_offsets(commits))
    backlog = (
        committed_offsets.join_to(messages, PARTITION_KEY, "left")
        .groupBy(*PARTITION_KEY)
        .agg(
            *to_columns(
                "max(offset_no) + 1 AS end_offset",
                f"count(DISTINCT IF({_IS_PENDING}, offset_no, NULL)) AS n_pending",
                f"min(IF({_IS_PENDING}, sent_at, NULL)) AS oldest_pending_at",
            )
        )
    )
    return committed_offsets.table.join(backlog, list(PARTITION_KEY), "full").fillna(
        {"n_pending": 0}
    )


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Find the maximal ranges of missing offsets between each partition's first and last offset.

    Sorting a partition's offsets would send a hot partition to a single task. Instead, gaps are
    found within blocks of offsets, each block is reduced to its min and max, and the process
    repeats on larger blocks until all 64 bits are covered.
    """
    ranges = messages.selectExpr(
        *PARTITION_KEY, "offset_no AS block", "offset_no AS low", "offset_no AS high"
    )
    gaps = []
    for _ in range(0, 64, _BLOCK_BITS):
        ranges = (
            ranges.groupBy(*PARTITION_KEY, "block")
            .agg(*to_columns("min(low) AS low", "max(high) AS high"))
            .selectExpr(
                *PARTITION_KEY, f"block div {1 << _BLOCK_BITS} AS block", "low", "high"
            )
        )
        next_start_expr = (
            "lead(low) OVER (PARTITION BY topic, partition_no, block ORDER BY low)"
        )
        gaps.append(
            ranges.selectExpr(
                *PARTITION_KEY, "high", f"{next_start_expr} - 1 AS gap_end"
            )
        )
    return (
        reduce(DataFrame.union, gaps)
        .filter("gap_end > high")
        .selectExpr(
            *PARTITION_KEY,
            "high + 1 AS gap_start",
            "gap_end",
            "gap_end - high AS n_missing",
        )
    )


def assign_polls(messages: DataFrame, poll_size: int = POLL_SIZE) -> DataFrame:
    """Assign a `poll_no` to each distinct message, preserving offset order within each partition."""
    numbered = with_row_number(
        messages.select(*MESSAGE_KEY).distinct(), ["offset_no", *PARTITION_KEY]
    )
    return numbered.selectExpr(
        *MESSAGE_KEY, f"(row_no - 1) div {poll_size:d} + 1 AS poll_no"
    )

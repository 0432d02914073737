"""Timestamp helpers. All columns are TIMESTAMP_NTZ, so the session time zone has no effect."""

from datetime import UTC, datetime, timedelta

from offermill.policy import IDLE_THRESHOLD, WAREHOUSE_UTC_OFFSET, WEEKLY_REPORT_AT

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def interval_literal(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return f"({_EPOCH} + CAST({micros} * 0.000001 AS INTERVAL SECOND))"


def to_micros(utc_timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ in UTC to epoch microseconds."""
    return f"bigint(CAST({utc_timestamp} - {_EPOCH} AS DECIMAL(19,6)) * 1000000)"


def to_utc(timestamp: str) -> str:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return from_micros(f"unix_micros({timestamp})")


def utc_time(dt: datetime | None = None) -> str:
    """Return `dt` (default: query time) as a UTC TIMESTAMP_NTZ. A naive `dt` is treated as UTC."""
    if dt is None:
        return to_utc("now()")
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{dt.isoformat()}'"


def to_warehouse_time(
    utc_timestamp: str, offset: timedelta = WAREHOUSE_UTC_OFFSET
) -> str:
    """Convert a UTC timestamp to the warehouse's local time."""
    return f"({utc_timestamp} + {interval_literal(offset)})"


def idle_cutoff(
    now: datetime | None = None, idle_threshold: timedelta = IDLE_THRESHOLD
) -> str:
    """Return the idle cutoff in warehouse local time. Suppliers last loaded before it are idle."""
    return f"({to_warehouse_time(utc_time(now))} - {interval_literal(idle_threshold)})"


def next_weekly_report_time(now: datetime) -> datetime:
    """Return the weekly job's next run time after `now`. A naive `now` is treated as UTC."""
    anchor_monday = datetime(2024, 1, 1, tzinfo=now.tzinfo and UTC)
    week = timedelta(weeks=1)
    return (
        now
        + week
        - (now - (anchor_monday + WEEKLY_REPORT_AT - WAREHOUSE_UTC_OFFSET)) % week
    )


def format_seconds(timestamp: str) -> str:
    """Format a timestamp like `2026-02-21 19:05:00`, truncating fractional seconds."""
    return f"substring_index(CAST({timestamp} AS STRING), '.', 1)"

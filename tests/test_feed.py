"""Tests for publishing to and reading from the feed."""

from datetime import UTC, datetime

from offermill.operators.offsets import assign_polls, find_missing_offsets
from offermill.sources.feed import FolderFeed, from_kafka_records
from tests.builders import NOON, make_feed_df, collect_sorted, make_message


def test_publish_assigns_consecutive_batch_ids_and_offsets(spark, tmp_path):
    feed = FolderFeed(spark, str(tmp_path / "feed"))
    assert feed.read().isEmpty()
    payloads_df = spark.range(9, numPartitions=2).selectExpr(
        "binary(string(id)) AS payload"
    )
    for _ in range(2):
        feed.publish(payloads_df, NOON)
    published_df = feed.read()
    assert collect_sorted(published_df, "batch_id", "payload") == [
        (batch_id, b"%d" % n) for batch_id in (1, 2) for n in range(9)
    ]
    assert published_df.select("partition_no", "offset_no").distinct().count() == 18
    assert find_missing_offsets(published_df).isEmpty()


def test_maps_kafka_records_to_feed_schema(spark):
    sent_at = datetime(2026, 3, 8, 2, 30, 0, 1)
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "offers", 3, 42, sent_at.replace(tzinfo=UTC))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    assert (
        from_kafka_records(kafka_df).dtypes
        == make_feed_df(spark, []).drop("batch_id").dtypes
    )
    assert collect_sorted(from_kafka_records(kafka_df)) == [
        ("offers", 3, 42, sent_at, b"{}")
    ]


def test_assign_polls_fills_each_poll_and_preserves_offset_order(spark):
    messages = [make_message(None, n * n, partition_no=n % 3) for n in range(25)] * 2
    assigned_df = assign_polls(make_feed_df(spark, messages), poll_size=10)
    polls = collect_sorted(assigned_df, "partition_no", "offset_no", "poll_no")
    assert sorted(poll for *_, poll in polls) == [1] * 10 + [2] * 10 + [3] * 5
    assert polls == sorted(polls, key=lambda row: (row[0], row[2], row[1]))

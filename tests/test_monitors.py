"""Streaming monitor results must be independent of micro-batch boundaries and restarts."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from offermill.jobs.load import write_partitions
from offermill.operators.distribution import AdaptiveLookup
from offermill.plans import monitors_sql as sql
from offermill.sources.feed import FolderFeed
from offermill.sources.snapshot import TABLES, Snapshot
from offermill.streaming import changelog
from offermill.streaming.activity import IdleAlerts, UploadSessions, VerdictWindows
from offermill.streaming.archive import MessageArchive
from offermill.streaming.picture_watch import ConflictAlerts, PictureRefcounts
from offermill.streaming.price_changes import PriceChanges
from tests.builders import (
    bag,
    batch,
    make_feed_df,
    collect_sorted,
    make_mart_df,
    name_of,
    make_offer,
    payload,
)
from tests.snapshots import create_duckdb_connection

IN_ORDER_FILTERS = ["batch_id <= 2", "batch_id BETWEEN 3 AND 10", "batch_id > 10"]
OUT_OF_ORDER_FILTERS = [f"pmod(hash(offset_no, batch_id), 3) = {n}" for n in range(3)]
MART_DEPENDENT_MONITORS = (ConflictAlerts, PriceChanges, PictureRefcounts)
MONITORS = {
    VerdictWindows: ("offer_feed", OUT_OF_ORDER_FILTERS, sql.STREAM_VERDICT_WINDOWS),
    UploadSessions: ("offer_feed", OUT_OF_ORDER_FILTERS, sql.STREAM_UPLOAD_SESSIONS),
    IdleAlerts: ("offer_feed", OUT_OF_ORDER_FILTERS, sql.STREAM_IDLE_ALERTS),
    ConflictAlerts: (
        "offer_feed",
        OUT_OF_ORDER_FILTERS,
        sql.STREAM_PICTURE_CONFLICT_ALERTS,
    ),
    MessageArchive: ("offer_feed", IN_ORDER_FILTERS, sql.STREAM_UNIQUE_MESSAGES),
    PriceChanges: ("batch_rows", IN_ORDER_FILTERS, sql.STREAM_PRICE_CHANGES),
    PictureRefcounts: ("batch_rows", IN_ORDER_FILTERS, sql.STREAM_PICTURE_REFCOUNTS),
}


def read_log_versions(warehouse, log):
    version = f"floor(segment / {changelog.N_BUCKETS})"
    return collect_sorted(
        warehouse.read(log.table).selectExpr("* EXCEPT (segment)", version)
    )


@pytest.mark.parametrize("monitor", MONITORS)
def test_monitor_recovers_from_failure_without_data_loss(
    spark, snapshots, warehouse, tmp_path, monitor
):
    table, (first_filter, second_filter, third_filter), reference_sql = MONITORS[
        monitor
    ]
    snapshot = Snapshot(spark, snapshots["awkward"])
    feed = FolderFeed(spark, str(tmp_path), schema=TABLES[table])
    monitor_args = (
        [snapshot.table("price_mart")] if monitor in MART_DEPENDENT_MONITORS else []
    )

    class FailingMonitor(monitor):
        def store(self, batch_df, micro_batch_id):
            super().store(batch_df, micro_batch_id)
            raise InterruptedError

    def deliver_and_run(predicate, job_class):
        feed.deliver(snapshot.table(table).filter(predicate))
        return job_class(warehouse, *monitor_args).catch_up(feed.read_stream())

    deliver_and_run(first_filter, monitor)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        deliver_and_run(second_filter, FailingMonitor)
    result_df = deliver_and_run(third_filter, monitor)
    if monitor is MessageArchive:
        result_df = result_df.selectExpr("* EXCEPT (payload)", "md5(payload)")
    with create_duckdb_connection(snapshot.folder) as connection:
        expected = Counter(connection.sql(reference_sql).fetchall())
    assert expected and bag(result_df) == expected


def test_running_monitor_deduplicates_alerts(spark, warehouse, tmp_path):
    feed = FolderFeed(spark, str(tmp_path))
    mart_df = make_mart_df(
        spark,
        [make_offer(supplier_id, "a", [name_of(b"abc")]) for supplier_id in (7, 8, 9)],
    )
    job = ConflictAlerts(warehouse, mart_df)
    query = job.start(feed.read_stream(), every="50 milliseconds")
    try:
        for batch_id in (1, 2):
            feed.deliver(make_feed_df(spark, batch(batch_id, payload())))
            while len([p for p in query.recentProgress if p.numInputRows]) < batch_id:
                query.processAllAvailable()
    finally:
        query.stop()
    assert read_log_versions(warehouse, job.alerts) == [
        (7, name_of(b"abc"), 1, 2, 8, 0)
    ]


@pytest.mark.parametrize("monitor", [UploadSessions, MessageArchive, ConflictAlerts])
def test_monitor_does_not_require_batch_id_column(spark, warehouse, tmp_path, monitor):
    feed = FolderFeed(spark, str(tmp_path))
    feed.deliver(make_feed_df(spark, batch(1, payload())))
    write_partitions(
        warehouse, make_mart_df(spark, [make_offer(8, "a", [name_of(b"abc")])])
    )
    assert monitor(warehouse).catch_up(feed.read_stream().drop("batch_id")).count() == 1


def test_interrupted_compaction_preserves_state(spark, warehouse, monkeypatch):
    monkeypatch.setattr(changelog, "READS_PER_COMPACTION", 2)
    schema = "key STRING, n INT"
    log = changelog.Changelog(warehouse, "counts", schema, ["key"], is_live="n > 0")

    def make_counts_df(**counts):
        return spark.createDataFrame(list(counts.items()), schema)

    log.open_with(make_counts_df(a=1, b=1, c=1))
    log.update(make_counts_df(a=2), 0)
    log.update(make_counts_df(b=0), 1)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "drop_partitions", lambda table, values: None)
        log.update(make_counts_df(c=9), 2)
    previous_state_df = log.before(
        2, among=AdaptiveLookup(make_counts_df(b=0, c=0)), on=["key"]
    )
    assert collect_sorted(previous_state_df) == [("c", 1)]
    for micro_batch_id in (2, 3, 4):
        log.update(make_counts_df(c=micro_batch_id), micro_batch_id)
    log.open_with(make_counts_df(z=1))
    assert collect_sorted(log.current()) == [("a", 2), ("c", 4)]
    assert read_log_versions(warehouse, log) == [("a", 2, 7), ("c", 3, 7), ("c", 4, 8)]


def test_small_lookup_prunes_unrelated_state_buckets(spark, warehouse):
    log = changelog.Changelog(warehouse, "counts", "id BIGINT, n BIGINT", ["id"])
    log.open_with(spark.range(500).selectExpr("id", "id * 2 AS n"))
    row_locations = collect_sorted(
        warehouse.row_placement(log.table), "id", "file_path"
    )
    unrelated_files = {file for _, file in row_locations} - {row_locations[7][1]}
    assert len(unrelated_files) == changelog.N_BUCKETS - 1
    for file in unrelated_files:
        Path(urlsplit(file).path).write_bytes(
            b"made-up damage, which any read would run into"
        )
    assert collect_sorted(
        log.before(0, among=AdaptiveLookup(spark.range(7, 8)), on=["id"])
    ) == [(7, 14)]

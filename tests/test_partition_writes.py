"""Tests for load distribution: single-file writes for small partitions and read parallelism."""

from pathlib import Path
from urllib.parse import urlsplit

from offermill.jobs.load import write_partitions
from offermill.schemas import MART_COLUMNS
from offermill.sources.snapshot import Snapshot
from offermill.sources.warehouse import MART, Warehouse
from offermill.streaming.job import StreamJob
from tests.builders import bag, batch, collect_sorted, make_mart_df, make_offer, payload
from tests.snapshots import write_snapshot


def build_mart_with_sizes(spark, partition_sizes):
    offers = [
        make_offer(
            supplier_id, f"sku-{n}", ["p", None] if n else None, description=None
        )
        for supplier_id, row_count in partition_sizes.items()
        for n in range(row_count)
    ]
    return make_mart_df(spark, offers)


def test_large_and_null_partitions_fall_back_to_table_writer(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("offermill.sources.warehouse._SMALL_PARTITION_ROWS", 2)
    offers_df = build_mart_with_sizes(spark, {-1: 1, 2: 2, 3: 3, None: 1})
    remaining_df = warehouse.overwrite_small_partitions(MART, offers_df)
    assert bag(remaining_df, "supplier_id") == {(3,): 3, (None,): 1}
    assert bag(warehouse.read(MART), *MART_COLUMNS) == bag(
        offers_df.filter("supplier_id < 3")
    )


def test_overwriting_resized_partitions_leaves_no_stale_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("offermill.sources.warehouse._SMALL_PARTITION_ROWS", 2)
    write_partitions(warehouse, build_mart_with_sizes(spark, {1: 1, 2: 2, 3: 3, 4: 1}))
    (untouched_file,) = Path(urlsplit(warehouse.location).path).glob(
        "mart/supplier_id=4/*"
    )
    original_mtime = untouched_file.stat().st_mtime_ns
    write_partitions(warehouse, build_mart_with_sizes(spark, {1: 3, 2: 1, 3: 1}))
    expected_df = build_mart_with_sizes(spark, {1: 3, 2: 1, 3: 1, 4: 1})
    assert bag(warehouse.read(MART), *MART_COLUMNS) == bag(expected_df)
    assert untouched_file.stat().st_mtime_ns == original_mtime


def test_small_partition_writes_do_not_overwrite_files_from_previous_run(
    spark, warehouse
):
    write_partitions(warehouse, build_mart_with_sizes(spark, {1: 1}))
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_again")
    remaining_df = reopened.overwrite_small_partitions(
        MART, build_mart_with_sizes(spark, {1: 2, 2: 1})
    )
    assert bag(remaining_df, "supplier_id") == {(1,): 2}
    assert collect_sorted(reopened.read(MART), "supplier_id") == [(1,), (2,)]


def test_single_split_micro_batch_is_repartitioned_across_cores(
    spark, warehouse, configure, tmp_path
):
    class PartitionSizeJob(StreamJob):
        name = "rows_by_task"

        def store(self, batch_df, micro_batch_id):
            self.sizes = bag(batch_df.selectExpr("spark_partition_id()"))

        def result(self):
            return self.sizes

    configure({"spark.sql.files.maxPartitionBytes": "100"})
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, offer_feed=batch(1, *[payload()] * 80))
    )
    partition_sizes = PartitionSizeJob(warehouse).drain(
        lambda: snapshot.table("offer_feed")
    )
    assert partition_sizes.total() == 80
    assert max(partition_sizes.values()) <= 10

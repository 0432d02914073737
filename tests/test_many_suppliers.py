"""Test that data that scales with supplier or picture count is not collected on the driver."""

import pytest

from offermill.jobs.load import read_stored_offers, write_partitions
from offermill.operators import distribution
from offermill.plans import ingest, loading
from offermill.schemas import MART_COLUMNS
from offermill.sources.picture_folder import PictureFolder
from offermill.sources.warehouse import MART, Warehouse
from offermill.streaming.ingest import AuditedIngest
from tests.builders import (
    bag,
    batch,
    make_feed_df,
    collect_sorted,
    make_mart_df,
    make_offer,
    payload,
    make_batch_row,
)
from tests.snapshots import write_snapshot

N_SUPPLIERS = 200


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build a snapshot of many suppliers with two offers each, a few of which send one new offer."""
    return write_snapshot(
        tmp_path_factory.mktemp("crowded"),
        price_mart=[
            make_offer(n, item_uid, [f"p{n}"])
            for n in range(N_SUPPLIERS)
            for item_uid in "ab"
        ],
        offer_feed=batch(1, payload())
        + batch(2, payload(supplier_id=8, title="no"), payload()),
        batch_rows=[make_batch_row()],
        batch_lines=[
            {"line_id": 1, "batch_id": 1, "csv_text": "7,Acme,sku-1,Lamp,1,2,3,Warm,{}"}
        ],
    )


@pytest.fixture
def n_listed(spark):
    """Return a callable that counts the files Spark has listed since the test started."""
    counter = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED
    )
    initial_count = counter().getCount()
    return lambda: counter().getCount() - initial_count


def test_backlog_is_audited_without_listing_mart(spark, crowded, n_listed):
    audit_df = ingest.drain_feed_backlog(spark, crowded, read_size=1)
    assert collect_sorted(audit_df, "read_no", "n_offers") == [(1, 399), (2, 397)]
    assert n_listed() < N_SUPPLIERS


def test_audit_recomputes_counts_after_failed_load(spark, warehouse, monkeypatch):
    job = AuditedIngest(warehouse, PictureFolder.create(spark))
    original_overwrite = warehouse.overwrite
    job.store(make_feed_df(spark, batch(1, payload())), 0)
    second_batch_df = make_feed_df(spark, batch(2, payload(supplier_id=8)))

    def fail_after_mart_write(table, df):
        original_overwrite(table, df)
        if table == MART:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "overwrite", fail_after_mart_write)
        job.store(second_batch_df, 1)
    job.store(second_batch_df, 1)
    assert collect_sorted(job.result(), "read_no", "n_offers") == [(1, 1), (2, 2)]


def test_executor_and_catalog_scans_return_same_rows(spark, warehouse, monkeypatch):
    offers_df = make_mart_df(
        spark,
        [make_offer(None), make_offer(1, "a", ["p", None]), make_offer(2, "b", None)]
        * 2,
    )
    write_partitions(warehouse, offers_df)
    warehouse.overwrite(MART, offers_df.filter("supplier_id = 2"))
    catalog_warehouse = Warehouse(spark, warehouse.location, warehouse.database)
    assert warehouse.is_open_to_tasks(MART) and not catalog_warehouse.is_open_to_tasks(
        MART
    )
    supplier_lookup = distribution.AdaptiveLookup(spark.range(2, 4).toDF("supplier_id"))
    for source in (warehouse, catalog_warehouse):
        assert bag(source.scan(MART, MART_COLUMNS)) == bag(offers_df)
        assert bag(source.scan(MART, ["item_uid"], supplier_lookup.table)) == {
            ("b",): 2
        }
        for max_named_suppliers in (0, 10):
            monkeypatch.setattr(
                "offermill.jobs.load._MAX_NAMED_SUPPLIERS", max_named_suppliers
            )
            assert bag(read_stored_offers(source, supplier_lookup)) == bag(
                offers_df.filter("supplier_id = 2")
            )


@pytest.mark.parametrize(
    "n_names, join", [(100, "BroadcastHashJoin"), (30_000, "SortMergeJoin")]
)
def test_streaming_lookup_is_broadcast_only_for_small_batches(
    spark, capsys, n_names, join
):
    names_df = spark.range(n_names).selectExpr("md5(string(id)) AS image_name")
    joined_df = distribution.StreamingLookup(names_df).join_to(
        names_df, ["image_name"], "left_anti"
    )
    assert joined_df.collect() == []
    joined_df.explain()
    assert join in capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_large_batch_does_not_broadcast_picture_names(
    spark, crowded, n_listed, monkeypatch
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    executed_plans = []

    def checkpoint_and_capture_plan(df):
        checkpointed_df = original_checkpoint(df)
        executed_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_and_capture_plan)
    monkeypatch.setattr(distribution, "RECURRING_BROADCAST_LIMIT", 0)
    assert ingest.catalog_ingest(spark, crowded).count() == 397
    assert any("SortMergeJoin [image_name" in plan for plan in executed_plans)
    assert not any("BroadcastHashJoin [image_name" in plan for plan in executed_plans)
    assert n_listed() < N_SUPPLIERS


def test_cleanup_finds_referenced_pictures_without_listing_mart(
    spark, crowded, n_listed
):
    referenced_df = ingest.ingest_with_concurrent_cleanup(spark, crowded)
    assert bag(referenced_df, "is_new", "is_lost") == {
        (False, False): 198,
        (True, False): 1,
    }
    assert n_listed() < N_SUPPLIERS


def test_items_are_upserted_without_listing_mart(spark, crowded, n_listed):
    merged_df = loading.upsert_supplier_items(spark, crowded)
    assert bag(merged_df, "item_uid") == {("a",): 200, ("b",): 200, ("sku-1",): 1}
    assert n_listed() < N_SUPPLIERS


def test_batch_files_are_loaded_without_listing_mart(spark, crowded, n_listed):
    loaded_df = loading.load_mart_from_batch_files(spark, crowded)
    assert bag(loaded_df, "item_uid") == {("a",): 199, ("b",): 199, ("sku-1",): 1}
    assert n_listed() < N_SUPPLIERS

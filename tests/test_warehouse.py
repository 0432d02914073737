"""Tests for warehouse tables and the jobs that write to the mart."""

from datetime import UTC, datetime, timedelta

import pytest

from offermill.jobs import load
from offermill.jobs.consume import quarantine
from offermill.operators.catalog import filter_by_supplier
from offermill.operators.price_lists import (
    FILE_ORDER,
    get_latest_price_lists,
    replace_supplier_offers,
    build_staged_offers,
)
from offermill.operators.rules import with_rule_verdict
from offermill.schemas import MART_COLUMNS, RUNS
from offermill.sources.warehouse import MART, QUARANTINE, Warehouse
from tests.builders import (
    NOON,
    bag,
    batch,
    make_batch_rows_df,
    make_feed_df,
    collect_sorted,
    make_mart_df,
    make_offer,
    payload,
    make_batch_row,
)

EXISTING_OFFERS = [
    make_offer(1, "a"),
    make_offer(1, "b"),
    make_offer(2, "c"),
    make_offer(3, "d"),
    make_offer(3, "d"),
]
INCOMING_ROWS = [
    make_batch_row(1, supplier_id="1", item_uid="a", batch_id=1),
    make_batch_row(
        2, supplier_id="01", item_uid="b", batch_id=2, price="10.5", title="First"
    ),
    make_batch_row(
        3, supplier_id="1", item_uid="b", batch_id=2, price="10,50", title="Second"
    ),
    make_batch_row(
        4, supplier_id="1", item_uid="b", batch_id=2, price="10.5", title="no"
    ),
    make_batch_row(5, supplier_id="2", title="no"),
    make_batch_row(6, supplier_id="4", title="no"),
]


@pytest.fixture
def stocked(spark, warehouse):
    load.write_partitions(warehouse, make_mart_df(spark, EXISTING_OFFERS))
    return warehouse


@pytest.fixture
def sent(spark):
    return with_rule_verdict(make_batch_rows_df(spark, INCOMING_ROWS))


@pytest.fixture
def runs(spark):
    return spark.createDataFrame([(2, NOON)], RUNS)


def get_supplier_file_paths(warehouse, supplier_id):
    return bag(
        warehouse.row_placement(MART).filter(f"supplier_id = {supplier_id}"),
        "file_path",
    )


def test_replace_lists_overwrites_only_incoming_supplier_partitions(
    spark, stocked, sent, runs
):
    price_lists = get_latest_price_lists(sent, runs, FILE_ORDER)
    original_files = get_supplier_file_paths(stocked, 3)
    for _ in range(2):
        load.replace_lists(stocked, price_lists)
        assert collect_sorted(
            stocked.read(MART), "supplier_id", "item_uid", "title", "load_timestamp"
        ) == [
            (1, "b", "Second", NOON + timedelta(hours=3)),
            *[(3, "d", "Desk lamp", NOON)] * 2,
        ]
    assert get_supplier_file_paths(stocked, 3) == original_files
    assert collect_sorted(stocked.partition_values(MART)) == [(1,), (2,), (3,), (4,)]
    in_memory_df = replace_supplier_offers(
        make_mart_df(spark, EXISTING_OFFERS), price_lists
    )
    assert bag(in_memory_df, *MART_COLUMNS) == bag(stocked.read(MART), *MART_COLUMNS)


@pytest.mark.parametrize("max_named", [0, 10])
def test_upsert_preserves_unmatched_offers(stocked, sent, runs, monkeypatch, max_named):
    monkeypatch.setattr(load, "_MAX_NAMED_SUPPLIERS", max_named)
    original_files = get_supplier_file_paths(stocked, 2)
    for _ in range(2):
        load.upsert_offers(
            stocked, build_staged_offers(sent.filter("line_id > 1"), runs, FILE_ORDER)
        )
    assert collect_sorted(stocked.read(MART), "item_uid", "title") == [
        ("a", "Desk lamp"),
        ("b", "Second"),
        *[(item_uid, "Desk lamp") for item_uid in "cdd"],
    ]
    assert get_supplier_file_paths(stocked, 2) == original_files


def test_supplier_registration_is_idempotent(stocked, sent):
    assert collect_sorted(
        load.register_suppliers(stocked, sent).filter("is_new"), "supplier_id"
    ) == [(4,)]
    assert load.register_suppliers(stocked, sent).filter("is_new").isEmpty()
    assert stocked.read(MART).count() == len(EXISTING_OFFERS)


def test_registers_existing_tables_missing_from_catalog(spark, stocked, sent, runs):
    stocked.add_partitions(MART, make_mart_df(spark, [make_offer(9)]))
    reopened = Warehouse(spark, stocked.location, f"{stocked.database}_again")
    load.replace_lists(reopened, get_latest_price_lists(sent, runs, FILE_ORDER))
    assert collect_sorted(reopened.partition_values(MART)) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]
    with pytest.raises(FileExistsError, match="holds mart from an earlier run"):
        reopened.create_tables()
    assert [table.name for table in spark.catalog.listTables(reopened.database)] == [
        "mart"
    ]
    assert collect_sorted(reopened.read(MART), "item_uid") == [("b",), ("d",), ("d",)]


def test_clearing_attached_mart_avoids_one_spark_job_per_partition(spark, warehouse):
    offers_df = make_mart_df(
        spark, [make_offer(supplier_id) for supplier_id in range(61)]
    )
    load.write_partitions(warehouse, offers_df)
    attached = Warehouse(spark, warehouse.location, f"{warehouse.database}_second")
    attached.read(MART)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "emptying")
    attached.clear_partitions(MART, offers_df.filter("supplier_id > 0"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("emptying")) < 15
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_third")
    assert collect_sorted(reopened.read(MART), "supplier_id") == [(0,)]
    assert reopened.partition_values(MART).count() == 61


def test_reusing_catalog_tables_requires_dynamic_partition_overwrite(spark, stocked):
    reopened = Warehouse(spark, stocked.location, stocked.database)
    assert reopened.read(MART).count() == len(EXISTING_OFFERS)
    table_definition = f"{stocked.database}.{QUARANTINE.name} ({QUARANTINE.schema})"
    spark.sql(
        f"CREATE TABLE {table_definition} USING parquet PARTITIONED BY (batch_id)"
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        quarantine(reopened, make_feed_df(spark, batch(1, b"")))


def test_create_tables_replaces_existing_tables(spark, stocked):
    for _ in range(2):
        stocked.create_tables(NOON + timedelta(days=30))
        assert stocked.idle_view().isEmpty()
        load.write_partitions(stocked, make_mart_df(spark, [make_offer(5)]))
        assert collect_sorted(stocked.idle_view()) == [
            (5, "Acme", "2026-03-09 12:00:00")
        ]


def test_idle_view_defaults_to_current_time(spark, warehouse):
    cutoff = datetime.now(UTC).replace(tzinfo=None) + timedelta(hours=3, days=-7)
    margin = timedelta(minutes=20)
    offers = [
        make_offer(1, load_timestamp=cutoff - margin),
        make_offer(2, load_timestamp=cutoff + margin),
    ]
    warehouse.create_tables()
    load.write_partitions(warehouse, make_mart_df(spark, offers))
    assert collect_sorted(warehouse.idle_view(), "supplier_id") == [(1,)]


def test_supplier_filter_uses_partition_pruning(stocked, capsys):
    filter_by_supplier(stocked.read(MART), 2).explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    (partition_filters,) = [line for line in plan_lines if "PartitionFilters" in line]
    assert "= 2" in partition_filters


def test_reprocessing_batch_overwrites_its_quarantined_rows(spark, warehouse):
    quarantine(
        warehouse, make_feed_df(spark, batch(1, b"") + batch(2, b"") + batch(3, b""))
    )
    quarantine(warehouse, make_feed_df(spark, batch(1, payload()) + batch(2, b"{}")))
    rejected_rows = collect_sorted(
        warehouse.read(QUARANTINE), "batch_id", "reject_reason"
    )
    assert rejected_rows == [(2, "missing_key"), (3, "bad_json")]


def test_escapes_locations_and_rejects_invalid_or_conflicting_database_names(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's {here}"), "quoted_location")
    load.write_partitions(warehouse, make_mart_df(spark, EXISTING_OFFERS))
    assert (tmp_path / "it's {here}" / "mart" / "supplier_id=1").is_dir()
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, str(tmp_path), "a; b")
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)

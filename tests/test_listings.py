"""Test plans that guarantee a row order or partition layout."""

from collections import Counter

import pytest

from offermill.plans import loading, maintenance, mart
from offermill.plans.common_sql import FLAT_OFFER_COLUMNS
from tests.snapshots import create_duckdb_connection


@pytest.fixture
def stored(snapshots):
    with create_duckdb_connection(snapshots["awkward"]) as connection:
        return connection.sql(f"SELECT {FLAT_OFFER_COLUMNS} FROM price_mart").fetchall()


def test_export_is_complete_sorted_and_numbered(spark, snapshots, stored):
    rows = mart.export_mart_by_supplier(spark, snapshots["awkward"]).collect()
    assert Counter(row[1:] for row in rows) == Counter(stored)
    assert [row[:2] for row in rows] == list(
        enumerate(sorted(row[0] for row in stored), 1)
    )


def test_each_file_contains_one_supplier(spark, snapshots, stored):
    rows = mart.offer_placement(spark, snapshots["awkward"]).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (row[0], row[2], row[3]) for row in stored
    )
    assert all(row.partition_value == str(row.supplier_id) for row in rows)
    assert len({row.file_path for row in rows}) == len({row[3:] for row in rows})


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (maintenance.idle_suppliers, "ts"),
        (loading.list_stage_by_supplier, "supplier_id"),
    ],
)
def test_rows_are_sorted_lexicographically(spark, snapshots, plan, column):
    values = [row[column] for row in plan(spark, snapshots["awkward"]).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, key=str)

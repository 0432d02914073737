"""Every plan with a DuckDB reference query must match its columns, types and rows."""

import importlib
import importlib.util
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from offermill.cli import available_plans
from tests.snapshots import create_duckdb_connection

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_sql_statement(plan):
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper(), None)


def normalize_rows(rows):
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    )


PLANS = available_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_sql_statement(plan)]


@pytest.fixture(scope="module")
def started(request, spark, snapshots):
    """Yield a future per selected test case. Small plans mostly wait, so run them concurrently."""

    def run_plan(snapshot, name):
        result_df = PLANS[name](spark, snapshots[snapshot])
        return result_df.dtypes, result_df.collect()

    items = request.session.items
    cases = [item.callspec.params for item in items if "started" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["snapshot"], case["name"]): pool.submit(run_plan, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("snapshot", ["small", "awkward", "empty"])
def test_plan_matches_reference_sql(snapshots, started, snapshot, name):
    dtypes, rows = started[snapshot, name].result()
    with create_duckdb_connection(snapshots[snapshot]) as connection:
        expected = connection.sql(get_sql_statement(PLANS[name]))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert normalize_rows(rows) == normalize_rows(expected.fetchall())


@pytest.mark.parametrize("name", sorted(PLANS.keys() - PLANS_WITH_SQL))
def test_plans_without_reference_sql_handle_empty_tables(spark, snapshots, name):
    rows = [tuple(row) for row in PLANS[name](spark, snapshots["empty"]).collect()]
    assert rows == ([("all", None, 0, 0)] if name == "approx_distinct_pictures" else [])

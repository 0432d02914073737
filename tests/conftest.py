import os
from pathlib import Path

import pytest

from offermill.session import build_session
from offermill.sources.warehouse import Warehouse
from tests.snapshots import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "offermill-tests",
        # Use all cores and retry failed tasks once.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "3g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition in the tested weeks, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(
                tmp_path_factory.mktemp("default-warehouse")
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(spark, data_root, tmp_path_factory):
    """Return snapshot directories keyed by name."""
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config, restoring the original values after the test."""
    original_conf = {}

    def set_options(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

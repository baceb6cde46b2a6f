import os
import uuid
from pathlib import Path

import pytest

from daybook import Warehouse, build_session
from daybook.operators.timeline import MIN_SLICE_ROWS_SETTING
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m"
            # Without its native library, Hadoop spawns a process for every local file it writes.
            " -Djdk.lang.Process.launchMechanism=VFORK",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a non-UTC zone with a DST gap in the data's range: results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the snapshot directory for end-to-end query tests. Override with TEST_SNAPSHOT."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SNAPSHOT", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that opens this test's warehouse with no catalog entries, as a new session would."""
    return lambda: Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def warehouse(open_warehouse):
    return open_warehouse()


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config values, which are unset after the test."""
    overridden_keys = set()

    def set_conf(key, value):
        overridden_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_slices(setting):
    """Lower the slice threshold so timelines split small keys like the hot keys of a large table."""
    setting(MIN_SLICE_ROWS_SETTING, 5)

import os
import time
from pathlib import Path

import pytest

from ledgergate.session import build_session, using
from tests.awkward import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    # Spark converts timestamps to the Python process's local time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("ledgergate-tests", "local[4]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {}, parts=1)


@pytest.fixture
def frequent_snapshots(monkeypatch):
    """Snapshot keyed tables on every second batch."""
    monkeypatch.setattr("ledgergate.sources.batches.SNAPSHOT_EVERY", 2)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

import os
from pathlib import Path

import pytest

from smeltery.session import build_session, session_settings
from smeltery.warehouse.store import Warehouse
from tests.hostile_data import generate_adversarial_tables
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to a realistic snapshot with about 50,000 sales lines."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    """Return the path to a snapshot 10x the size of `sample_data`, for models that need more data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield

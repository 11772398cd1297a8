"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from cartpath.plans import sizing
from cartpath.session import build_session
from cartpath.sources.warehouse import Warehouse
from tests.support.awkward_shop import write_edge_case_shop, write_empty_shop


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with DST; results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_empty_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse in a directory whose name requires URI escaping."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def rows_per_task(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so that a small table needs more tasks than there are partitions."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    return sizing.ROWS_PER_TASK

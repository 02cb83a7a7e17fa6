"""Shared fixtures for the Spark session and test ledgers."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgermill.session import build_session
from tests.awkward_ledger import generate_edge_case_tables
from tests.ledgers import write_ledger
from tests.settings import LARGE_DATA_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # This zone is far from UTC and skipped 31 December 1994, exposing any use of local time.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("ledgermill tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the code paths for large and skewed data."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    with session_settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def sample_ledger() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def big_sample_ledger() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_ledger(tmp_path_factory) -> str:
    return write_ledger(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_ledger(tmp_path_factory) -> str:
    return write_ledger(tmp_path_factory.mktemp("empty"))


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)

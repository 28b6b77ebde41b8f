"""Shared pytest fixtures for the Spark session and the shop test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from retailflow.operators.running import UNSLICED_ROWS_SETTING
from retailflow.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.shops import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, str | int]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_slices(settings):
    """Lower the slicing threshold so small inputs cross slice boundaries, as large tables do."""
    settings({UNSLICED_ROWS_SETTING: "5"})


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_shop(tmp_path_factory):
    """Return a factory that writes input tables to a new directory; omitted tables are empty."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("shop"), **tables
    )


@pytest.fixture
def store_folder(tmp_path) -> str:
    return str(tmp_path / "store")

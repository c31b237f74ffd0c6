"""Shared fixtures: a small Spark session and the test input and output directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support.awkward import write_edge_case_data
from tests.support.builders import Inbox
from tests.support.plans import explain_string
from tickdock.session import SHARED_FOLDER_SETTING, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        # All dates and hours are UTC, so a time zone with an unusual offset must not affect results.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = local_session(cores=4, settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every write in the test, including writes inside streams."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: object) -> None:
        plans.append(explain_string(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root: Path) -> str:
    """Return the path to the smallest recorded dataset."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    """Return the path to a recorded dataset large enough for model fitting."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a dataset with many ties, boundary values and malformed rows, and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def log(spark: SparkSession, tmp_path: Path) -> Inbox:
    """Return a topic log that tests append records to, one file at a time."""
    return Inbox(tmp_path / "log", "topic_log")


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> Inbox:
    """Return a recorded feed that tests append frames to, one file at a time."""
    return Inbox(tmp_path / "feed", "feed_frames")

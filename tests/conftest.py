"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gemtally.model import EVENT_KINDS
from gemtally.session import build_session
from tests.games import (
    DataFolder,
    generate_deliveries,
    generate_refresh_log,
    generate_topic_records,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn768m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(autouse=True)
def zone_other_than_utc(request: pytest.FixtureRequest) -> None:
    """Use a session time zone with daylight saving time, since results must not depend on the time zone."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").conf.set(
            "spark.sql.session.timeZone", "America/Los_Angeles"
        )


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session setting for the duration of the test."""
    original_settings = {}

    def override_setting(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(set_option: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins so that small shuffles run as multiple tasks."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], str]:
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"], f"sf{scale_factor}")
    )


@pytest.fixture
def folder(tmp_path: Path) -> DataFolder:
    """Create a data directory with lookup tables and no events."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset in which each event table has a file with no rows."""
    data_folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for table in ("topic_records", *(kind.raw_table for kind in EVENT_KINDS)):
        data_folder.add(table, [])
    return data_folder.path


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small edge-case dataset with frequent ties, nulls, corrections and malformed values."""
    data_folder = DataFolder(tmp_path_factory.mktemp("odd"))
    data_folder.deliver(*generate_deliveries(seed=1))
    data_folder.add("topic_records", generate_topic_records(seed=2))
    data_folder.add("refresh_log", generate_refresh_log(seed=3))
    return data_folder.path


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(
    request: pytest.FixtureRequest,
    sample_data: Callable[[str], str],
    odd_data: str,
    empty_data: str,
) -> str:
    return {"sample": sample_data("0.01"), "odd": odd_data, "empty": empty_data}[
        request.param
    ]

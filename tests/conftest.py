"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import Books, build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    INTERPRETED_CONF,
    WritePlanRecorder,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of plans on a few rows each, so code generation costs more than it saves.
            **INTERPRETED_CONF,
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic sample tables for about sixty households."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def make_books(spark: SparkSession, tmp_path: Path) -> Callable[..., Books]:
    """Return a factory that builds ``Books`` from lists of rows keyed by table name."""
    counter = count()

    def make(**tables) -> Books:
        base_dir = tmp_path / f"books{next(counter)}"
        return Books(
            spark, write_tables(base_dir / "source", **tables), str(base_dir / "home")
        )

    return make


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Make every size check treat its input as large, forcing the scalable code paths."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def scans(monkeypatch: pytest.MonkeyPatch) -> WritePlanRecorder:
    """Return a recorder that, once started, captures the query plan and scans behind each table write."""
    return WritePlanRecorder(monkeypatch)

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright.session import build_session
from martwright.sources.tables import Table
from tests import shops


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A session in a time zone with daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The directory containing the sample shop data at several scale factors."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(folder)


@pytest.fixture(scope="session")
def sample_shop(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), **shops.edge_case_tables()
    )


@pytest.fixture(scope="session")
def tidy_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("tidy"), **shops.valid_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """``frame("id int, name string", (1, "a"), ...)``"""
    return lambda schema, *rows: spark.createDataFrame(
        shops.arrow_table(schema, rows), schema
    )


@pytest.fixture
def new_table(spark: SparkSession, tmp_path: Path) -> Callable[..., Table]:
    return lambda partition_by=None, name="table": Table(
        spark, str(tmp_path / name), partition_by
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

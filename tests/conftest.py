"""Shared fixtures: the Spark session, sample data directories, and config overrides that force small chunks and cells."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tillwatch.operators.neighbours import CELL_POINTS_SETTING
from tillwatch.operators.ordering import CHUNK_ROWS_SETTING
from tillwatch.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_data_dir("sf0.01")


@contextmanager
def setting(spark: SparkSession, name: str, value) -> Iterator[None]:
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


@pytest.fixture
def small_chunks(spark) -> Iterator[None]:
    """Lower the chunk size so that groups of more than a few dozen rows are split across tasks."""
    with setting(spark, CHUNK_ROWS_SETTING, 25):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_chunks(request) -> None:
    if request.param == "split groups":
        request.getfixturevalue("small_chunks")


@pytest.fixture
def small_cells(spark) -> Iterator[None]:
    """Lower the cell size so that even a few hundred points are partitioned into many cells."""
    with setting(spark, CELL_POINTS_SETTING, 40):
        yield

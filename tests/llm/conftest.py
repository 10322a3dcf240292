"""Fixtures that provide edge-case documents for every operator and disable broadcast joins."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.conftest import setting
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tillwatch.llm.frames import BROADCAST_ROWS_CONF_KEY


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins and salt any join key with even a few rows."""
    monkeypatch.setattr("tillwatch.llm.frames.ROWS_PER_SALT", 2)
    with setting(spark, BROADCAST_ROWS_CONF_KEY, -1), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def any_joins(request) -> None:
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from heatledger import Store
from heatledger.session import build_session
from tests.odd_portfolio import build_edge_case_portfolio
from tests.rows import write_tables
from tests.sessions import LARGE_TABLE_SETTINGS, override_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    config = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Small jobs run faster without the optimizing JIT compiler and call-site tracking.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_portfolio())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder_of(tmp_path) -> Callable[..., str]:
    """Return a factory that writes an input directory from rows keyed by table name. Omitted tables are empty."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"input-{next(counter)}", **rows_by_table
    )


@pytest.fixture
def store_of(spark, folder_of) -> Callable[..., Store]:
    """Return a factory that creates a committed store seeded with rows keyed by table name."""

    def create_store(**rows_by_table) -> Store:
        input_dir = folder_of(**rows_by_table)
        store = Store.over(spark, f"{input_dir}-store", input_dir)
        store.commit()
        return store

    return create_store


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with override_settings(spark, LARGE_TABLE_SETTINGS):
        yield

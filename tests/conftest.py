from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from costloom.session import build_session
from costloom.sources.inputs import Delivery
from costloom.sources.store import Store
from tests.support import get_data_dir


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="folder of input tables under TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder(request: pytest.FixtureRequest) -> str:
    return get_data_dir(request.config.getoption("--tables"))


@pytest.fixture
def tables(spark: SparkSession, folder: str) -> Delivery:
    return Delivery(spark, folder)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session options for one test and restore them on teardown."""
    original_values = {}

    def override_option(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_option
    for name, value in original_values.items():
        spark.conf.set(name, value)

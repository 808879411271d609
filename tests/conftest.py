import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapehouse.runtime import build_session
from tapehouse.settings import BUSINESS_DATE_ENV_VAR
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import Warehouse
from tests.awkward import build_edge_case_tables
from tests.rows import write_inputs

# Pin the business date to the last day of the sample data.
os.environ[BUSINESS_DATE_ENV_VAR] = "2026-03-18"


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession with a large UTC offset to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., InputFolder]:
    """Return a factory that builds an InputFolder from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: InputFolder(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

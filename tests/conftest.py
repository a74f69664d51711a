"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from tablewright.runtime import create_small_df
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="run the jobs on this folder of TEST_DATA_DIR, with no odd rows added",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small datasets span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the lending dataset directory, with edge-case rows injected by default."""
    root = Path(os.environ["TEST_DATA_DIR"])
    if dataset := request.config.getoption("--tables", None):
        return str(root / dataset)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(root / "sf0.01", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def table(data_dir: str) -> Callable[[str], pd.DataFrame]:
    """Read a table from the lending dataset with pandas."""
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="session")
def run(spark: SparkSession, data_dir: str) -> Callable[..., pd.DataFrame]:
    """Run a job with an optional output directory and collect its result to pandas."""
    return (
        lambda job, *output: job(spark, data_dir, *map(str, output))
        .toArrow()
        .to_pandas()
    )

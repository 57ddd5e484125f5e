"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import ODD_ROWS
from tests.support import add_rows, settings
from tunetie.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(
    spark: SparkSession, small_tables: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path to a copy of the small tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table, rows in ODD_ROWS.items():
        add_rows(tables_dir, table, pq.read_table(f"{small_tables}/{table}.parquet"))
        add_rows(tables_dir, table, rows)
    return str(tables_dir)


@pytest.fixture
def nothing_fits_a_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small inputs use the same plans as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

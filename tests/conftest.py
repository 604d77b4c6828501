"""Shared fixtures for the Spark session, input table directories and warehouses."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from marketbars.jobs.setup import import_star
from marketbars.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    day,
    make_price_history,
    make_star,
    sample_folder,
    write_inputs,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Return an empty warehouse whose path contains characters that need escaping."""
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def stocked(warehouse: Warehouse) -> Warehouse:
    """Seed a warehouse with facts: AAA through Friday 2026-05-22, BBB through Thursday, CCC none."""
    start_date = day("2026-05-20")
    bars = {
        "AAA": make_price_history([10, 11, 12], start_date),
        "BBB": make_price_history([20, 21], start_date),
        "CCC": {},
    }
    import_star(warehouse, make_star(warehouse.spark, bars))
    return warehouse

"""Input tables: one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.errors import DataError
from marketbars.operators.star import StarSchema
from marketbars.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACTS,
    UNCHECKED_COMPANIES,
    UNCHECKED_DATES,
    UNCHECKED_FACTS,
    TableSpec,
    ddl,
)
from marketbars.sources.folders import Folder, escape_glob


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet file or folder at `path` using the schema from `spec`."""
    if not Folder(spark, path).exists():
        raise DataError(f"there is no table of {spec.name} at {path}")
    return spark.read.schema(ddl(spec.columns)).parquet(escape_glob(path))


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the table described by `spec` from `data_dir`."""
    return read_table(spark, f"{data_dir}/{spec.name}.parquet", spec)


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the fact table and both dimension tables from `data_dir`."""
    return StarSchema(
        facts=read_input(spark, data_dir, FACTS),
        companies=read_input(spark, data_dir, DIM_COMPANY),
        dates=read_input(spark, data_dir, DIM_DATE),
    )


def read_unchecked_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the three `unchecked_` tables from `data_dir`."""
    specs = (UNCHECKED_FACTS, UNCHECKED_COMPANIES, UNCHECKED_DATES)
    return StarSchema(*(read_input(spark, data_dir, spec) for spec in specs))

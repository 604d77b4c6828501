"""Default dates and scratch warehouse helpers shared by the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketbars.concurrency import run_concurrently
from marketbars.functions.calendar import Period
from marketbars.jobs.setup import IMPORT_LABEL, import_star
from marketbars.operators.star import StarSchema
from marketbars.schemas import MEASURES, STAGED_BARS, TableSpec
from marketbars.sources.inputs import read_input, read_star
from marketbars.sources.scratch import create_scratch_folder
from marketbars.sources.warehouse import Warehouse

# Plans run against a snapshot, so default dates are fixed and never read from the system clock.
REPORT_DATE = dt.date(2026, 5, 15)
FORECAST_CUTOFF = dt.date(2026, 4, 1)
ROLLBACK_CUTOFF = dt.datetime(2026, 5, 8)

SOURCE_RUN_DATE = "CAST(source AS date) AS run_date"


def create_empty_warehouse(
    spark: SparkSession, period: Period = Period.QUARTER
) -> Warehouse:
    """Create a warehouse in the session's shared scratch folder.

    The coarse default period keeps the partition count low, which makes copying fast.
    """
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"), period)


def copy_warehouse(
    spark: SparkSession, data_dir: str, period: Period = Period.QUARTER
) -> Warehouse:
    """Copy the star schema in `data_dir` into a new scratch warehouse."""
    warehouse = create_empty_warehouse(spark, period)
    import_star(warehouse, read_star(spark, data_dir))
    return warehouse


def copy_warehouse_with_staged_bars(spark: SparkSession, data_dir: str) -> Warehouse:
    """Copy the star schema into a new warehouse and write the staged bars to its processed zone."""
    warehouse = create_empty_warehouse(spark)
    run_concurrently(
        spark,
        lambda: import_star(warehouse, read_star(spark, data_dir)),
        lambda: warehouse.processed.write(read_input(spark, data_dir, STAGED_BARS)),
    )
    return warehouse


def read_stored_table(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a warehouse table without its metadata columns."""
    return warehouse.table(spec).read().selectExpr(*spec.columns)


def written_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts that jobs have inserted or updated since the import."""
    table = warehouse.facts
    post_import = table.read_parts(
        part for part in table.parts() if part.write.label != IMPORT_LABEL
    )
    return post_import.filter("source IS NOT NULL")


def appended_bars(warehouse: Warehouse, *leading_columns: str) -> DataFrame:
    """Select `leading_columns` and the seven measures from `written_facts`.

    `symbol` and `sale_date` are joined from the dimensions and can be used in `leading_columns`.
    """
    star = StarSchema(
        written_facts(warehouse), warehouse.companies.read(), warehouse.dates.read()
    )
    joined = star.with_company(star.dated_facts("date AS sale_date"), "symbol")
    return joined.selectExpr(*leading_columns, *MEASURES)

"""Set up a warehouse: create the star schema and populate the date and company dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.concurrency import run_concurrently
from marketbars.functions.calendar import Period
from marketbars.jobs.companies import load_companies
from marketbars.operators.dates import missing_dates
from marketbars.operators.rows import union_all
from marketbars.operators.star import StarSchema, broadcast_days
from marketbars.schemas import FACTS
from marketbars.sources.table import Table
from marketbars.sources.warehouse import Warehouse

FIRST_DAY = dt.date(2020, 1, 1)
LAST_DAY = dt.date(2030, 12, 31)
IMPORT_LABEL = "import"


def create_star_schema(warehouse: Warehouse) -> None:
    """Create both dimensions and the fact table if they do not exist. Existing rows are untouched."""
    for table in warehouse.star_tables:
        table.create()


def load_dates(
    warehouse: Warehouse, start_date: dt.date = FIRST_DAY, end_date: dt.date = LAST_DAY
) -> None:
    """Append any missing dates from `start_date` to `end_date` to the date dimension."""
    new_dates = missing_dates(warehouse.dates.read(), start_date, end_date)
    warehouse.dates.append(new_dates, f"days-to-{end_date}")


def bootstrap(
    warehouse: Warehouse,
    company_responses: DataFrame,
    start_date: dt.date = FIRST_DAY,
    end_date: dt.date = LAST_DAY,
) -> None:
    """Create the star schema and populate both dimensions. This is idempotent."""
    create_star_schema(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: load_dates(warehouse, start_date, end_date),
        lambda: load_companies(warehouse, company_responses),
    )


def import_dimensions(warehouse: Warehouse, star: StarSchema) -> None:
    """Create the star schema and copy existing dimensions into it, preserving their ids."""
    create_star_schema(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.dates.replace(star.dates, IMPORT_LABEL),
        lambda: warehouse.companies.replace(star.companies, IMPORT_LABEL),
    )


def import_star(warehouse: Warehouse, star: StarSchema) -> None:
    """Create the star schema and copy existing dimensions and facts into it.

    Facts are read in load order, so each task covers only a few months. They are shuffled only for
    daily partitioning, where every task would otherwise write a small file per partition.
    """
    create_star_schema(warehouse)
    date_lookup = broadcast_days(star.dates.selectExpr("date_id", "date AS sale_date"))
    source_facts = star.facts.selectExpr(
        *FACTS.columns, "CAST(NULL AS string) AS source"
    )
    facts = source_facts.join(date_lookup, "date_id", "left")
    if warehouse.facts.period == Period.DAY:
        facts = facts.hint("rebalance", "sale_date")
    run_concurrently(
        warehouse.spark,
        lambda: import_dimensions(warehouse, star),
        lambda: warehouse.facts.replace(facts, IMPORT_LABEL),
    )


def describe_star(warehouse: Warehouse) -> DataFrame:
    """Return one row per star schema column with its position, required flag, and row and null counts."""
    stored_tables = warehouse.tables()
    return union_all(
        _describe(stored_tables[table.spec.name]) for table in warehouse.star_tables
    )


def _describe(table: Table) -> DataFrame:
    spec = table.spec
    stat_exprs = (
        f"""struct('{spec.name}' AS table_name, '{name}' AS column_name,
                   {position} AS position, {name in spec.required} AS required,
                   count(*) AS row_count, count(*) - count({name}) AS null_count)"""
        for position, name in enumerate(spec.columns, start=1)
    )
    column_stats = table.read().agg(
        F.expr(f"array({', '.join(stat_exprs)}) AS described")
    )
    return column_stats.select(F.inline("described"))

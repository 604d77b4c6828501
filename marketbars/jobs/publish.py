"""Publish results as tables so that consumers do not have to scan the fact table.

Each table is replaced atomically; readers see the previous version until the new one is committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.analytics import dashboard, reports
from marketbars.concurrency import run_concurrently
from marketbars.operators.rows import literal_rows, union_all
from marketbars.operators.star import StarSchema
from marketbars.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACT_KEY,
    FACTS,
    MONEY_TYPE,
    TableSpec,
)
from marketbars.sources.scratch import cached
from marketbars.sources.warehouse import Warehouse

_TEXT = "string"
_MEAN = "decimal(12,4)"
_MILLIONS = "decimal(22,2)"


def _make_report_spec(name: str, **columns: str) -> TableSpec:
    """Build the table spec for a report. Sorting by `position` restores the report's row order."""
    return TableSpec(name, columns, bookkeeping={"position": "bigint"})


BEST_PERFORMERS = _make_report_spec(
    "best_performers_month",
    symbol=_TEXT,
    company_name=_TEXT,
    sector=_TEXT,
    avg_daily_change=MONEY_TYPE,
    total_month_change="decimal(20,2)",
)
MOST_VOLATILE = _make_report_spec(
    "most_volatile",
    symbol=_TEXT,
    sector=_TEXT,
    avg_daily_range=MONEY_TYPE,
    max_single_day_range=MONEY_TYPE,
)
SECTOR_PERFORMANCE = _make_report_spec(
    "sector_performance",
    sector=_TEXT,
    avg_daily_price_change=_MEAN,
    total_volume_millions=_MILLIONS,
)
QUARTERLY_VOLUME = _make_report_spec(
    "quarterly_volume",
    year="int",
    quarter_name=_TEXT,
    symbol=_TEXT,
    total_volume_millions=_MILLIONS,
)
TOP_CLOSES = _make_report_spec(
    "top_closing_prices",
    symbol=_TEXT,
    company_name=_TEXT,
    date="date",
    close_price=MONEY_TYPE,
)
REPORTS = (
    BEST_PERFORMERS,
    MOST_VOLATILE,
    SECTOR_PERFORMANCE,
    QUARTERLY_VOLUME,
    TOP_CLOSES,
)

SERVING_COMPANIES = TableSpec(
    "serving_companies", {"symbol": _TEXT, "company_name": _TEXT, "sector": _TEXT}
)
SERVING_SECTORS = TableSpec(
    "serving_sector_performance",
    {"sector": _TEXT, "avg_daily_change": _MEAN, "total_volume_millions": _MILLIONS},
)
SERVING_VOLATILITY = TableSpec(
    "serving_volatility",
    {
        "symbol": _TEXT,
        "sector": _TEXT,
        "avg_daily_range": MONEY_TYPE,
        "max_daily_range": MONEY_TYPE,
    },
)
SERVING_TABLES = (SERVING_COMPANIES, SERVING_SECTORS, SERVING_VOLATILITY)

_STAR_COLUMNS = {
    "price_id": "bigint",
    **DIM_COMPANY.columns,
    **DIM_DATE.columns,
    **FACTS.columns,
}
WIDE_PRICES = TableSpec(
    "wide_prices",
    {
        name: dtype
        for name, dtype in _STAR_COLUMNS.items()
        if name not in (*FACT_KEY, "loaded_at")
    },
    bookkeeping={"year_start": "date"},
    partition="year_start",
    sort_by=("symbol", "date"),
)


def publish_reports(
    warehouse: Warehouse, star: StarSchema, as_of_date: dt.date
) -> None:
    """Write the five reports, all computed from a single scan of the `star` snapshot."""

    def write_report(spec: TableSpec, build_report: Callable[[], DataFrame]) -> None:
        # After a sort, this id follows the sort order without moving all rows to one partition.
        with_position = build_report().withColumn(
            "position", F.monotonically_increasing_id()
        )
        warehouse.table(spec).replace(with_position, _make_write_label(as_of_date))

    with cached(reports.compute_shared_totals(star, as_of_date)) as totals:
        report_builders = zip(
            REPORTS, reports.get_report_builders(star, totals, as_of_date)
        )
        run_concurrently(
            warehouse.spark,
            *(partial(write_report, *report) for report in report_builders),
        )


def report_index(warehouse: Warehouse) -> DataFrame:
    """Return each published report's row count and the symbol or sector in its first row."""

    def read_labels(spec: TableSpec) -> DataFrame:
        label_column = "symbol" if "symbol" in spec.columns else "sector"
        report = warehouse.table(spec).read()
        return report.selectExpr(
            f"'{spec.name}' AS report", f"{label_column} AS label", "position"
        )

    report_names = literal_rows(
        warehouse.spark, ([spec.name] for spec in REPORTS), {"report": "string"}
    )
    return (
        union_all([report_names, *map(read_labels, REPORTS)])
        .groupBy("report")
        .agg(
            F.count("position").alias("row_count"),
            F.expr("min_by(label, position) first_label"),
        )
    )


def refresh_serving_tables(
    warehouse: Warehouse, star: StarSchema, as_of_date: dt.date
) -> None:
    """Write the three dashboard datasets that do not depend on the selected symbols."""
    datasets = (
        (SERVING_COMPANIES, dashboard.company_directory(star.companies)),
        (SERVING_SECTORS, dashboard.sector_chart(star, as_of_date)),
        (SERVING_VOLATILITY, dashboard.volatility_table(star)),
    )
    writes = (
        partial(warehouse.table(spec).replace, df, _make_write_label(as_of_date))
        for spec, df in datasets
    )
    run_concurrently(warehouse.spark, *writes)


def read_serving_tables(warehouse: Warehouse) -> DataFrame:
    """Return the union of all serving tables, with a `dataset` column naming each row's source."""
    return union_all(
        warehouse.table(spec)
        .read()
        .selectExpr(f"'{spec.name.removeprefix('serving_')}' AS dataset", "*")
        for spec in SERVING_TABLES
    )


def export_wide(warehouse: Warehouse, star: StarSchema) -> str:
    """Export the denormalized facts, partitioned by year, and return the output path."""
    table = warehouse.table(WIDE_PRICES)
    denormalized = star.wide().withColumn(
        WIDE_PRICES.partition, F.trunc("date", "year")
    )
    return table.path_of(table.replace(denormalized, "export"))


def _make_write_label(as_of_date: dt.date) -> str:
    return f"as-of-{as_of_date}"

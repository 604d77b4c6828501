"""Plans for the standard reports, the dashboard and the tables published to consumers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketbars.analytics import dashboard, reports
from marketbars.errors import DataError, SettingError
from marketbars.jobs import mirror, publish
from marketbars.jobs.corrections import merge_corrections
from marketbars.plans.common import (
    REPORT_DATE,
    create_empty_warehouse,
    read_stored_table,
    copy_warehouse,
)
from marketbars.schemas import (
    DIM_COMPANY,
    FACT_KEY,
    FACTS,
    MEASURES,
    STAGED_BARS,
    SYMBOL_SELECTIONS,
)
from marketbars.sources.database import open_database
from marketbars.sources.inputs import read_input, read_star
from marketbars.sources.scratch import materialize

_COMPANY_METRICS = """
    SELECT :state AS state, symbol, zeroifnull(facts) AS facts, last_date, total_close, total_volume
    FROM dim_company LEFT JOIN (
        SELECT company_id, count(*) AS facts, max(date) AS last_date,
               sum(close_price) AS total_close, sum(volume) AS total_volume
        FROM fact_stock_prices JOIN dim_date USING (date_id) GROUP BY company_id
    ) USING (company_id)
"""


def best_performers_month(
    spark: SparkSession, data_dir: str, today: dt.date = REPORT_DATE
) -> DataFrame:
    """Rank companies by total price change in the month of `today`."""
    return reports.best_performers(read_star(spark, data_dir), today)


def most_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by average daily range."""
    return reports.most_volatile(read_star(spark, data_dir))


def sector_performance(
    spark: SparkSession, data_dir: str, today: dt.date = REPORT_DATE
) -> DataFrame:
    """Rank sectors by average price change in the year of `today`, with their total volume."""
    return reports.sector_performance(read_star(spark, data_dir), today)


def quarterly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume per symbol and quarter."""
    return reports.quarterly_volume(read_star(spark, data_dir))


def top_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest closing prices on record."""
    return reports.top_closes(read_star(spark, data_dir))


def analysis_report_run(
    spark: SparkSession, data_dir: str, today: dt.date = REPORT_DATE
) -> DataFrame:
    """Publish the five reports and return the report index."""
    warehouse = create_empty_warehouse(spark)
    publish.publish_reports(warehouse, read_star(spark, data_dir), today)
    return publish.report_index(warehouse)


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's list of companies."""
    return dashboard.company_directory(read_input(spark, data_dir, DIM_COMPANY))


def default_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that the dashboard selects by default."""
    return dashboard.default_companies(read_input(spark, data_dir, DIM_COMPANY)).select(
        "symbol"
    )


def dashboard_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history that the dashboard shows by default."""
    return dashboard.default_view(read_star(spark, data_dir))


def dashboard_sector_performance(
    spark: SparkSession, data_dir: str, today: dt.date = REPORT_DATE
) -> DataFrame:
    """Return the data for the dashboard's sector chart, in display order."""
    return dashboard.sector_chart(read_star(spark, data_dir), today)


def dashboard_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the dashboard's volatility table, in display order."""
    return dashboard.volatility_table(read_star(spark, data_dir))


def selection_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history for each symbol selection."""
    selections = read_input(spark, data_dir, SYMBOL_SELECTIONS)
    return dashboard.selection_histories(read_star(spark, data_dir), selections)


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPIs for each symbol selection."""
    selections = read_input(spark, data_dir, SYMBOL_SELECTIONS)
    return dashboard.selection_kpis(read_star(spark, data_dir), selections)


def closing_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one series per selected symbol for the closing price chart."""
    selections = read_input(spark, data_dir, SYMBOL_SELECTIONS)
    return dashboard.closing_series(read_star(spark, data_dir), selections)


def refresh_serving_tables(
    spark: SparkSession, data_dir: str, today: dt.date = REPORT_DATE
) -> DataFrame:
    """Publish the dashboard's three serving tables and read them back."""
    warehouse = create_empty_warehouse(spark)
    publish.refresh_serving_tables(warehouse, read_star(spark, data_dir), today)
    return publish.read_serving_tables(warehouse)


def export_star_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalized table and read it back."""
    warehouse = create_empty_warehouse(spark)
    publish.export_wide(warehouse, read_star(spark, data_dir))
    return read_stored_table(warehouse, publish.WIDE_PRICES)


def publish_warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query company metrics via the catalog in a second session, before and after corrections."""
    warehouse = copy_warehouse(spark, data_dir)
    namespace = f"trial_{uuid.uuid4().hex}"
    warehouse.publish(namespace)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(namespace)
    metrics_before = materialize(
        reader_session.sql(_COMPANY_METRICS, args={"state": "before"})
    )
    merge_corrections(warehouse, read_input(spark, data_dir, STAGED_BARS))
    return metrics_before.union(
        reader_session.sql(_COMPANY_METRICS, args={"state": "after"})
    )


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts to a relational database and read them back with their dates."""
    with open_database(spark) as database:
        return mirror.round_trip(database, read_star(spark, data_dir))


def sync_database_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the star schema, merge corrections, resync and return all mirrored facts."""
    warehouse = copy_warehouse(spark, data_dir)
    with open_database(spark) as database:
        if database.has_table(FACTS.name):
            raise SettingError(
                "a trial mirror needs an empty database, and this one holds facts"
            )
        mirror.sync_mirror(database, warehouse)
        mirror.check_enforcement(database)
        actions = merge_corrections(warehouse, read_input(spark, data_dir, STAGED_BARS))
        mirror.sync_mirror(database, warehouse)
        if any(mirror.sync_mirror(database, warehouse).values()):
            raise DataError("the database does not return the values that it was given")
        prices = materialize(mirror.mirrored_prices(database))
    return prices.join(actions, list(FACT_KEY), "left").selectExpr(
        "symbol",
        "company_name",
        "date",
        "nvl(action, 'keep') AS action",
        "price_id",
        *MEASURES,
    )

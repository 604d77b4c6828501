"""Plans that replay a stored table through a streaming job, restarting it mid-stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketbars.plans.common import (
    appended_bars,
    create_empty_warehouse,
    read_stored_table,
    copy_warehouse,
)
from marketbars.schemas import FACTS, PRICE_RESPONSES, RAW_BARS, RAW_FILES, TableSpec
from marketbars.sources.inputs import read_input, read_star
from marketbars.sources.warehouse import Warehouse
from marketbars.streaming import feed_health, ingest, quotes, sector_totals
from marketbars.streaming.runner import replay

_ARRIVAL_ORDER = {
    RAW_FILES.name: "modified_at",
    RAW_BARS.name: "entry_id",
    PRICE_RESPONSES.name: "response_id",
    FACTS.name: "price_id",
}


def stream_ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files in arrival order and return each appended fact with its source path."""
    warehouse = _replay(
        copy_warehouse(spark, data_dir), data_dir, RAW_FILES, ingest.ingest_files
    )
    return appended_bars(warehouse, "symbol", "sale_date", "source AS path")


def stream_first_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries by symbol and date, keeping the first valid one to arrive."""
    warehouse = _replay(
        create_empty_warehouse(spark), data_dir, RAW_BARS, quotes.keep_first_bars
    )
    return read_stored_table(warehouse, quotes.FIRST_BARS)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's two latest closing prices after all entries are processed."""
    warehouse = _replay(
        create_empty_warehouse(spark), data_dir, RAW_BARS, quotes.keep_quotes
    )
    return quotes.get_latest_quotes(warehouse)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected feed responses per 15-minute window."""
    job = partial(feed_health.watch_feed, monitors=[feed_health.HEALTH_MONITOR])
    warehouse = _replay(create_empty_warehouse(spark), data_dir, PRICE_RESPONSES, job)
    return read_stored_table(warehouse, feed_health.FETCH_HEALTH)


def stream_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fetch attempts per symbol and report whether each session ended in success."""
    job = partial(feed_health.watch_feed, monitors=[feed_health.SESSION_MONITOR])
    warehouse = _replay(create_empty_warehouse(spark), data_dir, PRICE_RESPONSES, job)
    return read_stored_table(warehouse, feed_health.RETRY_SESSIONS)


def stream_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sector performance incrementally as facts arrive."""
    star = read_star(spark, data_dir)

    def start_query(warehouse: Warehouse, facts: DataFrame) -> StreamingQuery:
        return sector_totals.start_sector_totals_stream(
            warehouse, replace(star, facts=facts)
        )

    warehouse = _replay(create_empty_warehouse(spark), data_dir, FACTS, start_query)
    return read_stored_table(warehouse, sector_totals.SECTOR_TOTALS)


def _replay(
    warehouse: Warehouse,
    data_dir: str,
    spec: TableSpec,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    input_df = read_input(warehouse.spark, data_dir, spec)
    replay(input_df, spec, _ARRIVAL_ORDER[spec.name], partial(job, warehouse))
    return warehouse

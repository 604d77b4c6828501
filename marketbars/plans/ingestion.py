"""Plans that ingest feed responses and transform them into clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.jobs import extract, transform
from marketbars.operators import bars, responses
from marketbars.plans.common import create_empty_warehouse
from marketbars.schemas import (
    PRICE_RESPONSES,
    QUARANTINED_BARS,
    RAW_BARS,
    RAW_FILES,
    STAGED_BARS,
)
from marketbars.sources.inputs import read_input
from marketbars.sources.zones import list_run_dates


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price response's status, with its top-level keys if the series is missing."""
    return responses.response_statuses(
        responses.with_status(read_input(spark, data_dir, PRICE_RESPONSES))
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested symbols, saved symbols and trading days per run."""
    return responses.extract_summary(read_input(spark, data_dir, PRICE_RESPONSES))


def extract_land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on all price responses and return the raw zone contents."""
    warehouse = create_empty_warehouse(spark)
    extract.land_responses(warehouse, read_input(spark, data_dir, PRICE_RESPONSES))
    return warehouse.raw.read().select("run_date", "symbol", "body")


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each run's raw files, verify the output and return the file checksums."""
    warehouse = create_empty_warehouse(spark)
    raw_files = read_input(spark, data_dir, RAW_FILES)
    extract.pack_files(warehouse, raw_files)
    extract.verify_packed(warehouse, raw_files)
    return extract.compute_file_checksums(warehouse.raw.read().drop("symbol"))


def flatten_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw files into one typed row per entry, without cleaning."""
    return bars.parse_daily_series(read_input(spark, data_dir, RAW_FILES))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw files, parsed entries and clean bars per run."""
    documents = bars.as_documents(read_input(spark, data_dir, RAW_FILES))
    return bars.cleaning_summary(bars.validate_documents(documents))


def transform_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw files of every run and return the processed CSV output."""
    warehouse = create_empty_warehouse(spark)
    run_dates = extract.pack_files(warehouse, read_input(spark, data_dir, RAW_FILES))
    transform.transform_runs(warehouse, run_dates)
    return warehouse.processed.read()


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid raw entry per run, symbol and date, with price change and range."""
    return bars.clean_bars(
        bars.validate_entries(read_input(spark, data_dir, RAW_BARS)), "entry_id"
    )


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw entries dropped by cleaning and return them with their rejection reasons."""
    warehouse = create_empty_warehouse(spark)
    transform.quarantine_rejected_entries(
        warehouse, read_input(spark, data_dir, RAW_BARS)
    )
    quarantined_bars = warehouse.table(QUARANTINED_BARS).read()
    return quarantined_bars.select(
        "entry_id", "run_date", "symbol", "date_text", "reason"
    )


def processed_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged bars to the processed zone, rewrite the latest run and read all runs back."""
    zone = create_empty_warehouse(spark).processed
    staged_bars = read_input(spark, data_dir, STAGED_BARS)
    zone.write(staged_bars)
    if run_dates := list_run_dates(zone):
        zone.write(staged_bars.filter(F.col("run_date") == run_dates[-1]))
    return zone.read(run_dates)

"""Plans that check constraints and audit the feed, the loads and the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.analytics import audits, load_health, sketches
from marketbars.operators import facts
from marketbars.schemas import (
    FACTS,
    PENDING_FACTS,
    PRICE_RESPONSES,
    RAW_BARS,
    STAGED_BARS,
)
from marketbars.sources.inputs import read_input, read_star


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (date, company) keys that loading the pending facts would duplicate."""
    pending_facts = read_input(spark, data_dir, PENDING_FACTS)
    return facts.find_duplicate_keys(pending_facts, read_input(spark, data_dir, FACTS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending facts whose date or company key has no matching dimension row."""
    return facts.find_foreign_key_violations(
        read_input(spark, data_dir, PENDING_FACTS), read_star(spark, data_dir)
    )


def check_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values and out-of-range values in the pending facts."""
    return facts.find_invalid_values(read_input(spark, data_dir, PENDING_FACTS))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each star schema constraint."""
    return audits.count_constraint_violations(read_star(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trading day stored for any company."""
    return facts.high_water_mark(read_star(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run load summary for each staged run."""
    return audits.load_preview(
        read_input(spark, data_dir, STAGED_BARS), read_star(spark, data_dir)
    )


def unmatched_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged symbols with bars dropped by a failed company or date lookup."""
    staged_bars = read_input(spark, data_dir, STAGED_BARS)
    return audits.unmatched_keys(staged_bars, read_star(spark, data_dir))


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving bars that a high-water mark load would permanently skip."""
    return audits.lost_bars(
        read_input(spark, data_dir, STAGED_BARS), read_star(spark, data_dir)
    )


def reconcile_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged bars against the fact table by date."""
    return audits.reconcile(
        read_input(spark, data_dir, STAGED_BARS), read_star(spark, data_dir)
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the feed revised between fetches."""
    return audits.revised_bars(read_input(spark, data_dir, RAW_BARS))


def trading_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps to backfill in each company's price history."""
    return audits.trading_day_gaps(read_star(spark, data_dir))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols to refetch and whether each needs recent or full history."""
    return audits.backfill_requests(read_star(spark, data_dir))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each company's data lags the market and flag repeated fetch failures."""
    responses = read_input(spark, data_dir, PRICE_RESPONSES)
    return audits.freshness(responses, read_star(spark, data_dir))


def bar_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with internally inconsistent values."""
    return audits.inconsistent_bars(read_star(spark, data_dir))


def daily_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed companies that have a bar, per exchange and trading day."""
    return load_health.daily_coverage(read_star(spark, data_dir))


def load_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trading day's facts loaded by the next day and report its latest load time."""
    return load_health.timeliness(read_star(spark, data_dir))


def future_dated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged bars dated after their run date and flag those that would block later loads."""
    staged_bars = read_input(spark, data_dir, STAGED_BARS)
    return load_health.future_bars(staged_bars, read_star(spark, data_dir))


def frozen_price_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods in which a company's stored prices are unchanged from day to day."""
    return load_health.frozen_prices(read_star(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars in the raw entries."""
    return sketches.distinct_bars(read_input(spark, data_dir, RAW_BARS))


def approx_frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for at least 1% of all fetched entries."""
    return sketches.frequent_symbols(read_input(spark, data_dir, RAW_BARS))

"""Compare every plan that has an exact result with its DuckDB SQL reference query."""

from __future__ import annotations

import pytest

from marketbars.plans import (
    dimensions,
    dimensions_sql,
    loading,
    loading_sql,
    reporting,
    reporting_sql,
)
from tests.support import assert_matches_sql, collect_sorted, run_sql

ORDERED_QUERIES = {
    reporting.best_performers_month: reporting_sql.BEST_PERFORMERS_MONTH,
    reporting.most_volatile: reporting_sql.MOST_VOLATILE,
    reporting.sector_performance: reporting_sql.SECTOR_PERFORMANCE,
    reporting.quarterly_volume: reporting_sql.QUARTERLY_VOLUME,
    reporting.top_closing_prices: reporting_sql.TOP_CLOSING_PRICES,
    reporting.company_directory: reporting_sql.COMPANY_DIRECTORY,
    reporting.default_symbols: reporting_sql.DEFAULT_SYMBOLS,
    reporting.dashboard_default_view: reporting_sql.DASHBOARD_DEFAULT_VIEW,
    reporting.dashboard_sector_performance: reporting_sql.DASHBOARD_SECTOR_PERFORMANCE,
    reporting.dashboard_volatility: reporting_sql.DASHBOARD_VOLATILITY,
    reporting.selection_price_history: reporting_sql.SELECTION_PRICE_HISTORY,
}

FACT_LOAD_QUERIES = {
    loading.load_after_watermark: loading_sql.FACTS_AFTER_WATERMARK,
    loading.load_missing_keys: loading_sql.FACTS_FOR_MISSING_KEYS,
    loading.append_fact_batches: loading_sql.FACTS_FROM_VALID_BATCHES,
    loading.upsert_price_corrections: loading_sql.CORRECTED_FACTS,
}

COMPANY_LOAD_QUERIES = {
    dimensions.load_company_dimension: dimensions_sql.COMPLETED_COMPANIES,
    dimensions.upsert_company_attributes: dimensions_sql.REFRESHED_COMPANIES,
}


def assert_surrogate_keys_stable(result_df, data_dir, table, id_column, *key_columns):
    """Assert that IDs are unique, existing keys keep theirs, and new IDs exceed the existing max."""
    existing_rows = run_sql(
        data_dir, f"SELECT {id_column}, {', '.join(key_columns)} FROM {table}"
    ).fetchall()
    existing_ids = {row[1:]: row[0] for row in existing_rows}
    max_id = max(existing_ids.values(), default=0)
    rows = result_df.select(id_column, *key_columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    for row in rows:
        assert (
            row[0] == existing_ids[row[1:]]
            if row[1:] in existing_ids
            else row[0] > max_id
        )


@pytest.mark.parametrize("plan", ORDERED_QUERIES)
def test_report_matches_sql_including_row_order(spark, data_dir, plan):
    assert_matches_sql(
        plan(spark, data_dir), data_dir, ORDERED_QUERIES[plan], ordered=True
    )


@pytest.mark.parametrize("plan", FACT_LOAD_QUERIES)
def test_fact_load_matches_sql_with_stable_surrogate_keys(spark, data_dir, plan):
    facts = plan(spark, data_dir)
    assert_matches_sql(
        facts.drop("price_id", "loaded_at"), data_dir, FACT_LOAD_QUERIES[plan]
    )
    assert_surrogate_keys_stable(
        facts, data_dir, "fact_stock_prices", "price_id", "date_id", "company_id"
    )


@pytest.mark.parametrize("plan", COMPANY_LOAD_QUERIES)
def test_company_load_matches_sql_with_stable_surrogate_keys(spark, data_dir, plan):
    companies = plan(spark, data_dir)
    assert_matches_sql(
        companies.drop("company_id"), data_dir, COMPANY_LOAD_QUERIES[plan]
    )
    assert_surrogate_keys_stable(
        companies, data_dir, "dim_company", "company_id", "symbol"
    )


def test_mirror_sync_matches_sql_and_preserves_existing_ids(spark, data_dir):
    prices = reporting.sync_database_mirror(spark, data_dir)
    assert_matches_sql(prices.drop("price_id"), data_dir, reporting_sql.MIRRORED_PRICES)
    existing_ids = run_sql(
        data_dir, "SELECT price_id FROM fact_stock_prices ORDER BY ALL"
    ).fetchall()
    assert (
        collect_sorted(prices.filter("action != 'insert'"), "price_id") == existing_ids
    )


def test_date_dimension_matches_sql_with_stable_surrogate_keys(spark, data_dir):
    dates = dimensions.load_date_dimension(spark, data_dir)
    assert_matches_sql(
        dates.drop("date_id"), data_dir, dimensions_sql.COMPLETED_CALENDAR
    )
    assert_surrogate_keys_stable(dates, data_dir, "dim_date", "date_id", "date")


def test_bootstrapped_dimensions_match_sql_with_unique_positive_ids(spark, data_dir):
    result_df = dimensions.bootstrap_warehouse(spark, data_dir)
    assert_matches_sql(
        result_df.drop("row_id"), data_dir, dimensions_sql.BOOTSTRAPPED_DIMENSIONS
    )
    positive_ids = (
        result_df.filter("row_id > 0").select("table_name", "row_id").distinct()
    )
    assert positive_ids.count() == result_df.count()

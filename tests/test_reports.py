"""Tests for reports, dashboard queries and published tables against hand-computed results."""

from __future__ import annotations

from decimal import Decimal

from marketbars.analytics import dashboard, reports
from marketbars.jobs import publish
from tests.support import day, make_price_history, make_star, collect_sorted, stored_bar

TODAY = day("2026-05-15")


def test_best_performers_covers_full_current_month_of_current_year(spark):
    dates = ["2025-05-15", "2026-04-30", "2026-05-01", "2026-05-29", "2026-06-01"]
    closes = [90, 90, 10.01, 10.02, 90]
    bars = {day(date): stored_bar(10, close) for date, close in zip(dates, closes)}
    (best,) = reports.best_performers(make_star(spark, {"A": bars}), TODAY).collect()
    assert (best.avg_daily_change, best.total_month_change) == (
        Decimal("0.02"),
        Decimal("0.03"),
    )


def test_most_volatile_sorts_null_ranges_first(spark):
    ranges = {"B": 3, "A": 3, "C": None, "D": -1}
    bars = {
        symbol: {TODAY: stored_bar(5, 5, daily_range=value)}
        for symbol, value in ranges.items()
    }
    report_df = reports.most_volatile(make_star(spark, bars))
    assert [row.symbol for row in report_df.collect()] == ["C", "A", "B", "D"]


def test_sector_performance_averages_over_fact_rows_not_companies(spark):
    bars = {
        "A": make_price_history([10, 11, 12, 13], TODAY),
        "B": {TODAY: stored_bar(20, 10)},
        "C": {},
    }
    star = make_star(spark, bars, {"C": {"sector": "Without facts"}})
    assert collect_sorted(reports.sector_performance(star, TODAY)) == [
        (None, Decimal("-1.4000"), Decimal("0.01"))
    ]


def test_top_closes_breaks_ties_by_symbol_then_date(spark):
    bars = {
        "B": make_price_history([9, 9, 9]),
        "A": make_price_history([1, 9, 9]),
        "C": make_price_history([9, 10]),
    }
    top_closes = reports.top_closes(make_star(spark, bars)).collect()
    expected = [("C", 7), ("A", 7), ("A", 8), ("B", 6), ("B", 7)]
    assert [(row.symbol, row.date.day) for row in top_closes] == expected


def test_selection_matches_symbols_as_literals(spark):
    star = make_star(
        spark,
        {"O'N": make_price_history([1, 2]), "A": make_price_history([3]), "NONE": {}},
    )
    symbols = ["O'N", "O'N", "a", "NONE", "x') OR ('1' = '1"]
    assert [
        row.close_price for row in dashboard.price_history(star, symbols).collect()
    ] == [1, 2]
    assert collect_sorted(dashboard.headline_figures(star, symbols)) == [
        (4, 2, day("2025-01-07"))
    ]
    assert collect_sorted(dashboard.headline_figures(star, ["NONE"])) == [(1, 0, None)]
    assert dashboard.price_history(star, []).isEmpty()


def test_republishing_overwrites_reports_and_serving_tables(stocked):
    for today in (day("2025-01-15"), TODAY):
        publish.publish_reports(stocked, stocked.star(), today)
        publish.refresh_serving_tables(stocked, stocked.star(), today)
    top_closes_df = stocked.table(publish.TOP_CLOSES).read().orderBy("position")
    assert [row.close_price for row in top_closes_df.collect()] == [21, 20, 12, 11, 10]
    counts_df = publish.read_serving_tables(stocked).groupBy("dataset").count()
    assert collect_sorted(counts_df) == [
        ("companies", 3),
        ("sector_performance", 1),
        ("volatility", 2),
    ]


def test_export_overwrites_previous_output_and_partitions_by_year(spark, warehouse):
    star = make_star(spark, {"A": make_price_history([1, 2, 3], day("2025-12-31"))})
    publish.export_wide(warehouse, star)
    publish.export_wide(warehouse, star)
    export_table = warehouse.table(publish.WIDE_PRICES)
    assert export_table.read().count() == 3
    year_df = export_table.read([day("2025-01-01")])
    assert collect_sorted(year_df, "year", "close_price") == [(2025, 1)]
    assert all("2025-01-01" in path for path in year_df.inputFiles())

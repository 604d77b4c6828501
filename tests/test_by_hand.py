"""Tests for views and audits on small inputs with hand-calculated expected results."""

from __future__ import annotations

import pytest

from marketbars.analytics import audits, backtest, market, trends
from marketbars.schemas import STAGED_BARS
from marketbars.session import settings
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_price_history,
    make_star,
    collect_sorted,
    make_staged_bar,
    stored_bar,
    weekdays,
)

# Default start date of `make_price_history`.
MONDAY = day("2025-01-06")
RUN_DATE = "2025-01-20"


def test_moving_averages_and_crossovers(spark):
    averages_df = trends.moving_averages(
        make_star(spark, {"A": make_price_history([9, 6, 3, 12, 3, 3])}), 2, 3
    )
    assert collect_sorted(averages_df, "day(date)", "avg_2", "avg_3", "crossing") == [
        (6, None, None, None),
        (7, 7.5, None, None),
        (8, 4.5, 6, None),
        (9, 7.5, 7, "up"),
        (10, 7.5, 6, None),
        (13, 3, 6, "down"),
    ]


def test_period_bars_handle_week_spanning_two_months(spark):
    bars_df = trends.period_bars(
        make_star(spark, {"A": make_price_history([200, 400, 100], day("2025-03-28"))})
    )
    columns = ("open_price", "high_price", "low_price", "close_price", "volume", "bars")
    assert collect_sorted(
        bars_df.filter("period != 'quarter'"), "period", "period_start", *columns
    ) == [
        ("month", day("2025-03-01"), 200, 402, 198, 400, 2000, 2),
        ("month", day("2025-04-01"), 400, 400.5, 99.5, 100, 1000, 1),
        ("week", day("2025-03-24"), 200, 201, 199, 200, 1000, 1),
        ("week", day("2025-03-31"), 200, 402, 99.5, 100, 2000, 2),
    ]


def test_volume_spike_must_exceed_three_times_trailing_median(spark):
    bars = (stored_bar(5, 5, volume) for volume in [10, 20, 45, 0, 98])
    star = make_star(spark, {"A": dict(zip(weekdays(MONDAY, 5), bars))})
    spikes = collect_sorted(
        trends.volume_spikes(star, length=2), "volume", "usual_volume", "ratio"
    )
    assert spikes == [(98, 32.5, 98 / 32.5)]


def test_flat_day_ends_streak_and_ties_keep_earliest_streak(spark):
    star = make_star(spark, {"A": make_price_history([5, 6, 8, 8, 9, 13, 12])})
    columns = ("direction", "bars", "day(start_date)", "day(end_date)", "total_change")
    assert collect_sorted(trends.longest_streaks(star), *columns) == [
        ("down", 1, 14, 14, -1),
        ("up", 2, 7, 8, 3),
    ]


def test_forward_fills_close_across_weekend_to_last_trading_day(spark):
    bars = {
        "A": make_price_history([7], day("2025-01-09")),
        "B": make_price_history([3], day("2025-01-13")),
    }
    filled_df = trends.filled_closes(make_star(spark, bars))
    assert collect_sorted(
        filled_df, "symbol", "day(date)", "close_price", "age_days"
    ) == [
        ("A", 9, 7, 0),
        ("A", 10, 7, 1),
        ("A", 13, 7, 4),
        ("B", 13, 3, 0),
    ]


@pytest.fixture
def three_days(spark):
    closes = {"A": [10, 12, 6], "B": [20, 24, 24], "C": [30, 27]}
    return make_star(
        spark, {symbol: make_price_history(prices) for symbol, prices in closes.items()}
    )


def test_sector_index_compounds_mean_return(three_days):
    index_rows = collect_sorted(
        market.sector_index(three_days), "day(date)", "companies", "index_level"
    )
    assert_same_rows(index_rows, [(7, 3, 110.0), (8, 2, 82.5)])


def test_advance_decline_line_is_cumulative(three_days):
    columns = (
        "advancers",
        "decliners",
        "unchanged",
        "up_volume",
        "advance_decline_line",
    )
    assert collect_sorted(market.breadth(three_days), "day(date)", *columns) == [
        (6, 0, 0, 3, 0, 0),
        (7, 2, 1, 0, 2000, 1),
        (8, 0, 1, 1, 0, 0),
    ]


def test_top_movers_break_ties_by_symbol_and_exclude_flat_days(three_days):
    columns = ("day(date)", "side", "place", "symbol", "change_pct")
    assert collect_sorted(market.top_movers(three_days), *columns) == [
        (7, "gainer", 1, "A", 20),
        (7, "gainer", 2, "B", 20),
        (7, "loser", 1, "C", -10),
        (8, "loser", 1, "A", -50),
    ]


def test_reconcile_uses_latest_run_of_each_staged_bar(spark):
    bar = stored_bar(10, 11, high_price=12, low_price=9, daily_range=3)
    star = make_star(spark, dict.fromkeys("ABC", {MONDAY: bar}))
    staged_rows = [
        make_staged_bar("2025-01-07", "A", str(MONDAY), close_price=99.0),
        make_staged_bar(RUN_DATE, "A", str(MONDAY), close_price=11.004),
        make_staged_bar(RUN_DATE, "B", str(MONDAY), close_price=11.005),
        make_staged_bar(RUN_DATE, "UNKNOWN", str(MONDAY)),
    ]
    reconciliation_df = audits.reconcile(make_df(spark, STAGED_BARS, staged_rows), star)
    assert collect_sorted(reconciliation_df) == [(MONDAY, 1, 1, 1, 1)]


def test_classifies_bars_skipped_by_high_water_mark(spark):
    bar = stored_bar(5, 5)
    bars = {
        "A": {day("2025-01-07"): bar, day("2025-01-09"): bar},
        "B": make_price_history([5] * 5),
        "C": {},
    }
    staged_keys = [("A", day_num) for day_num in (6, 7, 8, 10, 13)] + [("C", 6)]
    staged_rows = [
        make_staged_bar(RUN_DATE, symbol, f"2025-01-{day_num:02d}")
        for symbol, day_num in staged_keys
    ]
    lost_df = audits.lost_bars(
        make_df(spark, STAGED_BARS, staged_rows), make_star(spark, bars)
    )
    assert collect_sorted(lost_df, "symbol", "day(sale_date)", "kind") == [
        ("A", 6, "before_history"),
        ("A", 8, "gap"),
        ("A", 10, "after_history"),
        ("C", 6, "no_history"),
    ]


def test_momentum_portfolios_avoid_lookahead_and_compound_returns(spark):
    closes = {
        "A": [30, 10, 20, 10],
        "B": [0.3, 0.1, 0.1, 0.4],
        "C": [1, 2, 3],
        "D": [1, 4, 1],
    }
    dates = [day(f"2025-0{month}-10") for month in range(1, 5)]
    bars = {
        symbol: dict(zip(dates, map(stored_bar, prices, prices)))
        for symbol, prices in closes.items()
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        portfolio_rows = collect_sorted(
            backtest.momentum_portfolios(make_star(spark, bars), 1, portfolios=2)
        )
    assert_same_rows(
        portfolio_rows,
        [
            (day("2025-03-01"), 1, 2, 2, 1.5, 1.5),
            (day("2025-03-01"), 2, 2, 2, 0.875, 0.875),
            (day("2025-04-01"), 1, 2, 1, 2.5, 3.75),
            (day("2025-04-01"), 2, 2, 1, 0.75, 0.65625),
        ],
    )

"""Tests for the load health views, using histories small enough to verify by hand."""

from __future__ import annotations

from marketbars.analytics import load_health
from marketbars.jobs.load import load_pending_runs
from marketbars.schemas import STAGED_BARS
from tests.support import (
    day,
    make_df,
    make_star,
    parse_timestamp,
    collect_sorted,
    make_staged_bar,
    stored_bar,
    weekdays,
)

DAYS = weekdays(day("2026-03-02"), 10)


def test_company_counts_as_missing_only_between_first_and_last_trading_day(spark):
    day_indices = {
        "WHOLE": [0, 1, 2, 3],
        "HOLED": [0, 3],
        "BRIEF": [1],
        "ABROAD": [0, 2],
        "NEVER": [],
    }
    bars = {
        symbol: {DAYS[i]: stored_bar(1, 2) for i in indices}
        for symbol, indices in day_indices.items()
    }
    star = make_star(spark, bars, {"ABROAD": {"exchange": "X"}})
    assert collect_sorted(load_health.daily_coverage(star)) == [
        (None, DAYS[0], 2, 2, 0),
        (None, DAYS[1], 3, 2, 1),
        (None, DAYS[2], 2, 1, 1),
        (None, DAYS[3], 2, 2, 0),
        ("X", DAYS[0], 1, 1, 0),
        ("X", DAYS[2], 1, 1, 0),
    ]


def test_fact_is_on_time_if_loaded_by_end_of_next_day(spark):
    load_times = {
        "A": parse_timestamp("2026-03-03 23:59:59.999999"),
        "B": parse_timestamp("2026-03-04"),
        "C": None,
    }
    star = make_star(
        spark,
        {symbol: {DAYS[0]: {"loaded_at": ts}} for symbol, ts in load_times.items()},
    )
    assert collect_sorted(load_health.timeliness(star)) == [
        (DAYS[0], 1, 1, 1, 2, load_times["B"])
    ]


def test_frozen_price_streak_ends_on_any_price_change_but_not_volume_change(spark):
    base_bar = stored_bar(5, 6)
    wider_bar = stored_bar(5, 6, high_price=9)
    null_bar = {}
    bars = [
        base_bar,
        base_bar,
        wider_bar,
        base_bar,
        stored_bar(5, 6, volume=7),
        base_bar,
        base_bar,
        *[null_bar] * 3,
    ]
    star = make_star(spark, {"A": dict(zip(DAYS, bars))})
    assert collect_sorted(load_health.frozen_prices(star)) == [
        ("A", DAYS[3], DAYS[6], 4, 6)
    ]


def test_future_dated_bar_that_advances_watermark_stalls_next_load(
    spark, stocked, caplog
):
    monday = "2026-05-25"
    tuesday = "2026-05-26"
    friday = "2026-05-29"
    keys = [(monday, "AAA", friday), (monday, "ZZZ", friday), (tuesday, "BBB", tuesday)]
    stocked.processed.write(
        make_df(spark, STAGED_BARS, [make_staged_bar(*key) for key in keys])
    )
    future_df = load_health.future_bars(stocked.processed.read(), stocked.star())
    actual = collect_sorted(future_df, "symbol", "days_ahead", "moves_mark")
    assert actual == [("AAA", 4, True), ("ZZZ", 4, False)]
    assert [report.loaded for report in load_pending_runs(stocked)] == [1, 0]
    assert f"skip all up to {friday}" in caplog.text

"""Tests for trend views and cross-company comparisons on price series with known results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marketbars.analytics import market, trends
from marketbars.jobs.companies import COMPANY_HISTORY
from tests.support import (
    date_id,
    day,
    make_df,
    make_price_history,
    make_star,
    parse_timestamp,
    collect_sorted,
    stored_bar,
    weekdays,
)


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    bars = make_price_history([0.3, 0.3, 0.1, 0.3, 90, 30])
    dates = list(bars)
    (drawdown,) = trends.max_drawdown(make_star(spark, {"A": bars})).collect()
    assert drawdown[1:] == (pytest.approx(2 / 3), dates[0], dates[2], dates[3])


def test_yearly_breakouts_use_364_day_lookback(spark):
    later_bars = {
        day("2026-01-05"): stored_bar(20, 20),
        day("2026-01-06"): stored_bar(30, 30),
    }
    star = make_star(spark, {"A": make_price_history([99] + [10] * 25) | later_bars})
    breakouts = collect_sorted(trends.yearly_breakouts(star))
    assert breakouts == [("A", day("2026-01-06"), "high", 30, 20, 26)]


def test_closes_are_adjusted_for_later_splits_and_reverse_splits(spark):
    prices = [(100, 100), (50, 60), (180, 206), (100, 207), (100, 100)]
    bars = dict(
        zip(weekdays(day("2025-01-06"), 5), (stored_bar(*pair) for pair in prices))
    )
    adjusted = (
        trends.split_adjusted_closes(make_star(spark, {"A": bars}))
        .orderBy("date")
        .collect()
    )
    assert [row.split_factor for row in adjusted] == pytest.approx([1, 2, 1 / 3, 2, 1])
    assert [row.adjusted_close for row in adjusted] == pytest.approx(
        [75, 90, 103, 207, 100]
    )


def test_bar_is_attributed_to_sector_as_of_end_of_day(spark):
    star = make_star(
        spark, {"A": make_price_history([10] * 5)}, {"A": {"sector": "Today"}}
    )
    changes = [
        ("2025-01-07 09:00", "Brief"),
        ("2025-01-07 23:00", "Food"),
        ("2025-01-10", None),
    ]
    versions = [
        {
            "symbol": "A",
            "version": version,
            "valid_from": parse_timestamp(valid_from),
            "sector": sector,
        }
        for version, (valid_from, sector) in enumerate(changes, start=1)
    ]
    monthly_df = market.point_in_time_sector_performance(
        star, make_df(spark, COMPANY_HISTORY, versions)
    )
    counts = collect_sorted(monthly_df, "sector", "bars", "reclassified_bars")
    assert counts == [(None, 1, 1), ("Food", 3, 3), ("Today", 1, 0)]

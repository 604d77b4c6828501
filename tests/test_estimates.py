"""Compare approximate plans with exact results, within each plan's documented error bound."""

from __future__ import annotations

import math

import pytest
from marketbars.plans import market_sql, quality, quality_sql
from tests.support import run_sql


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(data_dir, quality_sql.EXACT_DISTINCT_BARS).fetchall()
    exact = {run_date: counts for run_date, *counts in exact_rows}
    estimates = quality.approx_distinct_bars(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for run_date, entries, *distinct_counts in estimates:
        assert entries == exact[run_date][0]
        assert distinct_counts == pytest.approx(exact[run_date][1:], rel=0.05, abs=2)


def test_approx_frequent_symbols_includes_all_frequent_and_excludes_rare(
    spark, data_dir
):
    exact = dict(run_sql(data_dir, quality_sql.EXACT_SYMBOL_COUNTS).fetchall())
    total = sum(exact.values())
    rows = quality.approx_frequent_symbols(spark, data_dir).collect()
    assert {row.symbol for row in rows} >= {
        name for name in exact if exact[name] >= total / 100
    }
    for row in rows:
        assert exact[row.symbol] >= total / 200 >= abs(row.entries - exact[row.symbol])
        assert row.total_entries == total


def assert_similar_pairs_recall(pairs_df, data_dir: str) -> int:
    exact = {
        row[:2]: row[2]
        for row in run_sql(data_dir, market_sql.ALL_SIMILAR_MOVERS).fetchall()
    }
    pairs = pairs_df.collect()
    assert (
        len({pair[:2] for pair in pairs}) == len(pairs) >= math.floor(0.9 * len(exact))
    )
    for symbol_a, symbol_b, similarity in pairs:
        assert similarity == pytest.approx(exact[symbol_a, symbol_b], rel=1e-9)
    return len(pairs)

"""Views and queries for the `show` and `examine` commands, grouped by their required inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketbars.analytics import (
    audits,
    backtest,
    dashboard,
    load_health,
    market,
    peers,
    reports,
    sketches,
    trends,
)
from marketbars.models import factors, forecast, outliers, sectors, segments
from marketbars.operators import bars, companies, facts, responses
from marketbars.schemas import (
    COMPANY_RESPONSES,
    PENDING_FACTS,
    PRICE_RESPONSES,
    RAW_BARS,
    SYMBOL_SELECTIONS,
)
from marketbars.sources.inputs import read_table
from marketbars.sources.warehouse import Warehouse

_AS_OF_DATE_VIEWS = {
    "best-performers": reports.best_performers,
    "sector-performance": reports.sector_performance,
    "range-forecast": forecast.forecast_ranges,
    "direction-forecast": forecast.forecast_directions,
    "forecast-scorecard": forecast.scorecard,
}
_SELECTION_VIEWS = {
    "price-history": dashboard.price_history,
    "headline-figures": dashboard.headline_figures,
}
_PROCESSED_RUN_VIEWS = {
    "load-preview": audits.load_preview,
    "unmatched-keys": audits.unmatched_keys,
    "lost-bars": audits.lost_bars,
    "future-bars": load_health.future_bars,
    "reconciliation": audits.reconcile,
}
_STAR_VIEWS = {
    "companies": lambda star: dashboard.company_directory(star.companies),
    "most-volatile": reports.most_volatile,
    "quarterly-volume": reports.quarterly_volume,
    "top-closes": reports.top_closes,
    "daily-returns": trends.daily_returns,
    "moving-averages": trends.moving_averages,
    "rolling-volatility": trends.rolling_volatility,
    "period-bars": trends.period_bars,
    "max-drawdown": trends.max_drawdown,
    "yearly-breakouts": trends.yearly_breakouts,
    "volume-spikes": trends.volume_spikes,
    "longest-streaks": trends.longest_streaks,
    "filled-closes": trends.filled_closes,
    "split-adjusted-closes": trends.split_adjusted_closes,
    "exponential-trend": trends.exponential_trend,
    "relative-strength": trends.relative_strength,
    "top-movers": market.top_movers,
    "breadth": market.breadth,
    "industry-rollup": market.industry_rollup,
    "weekday-seasonality": market.weekday_seasonality,
    "sector-index": market.sector_index,
    "beta": market.beta,
    "momentum-backtest": backtest.momentum_portfolios,
    "range-quantiles": sketches.range_quantiles,
    "correlated-peers": peers.correlated_peers,
    "comovement-groups": peers.comovement_groups,
    "similar-movers": peers.similar_movers,
    "segments": segments.segment_companies,
    "unusual-bars": outliers.score_bars,
    "factor-exposures": lambda star: factors.fit_factors(star).exposures(),
    "trading-day-gaps": audits.trading_day_gaps,
    "backfill-requests": audits.backfill_requests,
    "inconsistent-bars": audits.inconsistent_bars,
    "frozen-prices": load_health.frozen_prices,
    "daily-coverage": load_health.daily_coverage,
    "load-timeliness": load_health.timeliness,
    "control-totals": audits.control_totals,
}

_INPUT_QUERIES = {
    "response-statuses": (
        PRICE_RESPONSES,
        lambda responses_df: responses.response_statuses(
            responses.with_status(responses_df)
        ),
    ),
    "extract-summary": (PRICE_RESPONSES, responses.extract_summary),
    "company-overviews": (
        COMPANY_RESPONSES,
        lambda responses_df: companies.overviews(
            companies.parse_responses(responses_df)
        ),
    ),
    "sector-suggestions": (COMPANY_RESPONSES, sectors.suggest_sectors),
    "dropped-entries": (RAW_BARS, bars.dropped_entries),
    "revised-bars": (RAW_BARS, audits.revised_bars),
    "distinct-bars": (RAW_BARS, sketches.distinct_bars),
    "frequent-symbols": (RAW_BARS, sketches.frequent_symbols),
}
_INPUT_AND_STAR_QUERIES = {
    "freshness": (PRICE_RESPONSES, audits.freshness),
    "renamed-symbols": (
        COMPANY_RESPONSES,
        lambda responses_df, star: companies.resolve_renames(
            companies.parse_responses(responses_df), star.companies
        ),
    ),
    "violations": (PENDING_FACTS, facts.all_violations),
    "selection-figures": (
        SYMBOL_SELECTIONS,
        lambda selections, star: dashboard.selection_kpis(star, selections),
    ),
    "selection-histories": (
        SYMBOL_SELECTIONS,
        lambda selections, star: dashboard.selection_histories(star, selections),
    ),
}

VIEW_NAMES = sorted(
    {*_AS_OF_DATE_VIEWS, *_SELECTION_VIEWS, *_PROCESSED_RUN_VIEWS, *_STAR_VIEWS}
)
INPUT_SPEC_BY_QUERY = {
    name: spec
    for name, (spec, _) in {**_INPUT_QUERIES, **_INPUT_AND_STAR_QUERIES}.items()
}


def open_view(
    name: str, warehouse: Warehouse, today: dt.date, symbols: Sequence[str] | None
) -> DataFrame:
    """Return the named view, filtered to `symbols` if provided.

    Selection views fall back to the dashboard's default companies when no symbols are given.
    """
    star = warehouse.star()
    if name in _SELECTION_VIEWS:
        default_companies = dashboard.default_companies(star.companies)
        return _SELECTION_VIEWS[name](
            star, symbols or [row.symbol for row in default_companies.collect()]
        )
    if symbols:
        star = star.for_symbols(symbols)
    if name in _PROCESSED_RUN_VIEWS:
        processed_df = warehouse.processed.read()
        filtered_df = (
            processed_df.filter(processed_df.symbol.isin(symbols))
            if symbols
            else processed_df
        )
        return _PROCESSED_RUN_VIEWS[name](filtered_df, star)
    return (
        _AS_OF_DATE_VIEWS[name](star, today)
        if name in _AS_OF_DATE_VIEWS
        else _STAR_VIEWS[name](star)
    )


def run_input_query(query_name: str, warehouse: Warehouse, path: str) -> DataFrame:
    """Run the named query against the input table at `path`."""
    input_df = read_table(warehouse.spark, path, INPUT_SPEC_BY_QUERY[query_name])
    if query_name in _INPUT_QUERIES:
        _, query_func = _INPUT_QUERIES[query_name]
        return query_func(input_df)
    _, query_func = _INPUT_AND_STAR_QUERIES[query_name]
    return query_func(input_df, warehouse.star())

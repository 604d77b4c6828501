"""Dashboard datasets for a single symbol selection or a table of selections."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.analytics import reports
from marketbars.operators.star import StarSchema

_HISTORY_COLUMNS = (
    "date",
    "symbol",
    "close_price",
    "volume",
    "price_change",
    "daily_range",
)

_BROADCAST_BYTES = 64 << 20
# Broadcast overhead per selected symbol, excluding the string: two ids and a hash table entry.
_BYTES_PER_SELECTED_SYMBOL = 64


def company_directory(companies_df: DataFrame) -> DataFrame:
    """List all companies for the symbol selector, with or without prices, ordered by symbol."""
    return companies_df.select("symbol", "company_name", "sector").orderBy("symbol")


def default_companies(companies_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the default selection: the first `count` companies by symbol."""
    return companies_df.orderBy("symbol").limit(count)


def default_view(star: StarSchema) -> DataFrame:
    """Return the price history for the default selection."""
    return _get_price_history(star.for_few(default_companies(star.companies)))


def price_history(star: StarSchema, symbols: Sequence[str]) -> DataFrame:
    """Return all bars for `symbols`, ordered by date and symbol. An empty list returns no rows."""
    return _get_price_history(star.for_symbols(symbols))


def headline_figures(star: StarSchema, symbols: Sequence[str]) -> DataFrame:
    """Return one KPI row for `symbols`: symbol count, bar count and latest trading day."""
    bars_df = star.for_symbols(symbols).dated_facts()
    return bars_df.agg(
        F.lit(len(set(symbols))).alias("symbols_selected"),
        F.count("*").alias("rows_loaded"),
        F.max("date").alias("latest_trading_day"),
    )


def sector_chart(star: StarSchema, today: dt.date) -> DataFrame:
    """Return the sector report with the dashboard's column names."""
    sectors_df = reports.sector_performance(star, today)
    return sectors_df.withColumnRenamed("avg_daily_price_change", "avg_daily_change")


def volatility_table(star: StarSchema) -> DataFrame:
    """Return the volatility report with the dashboard's column names."""
    return reports.most_volatile(star).withColumnRenamed(
        "max_single_day_range", "max_daily_range"
    )


def selection_histories(
    star: StarSchema, selections_df: DataFrame, broadcast_bytes: int = _BROADCAST_BYTES
) -> DataFrame:
    """Return the price history for every selection, ordered by selection, date and symbol.

    Selections are range-partitioned by id, one range per task. Each selected history is collected
    into a single row, sent once to each partition that needs it and exploded there. This spreads
    popular symbols evenly across tasks and avoids shuffling the exploded result.

    Selections up to `broadcast_bytes` filter the facts before the shuffle; larger ones do so after.
    """
    num_partitions = int(
        selections_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded_df = _explode_selections(selections_df)
    company_ids_df = star.companies.select("symbol", "company_id")
    estimated_bytes, upper_bounds = exploded_df.agg(
        F.sum(F.octet_length("symbol") + _BYTES_PER_SELECTED_SYMBOL),
        F.percentile_approx(
            "selection_id", [n / num_partitions for n in range(1, num_partitions + 1)]
        ),
    ).first()

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if (estimated_bytes or 0) <= broadcast_bytes else df

    selected_df = maybe_broadcast(
        company_ids_df.join(maybe_broadcast(exploded_df), "symbol", "left_semi")
    )
    bars_df = replace(
        star, facts=star.facts.join(selected_df, "company_id", "left_semi")
    ).dated_facts()
    bar_struct = F.struct(*(name for name in _HISTORY_COLUMNS if name != "symbol"))
    symbol_partitions_df = (
        exploded_df.withColumn(
            "range", _find_range_index(F.col("selection_id"), upper_bounds or [0])
        )
        .groupBy("symbol", "range")
        .agg(F.collect_list("selection_id").alias("selection_ids"))
    )
    return (
        bars_df.groupBy("company_id")
        .agg(F.collect_list(bar_struct).alias("bars"))
        .join(
            maybe_broadcast(
                company_ids_df.join(maybe_broadcast(symbol_partitions_df), "symbol")
            ),
            "company_id",
        )
        .repartitionById(num_partitions, "range")
        .selectExpr("selection_ids", "symbol", "inline(bars)")
        .selectExpr("explode(selection_ids) AS selection_id", *_HISTORY_COLUMNS)
        .sortWithinPartitions("selection_id", "date", "symbol")
    )


def selection_kpis(star: StarSchema, selections_df: DataFrame) -> DataFrame:
    """Return the symbol count, bar count and latest trading day for each non-empty selection."""
    company_stats_df = (
        star.dated_facts()
        .groupBy("company_id")
        .agg(F.count("*").alias("bars"), F.max("date").alias("last_day"))
    )
    return (
        _explode_selections(selections_df)
        .join(star.with_company(company_stats_df, "symbol"), "symbol", "left")
        .groupBy("selection_id")
        .agg(
            F.count("*").cast("int").alias("symbols_selected"),
            F.zeroifnull(F.sum("bars")).alias("rows_loaded"),
            F.max("last_day").alias("latest_trading_day"),
        )
    )


def closing_series(star: StarSchema, selections_df: DataFrame) -> DataFrame:
    """Return sorted `dates` and the corresponding `closes` for each symbol in any selection."""
    symbols_df = _explode_selections(selections_df).select("symbol").distinct()
    filtered_star = replace(star, companies=star.companies.join(symbols_df, "symbol"))
    return (
        filtered_star.with_company(star.dated_facts(), "symbol")
        .groupBy("company_id", "symbol")
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "close_price"))).alias(
                "points"
            )
        )
        .selectExpr("symbol", "points.date AS dates", "points.close_price AS closes")
    )


def _get_price_history(star: StarSchema) -> DataFrame:
    bars_df = star.with_company(star.dated_facts(), "symbol")
    return bars_df.select(*_HISTORY_COLUMNS).orderBy("date", "symbol")


def _find_range_index(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Binary search the ascending `upper_bounds` for the index of the first bound >= `value`.

    Approximate bounds are rounded to doubles, so values above the last bound go to the last range.
    """
    bounds_array = F.expr(f"array({', '.join(f'{bound}L' for bound in upper_bounds)})")
    steps = F.lit([1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return F.least(F.aggregate(steps, F.lit(0), advance), F.lit(len(upper_bounds) - 1))


def _explode_selections(selections_df: DataFrame) -> DataFrame:
    """Return one row per selection and distinct non-null symbol."""
    exploded_df = selections_df.selectExpr(
        "selection_id", "explode(array_distinct(symbols)) AS symbol"
    )
    return exploded_df.filter("symbol IS NOT NULL")

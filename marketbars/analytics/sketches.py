"""Approximate aggregations that scan once and shuffle only fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.money import to_cents
from marketbars.operators.star import StarSchema
from marketbars.schemas import MONEY_TYPE

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_INDEX_BITS = 14


def distinct_bars(entries: DataFrame) -> DataFrame:
    """Return entry counts and approximate distinct symbol and bar counts, per run and overall.

    The overall row has a null `run_date` and merges the per-run sketches.
    """
    sketches_df = entries.groupBy("run_date").agg(
        F.count("*").alias("entries"),
        # Hash first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("symbol"), _REGISTER_INDEX_BITS).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64("symbol", "date_text"), _REGISTER_INDEX_BITS).alias(
            "bars"
        ),
    )
    overall_df = sketches_df.agg(
        F.zeroifnull(F.sum("entries")).alias("entries"),
        F.hll_union_agg("symbols").alias("symbols"),
        F.hll_union_agg("bars").alias("bars"),
    )
    combined_df = sketches_df.unionByName(overall_df, allowMissingColumns=True)
    return combined_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("symbols", "bars")}
    )


def range_quantiles(star: StarSchema, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the daily range per sector and year.

    Each estimate is an observed value whose relative rank error is at most `rank_error`.
    """
    percentiles = (50, 90, 99)
    ranges_df = star.dated_facts("year").filter("daily_range IS NOT NULL")
    quantiles = F.percentile_approx(
        to_cents("daily_range"),
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    percentile_exprs = (
        f"CAST(quantiles[{i}] * 0.01BD AS {MONEY_TYPE}) AS p{percentile}"
        for i, percentile in enumerate(percentiles)
    )
    return (
        star.with_company(ranges_df, "sector")
        .groupBy("sector", "year")
        .agg(F.count("*").alias("bars"), quantiles.alias("quantiles"))
        .selectExpr("sector", "year", "bars", *percentile_exprs)
    )


def frequent_symbols(entries: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all symbols with at least `share` of the entries, and none below `share / 2`.

    Each scan task builds a frequent-items sketch and emits only its top-k symbols. The sketch and
    the top-k cutoff each undercount a symbol by less than `share / 10` of that task's rows.
    """
    top_k = math.ceil(10 / share)
    max_items_tracked = math.ceil(40 / share)
    return (
        entries.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.expr(f"approx_top_k(symbol, {top_k}, {max_items_tracked}) AS leaders"))
        .selectExpr("inline(leaders) AS (symbol, entries)")
        .groupBy("symbol")
        .agg(F.sum("entries").alias("entries"))
        .withColumn("total_entries", entries.agg(F.count("*")).scalar())
        .filter(F.col("entries") >= 0.75 * share * F.col("total_entries"))
    )

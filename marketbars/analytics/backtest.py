"""Backtest of momentum-ranked portfolios, rebalanced monthly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.star import StarSchema, broadcast_days
from marketbars.sources.scratch import materialize

# Months are numbered from January of year 0.
_MONTH_INDEX_SQL = "12 * year(date) + month(date) - 1"
_MONTH_START_SQL = "make_date(int(month DIV 12), month % 12 + 1, 1)"


def momentum_portfolios(
    star: StarSchema, lookback: int = 3, portfolios: int = 5
) -> DataFrame:
    """Return member and new-entrant counts and mean and cumulative growth per month and `quintile`.

    Companies are ranked by ascending return over the previous `lookback` months, with ties broken
    by symbol. A member with no bars in the month has a zero return. Months with fewer companies
    than portfolios are skipped. Prices are not adjusted for splits.
    """
    ranked_df = _with_momentum_rank(_compute_monthly_momentum(star, lookback)).filter(
        f"rivals >= {portfolios}"
    )
    company_window = Window.partitionBy("company_id").orderBy("month")
    is_retained = (F.lag("month").over(company_window) == F.col("month") - 1) & (
        F.lag("quintile").over(company_window) == F.col("quintile")
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("month")
    return (
        ranked_df.withColumn(
            "quintile", F.expr(f"int(1 + {portfolios} * position DIV rivals)")
        )
        .withColumn("entered", ~is_retained.eqNullSafe(True))
        .groupBy("month", "quintile")
        .agg(
            F.count("*").alias("companies"),
            F.count_if("entered").alias("entered"),
            F.avg("growth").alias("growth"),
        )
        .withColumn("wealth", F.product("growth").over(cumulative_window))
        .selectExpr(f"{_MONTH_START_SQL} AS month_start", "* EXCEPT (month)")
    )


def _compute_monthly_momentum(star: StarSchema, lookback: int) -> DataFrame:
    """Compute trailing `momentum` and in-month `growth` per company and trading `month`."""
    monthly_closes_df = (
        star.histories()
        .filter("close_price > 0")
        .groupBy("company_id", F.expr(f"{_MONTH_INDEX_SQL} AS month"))
        .agg(F.max_by("close_price", "date").alias("close"))
    )

    def close_at_offset(months: int) -> Column:
        return F.max("close").over(company_window.rangeBetween(months, months))

    company_window = Window.partitionBy("company_id").orderBy("month")
    offset_closes_df = monthly_closes_df.withColumns(
        {"earlier": close_at_offset(-lookback), "next": close_at_offset(1)}
    )
    enriched_df = materialize(star.with_company(offset_closes_df, "symbol"))
    return (
        enriched_df.filter("earlier IS NOT NULL")
        .selectExpr(
            "company_id",
            "symbol",
            "month + 1 AS month",
            # The quotient has 23 decimal places, enough to distinguish any two price ratios.
            "CAST(close AS decimal(20,12)) / earlier AS momentum",
            "coalesce(double(next) / double(close), 1D) AS growth",
        )
        .join(broadcast_days(enriched_df.select("month").distinct()), "month")
    )


def _with_momentum_rank(momentum_df: DataFrame) -> DataFrame:
    """Add each company's zero-based rank (`position`) and the month's company count (`rivals`).

    A window partitioned by month would send the whole market to one task. Instead, rows are ranked
    within range partitions, and only the per-partition counts are combined.
    """
    order_cols = ("month", "momentum", "symbol")
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        momentum_df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"slice": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
        .drop("momentum", "symbol")
    )
    month_window = Window.partitionBy("month")
    partition_stats_df = (
        partitioned_df.groupBy("month", "slice")
        .agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
        .withColumn("end", F.sum("size").over(month_window.orderBy("slice")))
        .withColumn("rivals", F.sum("size").over(month_window))
    )
    position = F.expr("`end` - 1 - (last_row - row)")
    return partitioned_df.join(partition_stats_df, ["month", "slice"]).withColumn(
        "position", position
    )

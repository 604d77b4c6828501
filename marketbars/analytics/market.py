"""Cross-company analytics for sectors, industries, exchanges and the whole market.

The data can be heavily skewed toward one sector or exchange, so these queries aggregate each group
to one row per day before applying a window over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.analytics.reports import (
    compute_company_totals,
    mean_change,
    volume_in_millions,
)
from marketbars.functions.money import to_cents, rounded_quotient
from marketbars.operators.rows import last_per_key
from marketbars.operators.series import returns, join_as_of
from marketbars.operators.star import StarSchema, broadcast_days

_WEEKDAYS = {1: "monday", 2: "tuesday", 3: "wednesday", 4: "thursday", 5: "friday"}


def top_movers(star: StarSchema, count: int = 3) -> DataFrame:
    """Return the top `count` gainers and losers per sector and day by percent change from the open.

    Spark pushes the rank filter down as a limit before the shuffle, so each task sends at most
    `count` rows per day, sector and side.
    """
    change_ppm_sql = rounded_quotient("1000000 * change", "open")
    changes_df = (
        star.dated_facts()
        .filter("open_price > 0 AND price_change != 0")
        .withColumns(
            {"change": to_cents("price_change"), "open": to_cents("open_price")}
        )
        .selectExpr(
            "company_id",
            "date",
            "change > 0 AS rose",
            f"{change_ppm_sql} AS millionths",
        )
    )
    rank_window = Window.partitionBy("date", "rose", "sector").orderBy(
        F.abs("millionths").desc(), "symbol"
    )
    return (
        star.with_company(changes_df, "symbol", "sector")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {count} AND millionths != 0")
        .selectExpr(
            "date",
            "sector",
            "if(rose, 'gainer', 'loser') AS side",
            "place",
            "symbol",
            "CAST(millionths * 0.0001BD AS decimal(18,4)) AS change_pct",
        )
    )


def breadth(star: StarSchema) -> DataFrame:
    """Count advancers and decliners per exchange and day, and compute the advance-decline line."""
    changes_df = star.dated_facts().filter("price_change IS NOT NULL")
    daily_df = (
        star.with_company(changes_df, "exchange")
        .groupBy("exchange", "date")
        .agg(
            F.expr("count_if(price_change > 0) AS advancers"),
            F.expr("count_if(price_change < 0) AS decliners"),
            F.expr("count_if(price_change = 0) AS unchanged"),
            F.expr(
                "zeroifnull(sum(volume) FILTER (WHERE price_change > 0)) AS up_volume"
            ),
            F.expr(
                "zeroifnull(sum(volume) FILTER (WHERE price_change < 0)) AS down_volume"
            ),
        )
    )
    advance_decline_line = F.sum(F.expr("advancers - decliners")).over(
        _cumulative_window("exchange")
    )
    return daily_df.withColumn("advance_decline_line", advance_decline_line)


def industry_rollup(star: StarSchema) -> DataFrame:
    """Roll up yearly performance and volume to industry, sector and market level.

    `level` distinguishes subtotals from groups whose sector or industry is null.
    """
    totals_df = compute_company_totals(star.dated_facts("year"), per=["year"])
    grouping_sets = [["year", "sector", "industry"], ["year", "sector"], ["year"]]
    level_sql = "CASE grouping_id() WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END"
    metrics = {
        "companies": F.count("*"),
        "bars": F.sum("bars"),
        "avg_daily_change": mean_change(),
        "total_volume_millions": volume_in_millions(),
    }
    return (
        star.with_company(totals_df, "sector", "industry")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(level_sql).alias("level"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .select("year", "level", "sector", "industry", *metrics)
    )


def point_in_time_sector_performance(
    star: StarSchema, history_df: DataFrame
) -> DataFrame:
    """Compute monthly sector performance using each company's sector as of the bar's date.

    `history_df` is the versioned company dimension. Bars that predate a company's first version use
    its current sector; `reclassified_bars` counts bars whose sector differs from the current one.
    """
    versions_df = history_df.selectExpr(
        "symbol", "date(valid_from) AS date", "version", "struct(sector) AS former"
    )
    changes_df = last_per_key(versions_df, ["symbol", "date"], ["version"]).join(
        star.companies, "symbol"
    )
    bars_df = join_as_of(
        star.dated_facts("year", "month"),
        changes_df.select("company_id", "date", "former"),
        "former",
    )
    totals_df = compute_company_totals(bars_df, per=["year", "month", "former"])
    return (
        star.with_company(totals_df, "sector AS current")
        .withColumn("sector", F.expr("nvl2(former, former.sector, current)"))
        .groupBy("year", "month", "sector")
        .agg(
            F.sum("bars").alias("bars"),
            F.expr("sum(if(sector <=> current, 0, bars)) AS reclassified_bars"),
            mean_change().alias("avg_daily_change"),
            volume_in_millions(),
        )
    )


def weekday_seasonality(star: StarSchema) -> DataFrame:
    """Return each sector's mean price change, pivoted to one column per weekday."""
    weekday_facts_df = star.dated_facts("day_of_week").filter(
        "day_of_week BETWEEN 1 AND 5"
    )
    means_df = (
        star.with_company(
            compute_company_totals(weekday_facts_df, per=["day_of_week"]), "sector"
        )
        .groupBy("sector", "day_of_week")
        .agg(F.sum("bars").alias("bars"), mean_change().alias("mean"))
    )
    pivot_exprs = (
        F.expr(f"max(mean) FILTER (WHERE day_of_week = {day_of_week}) AS {name}")
        for day_of_week, name in _WEEKDAYS.items()
    )
    return means_df.groupBy("sector").agg(F.sum("bars").alias("bars"), *pivot_exprs)


def sector_index(star: StarSchema, base: float = 100.0) -> DataFrame:
    """Compute an equal-weighted index per sector by compounding mean daily returns from `base`."""
    daily_df = (
        star.with_company(returns(star), "sector")
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("companies"), (1 + F.avg("daily_return")).alias("growth")
        )
    )
    return daily_df.withColumn(
        "index_level", base * F.product("growth").over(_cumulative_window("sector"))
    )


def beta(star: StarSchema, min_returns: int = 30) -> DataFrame:
    """Compute each company's beta and correlation against the equal-weighted market return.

    Both are null if the market return is constant. A company with constant returns has a beta of 0
    and a null correlation.
    """
    returns_df = returns(star)
    # Averaging equal values can add floating-point error, giving a constant market nonzero variance.
    mean_sql = "if(min(daily_return) = max(daily_return), min(daily_return), avg(daily_return))"
    market_df = returns_df.groupBy("date").agg(F.expr(mean_sql).alias("market"))
    moments_df = (
        returns_df.join(broadcast_days(market_df), "date")
        .groupBy("company_id")
        .agg(
            F.count("*").cast("int").alias("return_days"),
            F.covar_pop("daily_return", "market").alias("together"),
            F.var_pop("daily_return").alias("own"),
            F.var_pop("market").alias("overall"),
        )
        .filter(F.col("return_days") >= min_returns)
    )
    return star.with_company(moments_df, "symbol").selectExpr(
        "symbol",
        "return_days",
        "try_divide(together, overall) AS beta",
        "try_divide(together, sqrt(own * overall)) AS correlation",
    )


def _cumulative_window(partition_col: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

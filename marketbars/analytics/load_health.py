"""Load health checks: daily completeness, timeliness and data that could stall loads.

The warehouse can go stale even when every load succeeds, because failed symbols are skipped and
repeated feed values violate no constraints. These views expose such problems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators import facts
from marketbars.operators.rows import union_all
from marketbars.operators.series import company_window, cumulative_window
from marketbars.operators.star import StarSchema
from marketbars.schemas import PRICE_COLUMNS


def daily_coverage(star: StarSchema) -> DataFrame:
    """Count `expected`, `stored` and `missing` companies for each exchange on its trading days.

    A company is expected from its first fact to its last. The expected count is a running sum of
    those start and end events, which avoids generating a row for every company and date.
    """
    facts_df = star.dated_facts()
    boundaries_df = (
        facts_df.groupBy("company_id")
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
        .selectExpr(
            "company_id",
            "stack(2, first_day, 1, 0, last_day, 0, 1) AS (date, starts, ends)",
        )
    )
    events_df = union_all(
        [facts_df.selectExpr("company_id", "date", "1 AS stored"), boundaries_df]
    )
    count_exprs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("stored", "starts", "ends")
    )
    active_count = F.sum(F.expr("starts - ends")).over(
        Window.partitionBy("exchange").orderBy("date")
    )
    return (
        star.with_company(events_df, "exchange")
        .groupBy("exchange", "date")
        .agg(*count_exprs)
        .withColumn("expected", active_count + F.col("ends"))
        .selectExpr(
            "exchange", "date", "expected", "stored", "expected - stored AS missing"
        )
    )


def timeliness(star: StarSchema, grace_days: int = 1) -> DataFrame:
    """Count `on_time`, `late` and `unstamped` facts per trading day, with the latest load time.

    A fact is on time if it was loaded at most `grace_days` calendar days after its trading day.
    Corrected facts use the timestamp of the correction.
    """
    return (
        star.dated_facts()
        .withColumn("delay", F.expr("datediff(date(loaded_at), date)"))
        .groupBy("date")
        .agg(
            F.count_if(F.col("delay") <= grace_days).alias("on_time"),
            F.count_if(F.col("delay") > grace_days).alias("late"),
            F.count_if(F.isnull("loaded_at")).alias("unstamped"),
            F.max("delay").alias("longest_delay_days"),
            F.max("loaded_at").alias("completed_at"),
        )
    )


def future_bars(staged: DataFrame, star: StarSchema) -> DataFrame:
    """Return staged bars that are invalid because they are dated after the run that fetched them.

    `moves_mark` flags bars with a known date and company that are later than the watermark. Once
    such a bar is loaded, incremental loads skip every company's bars up to its date.
    """
    future_df = facts.look_up_keys(
        staged.filter("sale_date > run_date"), star.dates, star.companies
    )
    advances_watermark = F.expr(facts.HAS_KEYS) & facts.is_after(
        facts.high_water_mark(star).scalar()
    )
    return future_df.select(
        "run_date",
        "symbol",
        "sale_date",
        F.datediff("sale_date", "run_date").alias("days_ahead"),
        advances_watermark.alias("moves_mark"),
    )


def frozen_prices(star: StarSchema, min_bars: int = 3) -> DataFrame:
    """Find streaks of at least `min_bars` consecutive facts with unchanged OHLC prices.

    These indicate a trading halt or a stale feed repeating its last bar under new dates.
    """
    prices = F.struct(*PRICE_COLUMNS)
    has_changed = ~prices.eqNullSafe(F.lag(prices).over(company_window()))
    streaks_df = (
        star.histories()
        .withColumn("move_date", F.when(has_changed, F.col("date")))
        .withColumn("start_date", F.max("move_date").over(cumulative_window()))
        .filter("move_date IS NULL AND close_price IS NOT NULL")
        .groupBy("company_id", "start_date", "close_price")
        .agg(F.max("date").alias("end_date"), F.expr("int(count(*) + 1) AS bars"))
        .filter(F.col("bars") >= min_bars)
    )
    enriched_df = star.with_company(streaks_df, "symbol")
    return enriched_df.select("symbol", "start_date", "end_date", "bars", "close_price")

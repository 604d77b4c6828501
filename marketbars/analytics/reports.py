"""The five standard reports.

Facts are partially aggregated per company before the shuffle, and the company dimension is joined
only to the aggregated totals. Descending sorts put nulls first, and ties are broken by the
report's key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.money import amount_sum, exact_mean, in_millions, volume_sum
from marketbars.operators.star import StarSchema, broadcast_days

_COMPANY_COLUMNS = ("symbol", "company_name", "sector")
_QUARTER_COLUMNS = ("year", "quarter_name")


def best_performers(star: StarSchema, today: dt.date) -> DataFrame:
    """Return mean and total price change per company for `today`'s calendar month, best first."""
    return _best_performers(
        _compute_totals_with_company(star, star.in_month_of(today).dated_facts())
    )


def most_volatile(star: StarSchema) -> DataFrame:
    """Return each company's all-time mean and maximum daily range, highest mean first."""
    return _most_volatile(_compute_totals_with_company(star, star.facts))


def sector_performance(star: StarSchema, today: dt.date) -> DataFrame:
    """Return mean price change and total volume per sector for `today`'s calendar year, best first."""
    return _sector_performance(
        _compute_totals_with_company(star, star.in_year_of(today).dated_facts())
    )


def quarterly_volume(star: StarSchema) -> DataFrame:
    """Return volume in millions, grouped and ordered by year, quarter and symbol."""
    return _quarterly_volume(
        _compute_totals_with_company(
            star, star.dated_facts(*_QUARTER_COLUMNS), _QUARTER_COLUMNS
        )
    )


def top_closes(star: StarSchema, count: int = 5) -> DataFrame:
    """Return the `count` highest closes ever recorded, with ties broken by symbol, then date.

    These can only come from the `count` companies with the highest maximum close. One scan finds
    those companies, and a second reads only their facts.
    """
    return _top_closes(
        star, _compute_totals_with_company(star, star.dated_facts()), count
    )


def compute_shared_totals(star: StarSchema, today: dt.date) -> DataFrame:
    """Aggregate totals by company, quarter and the `this_month` flag in a single scan.

    Facts with no matching date have a null year. Price changes are included only for `today`'s year.
    """
    this_month_sql = f"year = {today.year} AND month = {today.month} AS this_month"
    dates_df = broadcast_days(
        star.dates.selectExpr("date_id", *_QUARTER_COLUMNS, this_month_sql)
    )
    current_year_change = F.when(F.col("year") == today.year, F.col("price_change"))
    facts_df = star.facts.join(dates_df, "date_id", "left").withColumn(
        "price_change", current_year_change
    )
    return compute_company_totals(facts_df, (*_QUARTER_COLUMNS, "this_month"))


def get_report_builders(
    star: StarSchema, totals_df: DataFrame, today: dt.date
) -> list[Callable[[], DataFrame]]:
    """Return builders for the five reports, reusing `compute_shared_totals` to avoid full scans."""

    def join_company(df: DataFrame) -> DataFrame:
        return star.with_company(df, *_COMPANY_COLUMNS)

    dated_df = totals_df.filter("year IS NOT NULL")
    return [
        lambda: _best_performers(join_company(totals_df.filter("this_month"))),
        lambda: _most_volatile(join_company(_roll_up_totals(totals_df))),
        lambda: _sector_performance(
            join_company(totals_df.filter(F.col("year") == today.year))
        ),
        lambda: _quarterly_volume(
            join_company(_roll_up_totals(dated_df, _QUARTER_COLUMNS))
        ),
        lambda: _top_closes(star, join_company(_roll_up_totals(dated_df)), 5),
    ]


def compute_company_totals(facts_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute additive totals per company that roll up exactly to any group of companies.

    Spark prunes unused aggregates and reads only the columns that the remaining ones need.
    """
    return facts_df.groupBy("company_id", *per).agg(
        F.count("*").alias("bars"),
        amount_sum("price_change").alias("change_sum"),
        F.count("price_change").alias("change_count"),
        volume_sum().alias("volume_sum"),
        amount_sum("daily_range").alias("range_sum"),
        F.count("daily_range").alias("range_count"),
        F.max("daily_range").alias("max_range"),
        F.count("close_price").alias("close_count"),
        F.max("close_price").alias("max_close"),
    )


def mean_change() -> Column:
    """Aggregate `compute_company_totals` rows into the mean price change, to four decimal places."""
    return exact_mean(
        F.sum("change_sum").cast("decimal(22,2)"), F.sum("change_count"), 4
    )


def volume_in_millions() -> Column:
    """Aggregate `compute_company_totals` rows into `total_volume_millions`."""
    return in_millions(F.sum("volume_sum")).alias("total_volume_millions")


def _compute_totals_with_company(
    star: StarSchema, facts_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    return star.with_company(compute_company_totals(facts_df, per), *_COMPANY_COLUMNS)


def _roll_up_totals(totals_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    sum_cols = ("bars", "volume_sum", "range_count", "close_count")
    return totals_df.groupBy("company_id", *per).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in ("max_range", "max_close")),
        F.sum("range_sum").cast("decimal(20,2)").alias("range_sum"),
    )


def _best_performers(totals_df: DataFrame) -> DataFrame:
    avg_change = exact_mean(F.col("change_sum"), F.col("change_count"), 2).alias(
        "avg_daily_change"
    )
    changes_df = totals_df.select(
        *_COMPANY_COLUMNS, avg_change, F.col("change_sum").alias("total_month_change")
    )
    return changes_df.orderBy(F.desc_nulls_first("total_month_change"), "symbol")


def _most_volatile(totals_df: DataFrame) -> DataFrame:
    avg_range = exact_mean(F.col("range_sum"), F.col("range_count"), 2).alias(
        "avg_daily_range"
    )
    max_range = F.col("max_range").alias("max_single_day_range")
    ranges_df = totals_df.select("symbol", "sector", avg_range, max_range)
    return ranges_df.orderBy(F.desc_nulls_first("avg_daily_range"), "symbol")


def _sector_performance(totals_df: DataFrame) -> DataFrame:
    return (
        totals_df.groupBy("sector")
        .agg(mean_change().alias("avg_daily_price_change"), volume_in_millions())
        .orderBy(
            F.desc_nulls_first("avg_daily_price_change"), F.asc_nulls_last("sector")
        )
    )


def _quarterly_volume(totals_df: DataFrame) -> DataFrame:
    volume_millions = in_millions(F.col("volume_sum")).alias("total_volume_millions")
    return totals_df.select(*_QUARTER_COLUMNS, "symbol", volume_millions).orderBy(
        *_QUARTER_COLUMNS, "symbol"
    )


def _top_closes(star: StarSchema, totals_df: DataFrame, count: int) -> DataFrame:
    max_close = F.expr("if(close_count = bars, max_close, NULL)")
    filtered_star = star.for_few(
        totals_df.orderBy(max_close.desc_nulls_first(), "symbol").limit(count)
    )
    return (
        filtered_star.with_company(
            filtered_star.dated_facts(), "symbol", "company_name"
        )
        .select("symbol", "company_name", "date", "close_price")
        .orderBy(F.desc_nulls_first("close_price"), "symbol", "date")
        .limit(count)
    )

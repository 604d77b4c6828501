"""Time series operations on each company's prices.

All windows here and in the downstream analytics partition by `company_id`, so a query shuffles
the facts only once, however many windows it uses. Missing days are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.money import to_cents
from marketbars.operators.rows import union_all
from marketbars.operators.star import StarSchema


def company_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by date."""
    return Window.partitionBy("company_id").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a window from a company's first bar through the current row."""
    return company_window().rowsBetween(Window.unboundedPreceding, 0)


def lag_sql(column: str, offset: int) -> str:
    """Build SQL that lags `column` by `offset` bars within each company."""
    return f"lag({column}, {offset}) OVER (PARTITION BY company_id ORDER BY date)"


def with_running_totals(bars: DataFrame, **exprs: str) -> DataFrame:
    """Add a 1-based row number (`place`) and a running total for each named SQL expression."""
    totals = {
        name: F.expr(f"sum(zeroifnull({expr}))").over(cumulative_window())
        for name, expr in exprs.items()
    }
    return bars.withColumns({"place": F.row_number().over(company_window()), **totals})


def rolling_sum_sql(running_total: str, window_size: int) -> str:
    """Build SQL for the sum over the last `window_size` bars, including the current one.

    Spark recomputes a sliding frame for every row, whereas differencing a running total costs the
    same for any window size.
    """
    return f"{running_total} - zeroifnull({lag_sql(running_total, window_size)})"


def priced_bars(star: StarSchema) -> DataFrame:
    """Return the dated facts with a positive close price, adding it in whole cents as `close`."""
    return (
        star.histories()
        .filter("close_price > 0")
        .withColumn("close", to_cents("close_price"))
    )


def with_return(bars: DataFrame) -> DataFrame:
    """Add `daily_return` to the output of `priced_bars`. It is null for a company's first bar.

    Dividing whole cents yields identical doubles for equal ratios, so constant returns can be
    detected.
    """
    return bars.withColumn(
        "daily_return", F.col("close") / F.lag("close").over(company_window()) - 1
    )


def returns(star: StarSchema) -> DataFrame:
    """Return `company_id`, `date` and `daily_return` for priced bars after each company's first."""
    daily_returns = with_return(priced_bars(star)).filter("daily_return IS NOT NULL")
    return daily_returns.select("company_id", "date", "daily_return")


def join_as_of(bars: DataFrame, changes: DataFrame, column: str) -> DataFrame:
    """Add `column` to each bar from its company's latest change on or before the bar's `date`.

    `changes` must have at most one row per company and date, and no nulls in `column`. The inputs
    are unioned and forward-filled in one window, because a range join would pair every bar with
    every change.
    """
    timeline = union_all([bars.withColumn("is_bar", F.lit(True)), changes])
    filled = timeline.withColumn(
        column, F.last(column, ignorenulls=True).over(company_window())
    )
    return filled.filter("is_bar").select(*bars.columns, column)


def collect_series(
    df: DataFrame, *columns: str, per_company: Sequence[str] = ()
) -> DataFrame:
    """Collect `date` and each of `columns` into date-ordered arrays, one row per company."""
    points = F.sort_array(F.collect_list(F.struct("date", *columns))).alias("points")
    arrays = (f"points.{name} AS {name}" for name in ("date", *columns))
    group_keys = ("company_id", *per_company)
    return df.groupBy(*group_keys).agg(points).selectExpr(*group_keys, *arrays)


def collect_series_with_bitmaps(df: DataFrame, column: str) -> DataFrame:
    """Collect values like `collect_series`, encoding the dates as `stretch` and `bitmap` arrays.

    Each `stretch` is the index of a 64-day block since the Unix epoch, and its bitmap marks the
    days that have a value.
    """
    values = f"sort_array(collect_list(struct(date, {column}))).{column} AS own"
    return (
        df.groupBy("company_id", F.expr("unix_date(date) >> 6 AS stretch"))
        .agg(F.expr("bit_or(1L << (unix_date(date) & 63)) AS bitmap"), F.expr(values))
        .groupBy("company_id")
        .agg(F.expr("sort_array(collect_list(struct(stretch, bitmap, own))) AS span"))
        .selectExpr(
            "company_id",
            "span.stretch",
            "span.bitmap",
            f"flatten(span.own) AS {column}",
        )
    )

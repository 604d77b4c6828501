"""Per-company time series analytics: returns, averages, extremes, streaks and splits."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.money import amount_sum, to_cents, mean_of_cents
from marketbars.functions.smoothing import exponential_moving_average
from marketbars.operators.series import (
    company_window,
    lag_sql,
    collect_series,
    priced_bars,
    rolling_sum_sql,
    cumulative_window,
    with_return,
    with_running_totals,
)
from marketbars.operators.star import StarSchema, broadcast_days
from marketbars.schemas import MONEY_TYPE

TRADING_DAYS_PER_YEAR = 252


def daily_returns(star: StarSchema) -> DataFrame:
    """Compute daily and cumulative returns from closing prices, unadjusted for splits."""
    bars = with_return(priced_bars(star)).withColumns(
        {
            "previous_date": F.lag("date").over(company_window()),
            "previous_close": F.lag("close_price").over(company_window()),
            "cumulative_return": F.col("close")
            / F.first("close").over(cumulative_window())
            - 1,
        }
    )
    return _select_with_symbol(
        star,
        bars,
        "date",
        "close_price",
        "previous_date",
        "previous_close",
        "daily_return",
        "cumulative_return",
    )


def moving_averages(star: StarSchema, fast: int = 20, slow: int = 50) -> DataFrame:
    """Compute fast and slow moving averages of the close and flag `up` or `down` crossovers."""

    def moving_average(length: int) -> Column:
        mean = mean_of_cents(rolling_sum_sql("closes", length), str(length))
        return F.when(F.expr(f"place >= {length}"), mean)

    avg_columns = f"avg_{fast}", f"avg_{slow}"
    crossover_sql = """CASE WHEN ahead > 0 AND was_ahead <= 0 THEN 'up'
                       WHEN ahead < 0 AND was_ahead >= 0 THEN 'down' END AS crossing"""
    bars = (
        with_running_totals(priced_bars(star), closes="close")
        .withColumns(
            {avg_columns[0]: moving_average(fast), avg_columns[1]: moving_average(slow)}
        )
        .withColumn("ahead", F.expr(" - ".join(avg_columns)))
        .withColumn("was_ahead", F.expr(lag_sql("ahead", 1)))
    )
    return _select_with_symbol(
        star, bars, "date", "close_price", *avg_columns, crossover_sql
    )


def rolling_volatility(star: StarSchema, length: int = 20) -> DataFrame:
    """Compute annualised volatility of returns and mean daily range over the last `length` bars."""
    return_stddev = F.stddev_samp("daily_return").over(
        company_window().rowsBetween(1 - length, 0)
    )
    metrics = {
        "volatility": return_stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
        "avg_range": mean_of_cents(
            rolling_sum_sql("ranges", length), rolling_sum_sql("ranged", length)
        ),
    }
    bars = with_return(priced_bars(star).withColumn("range", to_cents("daily_range")))
    totals = with_running_totals(bars, ranges="range", ranged="int(range IS NOT NULL)")
    metrics_df = totals.withColumns(metrics).filter(f"place > {length}")
    return _select_with_symbol(star, metrics_df, "date", *metrics)


def period_bars(star: StarSchema) -> DataFrame:
    """Aggregate daily bars to weekly, monthly and quarterly OHLCV bars. Weeks start on Monday."""
    periods = (
        star.histories()
        .withColumn("period", F.explode(F.lit(["week", "month", "quarter"])))
        .groupBy("company_id", "period", F.expr("trunc(date, period) AS period_start"))
        .agg(
            F.expr("min_by(open_price, nvl2(open_price, date, NULL)) AS open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.expr("max_by(close_price, nvl2(close_price, date, NULL)) AS close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").cast("int").alias("bars"),
        )
    )
    return _select_with_symbol(star, periods, *periods.columns[1:])


def max_drawdown(star: StarSchema) -> DataFrame:
    """Compute each company's maximum drawdown with its peak, trough and recovery dates.

    Drawdowns are compared as decimals with scale 23, enough to distinguish any two price ratios.
    """
    peak = F.max(
        F.expr("struct(close_price AS price, -unix_date(date) AS earliness, date)")
    )
    peak_ratio_sql = "CAST(close_price AS decimal(20,12)) / peak.price"
    trough = F.min(F.expr(f"struct({peak_ratio_sql} AS kept, date, peak)"))
    is_recovered = "date > trough.date AND close_price >= trough.peak.price"
    drawdowns = (
        priced_bars(star)
        .withColumn("peak", peak.over(cumulative_window()))
        .withColumn("trough", trough.over(Window.partitionBy("company_id")))
        .groupBy("company_id", "trough")
        .agg(F.expr(f"min(if({is_recovered}, date, NULL)) AS recovery"))
    )
    return _select_with_symbol(
        star,
        drawdowns,
        "CAST(1 - trough.kept AS double) AS max_drawdown",
        "if(trough.kept < 1, trough.peak.date, NULL) AS peak_date",
        "if(trough.kept < 1, trough.date, NULL) AS trough_date",
        "if(trough.kept < 1, recovery, NULL) AS recovery_date",
    )


def yearly_breakouts(
    star: StarSchema, days: int = 364, min_bars: int = 20
) -> DataFrame:
    """Find closes above (`high`) or below (`low`) every close in the preceding `days` days.

    A sliding frame would scan a year of bars for every row. Instead, dates are bucketed into blocks
    of `days` days and each bar is copied one block forward (`is_echo`). A bar's lookback window is
    then the earlier bars in its block plus the copies in that block dated on or after it, which
    needs only two running aggregates.
    """
    block_window = Window.partitionBy("company_id", "block")
    preceding_frame = (Window.unboundedPreceding, -1)
    forward_window = block_window.orderBy("date", "is_echo").rowsBetween(
        *preceding_frame
    )
    backward_window = block_window.orderBy(
        F.desc("date"), F.desc("is_echo")
    ).rowsBetween(*preceding_frame)

    def partial_aggregates(agg_func: Callable[[str], Column]) -> tuple[Column, Column]:
        return agg_func("own").over(forward_window), agg_func("echo").over(
            backward_window
        )

    bars = (
        priced_bars(star)
        .selectExpr(
            "company_id",
            f"""stack(2, date, false, close, NULL, date + {days}, true, NULL, close)
                AS (date, is_echo, own, echo)""",
        )
        .withColumn("block", F.expr(f"floor(unix_date(date) / {days})"))
        .withColumns(
            {
                "highest": F.greatest(*partial_aggregates(F.max)),
                "lowest": F.least(*partial_aggregates(F.min)),
                "window_bars": sum(partial_aggregates(F.count)).cast("int"),
            }
        )
        .filter(f"window_bars >= {min_bars} AND own NOT BETWEEN lowest AND highest")
    )
    return _select_with_symbol(
        star,
        bars,
        "date",
        "if(own > highest, 'high', 'low') AS kind",
        f"CAST(own * 0.01BD AS {MONEY_TYPE}) AS close_price",
        f"CAST(if(own > highest, highest, lowest) * 0.01BD AS {MONEY_TYPE}) AS previous_extreme",
        "window_bars",
    )


def volume_spikes(star: StarSchema, length: int = 20, factor: int = 3) -> DataFrame:
    """Find days whose volume exceeds `factor` times the median of the previous `length` bars."""
    lower_mid = (length - 1) // 2
    upper_mid = length // 2
    bars = (
        star.histories()
        .filter("volume > 0")
        .withColumn(
            "recent",
            F.collect_list("volume").over(company_window().rowsBetween(-length, -1)),
        )
        # Prefilter on the minimum, a lower bound for the median, to skip the sort for most rows.
        .filter(f"size(recent) = {length} AND volume DIV {factor} >= array_min(recent)")
        .withColumn("recent", F.sort_array("recent"))
        .withColumn(
            "usual",
            F.expr(f"0.5BD * recent[{lower_mid}] + 0.5BD * recent[{upper_mid}]"),
        )
        .filter(f"volume > {factor} * usual")
    )
    median_sql = "CAST(usual AS double)"
    return _select_with_symbol(
        star,
        bars,
        "date",
        "volume",
        f"{median_sql} AS usual_volume",
        f"volume / {median_sql} AS ratio",
    )


def longest_streaks(star: StarSchema) -> DataFrame:
    """Find each company's longest streaks of `up` and `down` days, taking the earliest on ties."""
    direction = F.expr(
        "CASE WHEN price_change > 0 THEN 'up' WHEN price_change < 0 THEN 'down' END"
    )
    direction_changed = ~F.col("direction").eqNullSafe(
        F.lag("direction").over(company_window())
    )
    rank_window = Window.partitionBy("company_id", "direction").orderBy(
        F.desc("bars"), "start_date"
    )
    streaks = (
        star.histories()
        .withColumn("direction", direction)
        .withColumn("turn_date", F.when(direction_changed, F.col("date")))
        .withColumn("start_date", F.max("turn_date").over(cumulative_window()))
        .filter("direction IS NOT NULL")
        .groupBy("company_id", "direction", "start_date")
        .agg(
            F.count("*").cast("int").alias("bars"),
            F.max("date").alias("end_date"),
            amount_sum("price_change").alias("total_change"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
    return _select_with_symbol(
        star, streaks, "direction", "bars", "start_date", "end_date", "total_change"
    )


def filled_closes(star: StarSchema) -> DataFrame:
    """Forward-fill each company's close for every weekday up to the market's latest close date.

    Each close is exploded into the dates before the next close, which avoids a range join.
    """
    has_close = "close_price IS NOT NULL"
    max_date = star.dated_facts().filter(has_close).agg(F.max("date")).scalar()
    weekdays = broadcast_days(star.dates.filter("NOT is_weekend").select("date"))
    closes = star.histories().filter(has_close)
    intervals = closes.withColumn("next_date", F.lead("date").over(company_window()))
    fill_end_date = F.coalesce(F.date_sub("next_date", 1), max_date).alias("until")
    return (
        star.with_company(intervals, "symbol")
        .select(
            "symbol", "close_price", F.col("date").alias("source_date"), fill_end_date
        )
        .withColumn("date", F.explode(F.sequence("source_date", "until")))
        .join(weekdays, "date", "left_semi")
        .select("symbol", "date", "close_price", "source_date")
        .withColumn("age_days", F.datediff("date", "source_date"))
    )


def split_adjusted_closes(
    star: StarSchema, max_ratio: int = 20, tolerance_percent: int = 3
) -> DataFrame:
    """Back-adjust closing prices for inferred stock splits.

    A split is inferred when a bar's open and the previous close are both at least 1 and their ratio
    is within `tolerance_percent` of an integer from 2 to `max_ratio`. The check uses integer cents.
    """
    later_bars_window = (
        Window.partitionBy("company_id")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_split = f"""ratio BETWEEN 2 AND {max_ratio}
        AND 100 * abs(larger - ratio * smaller) <= {tolerance_percent} * ratio * smaller"""
    ratio_sql = "if(open >= 100 AND before >= 100, (2 * larger + smaller) DIV (2 * smaller), NULL)"
    split_factor_sql = f"if({is_split}, if(open < before, ratio, 1 / ratio), 1)"
    bars = (
        priced_bars(star)
        .withColumns(
            {
                "open": to_cents("open_price"),
                "before": F.lag("close").over(company_window()),
            }
        )
        .withColumns(
            {
                "larger": F.greatest("open", "before"),
                "smaller": F.least("open", "before"),
            }
        )
        .withColumn("ratio", F.expr(ratio_sql))
        .withColumn("split_factor", F.expr(split_factor_sql))
        .withColumn("later_splits", F.product("split_factor").over(later_bars_window))
    )
    adjusted_close_sql = "close_price / coalesce(later_splits, 1D) AS adjusted_close"
    return _select_with_symbol(
        star, bars, "date", "close_price", "split_factor", adjusted_close_sql
    )


def exponential_trend(
    star: StarSchema, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the close, their ratio (`trend`) and its EMA (`signal`)."""

    def ema(column: str, span: int) -> Column:
        return exponential_moving_average(column, 2 / (span + 1))

    ema_columns = f"ema_{fast}", f"ema_{slow}"
    closes = collect_series(
        priced_bars(star).withColumn("close", F.col("close") / 100), "close"
    )
    series = (
        star.with_company(closes, "symbol")
        .withColumns(
            {ema_columns[0]: ema("close", fast), ema_columns[1]: ema("close", slow)}
        )
        .withColumn(
            "trend",
            F.zip_with(*ema_columns, lambda fast_ema, slow_ema: fast_ema / slow_ema),
        )
        .withColumn("signal", ema("trend", signal))
    )
    return series.select(
        "symbol", F.inline(F.arrays_zip("date", *ema_columns, "trend", "signal"))
    )


def relative_strength(star: StarSchema, length: int = 14) -> DataFrame:
    """Compute each company's relative strength index (RSI), starting at bar `length` + 1.

    Average gain and loss are seeded with the simple mean of the first `length` price changes, then
    exponentially smoothed over the full history with a smoothing factor of 1 / `length`.
    """

    def seed_with_mean(column: str) -> Column:
        initial_mean = F.sum(column).over(cumulative_window()) / length
        return (
            F.when(F.col("place") == length + 1, initial_mean).otherwise(F.col(column))
            / 100
        )

    close_change = F.col("close") - F.lag("close").over(company_window())
    changes = (
        priced_bars(star)
        .withColumns(
            {"step": close_change, "place": F.row_number().over(company_window())}
        )
        .withColumns(
            {"gain": F.expr("greatest(step, 0)"), "loss": F.expr("greatest(-step, 0)")}
        )
        .withColumns({"gain": seed_with_mean("gain"), "loss": seed_with_mean("loss")})
        .filter(F.col("place") > length)
    )
    series = star.with_company(
        collect_series(changes, "gain", "loss"), "symbol"
    ).withColumns(
        {
            f"avg_{column}": exponential_moving_average(column, 1 / length)
            for column in ("gain", "loss")
        }
    )
    averages = series.select(
        "symbol", F.inline(F.arrays_zip("date", "avg_gain", "avg_loss"))
    )
    return averages.selectExpr(
        "*", "100 * try_divide(avg_gain, avg_gain + avg_loss) AS strength"
    )


def _select_with_symbol(star: StarSchema, df: DataFrame, *columns: str) -> DataFrame:
    return star.with_company(df, "symbol").selectExpr("symbol", *columns)

"""Plans for time series analysis of each company's price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.analytics import trends
from marketbars.sources.inputs import read_star


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns from closing prices."""
    return trends.daily_returns(read_star(spark, data_dir))


def moving_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar and 50-bar moving averages of the close and flag crossovers."""
    return trends.moving_averages(read_star(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility and average daily range over a rolling 20-bar window."""
    return trends.rolling_volatility(read_star(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars into weekly, monthly and quarterly bars."""
    return trends.period_bars(read_star(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's maximum drawdown and its recovery date."""
    return trends.max_drawdown(read_star(spark, data_dir))


def yearly_high_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes that set a new 52-week high or low."""
    return trends.yearly_breakouts(read_star(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a company's volume exceeds three times its trailing median."""
    return trends.volume_spikes(read_star(spark, data_dir))


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's longest rising and longest falling streak."""
    return trends.longest_streaks(read_star(spark, data_dir))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each company's closing price to every weekday."""
    return trends.filled_closes(read_star(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closing prices for stock splits inferred from the price history."""
    return trends.split_adjusted_closes(read_star(spark, data_dir))


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-bar and 26-bar exponential moving averages, their ratio and its signal line."""
    return trends.exponential_trend(read_star(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return trends.relative_strength(read_star(spark, data_dir))

"""Plans that fit a model and apply it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketbars.models import factors, forecast, outliers, sectors, segments
from marketbars.plans.common import FORECAST_CUTOFF
from marketbars.schemas import COMPANY_RESPONSES
from marketbars.sources.inputs import read_input, read_star


def range_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Return the predicted and actual relative range of each bar on or after the cutoff."""
    return forecast.forecast_ranges(read_star(spark, data_dir), cutoff)


def direction_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Return the predicted probability of a gain and the outcome per bar from the cutoff on."""
    return forecast.forecast_directions(read_star(spark, data_dir), cutoff)


def forecast_scorecard(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Return the monthly out-of-sample bias, error and skill score of both forecasts."""
    return forecast.scorecard(read_star(spark, data_dir), cutoff)


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into five segments by price, volume and volatility."""
    return segments.segment_companies(read_star(spark, data_dir))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its description."""
    return sectors.suggest_sectors(read_input(spark, data_dir, COMPANY_RESPONSES))


def unusual_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored bars by outlier score, with the most likely feed errors first."""
    return outliers.score_bars(read_star(spark, data_dir))


def return_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-factor model on all daily returns and return each company's exposures."""
    return factors.fit_factors(read_star(spark, data_dir)).exposures()


def daily_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-factor model on all daily returns and return factor values per trading day."""
    return factors.fit_factors(read_star(spark, data_dir)).daily_factors()

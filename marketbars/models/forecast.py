"""One-bar-ahead forecasts, trained on all companies before a cutoff date and scored from it onward.

Features use only preceding bars, which avoids look-ahead bias.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.series import company_window
from marketbars.operators.star import StarSchema
from marketbars.sources.scratch import cached


def forecast_ranges(
    star: StarSchema, cutoff: dt.date, lookbacks: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Return each bar's actual swing (range / close) and a linear forecast from recent swings."""
    bars_df = (
        star.histories()
        .filter("close_price > 0 AND daily_range BETWEEN 0 AND close_price")
        .withColumn(
            "swing", F.expr("CAST(daily_range AS double) / CAST(close_price AS double)")
        )
    )
    features_df, feature_cols = _with_rolling_means(bars_df, "swing", lookbacks)
    prediction = _fit_linear_regression(
        features_df.filter(F.col("date") < cutoff), feature_cols, "swing"
    )
    return star.with_company(
        features_df.filter(F.col("date") >= cutoff), "symbol"
    ).select(
        "symbol",
        "date",
        F.col("swing").alias("actual_swing"),
        prediction.alias("predicted_swing"),
    )


def forecast_directions(
    star: StarSchema, cutoff: dt.date, lookbacks: Sequence[int] = (1, 5)
) -> DataFrame:
    """Return whether each bar closed above its open, with a logistic regression forecast.

    Features are rolling means of `move`, the open-to-close percentage change clipped to [-10, 10].
    """
    pct_change = "100 * CAST(price_change AS double) / CAST(open_price AS double)"
    bars_df = (
        star.histories()
        .filter("open_price > 0 AND price_change IS NOT NULL")
        .selectExpr(
            "company_id",
            "date",
            f"greatest(-10, least(10, {pct_change})) AS move",
            "price_change > 0 AS went_up",
        )
    )
    features_df, feature_cols = _with_rolling_means(bars_df, "move", lookbacks)
    probability = _fit_logistic_regression(
        features_df.filter(F.col("date") < cutoff), feature_cols, "went_up"
    )
    return star.with_company(
        features_df.filter(F.col("date") >= cutoff), "symbol"
    ).select("symbol", "date", "went_up", probability.alias("up_probability"))


def scorecard(star: StarSchema, cutoff: dt.date) -> DataFrame:
    """Evaluate both forecasts by month from the cutoff onward, to show when to retrain.

    `skill` is 1 - MSE / baseline MSE, where the baseline predicts that month's mean outcome. It is
    1 for a perfect forecast, and 0 or less for one that is no better than the best constant.
    """
    ranges_df = forecast_ranges(star, cutoff).selectExpr(
        "'range' AS forecast",
        "date",
        "actual_swing AS outcome",
        "predicted_swing AS predicted",
    )
    directions_df = forecast_directions(star, cutoff).selectExpr(
        "'direction'", "date", "double(went_up)", "up_probability"
    )
    mse = F.avg(F.expr("pow(predicted - outcome, 2)"))
    return (
        ranges_df.union(directions_df)
        .groupBy("forecast", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bars"),
            F.expr("avg(predicted - outcome) AS bias"),
            F.sqrt(mse).alias("root_mean_squared_error"),
            (1 - F.try_divide(mse, F.var_pop("outcome"))).alias("skill"),
        )
    )


def _with_rolling_means(
    bars_df: DataFrame, value_col: str, lookbacks: Sequence[int]
) -> tuple[DataFrame, list[str]]:
    """Add a trailing mean per lookback; return bars with enough history and the feature names."""
    rolling_means = {
        f"mean_{n}": F.avg(value_col).over(company_window().rowsBetween(-n, -1))
        for n in lookbacks
    }
    features_df = bars_df.withColumns(
        {"place": F.row_number().over(company_window()), **rolling_means}
    )
    return features_df.filter(F.col("place") > max(lookbacks)), list(rolling_means)


def _fit_linear_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit OLS from single-pass moments and return the prediction (null without training rows)."""
    columns = [*feature_cols, label_col]
    covariance_exprs = (f"covar_pop({x}, {y})" for x in feature_cols for y in columns)
    moments = train_df.selectExpr(
        "count(*) AS examples",
        f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
        f"array({', '.join(covariance_exprs)}) AS covariances",
    ).first()
    if not moments.examples:
        return F.lit(None).cast("double")
    cov_matrix = np.reshape(moments.covariances, (len(feature_cols), len(columns)))
    weights = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[0]
    return _linear_predictor(
        feature_cols, weights, moments.means[-1] - weights @ moments.means[:-1]
    )


def _fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit an unregularised logistic regression and return the predicted probability.

    Falls back to the positive rate if the label is constant, or 0.5 without training rows.
    """
    labelled_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    with cached(labelled_df):
        (positive_rate,) = labelled_df.agg(F.avg("label")).first()
        if positive_rate in (None, 0, 1):
            return F.lit(0.5 if positive_rate is None else positive_rate)
        model = LogisticRegression(family="binomial", regParam=0, tol=1e-12).fit(
            labelled_df
        )
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(
                feature_cols, model.coefficients.toArray(), model.intercept
            )
        )
    )


def _linear_predictor(
    feature_cols: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (F.col(name) * float(weight) for name, weight in zip(feature_cols, weights))
    return sum(terms, F.lit(float(intercept)))

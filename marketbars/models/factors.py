"""Latent factor model of daily company returns, fitted by alternating least squares (ALS).

The factor matrix has one short row per trading day, so it is shipped in the task closure. In each
iteration, a task fits its companies' exposures and accumulates the normal equations for each day's
factors; only these partial sums are shuffled. Missing returns are skipped, not imputed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.kernels.factors import factor_equations, factor_exposures
from marketbars.operators.rows import distinct_dates
from marketbars.operators.series import collect_series, returns
from marketbars.operators.star import StarSchema
from marketbars.sources.scratch import materialize

# Clip returns beyond this multiple of a company's mean absolute return (mostly stock splits).
_CLIP_THRESHOLD = 6

# Ridge penalties that prevent overfitting on short histories and thinly traded days.
_EXPOSURE_RIDGE = 5.0
_FACTOR_RIDGE = 1.0


@dataclass(frozen=True)
class FactorModel:
    """Uncorrelated factors with unit mean square, in descending order of explained variance."""

    star: StarSchema
    series: DataFrame
    days: np.ndarray
    factors: np.ndarray

    def exposures(self) -> DataFrame:
        """Return each company's exposures (return per unit of factor) and explained variance."""
        exposure_cols = [f"exposure_{i + 1}" for i in range(self.factors.shape[1])]
        fields_ddl = ", ".join(
            f"{name} double" for name in (*exposure_cols, "explained_share")
        )
        kernel = partial(
            factor_exposures,
            days=self.days,
            factors=self.factors,
            ridge=_EXPOSURE_RIDGE,
        )
        fitted_df = self.series.mapInArrow(
            kernel, f"company_id bigint, return_days int, {fields_ddl}"
        )
        with_symbol_df = self.star.with_company(fitted_df, "symbol")
        return with_symbol_df.select(
            "symbol", "return_days", *exposure_cols, "explained_share"
        )

    def daily_factors(self) -> DataFrame:
        """Return the value of each factor on each trading day."""
        columns = {f"factor_{i + 1}": values for i, values in enumerate(self.factors.T)}
        return self.series.sparkSession.createDataFrame(
            pa.table({"date": self.days, **columns})
        )


def fit_factors(
    star: StarSchema,
    count: int = 3,
    min_returns: int = 30,
    tolerance: float = 0.005,
    seed: int = 0,
) -> FactorModel:
    """Fit `count` factors on companies with at least `min_returns` returns and nonzero variance.

    Iteration stops when the relative improvement in explained variance is at most `tolerance`.
    Explained variance is bounded, so termination is guaranteed.
    """
    series_df = materialize(_standardised_series(star, min_returns))
    days = np.array(distinct_dates(series_df, F.explode("date")), dtype="datetime64[D]")
    factors = np.random.default_rng(seed).standard_normal((len(days), count))
    explained, is_improving = 0.0, len(days) > 0
    while is_improving:
        prev_explained = explained
        factors, explained = _update_factors(series_df, days, factors)
        is_improving = explained - prev_explained > tolerance * explained
    return FactorModel(star, series_df, days, _align_factor_signs(series_df, factors))


def _standardised_series(star: StarSchema, min_returns: int) -> DataFrame:
    window = Window.partitionBy("company_id")
    clip_limit = _CLIP_THRESHOLD * F.avg(F.abs("daily_return")).over(window)
    standardised_df = (
        returns(star)
        .withColumn(
            "kept", F.greatest(-clip_limit, F.least(clip_limit, "daily_return"))
        )
        .withColumns(
            {
                "mean": F.avg("kept").over(window),
                "deviation": F.stddev_pop("kept").over(window),
            }
        )
        .filter("deviation > 0")
        .withColumn("value", F.expr("(kept - mean) / deviation"))
    )
    series_df = collect_series(standardised_df, "value", per_company=["deviation"])
    return series_df.filter(F.size("date") >= min_returns)


def _update_factors(
    series_df: DataFrame, days: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one ALS iteration and return the updated factors and their explained sum of squares."""
    rank = factors.shape[1]
    kernel = partial(
        factor_equations, days=days, factors=factors, ridge=_EXPOSURE_RIDGE
    )
    sums_df = (
        series_df.mapInArrow(kernel, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = sums_df.toArrow().sort_by("cell")[1].to_numpy().reshape(len(days), -1)
    gram_matrices = sums[:, :-rank].reshape(-1, rank, rank)
    rhs = sums[:, -rank:]
    solution = np.linalg.solve(
        gram_matrices + _FACTOR_RIDGE * np.eye(rank), rhs[..., None]
    )[..., 0]

    # Any rotation of the factors fits equally well; use the one ordered by explained variance.
    eigvals, eigvecs = np.linalg.eigh(gram_matrices.mean(axis=0))
    components = np.linalg.svd(
        solution @ eigvecs * np.sqrt(eigvals.clip(0)), full_matrices=False
    )[0]
    padded = np.pad(components, [(0, 0), (0, rank - components.shape[1])])
    return padded * np.sqrt(len(days)), float((solution * rhs).sum())


def _align_factor_signs(series_df: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Flip the sign of any factor that moves inversely to the market."""
    returns_df = series_df.select(F.inline(F.arrays_zip("date", "value")))
    market_returns = (
        returns_df.groupBy("date").sum("value").toArrow().sort_by("date")[1].to_numpy()
    )
    return factors * np.where(market_returns @ factors < 0, -1, 1)

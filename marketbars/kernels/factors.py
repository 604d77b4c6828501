"""Per-partition kernels for fitting a factor model to return series."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from marketbars.kernels.series import on_days

_MAX_SERIES_PER_BATCH = 1024


def fit_factor_model(
    series: pa.RecordBatch, days: np.ndarray, factors: np.ndarray, ridge: float
) -> dict[str, np.ndarray]:
    """Fit a ridge regression of each standardised return series on `factors` over its observed days.

    Returns the `exposures`, the `explained` share of variance per series, and the `values` matrix
    and `present` mask used in the fit.
    """
    values, present = on_days(series["date"], series["value"], days)
    n_factors = factors.shape[1]
    grams = (present @ _rowwise_outer_products(factors)).reshape(
        -1, n_factors, n_factors
    ) + ridge * np.eye(n_factors)
    exposures = np.linalg.solve(grams, (values @ factors)[..., None])[..., 0]
    residual_ss = ((values - present * (exposures @ factors.T)) ** 2).sum(axis=1)
    explained = 1 - residual_ss / (values**2).sum(axis=1)
    return {
        "exposures": exposures,
        "explained": explained,
        "values": values,
        "present": present,
    }


def factor_equations(
    batches: Iterable[pa.RecordBatch],
    days: np.ndarray,
    factors: np.ndarray,
    ridge: float,
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the normal equations for each day's factors, as `cell` and `value`."""
    n_factors = factors.shape[1]
    sums = np.zeros((len(days), n_factors * n_factors + n_factors))
    for series in _split_batches(batches):
        fit = fit_factor_model(series, days, factors, ridge)
        sums[:, :-n_factors] += fit["present"].T @ _rowwise_outer_products(
            fit["exposures"]
        )
        sums[:, -n_factors:] += fit["values"].T @ fit["exposures"]
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def factor_exposures(
    batches: Iterable[pa.RecordBatch],
    days: np.ndarray,
    factors: np.ndarray,
    ridge: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each company's day count, factor exposures in return units and explained variance share."""
    for series in _split_batches(batches):
        fit = fit_factor_model(series, days, factors, ridge)
        scaled = fit["exposures"].T * series["deviation"].to_numpy()
        yield pa.record_batch(
            {
                "company_id": series["company_id"],
                "return_days": series["date"].value_lengths(),
                **{
                    f"exposure_{number}": column
                    for number, column in enumerate(scaled, start=1)
                },
                "explained_share": fit["explained"],
            }
        )


def _rowwise_outer_products(rows: np.ndarray) -> np.ndarray:
    return (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_SERIES_PER_BATCH):
            yield batch.slice(start, _MAX_SERIES_PER_BATCH)

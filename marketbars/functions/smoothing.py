"""Exponential smoothing, which is recursive and so cannot be expressed with a window frame."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.kernels.series import smooth


def exponential_moving_average(series: Column | str, alpha: float) -> Column:
    """Return the exponential moving average at each position of a numeric array.

    The average is seeded with the first value, and `alpha` is the weight of each subsequent value.
    """

    @F.arrow_udf("array<double>")
    def ema_udf(batch: pa.Array) -> pa.Array:
        return smooth(batch, alpha)

    return ema_udf(series)

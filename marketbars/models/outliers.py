"""Rank stored bars by how likely they are to be data feed errors.

Each bar is scored on several signals, normalised to its company's baseline. The model is a
histogram of each signal over all bars without invalid values; a bar's score is the sum of its
per-signal surprisals (Goldstein and Dengel, "Histogram-based Outlier Score", 2012). Invalid values
therefore get the maximum surprisal, and no labels are needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.series import company_window
from marketbars.operators.star import StarSchema
from marketbars.schemas import MEASURES, PRICE_COLUMNS
from marketbars.sources.scratch import materialize

_BINS = 64
_BINS_PER_DOUBLING = 4


def _distance_outside_neighbours(value: str, before: str, after: str) -> str:
    """Build SQL for how far a log price lies outside the range of the previous and next prices.

    A feed error deviates from both neighbours; a stock split or real news deviates from only one.
    """
    return f"greatest({value} - greatest({before}, {after}), least({before}, {after}) - {value})"


_HAS_MISSING_VALUES = " OR ".join(f"{name} IS NULL" for name in MEASURES)
_HAS_INVALID_VALUES = f"""least({", ".join(PRICE_COLUMNS)}, volume) <= 0
    OR high_price < greatest(open_price, close_price, low_price)
    OR low_price > least(open_price, close_price)
    OR abs(price_change - (close_price - open_price)) > 0.015
    OR abs(daily_range - (high_price - low_price)) > 0.015"""
_SIGNALS = {
    "close_spike": f"{_distance_outside_neighbours('log_close', 'log_before', 'log_after')} / usual_step",
    "open_spike": f"{_distance_outside_neighbours('ln(open_price)', 'log_before', 'log_close')} / usual_step",
    "wide_range": "(ln(high_price) - ln(low_price)) / usual_step",
    "odd_volume": "4 * abs(ln(volume) - usual_log_volume)",
    "missing_value": f"if({_HAS_MISSING_VALUES}, 1, 0)",
    "impossible_value": f"if({_HAS_INVALID_VALUES}, 1, 0)",
}


def score_bars(star: StarSchema) -> DataFrame:
    """Return each bar's outlier `score` and top contributor (`main_signal`), highest score first.

    A signal adds 3 to the score at a tail probability of 1 in 1,000, and 6 at 1 in a million.
    """
    binned_df = materialize(_binned_signals(star))
    surprisal_exprs = [
        f"struct(array({', '.join(f'{score:.6f}D' for score in bin_scores)})[{name}] AS surprise,"
        f" '{name}' AS signal)"
        for name, bin_scores in zip(_SIGNALS, _fit_surprisal_scores(binned_df))
    ]
    scored_df = binned_df.selectExpr(
        "company_id", "date", f"array({', '.join(surprisal_exprs)}) AS signals"
    )
    score_expr = " + ".join(f"signals[{i}].surprise" for i in range(len(_SIGNALS)))
    return (
        star.with_company(scored_df, "symbol")
        .selectExpr(
            "symbol",
            "date",
            f"{score_expr} AS score",
            "array_max(signals).signal AS main_signal",
        )
        .orderBy(F.desc("score"), "symbol", "date")
    )


def _binned_signals(star: StarSchema) -> DataFrame:
    baseline_window = Window.partitionBy("company_id")
    # Averaging in log space is robust to the outliers being detected. One cent is added to each
    # price change because that is the minimum tick, which matters for low-priced stocks.
    log_step = F.expr(
        "ln(abs(log_close - log_before) + try_divide(0.01, close_price) + 0.001)"
    )
    bin_exprs = (
        f"CAST(least(ceil({_BINS_PER_DOUBLING} * log2(1 + greatest({signal_expr}, 0))), {_BINS - 1})"
        f" AS int) AS {name}"
        for name, signal_expr in _SIGNALS.items()
    )
    return (
        star.histories()
        .selectExpr(
            "company_id", "date", *(f"double({name}) AS {name}" for name in MEASURES)
        )
        .withColumn("log_close", F.log("close_price"))
        .withColumns(
            {
                "log_before": F.lag("log_close").over(company_window()),
                "log_after": F.lead("log_close").over(company_window()),
            }
        )
        .withColumns(
            {
                "usual_step": F.coalesce(
                    F.exp(F.avg(log_step).over(baseline_window)), F.lit(0.01)
                ),
                "usual_log_volume": F.avg(F.log("volume")).over(baseline_window),
            }
        )
        .selectExpr("company_id", "date", *bin_exprs)
    )


def _fit_surprisal_scores(binned_df: DataFrame) -> np.ndarray:
    """For each signal and bin, return -log10 of the fraction of bars in that bin or higher."""
    counts = np.zeros((len(_SIGNALS), _BINS))
    valid_df = binned_df.filter("impossible_value = 0")
    histogram_df = (
        valid_df.select(F.posexplode(F.array(*_SIGNALS))).groupBy("pos", "col").count()
    )
    for signal_index, bin_index, bar_count in histogram_df.collect():
        counts[signal_index, bin_index] = bar_count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    return np.log10(tail_counts[:, :1] / tail_counts)

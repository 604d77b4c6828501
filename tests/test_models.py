"""Validate models against NumPy reference fits, held-out labels and synthetic ground truth."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pandas as pd
import pytest

from marketbars.models import factors, forecast, outliers, sectors, segments
from marketbars.plans import learning, learning_sql
from marketbars.plans.common import FORECAST_CUTOFF
from marketbars.schemas import COMPANY_RESPONSES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_company_response,
    day,
    make_df,
    make_price_history,
    make_star,
    collect_sorted,
    run_sql,
    stored_bar,
)

BAR_KEY = ["symbol", "date"]


def examples(data_dir: str, sql: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the sorted examples, their feature matrix with an intercept, and the training mask."""
    pdf = run_sql(data_dir, sql).order("symbol, date").df()
    features = np.column_stack([np.ones(len(pdf)), pdf.filter(like="mean_")])
    return pdf, features, (pdf.date < pd.Timestamp(FORECAST_CUTOFF)).to_numpy()


def test_range_forecast_matches_least_squares_fit_on_training_set(spark, data_dir):
    pdf, features, train_mask = examples(data_dir, learning_sql.RANGE_EXAMPLES)
    weights = np.linalg.lstsq(features[train_mask], pdf.swing[train_mask], rcond=None)[
        0
    ]
    scored = learning.range_forecast(spark, data_dir).orderBy(BAR_KEY).toPandas()
    assert list(scored.actual_swing) == pytest.approx(list(pdf.swing[~train_mask]))
    assert list(scored.predicted_swing) == pytest.approx(
        list(features[~train_mask] @ weights)
    )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_direction_forecast_matches_logistic_regression_fit_on_training_set(
    spark, data_dir
):
    pdf, features, train_mask = examples(data_dir, learning_sql.DIRECTION_EXAMPLES)
    x_train = features[train_mask]
    y_train = pdf.went_up[train_mask].to_numpy(float)
    weights = np.zeros(3)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train
        weights += np.linalg.solve(hessian, x_train.T @ (y_train - probs))
    expected = 1 / (1 + np.exp(-features[~train_mask] @ weights))
    scored = learning.direction_forecast(spark, data_dir).orderBy(BAR_KEY).toPandas()
    assert list(scored.went_up) == list(pdf.went_up[~train_mask])
    assert list(scored.up_probability) == pytest.approx(list(expected), abs=1e-6)


def test_forecasts_are_neutral_without_training_data(spark):
    star = make_star(spark, {"A": make_price_history(range(10, 35))})
    cutoff = day("2025-01-01")
    assert (
        collect_sorted(forecast.forecast_ranges(star, cutoff), "predicted_swing")
        == [(None,)] * 5
    )
    assert (
        collect_sorted(forecast.forecast_directions(star, cutoff), "up_probability")
        == [(0.5,)] * 20
    )


def test_scorecard_reports_monthly_holdout_metrics_for_both_forecasts(
    spark, sample_dir
):
    forecasts = {
        "direction": learning.direction_forecast,
        "range": learning.range_forecast,
    }
    expected = []
    for name, plan in forecasts.items():
        scored = (
            plan(spark, sample_dir).toDF(*BAR_KEY, "outcome", "predicted").toPandas()
        )
        for month, bars in scored.groupby(
            [date.replace(day=1) for date in scored.date]
        ):
            outcome = bars.outcome.to_numpy(float)
            errors = bars.predicted.to_numpy() - outcome
            mse = np.mean(errors**2)
            metrics = (len(bars), errors.mean(), np.sqrt(mse), 1 - mse / outcome.var())
            expected.append((name, month, *metrics))
    assert_same_rows(
        collect_sorted(learning.forecast_scorecard(spark, sample_dir)), expected
    )


def compute_inertia(points: np.ndarray, clusters: np.ndarray) -> float:
    groups = (points[clusters == cluster] for cluster in set(clusters))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def find_min_inertia(points: np.ndarray, n_init: int = 60) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            clusters = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[clusters == cluster].mean(axis=0) for cluster in set(clusters)]
            )
        inertias.append(compute_inertia(points, clusters))
    return min(inertias)


@pytest.mark.parametrize("data_dir", ["sample", "large_sample"], indirect=True)
def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    clusters_df = learning.company_clusters(spark, data_dir)
    assert_matches_sql(
        clusters_df.drop("cluster"), data_dir, learning_sql.COMPANY_PROFILES
    )
    pdf = clusters_df.toPandas()
    points = pdf[list(segments.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.cluster) == set(range(5))
    assert compute_inertia(points, pdf.cluster.to_numpy()) <= 1.05 * find_min_inertia(
        points
    )


def test_segmentation_converges_on_all_companies_despite_extreme_outliers(
    spark, monkeypatch
):
    points = np.random.default_rng(0).standard_normal((3000, 3))
    points[:1500, 0] += 6
    points[:3] = [[300, 0, 0], [0, -400, 0], [0, 0, 500]]
    profiles = pd.DataFrame(points, columns=segments.FEATURES).assign(
        symbol=range(3000)
    )
    monkeypatch.setattr(
        segments, "company_profiles", lambda star: spark.createDataFrame(profiles)
    )
    clusters = (
        segments.segment_companies(None).orderBy("symbol").toPandas().cluster.to_numpy()
    )

    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).all()
    true_clusters = np.array([2, 3, 4] + [0] * 1497 + [1] * 1500)
    assert compute_inertia(points, clusters) <= compute_inertia(points, true_clusters)


@pytest.mark.parametrize("prices", [[], [5], [5, 5, 9], [5] * 30 + [6, 7, 8, 9]])
def test_segment_count_matches_number_of_distinct_profiles(spark, prices):
    star = make_star(
        spark,
        {f"S{i}": make_price_history([price] * 20) for i, price in enumerate(prices)},
    )
    assert len(set(collect_sorted(segments.segment_companies(star), "cluster"))) == len(
        set(prices)
    )


def test_sector_classifier_meets_holdout_accuracy_threshold(spark, large_sample_dir):
    held_out = (
        learning.sector_classifier(spark, large_sample_dir)
        .where("role = 'test'")
        .toPandas()
    )
    assert len(held_out) >= 100
    assert (held_out.sector == held_out.predicted_sector).mean() >= 0.75


@pytest.mark.parametrize("held_out_label", ["Food", "Never trained on"])
def test_sector_suggestions_ignore_case_and_held_out_labels(spark, held_out_label):
    names = [f"S{i}" for i in range(40)]
    train_symbols = (name for name in names if zlib.crc32(name.encode()) % 5)
    test_symbol = next(name for name in names if not zlib.crc32(name.encode()) % 5)
    cases = [
        (next(train_symbols), "Food", "Bakes bread and cakes.", "Food"),
        (next(train_symbols), "Food", "Sells bread and milk.", "Food"),
        (next(train_symbols), "Tech", "Etches chips and wafers.", "Tech"),
        (test_symbol, held_out_label, "ETCHES CHIPS", "Tech"),
        (next(train_symbols), "None", "unheard " * 5000 + "chips wafers", "Tech"),
        (next(train_symbols), None, "???", "Food"),
    ]
    rows = [
        make_company_response(
            i, "2026-06-01", Symbol=symbol, Sector=sector, Description=text
        )
        for i, (symbol, sector, text, _) in enumerate(cases)
    ]
    suggestions_df = sectors.suggest_sectors(make_df(spark, COMPANY_RESPONSES, rows))
    expected = sorted((symbol, sector) for symbol, *_, sector in cases)
    assert collect_sorted(suggestions_df, "symbol", "predicted_sector") == expected


def make_random_walks(returns: np.ndarray) -> dict[str, dict]:
    closes = 500 * np.cumprod(1 + returns, axis=1)
    return {f"S{i:02d}": make_price_history(list(row)) for i, row in enumerate(closes)}


def test_injected_feed_errors_rank_above_valid_bars(spark):
    bars = make_random_walks(np.random.default_rng(0).normal(0, 0.015, (12, 200)))
    date = list(bars["S00"])[100]
    open_price = float(bars["S00"][date]["open_price"])
    bars["S00"][date] = stored_bar(open_price, 10 * open_price)
    bars["S01"][date]["volume"] *= 1000
    bars["S02"][date]["high_price"] = bars["S02"][date]["low_price"] - 5
    bars["S03"][date]["open_price"] = None

    ranked = outliers.score_bars(make_star(spark, bars)).collect()
    assert len(ranked) == 2400
    assert all(prev.score >= curr.score for prev, curr in itertools.pairwise(ranked))
    top_signals = {
        row.symbol: row.main_signal for row in ranked[:24] if row.date == date
    }
    assert top_signals.pop("S00") in ("close_spike", "wide_range")
    assert top_signals == {
        "S01": "odd_volume",
        "S02": "impossible_value",
        "S03": "missing_value",
    }


def test_true_factors_are_recovered_from_histories_of_different_lengths(spark):
    rng = np.random.default_rng(0)
    true_factors = rng.standard_normal((150, 2))
    exposures = np.column_stack([rng.uniform(0.01, 0.03, 40), rng.normal(0, 0.008, 40)])
    bars = make_random_walks(
        exposures @ true_factors.T + rng.normal(0, 0.003, (40, 150))
    )
    for symbol in list(bars)[::2]:
        bars[symbol] = dict(list(bars[symbol].items())[70:])

    model = factors.fit_factors(make_star(spark, bars), count=2)
    fitted_factors = (
        model.daily_factors()
        .orderBy("date")
        .toPandas()
        .filter(like="factor_")
        .to_numpy()
    )
    residual_variance = np.linalg.lstsq(fitted_factors, true_factors[1:], rcond=None)[
        1
    ] / len(fitted_factors)
    assert residual_variance.max() < 0.1
    fitted_exposures = model.exposures().orderBy("symbol").toPandas()
    assert np.corrcoef(fitted_exposures.exposure_1, exposures[:, 0])[0, 1] > 0.9
    assert fitted_exposures.explained_share.min() > 0.8


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
@pytest.mark.parametrize(
    "plan",
    [
        learning.unusual_bar_scores,
        learning.return_factor_model,
        learning.daily_return_factors,
    ],
)
def test_edge_case_inputs_produce_finite_outputs(spark, data_dir, plan):
    numeric_pdf = plan(spark, data_dir).toPandas().select_dtypes("number")
    assert np.isfinite(numeric_pdf.to_numpy(float)).all()

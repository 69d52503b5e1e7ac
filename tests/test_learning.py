"""Tests for the fitted models, evaluated on held-out dates or against a brute-force search."""

import math
import os
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    utc_timestamp,
    day,
    make_raw_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars import schemas
from tickbars.learning import forecasts, misprints, queries, segments
from tickbars.models.closes import daily_volumes
from tickbars.models.daily_prices import daily_prices
from tickbars.models.queries import read_ticks
from tickbars.models.ticks import current_ticks
from tickbars.operators.frames import create_small_df
from tickbars.sources.dataset import read_table
from tickbars.sources.dataset import read_raw

CUTOFF = queries.TRAINING_CUTOFF


@pytest.fixture(scope="module")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def reference_garch(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    """Return the GARCH(1,1) loss and final volatility for the given parameters."""
    long_run_variance = variance = sum(value**2 for value in returns) / len(returns)
    loss = 0.0
    for value in returns:
        loss += math.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss, math.sqrt(variance)


@pytest.mark.parametrize("dataset", ["data_dir", "large_dir"])
def test_volume_forecast_outperforms_naive_baseline(spark, request, dataset):
    forecast_df = queries.forecast_daily_volume(spark, request.getfixturevalue(dataset))
    actual, naive, predicted = np.log(
        collect_sorted_rows(
            forecast_df, "actual_volume", "naive_volume", "predicted_volume"
        )
    ).T
    assert len(actual) > 200
    assert np.linalg.norm(predicted - actual) <= 0.85 * np.linalg.norm(naive - actual)


def test_volume_forecast_has_no_lookahead_bias(spark, data_dir):
    volumes_df = daily_volumes(read_ticks(spark, data_dir))
    inflation_start = day("04-10")
    inflated_volume = F.col("total_volume") * F.when(
        F.col("trade_date") >= inflation_start, 1000
    ).otherwise(1)
    before, after = (
        collect_sorted_rows(
            forecasts.forecast_volumes(df, CUTOFF).where(
                F.col("trade_date") <= inflation_start
            ),
            "symbol",
            "trade_date",
            "predicted_volume",
        )
        for df in (volumes_df, volumes_df.withColumn("total_volume", inflated_volume))
    )
    assert_same_rows(after, before)


def test_volume_forecast_falls_back_to_naive_without_training_data(spark):
    rows = [("A", day("04-01"), 100), ("A", day("04-03"), 7), ("B", day("04-03"), 1)]
    volumes_df = create_small_df(
        spark, rows, "symbol string, trade_date date, total_volume bigint"
    )
    assert_same_rows(
        collect_sorted_rows(forecasts.forecast_volumes(volumes_df, CUTOFF)),
        [("A", day("04-03"), 7, 100, 100.0)],
    )


def test_direction_model_learns_mean_reversion(spark):
    noisy_closes = np.random.default_rng(1).normal(100, 2, (12, 120)).round(2)
    rows = [
        make_tick(
            f"S{symbol_index}",
            utc_timestamp("01-01 15:00") + timedelta(int(day_offset)),
            close,
        )
        for (symbol_index, day_offset), close in np.ndenumerate(noisy_closes)
    ]
    rows += [
        make_tick("S0", "04-05 16:00", None),
        make_tick("S1", "04-05 16:00", 0),
        make_tick("NEW", "04-07 10:00", 3, open=None),
    ]
    predictions_df = forecasts.predict_directions(
        daily_prices(make_raw_df(spark, rows)), CUTOFF
    )
    metrics = forecasts.score_directions(predictions_df).first()
    assert metrics.accuracy > metrics.majority_accuracy + 0.1
    assert predictions_df.where("went_up IS NULL").count() == 13
    assert (
        predictions_df.where("up_probability BETWEEN 0 AND 1").count()
        == predictions_df.count()
        == 12 * 30 - 1
    )


def test_direction_probabilities_are_calibrated(spark, data_dir):
    metrics = queries.direction_scores(spark, data_dir).first()
    assert metrics.predictions > 200 and metrics.brier_score < 0.26


def test_direction_model_outperforms_constant_baseline_on_injected_noise(
    spark, data_dir
):
    # Add independent synthetic noise to every close, which makes the prices mean-revert.
    noise = "1 + pmod(xxhash64(symbol, timestamp), 1000) / 5000"
    raw_df = read_raw(spark, data_dir).withColumn(
        "close", F.expr(f"round(close * ({noise}), 2)")
    )
    metrics = forecasts.score_directions(
        forecasts.predict_directions(daily_prices(raw_df), CUTOFF)
    ).first()
    assert metrics.accuracy > metrics.majority_accuracy + 0.05
    assert metrics.brier_score < 0.9 * metrics.majority_accuracy * (
        1 - metrics.majority_accuracy
    )


@pytest.mark.parametrize("dataset", ["data_dir", "large_dir"])
def test_segments_are_compact_and_converged(spark, request, dataset):
    rows = collect_sorted_rows(
        queries.segment_symbols(spark, request.getfixturevalue(dataset))
    )
    features = np.array(
        [
            (math.log(close), math.log(tick_count), move)
            for _, close, tick_count, move, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row[-1] for row in rows])
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), assignments].sum()
        <= 0.65 * (features**2).sum()
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_segmentation_handles_fewer_profiles_than_segments(spark, count):
    rows = [(f"S{i}", 5.0, 30, 0.0) for i in range(count)]
    profiles_df = create_small_df(
        spark,
        rows,
        "symbol string, median_close double, tick_count bigint, median_move double",
    )
    assert (
        collect_sorted_rows(segments.with_segments(profiles_df), "segment")
        == [(0,)] * count
    )


@pytest.mark.parametrize(
    ("dataset", "least_area"), [("data_dir", 0.8), ("large_dir", 0.9)]
)
def test_misprint_classifier_meets_minimum_roc_auc(spark, request, dataset, least_area):
    dataset_dir = request.getfixturevalue(dataset)
    scored_df = queries.classify_bad_ticks(spark, dataset_dir)
    holdout_df = read_ticks(spark, dataset_dir).where(
        F.col("tick_at") >= utc_timestamp("04-01 00:00")
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == holdout_df.count()
    bad_scores, good_scores = (
        np.array(collect_sorted_rows(scored_df.where(condition), "score"))
        for condition in ("label", "NOT label")
    )
    assert (
        np.mean((bad_scores > good_scores.T) + (bad_scores == good_scores.T) / 2)
        >= least_area
    )


def test_labels_after_cutoff_do_not_leak_into_training(spark, data_dir):
    ticks_df = read_ticks(spark, data_dir)
    reviews_df = read_table(spark, data_dir, "tick_reviews")
    cutoff = utc_timestamp("04-01 00:00")
    flipped_df = reviews_df.withColumn(
        "is_bad", F.col("is_bad") != (F.col("tick_at") >= cutoff)
    )
    before, after = (
        collect_sorted_rows(
            misprints.score_misprints(ticks_df, df, cutoff),
            "symbol",
            "tick_at",
            "score",
        )
        for df in (reviews_df, flipped_df)
    )
    assert np.allclose([row[2] for row in before], [row[2] for row in after], atol=1e-3)


def test_ticks_without_prices_or_neighbours_are_scored_and_keep_latest_label(spark):
    ticks_df = current_ticks(
        make_raw_df(
            spark,
            [make_tick("A", "04-02 10:00", None), make_tick("B", "04-02 10:00", -1)],
        )
    )
    reviews = [
        (review_id, "A", utc_timestamp("04-02 10:00"), is_bad)
        for review_id, is_bad in enumerate([False, True, None])
    ]
    scored_df = misprints.score_misprints(
        ticks_df,
        create_small_df(spark, reviews, schemas.TICK_REVIEWS),
        utc_timestamp("04-01 00:00"),
    )
    assert collect_sorted_rows(scored_df, "symbol", "label", "score") == [
        ("A", True, 0.5),
        ("B", None, 0.5),
    ]

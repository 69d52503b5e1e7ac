"""Queries that fit models to a dataset. Each function takes `(spark, data_dir)`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickbars.functions.times import utc_midnight
from tickbars.learning import forecasts, misprints, segments, symbol_models
from tickbars.models.closes import daily_volumes
from tickbars.models.queries import (
    current_daily_prices,
    read_daily_closes,
    read_daily_returns,
    read_tick_closes,
    read_ticks,
)
from tickbars.sources.dataset import read_table

# Models are trained on earlier dates and applied to dates on or after this one.
TRAINING_CUTOFF = date(2025, 4, 1)


def fit_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-price trend to each symbol's closes and project it one week ahead."""
    return symbol_models.fit_log_price_trends(read_daily_closes(spark, data_dir))


def fit_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's returns and forecast next-day volatility."""
    return symbol_models.fit_garch_models(read_daily_returns(spark, data_dir))


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each daily volume on or after the cutoff from the symbol's history."""
    return forecasts.forecast_volumes(
        daily_volumes(read_ticks(spark, data_dir)), cutoff
    )


def predict_next_direction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the probability of a higher next close, and the actual outcome, for each bar on or after the cutoff."""
    return forecasts.predict_directions(current_daily_prices(spark, data_dir), cutoff)


def direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate `predict_next_direction` on the holdout period against a majority-class baseline."""
    return forecasts.score_directions(predict_next_direction(spark, data_dir))


def segment_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by price level, activity and volatility."""
    return segments.with_segments(
        segments.build_symbol_profiles(read_tick_closes(spark, data_dir))
    )


def classify_bad_ticks(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the misprint probability of each tick on or after the cutoff, training on reviews of earlier ticks."""
    reviews_df = read_table(spark, data_dir, "tick_reviews")
    return misprints.score_misprints(
        read_ticks(spark, data_dir), reviews_df, utc_midnight(cutoff)
    )

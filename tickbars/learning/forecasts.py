"""Next-day volume and direction forecasts from each symbol's history, using market-wide models.

Both models are trained on dates before a cutoff and evaluated on dates on or after it.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.learning.linear import fit_classifier, fit_regression
from tickbars.models.closes import symbol_date_window
from tickbars.schemas import BAR_KEY
from tickbars.storage.scratch import materialize

# Lookback windows in days. Each feature is the trailing mean log volume minus the long-run mean.
VOLUME_LOOKBACK_DAYS = {"last_day": 1, "last_week": 5, "last_month": 20}

DIRECTION_FEATURES = {
    "intraday_move": "intraday_return_pct",
    "above_average": "close / close_price_7d_avg - 1",
    "last_move": "close / lag(close) {by_date} - 1",
    "weekly_move": "close / lag(close, 5) {by_date} - 1",
    "day_range": "(high_price - low_price) / close",
}


def forecast_volumes(volumes_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual, previous and predicted daily volume for each date on or after `cutoff`.

    The model predicts the deviation of log volume from the symbol's long-run mean, based on recent days.
    """
    log_volume = F.log("total_volume")
    long_run_mean = F.avg(log_volume).over(
        symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    lookback_features = {
        name: F.avg(log_volume).over(symbol_date_window().rowsBetween(-num_days, -1))
        - long_run_mean
        for name, num_days in VOLUME_LOOKBACK_DAYS.items()
    }
    weekday_features = {
        f"weekday_{day}": F.expr(f"int(weekday(trade_date) = {day})")
        for day in range(1, 7)
    }
    feature_cols = [*lookback_features, *weekday_features]
    features_df = materialize(
        volumes_df.withColumns(
            {
                "naive_volume": F.lag("total_volume").over(symbol_date_window()),
                "usual": long_run_mean,
                "surprise": log_volume - long_run_mean,
                **lookback_features,
                **weekday_features,
            }
        ).where("naive_volume IS NOT NULL")
    )
    model = fit_regression(
        features_df.where(F.col("trade_date") < cutoff), feature_cols, "surprise"
    )
    return features_df.where(F.col("trade_date") >= cutoff).select(
        *BAR_KEY,
        F.col("total_volume").alias("actual_volume"),
        "naive_volume",
        F.exp(F.col("usual") + model.value()).alias("predicted_volume"),
    )


def predict_directions(
    prices_df: DataFrame, cutoff: date, clip: float = 0.1
) -> DataFrame:
    """Predict the probability that the symbol's next close is higher, for each fact row on or after `cutoff`.

    `went_up` is the actual outcome, or null if there is no next close yet. Training uses only rows
    whose outcome was known before the cutoff. Features are clipped to limit the effect of bad ticks.
    """
    window = "OVER (PARTITION BY symbol ORDER BY trade_date)"
    feature_exprs = [
        f"least(greatest(coalesce(double({feature.format(by_date=window)}), 0), -{clip}d), {clip}d) AS {name}"
        for name, feature in DIRECTION_FEATURES.items()
    ]
    features_df = materialize(
        prices_df.where("close_price > 0")
        .selectExpr("*", "double(close_price) AS close")
        .withColumn("close_price_7d_avg", F.expr("nullif(close_price_7d_avg, 0)"))
        .selectExpr(
            *BAR_KEY,
            f"lead(trade_date) {window} AS next_date",
            f"lead(close) {window} > close AS went_up",
            *feature_exprs,
        )
    )
    model = fit_classifier(
        features_df.where(F.col("next_date") < cutoff),
        list(DIRECTION_FEATURES),
        "went_up",
    )
    return (
        features_df.where(F.col("trade_date") >= cutoff)
        .withColumn("up_probability", model.probability())
        .selectExpr(
            *BAR_KEY,
            "next_date",
            "up_probability",
            "up_probability > 0.5 AS predicted_up",
            "went_up",
        )
    )


def score_directions(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the prediction count, accuracy, majority-class baseline accuracy and Brier score."""
    return predictions_df.where("went_up IS NOT NULL").selectExpr(
        "count(*) AS predictions",
        "avg(int(predicted_up = went_up)) AS accuracy",
        "greatest(avg(int(went_up)), avg(int(NOT went_up))) AS majority_accuracy",
        "avg(pow(up_probability - int(went_up), 2)) AS brier_score",
    )

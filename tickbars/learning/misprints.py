"""Detection of misprints (bad tick prices) with a classifier trained on analyst reviews."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.learning.linear import fit_classifier
from tickbars.operators.medians import array_median
from tickbars.operators.neighbours import with_neighbours
from tickbars.schemas import TICK_KEY
from tickbars.storage.scratch import materialize

# Distances in log price. A misprint is far from neighbors that are close to each other, or outside
# its own high-low range. After a real price jump, the neighbors on one side remain close to the tick.
DISTANCE_FEATURES = {
    "from_median": "abs(level - median)",
    "from_nearest": "least(abs(level - before[0]), abs(level - after[0]))",
    "across": "abs(before[0] - after[0])",
    "outside_range": "greatest(level - ln(high_price), ln(low_price) - level, 0)",
}

# Distances well below this are ordinary noise and map to feature values near zero.
NOISE_FLOOR = 0.01


def get_latest_tick_labels(reviews_df: DataFrame) -> DataFrame:
    """Return the latest non-null `is_bad` value of each reviewed tick as `label`."""
    return (
        reviews_df.where("is_bad IS NOT NULL")
        .groupBy(*TICK_KEY)
        .agg(F.max_by("is_bad", "review_id").alias("label"))
    )


def _with_neighbor_levels(ticks_df: DataFrame, num_neighbors: int = 3) -> DataFrame:
    """Add each tick's log close as `level`, and its neighbors' log closes as `before` and `after`."""
    log_prices_df = ticks_df.selectExpr(
        *TICK_KEY, "label", "high_price", "low_price", "ln(close_price) AS level"
    )
    return with_neighbours(log_prices_df, "level", num_neighbors, same_day=False)


def _extract_features(neighbors_df: DataFrame) -> DataFrame:
    """Return the key, label and log-scaled `DISTANCE_FEATURES` of each tick. Null distances default to zero."""
    feature_exprs = (
        f"log1p(coalesce({distance}, 0) / {NOISE_FLOOR}d) AS {name}"
        for name, distance in DISTANCE_FEATURES.items()
    )
    return (
        neighbors_df.withColumn(
            "around", F.expr("sort_array(array_compact(concat(before, after)))")
        )
        .withColumn("median", array_median("around"))
        .selectExpr(*TICK_KEY, "label", *feature_exprs)
    )


def score_misprints(
    ticks_df: DataFrame, reviews_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labeled ticks before `cutoff` and return a misprint probability (`score`) for each tick on or after it."""
    is_before_cutoff = F.col("tick_at") < cutoff
    neighbors_df = _with_neighbor_levels(
        ticks_df.join(get_latest_tick_labels(reviews_df), list(TICK_KEY), "left")
    )
    features_df = materialize(
        _extract_features(
            neighbors_df.where(~is_before_cutoff | F.col("label").isNotNull())
        )
    )
    model = fit_classifier(
        features_df.where(is_before_cutoff), list(DISTANCE_FEATURES), "label"
    )
    return features_df.where(~is_before_cutoff).select(
        *TICK_KEY, "label", model.probability().alias("score")
    )

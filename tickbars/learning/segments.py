"""Clustering of symbols into segments by price level, activity and volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.prices import growth_rate
from tickbars.models.ticks import with_trade_date
from tickbars.schemas import BAR_KEY
from tickbars.storage.scratch import materialize

SEGMENT_FEATURES = ("ln(median_close)", "ln(tick_count)", "median_move")


def build_symbol_profiles(closes_df: DataFrame, min_returns: int = 20) -> DataFrame:
    """Aggregate tick closes into each symbol's median daily close, tick count and median absolute return."""
    daily_df = (
        with_trade_date(closes_df)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("ticks"),
            F.max_by("close_price", "tick_at").alias("close"),
        )
        .withColumn("close", F.expr("if(close > 0, double(close), NULL)"))
        .withColumn(
            "previous_close",
            F.expr(
                "lag(close) IGNORE NULLS OVER (PARTITION BY symbol ORDER BY trade_date)"
            ),
        )
        .withColumn("move", F.abs(growth_rate("close", "previous_close")))
    )
    return (
        daily_df.groupBy("symbol")
        .agg(
            F.median("close").alias("median_close"),
            F.sum("ticks").alias("tick_count"),
            F.median("move").alias("median_move"),
            F.count("move").alias("returns"),
        )
        .where(f"returns >= {min_returns}")
        .drop("returns")
    )


def with_segments(
    profiles_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `segment` column by running k-means on `SEGMENT_FEATURES` scaled to unit variance."""
    profiles_df = materialize(profiles_df)
    stddevs = profiles_df.selectExpr(
        *(f"stddev_pop({feature})" for feature in SEGMENT_FEATURES)
    ).first()
    if not any(stddevs):
        return profiles_df.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(
            F.expr(feature) / (stddev or 1.0)
            for feature, stddev in zip(SEGMENT_FEATURES, stddevs)
        )
    )
    features_df = profiles_df.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")

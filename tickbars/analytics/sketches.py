"""Approximate quantiles and distinct counts from mergeable sketches (KLL and HyperLogLog)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.models.ticks import clean_rows, with_trade_date
from tickbars.operators.frames import unpivot_structs

DAILY_SKETCHES_SCHEMA = (
    "trade_date date, row_count bigint, symbols binary, ticks binary"
)

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
HLL_PRECISION_BITS = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence and uses at most 200 KB.
QUANTILE_SKETCH_SIZE = 8000


def estimate_volume_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate tick volume percentiles per symbol and for the whole market (rows with a null symbol).

    Every estimate is an observed volume: the sketch stores 64-bit integers, whereas doubles would round large values.
    """
    ranks = F.array(*(F.lit(percentile / 100) for percentile in percentiles))
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint("volume", QUANTILE_SKETCH_SIZE), ranks
    )
    ticks_with_volume = ticks.where("volume IS NOT NULL")
    aggregated = ticks_with_volume.rollup("symbol").agg(
        F.count("*").alias("tick_count"), quantiles.alias("volumes")
    )
    percentile_structs = [
        F.expr(
            f"struct({percentile} AS percentile, tick_count, volumes[{idx}] AS volume)"
        )
        for idx, percentile in enumerate(percentiles)
    ]
    return unpivot_structs(aggregated, ["symbol"], percentile_structs)


def build_daily_sketches(raw: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of symbols and ticks for each UTC day."""
    # Hash symbols first because the sketch ignores empty strings.
    return (
        with_trade_date(clean_rows(raw))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("symbol"), HLL_PRECISION_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64("symbol", "tick_at"), HLL_PRECISION_BITS).alias(
                "ticks"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbol and tick counts per day, week and month by merging daily sketches."""
    period_starts = {
        "day": "trade_date",
        "week": "trunc(trade_date, 'week')",
        "month": "trunc(trade_date, 'month')",
    }
    period_structs = [
        F.expr(f"struct('{name}' AS period, {start} AS period_start)")
        for name, start in period_starts.items()
    ]
    return (
        unpivot_structs(sketches, ["row_count", "symbols", "ticks"], period_structs)
        .groupBy("period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
            F.hll_sketch_estimate(F.hll_union_agg("ticks")).alias("approx_ticks"),
        )
    )

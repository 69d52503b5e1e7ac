"""Anomaly detection for received ticks: rule violations, stale prices and price spikes."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.prices import as_decimal, sign_of_sum_sql
from tickbars.functions.times import interval_start, utc_date
from tickbars.models.bars import aggregate_daily_bars
from tickbars.models.ticks import with_decimal_prices, with_trade_date
from tickbars.operators.frames import evaluate_once, unpivot_structs
from tickbars.operators.medians import array_median, middle_values_sql
from tickbars.operators.neighbours import CHUNK_DURATION, with_neighbours
from tickbars.schemas import BAR_KEY, TICK_KEY
from tickbars.storage.scratch import materialize

# Each rule must evaluate to null if any input is null, which a plain `a AND b` does not guarantee.
EXPECTATIONS = {
    "high_low": "high_price >= low_price",
    "open_in_range": "int(low_price <= open_price) + int(open_price <= high_price) = 2",
    "close_in_range": "int(low_price <= close_price) + int(close_price <= high_price) = 2",
    "volume_not_negative": "volume >= 0",
    "not_future": "tick_at <= _ingested_at",
}


def evaluate_daily_expectations(
    ticks: DataFrame,
    rules: Mapping[str, str] = EXPECTATIONS,
    max_failure_percent: int = 1,
) -> DataFrame:
    """Count the checked and failing ticks per day and rule, and flag whether the failure rate is acceptable."""
    rule_counts = [
        F.expr(
            f"struct('{name}' AS rule, count({rule}) AS checked, count_if(NOT ({rule})) AS failures)"
        ).alias(name)
        for name, rule in rules.items()
    ]
    daily_counts = with_trade_date(ticks).groupBy("trade_date").agg(*rule_counts)
    return unpivot_structs(
        daily_counts, ["trade_date"], [F.col(name) for name in rules]
    ).withColumn("passed", F.expr(f"failures * 100 <= checked * {max_failure_percent}"))


def _build_price_segments(ticks: DataFrame, chunk: timedelta) -> DataFrame:
    """Group consecutive ticks per symbol and time chunk into segments that are either flat at one `price` or not flat.

    Segment totals are the running totals at the last tick minus those before the first, so only one sort is needed.
    """
    is_flat = (
        "open_price = high_price AND high_price = low_price AND low_price = close_price"
    )
    chunk_window = "OVER (PARTITION BY symbol, chunk ORDER BY tick_at)"
    running_window = (
        "OVER (PARTITION BY symbol, chunk ORDER BY tick_at ROWS UNBOUNDED PRECEDING)"
    )
    offsets = "place - 1 AS ticks, volumes - int(volume IS NOT NULL) AS volumes, traded - coalesce(volume, 0) AS traded"
    return (
        ticks.withColumn("chunk", interval_start("tick_at", chunk))
        .withColumn("price", F.expr(f"if({is_flat}, close_price, NULL)"))
        .withColumn("volume", F.expr("if(price IS NULL, NULL, volume)"))
        .selectExpr(
            "*",
            f"NOT (price <=> lag(price) {chunk_window}) AS changes",
            f"NOT (price <=> lead(price) {chunk_window}) AS will_change",
            f"lead(tick_at) {chunk_window} IS NULL AS closes_chunk",
            f"count(*) {running_window} AS place",
            f"count(volume) {running_window} AS volumes",
            # The running volume across multiple segments may overflow a bigint.
            f"sum(cast(volume AS decimal(19,0))) {running_window} AS traded",
        )
        .selectExpr(
            "*",
            f"last(if(changes OR place = 1, struct(tick_at, {offsets}), NULL), true) {running_window} AS start",
        )
        .where("will_change OR closes_chunk")
        .selectExpr(
            "symbol",
            "chunk",
            "price",
            "start.tick_at AS run_start",
            "tick_at AS run_end",
            "place - start.ticks AS tick_count",
            "if(volumes > start.volumes, bigint(traded - coalesce(start.traded, 0)), NULL) AS total_volume",
            "start.ticks = 0 AS opens_chunk",
            "start.ticks = 0 OR closes_chunk AS at_rim",
        )
    )


def find_stale_price_runs(
    ticks: DataFrame, min_ticks: int = 5, chunk: timedelta = CHUNK_DURATION
) -> DataFrame:
    """Find runs of at least `min_ticks` consecutive ticks per symbol and day whose OHLC prices are all identical.

    Segments are first built within time chunks. Only a chunk's first and last segments can cross its boundaries,
    so only those share a day-level window partition. `CHUNK_DURATION` bounds the partition size of both windows.
    Most segments are a single tick, so those that cannot belong to a run are filtered out before aggregation.
    """
    segments = _build_price_segments(ticks, chunk).where(
        f"at_rim OR (price IS NOT NULL AND tick_count >= {min_ticks})"
    )
    day_window = Window.partitionBy("symbol", "day", "lane").orderBy("run_start")
    continues_run = F.col("opens_chunk") & F.lag("price").over(day_window).eqNullSafe(
        F.col("price")
    )
    next_has_same_price = F.lead("price").over(day_window).eqNullSafe(F.col("price"))
    return (
        segments.withColumns(
            {"day": utc_date("run_start"), "lane": F.expr("if(at_rim, NULL, chunk)")}
        )
        .withColumns(
            {"starts_run": ~continues_run, "next_is_alike": next_has_same_price}
        )
        .where(
            f"price IS NOT NULL AND (tick_count >= {min_ticks} OR next_is_alike OR NOT starts_run)"
        )
        .withColumn("run", F.count_if("starts_run").over(day_window))
        .groupBy("symbol", "day", "lane", "run", "price")
        .agg(
            F.expr("min(run_start) AS run_start"),
            F.expr("max(run_end) AS run_end"),
            F.expr("sum(tick_count) AS tick_count"),
            F.expr("sum(total_volume) AS total_volume"),
        )
        .where(f"tick_count >= {min_ticks}")
        .select(
            "symbol",
            "run_start",
            "run_end",
            as_decimal("price").alias("price"),
            "tick_count",
            "total_volume",
        )
    )


def find_price_spikes(
    closes: DataFrame,
    percent: int = 10,
    radius: int = 5,
    min_neighbours: int = 4,
    chunk: timedelta = CHUNK_DURATION,
) -> DataFrame:
    """Find ticks whose positive close deviates by more than `percent` from the median of their same-day neighbours."""
    middle_values = middle_values_sql("around")
    # The median lies between the neighbours' min and max, so a range check filters out nearly every tick. A
    # double-precision check removes most of the rest, leaving only a few for exact decimal comparison.
    min_close = "array_min(around)"
    max_close = "array_max(around)"
    threshold = f"{percent * 0.999 / 100}d"
    is_candidate = f"close_price > {min_close} * (1 + {threshold}) OR close_price < {max_close} * (1 - {threshold})"
    approx_check = f"abs(close_price - median_close) > median_close * {threshold}"
    upper_sign, lower_sign = (
        sign_of_sum_sql(
            (200, "close_price"), *((-bound_percent, value) for value in middle_values)
        )
        for bound_percent in (100 + percent, 100 - percent)
    )
    exact_check = f"{upper_sign} > 0 OR {lower_sign} < 0"
    return (
        with_neighbours(
            closes.where("close_price > 0"), "close_price", radius, chunk=chunk
        )
        .withColumn("around", F.concat("before", "after"))
        .where(is_candidate)
        .withColumn("around", evaluate_once(F.sort_array(F.array_compact("around"))))
        .withColumn("median_close", array_median("around"))
        .where(
            f"size(around) >= {min_neighbours} AND if({approx_check}, {exact_check}, false)"
        )
        .select(
            *TICK_KEY,
            as_decimal("close_price").alias("close_price"),
            "median_close",
            F.size("around").alias("neighbours"),
        )
    )


def build_bars_excluding(ticks: DataFrame, bad_ticks: DataFrame) -> DataFrame:
    """Build daily bars from the ticks whose key is not in `bad_ticks`, with the excluded count in `misprints`.

    No bar is produced for a day whose ticks are all excluded.
    """
    bad_ticks = materialize(bad_ticks.select(*TICK_KEY))
    excluded_counts = (
        with_trade_date(bad_ticks)
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("misprints"))
    )
    bars = aggregate_daily_bars(ticks.join(bad_ticks, list(TICK_KEY), "anti"))
    return with_decimal_prices(
        bars.join(excluded_counts, list(BAR_KEY), "left").fillna({"misprints": 0})
    )

"""Liquidity metrics: VWAP, volume spikes, intraday volume profiles and sector activity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.times import to_micros, micros_between
from tickbars.models.calendar import filter_regular_session
from tickbars.models.closes import symbol_date_window
from tickbars.models.ticks import with_trade_date
from tickbars.operators.medians import array_median, middle_values_sql
from tickbars.schemas import BAR_KEY


def compute_daily_vwap(ticks: DataFrame) -> DataFrame:
    """Compute daily turnover and typical-price VWAP from ticks with a positive high, low, close and volume."""
    return (
        with_trade_date(
            ticks.where(
                "high_price > 0 AND low_price > 0 AND close_price > 0 AND volume > 0"
            )
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("count(*) AS tick_count"),
            F.expr("sum(volume) AS total_volume"),
            F.expr(
                "sum(double(high_price + low_price + close_price) * volume) / 3 AS turnover"
            ),
        )
        .selectExpr("*", "turnover / total_volume AS vwap")
    )


def find_volume_spikes(
    volumes: DataFrame, factor: int = 3, lookback: int = 20, min_history: int = 10
) -> DataFrame:
    """Return the days with at least `factor` times the median volume of the symbol's previous `lookback` rows."""
    median_low, median_high = (
        f"cast({value} AS decimal(20,0))" for value in middle_values_sql("recent")
    )
    prior_volumes = F.sort_array(
        F.collect_list("total_volume").over(
            symbol_date_window().rowsBetween(-lookback, -1)
        )
    )
    return (
        volumes.withColumn("recent", prior_volumes)
        .where(f"size(recent) >= {min_history}")
        .where(
            f"cast(total_volume AS decimal(20,0)) * 2 >= ({median_low} + {median_high}) * {factor}"
        )
        .select(*BAR_KEY, "total_volume", array_median("recent").alias("usual_volume"))
        .selectExpr("*", "total_volume / usual_volume AS volume_ratio")
    )


def compute_volume_profile(
    ticks: DataFrame,
    calendar: DataFrame,
    slot_duration: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Aggregate each symbol's regular-session volume into time slots measured from each day's session open."""
    symbol_total_sql = "sum(total_volume) OVER (PARTITION BY symbol)"
    return (
        filter_regular_session(ticks.where("volume > 0"), calendar)
        .withColumn("elapsed", micros_between("session_open", "tick_at"))
        .groupBy(
            "symbol", F.expr(f"int(elapsed div {to_micros(slot_duration)}) AS slot")
        )
        .agg(F.count("*").alias("tick_count"), F.sum("volume").alias("total_volume"))
        .selectExpr(
            "*",
            f"total_volume / {symbol_total_sql} AS volume_share",
            f"sum(total_volume) OVER (PARTITION BY symbol ORDER BY slot) / {symbol_total_sql} AS cumulative_share",
        )
    )


def aggregate_sector_activity(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate trading activity by sector, venue and month, with all subtotals; a null dimension means "all".

    Ticks are pre-aggregated by symbol and month to reduce the input to the join and the cube's eight grouping sets.
    """
    traded_filter = "FILTER (WHERE close_price > 0 AND volume > 0)"
    monthly_totals = (
        with_trade_date(ticks)
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS tick_count"),
            F.expr(f"sum(volume) {traded_filter} AS total_volume"),
            F.expr(f"sum(double(close_price) * volume) {traded_filter} AS turnover"),
        )
    )
    return (
        monthly_totals.join(
            listings.select("symbol", "sector", "venue"), "symbol", "left"
        )
        .fillna("unknown", ["sector", "venue"])
        .cube("sector", "venue", "month_start")
        .agg(
            F.expr("count(DISTINCT symbol) AS symbols"),
            F.expr("sum(tick_count) AS tick_count"),
            F.expr("coalesce(sum(total_volume), 0) AS total_volume"),
            F.expr("coalesce(sum(turnover), 0) AS turnover"),
        )
    )

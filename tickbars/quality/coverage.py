"""Completeness checks for ticks: partial sessions, missing sessions and intraday gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.times import interval_start, to_micros, micros_between
from tickbars.models.calendar import filter_regular_session, trading_days
from tickbars.models.ticks import clean_rows, with_trade_date
from tickbars.operators.medians import array_median
from tickbars.schemas import BAR_KEY, TICK_KEY
from tickbars.storage.scratch import materialize


def check_session_completeness(
    raw: DataFrame, calendar: DataFrame, lookback: int = 10
) -> DataFrame:
    """Compare each session's tick count with the median of the previous `lookback` sessions.

    A session is 'missing' if it has no ticks, and 'partial' if it has fewer than half the median.
    """
    daily_counts = (
        with_trade_date(clean_rows(raw).select(*TICK_KEY).distinct())
        .groupBy(*BAR_KEY)
        .count()
        .groupBy("trade_date")
        .agg(F.sum("count").alias("ticks"), F.count("*").alias("symbols"))
    )
    active_date_sql = "if(ticks IS NULL, NULL, trade_date)"
    lookback_window = Window.orderBy("trade_date").rowsBetween(-lookback, -1)
    status = F.expr(
        "CASE WHEN ticks = 0 THEN 'missing' WHEN ticks * 2 < usual_ticks THEN 'partial' ELSE 'ok' END"
    )
    return (
        daily_counts.join(
            trading_days(calendar).withColumn("is_session", F.lit(True)),
            "trade_date",
            "full",
        )
        .withColumn(
            "covered",
            F.expr(
                f"trade_date BETWEEN min({active_date_sql}) OVER () AND max({active_date_sql}) OVER ()"
            ),
        )
        .where("is_session AND covered")
        .fillna(0, ["ticks", "symbols"])
        .withColumn(
            "recent", F.sort_array(F.collect_list("ticks").over(lookback_window))
        )
        .select(
            "trade_date",
            "ticks",
            "symbols",
            array_median("recent").alias("usual_ticks"),
        )
        .withColumn("status", status)
    )


def find_missing_sessions(
    raw: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find runs of consecutive sessions with no rows for a listed symbol, within the table's date range."""
    dates_by_symbol = materialize(
        with_trade_date(clean_rows(raw))
        .groupBy("symbol")
        .agg(F.collect_set("trade_date").alias("days"))
    )
    first_day = dates_by_symbol.select(F.min(F.array_min("days"))).scalar()
    last_day = dates_by_symbol.select(F.max(F.array_max("days"))).scalar()
    sessions = trading_days(calendar).where(
        F.col("trade_date").between(first_day, last_day)
    )
    all_sessions = sessions.select(F.collect_list("trade_date")).scalar()
    session_index = trading_days(calendar).withColumn(
        "session", F.row_number().over(Window.orderBy("trade_date"))
    )
    return (
        listings.join(dates_by_symbol, "symbol", "left")
        .withColumn(
            "absent", F.array_except(all_sessions, F.coalesce("days", F.array()))
        )
        .withColumn("trade_date", F.explode("absent"))
        .where(
            "(listed_on IS NULL OR trade_date >= listed_on) AND (delisted_on IS NULL OR trade_date < delisted_on)"
        )
        .join(F.broadcast(session_index), "trade_date")
        .withColumn(
            "run",
            F.expr(
                "session - row_number() OVER (PARTITION BY symbol ORDER BY session)"
            ),
        )
        .groupBy("symbol", "run")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            F.count("*").alias("sessions"),
        )
        .drop("run")
    )


def find_intraday_gaps(
    raw: DataFrame, calendar: DataFrame, threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find gaps longer than `threshold` between a symbol's consecutive ticks in a regular session.

    Such a gap cannot fit inside a time bucket of width `threshold`, so each bucket is aggregated to its
    first and last tick before the shuffle. This also removes duplicates.
    """
    intervals = (
        filter_regular_session(clean_rows(raw), calendar)
        .groupBy(*BAR_KEY, interval_start("tick_at", threshold))
        .agg(F.min("tick_at").alias("gap_end"), F.max("tick_at").alias("last_tick_at"))
    )
    return (
        intervals.withColumn(
            "gap_start",
            F.lag("last_tick_at").over(Window.partitionBy(*BAR_KEY).orderBy("gap_end")),
        )
        .withColumn("pause", micros_between("gap_start", "gap_end"))
        .where(f"pause > {to_micros(threshold)}")
        .selectExpr(
            "symbol",
            "gap_start",
            "gap_end",
            "trade_date",
            "pause div 1000000 AS gap_seconds",
        )
    )

"""Daily closes, returns and volumes: the base series for most analyses.

Each has at most one row per symbol and day, so per-symbol window partitions stay small regardless of tick volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions.prices import growth_rate
from tickbars.models.ticks import CLOSE_ORDER, clean_rows, with_trade_date
from tickbars.operators.latest import max_row_per_key
from tickbars.schemas import BAR_KEY


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def daily_closes(raw: DataFrame) -> DataFrame:
    """Return the close of each symbol's last tick of the day, keeping only positive closes.

    The current version of the last tick is the day's maximum row by time and then version, so the
    ticks need no prior deduplication and each task shuffles only one row per symbol and day.
    """
    last_ticks = max_row_per_key(
        with_trade_date(clean_rows(raw)), BAR_KEY, ["tick_at", *CLOSE_ORDER]
    )
    return last_ticks.where("close_price > 0").select(*BAR_KEY, "close_price")


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add each symbol's `previous_close`, regardless of date gaps, and the `daily_return` relative to it."""
    return closes.withColumn(
        "previous_close", F.lag("close_price").over(symbol_date_window())
    ).withColumn("daily_return", growth_rate("close_price", "previous_close"))


def close_to_close_returns(closes: DataFrame) -> DataFrame:
    """Return the `daily_return` for every close except each symbol's first."""
    return (
        with_daily_return(closes)
        .where("daily_return IS NOT NULL")
        .select(*BAR_KEY, "daily_return")
    )


def daily_volumes(ticks: DataFrame) -> DataFrame:
    """Return the `total_volume` per symbol and day, keeping only positive totals."""
    totals = (
        with_trade_date(ticks)
        .groupBy(*BAR_KEY)
        .agg(F.sum("volume").alias("total_volume"))
    )
    return totals.where("total_volume > 0")

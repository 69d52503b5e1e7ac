"""Debugging queries that show each transformation step alongside its input, for tracing unexpected values.

Every function takes `(spark, data_dir)` and runs the same code as the models.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.prices import as_decimal, checked_price
from tickbars.functions.text import normalize_symbol
from tickbars.models import bars, history, ticks
from tickbars.models.daily_prices import daily_prices
from tickbars.models.queries import read_ticks
from tickbars.operators.latest import collect_first_values
from tickbars.schemas import (
    BAR_KEY,
    LINEAGE_COLUMNS,
    PRICE_TYPE,
    PRICE_COLUMNS,
    RAW_PRICE_COLUMNS,
    TICK_KEY,
)
from tickbars.sources.dataset import read_raw


def _select_bar_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return bars.daily_ohlc(read_ticks(spark, data_dir)).select(*BAR_KEY, *columns)


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table."""
    return read_raw(spark, data_dir).selectExpr("count(*) AS row_count")


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-null symbol and timestamp."""
    return ticks.drop_null_keys(read_raw(spark, data_dir))


def renamed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with staging column names."""
    return ticks.rename_to_staging(read_raw(spark, data_dir))


def cleaned_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's symbol before and after normalization."""
    return read_raw(spark, data_dir).select(
        F.col("symbol").alias("raw_symbol"), normalize_symbol().alias("symbol")
    )


def tick_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging key (symbol and timestamp) of each raw row."""
    return ticks.clean_rows(read_raw(spark, data_dir)).select(*TICK_KEY)


def rounded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's prices, as received and rounded to nine decimal places."""
    rounded = {
        staged: checked_price(raw)
        for raw, staged in zip(RAW_PRICE_COLUMNS, PRICE_COLUMNS)
    }
    return ticks.with_decimal_prices(
        read_raw(spark, data_dir).select(*RAW_PRICE_COLUMNS).withColumns(rounded)
    )


def tick_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 64-bit volume of every tick version."""
    return ticks.clean_rows(read_raw(spark, data_dir)).select(*TICK_KEY, "volume")


def version_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage columns of every tick version, ranked latest first."""
    return history.tick_versions(read_raw(spark, data_dir)).select(
        *TICK_KEY, *LINEAGE_COLUMNS, "version_rank"
    )


def winning_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of each tick kept by deduplication, with the tick's version count."""
    return ticks.with_decimal_prices(
        history.latest_ticks_with_version_count(read_raw(spark, data_dir))
    )


def trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC trade date of each tick."""
    return ticks.with_trade_date(read_ticks(spark, data_dir)).select(
        *TICK_KEY, "trade_date"
    )


def bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol and trade date of each bar."""
    return _select_bar_columns(spark, data_dir)


def bar_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open of each day's first tick, even if null."""
    return _select_bar_columns(spark, data_dir, "open_price")


def bar_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's maximum high price."""
    return _select_bar_columns(spark, data_dir, "high_price")


def bar_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's minimum low price."""
    return _select_bar_columns(spark, data_dir, "low_price")


def bar_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close of each day's last tick, even if null."""
    return _select_bar_columns(spark, data_dir, "close_price")


def bar_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's total volume, or null if all tick volumes are null."""
    return _select_bar_columns(spark, data_dir, "total_volume")


def bar_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's tick count after deduplication, including ticks with null prices."""
    return _select_bar_columns(spark, data_dir, "tick_count")


def opening_ticks(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Collect the opens of each day's first `count` ticks into `opens`, in time order. The first is the bar's open."""
    dated_ticks = ticks.with_trade_date(read_ticks(spark, data_dir))
    opens = collect_first_values(dated_ticks, BAR_KEY, ["tick_at"], "open_price", count)
    return opens.selectExpr(*BAR_KEY, f"cast(values AS array<{PRICE_TYPE}>) AS opens")


def leading_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two `opening_ticks` as columns. The second is null on a day with a single tick."""
    opens = opening_ticks(spark, data_dir, count=2)
    return opens.selectExpr(
        *BAR_KEY, "get(opens, 0) AS first_open", "get(opens, 1) AS second_open"
    )


def return_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denominator of each bar's return: its open, or null if the open is zero."""
    return bar_opens(spark, data_dir).withColumn(
        "return_base", as_decimal("nullif(open_price, 0)")
    )


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's intraday return with the open and close used to compute it."""
    return _select_bar_columns(
        spark, data_dir, "open_price", "close_price", "intraday_return_pct"
    )


def bar_day_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's epoch day, which the seven-day range window is ordered by."""
    return bar_keys(spark, data_dir).withColumn("epoch_day", F.unix_date("trade_date"))


def average_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and its moving average over seven calendar days, including the current day."""
    return daily_prices(read_raw(spark, data_dir)).select(
        *BAR_KEY, "close_price", "close_price_7d_avg"
    )

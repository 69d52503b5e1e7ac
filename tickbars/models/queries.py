"""Query entry points that run the models on a dataset's raw table. Each function takes `(spark, data_dir)`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickbars.models import bars, closes, history, ticks
from tickbars.models.daily_prices import daily_prices
from tickbars.sources.dataset import read_raw, read_table

QUARTER_START = datetime(2025, 4, 1, tzinfo=UTC)


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol and timestamp, with prices as rounded doubles."""
    return ticks.current_ticks(read_raw(spark, data_dir))


def read_tick_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the key and close price of each tick."""
    return ticks.current_closes(read_raw(spark, data_dir))


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last close of the day, keeping only positive closes."""
    return closes.daily_closes(read_raw(spark, data_dir))


def read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily close-to-close returns for each symbol."""
    return closes.close_to_close_returns(read_daily_closes(spark, data_dir))


def staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed and deduplicated ticks."""
    return ticks.staged_ticks(read_raw(spark, data_dir))


def current_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact rows from the full raw table without persisting them."""
    return daily_prices(read_raw(spark, data_dir))


def daily_prices_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = QUARTER_START
) -> DataFrame:
    """Compute the fact rows as of a point in time. Later loads do not affect the result."""
    return daily_prices(history.snapshot_as_of(read_raw(spark, data_dir), as_of))


def tick_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each tick, ranked latest first, distinguishing revisions from repeats."""
    return history.tick_versions(read_raw(spark, data_dir))


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars restated by late or revised ticks after their first report."""
    return history.bar_restatements(read_raw(spark, data_dir))


def bar_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files of each daily bar."""
    return history.bar_lineage(read_raw(spark, data_dir))


def first_last_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's first three opens and last three closes, for inspecting the bar's open and close."""
    return bars.first_last_prices(read_ticks(spark, data_dir))


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute and hourly bars for charts."""
    return bars.intraday_bars(read_ticks(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly bars with their returns."""
    return bars.period_bars(bars.aggregate_daily_bars(read_ticks(spark, data_dir)))


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's bars for the pre-market, regular and after-hours sessions."""
    return bars.session_bars(
        read_ticks(spark, data_dir), read_table(spark, data_dir, "market_calendar")
    )

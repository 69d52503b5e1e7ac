"""Queries that replay a dataset through the streaming jobs. Each takes `(spark, data_dir)`.

Stored rows are replayed in their original arrival order, and the job is restarted between
batches. The result is read back from the job's tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbars.sources.dataset import read_raw, read_table
from tickbars.storage.scratch import create_scratch_path
from tickbars.streaming.finalized import FinalizedBars
from tickbars.streaming.job import Job, replay_batches, split_by_arrival
from tickbars.streaming.monitors import LoadMonitor, PriceAlerts
from tickbars.streaming.tables import DailyPrices, RawLoader, StagedTicks


def _replay_raw_ticks(job_cls: type[Job], spark: SparkSession, data_dir: str) -> Job:
    batches = split_by_arrival(read_raw(spark, data_dir), "_ingested_at")
    return replay_batches(job_cls, create_scratch_path(spark, "stream"), batches)


def stream_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid landing line exactly once and return the raw table."""
    batches = split_by_arrival(read_table(spark, data_dir, "landing_lines"), "dt")
    return replay_batches(
        RawLoader, create_scratch_path(spark, "stream"), batches
    ).raw.read()


def stream_staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tick table, built by upserting each micro-batch."""
    return _replay_raw_ticks(StagedTicks, spark, data_dir).ticks.read()


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price fact table, updated incrementally for late and revised ticks."""
    return _replay_raw_ticks(DailyPrices, spark, data_dir).prices.read()


def stream_finalized_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars finalized with three days of allowed lateness, each with its late row count."""
    job = _replay_raw_ticks(FinalizedBars, spark, data_dir)
    job.close_days_before()
    return job.bars_with_late_rows()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows in which a symbol's price moved by 5% or more."""
    return _replay_raw_ticks(PriceAlerts, spark, data_dir).alerts()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of invalid rows for each source file."""
    return _replay_raw_ticks(LoadMonitor, spark, data_dir).metrics.read()

"""Data quality tests and audits for a dataset. Each function takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas
from tickbars.models.bars import aggregate_daily_bars
from tickbars.models.queries import read_daily_closes, read_tick_closes, read_ticks
from tickbars.models.ticks import clean_rows, with_decimal_prices
from tickbars.quality import (
    anomalies,
    checks,
    corporate,
    coverage,
    data_tests,
    loads,
    profile,
)
from tickbars.sources.dataset import read_raw, read_table
from tickbars.storage.scratch import create_scratch_path
from tickbars.storage.table import AppendTable


def _read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_calendar")


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and status of all eleven data tests, without raising on failure."""
    return data_tests.build_audit_report(
        data_tests.audited_bars(read_ticks(spark, data_dir))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks and bars that fail a not-null test."""
    return data_tests.find_null_violations(read_ticks(spark, data_dir))


def check_accepted_range(
    spark: SparkSession,
    data_dir: str,
    column: str = "close_price",
    lower: float | None = 0,
    upper: float | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Return staged ticks outside the accepted range (by default, those with a non-positive close)."""
    return with_decimal_prices(
        read_ticks(spark, data_dir).where(
            checks.is_out_of_range(column, lower, upper, inclusive)
        )
    )


def check_unique_key(
    spark: SparkSession, data_dir: str, key: tuple[str, ...] = schemas.TICK_KEY
) -> DataFrame:
    """Return duplicate keys in the raw table, with their `loads` and `variants` counts."""
    cleaned = clean_rows(read_raw(spark, data_dir))
    return checks.summarize_duplicates(
        cleaned, key, loads=["_ingested_at"], variants=schemas.TICK_VALUE_COLUMNS
    )


def check_expression(
    spark: SparkSession, data_dir: str, rule: str = data_tests.HIGH_AT_LEAST_LOW
) -> DataFrame:
    """Return daily bars that violate a SQL rule (by default, `high_price >= low_price`)."""
    bars = with_decimal_prices(aggregate_daily_bars(read_ticks(spark, data_dir)))
    return bars.where(checks.violates_rule(rule)).select(
        *schemas.BAR_KEY, "high_price", "low_price", "tick_count"
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the latest load on the morning of each calendar date."""
    return loads.check_daily_freshness(
        read_raw(spark, data_dir), _read_calendar(spark, data_dir)
    )


def raw_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's row count and the raw table's cumulative row count."""
    return loads.count_rows_by_load(read_raw(spark, data_dir))


def reconcile_landing_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing with raw, flagging files that were never loaded, reloaded or partially loaded."""
    return loads.reconcile_loads(
        read_table(spark, data_dir, "landing_lines"), read_raw(spark, data_dir)
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that the provider sent on each run date."""
    return loads.detect_schema_drift(read_table(spark, data_dir, "landing_lines"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tick arrival delays in days, to help size the window for late-arriving data."""
    return loads.compute_arrival_delays(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, distinct count and numeric range of every raw column."""
    return profile.profile_columns(read_raw(spark, data_dir))


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw symbol variants and flag those with no matching listing."""
    return profile.summarize_symbol_variants(
        read_raw(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def sample_test_dataset(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the full history of 10% of the symbols as a raw table and return a per-symbol summary."""
    raw = read_raw(spark, data_dir)
    selection = profile.sample_symbols(raw)
    sample_table = AppendTable(
        spark, destination or create_scratch_path(spark, "sample"), schemas.RAW_TICKS
    )
    sample_table.replace(profile.filter_to_sampled_symbols(raw, selection))
    return profile.describe_sample(selection, sample_table.read())


def partial_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's tick count with recent sessions to detect incomplete days."""
    return coverage.check_session_completeness(
        read_raw(spark, data_dir), _read_calendar(spark, data_dir)
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session ranges where a listed symbol has no bars, as backfill candidates."""
    listings = read_table(spark, data_dir, "listings")
    return coverage.find_missing_sessions(
        read_raw(spark, data_dir), listings, _read_calendar(spark, data_dir)
    )


def intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes between a symbol's ticks during the regular session."""
    return coverage.find_intraday_gaps(
        read_raw(spark, data_dir), _read_calendar(spark, data_dir)
    )


def tick_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five expectations per day, each allowing up to 1% of ticks to fail."""
    return anomalies.evaluate_daily_expectations(read_ticks(spark, data_dir))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more ticks with the same price and zero range, which indicate a stale feed."""
    return anomalies.find_stale_price_runs(read_ticks(spark, data_dir))


def price_spike_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad ticks, whose close deviates by more than 10% from the median of neighboring ticks."""
    return anomalies.find_price_spikes(read_tick_closes(spark, data_dir))


def bars_without_misprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars excluding price spikes, so that one bad tick cannot set the high or close."""
    return anomalies.build_bars_excluding(
        read_ticks(spark, data_dir), price_spike_ticks(spark, data_dir)
    )


def listing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols that had ticks while unlisted, with dates and counts."""
    return corporate.find_listing_violations(
        read_raw(spark, data_dir), read_table(spark, data_dir, "listings")
    )


def split_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent price jumps unexplained by vendor splits, to help correct the vendor's split records."""
    splits, listings = (
        read_table(spark, data_dir, name) for name in ("vendor_splits", "listings")
    )
    return corporate.find_split_discrepancies(
        read_daily_closes(spark, data_dir),
        corporate.to_corporate_actions(splits),
        listings,
    )


def vendor_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each vendor split record against observed prices."""
    splits = read_table(spark, data_dir, "vendor_splits")
    return corporate.audit_split_register(read_daily_closes(spark, data_dir), splits)

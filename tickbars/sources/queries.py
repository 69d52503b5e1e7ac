"""Queries over a dataset's API responses and landed lines. Each function takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators.frames import repartition_if_small
from tickbars.schemas import RAW_COLUMNS, TICK_FIELDS
from tickbars.sources import records, responses
from tickbars.sources.dataset import read_table
from tickbars.sources.scan import scan_responses


def _read_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify_responses(read_table(spark, data_dir, "api_responses"))


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_lines(
        repartition_if_small(read_table(spark, data_dir, "landing_lines"))
    ).where("reason IS NULL")


def fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per requested symbol and attempt, including symbols that returned nothing."""
    return responses.with_attempt_totals(
        responses.count_by_symbol(_read_classified_responses(spark, data_dir))
    )


def extract_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why attempts failed, which one landed, and whether the market was closed for empty ones."""
    return responses.build_attempt_log(
        _read_classified_responses(spark, data_dir),
        read_table(spark, data_dir, "market_calendar"),
    )


def refused_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts that had no failed requests but are rejected because they contain no records."""
    attempts = responses.summarize_attempts(_read_classified_responses(spark, data_dir))
    return attempts.where("outcome = 'empty'").select(
        "run_date", "attempt", "good_responses"
    )


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record of every 'good' response as the JSON line that would be landed."""
    lines = scan_responses(read_table(spark, data_dir, "api_responses")).lines()
    return lines.select("response_id", "record_index", "line")


def map_provider_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ticks from both response layouts to the common field names, keeping duplicates."""
    return responses.parse_ticks_by_layout(read_table(spark, data_dir, "api_responses"))


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed lines, cast to the raw table's types."""
    return _read_valid_lines(spark, data_dir).select("line_id", "dt", *TICK_FIELDS)


def stamped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid landed lines as raw rows, with their load time and source file."""
    return records.with_lineage(
        _read_valid_lines(spark, data_dir), records.scheduled_load_time()
    ).select(*RAW_COLUMNS)

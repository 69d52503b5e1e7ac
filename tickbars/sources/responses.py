"""Classify provider responses and extract their records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.text import trim_whitespace
from tickbars.operators.totals import with_group_total
from tickbars.sources.layouts import COMPACT_LAYOUT, STANDARD_LAYOUT, Layout
from tickbars.sources.scan import scan_responses
from tickbars.storage.scratch import materialize

MAX_ATTEMPTS = 3


def classify_responses(
    responses: DataFrame, layouts: Sequence[Layout] = (STANDARD_LAYOUT,)
) -> DataFrame:
    """Classify each response using a count-only scan. See `Scan.verdicts`."""
    return scan_responses(responses, layouts, "counts").verdicts()


def parse_ticks_by_layout(
    responses: DataFrame, layouts: Sequence[Layout] = (STANDARD_LAYOUT, COMPACT_LAYOUT)
) -> DataFrame:
    """Parse ticks from all layouts into the common fields. Unknown fields are skipped without being parsed."""
    return scan_responses(responses, layouts, "ticks").ticks(
        ["response_id", "layout", "record_index"]
    )


def _sum_record_counts() -> Column:
    return F.expr("coalesce(sum(record_count), 0) AS records")


def summarize_attempts(classified: DataFrame) -> DataFrame:
    """Return response counts by verdict, the `outcome` and a `landed` flag for each run date and attempt.

    Any bad response marks the attempt 'failed', because a partially landed day would look complete. Otherwise it
    is 'empty' if it has no records, or 'ok'. The first 'ok' attempt within `MAX_ATTEMPTS` is the one that lands.
    """
    attempts = classified.groupBy("run_date", "attempt").agg(
        F.expr("count_if(verdict = 'no_answer') AS no_answers"),
        F.expr("count_if(verdict = 'http_error') AS http_errors"),
        F.expr("count_if(verdict = 'bad_body') AS bad_bodies"),
        F.expr("count_if(verdict = 'good') AS good_responses"),
        _sum_record_counts(),
    )
    outcome = F.expr(
        "CASE WHEN no_answers + http_errors + bad_bodies > 0 THEN 'failed' WHEN records = 0 THEN 'empty' ELSE 'ok' END"
    )
    ok_attempt = F.expr(
        f"if(outcome = 'ok' AND attempt BETWEEN 1 AND {MAX_ATTEMPTS}, attempt, NULL)"
    )
    first_ok_attempt = F.min(ok_attempt).over(Window.partitionBy("run_date"))
    return attempts.withColumn("outcome", outcome).withColumn(
        "landed", first_ok_attempt.eqNullSafe(F.col("attempt"))
    )


def build_attempt_log(classified: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize attempts, using the market calendar to split 'empty' into 'empty_open' and 'empty_closed'."""
    trading_days = calendar.where("session_open IS NOT NULL").selectExpr(
        "cal_date AS run_date", "true AS is_open"
    )
    outcome = F.expr(
        "CASE WHEN outcome <> 'empty' THEN outcome WHEN is_open THEN 'empty_open' ELSE 'empty_closed' END"
    )
    return (
        summarize_attempts(classified)
        .join(trading_days, "run_date", "left")
        .withColumn("outcome", outcome)
        .drop("is_open")
    )


def count_by_symbol(classified: DataFrame) -> DataFrame:
    """Count requests, failures and records per attempt and requested symbol, including zero counts."""
    return classified.groupBy(
        "run_date", "attempt", trim_whitespace("request_symbol").alias("symbol")
    ).agg(
        F.count("*").alias("requests"),
        F.expr("count_if(verdict <> 'good') AS failed_requests"),
        _sum_record_counts(),
    )


def with_attempt_totals(symbol_counts: DataFrame) -> DataFrame:
    """Add `attempt_records`, the attempt's total record count across all symbols."""
    total = F.sum("records").alias("attempt_records")
    return with_group_total(materialize(symbol_counts), ["run_date", "attempt"], total)

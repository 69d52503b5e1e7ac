"""Extract records from provider responses into the landing zone. Each run date is all-or-nothing."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickbars.functions.times import utc_today
from tickbars.sources.landing import LandingZone
from tickbars.sources.layouts import STANDARD_LAYOUT, Layout
from tickbars.sources.responses import MAX_ATTEMPTS, count_by_symbol, summarize_attempts
from tickbars.sources.scan import Scan, scan_responses

log = logging.getLogger(__name__)

# Provider responses, or a scan of them already materialized by the fetch step.
Responses = DataFrame | Scan


class ExtractFailed(RuntimeError):
    """Raised when no attempt returned a complete batch of records."""


@dataclass(frozen=True)
class ExtractResult:
    """The extract result for one run date: the landed attempt and its record count, or an error message."""

    run_date: date
    attempt: int | None = None
    records: int = 0
    problem: str | None = None


@dataclass(frozen=True)
class ExtractReport:
    """The result for each run date, and the landed record counts per requested symbol."""

    dates: list[ExtractResult]
    symbol_counts: DataFrame

    @property
    def landed(self) -> list[date]:
        """The run dates that landed successfully."""
        return [result.run_date for result in self.dates if not result.problem]


def _describe_attempt(attempt: Row) -> str:
    if attempt.outcome == "empty":
        return f"attempt {attempt.attempt} had no records"
    if attempt.outcome == "ok":
        return f"attempt {attempt.attempt} is not among the {MAX_ATTEMPTS} allowed"
    return (
        f"attempt {attempt.attempt} had {attempt.no_answers} timeouts, "
        f"{attempt.http_errors} HTTP errors and {attempt.bad_bodies} bad bodies"
    )


def _get_extract_result(run_date: date, attempts: Iterable[Row]) -> ExtractResult:
    date_attempts = sorted(
        (row for row in attempts if row.run_date == run_date),
        key=lambda row: row.attempt,
    )
    for attempt in date_attempts:
        if attempt.landed:
            return ExtractResult(run_date, attempt.attempt, attempt.records)
    return ExtractResult(
        run_date,
        problem="; ".join(map(_describe_attempt, date_attempts)) or "no responses",
    )


def get_extract_results(
    run_dates: Iterable[date], attempts: Sequence[Row]
) -> list[ExtractResult]:
    """Build the result for each run date from the rows returned by `summarize_attempts`."""
    return [_get_extract_result(run_date, attempts) for run_date in run_dates]


def is_selected_attempt(results: Sequence[ExtractResult]) -> Column:
    """Return a predicate matching the responses from each run date's successful attempt."""
    predicate = F.lit(False)
    for attempt in sorted({result.attempt for result in results if not result.problem}):
        run_dates = [result.run_date for result in results if result.attempt == attempt]
        predicate |= (F.col("attempt") == attempt) & F.col("run_date").isin(run_dates)
    return predicate


def extract_dates(
    landing: LandingZone,
    responses: Responses,
    run_dates: Iterable[date] | None = None,
    layouts: Sequence[Layout] = (STANDARD_LAYOUT,),
) -> ExtractReport:
    """Land the first fully successful attempt for each run date (default: all dates in `responses`).

    Each response body is scanned once to produce the validation results, counts and output lines. A date that fails
    or returns no records keeps its previously landed data and does not block the others.
    """
    if run_dates is not None:
        run_dates = sorted(set(run_dates))
        responses = responses.where(F.col("run_date").isin(run_dates))
    scan = (
        responses
        if isinstance(responses, Scan)
        else scan_responses(responses, layouts).stored()
    )
    attempts = summarize_attempts(scan.verdicts()).collect()
    results = get_extract_results(
        run_dates or sorted({attempt.run_date for attempt in attempts}), attempts
    )

    selected_scan = scan.where(is_selected_attempt(results))
    if any(not result.problem for result in results):
        landing.write(selected_scan.lines().withColumnRenamed("run_date", "dt"))
    for result in results:
        if result.problem:
            log.warning("Nothing landed for %s: %s", result.run_date, result.problem)
        else:
            log.info(
                "Landed %d records for %s from attempt %d",
                result.records,
                result.run_date,
                result.attempt,
            )
    return ExtractReport(results, count_by_symbol(selected_scan.verdicts()))


def extract_day(
    landing: LandingZone,
    responses: Responses,
    run_date: date | None = None,
    layouts: Sequence[Layout] = (STANDARD_LAYOUT,),
) -> ExtractReport:
    """Land one run date (default: today in UTC). Raises `ExtractFailed` if nothing lands."""
    report = extract_dates(landing, responses, [run_date or utc_today()], layouts)
    (result,) = report.dates
    if result.problem:
        raise ExtractFailed(f"{result.run_date}: {result.problem}")
    return report

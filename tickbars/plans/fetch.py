"""Fetch each run date from the provider, retrying until an attempt fully succeeds, for up to three attempts."""

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.times import utc_today
from tickbars.operators.frames import create_small_df, union_all
from tickbars.plans.extract import (
    ExtractFailed,
    ExtractResult,
    is_selected_attempt,
    get_extract_results,
)
from tickbars.sources.provider import Provider, fetch_responses
from tickbars.sources.responses import MAX_ATTEMPTS, summarize_attempts
from tickbars.sources.scan import ScanMode, Scan, scan_responses
from tickbars.storage.scratch import materialize

log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class FetchResult:
    """The materialized `responses` and `scan` of all attempts, and the result for each run date."""

    responses: DataFrame
    scan: Scan
    dates: list[ExtractResult]

    def _outcomes(self) -> DataFrame:
        rows = [
            (result.run_date, result.attempt, result.problem) for result in self.dates
        ]
        return create_small_df(
            self.responses.sparkSession,
            rows,
            "run_date date, good_attempt int, problem string",
        )

    def request_log(self) -> DataFrame:
        """Return each request with its response, validation result, and its run date's `good_attempt` or `problem`."""
        validation_df = self.scan.verdicts().select(
            "attempt", "response_id", "verdict", "record_count"
        )
        requests_df = self.responses.join(
            validation_df, ["attempt", "response_id"]
        ).drop("response_id")
        return requests_df.join(F.broadcast(self._outcomes()), "run_date")

    def ticks(self) -> DataFrame:
        """Return the typed ticks from each run date's successful attempt. Requires a scan that retained ticks."""
        return self.scan.where(is_selected_attempt(self.dates)).ticks(
            ["run_date", "request_symbol"]
        )

    def ticks_and_problems(self) -> DataFrame:
        """Return `ticks` plus one row per failed run date, with only `run_date` and `problem` populated."""
        return union_all(
            [
                self.ticks(),
                self._outcomes().where("problem IS NOT NULL").drop("good_attempt"),
            ]
        )


def fetch_runs(
    symbols_df: DataFrame,
    provider: Provider,
    run_dates: Iterable[date],
    retry_delay: timedelta = RETRY_DELAY,
    keep: ScanMode = "lines",
) -> FetchResult:
    """Fetch all symbols for all run dates in one batch, retrying failed or empty dates up to twice.

    Responses are written directly to shared storage and scanned once, so downstream steps never refetch or rescan them.
    """
    pending_dates = run_dates = sorted(set(run_dates))
    response_dfs, chunk_dfs, attempts = [], [], []
    for attempt_number in range(1, MAX_ATTEMPTS + 1):
        if response_dfs:
            time.sleep(retry_delay.total_seconds())
        response_dfs.append(
            materialize(
                fetch_responses(symbols_df, provider, pending_dates, attempt_number)
            )
        )
        scan = scan_responses(response_dfs[-1], provider.layouts, keep).stored()
        chunk_dfs.append(scan.chunks)
        attempts += summarize_attempts(scan.verdicts()).collect()
        failed_results = [
            result
            for result in get_extract_results(pending_dates, attempts)
            if result.problem
        ]
        for result in failed_results:
            log.warning("Fetching %s: %s", result.run_date, result.problem)
        if not (pending_dates := [result.run_date for result in failed_results]):
            break
    return FetchResult(
        union_all(response_dfs),
        Scan(union_all(chunk_dfs), provider.layouts),
        get_extract_results(run_dates, attempts),
    )


def fetch_ticks(
    symbols_df: DataFrame,
    provider: Provider,
    run_date: date | None = None,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Fetch the provider's latest ticks for all symbols without writing them to the landing zone.

    Raises `ExtractFailed` unless a single attempt returned a valid response for every symbol.
    """
    fetch_result = fetch_runs(
        symbols_df, provider, [run_date or utc_today()], retry_delay, keep="ticks"
    )
    (date_result,) = fetch_result.dates
    if date_result.problem:
        raise ExtractFailed(f"{date_result.run_date}: {date_result.problem}")
    return fetch_result.ticks().drop("run_date")

"""The daily job, with entry points for resuming, backfilling and replaying runs."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tickbars.functions.times import date_range, timestamp_literal, utc_today
from tickbars.plans.build import build_candidate, publish, run_models
from tickbars.plans.extract import ExtractResult, Responses, extract_dates
from tickbars.plans.fetch import fetch_runs
from tickbars.plans.load import (
    FileLoadResult,
    LoadReport,
    queue_loads,
    get_queued_dates,
    commit_load,
    load_dates,
    get_pending_dates,
    prepare_loads,
)
from tickbars.plans.warehouse import Warehouse
from tickbars.quality.data_tests import DataTestResult
from tickbars.sources.layouts import STANDARD_LAYOUT, Layout
from tickbars.sources.provider import Provider

log = logging.getLogger(__name__)

# Called with 'extract' after extraction, 'load' after each loaded date, and 'build' just before publishing.
ProgressCallback = Callable[[str], None]


@dataclass(frozen=True)
class RunDateResult:
    """The result for one run date: rows loaded and the resulting raw row count, or the failed task and its error."""

    run_date: date
    rows: int = 0
    failed_task: str | None = None
    problem: str | None = None
    raw_rows: int | None = None


@dataclass(frozen=True)
class RunReport:
    """The result of a daily run. Includes landed record counts per run date and symbol if the extract step ran."""

    dates: list[RunDateResult]
    verdicts: list[DataTestResult]
    published: bool
    raw_rows: int
    symbol_counts: DataFrame | None = field(default=None, compare=False)

    @property
    def tests_passed(self) -> bool:
        """Whether all data tests passed."""
        return not any(result.failures for result in self.verdicts)

    @property
    def succeeded(self) -> bool:
        """Whether every date was loaded and every test passed."""
        return self.tests_passed and not any(
            result.failed_task for result in self.dates
        )


@dataclass(frozen=True)
class PublishResult:
    """The result for one run date of a gated run, and the state of the published table afterwards."""

    run_date: date
    outcome: str
    candidate_bars: int | None
    failures: int | None
    published_run_date: date | None
    published_bars: int


def _outcomes(
    extract_results: Iterable[ExtractResult],
    loads: Sequence[FileLoadResult],
    raw_row_count: int,
) -> list[RunDateResult]:
    """Build the result for each run date, given the raw table's row count after all `loads`."""
    results = [
        RunDateResult(result.run_date, 0, "extract", result.problem)
        for result in extract_results
        if result.problem
    ]
    running_total = raw_row_count - sum(load.rows for load in loads)
    for load in loads:
        running_total += load.rows
        results.append(
            RunDateResult(
                load.run_date,
                load.rows,
                "load" if load.problem else None,
                load.problem,
                running_total,
            )
        )
        log.info("The raw table has %d rows after %s", running_total, load.run_date)
    return sorted(results, key=lambda result: result.run_date)


def _load_raw(
    warehouse: Warehouse,
    run_dates: Sequence[date],
    loaded_at: datetime | None,
    progress: ProgressCallback,
) -> list[FileLoadResult]:
    loads = prepare_loads(
        warehouse, run_dates, timestamp_literal(loaded_at) if loaded_at else None
    )
    for load in loads:
        commit_load(warehouse, load)
        if not load.problem:
            progress("load")
    return loads


def _build_and_publish(
    warehouse: Warehouse, gate: bool, incremental: bool, progress: ProgressCallback
) -> tuple[list[DataTestResult], bool]:
    candidate = build_candidate(warehouse, incremental=incremental)
    progress("build")
    should_publish = not (gate and candidate.failures)
    if should_publish:
        publish(warehouse, candidate)
    return candidate.verdicts, should_publish


def run_daily(
    warehouse: Warehouse,
    responses: Responses,
    run_dates: Iterable[date] | None = None,
    *,
    layouts: Sequence[Layout] = (STANDARD_LAYOUT,),
    loaded_at: datetime | None = None,
    gate: bool = True,
    incremental: bool = False,
    progress: ProgressCallback = lambda task: None,
) -> RunReport:
    """Extract, load, publish the views, build and test. A failed date adds no rows and does not block the others.

    `layouts` describe the record location and field names in the provider's responses. Live runs pass the
    current time as `loaded_at`, so that corrections from a rerun take precedence; otherwise each date uses its
    scheduled run time. With `gate`, the fact table is replaced only if every test passes. With `incremental`,
    the cost scales with the new loads rather than the full history. Rerunning a date with the same records
    appends duplicates to raw but leaves the fact table unchanged.
    """
    extract_report = extract_dates(warehouse.landing, responses, run_dates, layouts)
    queue_loads(warehouse, extract_report.landed)
    progress("extract")
    loads = _load_raw(warehouse, extract_report.landed, loaded_at, progress)
    raw_row_count = warehouse.raw.read().count()
    date_results = _outcomes(extract_report.dates, loads, raw_row_count)
    return RunReport(
        date_results,
        *_build_and_publish(warehouse, gate, incremental, progress),
        raw_row_count,
        extract_report.symbol_counts,
    )


def run_live(
    warehouse: Warehouse, symbols_df: DataFrame, provider: Provider, **options
) -> RunReport:
    """Fetch today's data for the symbols and call `run_daily` with the current time as the load timestamp."""
    run_date = utc_today()
    responses = fetch_runs(symbols_df, provider, [run_date]).scan
    return run_daily(
        warehouse,
        responses,
        [run_date],
        layouts=provider.layouts,
        loaded_at=datetime.now(UTC),
        **options,
    )


def resume_daily(
    warehouse: Warehouse,
    *,
    loaded_at: datetime | None = None,
    gate: bool = True,
    incremental: bool = False,
    progress: ProgressCallback = lambda task: None,
) -> RunReport:
    """Resume a run that was interrupted after its extract step, using stored data without calling the provider.

    `loaded_at` applies to that run's dates. Older dates missing from raw use their scheduled run time, so that they
    do not override later revisions.
    """
    queued_dates = get_queued_dates(warehouse)
    backlog_dates = [
        day for day in get_pending_dates(warehouse) if day not in queued_dates
    ]
    loads = _load_raw(warehouse, backlog_dates, None, progress) + _load_raw(
        warehouse, queued_dates, loaded_at, progress
    )
    raw_row_count = warehouse.raw.read().count()
    return RunReport(
        _outcomes([], loads, raw_row_count),
        *_build_and_publish(warehouse, gate, incremental, progress),
        raw_row_count,
    )


def run_gated_by_date(
    warehouse: Warehouse, responses: Responses
) -> Iterator[PublishResult]:
    """Process the run dates in order, publishing after each load only if every test passes.

    The source rows of a rejected candidate stay in raw, so publishing resumes once later revisions correct
    them. All dates are landed and parsed in one batch, since neither step depends on their order.
    """
    extract_report = extract_dates(warehouse.landing, responses)
    loads_by_date = {
        load.run_date: load for load in prepare_loads(warehouse, extract_report.landed)
    }
    for day in (result.run_date for result in extract_report.dates):
        candidate = None
        if day not in loads_by_date:
            outcome = "extract_failed"
        else:
            commit_load(warehouse, loads_by_date[day])
            if loads_by_date[day].problem:
                outcome = "load_failed"
            else:
                candidate = build_candidate(warehouse, incremental=True)
                outcome = "tests_failed" if candidate.failures else "published"
        if outcome == "published":
            publish(warehouse, candidate, run_date=str(day), bars=candidate.bars)
        metadata = warehouse.daily_prices.version().notes
        yield PublishResult(
            day,
            outcome,
            candidate and candidate.bars,
            candidate and candidate.failures,
            (
                date.fromisoformat(metadata["run_date"])
                if "run_date" in metadata
                else None
            ),
            metadata.get("bars", 0),
        )


def backfill(
    warehouse: Warehouse,
    responses: Responses,
    first: date,
    last: date,
    layouts: Sequence[Layout] = (STANDARD_LAYOUT,),
) -> list[RunDateResult]:
    """Extract and load an inclusive range of past run dates without running the models."""
    extract_report = extract_dates(
        warehouse.landing, responses, date_range(first, last), layouts
    )
    loads = prepare_loads(warehouse, extract_report.landed)
    commit_load(warehouse, *loads)
    return _outcomes(extract_report.dates, loads, warehouse.raw.read().count())


def replay(
    warehouse: Warehouse,
    first: date = date.min,
    last: date = date.max,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Reload the landed files in a date range with timestamp `loaded_at` (default: now) and rebuild the fact table.

    Replayed rows take precedence over all earlier loads, so the range extends to the latest landed date by
    default. An earlier end date can restore stale ticks that a later file has revised.
    """
    run_dates = [day for day in warehouse.landing.dates() if first <= day <= last]
    report = load_dates(
        warehouse, run_dates, timestamp_literal(loaded_at or datetime.now(UTC))
    )
    run_models(warehouse)
    return report

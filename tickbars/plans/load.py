"""Load landed files into the append-only raw table. Each file is loaded atomically."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.times import utc_today
from tickbars.plans.warehouse import Warehouse
from tickbars.schemas import RAW_COLUMNS
from tickbars.sources.landing import FILE_NAME
from tickbars.sources.records import parse_lines, scheduled_load_time, with_lineage
from tickbars.storage.table import Parts, AppendTable

log = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised when a run date's file is missing or contains an invalid line."""


@dataclass(frozen=True)
class FileLoadResult:
    """The load result for one run date's file: 'loaded' (with a row count), 'rejected', 'missing' or 'skipped'."""

    run_date: date
    action: str
    rows: int = 0
    problem: str | None = None
    parts: Parts = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class LoadReport:
    """The result for each file, and the raw table's row count after the load."""

    files: list[FileLoadResult]
    table_rows: int


def prepare_loads(
    warehouse: Warehouse, run_dates: Iterable[date], loaded_at: Column | None = None
) -> list[FileLoadResult]:
    """Parse and write the run dates' files in a single pass with no shuffle, without committing them.

    Each row is written with its validation error, if any, so validating the files does not reread the tick values.
    """
    run_dates, raw_table = sorted(set(run_dates)), warehouse.raw
    if not run_dates:
        return []
    landed_dates = set(warehouse.landing.dates())
    parsed_df = parse_lines(
        warehouse.landing.read(day for day in run_dates if day in landed_dates)
    )
    lineage_df = with_lineage(
        parsed_df, scheduled_load_time() if loaded_at is None else loaded_at
    )
    validated_df = lineage_df.selectExpr(
        *RAW_COLUMNS, "dt", "reason || coalesce(' in ' || field, '') AS fault"
    )
    parts = raw_table.write_split(validated_df, "dt")
    file_stats_df = (
        raw_table.read(parts, extra_columns="fault string")
        .groupBy("_source_file")
        .agg(F.count("*"), F.count("fault"), F.min("fault"))
    )
    stats_by_file = {name: stats for name, *stats in file_stats_df.collect()}

    def get_load_result(day: date) -> FileLoadResult:
        if day not in landed_dates:
            return FileLoadResult(day, "missing", problem="nothing has landed")
        row_count, error_count, sample_error = stats_by_file.get(
            FILE_NAME.format(day), (0, 0, None)
        )
        if error_count:
            return FileLoadResult(
                day,
                "rejected",
                problem=f"{error_count} of {row_count} lines are invalid, such as {sample_error}",
            )
        return FileLoadResult(
            day,
            "loaded",
            row_count,
            parts={f"{day}-{uuid4().hex}": parts[str(day)]} if row_count else {},
        )

    return [get_load_result(day) for day in run_dates]


def get_queued_dates(warehouse: Warehouse) -> list[date]:
    """Return the dates that a daily run has landed but not yet loaded."""
    return [
        date.fromisoformat(day)
        for day in warehouse.raw.version().notes.get("awaited", [])
    ]


def queue_loads(warehouse: Warehouse, run_dates: Iterable[date]) -> None:
    """Queue newly landed dates for loading. Raw rows alone cannot show that a previously loaded date needs a reload."""
    warehouse.raw.commit(
        {},
        awaited=[
            str(day) for day in sorted({*get_queued_dates(warehouse), *run_dates})
        ],
    )


def commit_load(warehouse: Warehouse, *loads: FileLoadResult) -> None:
    """Atomically commit the prepared loads that passed validation to the raw table."""
    parts = {name: folder for load in loads for name, folder in load.parts.items()}
    loaded_dates = {load.run_date for load in loads if not load.problem}
    if loaded_dates:
        warehouse.raw.commit(
            parts,
            awaited=[
                str(day)
                for day in get_queued_dates(warehouse)
                if day not in loaded_dates
            ],
        )
    for load in loads:
        if load.problem:
            log.warning("Nothing loaded for %s: %s", load.run_date, load.problem)
        else:
            log.info("Loaded %d rows for %s", load.rows, load.run_date)


def load_dates(
    warehouse: Warehouse, run_dates: Iterable[date], loaded_at: Column | None = None
) -> LoadReport:
    """Append each date's file to raw, even if it was loaded before; staging deduplicates the rows.

    A file with any invalid line is rejected without blocking the others. `loaded_at` may reference
    the run date column `dt`, and defaults to that date's scheduled run time.
    """
    loads = prepare_loads(warehouse, run_dates, loaded_at)
    commit_load(warehouse, *loads)
    report = LoadReport(loads, warehouse.raw.read().count())
    log.info("The raw table has %d rows", report.table_rows)
    return report


def load_day(
    warehouse: Warehouse, run_date: date | None = None, loaded_at: Column | None = None
) -> LoadReport:
    """Load one run date (default: today in UTC). Raises `LoadFailed` if its file is missing or rejected."""
    report = load_dates(warehouse, [run_date or utc_today()], loaded_at)
    (load,) = report.files
    if load.problem:
        raise LoadFailed(f"{load.run_date}: {load.problem}")
    return report


def count_rows_by_run_date(
    warehouse: Warehouse, run_dates: Iterable[date]
) -> dict[date, int]:
    """Count the raw rows loaded from each run date's source file."""
    dates_by_file = {FILE_NAME.format(day): day for day in run_dates}
    counts_df = (
        warehouse.raw.read()
        .where(F.col("_source_file").isin(list(dates_by_file)))
        .groupBy("_source_file")
        .count()
    )
    return dict.fromkeys(dates_by_file.values(), 0) | {
        dates_by_file[name]: row_count for name, row_count in counts_df.collect()
    }


def get_pending_dates(warehouse: Warehouse) -> list[date]:
    """Return the landed dates that have no rows in the raw table."""
    return [
        day
        for day, row_count in count_rows_by_run_date(
            warehouse, warehouse.landing.dates()
        ).items()
        if not row_count
    ]


def load_pending_dates(warehouse: Warehouse) -> list[FileLoadResult]:
    """Idempotently load only the pending dates, and return a result for every landed date."""
    loads_by_date = {
        load.run_date: load
        for load in prepare_loads(warehouse, get_pending_dates(warehouse))
    }
    commit_load(warehouse, *loads_by_date.values())
    return [
        loads_by_date.get(day, FileLoadResult(day, "skipped"))
        for day in warehouse.landing.dates()
    ]


def load_valid_lines(
    raw_table: AppendTable,
    quarantine_table: AppendTable,
    lines_df: DataFrame,
    loaded_at: Column,
    batch_id: str | None = None,
) -> None:
    """Append valid lines to `raw_table` and invalid lines to `quarantine_table`, parsing each line once.

    Retrying with the same `batch_id` completes an interrupted load without duplicating rows.
    """
    batch_id = batch_id or uuid4().hex
    tables = {"true": raw_table, "false": quarantine_table}
    pending_tables = {
        valid_flag: table
        for valid_flag, table in tables.items()
        if batch_id not in table.version().parts
    }
    if not pending_tables:
        return
    validated_df = with_lineage(parse_lines(lines_df), loaded_at).withColumns(
        {
            "valid": F.expr("reason IS NULL"),
            "line": F.expr("if(reason IS NULL, NULL, line)"),
        }
    )
    parts = raw_table.write_split(validated_df, "valid")
    for valid_flag, table in pending_tables.items():
        if valid_flag in parts:
            table.commit({batch_id: parts[valid_flag]})

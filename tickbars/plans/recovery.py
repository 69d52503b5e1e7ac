"""Roll back a bad load or a bad published build. Both operations are atomic for readers and delete no files.

A later version can correct a tick but cannot delete one that was sent in error, and a single out-of-range price
fails every build for as long as it is in the raw table. Withdrawing the run date limits the impact to that date.
"""

import logging
from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.prices import unusable_price_sql
from tickbars.models.ticks import drop_null_keys
from tickbars.operators.frames import union_all
from tickbars.plans.load import get_queued_dates
from tickbars.plans.warehouse import Warehouse
from tickbars.schemas import RAW_PRICE_COLUMNS
from tickbars.sources.landing import FILE_NAME
from tickbars.storage.files import Folder
from tickbars.storage.table import HISTORY, WRITE, AppendTable, Version

log = logging.getLogger(__name__)


class RecoveryFailed(RuntimeError):
    """Raised when a step cannot be undone. No changes have been made."""


def find_invalid_price_dates(warehouse: Warehouse) -> list[date]:
    """Return the sorted landed run dates whose raw rows contain a price that makes staging fail."""
    dates_by_file = {
        FILE_NAME.format(run_date): run_date for run_date in warehouse.landing.dates()
    }
    loaded_rows = drop_null_keys(warehouse.raw.read()).where(
        F.col("_source_file").isin(list(dates_by_file))
    )
    files = (
        loaded_rows.where(" OR ".join(map(unusable_price_sql, RAW_PRICE_COLUMNS)))
        .select("_source_file")
        .distinct()
    )
    return sorted(dates_by_file[file_name] for (file_name,) in files.collect())


def withdraw_dates(warehouse: Warehouse, run_dates: Iterable[date]) -> int:
    """Remove the run dates from the landing zone and all their loads from raw, and return the deleted row count.

    A new extract restores the dates, but a catch-up or replay does not. Views reflect the change immediately, and the
    fact table after the next build. Only parts that also contain other rows are rewritten. The raw table's initial
    history is never modified. If interrupted, rerun this function to complete the withdrawal.
    """
    run_dates, raw = set(run_dates), warehouse.raw
    if external_dates := run_dates.intersection(warehouse.landing.foreign_dates()):
        raise RecoveryFailed(
            f"Another tool has landed {min(external_dates)}, and must take its folder back first."
        )
    warehouse.landing.withdraw(run_dates)

    version = raw.version()
    source_files = [FILE_NAME.format(run_date) for run_date in sorted(run_dates)]
    is_withdrawn, origins = F.col("_source_file").isin(source_files), version.notes.get(
        "origins", {}
    )
    deleted_counts = _count_rows_by_part(raw, is_withdrawn)
    affected_parts = {name: version.parts[name] for name in deleted_counts}
    retained_parts = {
        name: folder
        for name, folder in version.parts.items()
        if name not in affected_parts
    }
    retained_rows = raw.read(affected_parts).where(~is_withdrawn.eqNullSafe(True))
    if not retained_rows.isEmpty():
        retained_parts[uuid4().hex] = rewritten_folder = raw.write(retained_rows)["all"]
        origins = origins | {rewritten_folder: list(affected_parts.values())}

    # Store the folders as a list, because live views treat any folder that is a mapping value as a current part.
    withdrawal = {
        "folders": list(affected_parts.values()),
        "files": source_files,
        "rows": sum(deleted_counts.values()),
    }
    withdrawn_folders = [
        path
        for folder in affected_parts.values()
        for path in (folder, *origins.get(folder, ()))
    ]
    raw.commit(
        retained_parts,
        replace=True,
        origins=origins,
        withdrawn=version.notes.get("withdrawn", []) + withdrawn_folders,
        withdrawals=version.notes.get("withdrawals", [])
        + ([withdrawal] if affected_parts else []),
        awaited=[
            str(run_date)
            for run_date in get_queued_dates(warehouse)
            if run_date not in run_dates
        ],
    )
    log.info(
        "Withdrew %d rows of %s",
        sum(deleted_counts.values()),
        ", ".join(map(str, sorted(run_dates))) or "no date",
    )
    return sum(deleted_counts.values())


def _count_rows_by_part(raw: AppendTable, condition: Column) -> dict[str, int]:
    """Count the rows matching `condition` in each loaded part, omitting parts with no matches."""
    parts = {
        name: folder for name, folder in raw.version().parts.items() if name != HISTORY
    }
    if not parts:
        return {}
    # Match folders by path suffix, because Spark may format the root path differently.
    part_names = {
        folder.rpartition(f"/{WRITE}=")[2]: name for name, folder in parts.items()
    }
    suffix = F.regexp_extract("_metadata.file_path", f".*/{WRITE}=(.+)/", 1)
    return {
        part_names[folder]: n
        for folder, n in raw.read(parts)
        .where(condition)
        .groupBy(suffix)
        .count()
        .collect()
    }


def has_withdrawn_rows(warehouse: Warehouse, build: Version) -> bool:
    """Return whether a build may depend on withdrawn rows, so applying new loads alone cannot bring it up to date."""
    return not set(warehouse.raw.version().notes.get("withdrawn", ())).isdisjoint(
        build.notes.get("raw_folders", ())
    )


def get_changed_rows(warehouse: Warehouse, build: Version) -> DataFrame | None:
    """Return a superset of the raw rows added or deleted since a build, or None if they cannot be determined.

    Withdrawn rows are read from their original parts, provided none of those files has expired.
    """
    raw = warehouse.raw
    changes = [raw.read(raw.parts_beyond(build.notes["raw_folders"]))]
    if "withdrawals_seen" not in build.notes:
        return None if has_withdrawn_rows(warehouse, build) else changes[0]
    for withdrawal in raw.version().notes.get("withdrawals", [])[
        build.notes["withdrawals_seen"] :
    ]:
        parts = {folder: folder for folder in withdrawal["folders"]}
        if not all(Folder(raw.spark, folder).names() for folder in parts):
            return None
        changes.append(
            raw.read(parts).where(F.col("_source_file").isin(withdrawal["files"]))
        )
        if changes[-1].count() != withdrawal["rows"]:
            return None
    return union_all(changes)


def roll_back(warehouse: Warehouse) -> None:
    """Restore the previously published build of the fact table. This is a metadata-only operation.

    Each call rolls back one more published build. The raw table and its views are unaffected, and the next publish
    replaces the fact table as usual.
    """
    table = warehouse.daily_prices
    current = table.version()
    previous = table.version_before(_get_original_commit(current))
    if "raw_folders" not in previous.notes:
        raise RecoveryFailed("No earlier build of the fact table was published.")
    if not all(
        Folder(table.spark, folder).names() for folder in previous.parts.values()
    ):
        raise RecoveryFailed("The earlier build of the fact table has been removed.")
    rollback_metadata = {
        "restored": {str(current.number + 1): _get_original_commit(previous)}
    }
    table.commit(previous.parts, replace=True, **previous.notes | rollback_metadata)
    log.info(
        "The fact table shows the build of commit %d again",
        _get_original_commit(previous),
    )


def _get_original_commit(version: Version) -> int:
    """Return the commit number that first published this build: the version's own, unless it is a rollback."""
    return version.notes.get("restored", {}).get(str(version.number), version.number)

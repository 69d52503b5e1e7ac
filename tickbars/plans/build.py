"""Build the fact table from the raw table, run the data tests, and publish it."""

import logging
from dataclasses import dataclass

from tickbars.models.daily_prices import with_average_close
from tickbars.models.ticks import current_ticks
from tickbars.plans.catalog import ViewNames
from tickbars.plans.full_build import build_all_bars
from tickbars.plans.incremental import refresh_daily_prices
from tickbars.plans.recovery import get_changed_rows
from tickbars.plans.warehouse import Warehouse
from tickbars.quality import data_tests
from tickbars.quality.data_tests import DataTestResult
from tickbars.storage.table import Parts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Candidate:
    """A fact table version that has been written and tested but not yet published."""

    parts: Parts
    raw_folders: list[str]
    bars: int
    verdicts: list[DataTestResult]

    @property
    def failures(self) -> int:
        """The total failure count across all data tests."""
        return sum(result.failures for result in self.verdicts)


def run_models(warehouse: Warehouse, names: ViewNames | None = None) -> None:
    """Publish the views, under new `names` if given, and fully rebuild the fact table without running data tests.

    On failure, the previous table version remains published.
    """
    with warehouse.publishing_views(names):
        raw_parts = warehouse.raw.version().parts
        facts_df = with_average_close(build_all_bars(warehouse.raw.read(raw_parts)))
        warehouse.daily_prices.replace(facts_df, raw_folders=list(raw_parts.values()))


def run_data_tests(warehouse: Warehouse) -> list[DataTestResult]:
    """Run all data tests on staging and the published fact table, then raise `DataTestsFailed` if any failed."""
    test_results = data_tests.run_all_tests(
        current_ticks(warehouse.raw.read()), warehouse.daily_prices.read()
    )
    data_tests.require_pass(test_results)
    return test_results


def _update_audited_prices(warehouse: Warehouse, incremental: bool) -> None:
    """Refresh the audited fact table from raw, recording which raw folders and withdrawals it reflects."""
    table = warehouse.audited_prices
    raw_version = warehouse.raw.version()
    raw_df = warehouse.raw.read(raw_version.parts)
    metadata = {
        "raw_folders": list(raw_version.parts.values()),
        "withdrawals_seen": len(raw_version.notes.get("withdrawals", ())),
    }
    changes_df = (
        get_changed_rows(warehouse, table.version())
        if incremental and table.version().number
        else None
    )
    if changes_df is None:
        table.replace(
            with_average_close(build_all_bars(raw_df, data_tests.audited_bars)),
            **metadata
        )
    else:
        refresh_daily_prices(
            table, raw_df, changes_df, data_tests.audited_bars, **metadata
        )


def build_candidate(warehouse: Warehouse, *, incremental: bool = False) -> Candidate:
    """Publish the views, write a candidate fact table and run all data tests, reading the raw values only once.

    With `incremental`, rebuild only the bars affected by loads and withdrawals since the last candidate,
    whether or not it was published. The table and test results match those of a full build.
    Falls back to a one-off full build if the files containing withdrawn rows have expired.
    """
    with warehouse.publishing_views():
        _update_audited_prices(warehouse, incremental)
    version = warehouse.audited_prices.version()
    audited_df = warehouse.audited_prices.read()
    test_results = data_tests.collect_test_results(
        data_tests.build_audit_report(audited_df)
    )
    candidate = Candidate(
        version.parts, version.notes["raw_folders"], audited_df.count(), test_results
    )
    log.info("Built %d bars, with %d test failures", candidate.bars, candidate.failures)
    return candidate


def publish(warehouse: Warehouse, candidate: Candidate, **metadata) -> None:
    """Atomically replace the published fact table with the candidate."""
    warehouse.daily_prices.commit(
        candidate.parts, replace=True, raw_folders=candidate.raw_folders, **metadata
    )

"""Tests for withdrawing loads and rolling back published builds. Records are synthetic, some intentionally invalid."""

from pathlib import Path

import pytest

from tests.support import (
    make_response,
    day,
    write_landing_lines,
    make_raw_df,
    make_record,
    make_responses_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars.cli import main
from tickbars.plans import build, daily
from tickbars.plans.changes import Models, evaluate_model_change
from tickbars.plans.recovery import (
    RecoveryFailed,
    roll_back,
    find_invalid_price_dates,
    withdraw_dates,
)


def collect_closes(warehouse, view="daily_prices") -> list:
    return [
        close
        for (close,) in collect_sorted_rows(warehouse.spark.table(view), "close_price")
    ]


def test_withdrawing_invalid_date_unblocks_builds_and_allows_reload(spark, warehouse):
    write_landing_lines(warehouse, "01-02", make_record("A", "01-02 10:00", 10))
    write_landing_lines(warehouse, "01-03", make_record("A", "01-03 10:00", 1e30))
    with pytest.raises(Exception, match="not a usable price"):
        daily.resume_daily(warehouse)
    assert find_invalid_price_dates(warehouse) == [day("01-03")]
    assert main(["--warehouse", warehouse.root, "withdraw", "--unusable"]) == 0
    assert daily.resume_daily(warehouse).succeeded and collect_closes(warehouse) == [10]

    corrected = make_responses_df(
        spark, [make_response("01-03", make_record("A", "01-03 10:00", 11))]
    )
    assert daily.run_daily(
        warehouse, corrected, incremental=True
    ).succeeded and collect_closes(warehouse) == [10, 11]


def test_withdrawal_removes_rows_from_compacted_part_and_later_builds(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, [make_tick("B", "01-02 10:00", 1)]))
    for close, run_date in enumerate(("01-02", "01-03", "01-06"), 2):
        write_landing_lines(
            warehouse, run_date, make_record("A", f"{run_date} 10:00", close)
        )
    daily.resume_daily(warehouse)
    assert warehouse.raw.compact() == 3
    *_, unaffected_part = warehouse.raw.version().parts.values()

    assert withdraw_dates(warehouse, [day("01-03"), day("02-03")]) == 1
    assert (
        withdraw_dates(warehouse, [day("01-03")]) == withdraw_dates(warehouse, []) == 0
    )
    assert unaffected_part in warehouse.raw.version().parts.values()
    assert collect_closes(warehouse, "daily_ohlc") == [1, 2, 4] and collect_closes(
        warehouse
    ) == [1, 2, 3, 4]
    assert (
        collect_sorted_rows(
            evaluate_model_change(warehouse, Models()).differences(), "change_kind"
        )
        == [("unchanged",)] * 3
    )
    daily.resume_daily(warehouse, incremental=True)
    assert collect_sorted_rows(
        spark.table("daily_prices"), "close_price", "close_price_7d_avg"
    ) == [(1, 1), (2, 2), (4, 3)]


def build_three_month_warehouse(spark, warehouse) -> dict[str, str]:
    """Build and compact a warehouse, and return the parts of its daily prices table.

    The 02-04 load revises one bar, adds another, and is the only source of April data.
    """
    warehouse.raw.append(make_raw_df(spark, [make_tick("A", "01-02 10:00", 1)]))
    write_landing_lines(
        warehouse,
        "02-03",
        make_record("A", "02-03 10:00", 2),
        make_record("B", "02-03 10:00", 7),
    )
    late_records = [
        make_record("A", "02-03 10:00", 0),
        make_record("A", "02-04 10:00", 9),
        make_record("A", "04-10 10:00", 9),
    ]
    write_landing_lines(warehouse, "02-04", *late_records)
    write_landing_lines(warehouse, "02-05", make_record("A", "02-05 10:00", 4))
    write_landing_lines(warehouse, "02-06", make_record("B", "02-06 10:00", 8))
    assert not daily.resume_daily(warehouse, gate=False).tests_passed
    warehouse.raw.compact()
    return warehouse.daily_prices.version().parts


def test_incremental_build_after_withdrawal_rewrites_only_affected_months_and_matches_full_build(
    spark, warehouse
):
    parts_before = build_three_month_warehouse(spark, warehouse)
    withdraw_dates(warehouse, [day("02-04")])
    withdraw_dates(warehouse, [day("02-06")])
    write_landing_lines(warehouse, "02-07", make_record("B", "02-07 10:00", 5))
    report = daily.resume_daily(warehouse, incremental=True)

    parts_after = warehouse.daily_prices.version().parts
    assert (
        parts_after.keys() == {"2025-01-01", "2025-02-01"}
        and parts_after["2025-01-01"] == parts_before["2025-01-01"]
    )
    prices = warehouse.daily_prices.read()
    assert collect_sorted_rows(prices, "close_price", "close_price_7d_avg") == [
        (1, 1),
        (2, 2),
        (4, 3),
        (5, 6),
        (7, 7),
    ]
    assert (
        report.tests_passed
        and report.verdicts == build.build_candidate(warehouse).verdicts
    )
    assert collect_sorted_rows(prices) == collect_sorted_rows(
        warehouse.audited_prices.read(), *prices.columns
    )


@pytest.mark.parametrize("whole_folders", [True, False])
def test_incremental_build_is_correct_after_withdrawn_files_are_deleted(
    spark, warehouse, whole_folders
):
    build_three_month_warehouse(spark, warehouse)
    (compacted_dir,) = (
        folder
        for name, folder in warehouse.raw.version().parts.items()
        if name.startswith("compacted")
    )
    withdraw_dates(warehouse, [day("02-04")])
    if whole_folders:
        warehouse.remove_superseded()
    else:
        for file in Path(compacted_dir).glob("*.parquet"):
            file.unlink()
    assert daily.resume_daily(
        warehouse, incremental=True
    ).tests_passed and collect_closes(warehouse) == [1, 2, 4, 7, 8]


def test_withdrawal_rejects_externally_landed_date(warehouse):
    assert withdraw_dates(warehouse, [day("01-02")]) == 0
    Path(warehouse.landing.root, "dt=2025-01-02").mkdir(parents=True)
    write_landing_lines(warehouse, "01-03", make_record("A", "01-03 10:00"))
    with pytest.raises(RecoveryFailed, match="2025-01-02"):
        withdraw_dates(warehouse, [day("01-02"), day("01-03")])
    assert len(warehouse.landing.dates()) == 2
    assert (
        main(["--warehouse", warehouse.root, "withdraw", "--date", "2025-01-03"]) == 0
    )
    assert warehouse.landing.dates() == [day("01-02")]


def test_rollback_restores_previous_build_but_never_a_reverted_or_removed_one(
    spark, warehouse
):
    def publish(close):
        warehouse.raw.append(make_raw_df(spark, [make_tick("A", "01-02 10:00", close)]))
        build.run_models(warehouse)

    assert main(["--warehouse", warehouse.root, "roll-back"]) == 1
    for close in (1, 2, 3):
        publish(close)
    assert main(["--warehouse", warehouse.root, "roll-back"]) == 0
    assert collect_closes(warehouse) == [2] and collect_closes(
        warehouse, "daily_ohlc"
    ) == [3]
    publish(4)
    for expected in (2, 1):
        roll_back(warehouse)
        assert collect_closes(warehouse) == [expected]
    with pytest.raises(RecoveryFailed, match="No earlier build"):
        roll_back(warehouse)

    assert warehouse.remove_superseded() == [] and collect_closes(warehouse) == [1]
    publish(5)
    warehouse.remove_superseded()
    with pytest.raises(RecoveryFailed, match="has been removed"):
        roll_back(warehouse)
    assert collect_closes(warehouse) == [5]

"""End-to-end tests for the batch jobs. All records are synthetic, and some are intentionally invalid."""

from dataclasses import astuple
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    make_response,
    assert_matches_sql,
    utc_timestamp,
    day,
    expected_rows,
    write_landing_lines,
    make_raw_df,
    make_record,
    make_responses_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars import schemas
from tickbars.operators.frames import create_small_df, union_all
from tickbars.plans import build, daily, load, queries
from tickbars.plans.catalog import DAILY_VIEW, FACT_VIEW, STAGING_VIEW, ViewNames
from tickbars.plans.warehouse import Warehouse
from tickbars.quality.data_tests import DataTestsFailed
from tickbars.sources.records import scheduled_load_time

VALID_RECORD = make_record("A", "01-02 10:00", 10)
INVERTED_RANGE_RECORD = make_record("A", "01-03 10:00", 10, high=9)
CORRECTED_RECORD = make_record("A", "01-03 10:00", 12)


def collect_closes(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.daily_prices.read(), "trade_date", "close_price", "close_price_7d_avg"
    )


def test_invalid_line_rejects_only_its_own_file(warehouse):
    write_landing_lines(warehouse, "01-02", VALID_RECORD, "", VALID_RECORD)
    write_landing_lines(warehouse, "01-03", VALID_RECORD, {"volume": 1.5})
    write_landing_lines(warehouse, "01-04", " ")
    report = load.load_dates(
        warehouse, [day(f"01-0{day_of_month}") for day_of_month in (2, 3, 4, 5)]
    )
    assert [(file.action, file.rows) for file in report.files] == [
        ("loaded", 2),
        ("rejected", 0),
        ("loaded", 0),
        ("missing", 0),
    ]
    assert (
        report.files[1].problem
        == "1 of 2 lines are invalid, such as bad_value in volume"
    )
    assert report.table_rows == 2
    lineage = utc_timestamp("01-03 06:00"), "dt=2025-01-02/ticks_2025-01-02.jsonl"
    assert (
        collect_sorted_rows(warehouse.raw.read(), *schemas.LINEAGE_COLUMNS)
        == [lineage] * 2
    )


def test_loads_externally_written_landing_file(warehouse):
    partition_dir = Path(warehouse.landing.root, "dt=2025-01-02")
    partition_dir.mkdir(parents=True)
    (partition_dir / "ticks_2025-01-02.jsonl").write_bytes(
        b'{"symbol": "A"}\r\n\r\n{"symbol": "B"}'
    )
    assert load.load_day(warehouse, day("01-02")).table_rows == 2


def test_embedded_newline_does_not_split_record(warehouse):
    write_landing_lines(warehouse, "01-02", '{"symbol":\n"A"}')
    assert load.load_day(warehouse, day("01-02")).table_rows == 1


def test_loading_missing_day_fails(warehouse):
    with pytest.raises(load.LoadFailed, match="nothing has landed"):
        load.load_day(warehouse)


def test_load_pending_dates_is_idempotent(warehouse):
    write_landing_lines(warehouse, "01-02", VALID_RECORD)
    load.load_day(warehouse, day("01-02"))
    write_landing_lines(warehouse, "01-03", VALID_RECORD)
    assert [file.action for file in load.load_pending_dates(warehouse)] == [
        "skipped",
        "loaded",
    ]
    assert [file.action for file in load.load_pending_dates(warehouse)] == [
        "skipped",
        "skipped",
    ]
    assert warehouse.raw.read().count() == 2


def test_quarantines_only_invalid_lines(spark, warehouse):
    rows = [
        (1, day("01-02"), '{"symbol": "A"}'),
        (2, day("01-02"), "["),
        (3, day("01-02"), ""),
    ]
    lines_df = create_small_df(spark, rows, schemas.LANDING_LINES)
    for _ in range(2):
        load.load_valid_lines(
            warehouse.raw, warehouse.quarantine, lines_df, scheduled_load_time(), "once"
        )
    assert collect_sorted_rows(warehouse.raw.read(), "symbol", "_ingested_at") == [
        ("A", utc_timestamp("01-03 06:00"))
    ]
    assert collect_sorted_rows(warehouse.quarantine.read()) == [
        (2, day("01-02"), "not_object", None, "[")
    ]


def test_views_reflect_later_loads_and_rebuilds(spark, warehouse):
    warehouse.publish_views()
    write_landing_lines(warehouse, "01-02", VALID_RECORD)
    load.load_day(warehouse, day("01-02"))
    assert [
        spark.table(view).count() for view in (STAGING_VIEW, DAILY_VIEW, FACT_VIEW)
    ] == [1, 1, 0]
    build.run_models(warehouse)
    assert spark.sql(f"SELECT close_price_7d_avg FROM {FACT_VIEW}").first()[0] == 10


@pytest.mark.parametrize("to_catalog", [False, True])
def test_views_show_committed_loads_across_sessions(spark, warehouse, to_catalog):
    view_names = ViewNames("some_ticks", "some_bars", "some_facts", "some_rows")
    reader_session = spark.newSession()
    Warehouse(spark.newSession(), warehouse.root).publish_views(
        view_names, to_catalog=to_catalog
    )
    if not to_catalog:
        Warehouse(reader_session, warehouse.root).attach_views()

    def count_view_rows() -> list[int]:
        return [reader_session.table(name).count() for name in view_names]

    assert count_view_rows() == [0, 0, 0, 0]
    for run_date in ("01-02", "01-03", "01-04", "01-05"):
        write_landing_lines(
            warehouse,
            run_date,
            make_record("A", f"{run_date} 10:00"),
            make_record("A", f"{run_date} 11:00"),
        )
    *initial_loads, pending_load = load.prepare_loads(
        warehouse, warehouse.landing.dates()
    )
    load.commit_load(warehouse, *initial_loads)
    assert warehouse.raw.compact() == 2
    assert count_view_rows() == [6, 3, 0, 6]
    load.commit_load(warehouse, pending_load)
    assert count_view_rows() == [8, 4, 0, 8]
    assert view_names.staging in str(
        reader_session.table(view_names.daily)._jdf.queryExecution().analyzed()
    )


def test_new_session_sees_fresh_views_and_stale_fact_table(spark, data_dir):
    result_df = queries.publish_sql_models(spark, data_dir)
    bars_df = result_df.select(
        "symbol", "trade_date", "staged_ticks", "view_close", "view_volume"
    )
    assert_matches_sql(bars_df, data_dir, "view_bars_after_load")
    fact_rows = collect_sorted_rows(
        result_df.where("in_fact"), "symbol", "trade_date", "fact_close", "fact_volume"
    )
    assert fact_rows == expected_rows(
        data_dir, "bars", "symbol", "trade_date", "close_price", "total_volume"
    )


def test_superseded_folders_lists_only_unreferenced_folders(spark, warehouse):
    responses_df = make_responses_df(spark, [make_response("01-02", VALID_RECORD)])
    daily.run_daily(warehouse, responses_df)
    assert warehouse.superseded_folders() == []
    old_parts = {
        *warehouse.daily_prices.version().parts.values(),
        *warehouse.landing.versions.version().parts.values(),
    }
    daily.run_daily(warehouse, responses_df)
    assert warehouse.superseded_folders() == sorted(
        str(Path(part).parent) for part in old_parts
    )


def test_incremental_build_is_noop_after_compaction(spark, warehouse):
    for day_of_month in range(2, 5):
        warehouse.raw.append(
            make_raw_df(spark, [make_tick("A", f"01-0{day_of_month} 10:00")])
        )
    parts_before = build.build_candidate(warehouse).parts
    assert warehouse.raw.compact() == 2
    assert build.build_candidate(warehouse, incremental=True).parts == parts_before


def test_failed_rebuild_preserves_previous_table(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, [make_tick("A", "01-02 10:00", 10)]))
    build.run_models(warehouse)
    warehouse.raw.append(
        make_raw_df(spark, [make_tick("A", "01-03 10:00", float("nan"))])
    )
    with pytest.raises(PySparkException):
        build.run_models(warehouse)
    assert collect_closes(warehouse) == [(day("01-02"), 10, 10)]


def test_all_data_tests_run_before_raising(spark, warehouse):
    warehouse.raw.append(
        make_raw_df(
            spark,
            [make_tick("A", "01-02 10:00", 0), make_tick("A", "01-02 11:00", None)],
        )
    )
    build.run_models(warehouse)
    warehouse.daily_prices.replace(union_all([warehouse.daily_prices.read()] * 3))
    with pytest.raises(DataTestsFailed) as exc_info:
        build.run_data_tests(warehouse)
    assert len(exc_info.value.verdicts) == 11
    assert {
        (result.model, result.test_name): result.failures
        for result in exc_info.value.verdicts
        if result.failures
    } == {
        ("staging", "close_not_null"): 1,
        ("staging", "close_positive"): 1,
        ("fact", "close_not_null"): 3,
        ("fact", "key_unique"): 1,
    }


def test_rerun_appends_to_raw_and_leaves_facts_unchanged(spark, warehouse):
    responses_df = make_responses_df(
        spark,
        [
            make_response("01-02", VALID_RECORD),
            make_response("01-03", CORRECTED_RECORD),
        ],
    )
    for run_count in (1, 2):
        report = daily.run_daily(warehouse, responses_df)
        assert report.succeeded and report.published
        assert warehouse.raw.read().count() == 2 * run_count
        assert collect_closes(warehouse) == [
            (day("01-02"), 10, 10),
            (day("01-03"), 12, 11),
        ]


def test_reports_failed_task_for_each_date(spark, warehouse):
    responses = [
        make_response("01-02", VALID_RECORD, status=500),
        make_response("01-03", {"new": 1}),
        make_response("01-04", VALID_RECORD),
    ]
    report = daily.run_daily(warehouse, make_responses_df(spark, responses))
    assert [(outcome.failed_task, outcome.rows) for outcome in report.dates] == [
        ("extract", 0),
        ("load", 0),
        (None, 1),
    ]
    assert [outcome.raw_rows for outcome in report.dates] == [None, 0, 1]
    assert report.tests_passed and not report.succeeded


def test_quality_gate_blocks_publishing_until_data_is_corrected(spark, warehouse):
    responses = [
        make_response("01-02", VALID_RECORD),
        make_response("01-03", INVERTED_RANGE_RECORD),
        make_response("01-04"),
        make_response("01-05", 1),
        make_response("01-06", CORRECTED_RECORD),
    ]
    outcomes = []
    for publication in daily.run_gated_by_date(
        warehouse, make_responses_df(spark, responses)
    ):
        outcomes.append(astuple(publication)[1:])
        assert (
            len(collect_closes(Warehouse(spark, warehouse.root)))
            == publication.published_bars
        )
    assert outcomes == [
        ("published", 1, 0, day("01-02"), 1),
        ("tests_failed", 2, 1, day("01-02"), 1),
        ("extract_failed", None, None, day("01-02"), 1),
        ("load_failed", None, None, day("01-02"), 1),
        ("published", 2, 0, day("01-06"), 2),
    ]


@pytest.mark.parametrize("gate", [True, False])
def test_data_test_failure_fails_run_with_or_without_quality_gate(
    spark, warehouse, gate
):
    report = daily.run_daily(
        warehouse,
        make_responses_df(spark, [make_response("01-03", INVERTED_RANGE_RECORD)]),
        gate=gate,
    )
    assert not report.succeeded
    assert report.published == (not gate) == bool(collect_closes(warehouse))


@pytest.mark.parametrize(
    ("stop", "raw_rows"), [("extract", 0), ("load", 2), ("build", 3)]
)
def test_interrupted_run_exposes_no_partial_writes_and_resumes(
    spark, warehouse, stop, raw_rows
):
    def interrupt_at_task(task):
        if task == stop:
            raise KeyboardInterrupt

    responses_df = make_responses_df(
        spark,
        [
            make_response("01-02", VALID_RECORD, VALID_RECORD),
            make_response("01-03", CORRECTED_RECORD),
        ],
    )
    with pytest.raises(KeyboardInterrupt):
        daily.run_daily(warehouse, responses_df, progress=interrupt_at_task)
    restarted = Warehouse(spark, warehouse.root)
    assert (restarted.raw.read().count(), collect_closes(restarted)) == (raw_rows, [])
    assert daily.resume_daily(restarted).succeeded
    assert (restarted.raw.read().count(), collect_closes(restarted)) == (
        3,
        [(day("01-02"), 10, 10), (day("01-03"), 12, 11)],
    )


def test_interrupted_rerun_resumes_when_date_is_already_in_raw(spark, warehouse):
    def interrupt(task):
        raise KeyboardInterrupt

    daily.run_daily(
        warehouse, make_responses_df(spark, [make_response("01-02", VALID_RECORD)])
    )
    with pytest.raises(KeyboardInterrupt):
        daily.run_daily(
            warehouse,
            make_responses_df(
                spark, [make_response("01-02", VALID_RECORD, CORRECTED_RECORD)]
            ),
            progress=interrupt,
        )
    for _ in range(2):
        daily.resume_daily(Warehouse(spark, warehouse.root))
        assert (warehouse.raw.read().count(), len(collect_closes(warehouse))) == (3, 2)


def test_run_resumes_after_crash_between_landing_and_load(warehouse):
    write_landing_lines(warehouse, "01-02", VALID_RECORD)
    assert daily.resume_daily(warehouse).succeeded
    assert collect_closes(warehouse) == [(day("01-02"), 10, 10)]


def test_incremental_runs_match_full_runs_across_gate_failure_and_recovery(
    spark, warehouse, tmp_path
):
    full_warehouse = Warehouse(spark, str(tmp_path / "full"))
    daily_batches = [
        ("01-02", VALID_RECORD, make_record("B", "03-10 10:00", 5)),
        ("01-03", INVERTED_RANGE_RECORD, make_record("A", "01-03 09:00", 0, high=1)),
        ("01-04", make_record("A", "01-03 09:00", 11)),
        ("01-05", {}),
    ]
    publish_history = []
    for run_date, *records in daily_batches:
        responses_df = make_responses_df(spark, [make_response(run_date, *records)])
        report = daily.run_daily(
            Warehouse(spark, warehouse.root), responses_df, incremental=True
        )
        assert report == daily.run_daily(full_warehouse, responses_df)
        assert collect_sorted_rows(
            warehouse.daily_prices.read()
        ) == collect_sorted_rows(full_warehouse.daily_prices.read())
        publish_history.append(
            (report.published, warehouse.daily_prices.version().parts["2025-03-01"])
        )
    unchanged_partition = publish_history[0][1]
    assert publish_history == [
        (passed, unchanged_partition) for passed in (True, False, True, True)
    ]


def test_backfill_respects_date_range_and_does_not_override_later_revisions(
    spark, warehouse
):
    write_landing_lines(warehouse, "01-09", CORRECTED_RECORD)
    load.load_day(warehouse, day("01-09"))
    responses_df = make_responses_df(
        spark,
        [
            make_response("01-02", VALID_RECORD),
            make_response("01-03", INVERTED_RANGE_RECORD),
            make_response("01-05", VALID_RECORD),
        ],
    )
    outcomes = daily.backfill(warehouse, responses_df, day("01-03"), day("01-04"))
    assert [(outcome.run_date.day, outcome.failed_task) for outcome in outcomes] == [
        (3, None),
        (4, "extract"),
    ]
    assert collect_closes(warehouse) == []
    build.run_models(warehouse)
    assert collect_closes(warehouse) == [(day("01-03"), 12, 12)]


def test_replay_overrides_earlier_loads_and_prefers_latest_file(spark, warehouse):
    warehouse.raw.append(
        make_raw_df(spark, [make_tick("A", "01-03 10:00", 99, loaded="02-01 06:00")])
    )
    lines_by_date = {
        "01-02": VALID_RECORD,
        "01-03": make_record("A", "01-03 10:00", 50),
        "01-04": CORRECTED_RECORD,
        "01-05": "[",
    }
    for run_date, line in lines_by_date.items():
        write_landing_lines(warehouse, run_date, line)
    report = daily.replay(
        warehouse, first=day("01-03"), loaded_at=utc_timestamp("06-01 00:00")
    )
    assert [file.action for file in report.files] == ["loaded", "loaded", "rejected"]
    assert collect_closes(warehouse) == [(day("01-03"), 12, 12)]

import json

import pytest

from tests.support import (
    make_response,
    write_landing_lines,
    make_raw_df,
    make_record,
    make_responses_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars import reports
from tickbars.cli import main
from tickbars.functions.times import utc_today
from tickbars.streaming.tables import StagedTicks


@pytest.fixture
def run(warehouse):
    return lambda command: main(["--warehouse", warehouse.root, *command.split()])


@pytest.fixture
def recorded(spark, tmp_path):
    responses = [
        make_response("01-02", make_record("A", "01-02 10:00")),
        make_response("01-03", make_record("A", "01-03 10:00", 0)),
    ]
    make_responses_df(spark, responses).write.parquet(str(tmp_path / "responses"))
    return f"--responses {tmp_path / 'responses'}"


def test_each_task_runs_standalone(spark, run, recorded, warehouse, tmp_path):
    assert run("load --date 2025-01-02") == 1
    assert run(f"extract --date 2025-01-01 {recorded}") == 1
    assert (
        run(f"extract --date 2025-01-02 {recorded} --counts {tmp_path / 'counts'}") == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "counts")), "symbol", "records"
    ) == [("A", 1)]
    assert [
        run(command) for command in ("load --date 2025-01-02", "models", "test")
    ] == [0, 0, 0]
    assert warehouse.daily_prices.read().count() == 1


def test_failed_data_test_sets_exit_code(run, recorded, warehouse):
    assert [
        run(f"run --date {date} {recorded}") for date in ("2025-01-02", "2025-01-03")
    ] == [0, 1]
    assert (run("test"), warehouse.daily_prices.read().count()) == (1, 1)
    assert (run("resume --no-gate"), warehouse.daily_prices.read().count()) == (1, 2)


def test_backfill_replay_and_freshness(run, recorded, warehouse):
    assert run(f"backfill --first 2025-01-02 --last 2025-01-03 {recorded}") == 0
    assert [
        run(f"freshness --as-of 2025-01-06T{time}") for time in ("06:00", "06:01")
    ] == [0, 1]
    assert [
        run(command)
        for command in ("catch-up", "replay --first 2025-01-03", "freshness")
    ] == [0, 0, 0]
    assert warehouse.raw.read().count() == 3


def test_same_day_corrections_override_earlier_loads_and_freshness_passes(
    spark, run, warehouse, tmp_path
):
    for close in (1000, 100):
        body = json.dumps({"bars": [make_record("A", "01-02 10:00", close)]})
        make_responses_df(spark, [(utc_today(), 1, "A", 200, body)]).write.parquet(
            str(tmp_path / str(close))
        )
        assert (
            run(
                f'run --responses {tmp_path / str(close)} --layout {{"envelope_key":"bars"}}'
            )
            == 0
        )
        assert collect_sorted_rows(warehouse.daily_prices.read(), "close_price") == [
            (close,)
        ]
    assert run("freshness") == 0
    write_landing_lines(warehouse, "01-02", make_record("A", "01-02 10:00", 5))
    assert run("replay --last 2025-01-02") == 0
    assert collect_sorted_rows(warehouse.daily_prices.read(), "close_price") == [(5,)]


def test_incremental_runs_and_compaction(run, recorded, warehouse):
    assert [
        run(f"run --date 2025-01-02 --incremental {recorded}") for _ in range(3)
    ] == [0, 0, 0]
    assert (run("compact"), run("resume --incremental")) == (0, 0)
    assert (len(warehouse.raw.version().parts), warehouse.raw.read().count()) == (2, 3)
    assert collect_sorted_rows(
        warehouse.daily_prices.read(), "symbol", "tick_count"
    ) == [("A", 1)]


def test_stream_processes_available_input_files(spark, run, warehouse, tmp_path):
    make_raw_df(spark, [make_tick("a", "01-02 10:00")] * 2).write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        run(f"stream staged-ticks --inbox {tmp_path / 'inbox'} --files-per-batch 1")
        == 0
    )
    assert collect_sorted_rows(
        StagedTicks(spark, f"{warehouse.root}/streams/staged-ticks").ticks.read(),
        "symbol",
    ) == [("A",)]


def test_reports_are_listed_and_written(spark, data_dir, tmp_path, capsys):
    reports.main([])
    assert "analytics.top_movers" in capsys.readouterr().out
    reports.main(
        [
            "quality.data_test_report",
            "--dataset",
            data_dir,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 11


def test_live_extract_requires_provider(run):
    with pytest.raises(SystemExit):
        run("extract --symbols A,B")

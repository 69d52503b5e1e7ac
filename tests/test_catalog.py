"""Tests for the published SQL views and the files they scan. All records are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

import tickbars
from tests.support import (
    make_response,
    assert_matches_sql,
    day,
    write_landing_lines,
    make_raw_df,
    make_record,
    make_responses_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars.cli import main
from tickbars.plans import build, daily, load, queries
from tickbars.plans.catalog import Schemas, ViewNames
from tickbars.plans.warehouse import Warehouse
from tickbars.storage.live import COMMIT_STEP, build_live_sql

JOBS = {
    "models": lambda warehouse: (
        load.load_pending_dates(warehouse),
        build.run_models(warehouse),
    ),
    "run": lambda warehouse: daily.run_daily(
        warehouse, make_daily_response_df(warehouse.spark, "01-02")
    ),
    "day by day": lambda warehouse: list(
        daily.run_gated_by_date(
            warehouse, make_daily_response_df(warehouse.spark, "01-02")
        )
    ),
    "resume": daily.resume_daily,
    "replay": daily.replay,
}


def make_daily_response_df(spark, run_date, close=10):
    return make_responses_df(
        spark, [make_response(run_date, make_record("A", f"{run_date} 10:00", close))]
    )


def open_in_new_session(warehouse) -> Warehouse:
    return Warehouse(warehouse.spark.newSession(), warehouse.root)


def create_reader_session(warehouse) -> SparkSession:
    reader = open_in_new_session(warehouse)
    reader.attach_views()
    return reader.spark


def counts(reader, names=ViewNames()) -> list[int]:
    return [
        reader.table(name).count()
        for name in (names.raw, names.staging, names.daily, names.fact)
    ]


@pytest.mark.parametrize("job", JOBS)
def test_every_model_job_publishes_all_views(warehouse, job):
    writer = open_in_new_session(warehouse)
    write_landing_lines(writer, "01-02", make_record("A", "01-02 10:00"))
    JOBS[job](writer)
    assert all(map(writer.spark.catalog.tableExists, ViewNames()))
    assert counts(create_reader_session(warehouse)) == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "names", [ViewNames(), ViewNames.in_schemas(Schemas("l0", "l1", "l2", "l3"))]
)
def test_fact_view_tracks_all_writers_and_ignores_rejected_or_uncommitted_builds(
    spark, warehouse, names
):
    build.run_models(open_in_new_session(warehouse), names)
    reader = create_reader_session(warehouse)

    def read_closes() -> list:
        return [
            close
            for (close,) in collect_sorted_rows(
                reader.sql(f"SELECT close_price FROM {names.fact}")
            )
        ]

    assert (
        read_closes() == []
        and reader.table(names.fact).dtypes == warehouse.daily_prices.read().dtypes
    )
    daily.run_daily(
        open_in_new_session(warehouse), make_daily_response_df(spark, "01-02", 10)
    )
    assert read_closes() == [10]
    assert not daily.run_daily(
        open_in_new_session(warehouse),
        make_daily_response_df(spark, "02-03", 0),
        incremental=True,
    ).published
    warehouse.daily_prices.write(warehouse.daily_prices.read())
    assert read_closes() == [10] and counts(reader, names) == [2, 2, 2, 1]
    build.run_models(open_in_new_session(warehouse))
    assert read_closes() == [0, 10]
    assert warehouse.remove_superseded() == []
    assert read_closes() == [0, 10] and counts(reader, names) == [2, 2, 2, 2]


def test_rejected_compacted_and_uncommitted_files_are_listed_as_superseded_and_not_scanned(
    spark, warehouse
):
    for run_date in ("01-02", "01-03", "01-04"):
        write_landing_lines(warehouse, run_date, make_record("A", f"{run_date} 10:00"))
    write_landing_lines(warehouse, "01-01", make_record("A", "01-01 10:00"), "[")
    for _ in range(3):
        load.load_pending_dates(warehouse)
        build.run_models(warehouse)
    assert warehouse.raw.compact() == 2
    with pytest.raises(PySparkException, match="USER_RAISED_EXCEPTION] lost"):
        warehouse.raw.append(warehouse.raw.read().where("boolean(raise_error('lost'))"))

    superseded = [Path(folder) for folder in warehouse.superseded_folders()]
    files = {file for folder in superseded for file in folder.rglob("part-*.parquet")}
    part_dirs = {file.parent for file in files}
    raw_part_dates = sorted(
        part_dir.name[-5:]
        for part_dir in part_dirs
        if part_dir.is_relative_to(warehouse.raw.root)
    )
    assert (
        raw_part_dates == ["01-01"] * 3 + ["01-02", "01-03"]
        and len(part_dirs) == 5 + 2 == len(superseded) - 1
    )
    for file in files:
        file.write_bytes(b"ruined for the test")
    assert counts(create_reader_session(warehouse)) == [3, 3, 3, 3]


def test_rebuild_by_another_process_is_visible_and_its_folders_are_not_removed(
    spark, warehouse
):
    warehouse.raw.append(make_raw_df(spark, [make_tick("A", "01-02 10:00")]))
    build.run_models(warehouse)
    reader = create_reader_session(warehouse)
    warehouse.raw.append(make_raw_df(spark, [make_tick("B", "01-02 10:00")]))
    assert counts(reader) == [2, 2, 2, 1]
    command = [
        sys.executable,
        "-m",
        "tickbars",
        "--warehouse",
        warehouse.root,
        "models",
    ]
    subprocess.run(
        command, cwd=Path(tickbars.__file__).parent.parent, check=True, timeout=300
    )
    assert counts(reader) == [2, 2, 2, 2]

    (own_folder,) = warehouse.superseded_folders()
    build.run_models(warehouse)
    (external_folder,) = warehouse.remove_superseded()
    assert Path(external_folder).exists() and not Path(own_folder).exists()
    assert counts(reader) == [2, 2, 2, 2]


def test_equivalent_root_uri_reports_no_superseded_folders(spark, warehouse):
    daily.run_daily(warehouse, make_daily_response_df(spark, "01-02"))
    assert Warehouse(spark, f"file://{warehouse.root}/").superseded_folders() == []


def test_later_jobs_reuse_schemas_without_redefining_views(
    spark, warehouse, monkeypatch
):
    layer_schemas = Schemas("m0", "m1", "m2", "m3")
    options = [
        f"--{layer}-schema={schema}"
        for layer, schema in layer_schemas._asdict().items()
    ]
    assert main(["--warehouse", warehouse.root, "publish", *options]) == 0
    statements, original_sql = [], SparkSession.sql
    monkeypatch.setattr(
        SparkSession,
        "sql",
        lambda *args: statements.append(args[1]) or original_sql(*args),
    )
    daily.run_daily(
        open_in_new_session(warehouse), make_daily_response_df(spark, "01-02")
    )
    assert statements and not any("VIEW" in statement for statement in statements)
    assert counts(spark.newSession(), ViewNames.in_schemas(layer_schemas)) == [
        1,
        1,
        1,
        1,
    ]


def test_jobs_alter_views_in_place_to_skip_old_commits_and_previous_sql_stays_valid(
    spark, warehouse
):
    names = ViewNames.in_schemas(Schemas("p0", "p1", "p2", "p3"))
    warehouse.publish_views(up_to="raw")
    build.run_models(warehouse, names)
    spark.sql(f"ALTER VIEW {names.raw} SET TBLPROPERTIES (steward = 'markets')")
    previous_sql = build_live_sql(warehouse.raw)
    for _ in range(COMMIT_STEP):
        warehouse.raw.commit({})
    daily.run_daily(warehouse, make_daily_response_df(spark, "01-02"))
    assert spark.sql(previous_sql).count() == 1

    for commit in sorted(Path(warehouse.raw.root, "commits").glob("*.json"))[
        : COMMIT_STEP - 1
    ]:
        commit.write_text("ruined for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.sql(previous_sql).count()
    assert counts(create_reader_session(warehouse), names) == [1, 1, 1, 1]
    assert ("steward", "markets") in collect_sorted_rows(
        spark.sql(f"SHOW TBLPROPERTIES {names.raw}")
    )


def test_session_can_switch_warehouses(spark, warehouse, tmp_path):
    make_raw_df(spark, [make_tick("A", "01-02 10:00")] * 2).drop(
        "_source_file"
    ).write.parquet(str(tmp_path / "old rows"))
    other_warehouse = Warehouse(
        spark, str(tmp_path / "än other's"), history=str(tmp_path / "old rows")
    )
    build.run_models(other_warehouse)
    for active_warehouse, expected in (
        (warehouse, [0, 0, 0, 0]),
        (other_warehouse, [2, 1, 1, 1]),
    ):
        active_warehouse.publish_views()
        assert counts(spark) == expected


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows output by its Parquet scans.

    The DataFrame must not have been executed yet, and its session must have adaptive query execution disabled.
    """
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


@pytest.mark.parametrize(
    "names", [ViewNames(), ViewNames.in_schemas(Schemas("d0", "d1", "d2", "d3"))]
)
def test_date_filter_on_daily_view_skips_loads_without_matching_dates(
    spark, warehouse, names
):
    for times in (
        ["01-02 23:59:59.999999"],
        ["01-03 00:00"],
        ["01-06 10:00"],
        ["01-07 10:00", "01-03 23:59"],
    ):
        warehouse.raw.append(
            make_raw_df(spark, [make_tick("A", time) for time in times]).coalesce(1)
        )
    writer = open_in_new_session(warehouse)
    writer.spark.conf.set("spark.sql.session.timeZone", "UTC")
    writer.spark.conf.set("spark.sql.adaptive.enabled", "false")
    writer.publish_views(names)
    bars_df = writer.spark.table(names.daily)
    late_tick_day_df = bars_df.where("trade_date = DATE '2025-01-03'")
    assert count_scanned_rows(late_tick_day_df) == 3 and collect_sorted_rows(
        late_tick_day_df, "tick_count"
    ) == [(2,)]
    assert (
        count_scanned_rows(
            bars_df.where("trade_date BETWEEN '2025-01-01' AND '2025-01-02'")
        )
        == 1
    )
    assert count_scanned_rows(bars_df) == 5


@pytest.mark.parametrize("to_catalog", [False, True])
@pytest.mark.parametrize(
    ("defined_in", "read_in"), [("UTC", "Asia/Tokyo"), ("Atlantic/Canary", "UTC")]
)
def test_daily_view_uses_utc_dates_in_any_session_time_zone(
    spark, warehouse, defined_in, read_in, to_catalog
):
    # Atlantic/Canary matched UTC in 1970, but is UTC+1 during daylight saving time.
    times = ["06-02 00:00", "06-02 23:59:59.999999", "06-03 00:00"]
    warehouse.raw.append(make_raw_df(spark, [make_tick("A", time) for time in times]))
    writer = open_in_new_session(warehouse)
    schema = f"zone_{defined_in[:3].lower()}"
    names = ViewNames.in_schemas(Schemas(*[schema] * 4)) if to_catalog else ViewNames()
    writer.spark.conf.set("spark.sql.session.timeZone", defined_in)
    writer.publish_views(names, up_to="daily")
    writer.spark.conf.set("spark.sql.session.timeZone", read_in)
    bars_df = writer.spark.table(names.daily).select("trade_date", "tick_count")
    assert collect_sorted_rows(bars_df) == [(day("06-02"), 2), (day("06-03"), 1)]
    assert collect_sorted_rows(bars_df.where("trade_date = DATE '2025-06-02'")) == [
        (day("06-02"), 2)
    ]


def test_daily_view_defined_in_utc_matches_reference_sql_on_edge_cases(
    spark, messy_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    assert_matches_sql(queries.daily_ohlc(session, messy_dir), messy_dir, "daily_ohlc")


def test_view_lists_commit_files_before_data_files(spark, warehouse):
    with pytest.raises(AnalysisException, match="nowhere/raw_ticks/commits"):
        spark.sql(
            build_live_sql(warehouse.raw).replace(
                warehouse.root, f"{warehouse.root}/nowhere"
            )
        )


def test_attach_views_fails_before_views_are_published(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.attach_views()

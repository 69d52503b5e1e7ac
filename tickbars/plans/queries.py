"""Trial runs of the jobs on a dataset. Each function takes `(spark, data_dir)`.

Each run gets an isolated warehouse in the shared scratch directory, so the dataset is never modified.
The dataset's `api_responses` table simulates the provider and `landing_lines` simulates landed files.
Results are read back from the job's persisted output.
"""

from contextlib import suppress
from dataclasses import astuple
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.times import HOUR
from tickbars.models.daily_prices import daily_prices
from tickbars.models.ticks import (
    clean_rows,
    latest_versions,
    with_decimal_prices,
    with_trade_date,
)
from tickbars.operators.frames import create_small_df, repartition_if_small, union_all
from tickbars.plans import build, daily, extract, incremental, load, recovery
from tickbars.plans.catalog import (
    DAILY_VIEW,
    FACT_VIEW,
    STAGING_VIEW,
    Schemas,
    ViewNames,
)
from tickbars.plans.changes import Models, evaluate_model_change
from tickbars.plans.warehouse import Warehouse
from tickbars.quality.data_tests import DataTestsFailed
from tickbars.schemas import BAR_KEY, TICK_KEY, TICK_VALUE_COLUMNS
from tickbars.sources.dataset import read_raw, read_table
from tickbars.sources.layouts import COMPACT_LAYOUT, STANDARD_LAYOUT
from tickbars.sources.records import (
    SCHEDULED_DELAY,
    describe_records,
    scheduled_load_time,
)
from tickbars.storage.scratch import materialize
from tickbars.storage.table import DatePartitionedTable

REPLAY_TIME = datetime(2025, 6, 1, tzinfo=UTC)

_TEST_RESULTS_SCHEMA = "model string, test_name string, failures bigint, status string"


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _create_landed_warehouse(
    spark: SparkSession, data_dir: str, *, with_history: bool
) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark, data_dir if with_history else None)
    warehouse.landing.write(read_table(spark, data_dir, "landing_lines"))
    return warehouse


def _loaded_before(cutoff: datetime) -> Column:
    return F.col("_ingested_at").isNull() | (F.col("_ingested_at") < cutoff)


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every run date that has a fully successful attempt, and return the landed records."""
    landing = Warehouse.in_scratch(spark).landing
    extract.extract_dates(landing, _read_responses(spark, data_dir))
    return describe_records(landing.read())


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing lines to their date partitions and read them back."""
    return _create_landed_warehouse(spark, data_dir, with_history=False).landing.read()


def load_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid landed file to the existing raw table, and return the whole table."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=True)
    load.load_dates(warehouse, warehouse.landing.dates())
    return warehouse.raw.read()


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid landed files into an empty raw table and return it."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=False)
    load.load_pending_dates(warehouse)
    return warehouse.raw.read()


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files as one part per date, compact the parts, and return the unchanged rows."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=False)
    load.load_pending_dates(warehouse)
    warehouse.raw.compact()
    return warehouse.raw.read()


def all_received_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw table with the valid landed files, keeping duplicates and tagging each row's `origin`."""
    dfs_by_origin = {
        "raw": read_raw(spark, data_dir),
        "landing": first_load(spark, data_dir),
    }
    return union_all(
        [df.withColumn("origin", F.lit(origin)) for origin, df in dfs_by_origin.items()]
    )


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines, quarantine the rest, and return the quarantined lines with their rejection reasons."""
    warehouse = Warehouse.in_scratch(spark)
    lines = repartition_if_small(read_table(spark, data_dir, "landing_lines"))
    load.load_valid_lines(
        warehouse.raw, warehouse.quarantine, lines, scheduled_load_time()
    )
    return warehouse.quarantine.read()


def catch_up_missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catch-up load twice, and return the first run's results with the final raw row count per date."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=True)
    first_run = load.load_pending_dates(warehouse)
    load.load_pending_dates(warehouse)
    raw_counts = load.count_rows_by_run_date(warehouse, warehouse.landing.dates())
    rows = [
        (result.run_date, result.action, result.rows, raw_counts[result.run_date])
        for result in first_run
    ]
    return create_small_df(
        spark, rows, "dt date, action string, rows_appended bigint, raw_rows bigint"
    )


def stage_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the staging view over the raw table."""
    Warehouse.in_scratch(spark, data_dir).publish_views(up_to="staging")
    return spark.table(STAGING_VIEW)


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the daily OHLC view over staging."""
    Warehouse.in_scratch(spark, data_dir).publish_views(up_to="daily")
    return spark.table(DAILY_VIEW)


def daily_view_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, load the landed files, and return the daily view, which reflects the new rows."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=True)
    warehouse.publish_views()
    load.load_dates(warehouse, warehouse.landing.dates())
    return spark.table(DAILY_VIEW)


def build_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three models, write the fact table and read it back."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    build.run_models(warehouse)
    return warehouse.daily_prices.read()


def publish_sql_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models, load the landed files from a second session, and read all three models from a third."""
    view_names = ViewNames(
        "stg_stock_ticks", "int_daily_ohlc", "fct_stock_prices_daily"
    )
    publisher = _create_landed_warehouse(spark, data_dir, with_history=True)
    build.run_models(publisher, view_names)

    writer = Warehouse(spark.newSession(), publisher.root)
    load.load_dates(writer, writer.landing.dates())

    reader = spark.newSession()
    Warehouse(reader, publisher.root).attach_views()
    ticks = (
        with_trade_date(reader.table(view_names.staging))
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("staged_ticks"))
    )
    bars = reader.table(view_names.daily).selectExpr(
        *BAR_KEY, "close_price AS view_close", "total_volume AS view_volume"
    )
    facts = reader.table(view_names.fact).selectExpr(
        *BAR_KEY,
        "true AS in_fact",
        "close_price AS fact_close",
        "total_volume AS fact_volume",
    )
    return (
        ticks.join(bars, list(BAR_KEY))
        .join(facts, list(BAR_KEY), "left")
        .fillna({"in_fact": False})
    )


def fact_table_after_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, load the landed files, and replace the table with a full rebuild."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=True)
    build.run_models(warehouse)
    load.load_dates(warehouse, warehouse.landing.dates())
    build.run_models(warehouse)
    return warehouse.daily_prices.read()


def withdraw_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build and compact, withdraw the three latest landed dates, and return the next run's fact table."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=True)
    landed_dates = warehouse.landing.dates()
    load.load_dates(warehouse, landed_dates)
    build.publish(warehouse, build.build_candidate(warehouse))
    warehouse.raw.compact()
    recovery.withdraw_dates(warehouse, landed_dates[-3:])
    daily.resume_daily(warehouse, gate=False, incremental=True)
    return warehouse.daily_prices.read()


def roll_back_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the fact view after a load and rebuild (`reading` is 'rebuilt') and after rollback ('rolled_back')."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=True)
    build.run_models(warehouse)
    load.load_dates(warehouse, warehouse.landing.dates())
    build.run_models(warehouse)
    rebuilt_snapshot = _snapshot_view(spark, FACT_VIEW, "rebuilt")
    recovery.roll_back(Warehouse(spark.newSession(), warehouse.root))
    return rebuilt_snapshot.union(_snapshot_view(spark, FACT_VIEW, "rolled_back"))


def _snapshot_view(reader: SparkSession, view_name: str, label: str) -> DataFrame:
    """Materialize the view's current contents, with `label` in the `reading` column."""
    return materialize(reader.sql(f"SELECT '{label}' AS reading, * FROM {view_name}"))


def stored_table_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, run the data tests on it and on staging, and return the results even if tests fail."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    build.run_models(warehouse)
    try:
        results = build.run_data_tests(warehouse)
    except DataTestsFailed as exc:
        results = exc.verdicts
    return create_small_df(
        spark, [astuple(result) for result in results], _TEST_RESULTS_SCHEMA
    )


def daily_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all run dates without the quality gate, and return the fact rows with `tests_passed`."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    report = daily.run_daily(warehouse, _read_responses(spark, data_dir), gate=False)
    return warehouse.daily_prices.read().withColumn(
        "tests_passed", F.lit(report.tests_passed)
    )


def adapted_provider_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `daily_elt` from an empty raw table with both provider layouts, and add the final raw row count."""
    warehouse = Warehouse.in_scratch(spark)
    layouts = (STANDARD_LAYOUT, COMPACT_LAYOUT)
    report = daily.run_daily(
        warehouse, _read_responses(spark, data_dir), layouts=layouts, gate=False
    )
    report_columns = {
        "tests_passed": F.lit(report.tests_passed),
        "raw_rows": F.lit(report.raw_rows).cast("long"),
    }
    return warehouse.daily_prices.read().withColumns(report_columns)


def incremental_daily_elt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `daily_elt` on a previously built warehouse, recomputing only the bars affected by new loads."""
    warehouse = Warehouse.in_scratch(spark, data_dir)
    build.build_candidate(warehouse)
    report = daily.run_daily(
        warehouse, _read_responses(spark, data_dir), gate=False, incremental=True
    )
    return warehouse.daily_prices.read().withColumn(
        "tests_passed", F.lit(report.tests_passed)
    )


class _SimulatedFailure(Exception):
    """Raised to interrupt a run when testing restart recovery."""


def _fail_after_step(stop: str) -> daily.ProgressCallback:
    def on_progress(task: str) -> None:
        if task == stop:
            raise _SimulatedFailure(task)

    return on_progress


def _inject_write_failure(table: DatePartitionedTable) -> None:
    """Patch the table's `write` to fail after writing the bars for only a subset of symbols."""
    original_write = table.write

    def write_partial_and_fail(df: DataFrame, **options) -> None:
        original_write(df.where("hash(symbol) < 0"), **options)
        raise _SimulatedFailure("write")

    table.write = write_partial_and_fail


def daily_elt_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failures and restarts. The resulting fact table must match that of an uninterrupted run.

    The job fails after writing to the landing zone, after loading the first date, and partway through
    writing the new fact table. Each restart relies only on the state in the warehouse directory.
    """
    warehouse = Warehouse.in_scratch(spark)
    with suppress(_SimulatedFailure):
        daily.run_daily(
            warehouse,
            _read_responses(spark, data_dir),
            gate=False,
            progress=_fail_after_step("extract"),
        )
    with suppress(_SimulatedFailure):
        daily.resume_daily(
            Warehouse(spark, warehouse.root),
            gate=False,
            progress=_fail_after_step("load"),
        )
    with suppress(_SimulatedFailure):
        failing_writer = Warehouse(spark, warehouse.root)
        _inject_write_failure(failing_writer.audited_prices)
        daily.resume_daily(failing_writer, gate=False)
    retry_writer = Warehouse(spark, warehouse.root)
    daily.resume_daily(retry_writer, gate=False)
    return retry_writer.daily_prices.read()


def serve_latest_build(
    spark: SparkSession, data_dir: str, schemas: Schemas = Schemas()
) -> DataFrame:
    """Snapshot the fact view from one SQL session while other sessions load, fail, rebuild and clean up.

    `reading` is 'initial', 'interrupted' after a writer loads the landed files and fails mid-rebuild, or 'rebuilt'
    after another writer completes a rebuild and removes the old builds. This replaces the views in the given `schemas`
    of the session's catalog, so pass different schemas if those serve a production warehouse.
    """
    view_names = ViewNames.in_schemas(schemas)
    publisher = _create_landed_warehouse(spark, data_dir, with_history=True)
    build.run_models(publisher, view_names)

    reader = spark.newSession()
    Warehouse(reader, publisher.root).attach_views()
    take_snapshot = partial(_snapshot_view, reader, view_names.fact)
    snapshots = [take_snapshot("initial")]

    failing_writer = Warehouse(spark.newSession(), publisher.root)
    load.load_dates(failing_writer, failing_writer.landing.dates())
    _inject_write_failure(failing_writer.daily_prices)
    with suppress(_SimulatedFailure):
        build.run_models(failing_writer)
    snapshots.append(take_snapshot("interrupted"))

    retry_writer = Warehouse(spark.newSession(), publisher.root)
    build.run_models(retry_writer)
    retry_writer.remove_superseded()
    return union_all([*snapshots, take_snapshot("rebuilt")])


def _staging_without_bad_closes(raw: DataFrame) -> DataFrame:
    return with_decimal_prices(
        latest_versions(clean_rows(raw).where("close_price > 0"))
    )


def check_model_change(
    spark: SparkSession,
    data_dir: str,
    models: Models = Models(staging=_staging_without_bad_closes),
) -> DataFrame:
    """Return the row-level fact table diff for the candidate `models`, with test failure counts before and after.

    The default candidate filters out tick versions without a positive close before deduplication.
    """
    warehouse = Warehouse.in_scratch(spark, data_dir)
    build.run_models(warehouse)
    comparison = evaluate_model_change(warehouse, models)
    return comparison.differences().withColumns(
        {
            "production_failures": F.lit(comparison.production.failures).cast("long"),
            "candidate_failures": F.lit(comparison.candidate.failures).cast("long"),
        }
    )


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each date in order, publish only builds that pass all tests, and report the published state per date."""
    results = daily.run_gated_by_date(
        Warehouse.in_scratch(spark), _read_responses(spark, data_dir)
    )
    schema = (
        "run_date date, outcome string, candidate_bars bigint, failures bigint, "
        "published_run_date date, published_bars bigint"
    )
    return create_small_df(spark, [astuple(result) for result in results], schema)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 5, 10),
    last: date = date(2025, 5, 22),
) -> DataFrame:
    """Extract and load a range of past run dates into an empty raw table, and return it."""
    warehouse = Warehouse.in_scratch(spark)
    daily.backfill(warehouse, _read_responses(spark, data_dir), first, last)
    return warehouse.raw.read()


def reload_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file twice, an hour apart: `raw_rows` doubles and the fact rows do not change."""
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=False)
    for delay in (SCHEDULED_DELAY, SCHEDULED_DELAY + HOUR):
        load.load_dates(
            warehouse, warehouse.landing.dates(), scheduled_load_time(delay)
        )
    build.run_models(warehouse)
    raw_counts = (
        with_trade_date(clean_rows(warehouse.raw.read()))
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("raw_rows"))
    )
    return warehouse.daily_prices.read().join(raw_counts, list(BAR_KEY))


def _build_replayed_warehouse(
    spark: SparkSession, data_dir: str, loaded_at: datetime
) -> Warehouse:
    warehouse = _create_landed_warehouse(spark, data_dir, with_history=True)
    daily.replay(warehouse, loaded_at=loaded_at)
    return warehouse


def replay_landing(
    spark: SparkSession, data_dir: str, loaded_at: datetime = REPLAY_TIME
) -> DataFrame:
    """Replay all landed files into the existing raw table, and return the rebuilt fact table."""
    return _build_replayed_warehouse(spark, data_dir, loaded_at).daily_prices.read()


def replayed_rows(
    spark: SparkSession, data_dir: str, loaded_at: datetime = REPLAY_TIME
) -> DataFrame:
    """Replay all landed files into the existing raw table, and return the appended rows."""
    return (
        _build_replayed_warehouse(spark, data_dir, loaded_at)
        .raw.read()
        .where(F.col("_ingested_at") == loaded_at)
    )


def upsert_staged_ticks(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Stage the ticks loaded before `start`, upsert later loads month by month, and flag the changed rows."""
    raw = read_raw(spark, data_dir)
    table = Warehouse.in_scratch(spark).staged_ticks
    incremental.merge_new_loads(table, raw.where(_loaded_before(start)), by_month=False)
    base_version = table.version()
    incremental.merge_new_loads(table, raw)
    return incremental.get_changes_since(
        table, base_version, TICK_KEY, TICK_VALUE_COLUMNS
    )


def incremental_daily_prices(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Build the fact table as of `start`, refresh it incrementally from later loads, and flag the changed rows."""
    raw = read_raw(spark, data_dir)
    table = Warehouse.in_scratch(spark).daily_prices
    table.replace(daily_prices(raw.where(_loaded_before(start))))
    base_version = table.version()
    incremental.refresh_daily_prices(
        table, raw, raw.where(F.col("_ingested_at") >= start)
    )
    value_columns = [name for name in table.read().columns if name not in BAR_KEY]
    return incremental.get_changes_since(table, base_version, BAR_KEY, value_columns)

import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    utc_timestamp,
    day,
    expected_rows,
    make_raw_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars import schemas
from tickbars.operators.frames import create_small_df
from tickbars.sources.dataset import read_raw
from tickbars.streaming import queries
from tickbars.streaming.finalized import FinalizedBars
from tickbars.streaming.job import replay_batches
from tickbars.streaming.monitors import LoadMonitor, PriceAlerts
from tickbars.streaming.tables import DailyPrices, RawLoader, StagedTicks


def crash_before_batch_commit(job_type, spark, root: str, batch_df) -> None:
    """Apply a micro-batch, then fail before Spark commits it so that it is redelivered on restart."""

    class CrashingJob(job_type):
        def apply(self, batch, name):
            super().apply(batch, name)
            raise ConnectionError("lost")

    with pytest.raises(StreamingQueryException, match="lost"):
        replay_batches(CrashingJob, root, [batch_df])


@pytest.mark.parametrize(
    ("job_type", "result", "statement"),
    [
        (StagedTicks, lambda job: job.ticks.read(), "staged_ticks"),
        (DailyPrices, lambda job: job.prices.read(), "daily_prices"),
        (PriceAlerts, PriceAlerts.alerts, "price_alerts"),
        (LoadMonitor, lambda job: job.metrics.read(), "load_metrics"),
    ],
)
def test_stream_matches_batch_result_despite_out_of_order_data_and_crash(
    spark, messy_dir, tmp_path, job_type, result, statement
):
    first, second, third = read_raw(spark, messy_dir).randomSplit(
        [1.0, 1.0, 1.0], seed=2
    )
    replay_batches(job_type, str(tmp_path), [first])
    crash_before_batch_commit(job_type, spark, str(tmp_path), second)
    assert_matches_sql(
        result(replay_batches(job_type, str(tmp_path), [third])), messy_dir, statement
    )


def test_compaction_between_batches_preserves_results(spark, messy_dir, tmp_path):
    class CompactingPriceAlerts(PriceAlerts):
        batches_per_compaction = 3

    *earlier_batches, last_batch = read_raw(spark, messy_dir).randomSplit(
        [1.0] * 4, seed=3
    )
    replay_batches(CompactingPriceAlerts, str(tmp_path), earlier_batches)
    crash_before_batch_commit(CompactingPriceAlerts, spark, str(tmp_path), last_batch)
    job = replay_batches(CompactingPriceAlerts, str(tmp_path), [last_batch.limit(0)])
    assert not {"batch-0", "batch-1"} & job.extremes.version().parts.keys()
    assert_matches_sql(job.alerts(), messy_dir, "price_alerts")


def test_valid_lines_are_loaded_exactly_once(spark, data_dir):
    raw = queries.stream_landing_to_raw(spark, data_dir)
    columns = ("line_id", *schemas.TICK_FIELDS)
    assert collect_sorted_rows(raw, *columns) == expected_rows(
        data_dir, "typed_lines", *columns
    )
    assert raw.where("_ingested_at IS NULL OR _source_file IS NULL").isEmpty()


def test_crash_does_not_drop_or_duplicate_lines(spark, tmp_path):
    def make_lines_df(*numbered_lines):
        return create_small_df(
            spark,
            [(line_id, day("01-02"), line) for line_id, line in numbered_lines],
            schemas.LANDING_LINES,
        )

    crash_before_batch_commit(
        RawLoader, spark, str(tmp_path), make_lines_df((1, "{}"), (2, "{}"), (3, "{"))
    )
    job = replay_batches(RawLoader, str(tmp_path), [make_lines_df((4, "{}"), (5, ""))])
    assert collect_sorted_rows(job.raw.read(), "line_id", "_source_file") == [
        (n, "dt=2025-01-02/ticks_2025-01-02.jsonl") for n in (1, 2, 4)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "line_id", "reason") == [
        (3, "not_object")
    ]


def test_bar_is_finalized_once_lateness_cutoff_has_passed(spark, tmp_path):
    def process_batch(*rows):
        return replay_batches(FinalizedBars, str(tmp_path), [make_raw_df(spark, rows)])

    assert (
        process_batch(
            make_tick("A", "01-02 10:00", 1),
            make_tick("B", "01-05 10:00", loaded="01-06 00:00"),
        )
        .bars.read()
        .isEmpty()
    )
    revisions = [
        make_tick("A", "01-02 10:00", 2, loaded="01-06 00:00"),
        make_tick("a", "01-02 10:00", 3, loaded="01-06 00:00:00.000001"),
    ]
    crash_before_batch_commit(
        FinalizedBars, spark, str(tmp_path), make_raw_df(spark, revisions)
    )
    job = process_batch(
        make_tick("A", "01-02 11:00", 4, loaded="01-03 06:00"),
        make_tick(None, "01-02 11:00", loaded="01-07 06:00"),
    )
    assert collect_sorted_rows(
        job.bars_with_late_rows(), "symbol", "close_price", "late_rows"
    ) == [("A", 2, 2)]
    assert job.late.read().count() == 3
    finalized_parts = job.bars.version().parts
    job.close_days_before()
    assert collect_sorted_rows(job.bars.read(), "symbol") == [("A",), ("B",)]
    assert finalized_parts.items() <= job.bars.version().parts.items()


def test_alert_is_emitted_at_threshold_and_updated_by_later_ticks(spark, tmp_path):
    def collect_alerts_after(*rows):
        job = replay_batches(PriceAlerts, str(tmp_path), [make_raw_df(spark, rows)])
        return collect_sorted_rows(
            job.alerts(), "window_start", "low_close", "high_close"
        )

    invalid_ticks = [
        make_tick("A", "01-31 23:55", close)
        for close in (None, 0, 1e-10, float("nan"), float("inf"))
    ]
    assert (
        collect_alerts_after(
            make_tick("A", "01-31 23:50", 0.2),
            make_tick("A", "01-31 23:51", 0.209999999),
            *invalid_ticks
        )
        == []
    )
    assert collect_alerts_after(make_tick("A", "02-01 00:04", 0.21)) == [
        (utc_timestamp("01-31 23:50"), Decimal("0.2"), Decimal("0.21"))
    ]
    assert collect_alerts_after(make_tick("A", "02-01 00:00", 0.215)) == [
        (utc_timestamp("01-31 23:50"), Decimal("0.2"), Decimal("0.215"))
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def append_tick_and_wait(expected_count: int) -> None:
        make_raw_df(spark, [make_tick("A", "01-02 10:00")]).write.mode(
            "append"
        ).parquet(str(input_dir))
        deadline = time.monotonic() + 60
        while collect_sorted_rows(
            LoadMonitor(spark, root).metrics.read(), "row_count"
        ) != [(expected_count,)]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    root = str(tmp_path / "job")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            LoadMonitor(spark, root).follow, str(input_dir), every_seconds=1
        )
        try:
            append_tick_and_wait(1)
            append_tick_and_wait(2)
            assert not future.done()
        finally:
            for stream in spark.streams.active:
                stream.stop()

"""Tests that full builds shuffle the raw table once and produce the same bars regardless of partitioning."""

import pytest

from tests.support import (
    assert_matches_sql,
    make_raw_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars.models.daily_prices import with_average_close
from tickbars.models.ticks import clean_rows, current_ticks, with_trade_date
from tickbars.plans import build
from tickbars.plans.full_build import SKEW_THRESHOLD_ROWS, build_all_bars
from tickbars.quality.data_tests import audited_bars
from tickbars.sources.dataset import read_raw


@pytest.mark.parametrize(
    ("job", "table"),
    [(build.run_models, "daily_prices"), (build.build_candidate, "audited_prices")],
)
def test_job_shuffles_ticks_once_and_aggregated_bars_once(
    spark, warehouse, capsys, job, table
):
    warehouse.raw.append(make_raw_df(spark, [make_tick("A", "01-02 10:00")]))
    table = getattr(warehouse, table)
    original_write = table.write

    def explain_and_write(df):
        df.explain()
        return original_write(df)

    table.write = explain_and_write
    job(warehouse)
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("crowded_rows", [0, 5, SKEW_THRESHOLD_ROWS])
def test_bars_and_failure_counts_are_independent_of_skew_threshold(
    spark, messy_dir, crowded_rows
):
    raw_df = read_raw(spark, messy_dir)
    assert_matches_sql(
        with_average_close(build_all_bars(raw_df, crowded_rows=crowded_rows)),
        messy_dir,
        "daily_prices",
    )
    assert collect_sorted_rows(
        build_all_bars(raw_df, audited_bars, crowded_rows)
    ) == collect_sorted_rows(audited_bars(current_ticks(raw_df)))


def test_skewed_days_are_partially_deduplicated_before_shuffle(spark, capsys):
    bars_df = build_all_bars(
        make_raw_df(
            spark, [make_tick("A", "01-02 10:00")] * 3 + [make_tick("B", "01-02 10:00")]
        ),
        crowded_rows=2,
    )
    bars_df.explain()
    assert "partial_max(struct" in capsys.readouterr().out
    assert collect_sorted_rows(bars_df, "symbol", "tick_count") == [("A", 1), ("B", 1)]


def test_each_duplicate_key_counts_as_one_failure_with_precomputed_trade_date(spark):
    rows = (
        [make_tick("A", "01-02 10:00")] * 3
        + [make_tick("A", "01-02 10:01")]
        + [make_tick("A", "01-02 10:02")] * 2
    )
    bars_df = audited_bars(with_trade_date(clean_rows(make_raw_df(spark, rows))))
    assert collect_sorted_rows(bars_df, "failures_staging_key_unique") == [(2,)]

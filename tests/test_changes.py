"""Tests for validating model changes against production. All ticks are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import day, make_raw_df, collect_sorted_rows, make_tick
from tickbars.cli import main
from tickbars.models.bars import daily_ohlc
from tickbars.models.daily_prices import with_average_close
from tickbars.models.ticks import staged_ticks
from tickbars.models.views import staged_ticks_sql
from tickbars.plans.build import run_models
from tickbars.plans.changes import Models, evaluate_model_change, sql_model
from tickbars.quality.data_tests import DataTestsFailed

ROWS = [
    make_tick("A", "01-02 10:00", 10),
    make_tick("A", "01-02 10:00", 0, loaded="01-03 06:00", high=10, low=10, open=10),
    make_tick("A", "01-03 10:00", 12, volume=None),
    make_tick("B", "01-02 10:00", None),
    make_tick("C", "01-02 10:00", 5, volume=None),
]


@pytest.fixture
def built(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, ROWS))
    run_models(warehouse)
    return warehouse


def get_failure_counts(build) -> dict:
    return {
        f"{result.model}.{result.test_name}": result.failures
        for result in build.verdicts
        if result.failures
    }


def test_staging_change_is_tested_and_diffed_without_modifying_warehouse(built):
    files_before = set(Path(built.root).rglob("*"))
    check = evaluate_model_change(
        built, Models(staging=lambda raw_df: staged_ticks(raw_df.where("close > 0")))
    )
    assert collect_sorted_rows(check.differences()) == [
        (
            "A",
            day("01-02"),
            "changed",
            "close_price,intraday_return_pct,close_price_7d_avg",
            0,
            10,
        ),
        ("A", day("01-03"), "changed", "close_price_7d_avg", 12, 12),
        ("B", day("01-02"), "removed", None, None, None),
        ("C", day("01-02"), "unchanged", None, 5, 5),
    ]
    assert (check.production.failures, len(check.candidate.verdicts)) == (4, 11)
    check.require_pass()
    assert set(Path(built.root).rglob("*")) == files_before
    assert all(built.root in file for file in check.production.facts.inputFiles())


def test_daily_model_with_null_and_duplicate_keys_fails_check(built):
    def build_bars_with_null_symbols(ticks_df):
        return daily_ohlc(ticks_df.where("symbol <> 'B'")).withColumn(
            "symbol", F.lit(None).cast("string")
        )

    check = evaluate_model_change(built, Models(daily=build_bars_with_null_symbols))
    assert collect_sorted_rows(check.differences().groupBy("change_kind").count()) == [
        ("added", 2),
        ("removed", 4),
    ]
    assert get_failure_counts(check.candidate) == {
        "staging.close_not_null": 1,
        "staging.close_positive": 1,
        "fact.symbol_not_null": 3,
        "fact.key_unique": 1,
    }
    with pytest.raises(DataTestsFailed, match="key_unique"):
        check.require_pass()


def test_sql_fact_model_can_drop_and_add_columns(built):
    alter_columns = sql_model(
        "SELECT * EXCEPT (total_volume), nullif(high_price - 10, 0) AS above FROM {source}"
    )
    check = evaluate_model_change(
        built, Models(fact=lambda bars_df: alter_columns(with_average_close(bars_df)))
    )
    assert collect_sorted_rows(check.differences(), "symbol", "changed_columns") == [
        ("A", "above"),
        ("A", "total_volume"),
        ("B", "total_volume"),
        ("C", "above"),
    ]


def test_loads_since_last_build_are_not_reported_as_changes(spark, built):
    built.raw.append(make_raw_df(spark, [make_tick("D", "01-02 10:00")]))
    assert collect_sorted_rows(
        evaluate_model_change(built, Models())
        .differences()
        .groupBy("change_kind")
        .count()
    ) == [("unchanged", 5)]


def test_empty_warehouse_passes_check(warehouse):
    check = evaluate_model_change(warehouse, Models())
    assert (check.candidate.failures, check.differences().count()) == (0, 0)


def test_check_change_command_sets_exit_code_and_writes_changed_rows(
    spark, built, tmp_path
):
    (tmp_path / "staging.sql").write_text(
        staged_ticks_sql("(SELECT * FROM {source} WHERE close > 0)")
    )
    command = ["--warehouse", built.root, "check-change"]
    assert main(command) == 1
    assert (
        main(
            [
                *command,
                "--staging",
                str(tmp_path / "staging.sql"),
                "--output",
                str(tmp_path / "altered"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "altered")).count() == 3

"""Tests for the structure of the physical plans, which determines how queries perform on a cluster."""

from datetime import date, timedelta

import pytest

from tests.support import day
from tickbars.analytics import queries as analytics
from tickbars.functions.times import DAY, MICROSECOND, utc_midnight, date_ranges_filter
from tickbars.models import queries as models
from tickbars.operators.frames import create_small_df
from tickbars.quality import queries as quality
from tickbars.sources.dataset import read_raw, read_table
from tickbars.sources.records import parse_lines


def get_query_plan(df, capsys) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.staged_ticks, 1),
        (models.read_daily_closes, 1),
        (models.current_daily_prices, 3),
        (models.bar_restatements, 2),
        (quality.data_test_report, 3),
        (analytics.daily_returns, 2),
        (analytics.max_drawdown, 2),
    ],
)
def test_query_scans_raw_once_without_python_udfs(
    spark, data_dir, capsys, query, shuffles
):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(timestamp)]" in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, data_dir, capsys):
    _, before_shuffle = get_query_plan(
        models.staged_ticks(spark, data_dir), capsys
    ).split("Exchange")
    assert "partial_max" in before_shuffle


def test_daily_returns_prunes_unused_columns(spark, data_dir, capsys):
    plan = get_query_plan(analytics.daily_returns(spark, data_dir), capsys)
    assert (
        "struct<symbol:string,timestamp:timestamp,close:double,_ingested_at:timestamp,_source_file:string>"
        in plan
    )


def test_top_movers_applies_window_group_limit_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        analytics.top_movers(spark, data_dir), capsys
    )


def test_date_ranges_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    plan = get_query_plan(
        read_raw(spark, data_dir).where(
            date_ranges_filter("timestamp", [day("01-02"), day("03-04")])
        ),
        capsys,
    )
    assert plan.split("PushedFilters")[1].count("GreaterThanOrEqual(timestamp") == 2


def test_date_ranges_filter_caps_range_count_and_covers_all_dates(spark):
    dates = [day("01-02") + timedelta(i * 9) for i in range(-2000, 2000)] + [
        day("01-03"),
        date.min,
    ]
    included_rows = [
        (utc_midnight(trade_date) + offset,)
        for trade_date in dates
        for offset in (timedelta(0), DAY - MICROSECOND)
    ]
    row_in_widest_gap = (utc_midnight(date(1000, 1, 1)),)
    df = create_small_df(spark, [*included_rows, row_in_widest_gap], "at timestamp")
    condition = date_ranges_filter("at", dates)
    assert str(condition).count(">=") == 32
    assert df.where(condition).count() == len(included_rows)
    assert df.where(date_ranges_filter("at", [])).isEmpty()


def test_json_is_parsed_once_when_output_is_filtered(spark, data_dir, capsys):
    plan = get_query_plan(
        parse_lines(read_table(spark, data_dir, "landing_lines")).where(
            "reason IS NULL"
        ),
        capsys,
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan

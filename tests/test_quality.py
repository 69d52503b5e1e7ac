import math
from datetime import timedelta

import pytest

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
from tickbars.models.daily_prices import daily_prices
from tickbars.models.ticks import clean_rows, current_closes, current_ticks
from tickbars.operators.frames import create_small_df
from tickbars.quality import (
    anomalies,
    checks,
    corporate,
    data_tests,
    loads,
    profile,
    queries,
)
from tickbars.sources.dataset import read_raw, read_table
from tickbars.storage.table import AppendTable


@pytest.mark.parametrize(
    ("condition", "offenders"),
    [
        (lambda: checks.is_missing("x"), [None]),
        (lambda: checks.is_out_of_range("x", lower=0, inclusive=False), [-1, 0]),
        (lambda: checks.is_out_of_range("x", lower=0, upper=1), [-1, 2, 2, 2]),
        (lambda: checks.is_out_of_range("x", upper=1, inclusive=False), [1, 2, 2, 2]),
        (lambda: checks.is_out_of_range("x"), []),
        (lambda: checks.violates_rule("x > 0 OR x < 0"), [0]),
        (lambda: checks.is_duplicate_key("x"), [2]),
    ],
)
def test_checks_flag_violations_and_only_is_missing_flags_nulls(
    spark, condition, offenders
):
    df = create_small_df(
        spark, [(value,) for value in (None, -1, 0, 1, 2, 2, 2)], "x int"
    )
    assert collect_sorted_rows(
        df.withColumn("offends", condition()).where("offends"), "x"
    ) == [(value,) for value in offenders]


def test_check_rule_and_unique_key_are_configurable(spark, messy_dir):
    assert queries.check_expression(spark, messy_dir, rule="tick_count > 0").isEmpty()
    duplicate_symbols = queries.check_unique_key(spark, messy_dir, key=("symbol",))
    occurrences = sum(
        count for (count,) in collect_sorted_rows(duplicate_symbols, "occurrences")
    )
    assert occurrences == len(expected_rows(messy_dir, "clean_rows", "symbol"))


def test_empty_table_passes_all_data_tests(spark):
    report = data_tests.build_audit_report(
        data_tests.audited_bars(current_ticks(make_raw_df(spark, [])))
    )
    assert collect_sorted_rows(report, "failures", "status") == [(0, "pass")] * 11


@pytest.mark.parametrize(
    ("as_of", "age", "status"),
    [
        ("01-02 05:59:59.999999", None, "error"),
        ("01-02 06:00", 0, "pass"),
        ("01-03 08:00", 26 * 3600, "pass"),
        ("01-03 08:00:00.000001", 26 * 3600, "warn"),
        ("01-04 06:00", 48 * 3600, "warn"),
        ("01-04 06:00:00.000001", 48 * 3600, "error"),
    ],
)
def test_freshness_thresholds_are_exclusive(spark, as_of, age, status):
    raw = make_raw_df(
        spark,
        [
            make_tick(None, None, loaded="01-02 06:00"),
            make_tick("A", None),
            make_tick("A", None, loaded="01-09 06:00"),
        ],
    )
    assert collect_sorted_rows(
        loads.check_freshness_at(raw, utc_timestamp(as_of)),
        "as_of",
        "age_seconds",
        "status",
    ) == [(utc_timestamp(as_of), age, status)]


def test_profile_handles_non_finite_values(spark):
    values = [0.0, -0.0, math.nan, math.nan, math.inf, -math.inf, 2.5, None]
    df = create_small_df(
        spark,
        [(value, math.nan, None) for value in values],
        "x double, y double, z string",
    )
    assert collect_sorted_rows(profile.profile_columns(df)) == [
        ("x", 8, 1, 5, 0, 2.5, 3),
        ("y", 8, 0, 1, None, None, 0),
        ("z", 8, 8, 0, None, None, None),
    ]
    assert (
        collect_sorted_rows(profile.profile_columns(df.limit(0)), "row_count")
        == [(0,)] * 3
    )


@pytest.mark.parametrize(("symbols", "chosen"), [(1, 1), (10, 1), (30, 3), (1234, 124)])
def test_symbol_sample_has_expected_size_and_ignores_row_order(spark, symbols, chosen):
    rows = [make_tick(f"s{i}", None) for i in range(symbols)] + [
        make_tick(None, None),
        make_tick(" S0", None),
    ]
    first, second = (
        collect_sorted_rows(profile.sample_symbols(make_raw_df(spark, ordered_rows)))
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second
    assert (len(first), sum(row[2] for row in first)) == (symbols, chosen)


def test_sample_contains_full_history_of_each_sampled_symbol(spark, data_dir, tmp_path):
    summary = collect_sorted_rows(
        queries.sample_test_dataset(spark, data_dir, str(tmp_path))
    )
    assert all(
        sample_count == raw_count * is_sampled
        for _, raw_count, is_sampled, sample_count in summary
    )
    sampled_symbols = {symbol for symbol, _, is_sampled, _ in summary if is_sampled}
    sample = AppendTable(spark, str(tmp_path), schemas.RAW_TICKS).read()
    assert collect_sorted_rows(daily_prices(sample)) == [
        row
        for row in expected_rows(data_dir, "daily_prices")
        if row[0] in sampled_symbols
    ]


@pytest.mark.parametrize("chunk", [timedelta(minutes=1), timedelta(hours=24)])
def test_anomaly_results_are_independent_of_chunk_size(spark, messy_dir, chunk):
    raw = read_raw(spark, messy_dir)
    assert_matches_sql(
        anomalies.find_stale_price_runs(current_ticks(raw), chunk=chunk),
        messy_dir,
        "frozen_price_runs",
    )
    assert_matches_sql(
        anomalies.find_price_spikes(current_closes(raw), chunk=chunk),
        messy_dir,
        "price_spike_ticks",
    )


@pytest.mark.parametrize(
    "chunk", [timedelta(seconds=1), timedelta(minutes=3), timedelta(hours=24)]
)
def test_adjacent_stale_price_runs_sum_volume_separately(spark, chunk):
    price_runs = [
        (1, [2**62, 0, None, 1, 1]),
        (2, [None] * 5),
        (3, [7] * 4),
        (4, [None, 2**62, -1, 0, 0, 0]),
    ]
    values = [(price, volume) for price, volumes in price_runs for volume in volumes]
    rows = [
        make_tick("A", f"01-02 10:{minute:02}", price, volume=volume)
        for minute, (price, volume) in enumerate(values)
    ]
    stale_runs = anomalies.find_stale_price_runs(
        current_ticks(make_raw_df(spark, rows)), chunk=chunk
    )
    assert collect_sorted_rows(
        stale_runs, "run_start", "run_end", "price", "tick_count", "total_volume"
    ) == [
        (utc_timestamp("01-02 10:00"), utc_timestamp("01-02 10:04"), 1, 5, 2**62 + 2),
        (utc_timestamp("01-02 10:05"), utc_timestamp("01-02 10:09"), 2, 5, None),
        (utc_timestamp("01-02 10:14"), utc_timestamp("01-02 10:19"), 4, 6, 2**62 - 1),
    ]


def test_stale_price_plan_sorts_each_chunk_once_without_tick_level_aggregation(
    spark, capsys
):
    anomalies.find_stale_price_runs(
        clean_rows(make_raw_df(spark, [make_tick("A", "01-02 10:00")]))
    ).explain()
    _, chunk_stage_plan, _ = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in chunk_stage_plan and chunk_stage_plan.count("Sort [") == 1


@pytest.mark.parametrize(
    ("close", "flagged"),
    [(0.77, False), (0.770000001, True), (0.63, False), (0.629999999, True)],
)
def test_spike_requires_deviation_strictly_above_ten_percent(spark, close, flagged):
    closes = [0.69, 0.69, close, 0.71, 0.71]
    raw = make_raw_df(
        spark,
        [
            make_tick("A", f"01-02 10:0{minute}", price)
            for minute, price in enumerate(closes)
        ],
    )
    assert (
        collect_sorted_rows(anomalies.find_price_spikes(current_closes(raw)), "tick_at")
        == [(utc_timestamp("01-02 10:02"),)] * flagged
    )


def test_split_discrepancies_include_only_persistent_unexplained_jumps(spark):
    halved = [80, 80, 80, 40, 40, 40, 40]
    series = {
        "RECORDED": halved,
        "MISSED": halved,
        "WRONG": halved,
        "MISPRINT": [80, 80, 80, 8, 80, 80, 80],
    }
    rows = [
        (symbol, day(f"01-0{n}"), float(close))
        for symbol in series
        for n, close in enumerate(series[symbol], 1)
    ]
    closes = create_small_df(
        spark, rows, "symbol string, trade_date date, close_price double"
    )
    splits = [
        (1, "RECORDED", "split", day("01-04"), 2.0, None),
        (2, "WRONG", "split", day("01-04"), 4.0, None),
    ]
    actions = create_small_df(spark, splits, schemas.CORPORATE_ACTIONS)
    listings = create_small_df(spark, [("WRONG",)], "symbol string")
    assert collect_sorted_rows(
        corporate.find_split_discrepancies(closes, actions, listings)
    ) == [
        ("MISSED", day("01-04"), "unrecorded", 1, 2, False),
        ("WRONG", day("01-04"), "misrecorded", 4, 2, True),
    ]


def test_price_spike_is_excluded_from_bar_high_and_close(spark):
    raw = make_raw_df(
        spark,
        [
            make_tick("A", f"01-02 10:0{n}", close)
            for n, close in enumerate([10, 10, 10, 10, 10.5, 105])
        ],
    )
    bars = anomalies.build_bars_excluding(
        current_ticks(raw), anomalies.find_price_spikes(current_closes(raw))
    )
    assert collect_sorted_rows(
        bars, "high_price", "close_price", "tick_count", "misprints"
    ) == [(10.5, 10.5, 5, 1)]


def test_split_audit_classifies_each_entry_against_prices(spark):
    rows = [
        (
            symbol,
            day(f"01-{day_of_month:02}"),
            50.0 if symbol == "HALVED" and day_of_month >= 8 else 100.0,
        )
        for symbol in ("HALVED", "FLAT")
        for day_of_month in range(1, 29)
    ]
    expected_verdicts = {
        ("HALVED", "01-08", 3.0): "superseded",
        ("HALVED", "01-08", 2.0): "confirmed",
        ("HALVED", "01-05", 2.0): "wrong_date",
        ("HALVED", "01-09", 0.5): "inverted",
        ("HALVED", "01-10", 5.0): "wrong_ratio",
        ("HALVED", "01-11", None): "no_ratio",
        ("HALVED", "01-22", 2.0): "not_seen",
        ("FLAT", "01-08", 2.0): "not_seen",
        ("FLAT", "01-09", 1.1): "unverifiable",
        ("FLAT", "01-27", 2.0): "unverifiable",
        ("SILENT", "01-08", 2.0): "unverifiable",
    }
    vendor_splits = [
        (entry_id, symbol, day(ex_date), ratio)
        for entry_id, (symbol, ex_date, ratio) in enumerate(expected_verdicts)
    ]
    closes = create_small_df(
        spark, rows, "symbol string, trade_date date, close_price double"
    )
    audit = corporate.audit_split_register(
        closes, create_small_df(spark, vendor_splits, schemas.VENDOR_SPLITS)
    )
    assert collect_sorted_rows(audit, "entry_id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )


def test_split_audit_confirms_only_actual_splits(spark, data_dir):
    splits = read_table(spark, data_dir, "corporate_actions").where("kind = 'split'")
    actual_splits = set(collect_sorted_rows(splits, "symbol", "ex_date", "ratio"))
    audit = collect_sorted_rows(
        queries.vendor_split_audit(spark, data_dir),
        "symbol",
        "ex_date",
        "ratio",
        "verdict",
    )
    assert {row[:3] for row in audit if row[3] == "confirmed"} <= actual_splits
    assert (
        not {
            row[:3]
            for row in audit
            if row[3] in ("wrong_date", "inverted", "wrong_ratio", "not_seen")
        }
        & actual_splits
    )
    assert {row[3] for row in audit} > {"confirmed"}

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    day,
    expected_rows,
    make_raw_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars import schemas
from tickbars.analytics import (
    indicators,
    market,
    peers,
    queries,
    renames,
    returns,
    similarity,
    sketches,
)
from tickbars.operators.frames import create_small_df


def nth_day(offset: int):
    return day("01-01") + timedelta(int(offset))


def make_closes_df(spark, **series):
    rows = [
        (symbol, nth_day(offset), float(close))
        for symbol in series
        for offset, close in enumerate(series[symbol])
    ]
    return create_small_df(
        spark, rows, "symbol string, trade_date date, close_price double"
    )


def make_returns_df(spark, matrix: np.ndarray):
    """Build a daily returns DataFrame from a symbol-by-day matrix, skipping NaN entries."""
    rows = [
        (f"S{row:04}", nth_day(column), value)
        for (row, column), value in np.ndenumerate(matrix)
        if not np.isnan(value)
    ]
    return create_small_df(
        spark, rows, "symbol string, trade_date date, daily_return double"
    )


def test_max_drawdown_uses_exact_comparison(spark):
    closes_df = make_closes_df(
        spark,
        EQUAL=[0.3, 0.3, 0.27, 0.3, 1.1, 0.99],
        CLOSE=[1000, 999.999999999, 1000.000000001, 1000, 2000, 1999.999999998],
        HUGE=[4e15, 2e15, 1e15],
        RISING=[1, 1, 2],
    )
    assert_same_rows(
        collect_sorted_rows(returns.compute_max_drawdown(closes_df)),
        [
            ("EQUAL", 0.1, nth_day(0), nth_day(2), nth_day(3)),
            ("CLOSE", 1e-12, nth_day(0), nth_day(1), nth_day(2)),
            ("HUGE", 0.75, nth_day(0), nth_day(2), None),
            ("RISING", 0.0, None, None, None),
        ],
    )


def test_exact_ten_percent_move_confirms_trend_reversal(spark):
    swings_df = indicators.find_trend_swings(
        make_closes_df(spark, A=[0.7, 0.7, 0.630000001, 0.63, 0.63, 0.693, 0.65], B=[1])
    )
    assert collect_sorted_rows(swings_df, "turn_date", "kind", "confirmed_on") == [
        (nth_day(0), "peak", nth_day(3)),
        (nth_day(3), "trough", nth_day(5)),
    ]


def test_equal_moving_averages_produce_no_crossover(spark):
    assert indicators.find_moving_average_crossovers(
        make_closes_df(spark, A=[0.1] * 45, B=[0.7] * 45)
    ).isEmpty()


def test_rsi_is_null_until_price_changes(spark):
    averages_df = indicators.compute_exponential_averages(
        make_closes_df(spark, A=[5, 5, 18], B=[2])
    )
    assert_same_rows(
        collect_sorted_rows(averages_df, "symbol", "ema_12", "rsi_14"),
        [("A", 5, None), ("A", 5, None), ("A", 7.0, 100), ("B", 2, None)],
    )


@pytest.mark.parametrize(
    ("benchmark", "expected"),
    [("S0000", (0.0, 0.1, None)), ("S0001", (None, None, None))],
)
def test_betas_of_constant_returns(spark, benchmark, expected):
    matrix = np.array([np.linspace(-0.1, 0.1, 20), np.full(20, 0.1)])
    assert_same_rows(
        collect_sorted_rows(
            market.compute_betas(make_returns_df(spark, matrix), benchmark),
            "beta",
            "alpha",
            "correlation",
        ),
        [expected],
    )


@pytest.fixture(scope="module")
def peer_group(spark):
    """Return the daily returns, listings and expected pairwise correlations for 40 peers.

    The series have missing days and include a chain where only nearby symbols correlate, noise and constant periods.
    """
    rng = np.random.default_rng(3)
    factors = rng.normal(0, 0.01, (30, 90))
    matrix = np.vstack(
        [
            [factors[start : start + 5].sum(axis=0) for start in range(24)],
            rng.normal(0, 0.01, (16, 90)),
        ]
    )
    matrix[rng.random(matrix.shape) < 0.15] = np.nan
    matrix[-1], matrix[-2, :40], matrix[-3, 40:], matrix[-4, 33:] = (
        0.1,
        0.3,
        np.nan,
        np.nan,
    )
    matrix = rng.permutation(matrix)
    expected = []
    for a, b in combinations(range(len(matrix)), 2):
        x, y = matrix[[a, b]][:, ~np.isnan(matrix[a] + matrix[b])]
        if len(x) >= 30:
            correlation = np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else None
            expected.append((f"S{a:04}", f"S{b:04}", "G", len(x), correlation))
    listings_df = create_small_df(
        spark,
        [(f"S{row:04}", "G") for row in range(len(matrix))],
        "symbol string, peer_group string",
    )
    return make_returns_df(spark, matrix), listings_df, expected


@pytest.mark.parametrize("block_size", [6, 500])
def test_tiles_cover_each_peer_pair_once(peer_group, block_size):
    returns_df, listings_df, expected = peer_group
    assert_same_rows(
        collect_sorted_rows(
            peers.compute_peer_correlations(
                returns_df, listings_df, block_size=block_size
            )
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [3, 500])
def test_clusters_merge_across_tiles(peer_group, block_size):
    returns_df, listings_df, pairs = peer_group
    clusters = {}
    for a, b, *_, correlation in pairs:
        if (correlation or 0) >= 0.6:
            merged = clusters.get(a, {a}) | clusters.get(b, {b})
            clusters |= dict.fromkeys(merged, merged)
    assert max(map(len, clusters.values())) > 20
    clusters_df = peers.find_comovement_clusters(
        returns_df, listings_df, block_size=block_size
    )
    assert collect_sorted_rows(clusters_df) == sorted(
        (symbol, min(members), len(members)) for symbol, members in clusters.items()
    )


def assert_similar_pairs_found(actual: list[tuple], daily_returns: list[tuple]) -> None:
    series = defaultdict(dict)
    for symbol, date, value in daily_returns:
        series[symbol][date] = np.clip(value, -0.1, 0.1)
    symbols = sorted(
        symbol
        for symbol, values in series.items()
        if len(values) >= 30 and any(values.values())
    )
    dates = {date for _, date, _ in daily_returns}
    vectors = np.array(
        [[series[symbol].get(date, 0) for date in dates] for symbol in symbols]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    expected = {
        (symbols[a], symbols[b]): cosines[a, b]
        for a, b in zip(*np.nonzero(np.triu(cosines >= 0.7, 1)))
    }
    assert len({row[:2] for row in actual}) == len(actual) >= 0.95 * len(expected) > 0
    assert all(
        similarity == pytest.approx(expected[a, b]) for a, b, similarity in actual
    )


def test_finds_similar_symbols_near_threshold_and_in_oversized_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "BUCKET_SIZE", 8)
    rng = np.random.default_rng(4)
    matrix = np.repeat(rng.normal(0, 0.04, (80, 50)), 5, axis=0) + rng.normal(
        0, 0.025, (400, 50)
    )
    matrix[rng.random(matrix.shape) < 0.02] = np.nan
    matrix[:25], matrix[25], matrix[26, 29:] = matrix[0], 0, np.nan
    returns_df = make_returns_df(spark, matrix)
    assert_similar_pairs_found(
        collect_sorted_rows(similarity.find_similar_symbols(returns_df, block_size=16)),
        collect_sorted_rows(returns_df),
    )


def test_lsh_band_count_grows_sublinearly_with_symbol_count():
    small, large = (
        similarity.Banding.for_search(size, 0.7, 0.005) for size in (10**4, 10**7)
    )
    assert large.bands < 25 * small.bands


@pytest.mark.parametrize("dataset", ["data_dir", "messy_dir"])
def test_approx_quantiles_are_within_rank_error(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    groups = defaultdict(list)
    for volume, symbol in expected_rows(dataset_dir, "ticks", "volume", "symbol"):
        if volume is not None:
            groups[symbol].append(volume)
            groups[None].append(volume)
    actual = collect_sorted_rows(queries.approx_tick_quantiles(spark, dataset_dir))
    assert {row[:2] for row in actual} == {
        (symbol, percentile) for symbol in groups for percentile in (50, 90, 99)
    }
    for symbol, percentile, count, volume in actual:
        lower_rank = bisect_left(groups[symbol], volume)
        upper_rank = bisect_right(groups[symbol], volume)
        assert count == len(groups[symbol]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.002) * count
            and upper_rank >= (percentile / 100 - 0.002) * count
        )


def test_merged_sketch_estimates_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for date, *key in expected_rows(
        data_dir, "clean_rows", "trade_date", "symbol", "tick_at"
    ):
        for period in (
            ("day", date),
            ("week", date - timedelta(date.weekday())),
            ("month", date.replace(day=1)),
        ):
            keys_by_period[period].append(tuple(key))
    actual = collect_sorted_rows(queries.approx_distinct_counts(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*period, len(keys)) for period, keys in keys_by_period.items()
    )
    for *period, _, approx_symbols, approx_ticks in actual:
        keys = set(keys_by_period[tuple(period)])
        assert (approx_symbols, approx_ticks) == pytest.approx(
            (len({symbol for symbol, _ in keys}), len(keys)), rel=0.05, abs=2
        )


def test_sketches_count_blank_symbol(spark):
    raw_df = make_raw_df(
        spark, [make_tick(symbol, "01-02 10:00") for symbol in ("", " ", "a", "A")]
    )
    estimates_df = sketches.estimate_distinct_counts(
        sketches.build_daily_sketches(raw_df)
    )
    assert set(collect_sorted_rows(estimates_df, "approx_symbols", "approx_ticks")) == {
        (2, 2)
    }


def test_split_under_new_ticker_adjusts_old_ticker_closes(spark):
    closes_df = make_closes_df(spark, OLD=[30, 32, 99], NEW=[0, 0, 17, 18]).where(
        "close_price > 0"
    )
    actions = [
        (1, "OLD", "rename", nth_day(2), None, "NEW"),
        (2, "NEW", "split", nth_day(2), 2.0, None),
    ]
    history_df = renames.build_continuous_histories(
        closes_df, create_small_df(spark, actions, schemas.CORPORATE_ACTIONS)
    )
    assert collect_sorted_rows(history_df, "symbol", "adj_close", "traded_as") == [
        ("NEW", 15, "OLD"),
        ("NEW", 16, "OLD"),
        ("NEW", 17, "NEW"),
        ("NEW", 18, "NEW"),
    ]

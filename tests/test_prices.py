import math
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import day, make_raw_df, collect_sorted_rows, make_tick
from tickbars.analytics import indicators, returns, sketches
from tickbars.functions.prices import (
    as_decimal,
    checked_price,
    growth_rate,
    rounded_return,
)
from tickbars.models.closes import daily_closes
from tickbars.models.daily_prices import daily_prices, with_average_close
from tickbars.models.ticks import current_closes, current_ticks, staged_ticks
from tickbars.operators.frames import create_small_df
from tickbars.quality.anomalies import find_price_spikes
from tickbars.streaming.job import replay_batches
from tickbars.streaming.monitors import PriceAlerts

BILLIONTH = Decimal("1e-9")
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
LARGE_PRICE_PAIRS = [
    ("1e22", "10.01"),
    ("9e28", "1.3"),
    ("10.01", "1e22"),
    ("-7e27", "9e28"),
    ("2.0000000010e25", "2e25"),
]


def round_to_nine_decimals(value: Decimal) -> Decimal:
    with localcontext(prec=80):
        return value.quantize(BILLIONTH, ROUND_HALF_UP)


def prices(limit: int):
    return st.one_of(
        *(st.decimals(-limit, limit, places=places) for places in (0, 2, 9))
    )


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(-1e15, 1e15) | st.floats(-10, 10), min_size=40, max_size=80))
@example(
    [
        5e-10,
        -5e-10,
        4.9e-10,
        1.0000000005,
        35.81000000000001,
        -0.0,
        8388607.999999999,
        123456789.123456789,
    ]
)
def test_rounded_double_converts_to_matching_decimal(spark, values):
    df = create_small_df(spark, list(enumerate(values)), "id int, price double")
    staged_df = df.withColumn("price", checked_price("price")).select(
        "id", as_decimal("price")
    )
    assert collect_sorted_rows(staged_df) == [
        (row_id, round_to_nine_decimals(Decimal(repr(value))))
        for row_id, value in enumerate(values)
    ]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(prices(10**5) | prices(10**15), prices(10**5)),
        min_size=40,
        max_size=80,
    )
)
@example(
    [
        (Decimal("10.25"), Decimal("10.24")),
        (Decimal("-10.25"), Decimal("-10.24")),
        (Decimal(4), Decimal(3)),
    ]
)
@example(
    [
        (Decimal("2000.000001001"), Decimal("2000.000000001")),
        (Decimal(10**12), BILLIONTH),
        (Decimal(1), Decimal(0)),
    ]
)
@example(
    [
        (Decimal("10.23"), Decimal("10.24")),
        (Decimal("-10.23"), Decimal("10.24")),
        (Decimal(5), Decimal(5)),
    ]
)
@example([(Decimal(close), Decimal(open_)) for close, open_ in LARGE_PRICE_PAIRS])
def test_returns_round_half_up_without_double_rounding(spark, pairs):
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    df = create_small_df(spark, rows, "id int, close decimal(38,9), open decimal(38,9)")
    with localcontext(prec=80):
        expected = [
            (row_id, round_to_nine_decimals((close - open_) / open_) if open_ else None)
            for row_id, close, open_ in rows
        ]
    assert (
        collect_sorted_rows(df.select("id", rounded_return("close", "open")))
        == expected
    )


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(st.none() | prices(10**5) | prices(10**29 - 1), min_size=40, max_size=80)
)
@example(
    [
        Decimal("1.5"),
        Decimal("3e25"),
        *[None] * 7,
        *[Decimal(10**29 - 1)] * 7,
        *[Decimal(1 - 10**29)] * 7,
    ]
)
@example(
    [
        BILLIONTH,
        Decimal(0),
        *[None] * 6,
        -BILLIONTH,
        Decimal(0),
        *[None] * 6,
        Decimal("-3e25"),
        BILLIONTH,
    ]
)
def test_7d_moving_average_is_exact_across_decimal_range(spark, closes):
    rows = [
        ("A", day("01-01") + timedelta(day_offset), close)
        for day_offset, close in enumerate(closes)
    ]
    bars_df = create_small_df(
        spark, rows, "symbol string, trade_date date, close_price decimal(38,9)"
    )
    windows = (
        [close for close in closes[max(0, end - 6) : end + 1] if close is not None]
        for end in range(len(closes))
    )
    with localcontext(prec=80):
        expected = [
            round_to_nine_decimals(sum(window) / len(window)) if window else None
            for window in windows
        ]
    assert [
        row[-1] for row in collect_sorted_rows(with_average_close(bars_df))
    ] == expected


def test_return_is_null_when_either_price_is_null(spark):
    df = create_small_df(spark, [(None, 1.0), (1.0, None)], "close double, open double")
    assert collect_sorted_rows(df.select(rounded_return("close", "open"))) == [
        (None,),
        (None,),
    ]


def test_equal_ratios_give_equal_growth_rates(spark):
    df = create_small_df(
        spark,
        [(1.1, 1.0), (1.21, 1.1), (3.3, 3.0), (0.77, 0.7)],
        "new double, old double",
    )
    assert collect_sorted_rows(df.select(growth_rate("new", "old")).distinct()) == [
        (0.1,)
    ]


@pytest.mark.parametrize("price", [math.nan, math.inf, -math.inf, 1e29])
def test_invalid_price_fails_staging_even_in_superseded_version(spark, price):
    raw_df = make_raw_df(
        spark,
        [
            make_tick("A", "01-02 10:00", low=price),
            make_tick("A", "01-02 10:00", loaded="01-03 06:00"),
        ],
    )
    with pytest.raises(PySparkException, match="low_price is not a usable price"):
        staged_ticks(raw_df).collect()


def test_staging_accepts_prices_near_decimal_limit(spark):
    staged_df = staged_ticks(make_raw_df(spark, [make_tick("A", "01-02 10:00", 9e28)]))
    assert collect_sorted_rows(staged_df.select(F.col("close_price"))) == [
        (Decimal("9e28"),)
    ]


@pytest.mark.parametrize("misprint", [1e22, 9e28])
def test_extreme_price_does_not_overflow_models_or_analytics(spark, tmp_path, misprint):
    rows = [
        make_tick("A", f"01-{day_of_month:02} 10:0{minute}", 10 - day_of_month / 10)
        for day_of_month in range(1, 26)
        for minute in range(5)
    ]
    raw_df = make_raw_df(
        spark, [*rows, make_tick("A", "01-12 10:05", misprint, open=9)]
    )
    outlier_price = Decimal(repr(misprint))
    bar = daily_prices(raw_df).where("trade_date = '2025-01-12'").first()
    with localcontext(prec=80):
        assert (bar.close_price, bar.intraday_return_pct) == (
            outlier_price,
            round_to_nine_decimals(outlier_price / Decimal("8.8") - 1),
        )
    assert float(bar.close_price_7d_avg) == pytest.approx(misprint / 7)

    closes_df = daily_closes(raw_df)
    assert collect_sorted_rows(
        indicators.find_moving_average_crossovers(closes_df), "trade_date", "signal"
    ) == [(day("01-12"), "up"), (day("01-19"), "down")]
    assert (day("01-12"), "peak", outlier_price) in collect_sorted_rows(
        indicators.find_trend_swings(closes_df), "turn_date", "kind", "close_price"
    )
    assert collect_sorted_rows(
        returns.compute_max_drawdown(closes_df), "peak_date", "trough_date"
    ) == [(day("01-12"), day("01-25"))]
    assert collect_sorted_rows(
        find_price_spikes(current_closes(raw_df)), "close_price"
    ) == [(outlier_price,)]
    assert set(
        collect_sorted_rows(
            replay_batches(PriceAlerts, str(tmp_path), [raw_df]).alerts(), "high_close"
        )
    ) == {(outlier_price,)}


def test_volume_quantiles_are_exact_beyond_double_precision(spark):
    ticks_df = current_ticks(
        make_raw_df(spark, [make_tick("A", "01-02 10:00", volume=2**53 + 1)])
    )
    assert set(
        collect_sorted_rows(sketches.estimate_volume_quantiles(ticks_df), "volume")
    ) == {(2**53 + 1,)}

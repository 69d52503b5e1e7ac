import random
from decimal import Decimal

import pytest

from tests.support import (
    utc_timestamp,
    day,
    make_raw_df,
    collect_sorted_rows,
    make_tick,
)
from tickbars.functions.text import WHITE_SPACE
from tickbars.models import history
from tickbars.models.bars import first_last_prices
from tickbars.models.closes import daily_closes
from tickbars.models.daily_prices import daily_prices
from tickbars.models.ticks import current_ticks, staged_ticks

RAW = [
    (
        " aaa ",
        utc_timestamp("01-02 14:30"),
        3.0,
        3.5,
        2.5,
        3.2,
        100,
        utc_timestamp("01-03 06:00"),
        None,
    ),
    (
        "AAA",
        utc_timestamp("01-02 23:59:59"),
        3.2,
        9.0,
        3.1,
        8.0,
        999,
        utc_timestamp("01-03 06:00"),
        None,
    ),
    (
        "aaa",
        utc_timestamp("01-02 23:59:59"),
        3.2,
        4.5,
        3.1,
        4.0,
        200,
        utc_timestamp("01-03 07:00"),
        None,
    ),
    (
        "AAA",
        utc_timestamp("01-03 00:00"),
        0.0,
        6.0,
        0.0,
        6.0,
        None,
        utc_timestamp("01-04 06:00"),
        None,
    ),
    (
        "AAA",
        utc_timestamp("01-08 15:00"),
        8.0,
        8.0,
        7.0,
        7.0,
        50,
        utc_timestamp("01-09 06:00"),
        None,
    ),
    ("AAA", utc_timestamp("01-08 15:00"), 1.0, 1.0, 1.0, 1.0, 1, None, None),
    (
        "AAA",
        utc_timestamp("01-09 15:00"),
        6.0,
        10.0,
        6.0,
        10.0,
        60,
        utc_timestamp("01-10 06:00"),
        None,
    ),
    (
        "BBB",
        utc_timestamp("01-02 14:30"),
        None,
        21.0,
        19.0,
        20.0,
        10,
        utc_timestamp("01-03 06:00"),
        None,
    ),
    (
        "BBB",
        utc_timestamp("01-02 14:31"),
        20.0,
        22.0,
        20.0,
        22.0,
        None,
        utc_timestamp("01-03 06:00"),
        None,
    ),
    (
        None,
        utc_timestamp("01-02 14:30"),
        1.0,
        1.0,
        1.0,
        1.0,
        1,
        utc_timestamp("01-03 06:00"),
        None,
    ),
    ("BBB", None, 1.0, 1.0, 1.0, 1.0, 1, utc_timestamp("01-03 06:00"), None),
    (
        "  ",
        utc_timestamp("01-02 14:30"),
        10.24,
        10.25,
        10.24,
        10.25,
        5,
        utc_timestamp("01-03 06:00"),
        None,
    ),
]


def fact(symbol, trade_date, measures):
    return (
        symbol,
        day(trade_date),
        *(None if value == "-" else Decimal(value) for value in measures.split()),
    )


FACTS = [
    fact("", "01-02", "10.24 10.25 10.24 10.25 5 1 0.000976563 10.25"),
    fact("AAA", "01-02", "3 4.5 2.5 4 300 2 0.333333333 4"),
    fact("AAA", "01-03", "0 6 0 6 - 1 - 5"),
    fact("AAA", "01-08", "8 8 7 7 50 1 -0.125 5.666666667"),
    fact("AAA", "01-09", "6 10 6 10 60 1 0.666666667 7.666666667"),
    fact("BBB", "01-02", "- 22 19 22 10 2 - 22"),
]


def test_daily_prices_match_hand_computed_rows(spark):
    assert collect_sorted_rows(daily_prices(make_raw_df(spark, RAW))) == FACTS


@pytest.mark.parametrize("partitions", [1, 7])
def test_daily_prices_ignore_row_order_and_duplicate_loads(spark, partitions):
    rows = RAW * 3
    random.Random(partitions).shuffle(rows)
    assert (
        collect_sorted_rows(
            daily_prices(make_raw_df(spark, rows).repartition(partitions))
        )
        == FACTS
    )


def test_trims_only_leading_and_trailing_whitespace_from_symbols(spark):
    rows = [make_tick(f"{space}ä b{space}", "01-02 10:00") for space in WHITE_SPACE] + [
        make_tick("​X", "01-02 10:00")
    ]
    assert collect_sorted_rows(staged_ticks(make_raw_df(spark, rows)), "symbol") == [
        ("Ä B",),
        ("​X",),
    ]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (
            {"loaded": "01-03 07:00", "file": "a", "close": None},
            {"loaded": "01-03 06:00", "file": "b", "close": 9},
        ),
        ({"loaded": "01-03 06:00"}, {"file": "b", "close": 9}),
        ({"file": "\U0001f4c8"}, {"file": "Ａ", "close": 9}),
        ({"close": -1, "open": 1}, {"close": None, "open": 2}),
        ({"close": 2, "open": 3}, {"close": 2.0000000000001, "open": 1}),
        ({"volume": -1}, {"volume": None}),
    ],
)
def test_deduplication_keeps_entire_row_of_highest_version(spark, winner, loser):
    expected_tick, superseded_tick = (
        make_tick("A", "01-02 10:00", **overrides) for overrides in (winner, loser)
    )
    assert collect_sorted_rows(
        current_ticks(
            make_raw_df(spark, [superseded_tick, expected_tick, superseded_tick])
        )
    ) == [expected_tick]


def test_daily_closes_omit_day_when_last_tick_has_null_close(spark):
    rows = [
        make_tick("A", "01-02 10:00", 5),
        make_tick("A", "01-02 11:00", 6),
        make_tick("A", "01-02 11:00", None, loaded="01-03 06:00"),
        make_tick("A", "01-03 10:00", 7, loaded="01-09 06:00"),
        make_tick("A", "01-03 11:00", 8),
    ]
    assert collect_sorted_rows(daily_closes(make_raw_df(spark, rows))) == [
        ("A", day("01-03"), 8)
    ]


def test_first_last_prices_preserve_null_positions(spark):
    rows = [
        make_tick("A", f"01-02 10:0{minute}", price)
        for minute, price in enumerate([None, 2, 2, 4])
    ]
    assert collect_sorted_rows(
        first_last_prices(current_ticks(make_raw_df(spark, rows)))
    ) == [("A", day("01-02"), (None, 2, 2), (4, 2, 2), None, 4)]


def test_snapshot_includes_loads_at_as_of_timestamp(spark):
    snapshot_df = history.snapshot_as_of(
        make_raw_df(spark, RAW), utc_timestamp("01-03 06:00")
    )
    assert collect_sorted_rows(
        daily_prices(snapshot_df).where("symbol = 'AAA'"), "trade_date", "close_price"
    ) == [
        (day("01-02"), 8),
        (day("01-08"), 1),
    ]

"""A small synthetic dataset with many edge cases that are rare in real data.

Low-cardinality prices produce ties, constant-price runs and exact threshold hits. Ticks fall on session
boundaries, interval boundaries and midnight. Keys, load times and prices are often null or duplicated.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tickbars.functions.times import utc_midnight
from tickbars.operators.frames import create_small_df
from tickbars.sources.dataset import TABLE_SCHEMAS, table_path

FIRST_DAY = date(2025, 1, 27)
DAYS = [FIRST_DAY + timedelta(offset) for offset in range(85)]
SYMBOLS = ["IDX0", "AAA", "BBB", "CCC", "DDD", "FLAT", "ÄÖ.B", "", "\U0001f4c8", "Ａ"]
MINUTES = [0, 1, 869, 870, 871, 899, 900, 901, 915, 930, 931, 1259, 1260, 1430, 1439]
PRICES = [90, 99, 100, 100, 100, 100, 105, 110, 110.00000000001, 121]


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value, *replacements):
        return rng.choice(replacements) if rng.random() < 0.06 else value

    def generate_tick_versions(
        symbol: str, time: datetime, close: float, flat: bool
    ) -> list[tuple]:
        rows = []
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            load_offset_hours = rng.choice([30, 30, 30, 36, 37, 96, 97, 700, 5])
            noisy_prices = (
                maybe_corrupt(rng.choice([close, close + 1]), None, 0, -close)
                for _ in range(4)
            )
            prices = [close] * 4 if flat else list(noisy_prices)
            run_date = (
                utc_midnight(time.date()) + timedelta(hours=load_offset_hours - 30)
            ).date()
            rows.append(
                (
                    maybe_corrupt(
                        symbol, f" {symbol.lower()}\n", f" {symbol}\xa0", None
                    ),
                    maybe_corrupt(time, time, None),
                    *(price if price is None else float(price) for price in prices),
                    maybe_corrupt(rng.choice([10, 10, 20, 90]), None, 0, -5, 2**33),
                    maybe_corrupt(
                        utc_midnight(time.date()) + timedelta(hours=load_offset_hours),
                        None,
                    ),
                    maybe_corrupt(
                        f"dt={run_date}/ticks_{run_date}.jsonl", None, "by hand"
                    ),
                )
            )
        return rows + rows[: rng.choice([0, 0, 0, 1])]

    rows = []
    for day in DAYS[:40] + DAYS[43:]:
        market_price = rng.choice(PRICES)
        for symbol in rng.sample(SYMBOLS, rng.choice([2, 9, 10, 10])):
            flat = symbol == "FLAT" or rng.random() < 0.3
            for minute in rng.sample(MINUTES, rng.choice([1, 3, 12])):
                time = utc_midnight(day) + timedelta(
                    minutes=minute, microseconds=rng.choice([0, 0, 0, 1, 59_999_999])
                )
                close = (
                    50
                    if symbol == "FLAT"
                    else market_price if rng.random() < 0.85 else rng.choice(PRICES)
                )
                rows += generate_tick_versions(symbol, time, close, flat)
    for step in range(300):
        time = utc_midnight(DAYS[7]) + timedelta(hours=15, seconds=20 * step)
        rows += generate_tick_versions(
            "AAA", time, [100, 100, 111, 100][step // 17 % 4], flat=step % 29 > 2
        )
    rows += generate_tick_versions(
        "OLD", datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC), 7, flat=True
    )
    rows += generate_tick_versions(
        "OLD", datetime(1970, 1, 1, tzinfo=UTC), 8, flat=True
    )
    rng.shuffle(rows)
    return rows


def _generate_calendar_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for day in DAYS[2:20] + DAYS[21:]:
        bounds = utc_midnight(day) + timedelta(minutes=870), utc_midnight(
            day
        ) + timedelta(minutes=1260)
        partial_bounds = [(None, bounds[1]), (bounds[0], None)]
        rows.append(
            (
                day,
                *(
                    (None, None)
                    if day.weekday() > 4
                    else rng.choice([bounds] * 12 + partial_bounds)
                ),
            )
        )
    return rows


LISTINGS = [
    ("IDX0", "Index", "X", None, None, None, None),
    ("AAA", "A Inc", "X", "tech", "G1", DAYS[5], None),
    ("BBB", None, None, "tech", "G1", None, DAYS[50]),
    ("CCC", "C Inc", "Y", "unknown", "G1", date(2001, 1, 1), date(2099, 1, 1)),
    ("FLAT", "F Inc", "Y", "Tech", "G1", DAYS[30], DAYS[10]),
    ("\U0001f4c8", "Chart", "Y", "", "G2", None, None),
    ("Ａ", "Wide", "Y", "", "G2", None, None),
    ("ddd", "Lower case", "Y", "tech", "G2", None, None),
    ("SILENT", "Never trades", "X", "tech", "G2", DAYS[3], DAYS[60]),
]

ACTIONS = [
    (1, "AAA", "split", DAYS[10], 2.0, None),
    (2, "AAA", "split", DAYS[10], 3.0, None),
    (3, "AAA", "split", DAYS[10], None, None),
    (4, "AAA", "split", DAYS[50], 0.1, None),
    (5, "BBB", "split", DAYS[20], float("nan"), None),
    (6, "BBB", "split", DAYS[21], float("inf"), None),
    (7, "BBB", "Split", DAYS[22], 2.0, None),
    (8, "BBB", "rename", DAYS[5], None, "GONE"),
    (9, "BBB", "rename", DAYS[9], None, "MID"),
    (10, "MID", "rename", DAYS[9], None, "ELSE"),
    (11, "MID", "rename", DAYS[9], None, "CCC"),
    (12, "DDD", "rename", DAYS[1], None, "LOOP1"),
    (13, "LOOP1", "rename", DAYS[2], None, "LOOP2"),
    (14, "LOOP2", "rename", DAYS[3], None, "LOOP1"),
    (15, "AAA", "rename", DAYS[3], None, "AAA"),
    (16, "AAA", "rename", DAYS[4], None, None),
]


def write_messy_dataset(spark: SparkSession, folder: Path, seed: int = 5) -> str:
    """Write the source tables used by the models and analyses. All other tables are written empty."""
    rng = random.Random(seed)
    rows_by_table = {
        "raw_ticks": _generate_raw_rows(rng),
        "market_calendar": _generate_calendar_rows(rng),
        "listings": LISTINGS,
        "corporate_actions": ACTIONS,
        "vendor_splits": [
            (action_id, symbol, day, ratio)
            for action_id, symbol, action_type, day, ratio, _ in ACTIONS
            if action_type == "split"
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        create_small_df(spark, rows_by_table.get(name, []), schema).coalesce(
            3
        ).write.parquet(table_path(str(folder), name))
    return str(folder)

"""Compare the skew-resistant operators with brute-force results, using low thresholds to cover every code path."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, utc_timestamp, collect_sorted_rows
from tickbars.operators import medians
from tickbars.operators.asof import with_prevailing_quote
from tickbars.operators.frames import create_small_df, union_all
from tickbars.operators.graphs import resolve_chain_ends, connected_components
from tickbars.operators.latest import collect_first_values
from tickbars.operators.neighbours import with_neighbours
from tickbars.operators.ranking import rank_descending
from tickbars.operators.totals import with_group_total, with_running_total


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def nulls_least(values: tuple) -> tuple:
    return tuple((value is not None, value or 0) for value in values)


def test_union_keeps_duplicates_and_fills_missing_columns(spark):
    dfs = [
        create_small_df(spark, [(1, "x")], "a int, b string"),
        create_small_df(spark, [(1,), (1,)], "a int"),
    ]
    assert collect_sorted_rows(union_all(dfs)) == [(1, None), (1, None), (1, "x")]


def test_collect_first_values_keeps_nulls_and_small_groups(spark):
    df = create_small_df(
        spark,
        [("a", 3, 30), ("a", 1, None), ("a", 2, 20), ("b", 1, 5)],
        "key string, at int, value int",
    )
    assert collect_sorted_rows(
        collect_first_values(df, ["key"], ["at"], "value", 2)
    ) == [("a", (None, 20)), ("b", (5,))]


@pytest.mark.parametrize("rows_per_task", [7, 10_000])
def test_ranks_and_neighbours_are_correct_for_skewed_keys(
    spark, draw, many_partitions, rows_per_task
):
    rows = (
        [("copies", 1, 1)] * 60 + [("copies", None, None)] * 9 + [("single", 1, None)]
    )
    rows += [
        (
            draw.choice(["hot", "hot", "warm"]),
            draw.choice([None, *range(9)]),
            draw.randrange(9),
        )
        for _ in range(300)
    ]
    expected = []
    for key, values in group_rows(rows).items():
        padded = [
            (None, None),
            *sorted(values, key=nulls_least, reverse=True),
            (None, None),
        ]
        expected += [
            (
                key,
                *padded[rank],
                rank,
                *padded[rank - 1],
                *padded[rank + 1],
                rank == 1,
                rank == len(values),
            )
            for rank in range(1, len(values) + 1)
        ]
    ranked_df = rank_descending(
        create_small_df(spark, rows, "key string, x int, y int"),
        ["key"],
        ["x", "y"],
        rows_per_task,
    )
    flattened_df = ranked_df.selectExpr(
        "key", "x", "y", "rank", "above.*", "below.*", "above IS NULL", "below IS NULL"
    )
    assert_same_rows(
        collect_sorted_rows(flattened_df.toDF(*map(str, range(10)))), expected
    )


@pytest.mark.parametrize("same_day", [True, False])
def test_neighbours_span_dense_and_sparse_chunks(spark, draw, same_day):
    offsets_by_symbol = {
        "dense": draw.sample(range(7200), 400),
        "sparse": draw.sample(range(200_000), 40),
        "alone": [5],
    }
    rows = [
        (symbol, utc_timestamp("01-02 23:00") + timedelta(seconds=offset), offset)
        for symbol in offsets_by_symbol
        for offset in offsets_by_symbol[symbol]
    ]
    expected = []
    for (symbol, _), ticks in group_rows(
        ((row[0], same_day and row[1].date()), row[2]) for row in rows
    ).items():
        padded = [None] * 3 + sorted(value for (value,) in ticks) + [None] * 3
        expected += [
            (
                symbol,
                padded[index],
                tuple(padded[index - 3 : index][::-1]),
                tuple(padded[index + 1 : index + 4]),
            )
            for index in range(3, len(padded) - 3)
        ]
    ticks = create_small_df(spark, rows, "symbol string, tick_at timestamp, value int")
    result_df = with_neighbours(
        ticks, "value", 3, same_day=same_day, chunk=timedelta(minutes=2)
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "symbol", "value", "before", "after"), expected
    )


def test_neighbours_distribute_hot_symbol_burst_across_partitions(spark):
    ticks_df = spark.range(60_000).selectExpr(
        "'HOT' AS symbol", "timestamp_micros(id * 5000) AS tick_at", "id AS value"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_rows = (
            with_neighbours(ticks_df, "value", 2)
            .selectExpr("spark_partition_id() AS task", "value", "before")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(
        row.before == [row.value - 1, row.value - 2]
        for row in result_rows
        if row.value > 1
    )
    assert (
        len(result_rows) == 60_000
        and max(Counter(row.task for row in result_rows).values()) < 15_000
    )


@pytest.mark.parametrize("max_age", [timedelta(minutes=15), timedelta(seconds=90)])
def test_asof_join_matches_latest_quote_within_max_age(spark, draw, max_age):
    start = utc_timestamp("01-02 23:00")
    epsilon = timedelta(microseconds=1)
    quotes = [
        (start + timedelta(seconds=second), float(second))
        for second in draw.sample(range(20_000), 25)
    ]
    tick_times = [
        start + timedelta(seconds=draw.randrange(-500, 21_000)) for _ in range(200)
    ]
    tick_times += [
        time + offset
        for time, _ in quotes
        for offset in (-epsilon, epsilon * 0, epsilon * 0, max_age, max_age + epsilon)
    ]
    expected = [
        (
            time,
            *max(
                (quote for quote in quotes if time - max_age <= quote[0] <= time),
                default=(None, None),
            ),
        )
        for time in tick_times
    ]
    ticks_df = create_small_df(
        spark, [(time,) for time in tick_times], "tick_at timestamp"
    )
    joined_df = with_prevailing_quote(
        ticks_df,
        create_small_df(spark, quotes, "quote_at timestamp, quote double"),
        max_age,
    )
    assert_same_rows(collect_sorted_rows(joined_df), expected)


@pytest.mark.parametrize("accuracy", [20, medians.SKETCH_ACCURACY])
def test_medians_are_exact_regardless_of_sketch_accuracy(
    spark, draw, monkeypatch, accuracy
):
    monkeypatch.setattr(medians, "SKETCH_ACCURACY", accuracy)
    group_sizes = [1, 2, 3, 4, 50, 51, 4000, 4001]
    rows = [
        (size, draw.lognormvariate(0, 3)) for size in group_sizes for _ in range(size)
    ]
    rows += [(None, value) for value in [0.0] * 500 + [1e9] * 500]
    df = create_small_df(
        spark, [*rows, (2, None)], "key int, value double"
    ).repartition(5)
    expected = [
        (key, statistics.median(value for (value,) in values))
        for key, values in group_rows(rows).items()
    ]
    assert_same_rows(
        collect_sorted_rows(medians.group_medians(df, ["key"], "value", "median")),
        expected,
    )


def test_totals_treat_null_as_grouping_key(spark, draw):
    rows = [
        (draw.choice(["a", None]), position, draw.randrange(9))
        for position in [None, *range(-40, 40)]
    ]
    df = create_small_df(spark, rows, "key string, position int, value int")
    running_total_df = with_running_total(
        df, "running", "value", ["position"], F.expr("floor(position / 7)"), key=["key"]
    )
    expected = [
        (
            *row,
            sum(other[2] for other in rows[: index + 1] if other[0] == row[0]),
            sum(other[2] for other in rows if other[0] == row[0]),
        )
        for index, row in enumerate(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(
            with_group_total(running_total_df, ["key"], F.sum("value").alias("total"))
        ),
        expected,
    )


def test_resolve_chain_ends_handles_long_chains_and_cycles(spark):
    cycles = {100: 101, 101: 102, 102: 100, 103: 100, 200: 201, 201: 200}
    successors = {node: node + 1 for node in range(40)} | cycles | {300: 20}
    chain_ends_df = resolve_chain_ends(
        create_small_df(spark, list(successors.items()), "node int, successor int")
    )
    unresolved_rows = [(node, None, None) for node in (100, 101, 102, 103, 200, 201)]
    assert collect_sorted_rows(chain_ends_df) == [
        (node, 40, 40 - node) for node in range(40)
    ] + unresolved_rows + [(300, 40, 21)]


def test_connected_components_of_path_and_star_graphs(spark, draw):
    nodes = draw.sample(range(1000), 120)
    path = nodes[:70]
    star = nodes[70:118]
    pair = nodes[118:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], other) for other in star),
        pair,
        pair[::-1],
        (2000, 2000),
    ]
    components_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component)) for component in (path, star, pair) for node in component
    )

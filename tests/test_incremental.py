import pytest
from pyspark.sql import functions as F

from tests.support import day, make_raw_df, collect_sorted_rows, make_tick
from tickbars.models.daily_prices import daily_prices
from tickbars.models.ticks import staged_ticks
from tickbars.plans import incremental
from tickbars.plans.warehouse import Warehouse
from tickbars.storage import table as tables
from tickbars.storage.cells import CELL_COLUMN, in_cells, with_cell

HISTORY = [
    make_tick(symbol, f"{date} 10:00", i + 1, high=50, loaded="01-01 06:00")
    for symbol in "AB"
    for i, date in enumerate(
        [
            "01-30",
            "02-02",
            "02-24",
            "02-27",
            "03-01",
            "03-05",
            "03-06",
            "03-30",
            "04-02",
        ]
    )
]


@pytest.mark.parametrize(
    ("new", "rewritten"),
    [
        ([make_tick("a", "02-27 10:00", 9, loaded="05-01 06:00")], {"02-01", "03-01"}),
        ([make_tick("A", "03-02 10:00", 9)], {"03-01"}),
        (
            [make_tick("A", "03-06 11:00", None), make_tick("NEW", "06-15 10:00")],
            {"03-01", "06-01"},
        ),
        ([make_tick(None, "03-06 11:00")], set()),
    ],
)
def test_refresh_matches_full_rebuild_and_rewrites_only_affected_partitions(
    spark, warehouse, new, rewritten
):
    table = warehouse.daily_prices
    raw_df = make_raw_df(spark, HISTORY + new)
    table.replace(daily_prices(make_raw_df(spark, HISTORY)))
    parts_before = table.version().parts
    for _ in range(2):
        incremental.refresh_daily_prices(table, raw_df, make_raw_df(spark, new))
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            daily_prices(raw_df)
        )
    assert {
        name[5:]
        for name, folder in table.version().parts.items()
        if folder != parts_before.get(name)
    } == rewritten


def test_interrupted_merge_resumes_from_unmerged_month(spark, warehouse):
    load_times = [None, "01-31 23:59:59.999999", "02-01 00:00", "03-05 06:00"]
    rows = [
        make_tick(symbol, "01-02 10:00", i, loaded=loaded_at)
        for i, loaded_at in enumerate(load_times)
        for symbol in "A" + "BCDE"[i]
    ]
    invalid_tick = make_tick("A", "01-02 10:00", float("nan"), loaded="03-01 06:00")
    with pytest.raises(Exception, match="not a usable price"):
        incremental.merge_new_loads(
            warehouse.staged_ticks, make_raw_df(spark, [*rows, invalid_tick])
        )

    table = Warehouse(spark, warehouse.root).staged_ticks
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        staged_ticks(make_raw_df(spark, rows[:6]))
    )
    assert incremental.merge_new_loads(table, make_raw_df(spark, rows)) == [
        day("03-01")
    ]
    assert incremental.merge_new_loads(table, make_raw_df(spark, rows)) == []
    incremental.merge_ticks(table, make_raw_df(spark, rows[:4]))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        staged_ticks(make_raw_df(spark, rows))
    )


def test_merge_handles_out_of_order_and_null_load_times(spark, warehouse):
    rows, table = [], warehouse.staged_ticks
    for i, loaded_at in enumerate(
        ["01-04 06:00", "01-03 06:00", None, "01-04 06:00", None, "01-01 06:00"]
    ):
        rows += [
            make_tick(symbol, "01-02 10:00", i, loaded=loaded_at)
            for symbol in ("A", f"S{i}")
        ]
        assert len(incremental.merge_new_loads(table, make_raw_df(spark, rows))) == 1
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            staged_ticks(make_raw_df(spark, rows))
        )


def test_late_ticks_do_not_rewrite_base_until_delta_layers_are_large(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)

    def make_ticks_df(num_ticks: int, version: int):
        return spark.range(num_ticks).selectExpr(
            "'A' AS symbol",
            "timestamp_seconds(1735776000 + id) AS timestamp",
            *(
                f"round(rand({version}) * 100, 2) AS {name}"
                for name in ("open", "high", "low", "close")
            ),
            "id AS volume",
            f"timestamp_seconds({version}) AS _ingested_at",
            "'file' AS _source_file",
        )

    table = warehouse.staged_ticks
    raw_df = make_ticks_df(40_000, 0)
    incremental.merge_ticks(table, raw_df)
    base_parts = table.version().parts
    for version, expected_layers in enumerate([1, 2, 1, 2], 1):
        folders_before = table.past_folders()
        incremental.merge_ticks(table, make_ticks_df(1, version))
        assert spark.read.parquet(*table.past_folders() - folders_before).count() <= 2
        assert (
            base_parts.items() < table.version().parts.items()
            and len(table.version().parts) == 1 + expected_layers
        )
        raw_df = raw_df.union(make_ticks_df(1, version))
        assert (
            table.read().exceptAll(staged_ticks(raw_df)).isEmpty()
            and table.read().count() == 40_000
        )
    incremental.merge_ticks(table, make_ticks_df(20_000, 9))
    assert table.version().parts.keys() == base_parts.keys()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        staged_ticks(raw_df.union(make_ticks_df(20_000, 9)))
    )


def test_late_tick_lookup_skips_unrelated_parquet_pages(spark, tmp_path):
    raw_table = tables.CellSortedTable(spark, str(tmp_path))
    ticks_df = spark.range(0, 300_000, 1, 1).select(
        F.expr("'s' || id % 1000 AS symbol"),
        F.expr("timestamp_seconds(1735776000 + id div 1000) AS timestamp"),
    )
    raw_table.append(ticks_df)
    late_tick_cell = with_cell(
        make_raw_df(spark, [make_tick(" S7", "01-02 10:00")])
    ).first()[CELL_COLUMN]
    matched_df = raw_table.read().where(in_cells([late_tick_cell])).select("symbol")
    assert [row.symbol for row in matched_df.collect()].count("s7") == 300
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000

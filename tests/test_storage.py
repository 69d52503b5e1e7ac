from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import day, collect_sorted_rows
from tickbars.operators.frames import create_small_df
from tickbars.storage.files import Folder
from tickbars.storage.scratch import materialize, create_scratch_path
from tickbars.storage.table import DatePartitionedTable, AppendTable


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "table"), "id bigint")


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def test_new_table_is_empty_and_creates_no_files(table):
    assert ids(table.read()) == []
    assert not Path(table.root).exists()


def test_written_rows_are_visible_only_after_commit(spark, table):
    parts = table.write(spark.range(2))
    assert ids(table.read()) == []
    table.commit(parts, reason="test")
    reopened = AppendTable(spark, table.root, table.schema)
    assert (ids(reopened.read()), reopened.version().notes) == (
        [0, 1],
        {"reason": "test"},
    )


def test_failed_replace_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert ids(table.read()) == [0, 1]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(spark.range(5, 6))
    assert (ids(snapshot), ids(table.read())) == ([0, 1], [5])


def test_named_append_is_idempotent(spark, table):
    for name in ("a", "a", None):
        table.append(spark.range(1), name)
    assert ids(table.read()) == [0, 0]


def test_compaction_merges_each_part_once_and_skips_the_latest(spark, table):
    for batch_id in range(4):
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    snapshot = table.read()
    assert (table.compact(), table.compact(), len(table.version().parts)) == (3, 0, 2)
    table.append(spark.range(3, 4), "batch-3")
    assert ids(table.read()) == ids(snapshot) == [0, 1, 2, 3]


def test_history_is_read_in_place_and_persists_after_reopening(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "old"))
    AppendTable(
        spark, str(tmp_path / "table"), "id bigint", history=str(tmp_path / "old")
    ).append(spark.range(7, 8))
    assert ids(AppendTable(spark, str(tmp_path / "table"), "id bigint").read()) == [
        0,
        1,
        7,
    ]


def test_commits_from_another_writer_are_visible(spark, table):
    AppendTable(spark, table.root, table.schema).append(spark.range(1))
    table.append(spark.range(1, 2))
    assert ids(table.read()) == [0, 1]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "ä")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "b")
    assert folder.read_text("1.json") == "ä"


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "day date", F.col("day"), "week")
    table.replace(
        create_small_df(spark, [(day("01-05"),), (day("01-06"),)], table.schema)
    )
    parts_before = table.version().parts
    table.merge(
        create_small_df(spark, [(day("01-06"),), (day("01-12"),)], table.schema),
        lambda existing, updates: existing.union(updates).distinct(),
    )
    parts_after = table.version().parts
    assert collect_sorted_rows(table.read()) == [
        (day("01-05"),),
        (day("01-06"),),
        (day("01-12"),),
    ]
    assert {name: parts_after[name] == parts_before[name] for name in parts_after} == {
        "2024-12-30": True,
        "2025-01-06": False,
    }


def test_periods_of_applies_lookahead_and_lookback(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path), "day date", F.col("day"), "month"
    )
    assert table.periods_of([day("01-26"), date.max], ahead=6) == {
        day("01-01"),
        day("02-01"),
        date(9999, 12, 1),
    }
    assert table.periods_of([day("03-07")], behind=6) == {day("03-01")}


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    scratch_dir = (
        create_scratch_path(spark, "probe").rpartition("/")[0].removeprefix("file:")
    )
    assert scratch_dir in (
        spark.conf.get("spark.checkpoint.dir", None),
        spark.sparkContext.getCheckpointDir().removeprefix("file:"),
    )
    assert all(scratch_dir in path for path in materialize(spark.range(3)).inputFiles())

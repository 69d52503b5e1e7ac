import random
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    sorted_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tickbars.llm import queries, sharding
from tickbars.llm.frames import stored
from tickbars.llm.sharding import assign_shards, write_shards, written_order


def optimal_max_shard_size(sizes, num_shards):
    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:stop]), solve(stop, remaining_shards - 1))
            for stop in range(start + 1, len(sizes) + 1)
        )

    return solve(0, num_shards)


def validate_and_get_shard_sizes(rows, num_shards):
    """Return each shard's size after asserting that identical texts share a shard and slots are contiguous."""
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        shards_by_text[row.text or ""].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        assert row.size == len((row.text or "").encode()) + 1
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(shard_sizes) <= set(range(num_shards))
    return shard_sizes


@pytest.mark.parametrize("first_bits", [1, 12])
def test_max_shard_size_is_optimal_for_contiguous_ranges(
    spark, monkeypatch, first_bits
):
    monkeypatch.setattr(sharding, "FIRST_BITS", first_bits)
    monkeypatch.setattr(sharding, "SPLIT_BITS", 2)
    monkeypatch.setattr(sharding, "FEW_GROUPS", 3)
    rng = random.Random(first_bits)
    docs_df = make_documents_df(
        spark, [(doc_id, "x" * int(rng.expovariate(1 / 60))) for doc_id in range(200)]
    )
    groups = (
        docs_df.groupBy(F.xxhash64("text").alias("hash"))
        .agg(F.sum(sharding.text_size()))
        .orderBy("hash")
        .collect()
    )
    shard_sizes = validate_and_get_shard_sizes(assign_shards(docs_df, 5).collect(), 5)
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [size for _, size in groups], 5
    )


def test_skewed_group_is_isolated_and_other_shards_are_balanced(spark):
    rows = [(doc_id, "a copy " * 9) for doc_id in range(3000)] + [
        (doc_id, f"text {doc_id}") for doc_id in range(3000, 6000)
    ]
    *other_sizes, max_size = sorted(
        validate_and_get_shard_sizes(
            assign_shards(make_documents_df(spark, rows), 16).collect(), 16
        ).values()
    )
    assert max_size == 3000 * 64
    assert max(other_sizes) < 1.15 * sum(other_sizes) / 15


def test_preserves_edge_case_rows_and_input_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    sharded_df = assign_shards(docs_df, 16)
    validate_and_get_shard_sizes(sharded_df.collect(), 16)
    assert sorted_rows(
        sharded_df.drop("size", "shard", "slot").collect()
    ) == sorted_rows(docs_df.drop("size").collect())
    write_shards(sharded_df, str(tmp_path / "shards"))
    validate_and_get_shard_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 16
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []


def test_document_shards_query_is_complete_and_balanced(spark, data_dir):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    sharded_rows = (
        queries.document_shards(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    shard_sizes = validate_and_get_shard_sizes(sharded_rows, 16)
    assert (
        len(sharded_rows) == docs_df.count()
        and max(shard_sizes.values()) < 1.2 * shard_sizes.total() / 16
    )
    assert all(
        row.text_crc32 == crc32((row.text or "").encode()) for row in sharded_rows
    )
    assert {(row.law, row.grown_shard) for row in sharded_rows} == {("bytes", None)}


def test_slots_can_preserve_row_or_file_order(spark):
    source_df = spark.range(0, 600, 1, 12).selectExpr(
        "id AS doc_id", "repeat('x', id % 97) AS text", "1 AS _metadata"
    )
    for docs_df in (source_df, stored(source_df)):
        sharded_rows = (
            assign_shards(docs_df, 3, order=written_order(docs_df))
            .orderBy("shard", "slot")
            .collect()
        )
        assert len(validate_and_get_shard_sizes(sharded_rows, 3)) == 3
        assert sharded_rows == sorted(
            sharded_rows, key=lambda row: (row.shard, row.doc_id)
        )

"""Tests for common line removal. All text is synthetic."""

import random
import string
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sorted_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tickbars.crosscheck import expected_sql
from tickbars.llm.common_lines import build_line_index, drop_common_lines
from tickbars.llm.perfect_hash import CountTable, PerfectHash
from tickbars.llm.queries import common_line_removal

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NO_BROADCAST_OPTIONS = {"broadcast_bytes": 0, "probes_per_copy": 50}


def key_of(line):
    return line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE)


def reference_remove_common_lines(rows, threshold):
    doc_counts = Counter(
        key
        for _, text, *_ in rows
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if doc_counts[key_of(line)] < threshold]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def collect_results(df):
    return sorted_rows(df.select("doc_id", "text", "n_lines", "n_dropped").collect())


@pytest.mark.parametrize("size", [1, 2, 64, 65, 100_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.bits.nbytes * 8 <= 3.5 * size + 256


def test_count_table_round_trips_and_returns_zero_for_unknown_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, (60_000, 2), np.uint64)
    for max_count, itemsize in ((255, 1), (256, 2), (2**40, 8)):
        counts = np.append(np.arange(9_999) % 255 + 1, max_count)
        table = CountTable.unpacked(CountTable.of(keys[:10_000], counts).packed())
        assert table.counts.itemsize == itemsize
        assert table.lookup(keys).tolist() == [*counts, *[0] * 50_000]


@pytest.mark.parametrize(
    "options", [{}, NO_BROADCAST_OPTIONS], ids=["broadcast", "routed"]
)
def test_reused_index_matches_reference_across_thresholds(spark, options):
    rng = random.Random(1)
    line_formats = [
        "{}",
        " {}\r",
        "\x0b{}\t",
        "{}\xa0",
        "É{}",
        "é{}",
        "MENU {}",
        "menu {}",
        "",
        " ",
    ]
    lines_per_doc = [
        [rng.choice(line_formats).format(int(rng.expovariate(0.1))) for _ in range(8)]
        for _ in range(200)
    ]
    rows = [
        (doc_id, "\n".join([*lines, "Footer", "footer"]), "a")
        for doc_id, lines in enumerate(lines_per_doc)
    ] + edge_case_rows()
    rows += [
        (7, "footer", "a"),
        (None, "own\nFooter\n", "a"),
        (8, "again\n" * 30, "a"),
        (9, "footer\nx\n" * 900, "a"),
    ]
    docs = make_documents_df(spark, rows)
    index = build_line_index(docs, shard_lines=10)
    assert index.shard_count > 10
    for threshold in (2, 10):
        assert collect_results(
            drop_common_lines(docs, threshold, index, **options)
        ) == sorted_rows(reference_remove_common_lines(rows, threshold))


@pytest.mark.parametrize(
    "options", [{}, NO_BROADCAST_OPTIONS], ids=["broadcast", "routed"]
)
def test_preserves_extra_columns_and_handles_empty_input_or_index(spark, options):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows())
    ).selectExpr("*", "1 AS n_lines", "2 AS content")
    result_df = drop_common_lines(docs, 2, **options)
    assert sorted(result_df.columns) == sorted([*docs.columns, "n_dropped"]) and set(
        CONFLICTING_COLUMNS
    ) < set(result_df.columns)
    assert collect_results(result_df) == sorted_rows(
        reference_remove_common_lines(edge_case_rows(), 2)
    )
    assert (
        collect_results(drop_common_lines(make_documents_df(spark, []), **options))
        == []
    )
    assert collect_results(
        drop_common_lines(make_documents_df(spark, [(1, "alone")]), **options)
    ) == [(1, "alone", 1, 0)]


def test_index_applies_to_another_corpus_without_shuffle(spark):
    indexed_docs = make_documents_df(spark, [(1, "Seen once")])
    new_docs = spark.range(1).selectExpr("id AS doc_id", r"'new\nseen ONCE' AS text")
    result_df = drop_common_lines(new_docs, 1, build_line_index(indexed_docs, 1))
    assert collect_results(result_df) == [(0, "new", 2, 1)]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError, match="cannot tell"):
        drop_common_lines(new_docs, 1, build_line_index(indexed_docs))


def test_common_line_removal_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(expected_sql("uncommon_lines")).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert sorted_rows(common_line_removal(spark, data_dir).collect()) == sorted_rows(
        expected
    )

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    sorted_rows,
    edge_case_rows,
    random_words,
    text_of,
    with_conflicting_columns,
)
from tickbars.llm.arrays import Words
from tickbars.llm.decontamination import (
    NORMALIZATION_TABLE,
    drop_contaminated,
    find_contamination,
)
from tickbars.llm.window_sieve import WindowSieve
from tickbars.llm.wu_manber import PatternSet


def normalize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def reference_decontaminate(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = normalize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = normalize_words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if ngram_item_ids := ngram_index.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_item_ids
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).selectExpr("doc_id AS item_id", "text")


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 8), st.integers(2, 5), st.integers(0, 900), st.integers(0, 2**32))
def test_pattern_search_finds_all_occurrences(length, alphabet_size, size, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(alphabet_size, size=(6, length)), axis=0)
    symbols = rng.integers(alphabet_size, size=size)
    expected = [
        (start, index)
        for start in range(size - length + 1)
        for index in np.flatnonzero(
            (patterns == symbols[start : start + length]).all(axis=1)
        )
    ]
    assert sorted(zip(*PatternSet(patterns).find(symbols))) == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_contamination_matches_reference_across_benchmark_partition_sizes(
    spark, part_bytes
):
    long_item = random_words("item", 40)
    shared_ngram = random_words("shared", 13)
    items = [
        (10, text_of(long_item)),
        (9, text_of(shared_ngram)),
        (100, text_of(shared_ngram, ["more"])),
        (2, "Two, WORDS!"),
        (3, "漢字"),
    ]
    items += [
        (None, "nameless item"),
        (4, None),
        (5, "?!"),
        (9, "w1 w1 w1"),
        (6, text_of(random_words("long", 60_000)[-30:])),
    ]
    rows = [
        (1, text_of(random_words(1, 247), long_item[3:16])),
        (2, text_of(random_words(2, 248), long_item[3:16])),
        (
            3,
            text_of(long_item[:12], ["break"], long_item[12:])
            .upper()
            .replace(" ", "-\n"),
        ),
        (4, text_of(shared_ngram, ["more", "a_nameless/item"], ["w1"] * 9)),
        (5, text_of(long_item[:7])),
        (6, text_of(long_item[7:14])),
        *edge_case_rows(),
    ]
    result_df = find_contamination(
        with_conflicting_columns(make_documents_df(spark, rows, 1)),
        make_benchmark_df(spark, items),
        part_bytes=part_bytes,
    )
    actual_df = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        reference_decontaminate(rows, items)
    )


def test_partitioned_benchmark_scans_corpus_twice_and_prefilters_candidates(spark):
    items = [
        (item_id, text_of(random_words(f"item {item_id}", 40))) for item_id in range(6)
    ]
    rows = [(doc_id, text_of(random_words(doc_id, 200))) for doc_id in range(300)] + [
        (300, items[4][1])
    ]
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        rows_read.add(1)
        return text

    docs = make_documents_df(spark, rows).withColumn("text", count_reads("text"))
    results = find_contamination(
        docs, make_benchmark_df(spark, items), part_bytes=200
    ).collect()
    assert [(row.doc_id, row.item_ids) for row in results if row.n_hit] == [
        (300, ["4"])
    ]
    assert rows_read.value == 2 * len(results) == 2 * len(rows)
    prefilter = WindowSieve.of(make_benchmark_df(spark, items), 13, NORMALIZATION_TABLE)
    assert np.flatnonzero(
        prefilter.passes(
            Words.of(pa.array([text for _, text in rows]), NORMALIZATION_TABLE)
        )
    ).tolist() == [300]


def test_preserves_uncontaminated_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, "two words")]))
    assert sorted_rows(clean_df.collect()) == sorted_rows(
        docs.where("NOT doc_id <=> -3").collect()
    )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        make_documents_df(spark, edge_case_rows()), make_benchmark_df(spark, [])
    ).count() == len(edge_case_rows())
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "item")])
        ).collect()
        == []
    )

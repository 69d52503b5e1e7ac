import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    sorted_rows,
    edge_case_rows,
    random_words,
    split,
    text_of,
    with_conflicting_columns,
)
from tickbars.llm import blocks, de_bruijn, frames, repeated_spans
from tickbars.llm.repeated_spans import remove_repeated_spans, find_repeated_passages


def reference_remove_repeated_spans(rows, window):
    tokenized_docs = [(doc_id, split(text)) for doc_id, text, *_ in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            ngram = tuple(words[start : start + window])
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized_docs:
        removed = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[tuple(words[start : start + window])] < doc_id:
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def collect_trimmed_documents(docs_df, window):
    result = remove_repeated_spans(docs_df, window).collect()
    assert all(
        sum(span.stop - span.start for span in row.removed_spans) == row.n_removed
        for row in result
    )
    return sorted_rows(
        (row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result
    )


@pytest.mark.parametrize(
    ("window", "vocabulary", "partitions"), [(3, 6, 1), (5, 3, 4), (13, 2, 7)]
)
def test_graph_with_branches_and_cycles_matches_brute_force(
    spark, window, vocabulary, partitions
):
    rng = random.Random(window)
    rows = [
        (
            rng.randrange(-20, 60),
            text_of(random_words(seed, rng.randrange(90), vocabulary)),
        )
        for seed in range(70)
    ]
    assert collect_trimmed_documents(
        make_documents_df(spark, rows, partitions), window
    ) == sorted_rows(reference_remove_repeated_spans(rows, window))


def test_result_is_unchanged_when_buckets_exceed_shuffle_fan_out(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    monkeypatch.setattr(blocks, "GATHERED_ROWS", 100)
    monkeypatch.setattr(de_bruijn, "BUCKET_BYTES", 500)
    monkeypatch.setattr(de_bruijn, "CROWD", 1)
    monkeypatch.setattr(frames, "KEY_ROWS", 5)
    rows = [(doc_id, text_of(random_words(doc_id, 60, 5))) for doc_id in range(50)]
    assert collect_trimmed_documents(make_documents_df(spark, rows), 4) == sorted_rows(
        reference_remove_repeated_spans(rows, 4)
    )


def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark):
    passage = random_words("passage", 55)
    rows = [
        (
            doc_id,
            text_of(
                random_words(doc_id, doc_id),
                passage[doc_id % 9 :],
                random_words(-doc_id, 5),
                passage[:20],
            ),
        )
        for doc_id in range(1, 60)
    ]
    rows += [
        *edge_case_rows(),
        (1000, text_of(random_words("long", 60_000))),
        (1001, text_of(random_words("anonymous", 70))),
        (None, text_of(passage)),
    ]
    assert collect_trimmed_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), 13
    ) == sorted_rows(reference_remove_repeated_spans(rows, 13))


def test_rows_with_duplicate_doc_id_are_trimmed_independently(spark):
    passage = random_words("passage", 20)
    rows = [(1, text_of(passage))] + [
        (2, text_of(random_words(seed, seed % 7), passage[seed % 10 :]))
        for seed in range(300)
    ]
    assert collect_trimmed_documents(make_documents_df(spark, rows), 13) == sorted_rows(
        reference_remove_repeated_spans(rows, 13)
    )


def reference_unitigs(rows, window):
    """Compute unitigs over repeated edges. Assumes rows are sorted by ID and no text has internal repeats."""
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        words = split(text)
        for start in range(len(words) - window + 1):
            occurrences[tuple(words[start : start + window])].append((doc_id, start))
    edges = [edge for edge, positions in occurrences.items() if len(positions) > 1]
    in_degree = Counter(edge[1:] for edge in edges)
    out_degree = Counter(edge[:-1] for edge in edges)
    unitigs = []
    for previous, edge in zip([None, *edges], edges):
        (doc_id, start), node = occurrences[edge][0], edge[:-1]
        if in_degree[node] == out_degree[node] == 1 and occurrences[previous] == [
            (source_id, offset - 1) for source_id, offset in occurrences[edge]
        ]:
            unitigs[-1][2] += 1
        else:
            unitigs.append([doc_id, start, start + window, len(occurrences[edge]) - 1])
    return sorted_rows(unitigs)


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_unitigs_match_reference_regardless_of_partitioning(spark, partitions):
    passage = random_words("passage", 60)
    # This sequence shares a single node with the passage, but no edge.
    crossing = random_words("in", 9) + passage[20:24] + random_words("out", 9)
    parts = [passage] * 64 + [passage[30:50], passage[40:], crossing, crossing]
    rows = [
        (doc_id, text_of([f"own{doc_id}"], part, [f"end{doc_id}"]))
        for doc_id, part in enumerate(parts[::-1])
    ]
    actual = sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows, partitions), 5).collect()
    )
    assert actual == reference_unitigs(rows, 5) and (4, 1, 25, 63) in actual


def test_rows_per_bucket_are_bounded_for_hot_edge(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", 8)
    monkeypatch.setattr(blocks, "GATHERED_ROWS", 100)

    def generate_edge_arrays(batches):
        for row_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            yield np.array([[7, 100 * row_id + offset, 0, 3] for offset in range(100)])

    def count_hot_edge_rows(bucket: pa.Table) -> pa.Table:
        return pa.table(
            {"rows": [int((blocks.unpack_blocks(bucket["block"])[:, 0] == 7).sum())]}
        )

    bucketed = blocks.shuffle_into_buckets(
        spark.range(0, 500, 1, 4),
        generate_edge_arrays,
        500,
        partial(de_bruijn.thin_crowds, buckets=500),
    )
    counts_df = bucketed.applyInArrow(count_hot_edge_rows, "rows long")
    assert 0 < max(row.rows for row in counts_df.collect()) <= de_bruijn.CROWD
    assert counts_df.rdd.getNumPartitions() == 8


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, " x\n\ny a\tb c z\n"), (3, None)]
    )
    assert {
        row.doc_id: row.text for row in remove_repeated_spans(docs_df, 3).collect()
    } == {1: "a b c", 2: " x\n\ny z\n", 3: None}


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    for module in (de_bruijn, repeated_spans):
        monkeypatch.setattr(
            module, "window_hashes", lambda hashes, *_: hashes % np.uint64(7)
        )
    rows = [(doc_id, text_of(random_words(doc_id, 80))) for doc_id in range(10)]
    assert {
        row.n_removed
        for row in remove_repeated_spans(make_documents_df(spark, rows)).collect()
    } == {0}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []

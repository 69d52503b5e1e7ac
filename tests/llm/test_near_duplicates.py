import random
from collections import Counter
from itertools import combinations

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
from tickbars.llm import near_duplicates, queries
from tickbars.llm.arrays import Words
from tickbars.llm.bag_minhash import (
    ShingleBags,
    compute_minhash_signatures,
    build_shingle_bags,
)
from tickbars.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def count_shingles(text):
    words = split(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def reference_near_duplicates(rows):
    bags = [count_shingles(text) for _, text, *_ in rows]
    totals = [bag.total() for bag in bags]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        sizes = totals[left], totals[right]
        if clusters[left] is clusters[right] or min(sizes) < 0.8 * max(sizes):
            continue
        overlap = sum(
            min(bags[left][shingle], bags[right][shingle])
            for shingle in bags[left].keys() & bags[right]
        )
        if (rows[left][1] or "") == (rows[right][1] or "") or (
            overlap and overlap / (sum(sizes) - overlap) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            for index in merged:
                clusters[index] = merged
    for (doc_id, *_), members in zip(rows, clusters):
        min_id = min(
            (rows[index][0] for index in members if rows[index][0] is not None),
            default=None,
        )
        yield doc_id, min_id, len(members), doc_id == min_id


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 40 + [0] * 20, [0] * 10 + [1] * 50),
        ([1], [3]),
        ([5, 6, 7], [7, 2, 6]),
        ([1000, 1], [700, 300]),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    trials, weights = 60, np.array([one, other])
    text_indices, shingle_indices = np.nonzero(np.tile(weights, (trials, 1)))
    shingles = np.random.default_rng(0).integers(
        2**63, size=(trials, len(one)), dtype=np.uint64
    )[text_indices // 2, shingle_indices]
    signatures = compute_minhash_signatures(
        ShingleBags(
            2 * trials,
            text_indices,
            shingles,
            weights[text_indices % 2, shingle_indices],
        ),
        160,
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        jaccard, abs=0.02
    )


def test_signatures_are_independent_of_batching():
    def compute_signatures(*texts):
        return compute_minhash_signatures(
            build_shingle_bags(Words.of(pa.array(texts, pa.string())), 5), 160
        )

    texts = ["two words", None, text_of(random_words(1, 300, 3)), "x"]
    assert (
        compute_signatures(*texts)
        == np.concatenate([compute_signatures(text) for text in texts])
    ).all()


@pytest.mark.parametrize("block_words", [128_000, 1500])
def test_clusters_match_reference_across_block_sizes(spark, block_words):
    base, passage, chain = (
        random_words("base", 120),
        random_words("passage", 70),
        random_words("chain", 100),
    )
    # Cover variants above and below the threshold, texts sharing only a passage, and a transitive chain of small edits.
    texts = [text_of(apply_random_edits(base, seed, seed % 5)) for seed in range(120)]
    texts += [
        text_of(passage, random_words(seed // 2, 4 + seed // 2), ["end"] * (seed % 2))
        for seed in range(80)
    ]
    texts += [
        text_of(chain := apply_random_edits(chain, seed, 1)) for seed in range(25)
    ]
    texts += [text_of(["loop", "again"] * count) for count in (10, 50, 55, 200)] + [
        "two  words",
        "two words too",
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)),
        block_words=block_words,
    )
    assert sorted_rows(clusters_df.collect()) == sorted_rows(
        reference_near_duplicates(rows)
    )


def test_distinct_templated_pages_are_pruned_before_pairwise_comparison(
    spark, monkeypatch
):
    template = random_words("template", 300)
    tile_inputs = []
    original_tiles = near_duplicates._tiles
    pages = [
        [
            f"own{page}" if position % 37 == 9 else word
            for position, word in enumerate(template)
        ]
        for page in range(600)
    ]
    rows = list(enumerate(map(text_of, [*pages, pages[0][:-9]])))
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda members, size: tile_inputs.append(members)
        or original_tiles(members, size),
    )
    clusters = cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in clusters if row.class_size > 1) == [0, 600]
    assert tile_inputs[0].select("node").distinct().count() == 2


def test_dataset_clusters_match_reference(spark, data_dir):
    rows = queries.read_corpus_table(spark, data_dir, "documents").collect()
    assert sorted_rows(
        queries.near_duplicates(spark, data_dir).collect()
    ) == sorted_rows(reference_near_duplicates(rows))


def test_keeps_one_unmodified_row_per_cluster(spark):
    words = random_words("copy", 200)
    rows = [
        *edge_case_rows(),
        (7, text_of(words), "a"),
        (7, text_of(words), "b"),
        (8, text_of(apply_random_edits(words, 0, 1)), "a"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-3, 7, 900, 902, 903, 904, 905, 906, 906, None]
    )
    assert deduplicated_df.exceptAll(docs).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []

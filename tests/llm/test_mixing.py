import random
from collections import Counter
from itertools import cycle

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
from tickbars.llm import queries
from tickbars.llm.frames import literal_table
from tickbars.llm.mixing import (
    COPIES_PER_CHUNK,
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)

MIX = MixConfig(budget=1.5, epochs=2)


def reference_water_filling(sizes, weights, config):
    targets, remaining_budget = {}, config.budget * sum(sizes.values())
    while unassigned := [source for source in sizes if source not in targets]:
        level = remaining_budget / sum(weights[source] for source in unassigned)
        capped = {
            source: config.epochs * sizes[source]
            for source in unassigned
            if level * weights[source] > config.epochs * sizes[source]
        }
        targets |= capped or {source: level * weights[source] for source in unassigned}
        remaining_budget -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "Z", "é", "b", "b", None]
    return [
        (doc_id, text_of(random_words(doc_id, rng.randrange(30))), rng.choice(sources))
        for doc_id in range(1500)
    ]


def test_plan_meets_source_targets_in_weighted_fair_order(spark, corpus):
    docs = make_documents_df(spark, corpus)
    plan = plan_mix(docs, assign_cyclic_weights(docs, [5, 2, 1]), MIX).collect()
    weights = dict(zip(["Z", "a", "b", "hot", "é", None], [5, 2, 1] * 2))
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split(text))
    targets = reference_water_filling(sizes, weights, MIX)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=90)
        assert (
            max(len(row.starts) for row in source_rows)
            - min(len(row.starts) for row in source_rows if row.size)
            <= 1
        )

    sampled_words = Counter()
    end = 0
    virtual_finish = 0
    for start, row in sorted(
        ((start, row) for row in plan for start in row.starts), key=lambda pair: pair[0]
    ):
        sampled_words[row.source] += row.size
        assert (
            start == end
            and sampled_words[row.source] / weights[row.source] >= virtual_finish
        )
        end = start + row.size
        virtual_finish = sampled_words[row.source] / weights[row.source]
    assert 0 <= 1.5 * sizes.total() - end < 30

    reordered_docs = make_documents_df(spark, corpus[::-1], partitions=7)
    assert sorted_rows(
        plan_mix(
            reordered_docs, assign_cyclic_weights(reordered_docs, [5, 2, 1]), MIX
        ).collect()
    ) == sorted_rows(plan)


def test_mix_repeats_edge_case_rows_as_planned(spark):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    weights_df = literal_table(
        spark,
        [("a", 1), ("a", 1), ("b", 1), (None, 1), ("é", 0)],
        "source string, weight int",
    )
    config = MixConfig(budget=9, epochs=2)
    plan = plan_mix(docs, weights_df, config).collect()
    assert sorted_rows(
        (row.doc_id, row.size, row.taken) for row in plan
    ) == sorted_rows(
        (doc_id, len(split(text)), 2 * len(split(text)) * (source != "é"))
        for doc_id, text, source in edge_case_rows()
    )
    eligible_rows = [
        row for row in docs.collect() if split(row.text) and row.source != "é"
    ]
    assert sorted_rows(
        mix_documents(docs, weights_df, config).collect()
    ) == sorted_rows(2 * eligible_rows)


def test_duplicate_rows_keep_same_order_across_epochs(spark):
    docs = make_documents_df(spark, [(1, "three same words", "a")] * 400, partitions=7)
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), MIX).collect()
    assert sorted(row.starts for row in plan) == [
        [3 * i, 3 * (400 + i)][: 1 + (i < 200)] for i in range(400)
    ]


def test_heavily_duplicated_row_is_spread_across_partitions_without_loss(spark):
    common_row = (1, "three same words", "a")
    rare_row = (2, "another text", "a")
    docs = make_documents_df(
        spark, [common_row] * (10 * COPIES_PER_CHUNK + 1) + [rare_row]
    )
    mixed_df = mix_documents(
        docs, assign_cyclic_weights(docs, [1]), MixConfig(budget=2, epochs=2)
    )
    rows = mixed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:3] for row in rows) == {
        common_row: 20 * COPIES_PER_CHUNK + 2,
        rare_row: 2,
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1]), MIX).collect() == []


def test_dataset_mix_matches_reference_targets(spark, data_dir):
    rows = queries.read_corpus_table(spark, data_dir, "documents").collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(split(row.text))
    targets = reference_water_filling(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), MIX
    )
    plan = {row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()}
    sampled_words = Counter()
    for row in rows:
        _, size, source_size, target, n_sampled, *_ = plan[row.doc_id]
        assert (size, source_size) == (
            len(split(row.text)),
            sizes[row.source],
        ) and n_sampled in (0, size, 2 * size)
        assert target == pytest.approx(targets[row.source])
        sampled_words[row.source] += n_sampled
    assert len(plan) == len(rows) and sampled_words == pytest.approx(targets, rel=0.1)

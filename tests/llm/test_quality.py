import math
import random
from bisect import bisect_left
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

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
from tickbars.llm.additive_model import fit_additive_model
from tickbars.llm.frames import literal_table
from tickbars.llm.quality_classifier import (
    WORD_PATTERNS,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tickbars.llm.quality_rules import SIGNALS, fit_label_model, evaluate_quality


def reference_quality_signals(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_labels_df(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_base_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "😀",
        "#<",
        "é",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x85",
        " ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(300))))
        for doc_id in range(150)
    ]
    rows += [
        *edge_case_rows(),
        (1, "a " * 40_000),
        (2, text_of(random_words(2, 200_000, 400))),
        (3, "a a a"),
        (4, "a a a a"),
    ]
    evaluated = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    )[0].collect()
    actual = [
        (row.doc_id, *(row[name] for name in SIGNALS), row.base_failed)
        for row in evaluated
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *reference_quality_signals(text)) for doc_id, text, *_ in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.p_good >= 0.5) for row in evaluated
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(list(Counter(map(tuple, votes.tolist())).items()), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.posterior([1, 1, 0, -1, -1]) > 0.5 > model.posterior([-1, 0, 0, 1, 1])


def test_rules_agree_with_unseen_labels(spark, data_dir):
    evaluated_df = queries.rule_verdicts(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        evaluated_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def compute_accuracy(num_pairs):
        return (
            (
                fit_additive_model(features[:4000], labels[:4000], num_pairs).predict(
                    features[4000:]
                )
                >= 0.5
            )
            == labels[4000:]
        ).mean()

    assert compute_accuracy(0) < 0.6 and compute_accuracy(2) > 0.95


def plain_features(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if line]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    trigrams = Counter(zip(words, words[1:], words[2:]))
    return [
        math.log1p(len(words)),
        sum(map(len, words)) / word_count,
        math.log1p(len(words) / line_count),
        len(set(words)) / word_count,
        max(Counter(words).values(), default=0) / word_count,
        sum(left == right for left, right in pairwise(words)) / word_count,
        sum(count for count in trigrams.values() if count > 1) / word_count,
        (len(lines) - len(set(lines))) / line_count,
        *(
            sum(bool(regex.search(pattern, word)) for word in words) / word_count
            for pattern in WORD_PATTERNS.values()
        ),
    ]


def test_features_and_table_lookups_match_brute_force():
    rng = random.Random(1)
    fragments = [
        "a",
        "Word",
        "ÉTÉ",
        "longerthantwelve",
        "7",
        "#",
        "!",
        ".",
        ",",
        "a b c\n",
        " ",
        " ",
        " ",
        "\n",
        "\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [text for _, text, _ in edge_case_rows()]
    features = extract_text_features(pa.array(texts))
    np.testing.assert_allclose(features, list(map(plain_features, texts)))

    model = fit_additive_model(
        features, ((features[:, 1] > 4) ^ (features[:, 3] > 0.7)).astype(float)
    )
    assert {len(term.features) for term in model.terms} == {1, 2}
    for row, score in zip(features, model.predict(features)):
        log_odds = model.intercept
        for term in model.terms:
            log_odds += term.table[
                tuple(
                    bisect_left(bin_edges, row[index])
                    for index, bin_edges in zip(term.features, term.edges)
                )
            ]
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.2


def test_scoring_and_filtering_handle_edge_case_rows_and_labels(spark):
    # Low-quality documents are synthetic: ordinary words with symbols appended.
    rows = [
        (
            doc_id,
            text_of(
                f"{word}{'###' * (doc_id % 2)}" for word in random_words(doc_id, 50)
            ),
        )
        for doc_id in range(200)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *edge_case_rows()])
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(150)] + [
        (0, 1),
        (None, 0),
        (151, None),
        (7777, 0),
        (905, 1),
    ]
    model = fit_quality_model(docs_df, make_labels_df(spark, labels), max_examples=120)
    scored = score_quality(docs_df, model).collect()
    assert len(scored) == 200 + len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in scored
        if row.doc_id in range(200)
    )
    assert len({row.score for row in scored if not split(row.text)}) == 1
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.exceptAll(docs_df).isEmpty() and filtered_df.count() == sum(
        row.predicted for row in scored
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(docs_df, make_labels_df(spark, []))
    assert {
        (row.score, row.predicted) for row in score_quality(docs_df, model).collect()
    } == {(0.5, 1)}
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
    assert evaluate_quality(empty_df)[0].collect() == []

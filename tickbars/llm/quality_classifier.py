"""Classify document quality with an additive model over document-level text features.

The model is trained on a bounded sample of labelled documents and scores the corpus without a shuffle. It is
interpretable: each lookup table gives the contribution of one feature, or a feature pair, to the log odds of
good quality.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.llm.additive_model import AdditiveModel, fit_additive_model
from tickbars.llm.arrays import (
    Words,
    factorize,
    keyed,
    to_list_array,
    split_batches,
    window_hashes,
)
from tickbars.llm.frames import stored, unpack_row, pack_row

MAX_EXAMPLES = 50_000

# Each pattern defines one feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "plain_words": r"^\pL+[.,]?$",
    "short_words": r"^\pL{1,3}[.,]?$",
    "long_words": r"^.{12}",
    "capitalised_words": r"^\p{Lu}\p{Ll}",
    "shouted_words": r"\p{Lu}{2}",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"[^\pL\pN.,;:!?'\"()-]",
    "words_without_letters": r"^\PL*$",
    "sentence_ends": r"[.?]$",
    "exclamations": r"!",
    "commas": r",$",
}

FEATURES = (
    "log_words",
    "word_length",
    "log_line_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    *WORD_PATTERNS,
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. Texts with no words get zeros."""
    words = Words.of(texts)
    word_counts = np.maximum(words.counts, 1)
    vocabulary = words.vocabulary.view(pa.large_string())
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    word_hashes = keyed(np.uint64(1), words.codes)

    first_indices, group_ids = factorize(keyed(word_hashes, word_rows))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, word_rows[first_indices], np.bincount(group_ids))
    adjacent_repeat_rows = word_rows[1:][
        (words.codes[1:] == words.codes[:-1]) & (word_rows[1:] == word_rows[:-1])
    ]
    trigram_rows, trigram_starts = words.windows(3)
    trigram_ids = factorize(
        keyed(window_hashes(word_hashes, 3)[trigram_starts], trigram_rows)
    )[1]

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_non_empty = pc.binary_length(lines.flatten()).to_numpy() > 0
    line_rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines).to_numpy()
    )[is_non_empty]
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()[is_non_empty]
    distinct_line_rows = line_rows[
        factorize(keyed(keyed(np.uint64(1), line_codes), line_rows))[0]
    ]

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        return (
            words.per_text(vocab_values.to_numpy(zero_copy_only=False)[words.codes])
            / word_counts
        )

    line_counts = np.maximum(count_per_text(line_rows), 1)
    return np.column_stack(
        [
            np.log1p(words.counts),
            mean_per_text(pc.utf8_length(vocabulary)),
            np.log1p(words.counts / line_counts),
            count_per_text(word_rows[first_indices]) / word_counts,
            top_word_counts / word_counts,
            count_per_text(adjacent_repeat_rows) / word_counts,
            count_per_text(trigram_rows[np.bincount(trigram_ids)[trigram_ids] > 1])
            / word_counts,
            (count_per_text(line_rows) - count_per_text(distinct_line_rows))
            / line_counts,
            *(
                mean_per_text(pc.match_substring_regex(vocabulary, pattern))
                for pattern in WORD_PATTERNS.values()
            ),
        ]
    )


def fit_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Train on at most `max_examples` documents, labelled by `labels_df` (`doc_id`, `quality` 0 or 1).

    Examples are sampled by a hash of their id, so the sample is deterministic. Labels that are null, have a null id
    or match no document are ignored. Multiple labels for one id are resolved by majority vote, with ties counting as
    good. If there are no usable labels, the model scores every text 0.5.
    """
    majority_labels_df = (
        labels_df.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("good"))
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels_df = stored(
        majority_labels_df.join(docs_df.select("doc_id"), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled_df = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .withColumn("draw", sample_order[0])
    )
    features_df = stored(
        labelled_df.select("draw", "good", "text").mapInArrow(
            _featurize_batches, "draw long, good boolean, features array<double>"
        )
    )
    sample = features_df.orderBy("draw", "features").limit(max_examples).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, sample["good"].to_numpy().astype(np.float64)
    )


def score_quality(docs_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, which is 1 if `score` >= 0.5 and 0 otherwise.

    Scores depend only on the text, so null and duplicate ids have no effect. Null text is treated as empty, empty
    text is scored normally, and long text is never truncated. Empty input returns no rows.
    """
    scored_df = _with_score(docs_df, model).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
    return unpack_row(scored_df, ["score", "predicted"])


def drop_low_quality(
    docs_df: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return unpack_row(_with_score(docs_df, model).where(F.col("score") >= min_score))


def _with_score(docs_df: DataFrame, model: AdditiveModel) -> DataFrame:
    packed_df = docs_df.select(pack_row(docs_df))
    return packed_df.mapInArrow(
        partial(_score_batches, model=model),
        StructType([*packed_df.schema]).add("score", "double"),
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = to_list_array(
            pa.array(extract_text_features(batch["text"]).ravel()),
            np.arange(len(batch) + 1) * len(FEATURES),
        )
        yield batch.drop_columns("text").append_column("features", features)


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: AdditiveModel
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.append_column(
            "score",
            pa.array(model.predict(extract_text_features(batch["row"].field("text")))),
        )

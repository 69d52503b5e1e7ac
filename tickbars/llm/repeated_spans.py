"""Substring deduplication on the compacted De Bruijn graph of the corpus.

Each unitig in the graph of repeated edges is hashed once from its source's words, however many documents repeat it.
Joining walks to unitigs on their source coordinates gives each document the expected digest at each position. A span
is removed only if the document's own words match that digest, so a fingerprint collision cannot cause a false removal.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrays import (
    Words,
    get_string_buffers,
    range_coverage_mask,
    expand_counts,
    factorize,
    keyed,
    split_batches,
    window_hashes,
)
from tickbars.llm.de_bruijn import (
    BIN_WORDS,
    SOURCE,
    TEXT,
    explode_range_bins,
    find_repeated_segments,
    find_repeated_walks,
    tag_texts,
    unitigs,
)
from tickbars.llm.frames import salted_join, stored

WINDOW_WORDS = 13

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed_spans array<struct<start:long, stop:long>>"


def remove_repeated_spans(docs_df: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by an n-gram of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, the remaining `text` with its original whitespace, `n_words`,
    `n_removed`, and `removed_spans` as word offsets. N-grams are matched against the original input, so the first
    document containing a passage keeps it. Repeats within a single document do not count as duplicates.

    Null text stays null and has zero words. Text shorter than the window is unchanged, and long text is processed
    in full, in linear time. Rows with a null id are unchanged and never act as a source. Rows that share an id are
    processed independently and are not deduplicated against each other. Other columns are ignored. Empty input
    returns no rows.
    """
    texts_df = tag_texts(docs_df)
    walks_df = find_repeated_walks(texts_df, window)
    sources_df = stored(find_repeated_segments(texts_df, walks_df))
    paths_df = stored(
        _build_unitig_paths(walks_df, stored(_hash_unitigs_by_bin(sources_df, window)))
    )
    return texts_df.join(paths_df.hint("merge"), TEXT, "left").mapInArrow(
        partial(_remove_spans, window=window), RESULT_SCHEMA
    )


def find_repeated_passages(docs_df: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the unitigs used by `remove_repeated_spans`, each as a `start` to `stop` word range in its first `doc_id`.

    `repeats` counts the later texts that contain the passage. Adjacent passages overlap by `window - 1` words.
    """
    texts_df = tag_texts(docs_df)
    unitigs_df = unitigs(
        find_repeated_segments(texts_df, find_repeated_walks(texts_df, window)), window
    )
    return unitigs_df.selectExpr(
        "source AS doc_id", "start", f"stop + {window - 1} AS stop", "repeats"
    )


def _hash_unitigs_by_bin(sources_df: DataFrame, window: int) -> DataFrame:
    """Hash the words of each unitig, and group the `unitigs` by source and by the bin (`cell`) they start in."""
    spans_df = (
        unitigs(sources_df, window)
        .groupBy(SOURCE)
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    schema = "source long, source_tag long, start long, stop long, digest binary"
    digests_df = (
        sources_df.drop("stretches")
        .join(spans_df, SOURCE)
        .mapInArrow(partial(_hash_unitigs, window=window), schema)
    )
    grouped_by_bin = digests_df.groupBy(
        *SOURCE, F.expr(f"start div {BIN_WORDS} AS cell")
    )
    return grouped_by_bin.agg(
        F.collect_list(F.struct("start", "stop", "digest")).alias("unitigs")
    )


def _hash_unitigs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = expand_counts(pc.list_value_length(batch["spans"]).to_numpy())[0]
        starts, stops = (
            batch["spans"].flatten().field(name).to_numpy()
            for name in ("start", "stop")
        )
        digests = _hash_word_spans(
            Words.of(batch["text"]), rows, starts, stops + window - 1
        )
        columns = [*batch.select(SOURCE).take(rows).columns, starts, stops, digests]
        yield pa.record_batch(columns, [*SOURCE, "start", "stop", "digest"])


def _hash_word_spans(
    words: Words, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return a cryptographic digest of the words in each [start, stop) span of the corresponding row's text."""
    space = pa.scalar(b" ", pa.large_binary())
    empty = pa.scalar(b"", pa.large_binary())
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(words.vocabulary, empty, space).take(words.codes)
    )
    byte_starts, byte_stops = (
        offsets[np.minimum(words.bounds[rows] + positions, words.bounds[rows + 1])]
        for positions in (starts, stops)
    )
    view = memoryview(data)
    spans = (
        view[start:stop]
        for start, stop in zip(byte_starts.tolist(), byte_stops.tolist(), strict=True)
    )
    return pa.array(
        [hashlib.blake2b(span, digest_size=16).digest() for span in spans], pa.binary()
    )


def _build_unitig_paths(walks_df: DataFrame, binned_unitigs_df: DataFrame) -> DataFrame:
    """For each text, collect the unitigs along its walks and each walk's offset relative to its source."""
    binned_walks_df = walks_df.select("*", explode_range_bins("enter", "leave"))
    walk_unitigs_sql = (
        "filter(unitigs, unitig -> unitig.start >= enter AND unitig.start < leave)"
    )
    paths_df = salted_join(
        binned_walks_df, binned_unitigs_df, [*SOURCE, "cell"], "doc_id"
    ).selectExpr(
        *TEXT, f"struct(start - enter AS shift, {walk_unitigs_sql} AS unitigs) AS path"
    )
    return paths_df.groupBy(TEXT).agg(F.collect_list("path").alias("paths"))


def _remove_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        repeat_starts = _propagate_to_inner_repeats(
            words, _verify_edges(words, batch["paths"], window), window
        )
        removed = range_coverage_mask(
            len(words.codes), repeat_starts, repeat_starts + window
        )
        original_texts = batch["text"].cast(pa.binary()).to_pylist()
        deduped_texts = list(
            map(_remove_words, original_texts, np.split(removed, words.bounds[1:-1]))
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(deduped_texts, pa.binary()).view(pa.string()),
                words.counts,
                words.per_text(removed),
                words.spans(removed),
            ],
            ["doc_id", "text", "n_words", "n_removed", "removed_spans"],
        )


def _verify_edges(words: Words, paths: pa.ListArray, window: int) -> np.ndarray:
    """Return a mask of the words that start an edge on a unitig whose words exactly match its source."""
    walks = paths.flatten()
    walk_rows = expand_counts(pc.list_value_length(paths).fill_null(0).to_numpy())[0]
    unitigs = walks.field("unitigs").flatten()
    walk_indices = expand_counts(
        pc.list_value_length(walks.field("unitigs")).to_numpy()
    )[0]
    rows = walk_rows[walk_indices]
    shifts = walks.field("shift").to_numpy()[walk_indices]
    starts, stops = (
        unitigs.field(name).to_numpy() + shifts for name in ("start", "stop")
    )
    is_match = pc.equal(
        _hash_word_spans(words, rows, starts, stops + window - 1),
        unitigs.field("digest"),
    )
    is_match = is_match.to_numpy(zero_copy_only=False) & (
        stops + window - 1 <= words.counts[rows]
    )
    return range_coverage_mask(
        len(words.codes),
        (words.bounds[rows] + starts)[is_match],
        (words.bounds[rows] + stops)[is_match],
    )


def _propagate_to_inner_repeats(
    words: Words, is_verified: np.ndarray, window: int
) -> np.ndarray:
    """Return the start positions of repeated edges.

    A text emits each distinct edge only once, so later occurrences in that text inherit the result of the first.
    """
    rows, starts = words.windows(window)
    in_affected_text = (words.per_text(is_verified) > 0)[rows]
    rows = rows[in_affected_text]
    starts = starts[in_affected_text]
    edge_hashes = window_hashes(keyed(np.uint64(1), words.codes), window)[starts]
    first_indices, group_ids = factorize(keyed(edge_hashes, rows))
    first_starts = starts[first_indices][group_ids]
    is_candidate = is_verified[first_starts] & ~is_verified[starts]
    starts = starts[is_candidate]
    first_starts = first_starts[is_candidate]
    is_match = np.ones(len(starts), bool)
    for offset in range(window):
        is_match &= words.codes[starts + offset] == words.codes[first_starts + offset]
    return np.concatenate([np.flatnonzero(is_verified), starts[is_match]])


def _remove_words(text: bytes | None, removed: np.ndarray) -> bytes | None:
    """Remove the words flagged in `removed` from the text, along with their trailing whitespace."""
    if not removed.any():
        return text
    remaining_words = compress(re.findall(rb"\S+\s*", text), (~removed).tolist())
    return text[: len(text) - len(text.lstrip())] + b"".join(remaining_words)

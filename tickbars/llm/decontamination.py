"""Detect benchmark contamination in a corpus with Wu-Manber search.

The benchmark's word windows are broadcast as patterns, so the corpus is scanned without a shuffle. A benchmark too
large to broadcast is searched in chunks, with the same result, but only against documents that pass a compact
prefilter built from all its windows. The corpus is then read twice, regardless of the number of chunks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.llm.arrays import (
    Words,
    counts_to_offsets,
    range_coverage_mask,
    expand_counts,
    to_list_array,
    split_batches,
)
from tickbars.llm.frames import stored, unpack_row, pack_row, with_running_sum
from tickbars.llm.shipping import broadcast_with_code
from tickbars.llm.window_sieve import WindowSieve
from tickbars.llm.wu_manber import PatternSet
from tickbars.operators.frames import union_all

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many words is matched.
WORDS_PER_HIT = 20

# Bytes of benchmark text per broadcast chunk. The chunk's lookup tables are about twenty times larger.
BENCHMARK_CHUNK_BYTES = 4 << 20

# Lowercases A to Z and maps non-alphanumeric ASCII characters to spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()

MATCHES_SCHEMA = "n_words long, n_hit long, hit_spans array<struct<start:long, stop:long>>, item_ids array<string>"


class BenchmarkIndex:
    """Index of benchmark windows, with one pattern set per length and the items that contain each pattern."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks(), NORMALIZATION_TABLE)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.sets = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices, starts = words.windows(length)
            item_indices, starts = (
                item_indices[lengths[item_indices] == length],
                starts[lengths[item_indices] == length],
            )
            patterns, pattern_ids = np.unique(
                words.codes[starts[:, None] + np.arange(length)],
                axis=0,
                return_inverse=True,
            )
            pattern_ids, item_indices = np.unique(
                np.stack([pattern_ids.ravel(), item_indices]), axis=1
            )
            self.sets.append(
                (PatternSet(patterns), np.bincount(pattern_ids), item_indices)
            )

    def search(self, words: Words) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words covered by a matching window, and the ids of the items matched in each text."""
        symbols = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()[words.codes]
        )
        hit_mask = np.zeros(len(symbols), bool)
        matches = [np.zeros((2, 0), np.int64)]
        for patterns, item_counts, item_indices in self.sets:
            starts, pattern_ids = patterns.find(symbols)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + patterns.length <= words.bounds[text_indices + 1]
            hit_mask |= range_coverage_mask(
                len(symbols), starts[in_bounds], starts[in_bounds] + patterns.length
            )
            text_indices, pattern_ids = np.unique(
                np.stack([text_indices[in_bounds], pattern_ids[in_bounds]]), axis=1
            )
            pairs, ranks = expand_counts(item_counts[pattern_ids])
            matches.append(
                np.stack(
                    [
                        text_indices[pairs],
                        item_indices[
                            counts_to_offsets(item_counts)[pattern_ids[pairs]] + ranks
                        ],
                    ]
                )
            )
        text_indices, item_indices = np.unique(np.concatenate(matches, axis=1), axis=1)
        return hit_mask, to_list_array(
            self.item_ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(len(words.bounds))),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (word offsets), the sorted matching `item_ids`, and `contaminated`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    `window` consecutive words of an item (`item_id`, `text`), or the entire item if it is shorter. A word is a hit
    if any matching window covers it, and a document is contaminated if at least 5% of its words are hits.

    Null and empty texts have no words, in both documents and items. Each row is evaluated on its own text, so
    null and duplicate ids have no effect. An item with a null id produces hits but is not listed, and a duplicate
    item id is listed once. Texts and items are never truncated. An empty benchmark matches nothing, and empty
    input returns no rows.
    """
    return unpack_row(
        _search_benchmark(docs, benchmark, window, part_bytes),
        [*StructType.fromDDL(MATCHES_SCHEMA).names, "contaminated"],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    return unpack_row(
        _search_benchmark(docs, benchmark, window, BENCHMARK_CHUNK_BYTES).where(
            "NOT contaminated"
        )
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    def scan_for_chunk(df: DataFrame, chunk: DataFrame) -> DataFrame:
        index = broadcast_with_code(
            docs.sparkSession, BenchmarkIndex(chunk.toArrow(), window)
        )
        return df.mapInArrow(
            partial(_scan_batches, index=index),
            StructType([df.schema["row"], *StructType.fromDDL(MATCHES_SCHEMA)]),
        )

    chunks = _split_benchmark(benchmark, part_bytes)
    packed_docs = docs.select(pack_row(docs))
    if len(chunks) == 1:
        matches = scan_for_chunk(packed_docs, *chunks)
    else:
        sieve = broadcast_with_code(
            docs.sparkSession,
            WindowSieve.of(union_all(chunks), window, NORMALIZATION_TABLE),
        )
        schema = StructType(
            [
                packed_docs.schema["row"],
                *StructType.fromDDL("n_words long, suspect boolean"),
            ]
        )
        flagged = packed_docs.mapInArrow(
            partial(_prefilter_batches, sieve=sieve), schema
        )
        candidates = stored(flagged.where("suspect").select("row"))
        for chunk in chunks:
            candidates = stored(scan_for_chunk(candidates, chunk))
        matches = candidates.union(
            flagged.where("NOT suspect").selectExpr(
                "row", "n_words", "0L", "array()", "array()"
            )
        )
    return matches.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (F.col("n_hit") > 0)
            & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")),
        }
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks that exceed `part_bytes` by at most one item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        "text <> ''"
    )
    with_sizes = items.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    total_bytes = with_sizes.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    with_offsets = stored(
        with_running_sum(with_sizes, "end", "bytes", ["item_id", "text"])
    )
    chunk_id = F.expr(f"(end - bytes) div {part_bytes}")
    return [
        with_offsets.where(chunk_id == i).select("item_id", "text")
        for i in range(math.ceil(total_bytes / part_bytes))
    ]


def _prefilter_batches(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["row"].field("text"), NORMALIZATION_TABLE)
        yield pa.record_batch(
            [batch["row"], words.counts, sieve.value.passes(words)],
            ["row", "n_words", "suspect"],
        )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Search the texts and merge the matches with those from earlier benchmark chunks."""
    for batch in split_batches(batches):
        words = Words.of(batch["row"].field("text"), NORMALIZATION_TABLE)
        hit_mask, item_ids = index.value.search(words)
        if "hit_spans" in batch.schema.names:
            spans = batch["hit_spans"].flatten()
            offsets = np.repeat(
                words.bounds[:-1],
                pc.list_value_length(batch["hit_spans"]).fill_null(0).to_numpy(),
            )
            hit_mask |= range_coverage_mask(
                len(hit_mask),
                offsets + spans.field("start").to_numpy(),
                offsets + spans.field("stop").to_numpy(),
            )
            id_list_pairs = zip(
                batch["item_ids"].to_pylist(), item_ids.to_pylist(), strict=True
            )
            item_ids = pa.array(
                [(previous or []) + current for previous, current in id_list_pairs],
                item_ids.type,
            )
        yield pa.record_batch(
            [
                batch["row"],
                words.counts,
                words.per_text(hit_mask),
                words.spans(hit_mask),
                item_ids,
            ],
            ["row", "n_words", "n_hit", "hit_spans", "item_ids"],
        )

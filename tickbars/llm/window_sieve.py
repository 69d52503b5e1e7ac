"""A Bloom filter over the word n-grams of reference items, used to skip texts that cannot contain any of them."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrays import Words, keyed, split_batches, window_hashes
from tickbars.llm.frames import stored

# These give about one false positive per million n-grams. Once the filter reaches MAX_BITS, that rate simply rises.
BITS_PER_WINDOW, PROBES = 48, 7
MAX_BITS = 1 << 30

# The bitmap is built on the executors, in sections of this many bits.
SECTION_BITS = 1 << 20


@dataclass(frozen=True)
class WindowSieve:
    """An n-gram Bloom filter, holding the indexed n-gram `lengths` (in words) and the bitmap `bits`."""

    lengths: list[int]
    bits: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, window: int, translation: bytes) -> "WindowSieve":
        """Build a filter from the items' n-grams of `window` words. A shorter `text` is indexed as a single n-gram."""
        hash_ngrams = partial(_hash_windows, window=window, translation=translation)
        ngrams = stored(
            items.select("text").mapInArrow(hash_ngrams, "length long, hash long")
        )
        counts_by_length = dict(ngrams.groupBy("length").count().collect())
        num_sections = (
            min(sum(counts_by_length.values()) * BITS_PER_WINDOW, MAX_BITS - 1)
            // SECTION_BITS
            + 1
        )
        by_section = ngrams.withColumn(
            "section", F.pmod("hash", F.lit(num_sections))
        ).groupBy("section")
        bits = np.zeros((num_sections, SECTION_BITS // 8), np.uint8)
        for section, bitmap in by_section.applyInArrow(
            _build_section_bitmap, "section long, bits binary"
        ).collect():
            bits[section] = np.frombuffer(bitmap, np.uint8)
        return cls(sorted(counts_by_length), bits)

    def passes(self, words: Words) -> np.ndarray:
        """Return a mask of the texts that may contain an indexed n-gram. There are no false negatives."""
        is_candidate = np.zeros(len(words.counts), bool)
        word_hashes = words.hashes()
        for length in self.lengths:
            text_indices, starts = words.windows(length)
            hashes = window_hashes(word_hashes, length)[starts]
            for probe in range(PROBES):
                positions = _bit_positions(hashes, probe)
                is_set = (
                    self.bits[hashes.view(np.int64) % len(self.bits), positions >> 3]
                    >> (positions & 7)
                    & 1
                ) == 1
                text_indices = text_indices[is_set]
                hashes = hashes[is_set]
            is_candidate[text_indices] = True
        return is_candidate


def _bit_positions(hashes: np.ndarray, probe: int) -> np.ndarray:
    return keyed(hashes, np.array([probe + 1])).view(np.int64) & (SECTION_BITS - 1)


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int, translation: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"], translation)
        lengths = np.minimum(words.counts, window)
        word_hashes = words.hashes()
        for length in np.unique(lengths[lengths > 0]).tolist():
            text_indices, starts = words.windows(length)
            hashes = window_hashes(word_hashes, length)[
                starts[lengths[text_indices] == length]
            ]
            yield pa.record_batch(
                {"length": np.full(len(hashes), length), "hash": hashes.view(np.int64)}
            )


def _build_section_bitmap(ngrams: pa.Table) -> pa.Table:
    hashes = ngrams["hash"].to_numpy().view(np.uint64)
    bits = np.zeros(SECTION_BITS, bool)
    for probe in range(PROBES):
        bits[_bit_positions(hashes, probe)] = True
    return pa.table(
        {
            "section": ngrams["section"][:1],
            "bits": [np.packbits(bits, bitorder="little").tobytes()],
        }
    )

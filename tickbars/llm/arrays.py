"""Vectorised executor-side helpers for tokenisation, hashing and grouping by key."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20

# Per-row overhead added to the text size, so that batches of very short texts also stay small.
ROW_BYTES = 1024

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def get_text_column(batch: pa.RecordBatch) -> pa.Array:
    """Return the `text` column, which may be nested in the `row` struct."""
    return batch["text"] if "text" in batch.schema.names else batch["row"].field("text")


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most about `max_bytes` of text. An oversized row gets its own slice."""
    for batch in batches:
        sizes = (
            pc.binary_length(get_text_column(batch))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + ROW_BYTES
        )
        offsets, start = counts_to_offsets(sizes), 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and the position within that segment for each of `counts.sum()` items."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, and the group ID of each item."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return np.minimum.reduceat(order, starts), group_ids


def range_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def keyed(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Combine each hash with an integer key into a new hash."""
    return mix64(hashes + keys.astype(np.uint64) * GOLDEN_RATIO_64)


def window_hashes(
    hashes: np.ndarray, width: int, multiplier: np.uint64 = GOLDEN_RATIO_64
) -> np.ndarray:
    """Hash the sliding window of `width` items that starts at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    acc = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        acc *= multiplier
        acc += padded[offset : offset + len(hashes)]
    return mix64(acc)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as flat `codes` into a binary `vocabulary`, with per-text offsets in `bounds`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Tokenise on ASCII whitespace after mapping each byte through `translation`. Null texts have no words."""
        data, offsets = get_string_buffers(texts.fill_null(""))
        if translation:
            data = data.tobytes().translate(translation)
        strings = pa.Array.from_buffers(
            pa.large_string(),
            len(texts),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        token_lists = pc.ascii_split_whitespace(strings)
        tokens = token_lists.flatten().cast(pa.large_binary())
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(pa.array(non_empty)).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of `width` words within a text."""
        text_ids, positions = expand_counts(np.maximum(self.counts - width + 1, 0))
        return text_ids, self.bounds[text_ids] + positions

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values over each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by `mask`, as zero-based (`start`, `stop`) word offsets."""
        indices = np.flatnonzero(mask)
        text_ids = np.searchsorted(self.bounds, indices, "right") - 1
        run_starts = find_run_starts(indices - np.arange(len(indices)) + text_ids)
        starts = indices[run_starts] - self.bounds[text_ids[run_starts]]
        stops = starts + np.diff(run_starts, append=len(indices))
        pairs = pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(stops)], ["start", "stop"]
        )
        return to_list_array(
            pairs, np.searchsorted(text_ids[run_starts], np.arange(len(self.bounds)))
        )

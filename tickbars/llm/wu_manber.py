"""Multi-pattern search over words (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994).

Each cursor hashes the block of symbols ending at its position. The shift table gives the distance it can skip without
missing a match. When the shift is zero, the same hash selects a bucket of candidate patterns, which are verified by
direct comparison. Many cursors advance together, each over its own segment of the text, so every step is vectorized.
"""

import numpy as np

from tickbars.llm.arrays import GOLDEN_RATIO_64, expand_counts

BLOCK_SYMBOLS = 3
LANE_SYMBOLS = 256

# Candidates are verified in batches of this size to bound memory usage, even when buckets are large.
COMPARE_BATCH_SIZE = 1 << 20


class PatternSet:
    """A searchable set of distinct, equal-length patterns, stored as the rows of a symbol matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(BLOCK_SYMBOLS, (self.length + 1) // 2)
        self._bits = max(12, (8 * num_patterns).bit_length() + 1)
        self._shifts = np.full(1 << self._bits, self.length - self._block + 1, np.int16)
        symbols = patterns.ravel()
        row_starts = np.arange(num_patterns) * self.length
        for end in range(self._block, self.length + 1):
            self._shifts[self._hash(symbols, row_starts + end)] = self.length - end
        suffix_hashes = self._hash(symbols, row_starts + self.length)
        self._by_suffix = np.argsort(suffix_hashes)
        self._suffixes = suffix_hashes[self._by_suffix]

    def _hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block preceding each end offset to a shift table index."""
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block, 0, -1):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * GOLDEN_RATIO_64
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        ends = self._possible_ends(symbols)
        suffix_hashes = self._hash(symbols, ends)
        bucket_starts = np.searchsorted(self._suffixes, suffix_hashes)
        bucket_sizes = (
            np.searchsorted(self._suffixes, suffix_hashes, "right") - bucket_starts
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(bucket_sizes) // COMPARE_BATCH_SIZE)) + 1
        )
        matches = []
        for batch in np.split(np.arange(len(ends)), split_points):
            end_indices, bucket_offsets = expand_counts(bucket_sizes[batch])
            starts = ends[batch][end_indices] - self.length
            pattern_ids = self._by_suffix[
                bucket_starts[batch][end_indices] + bucket_offsets
            ]
            for offset in range(self.length):
                is_match = (
                    symbols[starts + offset] == self.patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([starts, pattern_ids]))
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length, len(symbols) + 1, LANE_SYMBOLS)
        limits = np.minimum(cursors + LANE_SYMBOLS, len(symbols) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(symbols, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)

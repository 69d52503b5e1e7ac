"""A read-only map from 128-bit hashes to counts that does not store the full keys.

Uses the minimal perfect hash function (BBHash) from Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Each level hashes keys into a bit array. Keys without a collision set their bit, and
colliding keys move to the next, smaller level. A key's slot is the rank of its bit (the number of set bits before
it), so n keys map to slots 0 to n - 1.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickbars.llm.arrays import counts_to_offsets, keyed, mix64

# Bits allocated per remaining key at each level, for a total of about 3.3 bits per key across all levels.
BITS_PER_KEY = 2

PACKED_SCHEMA = "levels binary, bits binary, fingerprints binary, counts binary"


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = mix64(keyed(keys[:, 0], np.array([level + 1])) ^ keys[:, 1])
    return (hashes % np.uint64(64 * num_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function. `bits` concatenates each level's 64-bit words; `levels` holds their counts."""

    levels: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys, each a row of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            num_words = -(-BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], "<i8"),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return counts_to_offsets(np.bitwise_count(self.bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, word_offset in enumerate(counts_to_offsets(self.levels)[:-1]):
            positions = _bit_positions(keys[pending], level, self.levels[level])
            word_indices = word_offset + (positions >> 6)
            prefix_bits = self.bits[word_indices] << (63 - (positions & 63)).astype(
                np.uint64
            )
            found = (prefix_bits >> np.uint64(63)).astype(bool)
            slots[pending[found]] = (
                self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
        return slots


@dataclass(frozen=True)
class CountTable:
    """A key-to-count lookup table that stores each key's second half as a fingerprint to reject unknown keys."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build a table from one or more distinct keys, storing counts in the smallest dtype that fits."""
        hash_function = PerfectHash.of(keys)
        slot_order = np.argsort(hash_function.slots(keys))
        return cls(
            hash_function,
            keys[slot_order, 1],
            counts[slot_order].astype(np.min_scalar_type(counts.max())),
        )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if it is unknown. The false-positive probability is 2^-64."""
        slots = self.function.slots(keys)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == keys[:, 1]),
            self.counts[slots],
            0,
        ).astype(np.int64)

    def packed(self) -> dict[str, bytes]:
        """Serialize the arrays to the binary columns of `PACKED_SCHEMA`."""
        arrays = (
            self.function.levels,
            self.function.bits,
            self.fingerprints,
            self.counts,
        )
        return dict(
            zip(
                ("levels", "bits", "fingerprints", "counts"),
                map(np.ndarray.tobytes, arrays),
                strict=True,
            )
        )

    @classmethod
    def unpacked(cls, row: Mapping[str, bytes]) -> "CountTable":
        """Deserialize a table from a row produced by `packed`."""
        hash_function = PerfectHash(
            np.frombuffer(row["levels"], "<i8"), np.frombuffer(row["bits"], "<u8")
        )
        fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        return cls(
            hash_function,
            fingerprints,
            np.frombuffer(
                row["counts"], f"<u{len(row['counts']) // len(fingerprints)}"
            ),
        )

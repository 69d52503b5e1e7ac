"""BagMinHash signatures (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018).

Each text is a bag of word shingles weighted by count. Each weight level 1, 2, ... of each shingle has a Poisson
process whose points are assigned to random signature slots. A slot keeps the earliest point from any level within
the bag's weights, so two bags match on it with probability exactly equal to their weighted Jaccard similarity.

Levels are not simulated individually. They are the leaves of a tree whose branches (0, 1], (1, 2],
(2, 4], (4, 8], ... each have one process with the combined rate of their leaves, and random bits route each point
to a leaf. A shingle therefore needs a logarithmic number of processes, and each terminates as soon as it passes
the latest point still in its signature.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickbars.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_offsets,
    expand_counts,
    factorize,
    keyed,
    mix64,
    window_hashes,
)

# An item is considered common if it occurs in more than this fraction of the compared sets.
COMMON_ITEM_FRACTION = 1 / 32


class ShingleBags(NamedTuple):
    """The distinct shingles of `count` texts, ordered by text and weighted by occurrence count."""

    count: int
    texts: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(words: Words, width: int) -> ShingleBags:
    """Build a bag of `width`-word shingles per text. A shorter text yields one shingle, or none if it has no words."""
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], lengths - words.counts), 0
    )
    text_ids, positions = expand_counts(np.maximum(lengths - width + 1, 0))
    shingles = window_hashes(padded, width)[
        counts_to_offsets(lengths)[text_ids] + positions
    ]
    first_idx, group_ids = factorize(keyed(shingles, text_ids))
    weights = np.zeros(len(shingles), np.int64)
    weights[first_idx] = np.bincount(group_ids)
    distinct_idx = np.flatnonzero(weights)
    return ShingleBags(
        len(lengths),
        text_ids[distinct_idx],
        shingles[distinct_idx],
        weights[distinct_idx],
    )


def compute_minhash_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return one row per bag with the 64-bit hash of the earliest point in each slot. Empty bags get all zeros."""
    shingle_idx, branches = expand_counts(np.frexp(bags.weights - 1)[1] + 1)
    lower_bounds = (1 << branches) >> 1
    leaf_counts = np.maximum(lower_bounds, 1)
    excess_weights = bags.weights[shingle_idx] - lower_bounds
    seeds, bag_ids = (
        keyed(bags.shingles[shingle_idx], branches),
        bags.texts[shingle_idx],
    )
    last_times = np.zeros(len(seeds))

    min_times = np.full(bags.count * num_slots, np.inf)
    signatures = np.zeros(bags.count * num_slots, np.uint64)
    num_drawn = 0
    while len(seeds):
        # Double each process's total number of points every round, to keep the number of rounds small.
        counters = np.arange(num_drawn + 1, max(2 * num_drawn, 1) + 1, dtype=np.uint64)
        points = mix64(counters[:, None] * GOLDEN_RATIO_64 + seeds)
        interarrival_times = -np.log(
            ((points >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        )
        times = last_times + np.cumsum(interarrival_times, axis=0) / leaf_counts
        random_bits = mix64(points)
        slots = bag_ids * num_slots + (
            (random_bits >> np.uint64(32)).view(np.int64) * num_slots >> 32
        )
        is_candidate = (
            (random_bits.view(np.int64) & (leaf_counts - 1)) < excess_weights
        ) & (times < min_times[slots])
        last_times, num_drawn = times[-1], int(counters[-1])

        slots = slots[is_candidate]
        times = times[is_candidate]
        points = points[is_candidate]
        np.minimum.at(min_times, slots, times)
        is_min = min_times[slots] == times
        signatures[slots[is_min]] = points[is_min]

        active_idx = np.flatnonzero(
            last_times < min_times.reshape(-1, num_slots).max(axis=1)[bag_ids]
        )
        seeds, bag_ids, last_times, leaf_counts, excess_weights = (
            values[active_idx]
            for values in (seeds, bag_ids, last_times, leaf_counts, excess_weights)
        )
    return signatures.reshape(-1, num_slots)


def bags_to_sets(bags: ShingleBags) -> tuple[np.ndarray, np.ndarray]:
    """Convert bags to sets with the same overlaps by numbering shingle occurrences. Return the items and set sizes."""
    shingle_idx, occurrences = expand_counts(bags.weights)
    return keyed(bags.shingles[shingle_idx], occurrences), np.bincount(
        bags.texts[shingle_idx], minlength=bags.count
    )


def merge_similar_sets(
    items: np.ndarray,
    sizes: np.ndarray,
    bands: np.ndarray,
    labels: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Merge the labels of sets from `bags_to_sets` that share an LSH band and have exact Jaccard >= `threshold`.

    Each merged cluster takes its minimum label.
    """
    labels = labels.copy()
    for set_id, overlaps in enumerate(_compute_intersection_sizes(items, sizes)):
        similar = np.flatnonzero(
            (overlaps / (sizes[set_id] + sizes - overlaps) >= threshold)
            & (labels != labels[set_id])
        )
        labels_to_merge = labels[similar[(bands[similar] == bands[set_id]).any(axis=1)]]
        if len(labels_to_merge):
            labels_to_merge = np.append(labels_to_merge, labels[set_id])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _compute_intersection_sizes(
    items: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each set, the size of its intersection with every other set.

    Common items, such as template text, are counted with one matrix product, and rare items with an inverted index.
    """
    set_ids = expand_counts(sizes)[0]
    items = factorize(items)[1]
    item_freqs = np.bincount(items)
    is_common = item_freqs > max(len(sizes) * COMMON_ITEM_FRACTION, 1)
    # float32 represents integers exactly up to 2^24.
    matrix = np.zeros(
        (len(sizes), is_common.sum()),
        np.float32 if sizes.max() < 1 << 24 else np.float64,
    )
    matrix[
        set_ids[is_common[items]], (np.cumsum(is_common) - 1)[items[is_common[items]]]
    ] = 1
    common_overlaps = (matrix @ matrix.T).astype(np.int64)

    is_rare = ((item_freqs > 1) & ~is_common)[items]
    set_ids, items = set_ids[is_rare], items[is_rare]
    postings = set_ids[np.argsort(items)]
    offsets = counts_to_offsets(np.bincount(items, minlength=len(item_freqs)))
    for set_id, set_items in enumerate(
        np.split(items, np.searchsorted(set_ids, np.arange(1, len(sizes))))
    ):
        item_idx, positions = expand_counts(item_freqs[set_items])
        yield common_overlaps[set_id] + np.bincount(
            postings[offsets[set_items][item_idx] + positions], minlength=len(sizes)
        )

"""Balanced sharding via contiguous partitioning that minimizes the largest shard.

Row groups are never split and are ordered by the hash of their key. A binary search finds the minimum capacity
at which greedy packing fits within the requested number of shards, and that packing defines the shard boundaries.

Per-group data stays in Spark. The driver only collects aggregates over hash ranges and refines the few ranges
that contain a boundary, until every boundary that determines the capacity falls between two groups. Driver memory
therefore grows with the number of shards, and only logarithmically with the number of groups.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.frames import with_global_position, stored, unpack_row, pack_row

# Initial hash prefix length of a range, and the number of bits added by each split.
FIRST_BITS, SPLIT_BITS = 12, 6

# Ranges with at most this many groups are split directly into individual groups.
FEW_GROUPS = 256


class HashRange(NamedTuple):
    """Aggregates for the groups whose hashes match `first` in all but the lowest `shift` bits."""

    first: int
    shift: int
    size: int
    rows: int
    groups: int


def text_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one byte for a separator."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def written_order(docs: DataFrame) -> Column:
    """Return a sort key for the row order of a sorted Parquet write, or partition order without file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.struct(
        F.length(metadata["file_name"]), metadata["file_name"], metadata["row_index"]
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, choosing contiguous shards that minimize the largest shard size.

    Rows with the same `group` key (the text by default) share a shard. `size` defaults to `text_size` and is
    clamped to at least 1. A group that exceeds the capacity gets its own shard, and the remaining groups are
    balanced without it. `slot` is the zero-based row index within a shard, sorted by `order`; the default order is
    by group and then by `doc_id`, nulls first.

    Null and empty texts form a single group, and a very long text is treated as a large group. Duplicate rows each
    get a slot. With fewer groups than shards, the trailing shards are empty. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.greatest((text_size() if size is None else size).cast("long"), F.lit(1))
    group = F.coalesce("text", F.lit("")) if group is None else group
    sort_key = F.col("doc_id") if order is None else order
    rows = docs.select(
        pack_row(docs),
        sort_key.alias("rank"),
        size.alias("size"),
        F.xxhash64(group).alias("hash"),
    )
    groups = stored(
        rows.groupBy("hash").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    first_hashes, row_offsets = zip(
        *_find_shard_starts(groups, num_shards), strict=True
    )
    primary_sort_col = "hash" if order is None else "shard"
    positioned = with_global_position(
        rows.withColumn("shard", _shard_of_hash(first_hashes)),
        [primary_sort_col, "rank"],
    )
    slot = F.col("position") - F.get(_array_literal(row_offsets), F.col("shard"))
    return unpack_row(positioned.withColumn("slot", slot), ["size", "shard", "slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_shard_starts(groups: DataFrame, num_shards: int) -> list[tuple[int, int]]:
    """Return the first hash and the global row offset of each shard."""
    ranges = _summarise_ranges(groups, F.lit(64 - FIRST_BITS))
    while ranges:
        ends = list(accumulate(hash_range.size for hash_range in ranges))
        capacity = _find_min_capacity(ranges, ends, num_shards)
        boundaries, unresolved = _pack_greedily(ranges, ends, capacity, num_shards)
        unresolved |= _pack_greedily(ranges, ends, capacity - 1, num_shards)[1]
        if not unresolved:
            row_offsets = [0, *accumulate(hash_range.rows for hash_range in ranges)]
            start_indices = (
                bisect_right(ends, boundary) for boundary in [0, *boundaries[:-1]]
            )
            return [
                (ranges[start_index].first, row_offsets[start_index])
                for start_index in start_indices
            ]
        ranges = _split_ranges(
            groups,
            ranges,
            {index + offset for index in unresolved for offset in (-1, 0, 1)},
        )
    return [(0, 0)]


def _find_min_capacity(
    ranges: Sequence[HashRange], ends: Sequence[int], num_shards: int
) -> int:
    low, high = 0, ends[-1]
    while high - low > 1:
        mid = (low + high) // 2
        if _pack_greedily(ranges, ends, mid, num_shards)[0][-1] == ends[-1]:
            high = mid
        else:
            low = mid
    return high


def _pack_greedily(
    ranges: Sequence[HashRange], ends: Sequence[int], capacity: int, num_shards: int
) -> tuple[list[int], set[int]]:
    """Fill shards in order, returning their end offsets and the indices of ranges with an estimated boundary."""
    boundaries, unresolved, start = [], set(), 0
    while len(boundaries) < num_shards and start < ends[-1]:
        limit = start + capacity
        index = bisect_right(ends, limit)
        range_start = ends[index - 1] if index else 0
        if index == len(ends) or (limit == range_start > start):
            start = range_start
        elif ranges[index].groups > 1:
            unresolved.add(index)
            start = limit
        else:
            start = range_start if range_start > start else ends[index]
        boundaries.append(start)
    return boundaries, unresolved


def _split_ranges(
    groups: DataFrame, ranges: Sequence[HashRange], split_indices: set[int]
) -> list[HashRange]:
    """Replace the ranges at `split_indices` with finer-grained subranges."""
    unchanged, prefixes = [], defaultdict(list)
    for index, hash_range in enumerate(ranges):
        if index in split_indices and hash_range.groups > 1:
            new_shift = (
                0
                if hash_range.groups <= FEW_GROUPS
                else max(hash_range.shift - SPLIT_BITS, 0)
            )
            prefixes[hash_range.shift, new_shift].append(
                hash_range.first >> hash_range.shift
            )
        else:
            unchanged.append(hash_range)
    shifts = [
        F.when(F.shiftright("hash", old).isin(values), new)
        for (old, new), values in prefixes.items()
    ]
    return sorted(unchanged + _summarise_ranges(groups, F.coalesce(*shifts)))


def _summarise_ranges(groups: DataFrame, shift: Column) -> list[HashRange]:
    """Aggregate groups by hash prefix, ignoring the lowest `shift` bits. Groups with a null shift are excluded."""
    range_stats = (
        groups.withColumn("shift", shift)
        .where("shift IS NOT NULL")
        .groupBy("shift", F.expr("shiftright(hash, shift)").alias("prefix"))
        .agg(
            F.min("hash").alias("first"),
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.count("*").alias("groups"),
        )
    )
    return sorted(
        HashRange(*row) for row in range_stats.select(*HashRange._fields).collect()
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build an integer array column from a single literal, regardless of the number of values."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _shard_of_hash(first_hashes: Sequence[int]) -> Column:
    """Binary-search for the last shard whose first hash is less than or equal to the row's hash."""
    lower_bounds = _array_literal(first_hashes)
    steps = [1 << bit for bit in range(len(first_hashes).bit_length())]

    def advance(shard: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, shard + step) <= F.col("hash"), shard + step
        ).otherwise(shard)

    return F.aggregate(F.lit(steps[::-1]), F.lit(0), advance)

"""Shuffle many small integer rows as packed binary blocks, which are half the size of Spark's row format.

Each row holds a hash, some coordinates and its bucket. Hashes are sent uncompressed; the other columns are
byte-transposed and then compressed, since their high bytes vary little within a block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tickbars.llm.arrays import find_run_starts

# Rows buffered per task, and the maximum number of blocks they are partitioned into. More buckets than that use an
# extra shuffle stage, which is cheaper than shuffling blocks of only a few rows.
GATHERED_ROWS, FAN_OUT = 1_000_000, 8192

# Maximum number of buckets that one task processes sequentially.
BUCKETS_PER_TASK = 64

BLOCKS_SCHEMA = "bucket int, block binary"

TableGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
Combiner = Callable[[np.ndarray], np.ndarray]


def shuffle_into_buckets(
    source: DataFrame, tables: TableGenerator, buckets: int, thin: Combiner
) -> GroupedData:
    """Pack the rows that `tables` generates from `source` into blocks, and group the blocks by bucket.

    `thin` is a map-side combiner that may merge or reassign the buffered rows before each shuffle.
    """
    shuffle_partitions = int(
        source.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(
        buckets, max(shuffle_partitions, math.ceil(buckets / BUCKETS_PER_TASK))
    )
    blocks, span = source, buckets
    while True:
        span = math.ceil(span / FAN_OUT)
        blocks = blocks.mapInArrow(
            partial(_pack_blocks, tables=tables, thin=thin, span=span), BLOCKS_SCHEMA
        )
        if span == 1:
            return blocks.repartitionById(num_tasks, "bucket").groupBy("bucket")
        blocks = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        tables = _unpack_batches


def unpack_blocks(blocks: pa.ChunkedArray) -> np.ndarray:
    """Decode the blocks and concatenate their rows into one array."""
    return np.concatenate(list(_decode_blocks(blocks.to_pylist())))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], tables: TableGenerator, thin: Combiner, span: int
) -> Iterator[pa.RecordBatch]:
    """Buffer rows, and on each flush emit one block per range of `span` consecutive buckets."""
    compress = zstandard.ZstdCompressor(level=1).compress
    non_empty_tables = filter(len, tables(batches))
    for first_table in non_empty_tables:
        buffer = [first_table]
        row_count = len(first_table)
        while (
            row_count < GATHERED_ROWS
            and (table := next(non_empty_tables, None)) is not None
        ):
            buffer.append(table)
            row_count += len(table)
        rows = np.concatenate(buffer)
        del buffer
        rows = thin(rows)
        shuffle_keys = (rows[:, -1] // span).astype(np.int32)
        order = np.argsort(shuffle_keys, kind="stable")
        starts = find_run_starts(shuffle_keys[order])
        blocks = [
            len(table).to_bytes(4)
            + table[:, 0].tobytes()
            + compress(table.view(np.uint8)[:, 8:].T.tobytes())
            for table in (rows[indices] for indices in np.split(order, starts[1:]))
        ]
        yield pa.record_batch(
            [shuffle_keys[order[starts]], pa.array(blocks, pa.binary())],
            ["bucket", "block"],
        )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return _decode_blocks(
        chain.from_iterable(batch["block"].to_pylist() for batch in batches)
    )


def _decode_blocks(blocks: Iterable[bytes]) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for block in blocks:
        row_count = int.from_bytes(block[:4])
        byte_planes = np.frombuffer(
            decompress(block[4 + 8 * row_count :]), np.uint8
        ).reshape(-1, row_count)
        yield np.column_stack(
            [
                np.frombuffer(block, np.int64, row_count, 4),
                byte_planes.T.copy().view(np.int64),
            ]
        )

"""Shared helpers for conversation operators: ordering turns and hashing rows in order.

A turns table has `conv_id`, `turn`, `role` and `text`. Order-dependent work is partitioned into chunks, each a range
of turn numbers identified by `piece`, so that a very large conversation is spread across many tasks.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

CHUNK_BITS = 12
CHUNK_KEY = ["conv_id", "piece"]

EMPTY_SHA256 = hashlib.sha256().hexdigest()

DIGESTS_PER_BATCH = 10_000


def chunk_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with a null `conv_id` and add the chunk id `piece`. Null roles and texts become empty strings."""
    return turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"coalesce(shiftright(bigint(turn), {CHUNK_BITS}), {-(1 << 62)}L) AS piece",
    )


def content_digest() -> Column:
    """Return a cryptographic digest of a turn's role and text."""
    return F.expr("unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))")


def with_turn_position(chunked_turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `place`, each turn's 1-based position in its conversation (nulls first), and the conversation's `length`."""
    conv_window = Window.partitionBy("conv_id")
    offset = F.sum("count").over(conv_window.orderBy("piece")) - F.col("count")
    length = F.sum("count").over(conv_window)
    chunk_offsets = (
        chunked_turns.groupBy(CHUNK_KEY)
        .count()
        .select(*CHUNK_KEY, offset.alias("before"), length.alias("length"))
    )
    ranked = chunked_turns.withColumn(
        "place", F.row_number().over(Window.partitionBy(CHUNK_KEY).orderBy(*order))
    )
    return (
        ranked.join(chunk_offsets, CHUNK_KEY)
        .withColumn("place", F.col("before") + F.col("place"))
        .drop("before")
    )


def ordered_sha256(
    df: DataFrame, key: str, order: str, value: Column, separator: str
) -> DataFrame:
    """Return the `sha256` of each key's values, sorted by `order` and concatenated with `separator`.

    SHA-256 cannot be computed in parallel, so each key's values stream through one task. They are never all in memory.
    """
    schema = StructType([df.schema[key], StructField("sha256", StringType())])
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def hash_group(pairs: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(pairs)[1])
        for _, text in pairs:
            hasher.update(separator_bytes + text)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(
            zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True)
            for batch in batches
        )
        digests = (
            (group_key, hash_group(group))
            for group_key, group in groupby(pairs, itemgetter(0))
        )
        for digest_batch in batched(digests, DIGESTS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*digest_batch, strict=True))), schema=arrow_schema
            )

    values = df.select(key, value.cast("binary").alias("value"), order)
    return (
        values.repartition(key)
        .sortWithinPartitions(key, order)
        .mapInArrow(hash_partition, schema)
    )

"""DataFrame helpers shared by the corpus operators. They use only built-in Spark functions."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickbars.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
SERIAL_BITS = 33

# Join keys with more rows than this are salted.
KEY_ROWS = 50_000


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in this block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared checkpoint directory, leaving no shuffle files on disk."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals inlined in the query plan, so no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    values = [F.struct(*map(F.lit, row)).cast(struct) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*values).cast(f"array<{struct.simpleString()}>"))
    )


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, rows.columns)).alias("row")


def unpack_row(rows: DataFrame, results: Sequence[str] = ()) -> DataFrame:
    """Select the fields of `row` followed by the `results` columns, which replace fields of the same name."""
    result_names = {name.lower() for name in results}
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in fields), *results
    )


def row_fingerprint(rows: DataFrame) -> Column:
    """Return a key shared by identical rows. Collisions are only possible between rows with the same `doc_id`."""
    columns = [F.col(quoted(name)) for name in rows.columns]
    content_hash = F.xxhash64(
        *(column.cast("string") for column in columns),
        *(column.isNull() for column in columns),
    )
    return F.struct("doc_id", content_hash.alias("content"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    salt_col: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with few rows per key, salting hot keys to avoid skew.

    Rows with a hot key are salted with a hash of `salt_col`, and the matching lookup rows are replicated for each
    salt value. The keys of `rows` are scanned twice unless `counts` provides each key's `count`.
    """
    counts = rows.groupBy(key).count() if counts is None else counts
    hot_keys = stored(
        counts.select(*key, F.ceil(F.col("count") / KEY_ROWS).alias("_copies")).where(
            "_copies > 1"
        )
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, key, how)
    salt_count = F.coalesce("_copies", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_copy", F.pmod(F.xxhash64(salt_col), salt_count)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("_copies")
        .join(replicated.drop("_copies"), [*key, "_copy"], how)
        .drop("_copy")
    )


def with_global_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add each row's contiguous, 0-based `position` in the given order. Ties are broken arbitrarily.

    Rows are range-partitioned, sorted and materialized; only the per-partition counts go through a single task.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = stored(
        sorted_rows.withColumn("position", F.monotonically_increasing_id())
    )
    partitioned = partitioned.withColumn(
        "_slice", F.shiftright("position", SERIAL_BITS)
    )
    rows_before = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets = (
        partitioned.groupBy("_slice")
        .count()
        .select("_slice", rows_before.alias("_offset"))
    )
    position = F.col("_offset") + F.col("position") % (1 << SERIAL_BITS)
    return (
        partitioned.join(F.broadcast(offsets), "_slice")
        .withColumn("position", position)
        .drop("_slice", "_offset")
    )


def with_running_sum(
    rows: DataFrame,
    name: str,
    value_col: str,
    order: Sequence[str],
    key: str | None = None,
) -> DataFrame:
    """Add the inclusive running sum of `value_col` in `order`, per `key`. Null keys form their own group.

    Rows are range-partitioned evenly, so a skewed key is spread across many tasks.
    """
    keys = [key] if key else []
    partitioned = stored(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_section", F.struct("_slice", *keys))
    offset_window = Window.partitionBy(
        *(F.col("_section")[column] for column in keys)
    ).orderBy("_section._slice")
    offsets = (
        partitioned.groupBy("_section")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            "_section",
            (F.sum("_total").over(offset_window) - F.col("_total")).alias("_offset"),
        )
    )
    local_window = (
        Window.partitionBy("_section")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.col("_offset") + F.sum(value_col).over(local_window)
    return (
        partitioned.join(offsets, "_section")
        .withColumn(name, running_sum)
        .drop("_slice", "_section", "_offset")
    )

"""Skew-resistant row numbering with lag and lead, for keys of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.storage.scratch import materialize

ROWS_PER_TASK = 500_000

# Expected number of rows in the skew detection sample for a key with ROWS_PER_TASK rows.
EXPECTED_SAMPLE_HITS = 200


def rank_descending(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Rank the rows of each non-null key from 1, by `order` descending with nulls last.

    Returns the key and order columns, `rank`, and the order columns of the previous and next rows
    as the structs `above` and `below`. Duplicate rows get consecutive ranks. Skewed keys, with more
    than about `rows_per_task` rows, are sorted across partitions, and all others use a plain window.
    Sampling only selects the strategy; both strategies rank every row and give the same result.
    """
    df = df.select(*key, F.struct(*order).alias("_row"))
    sample_fraction = min(EXPECTED_SAMPLE_HITS / rows_per_task, 1.0)
    sample_counts = (
        df.select(*key).sample(sample_fraction, seed=0).groupBy(*key).count()
    )
    skewed_keys = materialize(
        sample_counts.where(f"count > {rows_per_task * sample_fraction}").select(*key)
    )
    if skewed_keys.isEmpty():
        ranked = _rank_in_window(df, key)
    else:
        ranked = _rank_in_window(
            df.join(skewed_keys, list(key), "anti"), key
        ).unionByName(
            _rank_across_partitions(
                df.join(skewed_keys, list(key), "semi"), key, rows_per_task
            )
        )
    return ranked.select(*key, "_row.*", "rank", "above", "below")


def _rank_in_window(df: DataFrame, key: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(F.desc("_row"))
    return df.withColumns(
        {
            "rank": F.row_number().over(window),
            "above": F.lag("_row").over(window),
            "below": F.lead("_row").over(window),
        }
    )


def _rank_across_partitions(
    df: DataFrame, key: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Collapse duplicates into counts, range-partition, and rank using each partition's offset and boundary rows."""
    partitioned = materialize(
        df.groupBy(*key, "_row")
        .agg(F.count("*").alias("copies"))
        .repartitionByRange(*key, F.desc("_row"))
        .withColumn("slice", F.spark_partition_id())
    )
    key_window = Window.partitionBy(*key).orderBy("slice")
    boundaries = (
        partitioned.groupBy(*key, "slice")
        .agg(
            F.sum("copies").alias("size"),
            F.max("_row").alias("top"),
            F.min("_row").alias("bottom"),
        )
        .select(
            *key,
            "slice",
            (F.sum("size").over(key_window) - F.col("size")).alias("rows_above"),
            F.lag("bottom").over(key_window).alias("slice_above"),
            F.lead("top").over(key_window).alias("slice_below"),
        )
    )
    partition_window = Window.partitionBy(*key, "slice").orderBy(F.desc("_row"))
    with_offsets = partitioned.join(boundaries, [*key, "slice"]).select(
        *key,
        "_row",
        "copies",
        (
            F.col("rows_above")
            + F.sum("copies").over(partition_window)
            - F.col("copies")
        ).alias("rows_above"),
        F.coalesce(F.lag("_row").over(partition_window), "slice_above").alias("above"),
        F.coalesce(F.lead("_row").over(partition_window), "slice_below").alias("below"),
    )
    # Restore duplicates in blocks, repartitioning before the final explode to spread them across tasks.
    return (
        with_offsets.withColumn(
            "block", F.expr(f"explode(sequence(1, copies, {rows_per_task}))")
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "rows_above", "block"
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(block, least(block + {rows_per_task - 1}, copies)))"
            ),
        )
        .selectExpr(
            *key,
            "_row",
            "int(rows_above + copy) AS rank",
            "if(copy = 1, above, _row) AS above",
            "if(copy = copies, below, _row) AS below",
        )
    )

"""Skew-resistant lag and lead over ticks, without sorting a hot symbol's whole day in one task."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.times import DAY, SECOND, interval_start, utc_date

# Maximum time range per symbol that a task sorts at once. Must divide a day evenly. Ticks are at least a microsecond
# apart, so a one-second chunk holds at most a million ticks, and a day has at most 86,400 such chunks.
CHUNK_DURATION = SECOND


def with_neighbours(
    ticks: DataFrame,
    value_col: str,
    radius: int,
    *,
    same_day: bool = True,
    chunk: timedelta = CHUNK_DURATION,
) -> DataFrame:
    """Add `before` and `after`: arrays of `value_col` from the symbol's previous and next `radius` ticks.

    Both arrays are ordered nearest first and padded with nulls. Ticks in the interior of a time chunk use that
    chunk's own window partition (`_lane`). Boundary ticks share one partition per day, to which each chunk
    contributes at most `4 * radius` ticks. If `same_day` is false, the split is repeated at the day level.
    """
    partitioned = ticks.withColumns(
        {"_lane": F.lit(None).cast("long"), "_at_home": F.lit(True)}
    )
    for level, span in enumerate([chunk] if same_day else [chunk, DAY]):
        partitioned = _split_long_chunks(partitioned, span, level, radius)
    window = Window.partitionBy("symbol", "_day", "_lane").orderBy("tick_at")
    offsets = range(1, radius + 1)
    return (
        partitioned.withColumn("_day", utc_date("tick_at") if same_day else F.lit(0))
        .withColumns(
            {
                "before": F.array(
                    *(F.lag(value_col, offset).over(window) for offset in offsets)
                ),
                "after": F.array(
                    *(F.lead(value_col, offset).over(window) for offset in offsets)
                ),
            }
        )
        .where("_at_home")
        .select(*ticks.columns, "before", "after")
    )


def _split_long_chunks(
    df: DataFrame, span: timedelta, level: int, radius: int
) -> DataFrame:
    """Move each large chunk from the shared window partition into its own.

    Ticks near a chunk boundary are replicated to both partitions, and `_at_home` marks the primary copy.
    """
    chunk_window = Window.partitionBy("symbol", "_lane", "_chunk").orderBy("tick_at")
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_id_sql = f"unix_micros(_chunk) * 2 + {level}"
    target_partitions = F.expr(f"""
        CASE
            WHEN _lane IS NOT NULL OR _size <= {2 * radius} THEN array(_lane)
            WHEN _depth < {2 * radius} THEN array({chunk_id_sql}, NULL)
            ELSE array({chunk_id_sql})
        END""")
    is_primary = F.expr(
        f"_at_home AND (_lane IS NOT NULL OR (_depth < {radius}) = (_next IS NULL))"
    )
    return (
        df.withColumn("_chunk", interval_start("tick_at", span))
        .withColumns(
            {
                "_place": F.row_number().over(chunk_window),
                "_size": F.count("*").over(full_chunk_window),
            }
        )
        .withColumn("_depth", F.expr("least(_place - 1, _size - _place)"))
        .withColumn("_next", F.explode(target_partitions))
        .withColumns({"_lane": F.col("_next"), "_at_home": is_primary})
        .select(*df.columns)
    )

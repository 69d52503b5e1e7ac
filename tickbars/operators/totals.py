"""Group totals and running totals that avoid shuffling a whole group into one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_summary(df: DataFrame, summary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join per-key aggregates back to `df` using null-safe equality."""
    key_aliases = {name: f"_same_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )


def with_group_total(df: DataFrame, key: Sequence[str], agg_expr: Column) -> DataFrame:
    """Add the aliased aggregate `agg_expr`, computed per key, to each row. Reads `df` twice."""
    return _join_summary(df, df.groupBy(*key).agg(agg_expr), key)


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_sql: str,
    order: Sequence[str],
    section: Column,
    key: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of `value_sql` in ascending `order`, nulls first. Reads `df` twice.

    `section` must be a coarse bucketing expression that is non-decreasing in `order`. Buckets are
    summed in parallel, and only their totals are combined in a single window.
    """
    df = df.withColumn("_section", section)
    section_key = (*key, "_section")
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*section_key)
        .agg(F.sum(F.expr(value_sql)).alias("_total"))
        .select(
            *section_key,
            F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    running_window = (
        Window.partitionBy(*section_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum(F.expr(value_sql)).over(running_window)
    return (
        _join_summary(df, offsets, section_key)
        .withColumn(output_col, running_total)
        .drop("_section", "_offset")
    )

"""Generic data quality checks, each expressed as a predicate that is true for failing rows.

Use `df.where(condition)` to select the failing rows. As with SQL constraints, a rule that evaluates
to null is not a violation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.storage.scratch import materialize


def is_missing(column: str) -> Column:
    """Flag rows where the column is null."""
    return F.isnull(column)


def is_out_of_range(
    column: str,
    lower: float | None = None,
    upper: float | None = None,
    inclusive: bool = True,
) -> Column:
    """Flag values outside the bounds, or equal to a bound if `inclusive` is false. Either bound may be omitted."""
    value, out_of_range = F.col(column), F.lit(False)
    if lower is not None:
        out_of_range |= value < lower if inclusive else value <= lower
    if upper is not None:
        out_of_range |= value > upper if inclusive else value >= upper
    return out_of_range


def violates_rule(rule: str) -> Column:
    """Flag rows where the SQL rule evaluates to false."""
    return F.expr(f"NOT ({rule})")


def is_duplicate_key(*keys: str) -> Column:
    """Flag the second row of each key, so that each duplicate key counts as one failure.

    Intended for models that are already grouped by the key, where it needs no shuffle. For data
    that is expected to contain duplicates, use `find_duplicate_keys`.
    """
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0))) == 2


def is_duplicate_in_group(group_keys: Sequence[str], column: str) -> Column:
    """Like `is_duplicate_key` on `group_keys` and `column`, for data partitioned by `group_keys` and sorted by both."""
    group_window = Window.partitionBy(*group_keys).orderBy(column)
    return F.row_number().over(group_window) - F.rank().over(group_window) == 1


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count in `occurrences`."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )


def summarize_duplicates(
    df: DataFrame, keys: Sequence[str], **distinct_columns: Sequence[str]
) -> DataFrame:
    """Extend `find_duplicate_keys` with a distinct count of each keyword argument's columns, counting null as a value.

    The expensive distinct counts run only on rows with duplicate keys. Keys must not be null.
    """
    counts = [
        F.count_distinct(F.struct(*columns)).alias(name)
        for name, columns in distinct_columns.items()
    ]
    return (
        df.join(materialize(find_duplicate_keys(df, keys)), list(keys))
        .groupBy(*keys, "occurrences")
        .agg(*counts)
    )


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one copy of each row per null value in `columns`, with `column_name` identifying the null column."""
    null_names = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in columns)
    any_null = " OR ".join(f"{name} IS NULL" for name in columns)
    return df.where(any_null).withColumn(
        "column_name", F.expr(f"explode(array_compact(array({null_names})))")
    )

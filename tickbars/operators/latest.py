"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_struct(order: Sequence[str]) -> Column:
    """Build an aggregate for the lexicographic maximum of the `order` columns, as a struct. Nulls sort lowest."""
    return F.expr(f"max(struct({', '.join(order)}))")


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key with the `order` columns of its maximum row.

    Partial aggregation leaves one row per key and task before the shuffle, so heavily
    duplicated keys do not cause skew.
    """
    return df.groupBy(*key).agg(max_struct(order).alias("_row")).select(*key, "_row.*")


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle as well as after it.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def collect_first_values(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    value_col: str,
    n: int,
) -> DataFrame:
    """Collect the first `n` values per key into the ordered array `values`. Nulls keep their position."""
    ordered_values = F.expr(
        f"sort_array(collect_list(struct(place, {value_col} AS value))).value"
    )
    return (
        top_n_per_key(df, key, order, n)
        .groupBy(*key)
        .agg(ordered_values.alias("values"))
    )


def deduplicate_prefer_new(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, preferring rows where `is_new` is true."""
    value_cols = [name for name in df.columns if name not in (*key, "is_new")]
    return max_row_per_key(df, key, ["is_new", *value_cols])

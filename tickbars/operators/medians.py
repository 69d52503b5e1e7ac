"""Exact medians for short arrays and for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.operators.totals import with_group_total

SKETCH_ACCURACY = 50_000


def middle_values_sql(array_sql: str) -> tuple[str, str]:
    """Build SQL for the two middle elements of a sorted array. They are the same element if its length is odd."""
    return (
        f"get({array_sql}, int((size({array_sql}) - 1) div 2))",
        f"get({array_sql}, int(size({array_sql}) div 2))",
    )


def array_median(array_sql: str) -> Column:
    """Return the median of a sorted array as a double, or null if the array is empty."""
    lower, upper = middle_values_sql(array_sql)
    return F.expr(f"(double({lower}) + double({upper})) / 2")


def group_medians(
    rows: DataFrame, key: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median of `value_col` per key. Reads `rows` twice.

    Spark's median buffers every distinct value of a group in one task. To limit memory use, a quantile
    sketch first finds narrow bounds guaranteed to contain the median, and values are clamped to them.
    This preserves the median while leaving only a few ten-thousandths of the distinct values.
    """
    margin = 3 / SKETCH_ACCURACY
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
    ).alias("_band")
    with_bounds = with_group_total(rows.where(f"{value_col} IS NOT NULL"), key, bounds)
    return with_bounds.groupBy(*key).agg(
        F.expr(f"median(least(greatest({value_col}, _band[0]), _band[1])) AS {name}")
    )

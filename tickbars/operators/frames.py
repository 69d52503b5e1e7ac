"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with few partitions so expensive work uses every core. Larger inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters and projections do not recompute it."""
    return F.explode(F.array(expr))


def unpivot_structs(
    df: DataFrame, id_cols: Sequence[str], structs: Sequence[Column]
) -> DataFrame:
    """Unpivot each row into one row per struct, with `id_cols` followed by the struct's fields."""
    return df.select(*id_cols, F.inline(F.array(*structs)))

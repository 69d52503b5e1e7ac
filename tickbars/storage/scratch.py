"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickbars.session import configure


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path below `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickbars-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    This truncates the lineage and gives the optimizer accurate size statistics: a join broadcasts the result
    if it is small, and otherwise reshuffles it, which lets Spark split skewed partitions.
    """
    spark = configure(df.sparkSession)
    path = create_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Base class for checkpointed streaming jobs, and helpers for replaying stored data through them."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickbars.operators.frames import repartition_if_small
from tickbars.session import configure
from tickbars.storage.table import AppendTable

# Small row groups let all cores read in parallel, even when a batch has few files.
INBOX_ROW_GROUP_BYTES = 2 << 20


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint together under `root` to keep them in sync."""

    input_schema: str
    output_mode = "append"
    batches_per_compaction = 100

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply a micro-batch to the tables. An interrupted batch is retried with the same `batch_name`."""

    def growing_tables(self) -> Sequence[AppendTable]:
        """Return the tables that are appended to on every batch and need periodic compaction."""
        return ()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, f"batch-{batch_id}")
        if (batch_id + 1) % self.batches_per_compaction == 0:
            for table in self.growing_tables():
                table.compact()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's writer for any streaming source, ready for a trigger and `start()`."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._on_batch)
        )

    def follow(
        self,
        input_path: str,
        every_seconds: int | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process the Parquet files added to `input_path` since the last run.

        If `every_seconds` is set, keep polling at that interval; otherwise stop once caught up.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )
        self.writer(reader.parquet(input_path)).trigger(
            **trigger
        ).start().awaitTermination()


Job = TypeVar("Job", bound=StreamJob)


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split rows into roughly equal batches ordered by `arrival_col`, with nulls in the first batch."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.select(F.percentile_approx(arrival_col, quantiles, 100)).first()[0] or []
    )
    batches = []
    for boundary in boundaries:
        batches.append(
            df.where(F.isnull(arrival_col) | (F.col(arrival_col) <= boundary))
        )
        df = df.where(F.col(arrival_col) > boundary)
    return [*batches, df]


def replay_batches(job_cls: type[Job], root: str, batches: Sequence[DataFrame]) -> Job:
    """Write each batch to the job's input directory and process it with a new job instance.

    This backfills a stream from historical data. Every batch after the first is a full restart,
    in which the job recovers its state only from what is stored under `root`.
    """
    for batch_df in batches:
        repartition_if_small(batch_df).write.mode("append").option(
            "parquet.block.size", INBOX_ROW_GROUP_BYTES
        ).parquet(f"{root}/inbox")
        job = job_cls(batch_df.sparkSession, root)
        job.follow(f"{root}/inbox")
    return job

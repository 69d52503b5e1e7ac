"""Streaming jobs that incrementally update the raw, staged and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.plans.incremental import merge_ticks, refresh_daily_prices
from tickbars.plans.load import load_valid_lines
from tickbars.plans.warehouse import Warehouse
from tickbars.storage.table import CellSortedTable, AppendTable
from tickbars.streaming.job import StreamJob


class RawLoader(StreamJob):
    """Loads landing lines into `raw` as they arrive, routing individual invalid lines to `quarantine`."""

    input_schema = schemas.LANDING_LINES

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.raw = AppendTable(
            spark, f"{self.root}/raw_ticks", f"line_id bigint, {schemas.RAW_TICKS}"
        )
        self.quarantine = AppendTable(
            spark, f"{self.root}/quarantine", schemas.QUARANTINE
        )

    def growing_tables(self) -> list[AppendTable]:
        return [self.raw, self.quarantine]

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        load_valid_lines(
            self.raw, self.quarantine, batch_df, F.current_timestamp(), batch_name
        )


class StagedTicks(StreamJob):
    """Upserts into `ticks`, keeping the current version of each tick regardless of arrival order."""

    input_schema = schemas.RAW_TICKS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ticks = Warehouse(spark, root).staged_ticks

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        merge_ticks(self.ticks, batch_df)


class DailyPrices(StreamJob):
    """Keeps the `prices` fact table consistent with a full rebuild as late and revised ticks arrive.

    Raw rows are clustered by cell, so a late tick only requires rereading its own day and symbol bucket.
    """

    input_schema = schemas.RAW_TICKS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.raw = CellSortedTable(spark, f"{self.root}/raw_cells")
        self.prices = Warehouse(spark, root).daily_prices

    def growing_tables(self) -> list[AppendTable]:
        return [self.raw]

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        new_df = self.raw.append(batch_df, batch_name)
        refresh_daily_prices(self.prices, self.raw.read(), new_df)

"""The landing zone, tables and views that the jobs store under one root directory."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.times import utc_date
from tickbars.models.ticks import resolve_staged
from tickbars.plans.catalog import Catalog, Layer, ViewNames
from tickbars.quality.data_tests import get_audit_schema
from tickbars.sources.dataset import table_path
from tickbars.sources.landing import LandingZone
from tickbars.storage.files import Folder, remove_owned_folders
from tickbars.storage.live import SCHEMA_FOLDER
from tickbars.storage.scratch import create_scratch_path
from tickbars.storage.table import (
    WRITE,
    DatePartitionedTable,
    MergeOnReadTable,
    AppendTable,
)


class Warehouse:
    """The landing zone and tables at `root`. A new raw table is seeded with the Parquet data at `history`.

    `audited_prices` holds the latest fact table build, including each bar's test failures. Readers
    query `daily_prices`, which references the same data files once the build is published.
    """

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.landing = LandingZone(spark, f"{root}/landing")
        self.raw = AppendTable(spark, f"{root}/raw_ticks", schemas.RAW_TICKS, history)
        self.quarantine = AppendTable(spark, f"{root}/quarantine", schemas.QUARANTINE)
        tick_date = utc_date("tick_at")
        bar_date = F.col("trade_date")
        audited_schema = f"{schemas.DAILY_PRICES}, {get_audit_schema()}"
        self.staged_ticks = MergeOnReadTable(
            spark,
            f"{root}/staged_ticks",
            schemas.STAGED_TICKS,
            tick_date,
            "week",
            resolve_staged,
        )
        self.daily_prices = DatePartitionedTable(
            spark, f"{root}/daily_prices", schemas.DAILY_PRICES, bar_date, "month"
        )
        self.audited_prices = DatePartitionedTable(
            spark,
            f"{root}/audited_prices",
            audited_schema,
            bar_date,
            "month",
            data=self.daily_prices.data,
        )
        self._catalog = Catalog(spark, f"{root}/views", self.raw, self.daily_prices)

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, data_dir: str | None = None
    ) -> "Warehouse":
        """Create a scratch warehouse for a trial run. The raw table is seeded from `data_dir`, or empty without it."""
        return cls(
            spark,
            create_scratch_path(spark, "warehouse"),
            data_dir and table_path(data_dir, "raw_ticks"),
        )

    def publish_views(
        self,
        view_names: ViewNames | None = None,
        *,
        to_catalog: bool | None = None,
        up_to: Layer = "fact",
    ) -> None:
        """Persist the view definitions and register views `up_to` a layer. Later jobs reuse the names and location."""
        self._catalog.store(view_names, to_catalog)
        self._catalog.attach(up_to)

    @contextmanager
    def publishing_views(self, view_names: ViewNames | None = None) -> Iterator[None]:
        """Publish the views concurrently with the `with` block, so executors do not wait on this driver-only work."""
        self._catalog.store(view_names)
        with ThreadPoolExecutor(1) as pool:
            attach_future = pool.submit(self._catalog.attach)
            yield
            attach_future.result()

    def attach_views(self) -> None:
        """Register the published views in this session. They then reflect every completed load and build."""
        self._catalog.attach()

    def superseded_folders(self) -> list[str]:
        """Return the folders that no table currently references: replaced, compacted, rejected or incomplete writes.

        In-progress writes from a running job count as incomplete.
        """
        tables = [
            self.landing.versions,
            self.raw,
            self.quarantine,
            self.staged_ticks,
            self.audited_prices,
            self.daily_prices,
        ]
        active_folders = {
            folder for table in tables for folder in table.version().parts.values()
        }
        # Match folders by their last two path components, because writers may format the root path differently.
        active_parts = {tuple(folder.split("/")[-2:]) for folder in active_folders}
        active_writes = {write for write, *_ in active_parts}
        superseded = []
        for data_dir in {table.data for table in tables}:
            for write in Folder(self.spark, data_dir).names():
                if write in active_writes:
                    parts = (
                        name
                        for name in Folder(self.spark, f"{data_dir}/{write}").names()
                        if "=" in name
                    )
                    superseded += [
                        f"{data_dir}/{write}/{part}"
                        for part in parts
                        if (write, part) not in active_parts
                    ]
                elif write.startswith(f"{WRITE}=") and write != SCHEMA_FOLDER:
                    superseded.append(f"{data_dir}/{write}")
        return sorted(superseded)

    def remove_superseded(self) -> list[str]:
        """Delete the superseded folders written by this process, and return the remaining superseded folders.

        Queries still reading the deleted folders will fail, but all published views remain readable.
        """
        remove_owned_folders(self.spark, set(self.superseded_folders()))
        return self.superseded_folders()

"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode exposes
files one at a time. Here each change is written to a new directory, and a small numbered commit
file then lists the directories ("parts") that make up the table. A job that fails before committing
leaves the table unchanged. Directories are never renamed or deleted, so this is as safe on object
stores as on file systems. Each table supports a single writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.frames import create_small_df
from tickbars.schemas import RAW_TICKS
from tickbars.session import configure
from tickbars.storage.cells import CELL_COLUMN, with_cell
from tickbars.storage.files import Folder, create_unique_path

Parts = dict[str, str]
Period = Literal["week", "month"]
Transform = Callable[[DataFrame], DataFrame]

# A task can spread its rows over this many periods and still write reasonably sized files.
FEW_PERIODS = 12

# Partition columns identifying the write that produced a file and the part it belongs to.
WRITE, PART = "write", "part"

# Name prefixes for parts that were not created by an append.
HISTORY, COMPACTED = "history", "compacted"

# Separates the period from the version number in a delta layer's name.
LAYER_SEPARATOR = "+"

# Compaction thresholds: layers merge into the base part at this size ratio, or with each other at this count.
FOLD_SHARE, MAX_LAYERS = 0.25, 16


def commit_file_name(version_number: int) -> str:
    """Return the commit file name, zero-padded so that names sort in version order."""
    return f"{version_number:012d}.json"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its part directories by name, plus writer-supplied metadata in `notes`."""

    number: int = 0
    parts: Parts = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned table at `root`. If set, `history` seeds a new table with Parquet data read in place.

    Tables that exchange parts write them to a shared `data` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        history: str | None = None,
        data: str | None = None,
    ):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.data = data or f"{self.root}/data"
        self.schema = schema
        self._commits = Folder(spark, f"{self.root}/commits")
        latest_commit = max(
            (name for name in self._commits.names() if name.endswith(".json")),
            default=None,
        )
        initial_version = Version(parts={HISTORY: history} if history else {})
        self._known = (
            self._read_commit(latest_commit) if latest_commit else initial_version
        )

    def _read_commit(self, name: str) -> Version:
        return Version(**json.loads(self._commits.read_text(name)))

    def _next_commit(self) -> str:
        return commit_file_name(self._known.number + 1)

    def version(self) -> Version:
        """Return the latest committed version."""
        while self._commits.holds(self._next_commit()):
            self._known = self._read_commit(self._next_commit())
        return self._known

    def version_before(self, version_number: int) -> Version:
        """Return the version preceding `version_number`, or an empty version for the first commit."""
        return (
            self._read_commit(commit_file_name(version_number - 1))
            if version_number > 1
            else Version()
        )

    def read(self, parts: Parts | None = None, extra_columns: str = "") -> DataFrame:
        """Read the current snapshot or the given parts. Later commits do not affect the result."""
        paths = list((self.version().parts if parts is None else parts).values())
        schema = f"{self.schema}, {extra_columns}" if extra_columns else self.schema
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def past_folders(self) -> set[str]:
        """Return the directories referenced by any committed version, including the current one."""
        commit_files = (
            name for name in self._commits.names() if name.endswith(".json")
        )
        return {
            path
            for name in commit_files
            for path in self._read_commit(name).parts.values()
        }

    def fresh_folder(self) -> str:
        """Return a unique path for new data, invisible to readers until committed."""
        return create_unique_path(f"{self.data}/{WRITE}=")

    def write(self, rows: DataFrame) -> Parts:
        """Write rows as a single uncommitted part."""
        path = f"{self.fresh_folder()}/{PART}=all"
        rows.write.parquet(path)
        return {"all": path}

    def write_split(self, rows: DataFrame, partition_col: str) -> Parts:
        """Write one uncommitted part per value of `partition_col`, named after that value."""
        path = self.fresh_folder()
        rows.withColumnRenamed(partition_col, PART).write.partitionBy(PART).parquet(
            path
        )
        return Folder(self.spark, path).partitions(PART)

    def commit(self, parts: Parts, *, replace: bool = False, **metadata: Any) -> None:
        """Commit written parts, replacing those with the same names, or all parts if `replace` is set."""
        current = self.version()
        retained_parts = {} if replace else current.parts
        version = Version(
            current.number + 1, retained_parts | parts, current.notes | metadata
        )
        self._commits.add_text(self._next_commit(), json.dumps(asdict(version)))
        self._known = version

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Atomically overwrite the table with `rows`."""
        self.commit(self.write(rows), replace=True, **metadata)


class AppendTable(VersionedTable):
    """A table with one part per append."""

    def append(
        self, rows: DataFrame, name: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Append rows and return them as stored. Idempotent for a given `name`."""
        name = name or uuid4().hex
        if name not in self.version().parts:
            self.commit({name: self.write(rows)["all"]}, **metadata)
        return self.read({name: self._known.parts[name]})

    def compact(self) -> int:
        """Compact parts appended since the last compaction into larger files and return the number merged.

        The latest part is excluded so that retrying its append remains idempotent.
        """
        version = self.version()
        part_names = [
            name for name in version.parts if not name.startswith((HISTORY, COMPACTED))
        ][:-1]
        if len(part_names) < 2:
            return 0
        compacted = self.write(
            self.read({name: version.parts[name] for name in part_names}).hint(
                "rebalance"
            )
        )
        retained_parts = {
            name: path for name, path in version.parts.items() if name not in part_names
        }
        lineage = version.notes.get("origins", {}) | {
            compacted["all"]: [version.parts[name] for name in part_names]
        }
        self.commit(
            {f"{COMPACTED}-{version.number}": compacted["all"]} | retained_parts,
            replace=True,
            origins=lineage,
        )
        return len(part_names)

    def parts_beyond(self, folders: Iterable[str]) -> Parts:
        """Return the current parts with rows not covered by `folders`, accounting for later rewrites."""
        version = self.version()
        covered_paths = set(folders)
        # Lineage is recorded oldest first, so one pass tracks a part through any number of rewrites.
        for rewritten_path, source_paths in version.notes.get("origins", {}).items():
            if covered_paths.issuperset(source_paths):
                covered_paths.add(rewritten_path)
        return {
            name: path
            for name, path in version.parts.items()
            if path not in covered_paths
        }


class CellSortedTable(AppendTable):
    """A raw tick table whose files, including compacted ones, are sorted by cell."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, f"{RAW_TICKS}, {CELL_COLUMN} bigint")

    def write(self, rows: DataFrame) -> Parts:
        """Add the cell column and write the rows, sorting within partitions to avoid a shuffle."""
        return super().write(with_cell(rows).sortWithinPartitions(CELL_COLUMN))


class DatePartitionedTable(VersionedTable):
    """A table partitioned by the week or month of `day`, so updates rewrite only a few partitions."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        day: Column,
        period: Period,
        data: str | None = None,
    ):
        super().__init__(spark, root, schema, data=data)
        self.period = period
        self.period_start = F.trunc(day, period)

    def periods_of(
        self, days: Iterable[date], behind: int = 0, ahead: int = 0
    ) -> set[date]:
        """Return the start dates of the periods covering `days`, each padded by `behind` and `ahead` days."""
        ordinals = {
            day.toordinal() + offset
            for day in days
            for offset in range(-behind, ahead + 1)
        }
        padded_days = (
            date.fromordinal(ordinal)
            for ordinal in ordinals
            if 1 <= ordinal <= date.max.toordinal()
        )
        return {
            day - timedelta(day.weekday() if self.period == "week" else day.day - 1)
            for day in padded_days
        }

    def write(self, rows: DataFrame, *, few_periods: bool = False) -> Parts:
        """Write rows partitioned by period, rebalancing for even file sizes regardless of skew.

        Rebalancing requires a shuffle. `few_periods` skips it, and each task writes one file per period.
        """
        period_df = rows.withColumn("period", self.period_start)
        return self.write_split(
            period_df if few_periods else period_df.hint("rebalance", "period"),
            "period",
        )

    def read_periods(self, period_starts: Iterable[date]) -> DataFrame:
        """Read the partitions with the given period start dates."""
        part_names = {str(start) for start in period_starts}
        return self.read(
            {
                name: path
                for name, path in self.version().parts.items()
                if name in part_names
            }
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **metadata: Any,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn` applied to their existing rows and `updates_df`."""
        periods = [
            start
            for (start,) in updates_df.select(self.period_start).distinct().collect()
        ]
        merged_df = merge_fn(self.read_periods(periods), updates_df)
        self.commit(
            (
                self.write(merged_df, few_periods=len(periods) <= FEW_PERIODS)
                if periods
                else {}
            ),
            **metadata,
        )


class MergeOnReadTable(DatePartitionedTable):
    """A date-partitioned table with delta layers, so write cost scales with update size, not partition size.

    `resolve_fn` reduces multiple versions of a row to one and is applied on read to partitions with layers.
    A partition is compacted into a single part once its layers reach `FOLD_SHARE` of the base part's size.
    This limits write amplification to a small multiple of the rows added, however the updates are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        day: Column,
        period: Period,
        resolve_fn: Transform,
    ):
        super().__init__(spark, root, schema, day, period)
        self.resolve = resolve_fn

    def read(self, parts: Parts | None = None, extra_columns: str = "") -> DataFrame:
        """Read the current snapshot or the given parts, merging any delta layers."""
        part_groups = group_parts_by_period(
            self.version().parts if parts is None else parts
        ).values()
        unlayered_parts = {
            name: path
            for group in part_groups
            if len(group) == 1
            for name, path in group.items()
        }
        layered_parts = {
            name: path
            for group in part_groups
            if len(group) > 1
            for name, path in group.items()
        }
        df = super().read(unlayered_parts, extra_columns)
        return (
            df.unionByName(self.resolve(super().read(layered_parts, extra_columns)))
            if layered_parts
            else df
        )

    def add(self, resolved_df: DataFrame, **metadata: Any) -> None:
        """Write rows as delta layers and compact as needed. The input must have only one version of each row."""
        version = self.version()
        new_parts = self.write(resolved_df)
        names = {
            start: (
                f"{start}{LAYER_SEPARATOR}{version.number}"
                if start in version.parts
                else start
            )
            for start in new_parts
        }
        self.commit(
            {names[start]: path for start, path in new_parts.items()}, **metadata
        )
        self._fold(new_parts)

    def _fold(self, period_starts: Iterable[str]) -> None:
        parts = self.version().parts
        parts_by_period, to_compact, target_names = group_parts_by_period(parts), {}, {}
        for start in period_starts:
            layers = {
                name: path
                for name, path in parts_by_period[start].items()
                if name != start
            }
            layer_bytes = sum(
                Folder(self.spark, path).size() for path in layers.values()
            )
            if (
                layers
                and layer_bytes >= FOLD_SHARE * Folder(self.spark, parts[start]).size()
            ):
                to_compact, target_names[start] = (
                    to_compact | parts_by_period[start],
                    start,
                )
            elif len(layers) >= MAX_LAYERS:
                to_compact, target_names[start] = to_compact | layers, next(
                    iter(layers)
                )
        if to_compact:
            compacted = {
                target_names[start]: path
                for start, path in self.write(self.read(to_compact)).items()
            }
            self.commit(
                {name: path for name, path in parts.items() if name not in to_compact}
                | compacted,
                replace=True,
            )


def group_parts_by_period(parts: Parts) -> dict[str, Parts]:
    """Group a date-partitioned table's parts, including delta layers, by period start date."""
    parts_by_period = defaultdict(dict)
    for name, path in parts.items():
        parts_by_period[name.partition(LAYER_SEPARATOR)[0]][name] = path
    return dict(parts_by_period)

"""Landing zone that stores provider records as JSON lines, in one `dt=YYYY-MM-DD` partition per run date.

Records are stored as received, so a load can be rerun without calling the provider again.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators.frames import create_small_df
from tickbars.storage.files import Folder
from tickbars.storage.table import VersionedTable

# Logical file name for a run date's records, regardless of how many part files hold them.
FILE_NAME = "dt={0}/ticks_{0}.jsonl"


def source_file(date_column: str = "dt") -> Column:
    """Return the logical landing file name for a run date."""
    return F.replace(F.lit(FILE_NAME), F.lit("{0}"), F.col(date_column).cast("string"))


class LandingZone:
    """Reads and writes the landing zone at `root`.

    Like a table partition, each date is written to a new folder and then published by a commit, so loads never
    see a partial write. Date partitions that external tools write directly under `root` also count as landed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = VersionedTable(spark, self.root, "line string")

    def write(self, lines: DataFrame) -> None:
        """Write each `line` to its `dt` partition, overwriting only those dates and only if the job succeeds."""
        output_path = self.versions.fresh_folder()
        # JSON treats CR and LF alike, but only LF would split the record across lines.
        single_line = F.replace("line", F.lit("\n"), F.lit("\r"))
        lines.select("dt", single_line).write.option("lineSep", "\n").partitionBy(
            "dt"
        ).text(output_path)
        self.versions.commit(Folder(self.spark, output_path).partitions("dt"))

    def withdraw(self, dates: Iterable[date]) -> None:
        """Unpublish the partitions that `write` committed for `dates`. Their files remain until they expire."""
        excluded_dates = set(map(str, dates))
        parts = self.versions.version().parts
        self.versions.commit(
            {day: path for day, path in parts.items() if day not in excluded_dates},
            replace=True,
        )

    def foreign_dates(self) -> list[date]:
        """Return the sorted run dates of partitions written by external tools."""
        return sorted(
            map(date.fromisoformat, Folder(self.spark, self.root).partitions("dt"))
        )

    def _folders(self) -> dict[str, str]:
        return (
            Folder(self.spark, self.root).partitions("dt")
            | self.versions.version().parts
        )

    def dates(self) -> list[date]:
        """Return all landed run dates, sorted."""
        return sorted(map(date.fromisoformat, self._folders()))

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read `dt` and `line` for the given landed dates, or for all dates by default."""
        paths_by_date = self._folders()
        paths = (
            list(paths_by_date.values())
            if dates is None
            else [paths_by_date[str(day)] for day in dates]
        )
        if not paths:
            return create_small_df(self.spark, [], "dt date, line string")
        lines = self.spark.read.options(lineSep="\n", recursiveFileLookup="true").text(
            paths
        )
        run_date = F.expr(
            "date(left(substring_index(_metadata.file_path, '/dt=', -1), 10))"
        )
        return lines.select(run_date.alias("dt"), F.col("value").alias("line"))

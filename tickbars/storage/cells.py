"""Data skipping for reading the raw rows of a few bars without scanning every symbol on those days.

A cell is one symbol hash bucket on one UTC day. Sorting files by cell clusters each cell's rows, so Parquet
page statistics can skip pages outside the cell ranges in a filter.
"""

from collections.abc import Iterable
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.text import normalize_symbol
from tickbars.functions.times import utc_date

CELL_COLUMN = "_cell"
NUM_BUCKETS = 256

# Maximum number of ranges in a filter. Ranges are split at the widest gaps between the requested cells.
MAX_RANGES = 64


def compute_cell(symbol: Column, day: Column) -> Column:
    """Compute the cell ID for a normalized symbol and a day."""
    return F.unix_date(day).cast("long") * NUM_BUCKETS + F.pmod(
        F.xxhash64(symbol), F.lit(NUM_BUCKETS)
    )


def with_cell(raw_ticks: DataFrame) -> DataFrame:
    """Add the cell ID column to raw ticks."""
    return raw_ticks.withColumn(
        CELL_COLUMN, compute_cell(normalize_symbol(), utc_date("timestamp"))
    )


def in_cells(cells: Iterable[int]) -> Column:
    """Build a range predicate covering `cells`, which must not be empty. It may also match cells between them."""
    cells = sorted(cells)
    widest_gaps = sorted(pairwise(cells), key=lambda gap: gap[0] - gap[1])[
        : MAX_RANGES - 1
    ]
    boundaries = sorted(
        cell for gap in widest_gaps if gap[1] - gap[0] > 1 for cell in gap
    )
    ranges = batched([cells[0], *boundaries, cells[-1]], 2)
    return F.expr(
        " OR ".join(
            f"({CELL_COLUMN} >= {first}L AND {CELL_COLUMN} <= {last}L)"
            for first, last in ranges
        )
    )

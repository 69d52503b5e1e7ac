"""Pairwise comparison of the series in a group, using tiles of bounded size.

Each group is split into blocks, and each pair of blocks is one matrix product in one task. Symbol
pairs are never materialized as join or shuffle rows, and large groups are spread across the cluster.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.series import SeriesBatch, register_pickle_by_value
from tickbars.operators.totals import with_group_total

register_pickle_by_value(__name__)

BLOCK_SIZE = 500


class Tile:
    """The rows of one block or a pair of blocks, sorted by symbol."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("symbol")
        blocks = self.rows["block"].to_numpy()
        is_diagonal_tile = self.rows["low_block"][0] == self.rows["high_block"][0]
        # Mask of the pairs (i, j), i < j, assigned to this tile, so each pair is emitted exactly once.
        self.pairs = np.triu((blocks[:, None] != blocks[None, :]) | is_diagonal_tile, 1)

    @property
    def series(self) -> SeriesBatch:
        """The rows as a `SeriesBatch`. Requires the `collect_series` columns."""
        return SeriesBatch(self.rows)

    def symbols(self, indices: np.ndarray) -> pa.ChunkedArray:
        """Return the symbols at the given row indices."""
        return self.rows["symbol"].take(indices)


def compare_in_tiles(
    series: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[Tile], dict],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `compare`, which returns a dict of output columns keyed by name, to each tile. Reads `series` twice."""

    def process_tile(rows: pa.Table) -> pa.Table:
        return pa.table(compare(Tile(rows)))

    return (
        with_group_total(series, group_cols, F.count("*").alias("members"))
        .where("members > 1")
        .withColumn("blocks", F.expr(f"ceil(members / {block_size})"))
        .withColumn("block", F.expr("pmod(xxhash64(symbol), blocks)"))
        .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            *series.columns,
            "block",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
        .groupBy(*group_cols, "low_block", "high_block")
        .applyInArrow(process_tile, schema)
    )

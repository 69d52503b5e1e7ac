"""Daily time series as one row of arrays per symbol, for vectorized processing on executors.

A series has at most one value per calendar day, so its length does not grow with the tick volume.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def collect_series(daily: DataFrame, value_col: str, min_length: int = 1) -> DataFrame:
    """Collect one row per `symbol`, with `days` (epoch days) and `values` arrays in date order."""
    points = F.expr(
        f"sort_array(collect_list(struct(unix_date(trade_date) AS day, double({value_col}) AS value)))"
    )
    return (
        daily.groupBy("symbol")
        .agg(points.alias("points"))
        .where(f"size(points) >= {min_length}")
        .selectExpr("symbol", "points.day AS days", "points.value AS values")
    )


class SeriesBatch:
    """An Arrow batch of `collect_series` rows, with the series concatenated into flat NumPy arrays."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        def flatten(name: str) -> np.ndarray:
            return pc.list_flatten(rows[name]).to_numpy(zero_copy_only=False)

        self.columns = {name: rows[name] for name in ("symbol", "days", "values")}
        self.symbols = rows["symbol"]
        self.days = flatten("days")
        self.values = flatten("values")
        self.lengths = pc.list_value_length(rows["days"]).to_numpy(zero_copy_only=False)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each time step, yield the indices of the series with a value at that step and its flat array indices."""
        for step in range(self.lengths.max(initial=0)):
            series_indices = np.flatnonzero(self.lengths > step)
            yield series_indices, self.starts[series_indices] + step

    def matrix(self, fill_value: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct days and a series-by-day matrix of values, with gaps set to `fill_value`."""
        days, day_indices = np.unique(self.days, return_inverse=True)
        matrix = np.full((len(self.lengths), len(days)), fill_value)
        matrix[self.owners, day_indices] = self.values
        return days, matrix


def map_series(
    series: DataFrame, compute: Callable[[SeriesBatch], dict], schema: str
) -> DataFrame:
    """Apply `compute` to each batch of series. It must return a dict of output columns keyed by name."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(compute(SeriesBatch(batch)))

    return series.mapInArrow(process_batches, schema)

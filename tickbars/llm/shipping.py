"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledWithCode:
    """Cloudpickle wrapper that unpickles to the wrapped value. A plain broadcast pickles classes by name only."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value with its code. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))

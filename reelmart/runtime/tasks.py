"""Serialization helpers for operators that run NumPy inside Spark tasks."""

from __future__ import annotations

import pickle
import sys
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PortableBroadcast:
    """A broadcast ``value`` serialized with its class. A plain broadcast requires executors to import the class."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Any:
        if self._value is None:
            self._value = pickle.loads(self._broadcast.value)
        return self._value

    def destroy(self) -> None:
        self._broadcast.destroy()


register_module_by_value(__name__)

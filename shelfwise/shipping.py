"""Serialization helpers for shipping the library's NumPy routines to executors."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition.

    A regular broadcast pickles the class by reference only.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)

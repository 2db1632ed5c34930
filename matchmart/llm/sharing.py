"""Broadcast an object of bounded size once to each Python worker."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value together with its code. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(value)))


class _PickleByValue:
    """Wrapper for a cloudpickle payload that unpickles to the original value.

    Broadcasts use standard pickle, which would require this package on the executors.
    """

    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)

"""Broadcast a size-bounded model or index to the executors."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _SelfContainedPickle:
    """Unpickles to the wrapped value, even on executors without this library installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this library. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))

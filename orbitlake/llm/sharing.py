"""Broadcast this package's objects to executors that do not have it installed."""

import pickle
from dataclasses import dataclass
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def broadcast_with_code(spark: SparkSession, value: Value) -> "Broadcast[Value]":
    """Broadcast a bounded-size value with its code. Each worker process deserializes it once."""
    return spark.sparkContext.broadcast(_PickledWithCode(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledWithCode:
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)

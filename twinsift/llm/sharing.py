"""Broadcast models and vocabularies to the executors."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from twinsift.limits import Limit

T = TypeVar("T")

# A model's parameters bound its size; this limit rejects settings that make it too large.
MAX_MODEL_BYTES = Limit("spark.twinsift.modelBytes", 256 << 20)


class _PickleByValue:
    """Wrapper that unpickles to the original value, using cloudpickle to include its classes."""

    def __init__(self, value: object) -> None:
        self.payload = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value after checking its size. Executors do not need this package installed."""
    wrapped = _PickleByValue(value)
    if len(wrapped.payload) > MAX_MODEL_BYTES.of(spark):
        raise ValueError(
            f"a model of {len(wrapped.payload)} bytes exceeds {MAX_MODEL_BYTES.key}"
        )
    return spark.sparkContext.broadcast(wrapped)

"""Objects that executors need: codecs, search trees and models."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def shared(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` and return a function that gives it to a task.

    It travels with its class, so executors need not have this package.  Each Python
    worker unpacks it once and keeps it for later tasks.
    """
    box = spark.sparkContext.broadcast([cloudpickle.dumps(value)])

    def get() -> T:
        if isinstance(box.value[0], bytes):
            box.value[0] = pickle.loads(box.value[0])
        return box.value[0]

    return get

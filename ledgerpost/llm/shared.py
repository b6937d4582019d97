"""Broadcast a fitted model to executors."""

from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PortableBroadcast[Value]:
    """A broadcast ``value`` serialized with its class definitions, so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self.value = value

    @cached_property
    def value(self) -> Value:
        return cloudpickle.loads(self._pickled.value)

    def __getstate__(self) -> dict:
        return {"_pickled": self._pickled}

"""Spark session setup and the tuning limits that jobs read from the session config."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings improve performance and reduce noise; they do not affect results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, Spark otherwise reports average block sizes, which hides key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default batch of 4,096 rows takes gigabytes when each row contains a PDF.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A job or micro-batch generates more classes than the default 100 entries, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ledgerpost").config(
        map=RECOMMENDED_CONF | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured in-memory size, in bytes, of a table that can be broadcast."""
    return _limit(spark, "broadcastBytes", 64 * 2**20)


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the row count at which a group becomes too large for a single task."""
    return _limit(spark, "groupRows", 100_000)


def get_fan_out_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of emails to which one task may attach the same file."""
    return _limit(spark, "fanOutRows", 10_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to spread a group evenly across all tasks."""
    return 4 * get_shuffle_partitions(spark)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch input limit (default 1 GB per core). A batch always reads at least one file."""
    return _limit(spark, "batchBytes", spark.sparkContext.defaultParallelism * 2**30)


def _limit(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(f"spark.ledgerpost.{name}", str(default)))


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently so their Spark jobs share the cluster, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]

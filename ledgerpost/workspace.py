"""Shared storage for results and intermediate tables, accessible to all executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerpost.filesystem import ScratchFolder, read_parquet
from ledgerpost.session import get_broadcast_threshold, get_shuffle_partitions

# Upper bound on the size of a value in a broadcast table, excluding variable-length data.
_BYTES_PER_VALUE = 24

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerpost-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/ledgerpost/{purpose}/{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` exits or otherwise at shutdown."""
    folder = ScratchFolder(spark, new_folder_path(spark, "scratch"))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged in this block on exit, so long-running streams do not leak storage."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def observe_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return ``df`` with SQL aggregates observed, and a function that gets their values after it is written."""
    observation = Observation()
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return df.observe(observation, *columns), lambda: observation.get


@dataclass(frozen=True)
class StagedTable:
    """An intermediate table in the shared folder, with upper bounds on its row count and in-memory size."""

    rows: DataFrame
    count: int
    bytes_in_memory: int

    @property
    def is_small(self) -> bool:
        return self.bytes_in_memory <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def shuffled_join(self) -> str:
        """The shuffle join hint: hash join if partitions are small, to avoid a sort; otherwise sort-merge."""
        spark = self.rows.sparkSession
        return (
            "shuffle_hash"
            if self.bytes_in_memory
            <= get_broadcast_threshold(spark) * get_shuffle_partitions(spark)
            else "merge"
        )

    def narrowed(self, subset: DataFrame) -> Self:
        """Return a copy holding a subset of the rows, with the same upper bounds."""
        return replace(self, rows=subset)

    def join_side(self) -> DataFrame:
        """Return the rows with a broadcast hint if they fit the threshold, otherwise a shuffle join hint."""
        return self.rows.hint("broadcast" if self.is_small else self.shuffled_join)


def stage(
    df: DataFrame, rows_per_file: int = 0, into: str | None = None
) -> StagedTable:
    """Materialize a DataFrame of scalars and numeric arrays to shared storage and measure its size.

    The copy survives executor loss. Unlike a checkpoint it is columnar, so downstream steps get
    column pruning and their joins are planned from its actual size. To outlive the current
    ``scratch_scope``, set ``into`` to a folder from an earlier ``create_scratch_folder`` call.
    """
    spark = df.sparkSession
    folder = into or create_scratch_folder(spark)
    byte_lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_bytes = [
        f"8L * coalesce(array_size(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = " + ".join(
        [f"{_BYTES_PER_VALUE * len(df.columns)}L", *byte_lengths, *array_bytes]
    )
    observed, get_metrics = observe_metrics(
        df, count="count(1)", bytes_in_memory=f"coalesce(sum({row_bytes}), 0)"
    )
    observed.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        folder
    )
    return StagedTable(read_parquet(spark, df.schema, folder), **get_metrics())

"""Append-only Parquet datasets, partitioned by run date and directly readable by any Spark session."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledgerpost import filesystem
from ledgerpost.operators.joins import lookup_join

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Journal:
    """An append-only dataset of immutable rows. Concurrent writers are not supported.

    Appending only the rows returned by ``unseen`` makes a job idempotent: rows already written by
    an earlier attempt are filtered out by key.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the given columns from all partitions. The result is empty if nothing has been appended."""
        return self._read_existing(schema, self.folder)

    def read_day(self, schema: StructType | str, run_date: date) -> DataFrame:
        """Read the given columns from one run date partition."""
        return self._read_existing(schema, self._day_folder(run_date))

    def has_day(self, run_date: date) -> bool:
        return filesystem.exists(self.spark, self._day_folder(run_date))

    def unseen(self, df: DataFrame, run_date: date | None = None) -> DataFrame:
        """Return the rows whose key is null or not yet stored, scanning only their run date partitions."""
        if not filesystem.exists(
            self.spark, self._day_folder(run_date) if run_date else self.folder
        ):
            return df
        run_dates = (
            [run_date]
            if run_date
            else [row.run_date for row in df.select("run_date").distinct().collect()]
        )
        existing_keys = self._read_existing(
            df.select(*self.key).schema, *map(self._day_folder, run_dates)
        )
        return lookup_join(df, existing_keys.dropna(), self.key, "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows for any ``run_date``, rebalancing into a few evenly sized files regardless of date skew."""
        _append_writer(df.hint("rebalance", "run_date")).partitionBy(
            "run_date"
        ).parquet(self.folder)

    def append_day(self, df: DataFrame, run_date: date) -> None:
        """Append rows directly to one run date partition, without shuffling or sorting."""
        _append_writer(df).parquet(self._day_folder(run_date))

    def _day_folder(self, run_date: date | None) -> str:
        return f"{self.folder}/run_date={run_date or _NULL_PARTITION}"

    def _read_existing(self, schema: StructType | str, *paths: str) -> DataFrame:
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        return filesystem.read_parquet(self.spark, schema, *existing_paths)


def _append_writer(df: DataFrame) -> DataFrameWriter:
    # Use a random attempt ID. By default, all writes to a directory stage files under the same ID,
    # so the next write would also commit files left by a killed write and duplicate those rows.
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )

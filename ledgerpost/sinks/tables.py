"""Parquet tables with atomic overwrites and updates.

Each write goes to a new numbered subdirectory, such as ``00000003-whole``, and is committed by a
``_SUCCESS`` marker, so an interrupted write leaves the table unchanged. Old subdirectories are not
deleted; ``unused_folders`` lists those a retention job can remove. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerpost import filesystem
from ledgerpost.operators.joins import lookup_join
from ledgerpost.workspace import observe_metrics

# Commit types: a full snapshot, a delta on top of earlier commits, or a compaction of all deltas
# since the last snapshot.
_WHOLE, _PART, _MERGED = "whole", "part", "merged"


class Table:
    """A table that is fully overwritten on each write."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        subdirs = self._subfolders()
        self._last_number = int(subdirs[-1].partition("-")[0]) if subdirs else 0
        self.current: list[str] = []
        for subdir in reversed(subdirs):
            is_superseded = (
                self.current and _MERGED in self.current[0] and _WHOLE not in subdir
            )
            if not is_superseded and filesystem.exists(
                spark, f"{folder}/{subdir}/_SUCCESS"
            ):
                self.current.insert(0, subdir)
                if _WHOLE in subdir:
                    break

    @property
    def exists(self) -> bool:
        return bool(self.current)

    def read(self) -> DataFrame:
        if len(self.current) != 1:
            raise FileNotFoundError(
                f"No table has been written as a whole to {self.folder}"
            )
        return self._scan(*self.current)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._publish(self._write(rows, _WHOLE))
        return self.read()

    def unused_folders(self) -> list[str]:
        """List the subdirectories not used by the current table version. Call only while no job is writing."""
        return [
            f"{self.folder}/{subdir}"
            for subdir in self._subfolders()
            if subdir not in self.current
        ]

    def _subfolders(self) -> list[str]:
        return sorted(
            name
            for name in filesystem.list_folder(self.spark, self.folder)
            if name[0].isdigit()
        )

    def _write(
        self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> str:
        self._last_number += 1
        subdir = f"{self._last_number:08d}-{label}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*partition_by).parquet(f"{self.folder}/{subdir}")
        if _WHOLE in label or not self.exists:
            self.schema = rows.schema
        return subdir

    def _publish(self, subdir: str) -> None:
        filesystem.write_text(self.spark, f"{self.folder}/{subdir}/_SUCCESS", "")
        retained_subdirs = (
            []
            if _WHOLE in subdir
            else self.current[:1] if _MERGED in subdir else self.current
        )
        self.current = [*retained_subdirs, subdir]

    def _add_unless_empty(self, rows: DataFrame, label: str) -> None:
        observed_rows, get_metrics = observe_metrics(rows, count="count(1)")
        subdir = self._write(observed_rows, label)
        if get_metrics()["count"]:
            self._publish(subdir)

    def _scan(self, *subdirs: str, schema: StructType | None = None) -> DataFrame:
        return filesystem.read_parquet(
            self.spark,
            schema or self.schema,
            *(f"{self.folder}/{subdir}" for subdir in subdirs),
        )


class BatchTable(Table):
    """A table of appended batches, numbered from 0."""

    def read(self) -> DataFrame:
        return self._scan(*self.current)

    def batches_after(self, last_batch_id: int) -> dict[int, DataFrame]:
        return {
            batch_id: self._scan(subdir)
            for batch_id, subdir in enumerate(self.current)
            if batch_id > last_batch_id
        }

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as the next batch. Empty batches are not committed."""
        self._add_unless_empty(rows, _PART)


class GroupedTable(Table):
    """A table in which billing groups can be overwritten independently."""

    @property
    def groups(self) -> list[str]:
        """The groups that have been written, including those with no rows."""
        return sorted(
            {group for subdir in self.current for group in self._groups_in(subdir)}
        )

    def read(self) -> DataFrame:
        latest_subdirs = {
            group: subdir
            for subdir in self.current
            for group in self._groups_in(subdir)
        }
        dfs = [
            self._scan(subdir).where(
                F.col("p_grp_code").isin(
                    [
                        group
                        for group in latest_subdirs
                        if latest_subdirs[group] == subdir
                    ]
                )
            )
            for subdir in sorted(set(latest_subdirs.values()))
        ]
        return reduce(DataFrame.unionByName, dfs, self._scan())

    def replace_groups(
        self, rows: DataFrame, groups: Sequence[str], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the given groups with ``rows`` and return the newly stored rows."""
        subdir = self._write(rows, _PART, partition_by)
        filesystem.write_text(
            self.spark, f"{self.folder}/{subdir}/_groups.json", json.dumps(list(groups))
        )
        self._publish(subdir)
        return self._scan(subdir)

    def _groups_in(self, subdir: str) -> list[str]:
        return json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/{subdir}/_groups.json")
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    Each upsert writes a delta that is applied to the snapshot on read. Deltas are compacted when there are
    more than ``most_upserts``. Compaction rewrites the full table only if they have reached ``rewrite_share``
    of the snapshot's size. If ``schema`` is given, the table can be read before the first write.
    """

    most_upserts = 10
    rewrite_share = 0.1

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.key = key

    @property
    def last_batch(self) -> int:
        """The ID of the latest batch that changed the table, or -1 before the first batch."""
        return int(self.current[-1].partition("-batch")[2] or -1) if self.exists else -1

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return all rows, or those matching ``only``, a DataFrame with a subset of the key columns.

        Non-matching rows are filtered out during the scan, so a small batch does not shuffle a large table.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if only is None
                else lookup_join(rows, only, only.columns, "left_semi")
            )

        snapshot = filter_by_keys(self._scan(*self.current[:1]))
        if len(self.current) <= 1:
            return snapshot
        upserts = filter_by_keys(self._upserts(snapshot.schema))
        unchanged_rows = lookup_join(
            snapshot, upserts.select(*self.key), self.key, "left_anti"
        )
        return unchanged_rows.unionByName(
            self._latest(upserts).where("NOT _removed").drop("_removed", "_turn")
        )

    def upsert(
        self, rows: DataFrame, remove: Column | None = None, batch: int | None = None
    ) -> None:
        """Upsert ``rows`` by key, treating those that match ``remove`` as deletes.

        Batch IDs must increase. Batches that were already applied are skipped, so replays are idempotent.
        """
        if batch is not None and batch <= self.last_batch:
            return
        suffix = "" if batch is None else f"-batch{batch}"
        is_deleted = (
            F.lit(False) if remove is None else F.coalesce(remove, F.lit(False))
        )
        if not self.exists:
            self._publish(self._write(rows.where(~is_deleted), _WHOLE + suffix))
            return
        delta = rows.withColumns(
            {"_removed": is_deleted, "_turn": F.lit(self._last_number)}
        )
        self._add_unless_empty(delta, _PART + suffix)
        if len(self.current) > 1 + self.most_upserts:
            self._compact(suffix)

    def _compact(self, suffix: str) -> None:
        snapshot_size, *delta_sizes = (
            filesystem.size(self.spark, f"{self.folder}/{subdir}")
            for subdir in self.current
        )
        if sum(delta_sizes) >= self.rewrite_share * snapshot_size:
            rows, label = self.read(), _WHOLE
        else:
            rows = self._latest(self._upserts(self._scan(self.current[0]).schema))
            label = _MERGED
        self._publish(self._write(rows.hint("rebalance"), label + suffix))

    def _upserts(self, schema: StructType) -> DataFrame:
        delta_schema = (
            StructType(list(schema)).add("_removed", "boolean").add("_turn", "integer")
        )
        return self._scan(*self.current[1:], schema=delta_schema)

    def _latest(self, upserts: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in upserts.columns if name not in self.key))
        return (
            upserts.groupBy(*self.key)
            .agg(F.max_by(values, "_turn").alias("latest"))
            .select(*self.key, "latest.*")
        )

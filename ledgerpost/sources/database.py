"""Parallel reads from a relational database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerpost.sources.tables import source_errors

# Numeric column used to range-partition the JDBC read of each large table.
PARTITION_COLUMNS = {
    "accounts": "num",
    "inv_head": "inv_id",
    "inv_changes": "change_id",
    "mail_log": "line_no",
    "send_replies": "reply_id",
}

_JDBC_OPTIONS = {
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
    "pushDownPredicate": "false",
}


@dataclass(frozen=True)
class Database:
    """A JDBC source. All executors need access to the database and its driver jar on their classpath.

    tables: qualified name of each input in the database's own syntax, including linked servers.
    connections: number of range partitions read concurrently per table.
    splits: per-table partition predicates, used instead of ranges when the partition column is skewed.
    conditions: per-table filter evaluated by the database.
    options: additional options for Spark's JDBC source.

    Predicate pushdown is disabled because the database collation may ignore case and trailing
    spaces. Use ``conditions`` to reduce data transfer; Spark then applies exact comparisons.
    Each partition is read in its own transaction, so use a snapshot if there are concurrent writes.
    """

    url: str = field(repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    splits: Mapping[str, Sequence[str]] = field(default_factory=dict)
    conditions: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def where(self, name: str, condition: str) -> Self:
        """Return a copy of this source with an additional database-side SQL filter on a table."""
        existing = self.conditions.get(name)
        combined = f"({existing}) AND ({condition})" if existing else condition
        return replace(self, conditions={**self.conditions, name: combined})

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        table = self.tables.get(name, name)
        dbtable = (
            f"(SELECT * FROM {table} WHERE {self.conditions[name]}) wanted"
            if name in self.conditions
            else table
        )
        with source_errors(name, self.secrets):
            partitioning = (
                {"predicates": list(self.splits[name])}
                if name in self.splits
                else self._ranges(spark, name)
            )
            return spark.read.jdbc(
                self.url, dbtable, properties=self._properties, **partitioning
            )

    @property
    def secrets(self) -> tuple[str | None, ...]:
        return (self.password,)

    @property
    def _properties(self) -> dict[str, str]:
        credentials = {
            key: value
            for key, value in [("user", self.user), ("password", self.password)]
            if value
        }
        return {**_JDBC_OPTIONS, **credentials, **self.options}

    def _ranges(self, spark: SparkSession, name: str) -> dict[str, str | int]:
        """Return JDBC range partitioning arguments, querying the database for the partition column's bounds."""
        if name not in PARTITION_COLUMNS:
            return {}
        column = PARTITION_COLUMNS[name]
        table = self.tables.get(name, name)
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=self._properties
        ).first()
        if not isinstance(lower_bound, int | Decimal):
            return {}
        bounds = {"lowerBound": int(lower_bound), "upperBound": int(upper_bound)}
        return {"column": column, "numPartitions": self.connections, **bounds}

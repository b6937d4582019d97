"""Read input tables by name and validate them against their declared schemas."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from os import PathLike
from typing import Protocol, runtime_checkable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerpost import filesystem
from ledgerpost.errors import SourceError, format_error
from ledgerpost.schemas import SCHEMAS, TIME
from ledgerpost.session import get_max_batch_bytes, run_concurrently
from ledgerpost.sinks.tables import KeyedTable, Table

logger = logging.getLogger(__name__)

_DATETIME_TYPES = DateType | TimestampType | TimestampNTZType


class Reader(Protocol):
    """Interface for batch reads of an input table."""

    def read(self, spark: SparkSession, name: str) -> DataFrame: ...


@runtime_checkable
class StreamReader(Protocol):
    """Interface for streaming the rows appended to an input table."""

    def stream(self, spark: SparkSession, name: str) -> DataFrame: ...


# A folder of <name>.parquet tables, a reader, or a per-table mapping with "*" as the default.
Source = str | PathLike | Reader | Mapping[str, str | PathLike | Reader | DataFrame]


@dataclass(frozen=True)
class Parquet:
    """A table stored as a single Parquet file or a folder of Parquet files."""

    path: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        # An explicit read schema would fill missing columns with nulls; ``conform_to_schema`` validates instead.
        return spark.read.parquet(filesystem.literal_pattern(self.path))

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        if filesystem.size(spark, self.path):
            conform_to_schema(self.read(spark, name), name)
        reader = create_file_stream_reader(spark).schema(SCHEMAS[name])
        parent, separator, basename = filesystem.literal_pattern(self.path).rpartition(
            "/"
        )
        # File streams require a directory or a glob, so express a single file as a glob.
        basename = (
            f"{{{basename}}}" if filesystem.is_file(spark, self.path) else basename
        )
        return reader.parquet(f"{parent}{separator}{basename}")


@dataclass(frozen=True)
class Catalog:
    """Tables in the session's catalogs, such as ``Catalog({"accounts": "billing.crm.customer"})``."""

    tables: Mapping[str, str]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.table(self.tables.get(name, name))

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        return create_file_stream_reader(spark).table(self.tables.get(name, name))


@dataclass(frozen=True)
class Stored:
    """A table in ``<out_dir>/tables``: ``ledger``, ``clean_invoices``, ``statement_files`` or ``log_lines``."""

    folder: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name == "mail_log":
            return KeyedTable(spark, self.folder, ["log_file", "line_no"]).read()
        if name != "inv_head":
            return Table(spark, self.folder).read()
        invoices = KeyedTable(spark, self.folder, ["inv_id"]).read()
        return (
            invoices.where("NOT deleted") if "deleted" in invoices.columns else invoices
        )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns. Raises ``SourceError`` on failure."""
    reader = get_reader(source, name)
    with source_errors(name):
        return conform_to_schema(
            reader if isinstance(reader, DataFrame) else reader.read(spark, name), name
        )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Open all of a job's inputs up front, so an invalid one fails the job before anything is written."""
    return run_concurrently(
        spark, *(partial(read_table, spark, source, name) for name in names)
    )


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether the source has a reader for an optional input, or is a folder containing it."""
    if isinstance(source, Mapping) and name in source:
        return True
    default_source = source.get("*") if isinstance(source, Mapping) else source
    if isinstance(default_source, str | PathLike):
        return filesystem.exists(spark, f"{default_source}/{name}.parquet")
    return default_source is not None


def stream_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table as a stream of appended rows."""
    reader = get_reader(source, name)
    with source_errors(name):
        if isinstance(reader, DataFrame) and reader.isStreaming:
            return conform_to_schema(reader, name)
        if isinstance(reader, StreamReader):
            return conform_to_schema(reader.stream(spark, name), name)
    raise SourceError(f"Cannot read {name} as a stream from a {type(reader).__name__}")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that caps batch size and lifts Spark's default one-week file age limit."""
    return spark.readStream.options(
        maxBytesPerTrigger=get_max_batch_bytes(spark), maxFileAge="36500d"
    )


def get_reader(source: Source, name: str) -> Reader | DataFrame:
    """Resolve a source to the reader or DataFrame for the given table."""
    resolved = (
        source.get(name, source.get("*")) if isinstance(source, Mapping) else source
    )
    if resolved is None:
        raise SourceError(f"No source is given for {name}")
    return (
        Parquet(f"{resolved}/{name}.parquet")
        if isinstance(resolved, str | PathLike)
        else resolved
    )


def get_secrets(source: Source) -> list[str | None]:
    """Return the source's credentials so they can be redacted from job output."""
    readers = source.values() if isinstance(source, Mapping) else [source]
    reader_secrets = [
        getattr(reader, "secrets", ())
        for reader in readers
        if not isinstance(reader, DataFrame)
    ]
    return [secret for secrets in reader_secrets for secret in secrets]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate a table against its declared schema, drop extra columns and cast compatible types.

    A value that overflows its declared type fails the job rather than being truncated.
    """
    expected_schema = SCHEMAS[name]
    if errors := _find_schema_errors(df.schema, expected_schema):
        raise SourceError(
            f"{name} does not match its declared schema: {'; '.join(errors)}"
        )
    return df if df.schema == expected_schema else df.to(expected_schema)


@contextmanager
def source_errors(name: str, secrets: tuple[str | None, ...] = ()) -> Iterator[None]:
    """Log a failure to read ``name`` and re-raise it as a ``SourceError`` with credentials redacted."""
    try:
        yield
    except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
        message = f"Cannot read {name}: {format_error(error, secrets)}"
        logger.error(message)
        raise SourceError(message) from None


def _find_schema_errors(actual: StructType, expected: StructType) -> list[str]:
    types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in types:
            errors.append(f"{field.name} is missing")
        elif not _is_lossless_cast(types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    return errors


def _is_lossless_cast(from_type: DataType, to_type: DataType) -> bool:
    if isinstance(to_type, IntegralType | DecimalType) and isinstance(
        from_type, IntegralType | DecimalType
    ):
        return getattr(from_type, "scale", 0) <= getattr(to_type, "scale", 0)
    return (
        isinstance(from_type, _DATETIME_TYPES)
        if to_type == TIME
        else from_type == to_type
    )

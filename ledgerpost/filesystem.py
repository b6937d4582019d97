"""Utilities for any file system accessible to the Spark session.

PySpark has no public API for Hadoop file systems; this is the only module that calls the JVM.
Python workers have no JVM access, so they use Arrow file systems for the same directories.
"""

import re
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str | None, *paths: str
) -> DataFrame:
    """Read the columns in ``schema`` (all if None) from these literal paths. No paths yields no rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal_pattern, paths))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so tasks resolve the same location."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``full_uri`` to an Arrow file system and path. Raises if Arrow does not support the scheme."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, non-recursively; empty if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)]
        if hadoop_fs.exists(hadoop_path)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ScratchFolder:
    """A scratch directory created by this object, and therefore the only kind the library ever deletes.

    It is deleted by ``remove``, or on application exit unless ``outlasts_application`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, outlasts_application: bool = False
    ) -> None:
        self.path = path
        self._system, self._target = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._target):
            raise FileExistsError(path)
        self._system.mkdirs(self._target)
        if not outlasts_application:
            self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._target)
        self._system.delete(self._target, True)

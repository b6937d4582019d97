"""Filesystem sources for the ``statement_files``, ``log_files`` and ``mail_log`` tables.

Spark's built-in file source skips empty files and names starting with ``_`` or ``.``, and holds the
entire listing in one process. Here one task streams the listing in pages and other tasks read the content.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost import filesystem
from ledgerpost.functions.log_lines import LOG_NAME_TEMPLATE
from ledgerpost.functions.log_text import decode_line
from ledgerpost.functions.templates import replace_each
from ledgerpost.operators.windows import build_presliced_groups, running
from ledgerpost.schemas import TIME
from ledgerpost.settings import DEFAULTS
from ledgerpost.workspace import stage

_FILES_PER_TASK = 2000
_NAMES_PER_PAGE = 10_000
_BYTES_PER_BATCH = 16 * 2**20


@dataclass(frozen=True)
class StatementFolder:
    """The folder of generated statements, read recursively and created if missing.

    Produces one row per file, with the path ``<listed_as>/<relative path>``. A file that is unreadable
    or was deleted after listing has null content, so only its own account fails. Files are opened only
    if the job needs their content. The folder must be mounted on the executors, or on HDFS, S3 or GCS.
    """

    folder: str
    listed_as: str = DEFAULTS.statement_dir

    def read(self, spark: SparkSession, name: str = "statement_files") -> DataFrame:
        filesystem.make_folder(spark, self.folder)
        return _read_files(spark, self.folder, self.listed_as)

    def stream(self, spark: SparkSession, name: str = "statement_files") -> DataFrame:
        """Stream new and modified files. Move files in only once fully written, as each change emits a row."""
        filesystem.make_folder(spark, self.folder)
        uri = filesystem.full_uri(spark, self.folder)
        trigger_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return _with_content(
            _list_files(trigger_df, uri).dropDuplicates(), uri, self.listed_as
        )


@dataclass(frozen=True)
class LogFolder:
    """A folder of daily plain-text logs, read recursively: one row per line, or per file for ``log_files``.

    Files are named ``<listed_as>/<relative path>``. Large files are read in parallel blocks, and
    line numbers are offset by the cumulative line count of the preceding blocks.
    """

    folder: str
    listed_as: str = "logs"

    def read(self, spark: SparkSession, name: str = "mail_log") -> DataFrame:
        if name == "log_files":
            return _read_files(spark, self.folder, self.listed_as)
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": LOG_NAME_TEMPLATE.format(day="*"),
            "lineSep": "\n",
        }
        lines = spark.read.text(
            filesystem.literal_pattern(self.folder), **options
        ).select(
            _listed_path(
                spark, F.col("_metadata.file_path"), self.folder, self.listed_as
            ).alias("log_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("read_order"),
            F.regexp_replace(
                decode_line(F.col("value").cast("binary")), r"\r\z", ""
            ).alias("line"),
        )
        ordered_groups = build_presliced_groups(
            stage(lines).rows, ["log_file"], ["read_order"], F.col("block")
        )
        numbered = ordered_groups.with_columns(line_no=running(F.sum, F.lit(1))).rows
        return numbered.select("log_file", F.col("line_no").cast("int"), "line")


def _read_files(spark: SparkSession, folder: str, path_prefix: str) -> DataFrame:
    uri = filesystem.full_uri(spark, folder)
    listing = stage(_list_files(spark.range(1, numPartitions=1), uri))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, listing.count // _FILES_PER_TASK
    )
    return _with_content(
        listing.rows.repartition(num_partitions, "name"), uri, path_prefix
    )


def _list_files(trigger_df: DataFrame, uri: str) -> DataFrame:
    """Recursively list each file's ``name``, ``length`` and mtime (``micros``) when ``trigger_df`` has a row."""

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, batches)):
            for page in batched(
                _walk(*filesystem.resolve_arrow_path(uri)), _NAMES_PER_PAGE
            ):
                yield pa.record_batch(
                    list(map(list, zip(*page))), ["name", "length", "micros"]
                )

    return trigger_df.mapInArrow(list_files, "name string, length long, micros long")


def _walk(arrow_fs: fs.FileSystem, root: str) -> Iterator[tuple[str, int, int]]:
    folders = [root := root.rstrip("/")]
    while folders:
        for entry in _list_directory(arrow_fs, folders.pop()):
            if entry.type == fs.FileType.Directory:
                folders.append(entry.path)
            elif entry.is_file:
                yield entry.path[len(root) + 1 :], entry.size, (
                    entry.mtime_ns or 0
                ) // 1000


def _list_directory(arrow_fs: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children. Local folders are scanned lazily, skipping directory symlinks."""
    if not isinstance(arrow_fs, fs.LocalFileSystem):
        yield from arrow_fs.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            path = entry.path.encode(errors="replace").decode()
            try:
                file_info = arrow_fs.get_file_info(path)
            except OSError:
                file_info = fs.FileInfo(path, fs.FileType.NotFound)
            if file_info.type == fs.FileType.NotFound:
                # Treat an unresolvable path, such as a broken symlink, as an unreadable file.
                yield fs.FileInfo(path, fs.FileType.File, size=0)
            elif file_info.is_file or not entry.is_symlink():
                yield file_info


def _with_content(listing: DataFrame, uri: str, path_prefix: str) -> DataFrame:
    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_fs, root = filesystem.resolve_arrow_path(uri)
        for names in batches:
            contents, batch_bytes = [], 0
            for name in names.to_pylist():
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, batch_bytes = [], 0
                contents.append(_read_file_bytes(arrow_fs, f"{root}/{name}"))
                batch_bytes += len(contents[-1] or b"")
            yield pa.array(contents, pa.binary())

    return listing.select(
        F.concat(F.lit(f"{path_prefix}/"), "name").alias("path"),
        F.timestamp_micros("micros").cast(TIME).alias("modification_time"),
        "length",
        read_content("name").alias("content"),
    )


def _read_file_bytes(arrow_fs: fs.FileSystem, path: str) -> bytes | None:
    try:
        with arrow_fs.open_input_file(path) as file:
            return file.read()
    except OSError:
        return None


def _listed_path(
    spark: SparkSession, uri: Column, folder: str, path_prefix: str
) -> Column:
    """Decode a percent-encoded file URI and return its path with ``folder`` replaced by ``path_prefix``."""
    decoded_path = F.url_decode(
        replace_each(F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", ""), [("+", "%2B")])
    )
    relative_path = F.substr(
        decoded_path,
        F.lit(len(filesystem.absolute_path(spark, folder).rstrip("/")) + 1),
    )
    return F.concat(F.lit(path_prefix), relative_path)

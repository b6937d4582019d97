"""Helpers for passing Arrow batches between Spark and NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of text, and each task holds several copies
    outside the executor heap. The config must stay set, since it is read at execution time.
    """
    spark.conf.set(_MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "4m"))


def releasing_memory(function: BatchFunction) -> BatchFunction:
    """Release unused memory after each batch. Workers are reused across tasks and would retain their peak usage."""

    @wraps(function)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            yield batch
            _release_memory()
        _release_memory()

    return wrapper


def _release_memory() -> None:
    # NumPy and the tokenizer also allocate from the system pool.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding at most ``chunk_bytes`` of a text column, plus one value."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = run_starts(end_offsets // chunk_bytes)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and offsets, from 0 to the total length. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists' flattened values and offsets, from 0 to the total length."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def create_local_df(spark: SparkSession, schema: str, *columns: Iterable) -> DataFrame:
    """Create a small DataFrame from columns. Unlike one built from a list of rows, it needs no Python worker to read."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(spark_schema)), spark_schema
    )

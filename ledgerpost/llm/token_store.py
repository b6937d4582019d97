"""Store a tokenized corpus in ORC files, sorted by document id.

``<store_dir>/tokens`` has one row per document. ORC stores the token ids and list lengths as
run-length encoded integer streams, in stripes that tasks read independently. Each stripe has a row
index with min/max statistics and a Bloom filter on ``doc_id``, so filtered reads skip irrelevant
files, stripes and row groups. ``<store_dir>/shards`` records each file's global token offset.
It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.filesystem import literal_pattern
from ledgerpost.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    limit_arrow_batch_size,
    create_local_df,
    releasing_memory,
)
from ledgerpost.llm.tokens import encode_batches, broadcast_vocabulary

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"

# Keeps the shards table small enough to broadcast. Beyond this limit, the files grow instead.
_MAX_SHARDS = 500_000


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control how documents are split into files, stripes and indexed row groups."""

    shard_docs: int = 50_000
    stripe_bytes: int = 16 * 2**20
    index_rows: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    @property
    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
            # Rows are whole documents, so the default of thousands between checks would overshoot the stripe size.
            "orc.row.batch.size": 128,
            "orc.rows.between.memory.checks": 128,
        }


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    end_id: int = 0,
    vocab_path: str | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize ``docs(doc_id, text)``, append ``end_id`` to each document, and write a new token store.

    Texts are range-partitioned by id in a single shuffle and tokenized by the write tasks.
    ``store_dir`` must not already contain a store.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. No rows are
    dropped: null ids sort first, and duplicate ids are ordered by text hash. Other columns are
    ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    vocab_broadcast = broadcast_vocabulary(spark, vocab_path)

    @releasing_memory
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        tokens_written = 0
        for chunk, ids, offsets in encode_batches(
            batches, vocab_broadcast.value, end_id
        ):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": pa.repeat(shard_id, len(chunk)),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    num_docs = docs.count()
    target_parallelism = min(
        2 * spark.sparkContext.defaultParallelism, num_docs // layout.index_rows
    )
    num_shards = min(
        max(ceil(num_docs / layout.shard_docs), target_parallelism, 1), _MAX_SHARDS
    )
    sort_keys = "doc_id", F.xxhash64("text")
    texts_df = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        num_shards, *sort_keys
    )
    encoded_df = texts_df.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    encoded_df.write.options(**layout.options).orc(f"{store_dir}/tokens")

    shard_sizes = (
        _read_orc(spark, store_dir, "tokens", _TOKENS_SCHEMA)
        .groupBy("shard")
        .sum("n_tokens")
        .toArrow()
        .sort_by("shard")
    )
    shard_ids, token_counts = (column.to_numpy() for column in shard_sizes.columns)
    create_local_df(
        spark,
        _SHARDS_SCHEMA,
        shard_ids,
        lengths_to_offsets(token_counts)[:-1],
        token_counts,
    ).coalesce(1).write.orc(f"{store_dir}/shards")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters, and ``ids`` is pruned if unused.
    """
    shards_df = F.broadcast(_read_orc(spark, store_dir, "shards", _SHARDS_SCHEMA))
    tokens_df = _read_orc(spark, store_dir, "tokens", _TOKENS_SCHEMA).join(
        shards_df, "shard"
    )
    return tokens_df.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def _read_orc(
    spark: SparkSession, store_dir: str, subdir: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(literal_pattern(f"{store_dir}/{subdir}"))

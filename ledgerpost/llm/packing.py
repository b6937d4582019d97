"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001)."""

from collections import deque
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerpost.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    limit_arrow_batch_size,
    positions_in_runs,
    releasing_memory,
)
from ledgerpost.llm.tokens import checksums, encode_batches, broadcast_vocabulary

# A sequence id stores the bin id in this many low bits, and the lane (packing partition) above them.
_LANE_SHIFT = 36


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    vocabulary: str | None = None,
    open_bins: int = 1024,
    lane_docs: int = 32_768,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them into sequences of at most ``capacity`` tokens.

    Returns the columns of ``split_into_pieces`` plus each piece's ``sequence_id`` and ``offset``.
    If ``with_ids`` is false, only the layout is returned and no tokens are shuffled. Each lane
    (an independently packed partition) holds about ``lane_docs`` documents.

    Null or empty text encodes to the single token ``end_id``. Very long text is split into many pieces,
    distributed across all lanes. Every row is packed, including duplicates, and a null ``doc_id``
    stays null. Other columns are ignored, and empty input returns no rows.
    """
    pieces = split_into_pieces(docs, capacity, end_id, vocabulary, with_ids)
    return pack_pieces(
        pieces, capacity, open_bins, lanes=max(1, ceil(docs.count() / lane_docs))
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    vocabulary: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and return one row per piece: ``doc_id, piece, start, length, ids_crc32`` and optionally ``ids``.

    Only documents longer than ``capacity`` are split. Every piece after the first has exactly ``capacity`` tokens.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary)

    @releasing_memory
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, doc_offsets in encode_batches(
            batches, vocabulary_bc.value, end_id
        ):
            full_pieces, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_idx = np.repeat(np.arange(len(batch)), full_pieces + 1)
            piece_idx = positions_in_runs(full_pieces + 1)
            lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": lengths,
                "ids_crc32": checksums(ids, piece_offsets),
            }
            yield pa.record_batch(
                columns
                | ({"ids": to_list_array(ids, piece_offsets)} if with_ids else {})
            )

    layout_schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        split_batches, f"{layout_schema}, ids array<int>" if with_ids else layout_schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, open_bins: int, lanes: int
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    Pieces are hash-partitioned into lanes and sorted by the same hash. This makes the result independent
    of input partitioning and randomises the order of lengths, so best fit wastes little space. Each lane
    streams through a single task whose only state is its open bins.
    """
    input_df = pieces.drop("sequence_id", "offset")
    row_hash = F.xxhash64(*input_df.drop("ids").columns)
    partitioned_df = input_df.withColumn(
        "sequence_id", F.pmod(row_hash, lanes).cast("int")
    ).repartitionById(lanes, "sequence_id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            bin_id, offset = (
                np.array([bins.place(length) for length in batch["length"].to_pylist()])
                .reshape(-1, 2)
                .T
            )
            sequence_id = (
                batch["sequence_id"].to_numpy().astype(np.int64) << _LANE_SHIFT | bin_id
            )
            yield pa.record_batch(
                [*batch.columns[:-1], sequence_id, offset],
                [*batch.column_names, "offset"],
            )

    output_schema = StructType(
        [*input_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return partitioned_df.sortWithinPartitions(row_hash, *input_df.columns).mapInArrow(
        pack_partition, output_schema
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    columns = (
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
    return packed_df.groupBy("sequence_id").agg(pieces).selectExpr(*columns)


class OpenBins:
    """Tracks up to ``limit`` partially filled bins. Bit ``n`` of a bitset is set if any bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bins_with: dict[int, deque[int]] = {}
        self._spaces = self._open = self._begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, and return the bin id and the item's offset.

        Ties are broken in FIFO order. If no bin has room, a new one is opened, first closing the
        fullest bin if the limit has been reached.
        """
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into a sequence of {self._capacity}"
            )
        if free_space := self._least_space(length):
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit:
                self._take(self._least_space(1))
            bin_id, free_space = self._begun, self._capacity
            self._begun += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _least_space(self, required: int) -> int:
        """Return the smallest free space of at least ``required`` among the open bins, or 0 if none has room."""
        fit_mask = self._spaces >> required
        return required + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else 0

    def _take(self, free_space: int) -> int:
        bins = self._bins_with[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.popleft()

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_with.setdefault(free_space, deque()).append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1

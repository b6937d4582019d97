"""Approximate nearest neighbour search with learned space partitions (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

A ``Router``, fitted on a bounded sample, assigns every row to its most probable partition. Each query
probes its most probable partitions and ranks their rows by exact Euclidean distance.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpost.llm import vectors as V
from ledgerpost.llm.batches import to_list_array, lengths_to_offsets
from ledgerpost.llm.router import Router, fit_router
from ledgerpost.llm.shared import PortableBroadcast
from ledgerpost.workspace import stage

logger = logging.getLogger(__name__)

# Minimum number of sampled rows needed to learn one partition.
_ROWS_PER_PARTITION = 32


@dataclass(frozen=True)
class PartitionIndex:
    """All valid rows as ``id, vector, cell``, the router that assigned them, and the row count per cell."""

    rows: DataFrame
    router: PortableBroadcast[Router]
    sizes: np.ndarray


def nearest_neighbours(
    queries: DataFrame, table: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbours, excluding itself.

    Both tables need ``vec_id`` and ``embedding``. The probe count is tuned to reach ``recall`` against
    brute-force search on sampled rows. The score is the exact distance; ties go to the smaller id.

    Rows with a null id are skipped, as are vectors that are null, empty or zero, contain a null or
    non-finite value, or do not have the table's most common dimension. Rows that share an id are treated
    as duplicates and count once. Other columns are ignored, and empty input returns no rows.
    """
    index = build_index(table)
    recalls = recall_by_probes(index, k)
    probes = min(int(np.searchsorted(recalls, recall)) + 1, len(recalls))
    logger.info(
        "Probing %d of %d partitions, for a measured recall of %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return search(index, queries, k, probes)


def build_index(
    table: DataFrame, partitions: int | None = None, sample_rows: int = 16_384
) -> PartitionIndex:
    """Learn partitions from at most ``sample_rows`` rows, and assign every row to one.

    ``partitions`` defaults to half the square root of the row count, and is capped at one per 32 sampled rows.
    """
    vectors = _get_nonzero_vectors(table)
    dim, total_rows = V.most_common_dimension(vectors)
    vectors = V.filter_by_dimension(vectors, dim)
    _, sample = V.sample_vectors(vectors, dim, total_rows, sample_rows, "router")
    partitions = max(
        1, min(partitions or isqrt(total_rows) // 2, len(sample) // _ROWS_PER_PARTITION)
    )
    router = PortableBroadcast(table.sparkSession, fit_router(sample, partitions))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = router.value.logits(V.to_matrix(batch["vector"], dim)).argmax(
                axis=1
            )
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    indexed_rows = stage(
        vectors.mapInArrow(assign_cells, "id long, vector array<double>, cell int")
    ).rows
    return PartitionIndex(
        indexed_rows,
        router,
        V.count_by_cell(indexed_rows.select("id", "cell").distinct(), partitions),
    )


def recall_by_probes(index: PartitionIndex, k: int, n_queries: int = 256) -> np.ndarray:
    """Estimate recall at 1, 2, ... probes on ``n_queries`` sampled rows, scanning the index once for ground truth."""
    router = index.router.value
    dim = router.width
    query_ids, query_vectors = V.sample_vectors(
        index.rows, dim, int(index.sizes.sum()), n_queries, "recall"
    )

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["id"].to_numpy()
            vectors = V.to_matrix(batch["vector"], dim)
            query_indices, row_indices, scores = V.nearest_in_block(
                query_ids, query_vectors, row_ids, vectors, k, V.EUCLIDEAN
            )
            yield pa.record_batch(
                {
                    "query_id": query_indices,
                    "vec_id": row_ids[row_indices],
                    "score": scores,
                    "cell": batch["cell"].take(row_indices),
                }
            )

    candidates = index.rows.mapInArrow(
        find_exact_neighbours, "query_id long, vec_id long, score double, cell int"
    )
    ground_truth = V.top_k_per_query(candidates, k, V.EUCLIDEAN).toArrow()
    cell_ranks = router.ranking(query_vectors).argsort(axis=1)
    neighbour_cell_ranks = cell_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["cell"].to_numpy()
    ]
    return np.bincount(
        neighbour_cell_ranks, minlength=router.partitions
    ).cumsum() / max(len(neighbour_cell_ranks), 1)


def search(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    blocks: V.BlockSizes = V.BlockSizes(),
) -> DataFrame:
    """Rank the rows in each query's ``probes`` most probable partitions, probing more if those have too few rows."""
    router, cell_sizes = index.router, index.sizes
    dim = router.value.width

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranking = router.value.ranking(V.to_matrix(batch["vector"], dim))
            preceding_rows = cell_sizes[ranking].cumsum(axis=1) - cell_sizes[ranking]
            probe_mask = (np.arange(len(cell_sizes)) < probes) | (preceding_rows <= k)
            cells = to_list_array(
                ranking[probe_mask].astype(np.int32),
                lengths_to_offsets(probe_mask.sum(axis=1)),
            )
            yield batch.append_column("cells", cells)

    valid_queries = V.filter_by_dimension(_get_nonzero_vectors(queries), dim)
    routed_queries = stage(
        valid_queries.mapInArrow(
            route_queries, "id long, vector array<double>, cells array<int>"
        )
    ).rows
    query_cells = routed_queries.select(
        "id", "vector", F.explode("cells").alias("cell")
    )
    return V.search_cells(
        query_cells,
        index.rows,
        V.count_by_cell(query_cells, len(cell_sizes)),
        cell_sizes,
        k,
        V.EUCLIDEAN,
        blocks,
    )


def _get_nonzero_vectors(table: DataFrame) -> DataFrame:
    vectors = V.get_valid_vectors(table).withColumn(
        "vector", F.col("vector").cast("array<double>")
    )
    return vectors.where(F.exists("vector", lambda x: x != 0))

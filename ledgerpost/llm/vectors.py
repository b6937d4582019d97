"""Utilities shared by both vector searches: validation, exact scoring, and blockwise top-k search within cells."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from ledgerpost.llm.batches import create_local_df, positions_in_runs
from ledgerpost.llm.hashing import bounded_sample

# Number of pairs scored per tile.
_TILE_PAIRS = 2**20

# Larger components could overflow a sum of squares.
_MAX_COMPONENT_MAGNITUDE = 1e150


@dataclass(frozen=True)
class Metric:
    """A distance or similarity metric.

    Candidates are selected by the cost ``norm_weight * |row|^2 - 2 * dot(query, row)``; ``exact`` scores aligned pairs.
    """

    norm_weight: int
    exact: Callable[[np.ndarray, np.ndarray], np.ndarray]
    highest_first: bool


def _distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    # cumsum adds the components sequentially, matching SQL's summation order.
    return np.sqrt(
        np.square(np.subtract(queries, rows, dtype=float)).cumsum(axis=1)[:, -1]
    )


def _inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    products = (queries * rows).cumsum(axis=1)[:, -1]
    if products.dtype.kind == "f":
        return products
    approx = np.multiply(queries, rows, dtype=float).sum(axis=1)
    limits = np.iinfo(np.int64)
    return np.select(
        [approx >= limits.max, approx <= limits.min],
        [limits.max, -limits.max],
        products,
    )


EUCLIDEAN = Metric(norm_weight=1, exact=_distances, highest_first=False)
INNER_PRODUCT = Metric(norm_weight=0, exact=_inner_products, highest_first=True)


@dataclass(frozen=True)
class BlockSizes:
    """Approximate number of queries and rows that a task holds in memory at once."""

    queries: int = 4096
    rows: int = 16_384


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, NaN or out-of-range components."""
    return F.forall(
        vector_col,
        lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= _MAX_COMPONENT_MAGNITUDE),
    )


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``id, vector`` (longs or doubles) for rows with a ``vec_id`` and a non-empty, finite ``embedding``."""
    element_type = "long" if _is_integer_vector(df, "embedding") else "double"
    vectors = df.selectExpr(
        "CAST(vec_id AS long) AS id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    return vectors.where(
        F.col("id").isNotNull() & (F.array_size("vector") > 0) & is_finite("vector")
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension and its row count. Ties go to the larger dimension."""
    dim_counts = vectors.groupBy(F.array_size("vector").alias("width")).count()
    return tuple(dim_counts.orderBy(F.desc("count"), F.desc("width")).first() or (1, 0))


def filter_by_dimension(vectors: DataFrame, dim: int) -> DataFrame:
    return vectors.where(F.array_size("vector") == dim)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)


def sample_vectors(
    vectors: DataFrame, dim: int, total: int, sample_size: int, seed: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``sample_size`` vectors and return their ids and matrix."""
    sample = bounded_sample(
        vectors.select("id", "vector"), "id", total, sample_size, seed
    ).toArrow()
    return sample["id"].to_numpy(), to_matrix(sample["vector"], dim)


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def tile_slices(num_rows: int, pairs_per_row: int) -> list[slice]:
    """Split ``num_rows`` rows into slices small enough to score all of a slice's pairs at once."""
    step = max(1, _TILE_PAIRS // max(pairs_per_row, 1))
    return [slice(start, start + step) for start in range(0, max(num_rows, 1), step)]


def nearest_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and scores for each query's ``k`` nearest rows, excluding its own id.

    A matrix product selects every candidate that could be in the top k, allowing for rounding error.
    Candidates are then rescored exactly, with ties going to the smaller id.
    """
    rel_error = 4 * (rows.shape[1] + 4) * np.finfo(float).eps
    row_sq_norms = squared_norms(rows)
    scaled_rows = -2.0 * rows.T
    results = []
    for tile in tile_slices(len(queries), len(rows)):
        not_self = query_ids[tile, None] != row_ids
        max_cost = np.where(
            not_self,
            queries[tile] @ scaled_rows
            + (metric.norm_weight + rel_error) * row_sq_norms,
            np.inf,
        )
        kth = min(k, len(rows)) - 1
        threshold = np.partition(max_cost, kth, axis=1)[
            :, kth
        ] + 2 * rel_error * squared_norms(queries[tile])
        query_idx, row_idx = np.nonzero(
            not_self & (max_cost - 2 * rel_error * row_sq_norms <= threshold[:, None])
        )

        chunks = tile_slices(len(row_idx), rows.shape[1])
        scores = np.concatenate(
            [
                metric.exact(queries[tile][query_idx[chunk]], rows[row_idx[chunk]])
                for chunk in chunks
            ]
        )
        order = np.lexsort(
            (row_ids[row_idx], -scores if metric.highest_first else scores, query_idx)
        )
        top_k = order[positions_in_runs(np.bincount(query_idx)) < k]
        results.append((query_idx[top_k] + tile.start, row_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def search_cells(
    queries: DataFrame,
    rows: DataFrame,
    query_counts: Sequence[int],
    row_counts: Sequence[int],
    k: int,
    metric: Metric,
    blocks: BlockSizes,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` nearest rows among those sharing a ``cell``.

    ``query_counts`` and ``row_counts`` give the size of each cell. Both sides are hash-partitioned into
    blocks and a task searches one pair of blocks at a time, so cells can be arbitrarily skewed.
    """
    spark = rows.sparkSession
    block_counts = np.ceil(np.divide(query_counts, blocks.queries)), np.ceil(
        np.divide(row_counts, blocks.rows)
    )
    layout_df = create_local_df(
        spark,
        "cell int, query_blocks int, row_blocks int",
        range(len(row_counts)),
        *block_counts,
    )
    layout_df = F.broadcast(layout_df.where("query_blocks > 0 AND row_blocks > 0"))

    def group_by_block(vectors: DataFrame, side: str, other_side: str) -> GroupedData:
        block = F.pmod(F.hash("id"), F.col(f"{side}_blocks")).alias(f"{side}_block")
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        ).alias(f"{other_side}_block")
        replicated_df = vectors.join(layout_df, "cell").select(
            "cell", block, other_blocks, "id", "vector"
        )
        return replicated_df.groupBy("cell", "query_block", "row_block")

    empty_inputs = [
        np.zeros((0, 1), np.int64 if _is_integer_vector(df, "vector") else float)
        for df in (queries, rows)
    ]
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.array(metric.exact(*empty_inputs)).type,
        }
    )

    def search_block_pair(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(row_block):
            return schema.empty_table()
        (query_ids, query_matrix), (row_ids, row_matrix) = _deduplicate_vectors(
            query_block
        ), _deduplicate_vectors(row_block)
        query_idx, row_idx, scores = nearest_in_block(
            query_ids, query_matrix, row_ids, row_matrix, k, metric
        )
        return pa.table([query_ids[query_idx], row_ids[row_idx], scores], schema=schema)

    cogrouped = group_by_block(queries, "query", "row").cogroup(
        group_by_block(rows, "row", "query")
    )
    candidates_df = cogrouped.applyInArrow(search_block_pair, from_arrow_schema(schema))
    return top_k_per_query(candidates_df, k, metric).select(
        "query_id", "rank", "vec_id", "score"
    )


def top_k_per_query(candidates_df: DataFrame, k: int, metric: Metric) -> DataFrame:
    """Return each query's top ``k`` candidates with their ``rank``. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(
        F.desc("score") if metric.highest_first else "score", "vec_id"
    )
    return candidates_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def count_by_cell(vectors: DataFrame, num_cells: int) -> np.ndarray:
    counts = dict(vectors.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(num_cells)])


def _is_integer_vector(df: DataFrame, vector_col: str) -> bool:
    return isinstance(df.schema[vector_col].dataType.elementType, IntegralType)


def _deduplicate_vectors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first_idx = np.unique(block["id"].to_numpy(), return_index=True)
    return ids, to_matrix(block["vector"], len(block["vector"][0]))[first_idx]

"""An exact k-nearest-neighbour join over Voronoi cells (Lu, Shen, Chen and Ooi, VLDB 2012).

Queries and rows have separate pivots, and each vector is assigned to its nearest one. Per-cell statistics
bound the distance to a query's k-th neighbour, which prunes the candidate rows for each query cell. Nearby
query cells are grouped, candidate rows are replicated to each group, and groups are searched block by block.

Maximum inner product search is reduced to Euclidean search by appending a component that gives all rows
the same norm and is zero for queries (Bachrach et al., RecSys 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerpost.llm import vectors as V
from ledgerpost.llm.batches import create_local_df
from ledgerpost.workspace import stage

_SAMPLES_PER_PIVOT = 32
_LLOYD_STEPS = 5

# Each bound is widened by this fraction of its value and of the maximum row norm, well above any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QueryGroups:
    """Queries and their candidate rows as ``id, vector, cell`` (``cell`` is the group id), with per-group counts."""

    queries: DataFrame
    rows: DataFrame
    query_counts: np.ndarray
    row_counts: np.ndarray


def top_k_join(
    queries: DataFrame,
    table: DataFrame,
    k: int,
    metric: V.Metric = V.INNER_PRODUCT,
    pivots: int = 256,
    blocks: V.BlockSizes = V.BlockSizes(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's exact top ``k`` rows, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id. Inner products of integer
    vectors are exact longs that saturate on overflow. Each side's ``pivots`` are fitted on 32 sampled vectors
    per pivot; they affect only performance.

    Rows are dropped if the id is null, or if the vector is null or empty, has a null or non-finite
    component, or does not match the most common dimension in ``table``. Rows are deduplicated
    by id. Other columns are ignored, and empty input produces an empty result.
    """
    groups = build_query_groups(queries, table, k, metric, pivots, blocks.queries)
    return V.search_cells(
        groups.queries,
        groups.rows,
        groups.query_counts,
        groups.row_counts,
        k,
        metric,
        blocks,
    )


def build_query_groups(
    queries: DataFrame,
    table: DataFrame,
    k: int,
    metric: V.Metric,
    pivots: int,
    group_queries: int,
) -> QueryGroups:
    """Partition the queries into groups of about ``group_queries`` and replicate candidate rows to each group."""
    spark = table.sparkSession
    rows_df = V.get_valid_vectors(table)
    dim, num_rows = V.most_common_dimension(rows_df)
    rows_df = V.filter_by_dimension(rows_df, dim)
    queries_df = V.filter_by_dimension(V.get_valid_vectors(queries), dim)
    if not num_rows or not (num_queries := queries_df.count()):
        zero_counts = np.zeros(1, np.int64)
        return QueryGroups(
            queries_df.withColumn("cell", F.lit(0)),
            rows_df.withColumn("cell", F.lit(0)),
            zero_counts,
            zero_counts,
        )

    max_sq_norm = rows_df.agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    ).first()[0]
    rows_df, row_pivots = _assign_cells(
        rows_df,
        dim,
        num_rows,
        pivots,
        lift=max_sq_norm if metric is V.INNER_PRODUCT else 0.0,
    )
    queries_df, query_pivots = _assign_cells(
        queries_df, dim, num_queries, pivots, lift=0.0
    )

    pivot_dists = _distances(query_pivots, row_pivots)
    counts, radii = _compute_query_stats(queries_df, len(query_pivots))
    # Use k + 1 because one of the nearest rows may be a self-match.
    knn_bounds = _neighbour_bounds(
        pivot_dists, radii, *_nearest_rows_per_pivot(rows_df, k + 1), k + 1
    )
    # A row closer than this to its own pivot can be pruned for every query in the query cell.
    min_dists = (
        pivot_dists
        - ((1 + _TOLERANCE) * (radii + knn_bounds))[:, None]
        - _TOLERANCE * np.sqrt(max_sq_norm)
    )

    groups = _group_cells(_distances(query_pivots, query_pivots), counts, group_queries)
    group_min_dists = np.array([min_dists[cells].min(axis=0) for cells in groups])
    group_ids, pivot_ids = np.indices(group_min_dists.shape).reshape(2, -1)
    bounds_df = create_local_df(
        spark,
        "cell int, pivot int, needed_from double",
        group_ids,
        pivot_ids,
        group_min_dists.ravel(),
    )
    group_sizes = [len(cells) for cells in groups]
    group_lookup_df = create_local_df(
        spark,
        "cell int, pivot int",
        np.repeat(range(len(groups)), group_sizes),
        sum(groups, []),
    )

    candidates_df = (
        rows_df.join(F.broadcast(bounds_df), "pivot")
        .where("distance >= needed_from")
        .select("id", "vector", "cell")
    )
    grouped_queries_df = queries_df.join(F.broadcast(group_lookup_df), "pivot").select(
        "id", "vector", "cell"
    )
    query_counts = np.array([counts[cells].sum() for cells in groups])
    return QueryGroups(
        grouped_queries_df,
        candidates_df,
        query_counts,
        V.count_by_cell(candidates_df, len(groups)),
    )


def _augment_to_norm(vectors: np.ndarray, target_sq_norm: float) -> np.ndarray:
    """Append a component that raises each squared norm to ``target_sq_norm``, or zero if it is already that large."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(target_sq_norm - V.squared_norms(vectors), 0))]
    )


def _distances(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(targets - point, axis=1) for point in sources])


def _nearest_centre(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = V.squared_norms(centroids) / 2
    tiles = V.tile_slices(len(points), len(centroids))
    return np.concatenate(
        [(half_sq_norms - points[tile] @ centroids.T).argmin(axis=1) for tile in tiles]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centre(points, centroids)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids


def _assign_cells(
    vectors: DataFrame, dim: int, total: int, pivots: int, lift: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with their nearest ``pivot`` index and ``distance`` added, along with the fitted pivots."""
    _, sample = V.sample_vectors(
        vectors, dim, total, _SAMPLES_PER_PIVOT * pivots, "pivots"
    )
    centroids = (
        _k_means(_augment_to_norm(sample, lift), pivots)
        if len(sample)
        else np.zeros((1, dim + 1))
    )

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _augment_to_norm(V.to_matrix(batch["vector"], dim), lift)
            pivot_ids = _nearest_centre(points, centroids)
            distances = np.linalg.norm(points - centroids[pivot_ids], axis=1)
            yield pa.record_batch(
                [*batch.columns, pivot_ids.astype(np.int32), distances], schema.names
            )

    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("pivot int, distance double")]
    )
    return stage(vectors.mapInArrow(assign_pivots, schema)).rows, centroids


def _compute_query_stats(
    queries: DataFrame, pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and radius (the maximum distance from a query to its pivot)."""
    counts = np.zeros(pivots, np.int64)
    radii = np.zeros(pivots)
    for pivot, count, radius in (
        queries.groupBy("pivot").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[pivot], radii[pivot] = count, radius
    return counts, radii


def _nearest_rows_per_pivot(
    rows_df: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivot indices and distances of the ``k`` distinct rows nearest to the pivot in each cell."""
    rank = F.dense_rank().over(Window.partitionBy("pivot").orderBy("distance", "id"))
    nearest_df = (
        rows_df.select("pivot", "distance", rank.alias("place"))
        .where(F.col("place") <= k)
        .distinct()
    )
    nearest = nearest_df.toArrow()
    return nearest["pivot"].to_numpy(), nearest["distance"].to_numpy()


def _neighbour_bounds(
    pivot_dists: np.ndarray,
    radii: np.ndarray,
    pivot_ids: np.ndarray,
    row_dists: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query cell's upper bound on the ``k``-th neighbour distance, using the triangle inequality."""
    if len(pivot_ids) < k:
        return np.full(len(radii), np.inf)
    return radii + [
        np.partition(cell_dists[pivot_ids] + row_dists, k - 1)[k - 1]
        for cell_dists in pivot_dists
    ]


def _group_cells(
    pivot_dists: np.ndarray, counts: np.ndarray, group_queries: int
) -> list[list[int]]:
    """Greedily group non-empty cells, seeding each group with the most distant one left and adding its neighbours."""
    groups, remaining = [], np.flatnonzero(counts)
    while len(remaining):
        seed = remaining[pivot_dists[np.ix_(remaining, remaining)].sum(axis=1).argmax()]
        remaining = remaining[pivot_dists[seed, remaining].argsort(kind="stable")]
        group_size = max(
            1, np.searchsorted(counts[remaining].cumsum(), group_queries, side="right")
        )
        groups.append(remaining[:group_size].tolist())
        remaining = remaining[group_size:]
    return groups

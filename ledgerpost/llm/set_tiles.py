"""Exact Jaccard comparison of each bucket's pivots with its other members, in tiles of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.llm.batches import flatten_lists
from ledgerpost.operators.joins import skew_join
from ledgerpost.workspace import StagedTable, stage

# Limits on the feature count per tile side. Within them, a side matches the total size of the bucket's pivots,
# which maximizes parallelism without shuffling more pivot data than member data.
_SMALLEST_SIDE, _LARGEST_SIDE = 2**14, 2**20


def meets_jaccard_threshold[Count: (Column, np.ndarray)](
    overlap: Count, size_sum: Count, threshold_pct: int
) -> Count:
    """Check whether Jaccard similarity meets the threshold, given the intersection size and the sum of set sizes."""
    return (100 + threshold_pct) * overlap >= threshold_pct * size_sum


def links_to_pivots(
    members: StagedTable, feature_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``(node, neighbour)`` edges connecting each pivot's component to those of similar members of its bucket.

    ``members`` has columns ``bucket, doc, component, size, is_pivot``; ``feature_sets`` has ``doc, features``.
    Each set is shuffled once per tile rather than once per pair, and a tile emits edges only between
    components that it has not already connected.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        features, offsets = flatten_lists(tile["features"].combine_chunks())
        codes = pa.array(features).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        component = tile["component"].to_numpy().copy()
        edges = []
        for pivot in np.flatnonzero(tile["is_pivot"]):
            if not (unlinked := component != component[pivot]).any():
                break
            in_pivot = np.zeros(len(codes), bool)
            in_pivot[codes[offsets[pivot] : offsets[pivot + 1]]] = True
            overlap = np.add.reduceat(
                in_pivot.take(codes), offsets[:-1], dtype=np.int64
            )
            matched = np.unique(
                component[
                    unlinked
                    & meets_jaccard_threshold(
                        overlap, sizes + sizes[pivot], threshold_pct
                    )
                ]
            )
            edges += [(other, component[pivot]) for other in matched]
            component[np.isin(component, matched)] = component[pivot]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "neighbour"]
        )

    tiled_df = _assign_tiles(
        feature_sets.join(members.join_side(), "doc"), _find_large_buckets(members.rows)
    )
    return tiled_df.groupBy("bucket", "tile").applyInArrow(
        compare_tile, "node long, neighbour long"
    )


def _find_large_buckets(members: DataFrame) -> StagedTable:
    """Return the tile grid size (member ``rows``, pivot ``columns``) of each bucket that needs more than one row."""
    pivot_size = F.sum(F.col("size") * F.col("is_pivot").cast("long"))
    tile_side = F.least(
        F.greatest(pivot_size, F.lit(_SMALLEST_SIDE)), F.lit(_LARGEST_SIDE)
    )
    grid = F.ceil(F.sum("size") / tile_side).alias("rows"), F.ceil(
        pivot_size / tile_side
    ).alias("columns")
    return stage(members.groupBy("bucket").agg(*grid).where(F.col("rows") > 1))


def _assign_tiles(members: DataFrame, large_buckets: StagedTable) -> DataFrame:
    """Replicate each member across its grid row and each pivot across its column. ``tile`` is a row-major index."""
    grid_df = skew_join(
        members, large_buckets, "bucket", "left", spread_by=["doc"]
    ).fillna(1, ["rows", "columns"])
    rows, columns = F.col("rows"), F.col("columns")
    row_idx = F.pmod(F.xxhash64("doc"), rows)
    column_idx = F.pmod(F.hash("doc"), columns)
    member_tiles = F.sequence(row_idx * columns, (row_idx + 1) * columns - 1)
    pivot_tiles = F.sequence(column_idx, rows * columns - 1, columns)
    tiles = F.when(
        F.col("is_pivot"), F.array_union(member_tiles, pivot_tiles)
    ).otherwise(member_tiles)
    is_tile_pivot = F.col("is_pivot") & (F.col("tile") % columns == column_idx)
    exploded_df = grid_df.where(columns > 0).withColumn("tile", F.explode(tiles))
    return exploded_df.select(
        "bucket", "tile", "component", is_tile_pivot.alias("is_pivot"), "features"
    )

"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpost.operators.joins import skew_join
from ledgerpost.workspace import StagedTable, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges(node, neighbour)`` with a representative node as its ``component``.

    Each iteration ranks the nodes in a new pseudo-random order and merges every node into the lowest-ranked
    node within two hops, until no edges remain. A star contracts in one iteration, and any graph shrinks by
    a constant factor, so long chains take O(log n) iterations. Neighbours are only aggregated with ``min``,
    and high-degree nodes are salted in joins, so no task holds all the edges of such a node.
    """
    merge_maps = []
    graph = stage(_simplify_graph(edges))
    while graph.count:
        merge_maps.append(stage(_find_merge_targets(graph, seed=len(merge_maps))))
        targets = merge_maps[-1]
        graph = stage(
            _simplify_graph(
                relabel(relabel(graph.rows, targets, "node"), targets, "neighbour")
            )
        )

    labels = merge_maps.pop() if merge_maps else graph
    for merge_map in reversed(merge_maps):
        labels = merge_map.narrowed(relabel(merge_map.rows, labels, "component"))
    return labels.rows.toDF("node", "component")


def relabel(df: DataFrame, labels: StagedTable, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = skew_join(
        df, labels.narrowed(labels.rows.toDF(column, "label")), column, "left"
    )
    return joined.withColumn(column, F.coalesce("label", column)).drop("label")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("node", "neighbour")
    ordered = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return ordered.where("node != neighbour").distinct()


def _find_merge_targets(graph: StagedTable, seed: int) -> DataFrame:
    def build_rank_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"), F.col(node_col).alias("id")
        )

    symmetric_edges = graph.rows.union(graph.rows.select("neighbour", "node"))
    min_node = F.min(F.least(build_rank_key("node"), build_rank_key("neighbour")))["id"]
    one_hop_minima = symmetric_edges.groupBy("neighbour").agg(min_node.alias("first"))
    candidates = skew_join(
        symmetric_edges,
        StagedTable(one_hop_minima, 2 * graph.count, 2 * graph.bytes_in_memory),
        "neighbour",
    )
    return candidates.groupBy("node").agg(
        F.min(build_rank_key("first"))["id"].alias("component")
    )

"""The exact top-k join matches brute force, and the learned index reaches high recall with few partitions probed."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpost.llm import router
from ledgerpost.llm.learned_partitions import (
    build_index,
    nearest_neighbours,
    recall_by_probes,
    search,
)
from ledgerpost.llm.queries import approximate_neighbours, top_inner_products
from ledgerpost.llm.vectors import (
    EUCLIDEAN,
    INNER_PRODUCT,
    BlockSizes,
    nearest_in_block,
)
from ledgerpost.llm.voronoi_join import build_query_groups, top_k_join
from tests.llm.corpus import (
    run_reference_query,
    make_embeddings,
    nearest_by_brute_force,
)
from tests.support import assert_same_rows, values

SMALL_BLOCKS = BlockSizes(queries=8, rows=40)

# Deliberately invalid vectors, a vector with a null id, and a duplicate row.
INVALID_VECTORS = [
    (10, None),
    (11, []),
    (12, [1.0, None]),
    (13, [nan, 1.0]),
    (14, [1.0, -inf]),
    (15, [1.0, 2.0, 3.0]),
]
EDGE_CASE_VECTORS = [
    *INVALID_VECTORS,
    (None, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [0.0, 0.0]),
    (3, [4.0, 4.0]),
    (3, [4.0, 4.0]),
]


def make_clustered_vectors(count, clusters=12, dim=8, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(0, 10, (clusters, dim))
    return centroids[rng.integers(clusters, size=count)] + rng.normal(
        0, 1, (count, dim)
    )


def assert_same_neighbours(actual_df, expected):
    assert sorted(actual_df.collect()) == [
        (*row[:3], pytest.approx(row[3], rel=1e-12)) for row in expected
    ]


@pytest.mark.parametrize("metric", [EUCLIDEAN, INNER_PRODUCT])
def test_join_is_exact_and_pruning_limits_replication(spark, metric):
    vectors = dict(enumerate(make_clustered_vectors(600).tolist()))
    embeddings_df = make_embeddings(spark, vectors, "double")
    queries_df = embeddings_df.where("vec_id % 7 = 0")

    expected = nearest_by_brute_force(
        vectors, range(0, 600, 7), 4, metric is INNER_PRODUCT
    )
    assert_same_neighbours(
        top_k_join(
            queries_df, embeddings_df, 4, metric, pivots=48, blocks=SMALL_BLOCKS
        ),
        expected,
    )
    row_counts = build_query_groups(
        queries_df, embeddings_df, 4, metric, pivots=48, group_queries=8
    ).row_counts
    assert len(row_counts) > 8 and row_counts.mean() < (
        0.4 if metric is EUCLIDEAN else 0.8
    ) * len(vectors)


def test_ties_and_duplicate_vectors_are_ordered_by_id(cramped):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: [2, 2, 2] if vec_id % 3 == 0 else rng.integers(-2, 3, 3).tolist()
        for vec_id in range(300, 0, -1)
    }
    embeddings_df = make_embeddings(cramped, vectors, "int")
    actual_df = top_k_join(
        embeddings_df.where("vec_id % 10 = 0"), embeddings_df, 5, blocks=SMALL_BLOCKS
    )
    assert sorted(actual_df.collect()) == nearest_by_brute_force(
        vectors, range(10, 301, 10), 5, highest_product=True
    )


def test_scores_are_exact_beyond_matmul_precision():
    vectors = np.array([[2**30, 1], [2**30, 3], [2**30, 2], [2**40, 0]])
    _, top_ids, scores = nearest_in_block(
        np.array([9]), np.array([[2**30, 1]]), np.arange(4), vectors, 2, INNER_PRODUCT
    )
    assert top_ids.tolist() == [3, 1] and scores.tolist() == [2**63 - 1, 2**60 + 3]

    vectors = np.array([[1e9, 3e-3], [1e9, 1e-3], [1e9, 2e-3]])
    _, top_ids, scores = nearest_in_block(
        np.array([9]), np.array([[1e9, 0.0]]), np.arange(3), vectors, 1, EUCLIDEAN
    )
    assert top_ids.tolist() == [1] and scores.tolist() == [1e-3]


def test_handles_invalid_vectors_duplicate_rows_and_column_name_collisions(spark):
    df = make_embeddings(spark, EDGE_CASE_VECTORS).withColumns(
        dict.fromkeys(["id", "vector", "cell", "score"], F.lit("x"))
    )
    assert sorted(nearest_neighbours(df, df).collect()) == [
        (1, 1, 3, 5.0),
        (3, 1, 1, 5.0),
    ]
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 0.0], 3: [4.0, 4.0]}
    assert sorted(top_k_join(df, df, 5).collect()) == nearest_by_brute_force(
        valid_vectors, valid_vectors, 5, True
    )


@pytest.mark.parametrize("find", [nearest_neighbours, top_k_join])
@pytest.mark.parametrize(("asked", "offered"), [(0, 0), (1, 1), (0, 3), (2, 0)])
def test_result_is_empty_without_queries_or_candidates(spark, find, asked, offered):
    queries_df, embeddings_df = (
        make_embeddings(spark, [(vec_id, [vec_id + 1.0]) for vec_id in range(count)])
        for count in (asked, offered)
    )
    actual_df = find(queries_df, embeddings_df, 3)
    assert actual_df.collect() == [] and actual_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_top_inner_products_match_reference_query(spark, large_tables):
    actual = top_inner_products(spark, large_tables).toArrow()
    assert len(actual)
    assert_same_rows(actual, run_reference_query(large_tables, "top_inner_products"))


def test_graph_cut_is_balanced_and_improves_on_initial_bisection():
    points = np.random.default_rng(2).normal(size=(1000, 16))
    neighbours = router.build_neighbour_graph(points, 10)
    initial_labels = router.bisect(points, 10)
    labels = router.balanced_cut(
        neighbours, initial_labels, 10, np.random.default_rng(0)
    )
    assert 90 <= np.bincount(labels).min() and np.bincount(labels).max() <= 111
    assert (labels[neighbours] != labels[:, None]).sum() < 0.95 * (
        initial_labels[neighbours] != initial_labels[:, None]
    ).sum()


def test_index_fitted_on_sample_covers_all_rows_and_needs_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(3000, clusters=40).tolist()))
    embeddings_df = make_embeddings(spark, vectors, "double")
    index = build_index(embeddings_df, partitions=16, sample_rows=1000)

    assert (
        values(index.rows, "id") == list(vectors)
        and index.sizes.max() < 2 * index.sizes.mean()
    )
    assert recall_by_probes(index, k=10)[2] >= 0.95
    queries_df = embeddings_df.where("vec_id % 100 = 0")
    expected = nearest_by_brute_force(vectors, range(0, 3000, 100), 10)
    actual_pairs = set(
        values(search(index, queries_df, 10, probes=3), "query_id", "vec_id")
    )
    assert len(
        actual_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    ) >= 0.95 * len(expected)
    assert_same_neighbours(
        search(index, queries_df, 10, probes=16, blocks=SMALL_BLOCKS), expected
    )
    assert search(index, queries_df, 500, probes=1).count() == 30 * 500


def test_identical_vectors_can_be_indexed(spark):
    embeddings_df = make_embeddings(
        spark, {vec_id: [1.0, 2.0] for vec_id in range(200)}
    )
    actual_df = nearest_neighbours(
        embeddings_df.where("vec_id = 1"), embeddings_df, k=3
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_approximate_neighbours_recall_on_full_table(spark, large_tables):
    vectors = dict(
        values(
            spark.read.parquet(f"{large_tables}/embeddings.parquet"),
            "vec_id",
            "embedding",
        )
    )
    expected = nearest_by_brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = approximate_neighbours(spark, large_tables).collect()

    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[vec_id])), rel=1e-12
        )

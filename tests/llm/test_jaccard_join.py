"""Test that PartEnum has no false negatives and that connected components match an all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerpost.llm import jaccard_join, part_enum, set_tiles
from ledgerpost.llm.jaccard_join import drop_near_duplicates, similarity_components
from ledgerpost.llm.part_enum import PartEnum, find_candidates
from ledgerpost.llm.queries import near_duplicate_groups
from ledgerpost.llm.shingles import iter_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    components_by_brute_force,
    make_documents,
    shingles,
    words,
)
from tests.support import assert_same_rows, values

SHORT_TEXTS = st.text("aAbé É\t\n\x0b\x00\x1c\xa0", max_size=40)
SCHEMES = [
    PartEnum(),
    PartEnum(90, 4, 2, 8, 2),
    PartEnum(50, 2, 1, 1, 3),
    PartEnum(100),
    PartEnum(60, 1, 0, 16),
]


def collect_components(spark, texts, **options):
    return sorted(
        similarity_components(make_documents(spark, texts), **options).collect()
    )


def apply_random_edits(rng, original_words, num_edits):
    edited_words = list(original_words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = words(rng, 1)[0]
    return " ".join(edited_words)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SHORT_TEXTS | st.none(), min_size=1, max_size=4), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    batch = pa.record_batch(
        {"doc": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    hashed = [
        set(hashes)
        for _, shingle_sets in iter_shingle_sets([batch], width)
        for hashes in shingle_sets
    ]
    reference = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


@pytest.mark.parametrize("scheme", SCHEMES)
@pytest.mark.parametrize("spread", [64, 58, 20])
def test_sets_at_threshold_share_enough_signatures(scheme, spread):
    """A small ``spread`` (feature bit width) skews the features into a few partitions, which is the worst case."""
    rng = np.random.default_rng(spread)
    for union_size in [*range(1, 200), 505, 512, 513, 600, 683, 2048, 2500]:
        features = rng.permutation(
            np.unique(rng.integers(2**spread, size=union_size, dtype=np.uint64))
        )
        overlap = -(-len(features) * scheme.percent // 100)
        split_index = rng.choice([overlap, (overlap + len(features)) // 2])
        pair = np.sort(features[:split_index]), np.sort(
            np.concatenate([features[:overlap], features[split_index:]])
        )
        left, right = (
            scheme.signatures(feature_set, (feature_set % 3).astype(np.uint16))
            for feature_set in pair
        )
        for signatures, other_signatures, feature_set in (left, right, pair[0]), (
            right,
            left,
            pair[1],
        ):
            assert np.isin(signatures, other_signatures).sum() > scheme.margin(
                len(feature_set) * scheme.percent // 100
            )


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = Random(1)
    boilerplate = words(rng, 60)
    docs_df = make_documents(
        spark, [" ".join(boilerplate + words(rng, 100)) for _ in range(200)]
    ).toDF("doc", "text")
    assert not find_candidates(docs_df, 5, PartEnum()).suspects.count


def test_matches_at_threshold_but_not_one_shingle_below(spark):
    rng = Random(2)
    first_words = words(rng, 104)
    second_words = words(rng, 104)
    texts = [
        " ".join(doc_words)
        for doc_words in (
            first_words,
            first_words[:79],
            second_words,
            second_words[:78],
        )
    ]
    assert collect_components(spark, texts) == [
        (0, 100, 0),
        (1, 75, 0),
        (2, 100, 2),
        (3, 74, 3),
    ]


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        " A\tb\nc  d ",
    ]
    assert collect_components(spark, texts) == components_by_brute_force(
        dict(enumerate(texts))
    )


def test_chain_star_and_dense_graphs_near_threshold_match_brute_force(
    cramped, monkeypatch
):
    monkeypatch.setattr(part_enum, "_DRAWN_DOCS", 30)
    monkeypatch.setattr(part_enum, "_SIGNATURES_IN_MEMORY", 5000)
    monkeypatch.setattr(set_tiles, "_SMALLEST_SIDE", 300)
    monkeypatch.setattr(set_tiles, "_LARGEST_SIDE", 900)
    monkeypatch.setattr(jaccard_join, "_PIVOT_GROWTH", 8)
    rng = Random(3)
    chain_words = words(rng, 400)
    centre_words = words(rng, 130)
    boilerplate = words(rng, 80)
    texts = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 13)]
    texts += [
        apply_random_edits(rng, centre_words, rng.randint(0, 5)) for _ in range(70)
    ]
    texts += [" ".join(boilerplate + words(rng, rng.randint(8, 30))) for _ in range(70)]
    rng.shuffle(texts)
    assert collect_components(cramped, texts) == components_by_brute_force(
        dict(enumerate(texts))
    )


def test_large_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def spy_links_to_pivots(members, *args):
        bucket_counts_df = members.rows.groupBy("bucket").agg(
            F.expr("count_if(is_pivot) * (count(*) - 1) AS pairs")
        )
        pair_counts.extend(values(bucket_counts_df, "pairs"))
        return set_tiles.links_to_pivots(members, *args)

    monkeypatch.setattr(jaccard_join, "links_to_pivots", spy_links_to_pivots)
    rng = Random(4)
    original_words = words(rng, 200)
    texts = [apply_random_edits(rng, original_words, i % 3) for i in range(900)]
    assert {
        component_id for _, _, component_id in collect_components(spark, texts)
    } == {0}
    assert sum(pair_counts) <= 3 * len(texts)


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    docs_df = make_documents(
        spark,
        ["same", "same", "same", "same", "other", None],
        ids=[None, 4, 4, 7, 8, 9],
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["doc", "leader", "component_id", "count", "row", "a.b"], F.lit("x")
        )
    )

    actual = values(similarity_components(docs_df), "doc_id", "component_id")
    assert actual == [(None, None), (4, 4), (4, 4), (7, 4), (8, 8), (9, 9)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and values(
        deduped_df, "doc_id", "row"
    ) == [(None, "x"), (4, "x"), (8, "x"), (9, "x")]


def test_id_with_multiple_texts_matches_on_each_non_empty_text(spark):
    docs_df = make_documents(
        spark, ["a", "b", "", "a", "b", "c", None, "c"], ids=[5, 5, 5, 1, 9, 6, 6, 7]
    )
    assert dict(values(similarity_components(docs_df), "doc_id", "component_id")) == {
        1: 1,
        5: 1,
        9: 1,
        6: 6,
        7: 6,
    }


def test_empty_input_returns_no_components(spark):
    assert collect_components(spark, []) == []


def test_near_duplicate_groups_match_reference_query(spark, sample_tables):
    actual = near_duplicate_groups(spark, sample_tables).toArrow()
    assert_same_rows(
        actual, run_reference_query(sample_tables, "near_duplicate_groups")
    )
    assert len(actual["component_id"].unique()) < len(actual)

"""Test that corpus mixing meets per-source targets using full copies plus a fixed-size Pareto sample."""

from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial
from itertools import cycle
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerpost.llm.mixing import (
    MixConfig,
    allocate_copies,
    weights_by_name,
    mix_corpus,
    cyclic_weights,
    allocate_source_targets,
)
from ledgerpost.llm.queries import TRAINING_MIX, source_mix
from ledgerpost.session import run_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import make_df, get_physical_plan, values

HALF_VOLUME_RECIPE = MixConfig(cyclic_weights(1), volume=0.5)


def make_corpus(spark, rows):
    return make_df(spark, "doc_id long, source string, text string", rows)


def compute_reference_targets(sizes, weights):
    targets, total_target = {}, 1.5 * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        per_weight = (total_target - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 2 * sizes[source]
            for source in unallocated
            if per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: per_weight * weights[source] for source in unallocated
        }
    return targets


def collect_allocated_targets(spark, sizes, config):
    sources_df = make_df(spark, "source string, source_size long", list(sizes.items()))
    return dict(values(allocate_source_targets(sources_df, config), "source", "target"))


@settings(database=None, deadline=None, max_examples=10)
@given(st.lists(st.lists(st.integers(0, 1000), max_size=6), min_size=10, max_size=10))
def test_targets_match_iterative_capping_and_redistribution(spark, cases):
    def assert_targets_match(counts):
        sources = ["", "B", "a", "Ａ", "😀", None]
        sizes = dict(zip(sources, counts))
        expected = compute_reference_targets(
            sizes, dict(zip(sources, [3, 1, 2, 3, 1, 2]))
        )
        assert collect_allocated_targets(
            spark, dict(reversed(sizes.items())), TRAINING_MIX
        ) == pytest.approx(expected)

    run_concurrently(
        spark, *(partial(assert_targets_match, counts) for counts in cases)
    )


def test_sources_without_positive_weight_get_zero_target(spark):
    config = MixConfig(weights_by_name({"a": 0.5, "c": -1}), most_copies=5)
    assert collect_allocated_targets(
        spark, {"a": 10, "b": 6, "c": 3, None: 1}, config
    ) == {"a": 20, "b": 0, "c": 0, None: 0}


def test_sample_size_is_independent_of_seed(cramped):
    docs_df = make_corpus(
        cramped, [(doc_id, "web", "one two") for doc_id in range(1000)]
    )
    configs = [replace(HALF_VOLUME_RECIPE, volume=1.3, seed=seed) for seed in (1, 2)]
    samples = [
        dict(values(allocate_copies(docs_df, config), "doc_id", "copies"))
        for config in configs
    ]
    assert [Counter(sample.values()) for sample in samples] == [
        {1: 700, 2: 300}
    ] * 2 and samples[0] != samples[1]


def test_inclusion_probability_is_proportional_to_size_within_size_class(spark):
    docs_df = make_corpus(
        spark,
        [(doc_id, "web", "w " * (8 + 3 * (doc_id % 2))) for doc_id in range(40_000)],
    )
    copies_by_size = dict(
        allocate_copies(docs_df, HALF_VOLUME_RECIPE)
        .groupBy("size")
        .sum("copies")
        .collect()
    )
    assert copies_by_size[11] / copies_by_size[8] == pytest.approx(11 / 8, rel=0.03)
    assert 8 * copies_by_size[8] + 11 * copies_by_size[11] == pytest.approx(
        0.5 * 20_000 * 19, rel=0.003
    )


def test_handles_edge_case_texts_null_sources_and_duplicate_rows(spark):
    rows = (
        [(doc_id, "a", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
        + [(None, None, "x y")] * 2
        + [(20, "b", None)]
    )
    allocations = allocate_copies(make_corpus(spark, rows), TRAINING_MIX).collect()

    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, _, text in rows
    )
    assert Counter((row.doc_id, row.size) for row in allocations) == expected_sizes
    assert all(0 <= row.copies <= 2 for row in allocations)
    assert {row[3:] for row in allocations if row.source != "a"} == {
        (4, 8.0, 2),
        (0, 0.0, 0),
    }


def test_mix_replicates_rows_with_colliding_columns_without_shuffling_text(spark):
    rng = Random(1)
    docs_df = make_corpus(
        spark,
        [
            (doc_id, rng.choice("aabc"), "w " * rng.randint(1, 99))
            for doc_id in range(300)
        ],
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["size", "copies", "row", "col", "a.b", "size_class"], F.lit("x"))
    )

    mixed_df = mix_corpus(docs_df, TRAINING_MIX)

    expected_copies = Counter(
        dict(
            values(
                allocate_copies(docs_df.repartition(5), TRAINING_MIX),
                "doc_id",
                "copies",
            )
        )
    )
    assert Counter(values(mixed_df, "doc_id")) == +expected_copies and set(
        mixed_df.collect()
    ) <= set(docs_df.collect())
    assert (
        mixed_df.columns == docs_df.columns
        and "hashpartitioning" not in get_physical_plan(mixed_df)
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        allocate_copies(make_corpus(spark, []), TRAINING_MIX).collect()
        == mix_corpus(make_corpus(spark, []), HALF_VOLUME_RECIPE).collect()
        == []
    )


def test_salted_join_gives_same_mix_for_many_sources_with_hot_key(spark, cramped):
    rng = Random(2)
    rows = [
        (
            doc_id,
            f"host{doc_id // 4}" if doc_id % 3 else "hot",
            "w " * rng.randint(1, 60),
        )
        for doc_id in range(9000)
    ]
    expected = allocate_copies(make_corpus(spark, rows), TRAINING_MIX).collect()

    mixed_df = mix_corpus(
        make_corpus(cramped, rows).withColumn("tags", F.expr("map('a', 1)")),
        TRAINING_MIX,
    )

    assert Counter(values(mixed_df, "doc_id")) == +Counter(
        {row.doc_id: row.copies for row in expected}
    )
    assert "Broadcast" not in get_physical_plan(
        mixed_df
    ) and "_salt" in get_physical_plan(mixed_df)
    sizes = {row.source: row.source_size for row in expected}
    targets = compute_reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2])))
    )
    assert {row.source: row.target for row in expected} == pytest.approx(targets)


def test_source_mix_meets_each_target_within_tolerance(spark, sample_tables):
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_tables).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = compute_reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2])))
    )
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[source], rel=0.05
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)

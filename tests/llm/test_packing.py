"""Test that sequence packing places every token exactly once and follows bounded-space best-fit bin packing."""

import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerpost.llm.packing import OpenBins, assemble_sequences, pack_documents
from ledgerpost.llm.queries import packed_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, token_ids
from tests.support import values


def best_fit_by_brute_force(lengths, capacity, max_open_bins):
    bins, next_bin_id = [], 0
    for length in lengths:
        if candidates := [
            open_bin for open_bin in bins if open_bin[1] + length <= capacity
        ]:
            bins.remove(
                selected_bin := max(candidates, key=lambda open_bin: open_bin[1])
            )
        else:
            if len(bins) == max_open_bins:
                bins.remove(max(bins, key=lambda open_bin: open_bin[1]))
            selected_bin = (next_bin_id, 0)
            next_bin_id = next_bin_id + 1
        if selected_bin[1] + length < capacity:
            bins.append((selected_bin[0], selected_bin[1] + length))
        yield selected_bin


def assert_gapless(pieces_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in values(
        pieces_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_bin_selection_matches_linear_scan(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    assert [bins.place(length) for length in lengths] == list(
        best_fit_by_brute_force(lengths, 12, max_open_bins)
    )


def test_closes_fullest_bin_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_item_length(length):
    with pytest.raises(ValueError, match="cannot go"):
        OpenBins(10, 2).place(length)


def test_splits_and_packs_edge_case_documents_without_token_loss(spark):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (62, 63, 64, 127))]
    packed_df = pack_documents(
        make_documents(spark, texts), capacity=64, open_bins=3, lane_docs=4
    ).cache()

    assert_gapless(packed_df, 64)
    rows = sorted(packed_df.collect())
    for doc_id, text in enumerate(texts):
        ids, pieces = token_ids(text, 2), [row for row in rows if row.doc_id == doc_id]
        assert [row.piece for row in pieces] == list(range(-(-len(ids) // 64)))
        assert all(row.length == 64 for row in pieces[1:]) and sum(
            row.length for row in pieces
        ) == len(ids)
        for row in pieces:
            assert row.ids == ids[row.start : row.start + row.length]
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *row.ids))

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[row.offset : row.offset + row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = make_documents(spark, ["a b", "a b", "c"], ids=[1, 1, None])
    colliding_df = docs_df.withColumns(
        dict.fromkeys(["length", "offset", "sequence_id", "ids"], F.lit("x"))
    )
    packed_df = pack_documents(colliding_df)
    assert (
        values(packed_df, "doc_id", "length") == [(None, 2), (1, 3), (1, 3)]
        and assert_gapless(packed_df, 1024) == 1
    )


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = make_documents(spark, [" a" * (i * 7 % 50) for i in range(60)])
    expected_df, actual_df = (
        pack_documents(df, 32, lane_docs=25, with_ids=False)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_sample_corpus_packs_with_low_padding_overhead(spark, sample_tables):
    packed_df = packed_pieces(spark, sample_tables).cache()
    assert (
        assert_gapless(packed_df, 1024)
        <= 1.025 * sum(values(packed_df, "length")) / 1024
    )

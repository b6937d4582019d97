"""Test that the token store round-trips all token IDs and writes files that other readers can split and prune."""

import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerpost.llm.queries import stored_tokens
from ledgerpost.llm.token_store import OrcLayout, read_token_store, write_token_store
from ledgerpost.session import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, token_ids
from tests.support import values

SMALL_STRIPES = OrcLayout(stripe_bytes=2**15, index_rows=1000)


def stored(spark, docs_df, store_dir, **options):
    write_token_store(docs_df, str(store_dir), **options)
    return read_token_store(spark, str(store_dir))


def count_scanned_rows(df):
    """Execute the query and return the number of rows output by the token file scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def even_ids(spark, tmp_path_factory):
    """Write a token store of 60,000 synthetic documents with even IDs and return its path."""
    store_dir = tmp_path_factory.mktemp("store")
    docs_df = spark.range(60_000).selectExpr(
        "2 * id AS doc_id", "repeat(concat(' ', hash(id) % 5000), 8) AS text"
    )
    write_token_store(docs_df, str(store_dir), layout=SMALL_STRIPES)
    return store_dir


def test_edge_case_texts_round_trip_in_doc_id_order(spark, tmp_path):
    doc_ids = [7, -3, 2**40, 0, 5, 4, 9, 1]
    store_df = stored(
        spark,
        make_documents(spark, EDGE_CASE_TEXTS, doc_ids),
        tmp_path / "a [b]",
        layout=OrcLayout(shard_docs=3),
    )

    sorted_docs = [
        (doc_id, token_ids(text, 0))
        for doc_id, text in sorted(zip(doc_ids, EDGE_CASE_TEXTS))
    ]
    starts = accumulate((len(tokens) for _, tokens in sorted_docs), initial=0)
    expected = [
        (doc_id, start, len(tokens), tokens)
        for (doc_id, tokens), start in zip(sorted_docs, starts)
    ]
    assert sorted(store_df.collect()) == expected
    files = sorted((tmp_path / "a [b]/tokens").glob("*.orc"))
    assert len(files) == 3
    assert [
        (row["doc_id"], row["ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ] == sorted_docs


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, tmp_path):
    docs_df = make_documents(spark, ["a b", "a b", "c"], ids=[1, 1, None])
    store_df = stored(
        spark,
        docs_df.withColumns(dict.fromkeys(["ids", "shard", "start"], F.lit("x"))),
        tmp_path,
        end_id=9,
    )
    assert values(store_df, "doc_id", "start", "n_tokens") == [
        (None, 0, 2),
        (1, 2, 3),
        (1, 5, 3),
    ]
    assert {ids[-1] for ids in values(store_df, "ids")} == {9}


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert stored(spark, make_documents(spark, []), tmp_path).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(make_documents(spark, ["a"]), str(tmp_path))


def test_orc_files_are_split_across_tasks_by_stripe(spark, even_ids):
    files = [orc.ORCFile(file) for file in (even_ids / "tokens").glob("*.orc")]
    assert all(
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
        for file in files
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        rows_per_partition = values(
            read_token_store(spark, str(even_ids))
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    assert len(rows_per_partition) > len(files) and sum(rows_per_partition) == 60_000


def test_indexes_and_bloom_filters_prune_row_groups(spark, even_ids):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        store_df = read_token_store(spark, str(even_ids))
        matched_df = store_df.where("doc_id = 50000")
        assert matched_df.count() == 1 and 1 <= count_scanned_rows(matched_df) <= 1000
        # These IDs fall within the min/max ranges of five row groups, so only Bloom filters can prune them.
        # Allow for one false positive.
        assert (
            count_scanned_rows(
                store_df.where("doc_id IN (10001, 30001, 50001, 70001, 90001)")
            )
            <= 1000
        )


def test_stored_token_checksums_match_reference(spark, sample_tables):
    docs = values(
        spark.read.parquet(f"{sample_tables}/documents.parquet"), "doc_id", "text"
    )
    expected, start = [], 0
    for doc_id, text in docs:
        ids = token_ids(text, 0)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert sorted(stored_tokens(spark, sample_tables).collect()) == expected

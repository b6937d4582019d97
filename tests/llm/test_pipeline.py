"""Test that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter
from random import Random

import corpus_pipeline
from ledgerpost.workspace import stage
from tests.llm.corpus import token_ids, words
from tests.support import make_df, values

# The score column deliberately collides with a column name that the stages use internally.
DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def make_synthetic_documents():
    """Build 60 clean documents in two synthetic languages, plus duplicates and texts with no language (IDs 100+)."""
    rng = Random(1)
    alphabets = {"north": "aeknrst", "south": "bdilmou"}
    rows = []
    for doc_id in range(60):
        language = rng.choice(list(alphabets))
        text = " ".join(
            words(rng, 900 if doc_id == 7 else rng.randint(60, 90), alphabets[language])
        )
        rows.append(
            (
                doc_id,
                text,
                None if doc_id == 8 else language,
                ["a", "b", None][doc_id % 3],
                len(text),
                "x",
            )
        )
    texts_to_drop = [
        rows[1][1],
        rows[2][1].upper(),
        rows[3][1] + " more",
        None,
        "",
        "123 456",
    ]
    return (
        rows
        + [rows[4]]
        + [
            (doc_id, text, None, "a", None, None)
            for doc_id, text in enumerate(texts_to_drop, 100)
        ]
    )


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    rows = make_synthetic_documents()
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = [docs_df]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], str(tmp_path))).rows)
    _, filtered_df, deduped_df, mixed_df, packed_df = results

    assert filtered_df.dtypes == deduped_df.dtypes == mixed_df.dtypes == docs_df.dtypes
    assert values(filtered_df, "doc_id") == sorted([*range(60), 4, 100, 101, 102])
    assert values(deduped_df, "doc_id") == list(range(60))
    copies = Counter(values(mixed_df, "doc_id"))
    assert {copies[doc_id] for doc_id in range(0, 60, 3)} == {2} and {
        copies[doc_id] for doc_id in range(1, 60, 3)
    } == {0, 1}
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: count * len(token_ids(rows[doc_id][1], 2))
        for doc_id, count in copies.items()
    }
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        packed_df.collect()
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

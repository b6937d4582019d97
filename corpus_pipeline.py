"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py <tables> <output>``.

Each stage consumes the previous stage's output. Results are materialized to shared storage and read back,
so losing an executor only requires recomputing some tasks of a single stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerpost.filesystem import read_parquet
from ledgerpost.llm.jaccard_join import drop_near_duplicates
from ledgerpost.llm.language_id import drop_ambiguous_docs
from ledgerpost.llm.mixing import mix_corpus
from ledgerpost.llm.packing import pack_documents
from ledgerpost.llm.queries import TRAINING_MIX, train_language_model_with_holdout
from ledgerpost.session import build_session
from ledgerpost.workspace import stage


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language the classifier cannot identify."""
    return drop_ambiguous_docs(docs, train_language_model_with_holdout(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.75 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so that every source approaches its target share of words."""
    return mix_corpus(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 1,024-token sequence."""
    return pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("language_id", filter_by_language),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_parquet(spark, None, f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir)).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)

"""Queries that run each corpus operator with production settings on a full table from a directory of Parquet tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpost.filesystem import read_parquet
from ledgerpost.llm import language_id, main_text, mixing, token_store, warc
from ledgerpost.llm.batches import flatten_lists
from ledgerpost.llm.chat_repair import repair_conversations
from ledgerpost.llm.jaccard_join import similarity_components
from ledgerpost.llm.learned_partitions import nearest_neighbours
from ledgerpost.llm.packing import pack_documents
from ledgerpost.llm.tokens import checksums
from ledgerpost.llm.vectors import is_finite
from ledgerpost.llm.voronoi_join import top_k_join
from ledgerpost.workspace import create_scratch_folder

TRAINING_MIX = mixing.MixConfig(
    weights=mixing.cyclic_weights(3, 1, 2), volume=1.5, most_copies=2
)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest ``embeddings`` by Euclidean distance for each vector whose id is divisible by 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 100 = 0"), embeddings, k=10)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair ``conversations`` into valid turn sequences and render them as ChatML, with the spans to train on."""
    return repair_conversations(_read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents`` into 1,024-token sequences and return each piece's position and token id checksum."""
    return pack_documents(
        _read_table(spark, data_dir, "documents"),
        capacity=1024,
        end_id=2,
        with_ids=False,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``documents`` into connected components at a Jaccard similarity threshold of 0.75 over 5-word shingles."""
    return similarity_components(_read_table(spark, data_dir, "documents"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise ``embeddings`` to steps of 1/256 and find the top 5 inner products for each id divisible by 50."""
    quantised_col = F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double"))
    ).alias("embedding")
    quantised_df = (
        _read_table(spark, data_dir, "embeddings")
        .where(is_finite("embedding"))
        .select("vec_id", quantised_col)
    )
    return top_k_join(quantised_df.where("vec_id % 50 = 0"), quantised_df, k=5)


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``documents`` to a token store and read back each document's offset, length and checksum.

    If ``out_dir`` is omitted, the store is temporary and lasts until the application ends.
    """

    def replace_ids_with_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", checksums(*flatten_lists(batch["ids"]))
            )

    store_dir = out_dir or create_scratch_folder(spark)
    token_store.write_token_store(
        _read_table(spark, data_dir, "documents"), store_dir, end_id=0
    )
    tokens_df = token_store.read_token_store(spark, store_dir)
    return tokens_df.mapInArrow(
        replace_ids_with_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all ``pages``, along with its length in code points."""
    tree = main_text.train_block_tree(main_text.load_labelled_pages(spark))
    extracted_df = main_text.extract_main_text(
        _read_table(spark, data_dir, "pages"), tree
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents``. The 20% excluded from training are flagged as ``held_out``."""
    documents = _read_table(spark, data_dir, "documents")
    predictions_df = language_id.identify_languages(
        documents.select("doc_id", "text"), train_language_model_with_holdout(documents)
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words (``taken``) that each row of ``documents`` contributes to ``TRAINING_MIX``."""
    allocated_df = mixing.allocate_copies(
        _read_table(spark, data_dir, "documents"), TRAINING_MIX
    )
    return allocated_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to deduplicated WARC archives and read back each page's record metadata.

    If ``out_dir`` is omitted, the archives are temporary and last until the application ends.
    """
    archive_dir = out_dir or create_scratch_folder(spark)
    pages = _read_table(spark, data_dir, "pages")
    warc.write_archives(
        pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")),
        archive_dir,
    )
    records = warc.resolve_revisits(warc.read_records(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def train_language_model_with_holdout(
    documents: DataFrame,
) -> language_id.LanguageModel | None:
    """Train a language identification model, excluding the 20% holdout set."""
    return language_id.train_language_model(documents.where(~_is_held_out()))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, None, f"{data_dir}/{table_name}.parquet")

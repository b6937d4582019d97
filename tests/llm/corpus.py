"""Builders for small synthetic corpora and reference implementations of the corpus operators."""

import os
import re
from functools import cache
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import numpy as np
from tokenizers import Tokenizer

from ledgerpost.definitions import load_sql_definition
from tests.support import make_df, find_connected_sets

# Edge cases: no words, unusual whitespace, multibyte characters, a very long word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  we'll 'tis\n\n\nnext  wide space　 \x0b\x1c\x00 end  ",
    "naïve 東京 😀👩‍👩‍👧 ١٢٣ 3.14 x=y's",
    "z" * 5000,
    " ".join(f"w{i % 997}" for i in range(20_000)),
]


def make_documents(spark, texts, ids=None):
    """Build a documents DataFrame, with IDs starting at 0 unless ``ids`` is given."""
    return make_df(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    )


def make_embeddings(spark, vectors, element_type="float"):
    """Build an embeddings DataFrame from an ID-to-vector dict or a list of ``(id, vector)`` pairs."""
    pairs = vectors.items() if isinstance(vectors, dict) else vectors
    return make_df(spark, f"vec_id long, embedding array<{element_type}>", pairs)


def words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def vocabulary_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(vocabulary_path(name))


def token_ids(text, end_id):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    lowercase_words = [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in split_words(text)
    ]
    starts = range(max(len(lowercase_words) - width + 1, bool(lowercase_words)))
    return {tuple(lowercase_words[start : start + width]) for start in starts}


def components_by_brute_force(texts: dict, threshold_percent=75, width=5):
    """Return each document's ID, shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    similar_pairs = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    component_ids = {
        doc_id: min(group)
        for group in find_connected_sets(similar_pairs)
        for doc_id in group
    }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids.get(doc_id, doc_id))
        for doc_id in texts
    )


def nearest_by_brute_force(vectors: dict, query_ids, k, highest_product=False):
    """Return the top-k neighbours by Euclidean distance or inner product as ``(query_id, rank, vec_id, score)``."""
    neighbours = []
    for query_id in sorted(query_ids):
        candidates = {
            vec_id: np.array(vec)
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        }
        if highest_product:
            scored = sorted(
                (-(vec @ vectors[query_id]).item(), vec_id)
                for vec_id, vec in candidates.items()
            )
        else:
            scored = sorted(
                (np.linalg.norm(vec - vectors[query_id]), vec_id)
                for vec_id, vec in candidates.items()
            )
        sign = -1 if highest_product else 1
        neighbours += [
            (query_id, rank, vec_id, sign * score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def run_reference_query(data_dir, name):
    """Run the named query's SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return conn.sql(load_sql_definition(name)).to_arrow_table()

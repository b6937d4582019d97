"""Convert texts to sets of word shingles, represented as sorted 64-bit hashes."""

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerpost.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    positions_in_runs,
    run_starts,
    flatten_utf8,
)
from ledgerpost.llm.hashing import GOLDEN_GAMMA, mix64

# Small enough for a chunk's arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**18


def shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return the shingle hashes (``features``) and their SHA-256 ``digest`` for each row of ``texts(doc, text)``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in iter_shingle_sets(batches, shingle_size):
            features = to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(hashes) for hashes in sets]),
            )
            digests = [sha256(hashes).digest() for hashes in sets]
            yield pa.record_batch(
                {"doc": doc_ids, "features": features, "digest": digests}
            )

    return texts.mapInArrow(
        hash_batches, "doc long, features array<long>, digest binary"
    )


def iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield the ``doc`` column and the shingle set of each ``text``, one chunk of rows at a time.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A shingle is ``shingle_size``
    consecutive words. A shorter text produces a single shingle, and a text with no words an empty set.
    """
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        word_hashes, offsets = _hash_words(*flatten_utf8(chunk["text"]))
        # Zero-pad each text so that a short text still produces one full shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size), 0)
        shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for i in range(shingle_size):
            shingles *= GOLDEN_GAMMA
            shingles += padded[i : i + len(shingles)]
        shingles = mix64(shingles)

        starts, word_counts = offsets[:-1] + shingle_size * np.arange(
            len(chunk)
        ), np.diff(offsets)
        stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
        )
        yield chunk["doc"], [
            features[run_starts(features)] for features in sorted_shingles
        ]


def _hash_words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    non_space = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = non_space[1:] != non_space[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(non_space & is_boundary[:-1])
    stops = np.flatnonzero(non_space & is_boundary[1:]) + 1

    lowercased = np.zeros(len(data) + 8, np.uint8)
    lowercased[:-8] = data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    uint64_windows = np.ndarray(len(data), "<u8", lowercased, strides=1)

    # Read each word eight bytes at a time; the shift discards bytes past the end of the word.
    read_counts = (stops - starts + 7) >> 3
    read_offsets = np.repeat(starts, read_counts) + 8 * positions_in_runs(read_counts)
    bytes_left = (np.repeat(stops, read_counts) - read_offsets).astype(np.uint64)
    hashes = mix64(
        (uint64_windows[read_offsets] << 64 - 8 * np.minimum(bytes_left, 8))
        + bytes_left * GOLDEN_GAMMA
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return np.diff(prefix_sums[lengths_to_offsets(read_counts)]), np.searchsorted(
        starts, text_offsets
    )

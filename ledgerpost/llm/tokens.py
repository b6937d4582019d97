"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from ledgerpost.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    flatten_lists,
    flatten_utf8,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CHUNK_BYTES = 5 * 2**20
_CACHE_BYTES = 20 * 2**20
_WORDS_PER_CALL = 512

# Lead bytes of the multi-byte UTF-8 sequences that can encode whitespace.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file so executors need no local copy. The default is read from ``$TOKENIZER_DIR``."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocab_path.read_bytes())


def encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: bytes, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk with its flattened token ids and row offsets, appending ``end_id`` to every ``text``."""
    encoder = Encoder(vocabulary)
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        yield chunk, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each token id sequence, serialized as little-endian unsigned 32-bit integers."""
    ids_le = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids_le[start:stop]) for start, stop in zip(offsets, offsets[1:])],
        pa.int64(),
    )


class Encoder:
    """A tokenizer with a per-word cache that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level tokens never span the boundaries found by ``_word_starts``, so words can be encoded
    independently and their ids concatenated. Other vocabularies, and batches whose text contains a
    special token, fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: bytes) -> None:
        # Each task has one core, so the library's thread pool would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and tokenizer.normalizer is None
        )
        self._by_words = (
            is_byte_level
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        token_to_id = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. Nulls are treated as empty strings."""
        if not self._by_words or any(
            pc.match_substring(texts, special).true_count for special in self._specials
        ):
            ids_per_text = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )

        data, text_offsets = flatten_utf8(texts)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        cache_indices = self._entries_of(
            pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        )
        ids, id_offsets = flatten_lists(self._known_ids.take(cache_indices))
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _entries_of(self, words: pa.Array) -> pa.Array:
        """Return the cache index of each word, encoding and caching any new words first."""
        if self._known_words.nbytes > _CACHE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            retained = np.arange(len(self._known_words) // 2)
            self._known_words, self._known_ids = self._known_words.take(
                retained
            ), self._known_ids.take(retained)
        num_cached = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        if new_words := dict_array.dictionary[num_cached:]:
            word_batches = batched(
                new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
            ids = np.concatenate(
                [self._ids(batch, is_pretokenized=True) for batch in word_batches]
            )
            id_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_utf8(new_words)[1]
            )
            self._known_words = dict_array.dictionary
            self._known_ids = pa.concat_arrays(
                [self._known_ids, to_list_array(ids, id_offsets)]
            )
        return dict_array.indices[num_cached:]

    def _ids(self, text: str | tuple[str, ...], **options: bool) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False, **options
        )
        return np.array(encoding.ids, np.int32)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where byte-level tokenizers always split, regardless of context.

    Splits occur before a space followed by non-whitespace, between an ASCII letter and a following
    ASCII non-letter, and after a line feed with no whitespace on either side.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    non_space = data > ord(" ")
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        non_space &= data != lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[2:-1] |= (
        non_space[:-2] & (data[:-2] < 0x80) & (data[1:-1] == ord("\n")) & non_space[2:]
    )
    return is_boundary

"""Word-by-word encoding produces the same token ids as the reference tokenizer."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpost.llm import tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenizer, vocabulary_path

# Fragments that the pre-tokenization rules treat specially, to be concatenated in any order.
FRAGMENTS = [
    *" \n\r\t\x0b\x1f\x7f\x85\xa0   　'.,@[`{é©東😀0",
    "'s",
    "'ll",
    "the",
    "A",
    "z",
    "  ",
]


def load_encoder(name="byte_bpe_50k.json"):
    return tokens.Encoder(Path(vocabulary_path(name)).read_bytes())


def assert_same_ids(encoder, texts, name="byte_bpe_50k.json"):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.fixture(scope="module")
def shared_encoder():
    return load_encoder()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
        max_size=4,
    )
)
def test_matches_tokenizer_on_arbitrary_text(shared_encoder, texts):
    assert_same_ids(shared_encoder, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None], ["before <|endoftext|>after", ""]]
)
def test_edge_cases_and_special_tokens_across_vocabularies(name, texts):
    assert_same_ids(load_encoder(name), texts, name)


def test_ids_stay_correct_when_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    encoder = load_encoder()
    for i in range(6):
        assert_same_ids(encoder, [f"the word{i} again and {i} more"])

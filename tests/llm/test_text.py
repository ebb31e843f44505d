"""Tests that word and shingle hashes match the plain text, and token ids match the tokenizer."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    shingles,
    token_ids,
    tokenizer_file,
)
from wardledger.llm import tokens
from wardledger.llm.text import Words, iter_chunk_slices
from wardledger.llm.tokens import Encoder

TEXT_FRAGMENTS = [
    *"aAbéÉ字1.,'\x00\x1c \t\n\v\r\x85\xa0\u2003\u3000’",
    "'s",
    "'ll",
    "  ",
    "abcdefgh",
]
texts_strategy = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
    min_size=1,
)


@given(texts_strategy, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingle_overlap_matches_plain_shingles(texts, size):
    hashed_shingles = [
        set(hashes.tolist()) for hashes in Words.of(pa.array(texts)).shingle_sets(size)
    ]
    plain_shingles = [shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed_shingles for b in hashed_shingles] == [
        len(a & b) for a in plain_shingles for b in plain_shingles
    ]


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 41)
    ]
    assert len(set(Words.of(pa.array(words)).hashes)) == len(words)


def test_chunks_cover_sliced_array_in_order():
    texts = pa.array(["x" * size for size in (5, 0, 900, 3, 2000, 0, 1)])[1:]
    chunks = list(iter_chunk_slices(texts, 500))
    assert len(chunks) > 1
    assert [
        text for chunk in chunks for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), 7)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_encoder(request):
    return request.param, Encoder(tokenizer_file(request.param).read_text())


@given(
    texts=texts_strategy | st.lists(st.text(st.characters(codec="utf-8")), min_size=1)
)
@settings(deadline=None, max_examples=400)
def test_splitting_at_word_boundaries_preserves_token_ids(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_texts(encoder, texts) == [token_ids(text, 7, name) for text in texts]


def test_token_ids_are_correct_after_cache_overflow(named_encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100)
    name, encoder = named_encoder
    for text in [generate_text(1, 300), *EDGE_CASE_TEXTS[1:], generate_text(1, 300)]:
        assert encode_texts(encoder, [text]) == [token_ids(text, 7, name)]


def test_trailing_whitespace_is_encoded_regardless_of_next_text(named_encoder):
    name, encoder = named_encoder
    texts = ["", "\n\n", "a", "b  ", "", "c\n\n", "d", ""]
    assert encode_texts(encoder, texts) == [token_ids(text, 7, name) for text in texts]

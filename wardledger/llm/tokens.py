"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import codecs
import hashlib
import json
import os
import struct
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardledger.llm.tasks import Batches
from wardledger.llm.text import iter_chunk_slices, unflatten_bytes, flatten_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 2**21
MEMO_BYTES = 48 * 2**20

_CACHE_ENTRY_BYTES = 120
# Common whitespace bytes, and every byte that can start a UTF-8 whitespace character.
_WHITESPACE_BYTES = b" \t\n\r"
_POSSIBLE_WHITESPACE_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


def _build_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs at which the byte-level pre-tokenizer always splits.

    The index is the pair as a little-endian uint16. Flag 1 marks a split before the first byte,
    and flag 2 a split between the two bytes.
    """
    table = np.zeros((256, 256), np.uint8)
    non_whitespace = [
        byte for byte in range(256) if byte not in _POSSIBLE_WHITESPACE_BYTES
    ]
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    non_letters = [byte for byte in range(128) if not chr(byte).isalpha()]
    table[np.ix_(non_whitespace, list(_WHITESPACE_BYTES))] = 3
    table[non_whitespace, ord(" ")] = 1
    table[np.ix_(non_letters, letters)] = 2
    return table.ravel()


def _build_byte_alphabet() -> str:
    """Build the byte-to-character mapping of a byte-level vocabulary.

    Printable non-whitespace bytes map to themselves, and the rest to code points from 256 up.
    """
    placeholders = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and not c.isspace() else next(placeholders)
        for c in latin1_chars
    )


_SPLIT_TABLE = _build_split_table()
_BYTE_ALPHABET = _build_byte_alphabet()


class Encoder:
    """Caching encoder equivalent to tokenizing each full text without adding special tokens.

    A byte-level tokenizer never merges across words, so texts are split at word boundaries and only
    fragments missing from this process's cache are tokenized. Texts are not split for other
    tokenizers, or when they contain one of the tokenizer's added tokens.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_between_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._cuts(texts, data, text_offsets)
        fragments = unflatten_bytes(data, split_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.insert(
            ids.view(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        if self._cuts_between_words and len(data) > 1:
            split_flags = _SPLIT_TABLE[
                np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            ]
            # Ignore byte pairs that span two texts.
            split_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
            is_split[:-2] = (split_flags & 1).view(bool)
            is_split[1:-1] |= split_flags > 1
            for token in self._added_tokens:
                if token.encode()[0] in data:
                    for text_idx in np.flatnonzero(pc.match_substring(texts, token)):
                        is_split[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids packed into one binary value."""
        if self._memo_bytes > MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        get_cached = self._memo.get
        fragments = unique_fragments.to_numpy(zero_copy_only=False)
        return pa.array(
            [get_cached(frag) or self._learn(frag) for frag in fragments],
            pa.large_binary(),
        )

    def _learn(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if self._cuts_between_words and text.removeprefix(" ").isalpha():
            # A single word can skip the pre-tokenizer, which would dominate the runtime.
            byte_level_text, _ = codecs.charmap_decode(
                fragment, "strict", _BYTE_ALPHABET
            )
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = self._memo[fragment] = struct.pack(f"<{len(ids)}I", *ids)
        self._memo_bytes += len(fragment) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


_encoder_cache: dict[str, Encoder] = {}


class SharedTokenizer:
    """A tokenizer file that is read once on the driver and broadcast to the executors.

    The path defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
        self._digest = hashlib.sha256(tokenizer_json).hexdigest()
        self._definition = spark.sparkContext.broadcast(tokenizer_json.decode())

    def encode_documents(
        self, batches: Batches, end_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokenize ``(doc_id, text)`` batches on an executor.

        Yields document ids, token ids and offsets in input order.
        """
        if self._digest not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self._digest] = Encoder(self._definition.value)
        encoder = _encoder_cache[self._digest]
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                doc_ids = batch["doc_id"][chunk].to_numpy().copy()
                yield doc_ids, *encoder.encode(batch["text"][chunk], end_id)

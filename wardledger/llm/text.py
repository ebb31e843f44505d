"""Vectorized word splitting and shingling of texts into NumPy arrays of 64-bit hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, make_valid_utf8

CHUNK_BYTES = 2**19
# Added to each text's length to cap the number of texts per chunk.
TEXT_OVERHEAD_BYTES = 128

_SPACE = ord(" ")
_WHITE_SPACE = " \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_normalization_table(separators: str) -> bytes:
    replacements = ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(), replacements.encode()
    )


# Translation tables for splitting text into words. Both lowercase ASCII letters.
WHITESPACE_SPLIT_TABLE = _build_normalization_table(_WHITE_SPACE)
PUNCTUATION_SPLIT_TABLE = _build_normalization_table(_WHITE_SPACE + punctuation)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, filling nulls with an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id. Null text becomes empty."""
    valid_df = documents.filter(isnotnull("doc_id"))
    return valid_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``chunk_bytes`` per slice, to limit memory use."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy() + TEXT_OVERHEAD_BYTES, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = (
            int(np.searchsorted(ends, (ends[start - 1] if start else 0) + chunk_bytes))
            + 1
        )
        yield slice(start, min(stop, len(texts)))
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` consecutive words, in order."""
    num_shingles = max(len(word_hashes) - size + 1, 0)
    combined = word_hashes[:num_shingles].copy()
    for offset in range(1, size):
        combined *= _HASH_MULTIPLIER
        combined += word_hashes[offset : offset + num_shingles]
    return mix64(combined)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort ascending and deduplicate; several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


@dataclass(frozen=True)
class Words:
    """Flattened word hashes and lengths. Text ``n`` spans ``bounds[n]:bounds[n + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        data, offsets = flatten_bytes(texts)
        normalized = (
            np.insert(data, offsets[:-1], _SPACE).tobytes().translate(split_table)
            + b" " * 8
        )
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        text_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(_hash_spans(normalized, starts, lengths), lengths, text_offsets)

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def shingle_sets(self, size: int) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text.

        A text with fewer than ``size`` words has a single shingle, or none if it has no words.
        """
        shingles = shingle_hashes(self.hashes, size)
        offsets = self.bounds.tolist()
        for start, stop in zip(offsets, offsets[1:]):
            if stop - start >= size:
                yield sorted_unique(shingles[start : stop - size + 1])
            else:
                yield shingle_hashes(self.hashes[start:stop], max(stop - start, 1))


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans 8 bytes at a time. ``data`` must end with 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        value = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(value + remaining.view(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        run_idx, positions = expand_run_lengths(tail_counts)
        span_idx = long_spans[run_idx]
        tail_offsets = 8 * positions + 8
        tail_hashes = hash_blocks(
            starts[span_idx] + tail_offsets, lengths[span_idx] - tail_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes

"""Sliding-window SimHash fingerprints and Hamming radius search."""

import numpy as np

from wardledger.llm.text import lengths_to_offsets, expand_run_lengths

NUM_BLOCKS = 4
MAX_STRIDE = 16

_BLOCK_VALUES = 2**16
_BLOCK_OFFSETS = np.arange(NUM_BLOCKS) * _BLOCK_VALUES


class RollingSimHash:
    """Per-bit prefix sums over a sequence of 64-bit feature hashes.

    Computing the SimHash (Charikar, 2002) of a window takes one subtraction, regardless of size.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        counter_dtype = np.min_scalar_type(max_window_size)
        bits = (
            np.unpackbits(features.view(np.uint8))
            .astype(counter_dtype, copy=False)
            .reshape(-1, 64)
        )
        # Pack several counters into each 64-bit word. Overflow carries into adjacent counters, but
        # cancels out on subtraction as long as a window's counts fit in the counter dtype.
        packed = bits.view(np.uint64)
        self._running = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._running[1:])
        self._counter = counter_dtype

    def fingerprints(self, window_size: int, stride: int = 1) -> np.ndarray:
        """Return the SimHash (per-bit majority) of each window, advancing by ``stride``."""
        counts = (
            self._running[window_size::stride] - self._running[:-window_size:stride]
        )
        return np.packbits(counts.view(self._counter) > window_size // 2).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one block.
    Each block is indexed under every value within that distance, so four lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // NUM_BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        counts = np.bincount(keys, minlength=NUM_BLOCKS * _BLOCK_VALUES)
        self._fingerprints = fingerprints
        self._radius = radius
        self._entries = (np.argsort(keys) // (NUM_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._bounds = lengths_to_offsets(counts).astype(np.int32)
        self._is_used = counts > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of pairs within the radius. Pairs may repeat."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self._is_used.take(keys))
        starts = self._bounds[keys[hits]]
        stops = self._bounds[keys[hits] + 1]
        hit_idx, positions = expand_run_lengths(stops - starts)
        query_idx = hits[hit_idx] // NUM_BLOCKS
        entry_idx = self._entries[starts[hit_idx] + positions]
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        return query_idx[is_match], entry_idx[is_match]


def choose_window_shape(num_features: int) -> tuple[int, int]:
    """Return the largest quantized window size that fits at any alignment, and its stride."""
    for size in range(num_features, 0, -1):
        step = 2 ** max(size.bit_length() - 3, 0)
        stride = min(step, MAX_STRIDE)
        if size % step == 0 and size + stride - 1 <= num_features:
            return size, stride
    raise ValueError("an item needs at least one feature")


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS) + _BLOCK_OFFSETS
    ).ravel()

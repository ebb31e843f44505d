"""Circulant MinHash signatures (Li and Li, 2022) and LSH banding."""

from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardledger.llm.text import mix64

POSITIONS = 2**20
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash that derives all signature coordinates from two permutations.

    The first permutation randomizes a set's positions. Coordinate ``k`` is the minimum over those
    positions of the second permutation, circularly shifted by ``k``. A shingle's values for all
    coordinates are therefore contiguous in memory, and no per-coordinate hashing is needed.

    Two sets with Jaccard similarity ``s`` share no band with probability
    ``(1 - s ** rows) ** bands``. With the defaults, this is 6e-5 at 0.8 and 3e-7 at 0.85.
    """

    bands: int = 32
    rows: int = 6
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of length ``bands * rows`` for a set of shingle hashes."""
        initial_perm, shifts = permutations(self.seed, self.bands * self.rows)
        positions = initial_perm[(shingles % POSITIONS).astype(np.intp)]
        min_hashes = np.full(shifts.shape[1], POSITIONS, np.uint32)
        for start in range(0, len(positions), SHINGLES_PER_STEP):
            values = shifts[positions[start : start + SHINGLES_PER_STEP]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key per band of each signature. Keys differ across bands."""
        banded = signatures.reshape(-1, self.bands, self.rows).astype(np.uint64)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)


@cache
def permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and the circulant one's values per position and shift."""
    rng = np.random.RandomState(seed)
    initial_perm, circulant_perm = (
        rng.permutation(POSITIONS).astype(np.uint32) for _ in range(2)
    )
    wrapped = np.concatenate([circulant_perm[1:], circulant_perm[:coordinates]])
    return initial_perm, sliding_window_view(wrapped, coordinates)

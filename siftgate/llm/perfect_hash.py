"""A minimal perfect hash function that maps n known keys to the indices 0 to n - 1, using about 3.3 bits per key.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Each level is a bit array
with one bit set for every key that hashes without a collision; colliding keys fall through to the next level. A key's
index is the rank of its bit, that is, the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash over 128-bit hashed keys, passed as the rows of an (n, 2) uint64 array."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes):
        self.level_sizes = level_sizes
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        popcounts = np.bitwise_count(self._words)
        self._set_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for `keys`, which must be distinct."""
        levels = []
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _places(keys, len(levels), size).astype(np.intp)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(is_unique)
            keys = keys[~is_unique[positions]]
        bits = b"".join(np.packbits(level, bitorder="little") for level in levels)
        return cls([len(level) for level in levels], bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. Unknown keys map to an arbitrary index or -1."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word_indices, bit_offsets = np.divmod(
                level_start + _places(keys[pending], level, size), 64
            )
            is_set = self._words[word_indices] >> bit_offsets & 1 == 1
            word_indices = word_indices[is_set]
            bit_offsets = bit_offsets[is_set]
            indices[pending[is_set]] = self._set_before[
                word_indices
            ] + np.bitwise_count(self._words[word_indices] & (1 << bit_offsets) - 1)
            pending = pending[~is_set]
            level_start += size
        return indices


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return _mix64(_mix64(keys[:, 0] + level) ^ keys[:, 1]) % size


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31

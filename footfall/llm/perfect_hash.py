"""A minimal perfect hash function over digests (Limasset, Rizk, Chikhi and Peterlongo 2017)."""

import math
from dataclasses import dataclass

import numpy as np

from footfall.llm.hashing import mix

# Bits allocated per remaining key at each level. Total space is about 3.3 bits per key.
_BITS_PER_KEY = 2
_MAX_LEVELS = 100


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto slots ``0 .. n - 1`` without storing the keys.

    Keys are rows of 64-bit words. Each level is a bit array with a bit set wherever exactly one
    key hashes; colliding keys fall through to the next level. A key's slot is the rank of its
    bit, i.e. the number of set bits before it.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function from distinct keys."""
        sizes, levels = [], []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            sizes.append(8 * math.ceil(_BITS_PER_KEY * len(keys) / 8))
            positions = _hash_to_positions(keys, len(levels), sizes[-1])
            is_singleton = np.bincount(positions, minlength=sizes[-1]) == 1
            levels.append(np.packbits(is_singleton).tobytes())
            keys = keys[~is_singleton[positions]]
        return cls(sizes, b"".join(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        bitmap = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = bitmap.cumsum() - 1
        slots = np.full(len(keys), -1)
        unresolved, level_start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _hash_to_positions(keys[unresolved], level, size)
            is_set = bitmap[positions]
            slots[unresolved[is_set]] = ranks[positions[is_set]]
            unresolved = unresolved[~is_set]
            level_start = level_start + size
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for words in keys.T:
        hashes = mix(hashes + words)
    return (hashes % size).astype(np.int64)

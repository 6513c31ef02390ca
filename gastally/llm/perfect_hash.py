"""A minimal perfect hash for 64-bit keys, with membership verification.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Each level is
a bit array. Keys that hash to a unique position set that bit, and colliding keys move to the next level.
A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from gastally.llm.arrays import offsets, mix64

NOT_FOUND = -1
PACKED_HASH_SCHEMA = "bits binary, level_bounds binary, keys binary"

_BITS_PER_KEY = 2
_WORD_BITS = 64


class PerfectHash:
    """Maps each of ``n`` keys to a unique slot from 0 to ``n - 1``. ``keys`` holds them in slot order."""

    def __init__(
        self, bits: np.ndarray, level_bounds: np.ndarray, keys: np.ndarray
    ) -> None:
        self.keys = keys
        self._bits = bits.view(np.uint64)
        self._level_bounds = level_bounds
        self._set_before = offsets(np.bitwise_count(self._bits))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        keys = remaining = np.unique(keys.astype(np.int64))
        levels = [np.zeros(0, bool)]
        while len(remaining):
            num_bits = (len(remaining) * _BITS_PER_KEY // _WORD_BITS + 1) * _WORD_BITS
            positions = _places(remaining, len(levels) - 1, num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            remaining = remaining[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little")
        perfect_hash = cls(
            bits, np.cumsum([len(level) for level in levels]), np.empty_like(keys)
        )
        perfect_hash.keys[perfect_hash._unverified_slots(keys)] = keys
        return perfect_hash

    @classmethod
    def unpack(cls, packed: Mapping[str, bytes]) -> PerfectHash:
        return cls(
            *(
                np.frombuffer(packed[name], np.int64)
                for name in ("bits", "level_bounds", "keys")
            )
        )

    def pack(self) -> dict[str, bytes]:
        """Serialize the hash to the columns of ``PACKED_HASH_SCHEMA``."""
        return {
            "bits": self._bits.tobytes(),
            "level_bounds": self._level_bounds.tobytes(),
            "keys": self.keys.tobytes(),
        }

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or ``NOT_FOUND`` for keys that are not in the hash."""
        slots = self._unverified_slots(keys)
        hits = np.flatnonzero(slots != NOT_FOUND)
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = NOT_FOUND
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), NOT_FOUND)
        remaining = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self._level_bounds.tolist())):
            word_indices, bit_offsets = np.divmod(
                start + _places(keys[remaining], level, stop - start), _WORD_BITS
            )
            bit_mask = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = self._bits[word_indices] & bit_mask > 0
            ranks = self._set_before[word_indices] + np.bitwise_count(
                self._bits[word_indices] & (bit_mask - 1)
            )
            slots[remaining[is_set]] = ranks[is_set]
            remaining = remaining[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys.astype(np.uint64)) + level) % num_bits).astype(np.int64)

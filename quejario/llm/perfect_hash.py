"""A minimal perfect hash of about 3.3 bits per key (Limasset, Rizk, Chikhi, Peterlongo, 2017)."""

from __future__ import annotations

import numpy as np

from quejario.llm.arrays import sizes_to_bounds, splitmix64, iter_slices

BITS_PER_REMAINING_KEY = 2


class PerfectHash:
    """Maps n distinct keys, each a 64-bit hash with a 32-bit fingerprint, onto 0..n-1.

    Each level is a bit array in which a bit is set if exactly one key hashes to it. Colliding keys
    are retried at the next level. A key's slot is its rank: the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, level_bounds: np.ndarray) -> None:
        self.words = words
        self.level_bounds = level_bounds
        self._ranks = sizes_to_bounds(np.bitwise_count(words))

    @classmethod
    def build(cls, hashes: np.ndarray, fingerprints: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            n_bits = 64 * -(-BITS_PER_REMAINING_KEY * len(hashes) // 64)
            pos = _bit_positions(hashes, fingerprints, len(levels), n_bits)
            is_unique = np.bincount(pos, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            hashes = hashes[~is_unique[pos]]
            fingerprints = fingerprints[~is_unique[pos]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        return cls(words, sizes_to_bounds(np.array([len(level) for level in levels])))

    def slots(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(hashes), -1)
        unresolved = np.arange(len(hashes))
        for level, span in enumerate(iter_slices(self.level_bounds)):
            n_bits = 64 * (span.stop - span.start)
            pos = _bit_positions(
                hashes[unresolved], fingerprints[unresolved], level, n_bits
            )
            word_index = span.start + (pos >> 6)
            mask = np.uint64(1) << (pos & 63).astype(np.uint64)
            is_set = (self.words[word_index] & mask) != 0
            ranks = self._ranks[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - 1)
            )
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _bit_positions(
    hashes: np.ndarray, fingerprints: np.ndarray, level: int, n_bits: int
) -> np.ndarray:
    seeds = splitmix64(
        fingerprints.astype(np.uint32).astype(np.uint64) | np.uint64(level << 32)
    )
    return (splitmix64(hashes.astype(np.uint64) ^ seeds) % np.uint64(n_bits)).astype(
        np.int64
    )

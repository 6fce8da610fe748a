"""A minimal perfect hash function over 64-bit keys (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS_PER_KEY = 2
_WORD_BITS = 64


def splitmix64(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit keys with the SplitMix64 mixing function."""
    keys = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of n keys to a unique slot from 0 to n - 1, using about five bits per key.

    Each level is a bit array. A key that hashes to a bit without a collision sets it, and colliding
    keys fall through to the next level. A key's slot is the rank of its bit: the number of set bits before it.

    Attributes:
        levels: Start offset of each level in ``words``, followed by the end offset of the last level.
        words: Concatenated bit arrays of all levels.
        ranks: Number of set bits before each word.
    """

    levels: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for a set of unsigned keys. The result does not depend on key order."""
        keys = np.unique(keys)
        levels = [np.empty(0, np.uint64)]
        while len(keys):
            n_bits = -(-_BITS_PER_KEY * len(keys) // _WORD_BITS) * _WORD_BITS
            bit_positions = _places(keys, len(levels) - 1, n_bits)
            has_single_key = np.bincount(bit_positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[bit_positions]]
        words = np.concatenate(levels)
        popcounts = np.bitwise_count(words)
        return cls(
            np.cumsum([len(level) for level in levels]),
            words,
            np.cumsum(popcounts, dtype=np.uint32) - popcounts,
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original set get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, n_words in enumerate(np.diff(self.levels)):
            word_index, bit_index = np.divmod(
                _places(keys[unresolved], level, int(n_words) * _WORD_BITS), _WORD_BITS
            )
            word_index += self.levels[level]
            bit_mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = self.words[word_index] & bit_mask != 0
            slots[unresolved[is_set]] = (
                self.ranks[word_index]
                + np.bitwise_count(self.words[word_index] & bit_mask - 1)
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(keys, level) % np.uint64(n_bits)).astype(np.int64)

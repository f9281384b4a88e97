"""Find words at edit distance 1 using a bit-sliced index of character positions.

Each (position, character) pair has a bitset of the words with that character at that position. A query is scanned once
from left to right. One bitset tracks the words that match exactly so far, and three track those with a substitution,
deletion or insertion, which are then looked up at the same, previous or next position respectively. Each bitwise
operation covers 64 words, and the scan is vectorized across all queries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Padding sentinel for positions past the end of a word. Not a valid Unicode code point.
END_OF_WORD = 0x110000


def to_bitset(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask over the words into a bitset of 64-bit blocks."""
    return np.packbits(
        np.append(mask, np.zeros(-len(mask) % 64, bool)), bitorder="little"
    ).view("<u8")


def find_first_set_bits(bitsets: np.ndarray) -> np.ndarray:
    """Return the index of the lowest set bit in each bitset. All bitsets must be non-empty."""
    block_indices = (bitsets != 0).argmax(axis=1)
    bits = bitsets[np.arange(len(bitsets)), block_indices]
    return 64 * block_indices + np.bitwise_count(bits - 1 & ~bits)


class PositionIndex:
    """A bit-sliced index over distinct words, where bit ``i`` represents ``words[i]``."""

    def __init__(self, words: Sequence[str]) -> None:
        self.lengths = np.array([len(word) for word in words])
        positions = np.arange(self.lengths.max() + 2)
        word_ids = np.arange(len(words))[:, None]
        code_points = np.full((len(words), len(positions)), END_OF_WORD)
        code_points[positions < self.lengths[:, None]] = np.frombuffer(
            "".join(words).encode("utf-32-le"), "<u4"
        )
        self._keys, slice_ids = np.unique(
            positions * (END_OF_WORD + 1) + code_points, return_inverse=True
        )
        self._slices = slice_ids.reshape(code_points.shape)
        # The last bitset stays empty and is used for (position, character) pairs that are not in the index.
        self._bitsets = np.zeros((len(self._keys) + 1, -(-len(words) // 64)), np.uint64)
        np.bitwise_or.at(
            self._bitsets,
            (self._slices, word_ids // 64),
            np.uint64(1) << (word_ids % 64).astype(np.uint64),
        )

    def _shifted(self, shift: int) -> np.ndarray:
        """Map each bitset to the index of the bitset for the same character at ``position + shift``."""
        shifted_keys = self._keys + shift * (END_OF_WORD + 1)
        indices = np.searchsorted(self._keys, shifted_keys)
        return np.where(
            self._keys.take(indices, mode="clip") == shifted_keys,
            indices,
            len(self._keys),
        )

    def neighbors(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return, for each word, a bitset of the words that differ by one inserted, deleted or substituted code point.

        Only pairs whose first mismatch is at a position in ``[start, end)`` are included.
        """
        prev_slices = self._shifted(-1)
        next_slices = self._shifted(1)
        prefix_matches = np.tile(to_bitset(self.lengths >= 0), (len(self.lengths), 1))
        substitutions, deletions, insertions = np.zeros(
            (3, *prefix_matches.shape), np.uint64
        )
        for position, slice_ids in enumerate(self._slices.T[:-1]):
            char_matches = self._bitsets[slice_ids]
            if position >= start:
                first_mismatches = (
                    prefix_matches & ~char_matches
                    if end is None or position < end
                    else 0
                )
                substitutions = substitutions & char_matches | first_mismatches
                deletions = (
                    deletions & self._bitsets[prev_slices[slice_ids]] | first_mismatches
                )
                insertions = (insertions | first_mismatches) & self._bitsets[
                    next_slices[slice_ids]
                ]
            prefix_matches &= char_matches
        return substitutions | deletions | insertions

"""Vectorized comparison of pairs of sorted integer sets: two lower bounds on Hamming distance, and exact overlap."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from trisketch.llm.text import cuts, expand_ranges, lengths_to_offsets

# Number of segments that the suffix filter splits a suffix into.
SUFFIX_PARTS = 16
# Number of set elements looked up per batch.
MEMBERS_PER_STEP = 2**20
SIGNATURE_WORDS = 8


def bitmap_signature(elements: np.ndarray) -> np.ndarray:
    """Return an XOR bitmap as 64-bit words. The Hamming distance of two bitmaps is a lower bound on that of their sets.

    See Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020.
    """
    n_bits = 64 * SIGNATURE_WORDS
    return np.packbits(np.bincount(elements % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


class SortedSets:
    """Sorted sets in one flat array. Methods take arrays of set IDs, one per pair. Positions index the flat array."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(elements) for elements in sets], np.int64)
        self.bounds = lengths_to_offsets(self.sizes)
        self._values, self._ranks = np.unique(np.concatenate(sets), return_inverse=True)
        # The (set ID, rank) keys are globally sorted, so one binary search call can query any number of sets.
        self._keys = np.repeat(np.arange(len(sets)) << 32, self.sizes) | self._ranks

    def places(self, x: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the position of the first element of each set ``x`` that is at least the corresponding value."""
        return self._keys.searchsorted(x << 32 | self._values.searchsorted(values))

    def _find(
        self, x: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the elements at ``positions`` in the sets ``x``. Return insertion points and a membership mask."""
        search_keys = x << 32 | self._ranks.take(positions, mode="clip")
        insertion_points = self._keys.searchsorted(search_keys)
        return (
            insertion_points,
            self._keys.take(insertion_points, mode="clip") == search_keys,
        )

    def suffix_distances(
        self, x: np.ndarray, y: np.ndarray, x_start: np.ndarray, y_start: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the Hamming distance of the given suffixes, using segment sizes between pivots."""
        x_end = self.bounds[x + 1, None]
        y_end = self.bounds[y + 1, None]
        y_pivots = (
            y_start[:, None]
            + (y_end - y_start[:, None]) * np.arange(SUFFIX_PARTS) // SUFFIX_PARTS
        )
        x_pivots, is_shared = self._find(x[:, None], y_pivots)
        x_pivots = np.where(y_pivots < y_end, x_pivots, x_end)
        x_sizes = np.diff(x_pivots, append=x_end)
        y_sizes = np.diff(y_pivots, append=y_end)
        is_missing = (y_sizes > 0) & ~is_shared
        return (
            x_pivots[:, 0]
            - x_start
            + (is_missing + np.abs(x_sizes - y_sizes + is_missing)).sum(axis=1)
        )

    def overlaps(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        intersection_sizes = np.zeros(len(x), np.int64)
        for batch in cuts(self.sizes[y], MEMBERS_PER_STEP):
            sizes = self.sizes[y[batch]]
            _, is_shared = self._find(
                np.repeat(x[batch], sizes), expand_ranges(self.bounds[y[batch]], sizes)
            )
            intersection_sizes[batch] = np.diff(
                lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
            )
        return intersection_sizes

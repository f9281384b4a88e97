"""Text features for the quality ranker: shape statistics and character and word histograms."""

from __future__ import annotations

import string

import numpy as np

from trisketch.llm.text import SPLIT_AT_SPACE, TextBatch, mix64

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    string.punctuation.replace(".", "").replace(",", ""),
)
# Non-ASCII bytes share the last byte bin, and words of length LONG_WORD or more share the last length bin.
BYTE_BINS = 129
LONG_WORD = 16
WORD_BINS = 512
# Shape features come first and vary in scale. The remaining features are square roots of relative frequencies.
NUM_SHAPE_FEATURES = len(CHARACTER_CLASSES) + 7
NUM_FEATURES = NUM_SHAPE_FEATURES + BYTE_BINS + LONG_WORD + WORD_BINS


def _normalized_histograms(
    text_indices: np.ndarray, bins: np.ndarray, num_bins: int, totals: np.ndarray
) -> np.ndarray:
    counts = np.bincount(
        text_indices * num_bins + bins, minlength=len(totals) * num_bins
    ).reshape(-1, num_bins)
    return counts / np.maximum(totals, 1)[:, None]


def _duplicate_fraction(
    text_indices: np.ndarray, hashes: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return, for each text, the fraction of items that duplicate an earlier item in the same text."""
    keys = np.sort(text_indices << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(totals)
    ) / np.maximum(totals, 1)


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` values per text, computed from the full text and independent of other rows."""
    words = texts.words(SPLIT_AT_SPACE)
    text_lengths = np.diff(texts.bounds)
    row_indices = np.arange(len(text_lengths))
    word_counts = words.per_text
    hashes = words.fingerprints()
    text_indices = np.repeat(row_indices, word_counts)
    char_freqs = _normalized_histograms(
        np.repeat(row_indices, text_lengths),
        np.minimum(texts.codes, BYTE_BINS - 1),
        BYTE_BINS,
        text_lengths,
    )
    length_freqs = _normalized_histograms(
        text_indices,
        np.minimum(words.ends - words.starts, LONG_WORD) - 1,
        LONG_WORD,
        word_counts,
    )
    word_freqs = _normalized_histograms(
        text_indices,
        (hashes % np.uint64(WORD_BINS)).view(np.int64),
        WORD_BINS,
        word_counts,
    )

    adjacent_repeats = text_indices[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    trigram_starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    trigrams = mix64(mix64(hashes[:-2] + np.uint64(1)) ^ hashes[1:-1]) ^ hashes[2:]
    # Mean word length and short-word fraction are noisy for short texts, so shrink them towards typical prose values.
    shrinkage_weight = word_counts / (word_counts + 10)
    shape_features = [
        *(
            char_freqs[:, list(char_class.encode())].sum(axis=1)
            for char_class in CHARACTER_CLASSES
        ),
        np.log1p(word_counts),
        shrinkage_weight,
        shrinkage_weight * (length_freqs @ np.arange(1, LONG_WORD + 1) - 5),
        shrinkage_weight * (length_freqs[:, :3].sum(axis=1) - 0.4),
        np.bincount(adjacent_repeats, minlength=len(word_counts))
        / np.maximum(word_counts, 1),
        _duplicate_fraction(text_indices, hashes, word_counts),
        _duplicate_fraction(
            text_indices[trigram_starts], trigrams[trigram_starts], word_counts
        ),
    ]
    return np.column_stack(
        [*shape_features, *map(np.sqrt, (char_freqs, length_freqs, word_freqs))]
    ).astype(np.float32)

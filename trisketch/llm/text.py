"""Array views of the texts in a partition: bytes, words and 64-bit fingerprints."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20
SPACE = 0x20
# Longer words are rare enough to be hashed individually.
SHORT_WORD_BYTES = 48


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps separators to spaces, preserving byte offsets."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Words are delimited by ASCII whitespace.
SPLIT_AT_SPACE = _build_translation_table(string.whitespace.encode())
# Words are runs of ASCII letters, digits and non-ASCII characters.
SPLIT_AT_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# As above, but digits are also separators.
SPLIT_AT_NON_LETTERS = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of integers."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list column whose rows are the ``values`` between consecutive ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts. ``data`` is the normalized text, with the same byte offsets as the original."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def values(self) -> pa.LargeBinaryArray:
        """Return the words as a binary array for vocabulary lookups."""
        codes = np.frombuffer(self.data, np.uint8)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.starts)),
            pa.py_buffer(codes[codes != SPACE]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def fingerprints(self) -> np.ndarray:
        lengths = self.ends - self.starts
        chunks = uint64_windows(self.data)
        masks = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
        hashes = mix64(
            mix64(lengths) ^ (chunks[self.starts] & masks[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    chunks[self.starts[pending] + offset]
                    & masks[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


@dataclass(frozen=True)
class TextBatch:
    """Rows whose ``text`` values are concatenated in ``data``, each followed by one space."""

    rows: pa.RecordBatch | pa.Table
    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> TextBatch:
        lengths = np.asarray(pc.binary_length(rows["text"]))
        return cls(
            rows.drop_columns(["text"]),
            b" ".join([*rows["text"].to_pylist(), b""]),
            lengths_to_offsets(lengths + 1),
        )

    @classmethod
    def of_block(cls, rows: pa.Table) -> TextBatch:
        """Build a batch from a block's rows, sorted by ``doc_id`` so it does not depend on shuffle order."""
        return cls.of(rows.sort_by("doc_id"))

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self, translation_table: bytes) -> WordBatch:
        data = self.data.translate(translation_table)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return WordBatch(data, starts, ends, np.searchsorted(starts, self.bounds))

    def char_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their respective texts."""
        continuations = np.flatnonzero(self.codes >> 6 == 0b10)
        starts = self.bounds[self.text_of(positions)]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


def cuts(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items. Each slice's total size, excluding its last item, is below ``limit``."""
    groups = lengths_to_offsets(sizes)[:-1] // limit
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(groups, prepend=-1)).tolist(), len(sizes)]
    ):
        yield slice(start, end)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield a partition's rows in batches of up to about ``target_bytes``, without splitting any text."""
    for batch in batches:
        for row_slice in cuts(
            np.asarray(pc.binary_length(batch["text"])), target_bytes
        ):
            yield TextBatch.of(batch[row_slice])


def iter_table_chunks(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables, flushing once at least ``target_rows`` rows are buffered."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def factorize(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Encode a column's values as zero-based integer codes, in order of first occurrence."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(array.dictionary_encode().indices, np.int64)

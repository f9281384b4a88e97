"""Prune each group's terms to the candidates for its ``k`` most distinctive, independently of the corpus totals.

One term dominates another if it is at least as frequent in the group, at most as frequent in the language, and
earlier in UTF-8 order. It then ranks higher under any score that increases with the group count and decreases with the
language count. The ``k``-skyband (the terms with fewer than ``k`` dominators) therefore contains the top ``k``. The
skyband of a union is a subset of the union of the skybands, so it can be computed per partition and merged (Papadias,
Tao, Fu and Seeger, "Progressive skyline computation in database systems", 2005).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from trisketch.llm.text import iter_table_chunks, factorize

COLUMNS = ("lang", "source", "term", "count", "lang_count")
# Number of rows a task holds in memory at a time, and number of chunk skybands combined per merge.
ROWS_PER_CHUNK = 500_000
MERGE_FAN_IN = 32
# Number of terms compared per batch against the skyband of the preceding terms. Must be a multiple of 64.
TERMS_PER_STEP = 1024


def _threshold_bitsets(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one bitset per threshold, marking the values greater than or equal to it."""
    unique_thresholds, inverse = np.unique(thresholds, return_inverse=True)
    padded = np.append(values, np.full(-len(values) % 64, np.iinfo(np.int64).min))
    return np.packbits(padded >= unique_thresholds[:, None], axis=1).view(np.uint64)[
        inverse
    ]


def skyband(counts: np.ndarray, lang_counts: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the terms with fewer than ``k`` dominators, given one group's terms in ascending order.

    A term with at least ``k`` dominators has ``k`` of them in the skyband, so pruned terms never need revisiting.
    """
    band = np.arange(min(k, len(counts)))
    for start in range(k, len(counts), TERMS_PER_STEP):
        batch = np.arange(start, min(start + TERMS_PER_STEP, len(counts)))
        candidates = np.concatenate([batch, band])
        dominators = _threshold_bitsets(
            counts[candidates], counts[batch]
        ) & _threshold_bitsets(-lang_counts[candidates], -lang_counts[batch])
        earlier_mask = _threshold_bitsets(-batch, 1 - batch)
        trailing_bits_mask = ~_threshold_bitsets(batch, batch[:1])
        dominators[:, : earlier_mask.shape[1]] &= earlier_mask | trailing_bits_mask
        band = np.concatenate(
            [band, batch[np.bitwise_count(dominators).sum(axis=1) < k]]
        )
    return band


def _prune_chunk(rows: pa.Table, k: int) -> pa.Table:
    group_ids = factorize(rows["lang"]) * len(rows) + factorize(rows["source"])
    rows = rows.append_column("group", pa.array(group_ids)).sort_by(
        [("group", "ascending"), ("term", "ascending")]
    )
    _, starts, sizes = np.unique(rows["group"], return_index=True, return_counts=True)
    counts = np.asarray(rows["count"])
    lang_counts = np.asarray(rows["lang_count"])
    keep_mask = np.repeat(sizes <= k, sizes)
    for start, end in zip(starts[sizes > k], (starts + sizes)[sizes > k]):
        keep_mask[start + skyband(counts[start:end], lang_counts[start:end], k)] = True
    return rows.filter(keep_mask).select(COLUMNS)


def merged_skybands(terms: DataFrame, n_rows: int, k: int) -> DataFrame:
    """Prune ``terms`` (``n_rows`` rows with ``COLUMNS``) to ``k``-skybands per chunk, then again after each merge."""
    rows_per_chunk = ROWS_PER_CHUNK

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_table_chunks(batches, rows_per_chunk):
            yield from _prune_chunk(chunk, k).to_batches()

    terms = terms.select(*COLUMNS)
    pruned = terms.mapInArrow(prune_partition, terms.schema)
    n_buckets = n_rows // rows_per_chunk + 2
    while n_buckets > 1:
        n_buckets = -(-n_buckets // MERGE_FAN_IN)
        keys = ["lang", "source", pmod(xxhash64("term"), lit(n_buckets))]
        pruned = (
            pruned.repartition(*keys)
            .sortWithinPartitions(*keys)
            .mapInArrow(prune_partition, terms.schema)
        )
    return pruned

"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

A window is a substring of ``length`` bytes. Sorting the suffix at every byte would shuffle the corpus ``length``
times over, so the suffix array is sampled in a way that misses no match:

1. Each window selects a content-defined position within itself, its anchor (a minimizer). Equal windows therefore
   have equal suffixes at their anchors. Adjacent windows usually share an anchor and form an anchor run.
2. An anchor whose leading bytes are unique in the corpus cannot lie in a duplicate window, so it is filtered out.
3. Each block of documents sorts the suffixes of its remaining anchors, partitions them into buckets by their leading
   bytes, and emits front-coded sorted runs. Each row includes its left context: the anchor run's bytes before the anchor.
4. Each bucket merges its sorted runs with a loser tree and finds equal windows from the longest common prefixes (LCPs).

Large corpora use a multi-level sort (see ``routing``). An intermediate node merges the sorted runs of a group of
blocks, resolves the anchor runs they have in common, and repartitions the rest. This keeps sorted runs long enough for
front coding to be effective, and bounds how many copies of a passage reach its bucket even if every block contains it.

Fingerprints are used only for anchor selection, filtering and routing. Window equality is checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trisketch.llm.corpus import Corpus, materialize_step
from trisketch.llm.occurrences import with_corpus_counts
from trisketch.llm.packets import (
    group_round_robin,
    pack_records,
    group_by_destination,
    get_num_shards,
    unpack_records,
)
from trisketch.llm.routing import Tree
from trisketch.llm.suffix_merge import (
    as_byte_strings,
    front_code,
    front_decode,
    merge_runs,
    common_prefix_lengths,
)
from trisketch.llm.text import (
    TextBatch,
    cuts,
    uint64_windows,
    expand_ranges,
    to_list_array,
    mix64,
)
from trisketch.plans.scratch import ScratchTable
from trisketch.validation import require_positive

# A more frequent anchor would skew its bucket, so its windows are sorted individually and routed by a full-window hash.
HOT_ANCHOR_COUNT = 4096
# Anchors are selected in slices that fit the CPU cache, and sorted in chunks to bound memory use.
PIECE_BYTES = 2**16
WINDOWS_PER_CHUNK = 1_000_000

# Each row is either a sorted run for a bucket or metadata that its sender needs to apply the replies: a node's lineage
# table, or a block's local duplicates (applied by descending ``step``). A node's id is ``bucket`` on its input rows
# and ``block`` on its output rows.
SORTED = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "step": pa.int64(),
        "packet": pa.binary(),
        "tails": pa.binary(),
    }
)
SORTED_SCHEMA = "block BIGINT, bucket BIGINT, step BIGINT, packet BINARY, tails BINARY"
REPLY_SCHEMA = "block BIGINT, packet BINARY"
RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def _hash_substrings(
    words64: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start. ``words64`` holds the eight bytes at every position."""
    hashes = np.uint64(0)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        word = words64[offset:][starts]
        hashes = (
            hashes ^ (word if length >= 8 else word << 64 - 8 * length)
        ) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _seen_in_earlier_document(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that also occur with a smaller ``doc_id``."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return doc_ids > min_doc_ids[inverse]


def _tag_with_sender(sender: int, parts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables([SORTED.empty_table(), *parts], promote_options="default")
    return table.set_column(0, "block", pa.repeat(sender, len(table)))


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of ``windows`` consecutive windows from ``starts`` that share an anchor. Positions are block-relative."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    fingerprints: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> AnchorRuns:
        return AnchorRuns(
            self.starts[index],
            self.windows[index],
            self.anchors[index],
            self.fingerprints[index],
        )


@dataclass(frozen=True)
class SuffixSort:
    """Executor-side steps of the suffix sort, for windows of ``length`` bytes."""

    length: int
    tree: Tree

    @staticmethod
    def reach_for(length: int) -> int:
        """Return the maximum offset of an anchor in its window. A fingerprint covers ``length - reach`` bytes."""
        return min(length * 4 // 9, 254)

    @property
    def reach(self) -> int:
        return self.reach_for(self.length)

    def find_stretches(self, texts: TextBatch) -> AnchorRuns:
        """Find the anchor runs. A window's anchor is its leftmost position with the minimum substring hash."""
        words64 = uint64_windows(texts.data)
        num_windows = len(texts.data) - self.length
        positions = np.arange(PIECE_BYTES + self.reach, dtype=np.uint64)
        position_bits = len(positions).bit_length()
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for offset in range(0, num_windows, PIECE_BYTES):
            byte_range = slice(
                offset, min(offset + PIECE_BYTES, num_windows) + self.reach
            )
            hashes = _hash_substrings(words64, byte_range, self.length - self.reach)
            minimizers = _sliding_window_min(
                hashes << position_bits | positions[: len(hashes)], self.reach + 1
            )
            starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
            anchors = (minimizers[starts] & 2**position_bits - 1).view(np.int64)
            parts.append((offset + starts, offset + anchors, mix64(hashes[anchors])))
        starts, anchors, fingerprints = map(np.concatenate, zip(*parts))
        text_idx = texts.text_of(anchors)
        ends = np.minimum(
            np.append(starts, num_windows)[1:], texts.bounds[text_idx + 1] - self.length
        )
        starts = np.maximum(starts, texts.bounds[text_idx])
        return AnchorRuns(starts, ends - starts, anchors, fingerprints)[ends > starts]

    def sort_block(
        self, texts: TextBatch, anchor_runs: AnchorRuns, counts: np.ndarray
    ) -> pa.Table:
        """Build the block's sorted runs, deduplicating anchor runs locally before the shuffle."""
        padded = np.pad(texts.codes, (self.reach, self.length))
        contexts = sliding_window_view(padded, self.reach + self.length)
        words64 = uint64_windows(texts.data)
        anchor_runs = anchor_runs[counts > 1]
        is_hot = counts[counts > 1] > HOT_ANCHOR_COUNT
        parts = []

        def deduplicate(batch: AnchorRuns) -> tuple[AnchorRuns, np.ndarray]:
            rows = self._rows(contexts, batch)
            _, first_idx, inverse = np.unique(
                as_byte_strings(rows), return_index=True, return_inverse=True
            )
            mapping = np.column_stack(
                [batch.starts, batch.windows, batch.starts[first_idx][inverse]]
            )
            parts.append(
                pa.table(
                    {
                        "step": [len(parts)],
                        "packet": pack_records(mapping[mapping[:, 0] != mapping[:, 2]]),
                    }
                )
            )
            return batch[first_idx], rows[first_idx]

        def split_into_windows(hot_runs: AnchorRuns) -> Iterator[AnchorRuns]:
            for chunk in cuts(np.maximum(hot_runs.windows, 8), WINDOWS_PER_CHUNK):
                unique_runs, _ = deduplicate(hot_runs[chunk])
                window_starts = np.sort(
                    expand_ranges(unique_runs.starts, unique_runs.windows)
                )
                for starts in np.array_split(
                    window_starts, math.ceil(8 * len(window_starts) / WINDOWS_PER_CHUNK)
                ):
                    fingerprints = mix64(_hash_substrings(words64, starts, self.length))
                    yield AnchorRuns(starts, np.ones_like(starts), starts, fingerprints)

        cold_runs = anchor_runs[~is_hot]
        for chunk in cuts(np.maximum(cold_runs.windows, 8), WINDOWS_PER_CHUNK):
            parts.append(self._runs(texts, *deduplicate(cold_runs[chunk])))
        for windows in split_into_windows(anchor_runs[is_hot]):
            parts.append(self._runs(texts, *deduplicate(windows)))
        return _tag_with_sender(texts.rows["block"][0].as_py(), parts)

    def _rows(self, contexts: np.ndarray, anchor_runs: AnchorRuns) -> np.ndarray:
        """Encode each anchor run as a row: the suffix at its anchor, its reversed left context, and the minimum and
        maximum anchor offset among its windows. Bytes outside the anchor run are zeroed.
        """
        max_offset = anchor_runs.anchors - anchor_runs.starts
        min_offset = max_offset - anchor_runs.windows + 1
        context = contexts[anchor_runs.anchors]
        suffixes = context[:, self.reach :] * (
            np.arange(self.length) < self.length - min_offset[:, None]
        )
        left_contexts = context[:, : self.reach][:, ::-1] * (
            np.arange(self.reach) < max_offset[:, None]
        )
        return np.column_stack(
            [
                suffixes,
                left_contexts,
                min_offset.astype(np.uint8),
                max_offset.astype(np.uint8),
            ]
        )

    def _runs(
        self, texts: TextBatch, anchor_runs: AnchorRuns, rows: np.ndarray
    ) -> pa.Table:
        buckets = (anchor_runs.fingerprints % np.uint64(self.tree.shards)).view(
            np.int64
        )
        doc_ids = np.asarray(texts.rows["doc_id"])[texts.text_of(anchor_runs.anchors)]
        return self._send(
            1,
            texts.rows["block"][0].as_py(),
            rows,
            buckets,
            doc_ids,
            anchor_runs.anchors,
        )

    def _send(
        self,
        level: int,
        sender: int,
        rows: np.ndarray,
        buckets: np.ndarray,
        doc_ids: np.ndarray,
        anchors: np.ndarray,
    ) -> pa.Table:
        """Partition sorted rows into runs for a level. A row's range-relative bucket and LCP are packed in one field."""
        ranges, bucket_offsets = np.divmod(buckets, self.tree.span(level))
        order, ranges, bounds = group_by_destination(ranges)
        rows = rows[order]
        nodes = self.tree.nodes(level, sender, ranges)
        lcp = common_prefix_lengths(rows[:, : self.length])
        lcp[bounds[:-1]] = 0
        fields = np.column_stack(
            [
                bucket_offsets[order] * (self.length + 1) + lcp,
                doc_ids[order],
                anchors[order],
            ]
        )
        return pa.table(
            {
                "bucket": nodes,
                "packet": pack_records(fields, bounds),
                "tails": front_code(rows, lcp, bounds),
            }
        )

    def _receive(self, runs: pa.Table) -> tuple[np.ndarray, ...]:
        """Decode runs into rows and run bounds, plus each row's LCP, range-relative bucket, ``doc_id`` and anchor."""
        fields, bounds = unpack_records(runs["packet"], 3)
        bucket_offsets, lcp = np.divmod(fields[:, 0], self.length + 1)
        rows = front_decode(
            runs["tails"].to_pylist(), lcp, self.length + self.reach + 2
        )
        return rows, bounds, lcp, bucket_offsets, fields[:, 1], fields[:, 2]

    def pass_on(self, level: int, runs: pa.Table) -> pa.Table:
        """Merge a node's sorted runs and forward each distinct anchor run only for the earliest document containing it.

        The node's lineage table records ``sender, start, windows`` for each duplicate it resolves, and ``sender, anchor,
        0`` for the rest. The next level treats the node as a block in which entry ``i`` occupies the ``i``-th group of
        ``reach + 1`` positions.
        """
        node = runs["bucket"][0].as_py()
        rows, bounds, lcp, bucket_offsets, doc_ids, anchors = self._receive(runs)
        order, lcp = merge_runs(rows[:, : self.length], lcp, bounds)
        _, dedup_keys = np.unique(
            as_byte_strings(rows[:, self.length :]), return_inverse=True
        )
        dedup_keys[order] += np.cumsum(lcp < self.length) * len(rows)
        is_duplicate = _seen_in_earlier_document(dedup_keys, doc_ids)

        (min_offset, max_offset), senders = rows[:, -2:].T.astype(np.int64), np.repeat(
            np.asarray(runs["block"]), np.diff(bounds)
        )
        lineage = np.column_stack(
            [
                senders,
                anchors - max_offset * is_duplicate,
                (max_offset - min_offset + 1) * is_duplicate,
            ]
        )
        pending = order[~is_duplicate[order]]
        buckets = self.tree.first_shard(level, node) + bucket_offsets[pending]
        positions = pending * (self.reach + 1) + self.reach
        forwarded = self._send(
            level + 1, node, rows[pending], buckets, doc_ids[pending], positions
        )
        return _tag_with_sender(
            node, [forwarded, pa.table({"step": [0], "packet": pack_records(lineage)})]
        )

    def pass_back(self, findings: pa.Table) -> pa.Table:
        """Apply the next level's replies to a node's lineage table, and reply to its senders in the bucket format."""
        is_reply = findings["step"].is_null()
        lineage, _ = unpack_records(findings.drop_null()["packet"], 3)
        starts, windows = unpack_records(findings.filter(is_reply)["packet"], 2)[0].T
        entries, offsets = np.divmod(starts, self.reach + 1)
        lineage[entries, 1] += offsets - self.reach
        lineage[entries, 2] = windows
        duplicates = lineage[lineage[:, 2] > 0]
        order, senders, bounds = group_by_destination(duplicates[:, 0])
        return pa.table(
            {"block": senders, "packet": pack_records(duplicates[order, 1:], bounds)}
        )

    def merge_bucket(self, runs: pa.Table) -> pa.Table:
        """For each run's block, return ``start, windows`` of the windows that also occur under a smaller ``doc_id``."""
        rows, bounds, lcp, _, doc_ids, anchors = self._receive(runs)
        order, lcp = merge_runs(rows[:, : self.length], lcp, bounds)
        min_offset, max_offset = np.empty((2, len(rows)), np.int64)
        min_offset[order], max_offset[order] = self._repeated_leads(
            rows[order, self.length :], lcp, doc_ids[order]
        )
        matched = np.flatnonzero(min_offset <= max_offset)
        windows = np.column_stack([anchors - max_offset, max_offset - min_offset + 1])[
            matched
        ]
        bounds = np.searchsorted(matched, bounds)
        return pa.table(
            {"block": runs["block"], "packet": pack_records(windows, bounds)}
        ).filter(np.diff(bounds) > 0)

    def _repeated_leads(
        self, left_contexts: np.ndarray, lcp: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """For anchor runs in suffix order, return the minimum and maximum anchor offset of their duplicate windows.

        Two windows that start ``offset`` bytes before their anchors are equal if those bytes match and their suffixes
        share the remaining ``length - offset``. The two extremes suffice, as windows between them cover no extra bytes.
        """
        context_order = np.argsort(as_byte_strings(left_contexts))
        context_lcp = common_prefix_lengths(left_contexts[context_order])
        context_rank = np.argsort(context_order)
        min_offset = np.full(len(left_contexts), self.reach + 1)
        max_offset = np.full(len(left_contexts), -1)
        for offset in range(self.reach + 1):
            active = np.flatnonzero(
                (left_contexts[:, -2] <= offset) & (offset <= left_contexts[:, -1])
            )
            suffix_ids = np.cumsum(lcp < self.length - offset)[active]
            context_ids = np.cumsum(context_lcp < offset)[context_rank[active]]
            matched = active[
                _seen_in_earlier_document(
                    suffix_ids * (len(left_contexts) + 1) + context_ids, doc_ids[active]
                )
            ]
            min_offset[matched], max_offset[matched] = (
                np.minimum(min_offset[matched], offset),
                offset,
            )
        return np.stack([min_offset, max_offset])

    def cut_block(self, rows: pa.Table, findings: pa.Table) -> pa.Table:
        """Flag the windows reported by the buckets, propagate the flags to local duplicates, and remove their bytes."""
        texts = TextBatch.of_block(rows)
        is_duplicate = np.zeros(len(texts.data), bool)
        matches, _ = unpack_records(
            findings.filter(findings["step"].is_null())["packet"], 2
        )
        is_duplicate[expand_ranges(*matches.T)] = True
        local_duplicates = findings.drop_null().sort_by([("step", "descending")])[
            "packet"
        ]
        for step in range(len(local_duplicates)):
            starts, windows, originals = unpack_records(
                local_duplicates[step : step + 1], 3
            )[0].T
            in_later_text = np.repeat(
                texts.text_of(starts) > texts.text_of(originals), windows
            )
            is_duplicate[expand_ranges(starts, windows)] = (
                in_later_text | is_duplicate[expand_ranges(originals, windows)]
            )

        keep_mask = _sliding_window_min(
            np.append(np.ones(self.length - 1, bool), ~is_duplicate), self.length
        )
        starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=True)).reshape(-1, 2).T
        text_starts = texts.bounds[texts.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        deduped = [
            texts.codes[start : end - 1][keep_mask[start : end - 1]].tobytes()
            for start, end in pairwise(texts.bounds)
        ]
        return pa.table(
            {
                "doc_id": texts.rows["doc_id"],
                "n_bytes": np.diff(texts.bounds) - 1,
                "removed": to_list_array(np.searchsorted(starts, texts.bounds), spans),
                "kept": deduped,
            }
        )


def _process_level(
    sorter: SuffixSort, input_table: ScratchTable, level: int = 1
) -> ScratchTable:
    """Return ``block, step, packet`` with the senders' metadata and this level's replies. Discards ``input_table``."""
    is_run = col("bucket").isNotNull()
    runs = input_table.frame.filter(is_run)
    metadata = input_table.frame.filter(~is_run).select("block", "step", "packet")
    if level == sorter.tree.levels:
        buckets = group_round_robin(runs, "bucket", sorter.tree.shards)
        to_discard = [input_table]
        replies = buckets.applyInArrow(
            lambda rows: sorter.merge_bucket(rows), REPLY_SCHEMA
        )
    else:
        merged = runs.groupBy("bucket").applyInArrow(
            lambda rows: sorter.pass_on(level, rows), SORTED_SCHEMA
        )
        next_input = materialize_step(merged, "suffix-runs")
        metadata_table = materialize_step(metadata, "suffix-notes")
        input_table.discard()
        next_output = _process_level(sorter, next_input, level + 1)
        metadata = metadata_table.frame
        to_discard = [metadata_table, next_output]
        replies = next_output.frame.groupBy("block").applyInArrow(
            lambda rows: sorter.pass_back(rows), REPLY_SCHEMA
        )
    findings = materialize_step(metadata.unionByName(replies, True), "repeated-windows")
    for table in to_discard:
        table.discard()
    return findings


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove spans that occur in an earlier document, returning ``doc_id, n_bytes, removed, kept``.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with a smaller
    ``doc_id``. Substrings are matched against the original input and never cross documents; repeats within a single
    document are kept. ``removed`` lists the maximal byte ranges, end exclusive. ``kept`` is binary because a removal
    may split a multi-byte character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Rows with a null ``doc_id`` are
    dropped, rows are deduplicated by ``doc_id`` (keeping the maximum text), and other columns are ignored. Each text is
    processed by a single task, however long it is. Empty input produces empty output.
    """
    require_positive(length=length)
    corpus = Corpus.of(docs)
    num_anchors = 2 * corpus.size / (SuffixSort.reach_for(length) + 2)
    sorter = SuffixSort(
        length,
        Tree(
            corpus.block_count,
            get_num_shards(docs.sparkSession, num_anchors * max(1, length / 25)),
        ),
    )
    sorted_blocks = materialize_step(
        with_corpus_counts(
            corpus, num_anchors, sorter.find_stretches, sorter.sort_block, SORTED_SCHEMA
        ),
        "suffix-runs",
    )
    cogrouped = corpus.blocks().cogroup(
        _process_level(sorter, sorted_blocks).frame.groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda rows, findings: sorter.cut_block(rows, findings), RESULT_SCHEMA
    )

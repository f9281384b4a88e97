"""Rank the endpoints of two-hop paths without shuffling the paths.

Vertices are hash-partitioned into blocks. Each middle vertex's compressed adjacency list is replicated to every block
that contains one of its neighbors. A block can then enumerate all paths that start in it and emit only the top-k
endpoints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from trisketch.plans.blocks import distinct, hash_to_buckets, pack, run_starts, unpack
from trisketch.plans.skew import task_count

# Number of paths that cost about as much to process as one row in other stages. Used to size tasks.
PATHS_PER_ROW = 12
# Approximate number of paths a task processes at once.
PATHS_PER_STEP = 250_000
BLOCK_INPUT_SCHEMA = "block INT, lists BINARY, ends BINARY, marks BINARY, hubs BINARY"
RANKED_SCHEMA = (
    "vertex BIGINT, ids ARRAY<BIGINT>, common ARRAY<BIGINT>, is_joined BOOLEAN"
)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + size)``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def _lists(
    vertex: np.ndarray, ids: np.ndarray, common: np.ndarray, is_joined: bool = False
) -> pa.RecordBatch:
    starts = run_starts(vertex)
    list_arrays = (
        pa.ListArray.from_arrays(np.append(starts, len(vertex)), values)
        for values in (ids, common)
    )
    columns = [vertex[starts], *list_arrays, np.full(len(starts), is_joined)]
    return pa.record_batch(columns, ["vertex", "ids", "common", "is_joined"])


def _top_k_per_vertex(
    vertex: np.ndarray, ids: np.ndarray, common: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` IDs by ``common`` for each vertex. Each vertex's IDs must be in ascending order."""
    order = np.lexsort((-common, vertex))
    starts = run_starts(vertex[order])
    top_idx = order[_spans(starts, np.minimum(np.diff(starts, append=len(order)), k))]
    return _lists(vertex[top_idx], ids[top_idx], common[top_idx])


class _Block:
    """The concatenated adjacency lists received by one block. Each entry holds a ``vertex`` and its hubs."""

    def __init__(self, packets: pa.Table, blocks: int, hubs: np.ndarray) -> None:
        def decode(name: str, dtype: type = np.int64) -> np.ndarray:
            return np.hstack(
                [
                    unpack(data.as_py()).astype(dtype, copy=False)
                    for data in packets[name]
                ]
            )

        (self.middle, self.sizes), (self.vertex,), (flags,) = (
            decode("lists"),
            decode("ends"),
            decode("marks", np.int32),
        )
        self.hubs = hubs
        self.n_hubs = flags >> 1
        self.is_wide = flags % 2 == 1
        self.hub, self.hubs_end = decode("hubs", np.int32)[0], np.cumsum(
            self.n_hubs, dtype=np.int64
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        local_entries = []
        for start in range(0, len(self.vertex), PATHS_PER_STEP):
            is_local = (
                hash_to_buckets(self.vertex[start : start + PATHS_PER_STEP], blocks)
                == packets["block"][0].as_py()
            )
            local_entries.append(
                start
                + np.flatnonzero(
                    is_local & ~self.is_wide[start : start + PATHS_PER_STEP]
                )
            )
        self.own = np.concatenate(local_entries)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return batches of path source entries and their adjacency list indices. No vertex spans two batches."""
        entries = self.own[np.argsort(self.vertex[self.own])]
        list_idx = np.searchsorted(self.starts, entries, "right") - 1
        vertex_starts = run_starts(self.vertex[entries])
        splits = vertex_starts[
            run_starts(np.cumsum(self.sizes[list_idx])[vertex_starts] // PATHS_PER_STEP)
        ][1:]
        return zip(np.split(entries, splits), np.split(list_idx, splits))

    def _hub_keys(self, entries: np.ndarray, src_idx: np.ndarray) -> np.ndarray:
        """Encode ``(src_idx, hub)`` as one integer key for every hub of every entry."""
        sizes = self.n_hubs[entries]
        return (
            np.repeat(src_idx * len(self.hubs), sizes)
            + self.hub[_spans(self.hubs_end[entries] - sizes, sizes)]
        )

    def rank(
        self, entries: np.ndarray, list_idx: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        vertices, entry_src_idx = np.unique(self.vertex[entries], return_inverse=True)
        src_hubs, dst_entries = self._hub_keys(entries, entry_src_idx), _spans(
            self.starts[list_idx], self.sizes[list_idx]
        )
        src_idx, dst = (
            np.repeat(entry_src_idx, self.sizes[list_idx]),
            self.vertex[dst_entries],
        )
        # A path that returns to its source identifies the middle vertex as a direct neighbor.
        is_round_trip = dst == vertices[src_idx]
        dst[is_round_trip] = self.middle[list_idx]
        pair_keys = src_idx * len(dst) + np.unique(dst, return_inverse=True)[1]
        order = np.argsort(pair_keys)
        starts = run_starts(pair_keys[order])
        common = np.diff(starts, append=len(order))
        is_adjacent = np.maximum.reduceat(is_round_trip[order], starts)
        src_idx, dst, dst_entries = (
            values[order[starts]] for values in (src_idx, dst, dst_entries)
        )

        hub_pair_idx = np.repeat(np.arange(len(dst)), self.n_hubs[dst_entries])
        common += np.bincount(
            hub_pair_idx[np.isin(self._hub_keys(dst_entries, src_idx), src_hubs)],
            minlength=len(dst),
        )
        to_hub = np.isin(dst, self.hubs)
        is_adjacent[to_hub] |= np.isin(
            src_idx[to_hub] * len(self.hubs) + np.searchsorted(self.hubs, dst[to_hub]),
            src_hubs,
        )
        src = vertices[src_idx]
        to_wide = self.is_wide[dst_entries] & ~is_adjacent
        # A pair that shares only hubs scores at most the vertex's hub count. If k endpoints exceed that bound,
        # no neighbor can reach the top k through hubs alone, so the neighbor list is not needed.
        n_hubs = np.zeros(len(vertices), np.int32)
        n_hubs[entry_src_idx] = self.n_hubs[entries]
        n_above_bound = np.bincount(
            src_idx[~is_adjacent & (common > n_hubs[src_idx])], minlength=len(vertices)
        )
        needs_neighbors = ((n_hubs > 0) & (n_above_bound < k))[entry_src_idx]
        yield _top_k_per_vertex(
            src[~is_adjacent], dst[~is_adjacent], common[~is_adjacent], k
        )
        yield _top_k_per_vertex(dst[to_wide], src[to_wide], common[to_wide], k)
        yield _lists(
            self.vertex[entries[needs_neighbors]],
            self.middle[list_idx[needs_neighbors]],
            np.zeros_like(entries[needs_neighbors]),
            True,
        )


def top_k_path_endpoints(
    arcs_df: DataFrame, n_arcs: int, n_paths: int, hubs: Sequence[int], k: int
) -> DataFrame:
    """Return ``vertex, ids, common, is_joined`` lists holding each vertex's top ``k`` non-adjacent two-hop endpoints.

    Each row of ``arcs_df`` has a ``vertex``, its ``hubs`` and ``is_wide`` flag, and a middle vertex as ``neighbor``.
    The caller must handle paths between two wide vertices. ``common`` is a pair's path count plus its shared hub
    count. For a non-wide vertex, a row with ``is_joined`` set lists its middle vertices, and is emitted only if one
    of them could still reach the top ``k`` through shared hubs alone.
    """
    n_senders = task_count(arcs_df.sparkSession, n_arcs)
    blocks = task_count(arcs_df.sparkSession, n_paths // PATHS_PER_ROW)
    hub_ids = np.sort(np.array(hubs, np.int64))

    def pack_adjacency_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by(
            [("neighbor", "ascending"), ("vertex", "ascending")]
        )
        middle, vertex, flags = (
            table[name].to_numpy() for name in ("neighbor", "vertex", "marks")
        )
        hub_idx = np.searchsorted(
            hub_ids, table["hubs"].combine_chunks().flatten().to_numpy()
        )
        n_hubs = flags >> 1
        starts = run_starts(middle)
        hub_starts = np.cumsum(n_hubs) - n_hubs
        sizes = np.diff(starts, append=len(middle))
        routing_keys = hash_to_buckets(vertex, blocks) * len(starts) + np.repeat(
            np.arange(len(starts)), sizes
        )
        block_ids, list_idx = np.divmod(
            distinct(routing_keys[flags % 2 == 0]), len(starts)
        )
        for block_id, block_lists in zip(
            block_ids[run_starts(block_ids)],
            np.split(list_idx, run_starts(block_ids))[1:],
        ):
            entries = _spans(starts[block_lists], sizes[block_lists])
            packet = {
                "block": np.int32(block_id),
                "lists": pack([middle[starts[block_lists]], sizes[block_lists]]),
                "ends": pack([vertex[entries]]),
                "marks": pack([flags[entries]], gaps=False),
                "hubs": pack(
                    [hub_idx[_spans(hub_starts[entries], n_hubs[entries])]], gaps=False
                ),
            }
            yield pa.record_batch({name: [value] for name, value in packet.items()})

    def rank_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(pa.Table.from_batches(list(batches)), blocks, hub_ids)
        for entries, list_idx in block.steps():
            yield from block.rank(entries, list_idx, k)

    sender = pmod(xxhash64("neighbor"), lit(n_senders)).cast("int").alias("sender")
    flags = expr("2 * nvl(array_size(hubs), 0) + if(is_wide, 1, 0) AS marks")
    flagged_df = arcs_df.select(
        sender, "neighbor", "vertex", "hubs", flags
    ).repartitionById(n_senders, "sender")
    packets_df = flagged_df.groupBy("sender").applyInArrow(
        pack_adjacency_lists, BLOCK_INPUT_SCHEMA
    )
    return (
        packets_df.repartitionById(blocks, "block")
        .groupBy("block")
        .applyInArrow(rank_block, RANKED_SCHEMA)
    )

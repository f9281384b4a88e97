"""Triangle enumeration that shuffles compressed edge tiles instead of an adjacency list per edge.

Vertices are hashed to one of ``C`` colours, and the edges between two colours form a tile. Each colour triple is
searched independently using its three tiles (Suri and Vassilvitskii, 2011). Each edge is therefore replicated
``C`` times, at a few bytes per copy, regardless of the degrees of its endpoints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trisketch.functions.stats import total
from trisketch.plans.blocks import (
    PACKET_SCHEMA,
    build_packets,
    distinct,
    hash_to_buckets,
    pack_rows,
    pack,
    packet_table,
    unpack_records,
    run_starts,
    unpack,
)
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import task_count

EDGES_PER_TRIPLE = 4_000_000
# Approximate number of wedges (two-edge paths) a task processes per batch.
PATHS_PER_STEP = 250_000
TILES = "block INT, n_edges BIGINT, ids BINARY, pairs BINARY"


def _decode_tile(tile: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's vertex IDs and, for each edge, the indices of its two endpoints in that array."""
    vertex_ids = unpack(tile["ids"])[0]
    return vertex_ids, *np.divmod(unpack(tile["pairs"])[0], len(vertex_ids))


def _tile_edge_ids(tile: dict) -> np.ndarray:
    return (tile["block"] << 32) + np.arange(tile["n_edges"])


def _merge_tiles(tiles: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode several tiles into one graph, in the same format as ``_decode_tile``."""
    vertex_ids = distinct(np.concatenate([unpack(tile["ids"])[0] for tile in tiles]))
    endpoints = []
    for tile_vertex_ids, u, v in map(_decode_tile, tiles):
        merged_indices = np.searchsorted(vertex_ids, tile_vertex_ids).astype(np.int32)
        endpoints.append([merged_indices[u], merged_indices[v]])
    return vertex_ids, *np.concatenate(endpoints, axis=1)


def _enumerate_triangles(
    n: int, u: np.ndarray, v: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of triangles as vertex indices ``a, b, c`` (by ascending degree) and edge indices ``ab, ac, bc``."""
    vertices_by_rank = np.argsort(
        np.bincount(u, minlength=n) + np.bincount(v, minlength=n), kind="stable"
    )
    rank = np.argsort(vertices_by_rank).astype(np.int32)
    arcs = np.minimum(rank[u], rank[v]).astype(np.int64) * n + np.maximum(
        rank[u], rank[v]
    )
    arc_to_edge = np.argsort(arcs).astype(np.int32)
    arcs.sort()
    src = (arcs // n).astype(np.int32)
    dst = (arcs % n).astype(np.int32)
    offsets = np.append(0, np.cumsum(np.bincount(src, minlength=n))).astype(np.int32)
    # Order wedges by their middle-ranked vertex so each batch searches only a short range of arcs for closing edges.
    arcs_by_dst = np.argsort(dst).astype(np.int32)
    wedge_counts = offsets[src[arcs_by_dst] + 1] - arcs_by_dst - 1
    split_points = run_starts(
        np.cumsum(wedge_counts, dtype=np.int64) // PATHS_PER_STEP
    )[1:]
    for batch_arcs, counts in zip(
        np.split(arcs_by_dst, split_points), np.split(wedge_counts, split_points)
    ):
        start = offsets[dst[batch_arcs[0]]]
        end = offsets[dst[batch_arcs[-1]] + 1]
        if start < end:
            ac = np.arange(counts.sum()) + np.repeat(
                batch_arcs + 1 - (np.cumsum(counts) - counts), counts
            )
            closing_arcs = (
                np.repeat(dst[batch_arcs].astype(np.int64) * n, counts) + dst[ac]
            )
            bc = start + np.searchsorted(arcs[start : end - 1], closing_arcs)
            closed_wedges = np.flatnonzero(arcs[bc] == closing_arcs)
            ab = np.repeat(batch_arcs, counts)[closed_wedges]
            ac = ac[closed_wedges]
            bc = bc[closed_wedges]
            yield vertices_by_rank[np.array([src[ab], dst[ab], dst[ac]])], arc_to_edge[
                np.array([ab, ac, bc])
            ]


class Tiles:
    """A simple graph stored as tiles, built from about ``rows`` BIGINT edges ``u < v`` that may include duplicates."""

    def __init__(self, edges: DataFrame, rows: int) -> None:
        self._tasks = task_count(edges.sparkSession, rows)
        min_colors = math.ceil(math.sqrt(6 * rows / EDGES_PER_TRIPLE))
        self.colors = colors = max(min_colors, math.floor((6 * self._tasks) ** (1 / 3)))

        def assign_tiles(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            endpoints = endpoints[:, np.lexsort(endpoints[::-1])]
            endpoints = endpoints[
                :, np.append(True, (endpoints[:, 1:] != endpoints[:, :-1]).any(axis=0))
            ]
            low_color, high_color = np.sort(hash_to_buckets(endpoints, colors), axis=0)
            return low_color * colors + high_color, endpoints

        def encode_tile(key: tuple, packets: pa.Table) -> pa.Table:
            vertex_ids, endpoints = np.unique(
                unpack_records(packets), return_inverse=True
            )
            u, v = endpoints.reshape(2, -1)
            pairs = distinct(u * len(vertex_ids) + v)
            return pa.table(
                {
                    "block": key,
                    "n_edges": [len(pairs)],
                    "ids": [pack([vertex_ids])],
                    "pairs": [pack([pairs])],
                }
            )

        packets = pack_rows(edges.select("u", "v"), assign_tiles).repartition(
            self._tasks, "block"
        )
        tiles = ScratchTable.write(
            packets.groupBy("block").applyInArrow(encode_tile, TILES),
            "tiles",
            n_edges=total("n_edges"),
        )
        self._tiles = tiles.frame
        self.n_edges = tiles.metrics["n_edges"]

    def edges(self) -> DataFrame:
        """Return the distinct edges as ``u, v, label``, where ``label`` is a unique edge ID."""

        def decode_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (
                batch[i : i + 1].to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            ):
                vertex_ids, u, v = _decode_tile(tile)
                yield from pa.table(
                    {
                        "u": vertex_ids[u],
                        "v": vertex_ids[v],
                        "label": _tile_edge_ids(tile),
                    }
                ).to_batches(PATHS_PER_STEP)

        return self._tiles.mapInArrow(decode_edges, "u BIGINT, v BIGINT, label BIGINT")

    def vertices(self) -> DataFrame:
        """Return the distinct edge endpoints in a ``vertex`` column."""
        num_partitions = self._tasks

        def partition_vertices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for vertex_ids in (
                unpack(data.as_py()) for batch in batches for data in batch["ids"]
            ):
                yield from packet_table(
                    build_packets(
                        hash_to_buckets(vertex_ids[0], num_partitions), 0, vertex_ids
                    )
                ).to_batches()

        def deduplicate_vertices(packets: pa.Table) -> pa.Table:
            return pa.table({"vertex": distinct(unpack_records(packets)[0])})

        packets = (
            self._tiles.select("ids")
            .mapInArrow(partition_vertices, PACKET_SCHEMA)
            .repartitionById(num_partitions, "block")
        )
        return packets.groupBy("block").applyInArrow(
            deduplicate_vertices, "vertex BIGINT"
        )

    def triangles(self, as_sides: bool = False) -> DataFrame:
        """Return each triangle once, as vertices ``a, b, c`` or, with ``as_sides``, as edge IDs ``ab, ac, bc``."""
        colors = self.colors
        columns = ("ab", "ac", "bc") if as_sides else ("a", "b", "c")

        def find_triangles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = [tile for batch in batches for tile in batch.to_pylist()]
            vertex_ids, u, v = _merge_tiles(tiles)
            vertex_colors = hash_to_buckets(vertex_ids, colors)
            edge_ids = (
                np.concatenate([*map(_tile_edge_ids, tiles)]) if as_sides else None
            )
            for vertex_idx, edge_idx in _enumerate_triangles(len(vertex_ids), u, v):
                # A triple with a repeated colour also finds that colour's monochromatic triangles; avoid duplicates.
                in_triple = (
                    vertex_colors[vertex_idx].sum(axis=0) == tiles[0]["color_sum"]
                )
                yield pa.record_batch(
                    dict(
                        zip(
                            columns,
                            (
                                edge_ids[edge_idx[:, in_triple]]
                                if as_sides
                                else vertex_ids[vertex_idx[:, in_triple]]
                            ),
                        )
                    )
                )

        replicated_df = (
            self._tiles.selectExpr("*", f"explode(sequence(0, {colors - 1})) AS third")
            .selectExpr(
                "*",
                f"sort_array(array(int(block div {colors}), block % {colors}, third)) AS c",
            )
            .selectExpr(
                *self._tiles.columns,
                "c[0] + c[1] + c[2] AS color_sum",
                "int(c[0] + c[1] * (c[1] + 1) div 2 + c[2] * (c[2] + 1) * (c[2] + 2) div 6) AS triple",
            )
        )
        tiles_by_triple = replicated_df.repartitionById(
            math.comb(colors + 2, 3), "triple"
        ).groupBy("triple")
        return tiles_by_triple.applyInArrow(
            find_triangles, ", ".join(f"{name} BIGINT" for name in columns)
        )

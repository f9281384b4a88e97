"""Maximal clique enumeration from triangles.

Vertices are ranked by degree, and each searches only the subgraph induced by its higher-ranked neighbours, which is
small even for a hub. This finds every clique that cannot be extended by a vertex ranked above its lowest member. If
lower-ranked vertices can extend a clique, the search from the highest of them finds exactly that clique plus itself.
A candidate is therefore non-maximal if and only if it equals another candidate minus its lowest vertex, and an anti
join removes it. No task needs to load a hub's lower-ranked neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from trisketch.operators.graph import Multigraph
from trisketch.plans.scratch import materialize
from trisketch.plans.skew import task_count

CLIQUES_PER_BATCH = 10_000


def _higher_neighbor_cliques(triangles: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``lowest, others`` per maximal clique of each vertex's higher-ranked neighbours, from ``a, b, c`` rows."""
    schema = pa.schema({"lowest": pa.int64(), "others": pa.list_(pa.int64())})
    batch_size = CLIQUES_PER_BATCH

    def iter_set_bits(bits: int) -> Iterator[int]:
        while bits:
            yield (highest := bits.bit_length() - 1)
            bits ^= 1 << highest

    def bron_kerbosch(adjacency: dict[int, int]) -> Iterator[int]:
        """Yield maximal cliques using Bron-Kerbosch with Tomita pivoting. Vertex sets are integer bitmasks."""
        stack = [(0, (1 << len(adjacency)) - 1, 0)]
        while stack:
            clique, candidates, excluded = stack.pop()
            if not candidates | excluded:
                yield clique
                continue
            pivot = max(
                iter_set_bits(candidates | excluded),
                key=lambda v: (candidates & adjacency[v]).bit_count(),
            )
            for v in iter_set_bits(candidates & ~adjacency[pivot]):
                stack.append(
                    (
                        clique | 1 << v,
                        candidates & adjacency[v],
                        excluded & adjacency[v],
                    )
                )
                candidates, excluded = candidates ^ 1 << v, excluded | 1 << v

    def enumerate_cliques(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer = []
        for lowest, vertex_triangles in groupby(rows, lambda row: row[0]):
            bit_index = defaultdict(count().__next__)
            adjacency = defaultdict(int)
            for _, b, c in vertex_triangles:
                adjacency[bit_index[b]] |= 1 << bit_index[c]
                adjacency[bit_index[c]] |= 1 << bit_index[b]
            vertex_ids = list(bit_index)
            for clique in bron_kerbosch(adjacency):
                buffer.append(
                    {
                        "lowest": lowest,
                        "others": sorted(vertex_ids[i] for i in iter_set_bits(clique)),
                    }
                )
                if len(buffer) == batch_size:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)

    partitioned = triangles.repartition(num_partitions, "a").sortWithinPartitions("a")
    return partitioned.mapInArrow(
        enumerate_cliques, "lowest BIGINT, others ARRAY<BIGINT>"
    )


def maximal_cliques(edges: DataFrame) -> DataFrame:
    """Return the ``members``, sorted ascending, of every maximal clique with at least three vertices."""
    graph = Multigraph(edges)
    local_cliques = materialize(
        _higher_neighbor_cliques(
            graph.triangles(), task_count(edges.sparkSession, graph.n_edges)
        ),
        "cliques",
    )
    non_maximal = (
        local_cliques.filter(size("others") > 2)
        .selectExpr("others AS members")
        .distinct()
    )
    candidates = local_cliques.selectExpr(
        "sort_array(array_append(others, lowest)) AS members"
    )
    return candidates.join(non_maximal, "members", "left_anti")

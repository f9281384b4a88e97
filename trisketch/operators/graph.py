"""Graph representations optimized for joins, and the triangle search used by the graph operators.

Vertices are ranked by degree, and each edge is directed from its lower-ranked to its higher-ranked endpoint (Suri
and Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011). With ``m`` edges, this bounds each
vertex's out-degree at about ``sqrt(2m)`` regardless of its degree, so the forward adjacency lists are safe to store
as arrays. Each triangle is found exactly once, by intersecting the lists of its two lower-ranked vertices.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from trisketch.functions.stats import total
from trisketch.operators.edges import (
    canonical_edges,
    edge_endpoints,
    orient_edges,
    vertex_degrees,
)
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.skew import (
    hot_keys,
    is_hot_key,
    lookup_join,
    salted_join,
    sample_hot_keys,
    task_count,
)
from trisketch.plans.tiles import Tiles

# A BIGINT that is unique across the vertices of all graphs and increases with degree, four steps per doubling.
# It is the search's only join and sort key. It is materialized before use so that it cannot change.
RANK = "shiftleft(floor(4 * log2(degree)), 55) | monotonically_increasing_id() AS rank"
TRIANGLE_VERTICES = ("a", "b", "c")
TRIANGLE_EDGES = ("ab", "ac", "bc")
# Tiles are replicated once per color. Above this limit, fall back to adjacency lists, whose bytes per edge do not grow.
MAX_TILE_COLORS = 32
# Number of adjacency list entries that use about as much memory as one narrow row in a hash table.
LIST_ENTRIES_PER_ROW = 2
# Number of adjacency list entries that take about as long to shuffle as one narrow row.
SHUFFLED_ENTRIES_PER_ROW = 32
# Candidate bounds on adjacency list length. Shuffle volume is estimated for each before the actual bound is known.
LIST_LENGTHS = tuple(8**power for power in range(2, 8))
# Every vertex in an adjacency list except the last can be the middle vertex of a triangle.
EXPLODE_MIDDLE_SQL = "posexplode(slice(ranks, 1, size(ranks) - 1)) AS (i, rank_b)"


def _slice_after_middle(array_col: str) -> str:
    return f"slice({array_col}, i + 2, size({array_col}))"


class Multigraph:
    """The edges of one undirected graph, or of multiple graphs keyed by the ``by`` columns.

    Edges may be duplicated or reversed; self-loops and null endpoints are ignored. The input is scanned
    twice, once to rank the vertices and once to search, and is deduplicated during the search, so
    counting triangles needs no separate cleaning pass.
    """

    def __init__(
        self, edges: DataFrame, by: Sequence[str] = (), degrees: DataFrame | None = None
    ) -> None:
        """Pass ``degrees`` (``*by, vertex, degree`` for every vertex, self-loops optional) to skip the first scan."""
        self.by, self._known_degrees = tuple(by), degrees
        self.edges = edges.filter("u <> v").selectExpr(
            *by, "bigint(u) AS u", "bigint(v) AS v"
        )

    @cached_property
    def _vertices(self) -> ScratchTable:
        degrees = (
            vertex_degrees(self.edges, self.by)
            if self._known_degrees is None
            else self._known_degrees
        )
        ranked = degrees.selectExpr("*", RANK)
        sums_of_squares = array(
            *(F.sum(F.pow(least("degree", lit(length)), 2)) for length in LIST_LENGTHS)
        )
        return ScratchTable.write(
            ranked,
            "vertices",
            highest=F.max("degree"),
            ends=total("degree"),
            squares=sums_of_squares,
        )

    @property
    def _probe_weight(self) -> int:
        """Estimated cost of one probe row, including its adjacency list suffix, measured in narrow rows."""
        if not self.n_edges:
            return 1
        bound_index = min(
            bisect_left(LIST_LENGTHS, math.isqrt(2 * self.n_edges)),
            len(LIST_LENGTHS) - 1,
        )
        # In a clique, a third of the wedges (two-edge paths) have both edges directed away from the center vertex.
        shuffled_entries = self._vertices.metrics["squares"][bound_index] / 6
        return 1 + int(shuffled_entries / self.n_edges) // SHUFFLED_ENTRIES_PER_ROW

    @property
    def ranks(self) -> DataFrame:
        """Vertex ranks, as ``*by, vertex, rank``."""
        return self._vertices.frame.drop("degree")

    @property
    def n_vertices(self) -> int:
        return self._vertices.rows

    @property
    def n_edges(self) -> int:
        """Number of rows with distinct endpoints, plus any self-loops counted in the precomputed degrees."""
        return self._vertices.metrics["ends"] // 2

    @cached_property
    def hubs(self) -> DataFrame | None:
        """High-degree vertices that need salting, as ``vertex, *by, rank, salts``, or None if there are none."""
        if not is_hot_key(
            (self._vertices.metrics["highest"] or 0) * self._probe_weight
        ):
            return None
        return hot_keys(
            self._vertices.frame,
            ["vertex", *self.by, "rank"],
            col("degree") * self._probe_weight,
        )

    def hub_vertices(self) -> DataFrame | None:
        """Return the ``hubs`` as hot keys for a join on ``vertex, *by``."""
        return None if self.hubs is None else self.hubs.drop("rank")

    def join_vertices(
        self, rows: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join edge-like ``rows`` on ``join_key`` to a narrow ``lookup_df`` with one row per ``vertex``."""
        keyed_lookup = lookup_df.withColumnRenamed("vertex", join_key)
        return lookup_join(
            rows,
            keyed_lookup,
            [join_key, *self.by],
            self.n_vertices,
            how,
            self.hub_vertices,
        )

    def _searched_edges(self) -> DataFrame:
        # All duplicates of an edge land in the same task, which can only cause skew if its endpoints are hubs.
        return self.edges if self.hubs is None else canonical_edges(self.edges, self.by)

    def _edges_with_ranks(self) -> DataFrame:
        edges = self._searched_edges()
        for endpoint in ("u", "v"):
            edges = self.join_vertices(
                edges,
                self.ranks.withColumnRenamed("rank", f"rank_{endpoint}"),
                endpoint,
            )
        return edges

    @cached_property
    def _arcs(self) -> DataFrame:
        """Directed edges ``a, b`` with ``rank_a < rank_b``, partitioned by ``rank_a``."""
        arcs = self._edges_with_ranks().selectExpr(
            "*",
            "if(rank_u < rank_v, u, v) AS a",
            "if(rank_u < rank_v, v, u) AS b",
            # Make the ranks non-nullable, or one consumer would gain a null filter that prevents exchange reuse.
            "coalesce(least(rank_u, rank_v), 0) AS rank_a",
            "coalesce(greatest(rank_u, rank_v), 0) AS rank_b",
        )
        return arcs.repartition(
            task_count(arcs.sparkSession, self.n_edges * self._probe_weight), "rank_a"
        )

    def _rank_lists(self) -> DataFrame:
        """Return ``rank_a, *by, ranks``: each vertex's forward adjacency list, sorted and deduplicated."""
        return self._arcs.groupBy("rank_a", *self.by).agg(
            expr("sort_array(collect_set(rank_b)) AS ranks")
        )

    def _hub_ranks(self) -> DataFrame | None:
        return None if self.hubs is None else self.hubs.select("rank", "salts")

    def join_ranks(
        self, rows: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Join edge-like ``rows`` on ``join_key`` to a narrow ``lookup_df`` with one row per ``rank``."""
        return lookup_join(
            rows,
            lookup_df.withColumnRenamed("rank", join_key),
            [join_key],
            self.n_vertices,
            "inner",
            self._hub_ranks,
        )

    def with_forward_lists(
        self,
        rows: DataFrame,
        join_key: str,
        salt_by: str,
        adjacency: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``*by`` and the adjacency list ``ranks`` for the rank in ``join_key``. Hubs are salted by ``salt_by``."""
        keyed_adjacency = (
            self._rank_lists() if adjacency is None else adjacency
        ).withColumnRenamed("rank_a", join_key)
        size_in_rows = self.n_vertices + self.n_edges // LIST_ENTRIES_PER_ROW
        return salted_join(
            rows,
            keyed_adjacency,
            [join_key],
            size_in_rows,
            self._hub_ranks(),
            spread_by=[salt_by],
        )

    def _probe(
        self, adjacency: DataFrame, explode_expr: str, *probe_exprs: str
    ) -> DataFrame:
        """Explode each list, select ``probe_exprs`` and join to the adjacency list of the middle vertex ``rank_b``.

        Only the entries after ``b`` in the list of ``a`` can also be in the list of ``b``, so a probe row carries
        just that suffix, as ``rest``.
        """
        probes = adjacency.selectExpr("*", explode_expr).selectExpr(
            "rank_a", *probe_exprs
        )
        return self.with_forward_lists(probes, "rank_b", "rank_a", adjacency.drop("a"))

    def ranked_edges(self) -> DataFrame:
        """Return distinct edges as ``*by, rank_a, rank_b``. Adds no shuffle to a plan with ``ranked_triangles``."""
        return self._arcs.select(*self.by, "rank_a", "rank_b").distinct()

    def simple_edges(self) -> DataFrame:
        """Return distinct edges as ``*by, u, v``, in either direction. Adds no shuffle to a plan with ``triangles``."""
        return (
            self._arcs.select(*self.by, "rank_a", "rank_b", "a", "b")
            .distinct()
            .selectExpr(*self.by, "a u", "b v")
        )

    def _met_lists(self) -> DataFrame:
        return self._probe(
            self._rank_lists(),
            EXPLODE_MIDDLE_SQL,
            "rank_b",
            f"{_slice_after_middle('ranks')} AS rest",
        )

    def closing_ranks(self) -> DataFrame:
        """Return ``*by, rank_a, rank_b, closing``: the higher ranks, if any, that close a triangle with an edge."""
        return self._met_lists().selectExpr(
            *self.by, "rank_a", "rank_b", "array_intersect(ranks, rest) AS closing"
        )

    def ranked_triangles(self) -> DataFrame:
        """Return each triangle once as ``*by, rank_a, rank_b, rank_c``, identifying vertices by their ``ranks``."""
        closing_rank = explode(array_intersect("ranks", "rest")).alias("rank_c")
        return self._met_lists().select(*self.by, "rank_a", "rank_b", closing_rank)

    def triangle_counts(self) -> DataFrame:
        """Return ``*by, triangles``. With ``by``, graphs without triangles may be omitted."""
        return (
            self.closing_ranks()
            .groupBy(*self.by)
            .agg(total(size("closing")).alias("triangles"))
        )

    def sizes(self) -> DataFrame:
        """Return ``*by, n_edges, triangles``, counting distinct edges and triangles in the same pass."""
        # The last arc in a list cannot close a triangle, so it is joined back to its own list to get the list's length.
        probe_exprs = (
            "if(i + 1 < size(ranks), target, rank_a) AS rank_b",
            f"{_slice_after_middle('ranks')} AS rest",
        )
        joined = self._probe(
            self._rank_lists(), "posexplode(ranks) AS (i, target)", *probe_exprs
        )
        n_edges = total(expr("if(rank_a = rank_b, size(ranks), 0)")).alias("n_edges")
        triangles = total(size(array_intersect("ranks", "rest"))).alias("triangles")
        return joined.groupBy(*self.by).agg(n_edges, triangles)

    def triangles(self, with_corners: bool = True) -> DataFrame:
        """Return each triangle once as ``*by, a, b, c``, with its vertices in ascending rank order.

        If the edges have a ``label``, the three edge labels are returned as ``ab``, ``ac`` and ``bc``. With
        ``with_corners=False``, ``a, b, c`` are omitted and the search uses only ranks, so no vertex ids are shuffled.
        """
        if with_corners:
            source_cols, array_cols, neighbors_col = (
                ["a"],
                {"rank_b": "ranks", "b": "ids"},
                "ids",
            )
            probe_exprs = ["rank_b", "a", "ids[i] AS b"]
            output_exprs = [*self.by, *TRIANGLE_VERTICES]
        else:
            source_cols, array_cols, neighbors_col = [], {"rank_b": "ranks"}, "ranks"
            probe_exprs, output_exprs = ["rank_b"], [*self.by]
        probe_exprs += [f"{_slice_after_middle(neighbors_col)} AS rest"]
        if "label" in self.edges.columns:
            array_cols["label"] = "labels"
            probe_exprs += [
                "labels[i] AS ab",
                f"{_slice_after_middle('labels')} AS rest_labels",
            ]
            output_exprs += ["ab", "rest_labels[array_position(rest, c) - 1] AS ac"]
            output_exprs += [f"labels[array_position({neighbors_col}, c) - 1] AS bc"]
        adjacency = (
            self._arcs.groupBy("rank_a", *source_cols, *self.by)
            .agg(sort_array(collect_set(struct(*array_cols))).alias("arcs"))
            .selectExpr(
                "rank_a",
                *source_cols,
                *self.by,
                *(f"arcs.{field} AS {name}" for field, name in array_cols.items()),
            )
        )
        joined = self._probe(adjacency, EXPLODE_MIDDLE_SQL, *probe_exprs)
        return joined.selectExpr(
            "*", f"explode(array_intersect({neighbors_col}, rest)) AS c"
        ).selectExpr(*output_exprs)


class Graph(Multigraph):
    """A materialized simple graph, for algorithms that read its edges or degrees more than once."""

    def __init__(self, materialized_edges: DataFrame, by: Sequence[str] = ()) -> None:
        """``materialized_edges`` must be deduplicated, with ``u < v``. It may have a ``label`` of any orderable type."""
        super().__init__(materialized_edges, by)
        self.edges = materialized_edges

    @classmethod
    def from_simple(cls, simple_edges: DataFrame, by: Sequence[str] = ()) -> Graph:
        """Materialize the edges of a simple graph in the shared checkpoint directory."""
        return cls(materialize(simple_edges, "edges"), by)

    @classmethod
    def from_raw(cls, edges: DataFrame, by: Sequence[str] = ()) -> Graph:
        """Canonicalize and materialize edges that may include duplicates, reversed edges, self-loops and nulls."""
        return cls.from_simple(canonical_edges(edges, by), by)

    @property
    def vertices(self) -> DataFrame:
        """The vertex table, as ``*by, vertex, degree, rank``."""
        return self._vertices.frame

    @property
    def degrees(self) -> DataFrame:
        """Vertex degrees, as ``*by, vertex, degree``."""
        return self._vertices.frame.drop("rank")

    def _searched_edges(self) -> DataFrame:
        return self.edges


class TiledGraph(Tiles):
    """A single graph stored as compressed tiles, for listing triangles with little shuffling.

    ``edges`` may contain duplicates, reversed edges, self-loops and null endpoints. Pass an estimated row count
    as ``rows`` to avoid a ``count()``.
    """

    def __init__(self, edges: DataFrame, rows: int | None = None) -> None:
        super().__init__(orient_edges(edges), edges.count() if rows is None else rows)

    def triangles(self, as_sides: bool = False) -> DataFrame:
        if self.colors <= MAX_TILE_COLORS:
            return super().triangles(as_sides)
        edges = self.edges() if as_sides else self.edges().drop("label")
        return (
            Graph(edges)
            .triangles()
            .select(*(TRIANGLE_EDGES if as_sides else TRIANGLE_VERTICES))
        )


def incident_edges(
    edges: DataFrame, pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges that share an endpoint with any of the ``u, v`` pairs.

    These include the other two edges of every triangle containing such a pair, so a search limited to the
    pairs can prune the rest of the graph.
    """
    pair_endpoints = ScratchTable.write(
        edge_endpoints(pairs, by).distinct(), "pair-ends"
    )
    flagged_edges = edges
    for endpoint in ("u", "v"):
        lookup_df = pair_endpoints.frame.select(
            *by, col("vertex").alias(endpoint), lit(True).alias(f"touches_{endpoint}")
        )
        flagged_edges = lookup_join(
            flagged_edges,
            lookup_df,
            [endpoint, *by],
            pair_endpoints.rows,
            "left",
            partial(sample_hot_keys, edges, [endpoint, *by]),
        )
    return flagged_edges.filter(col("touches_u") | col("touches_v")).select(
        *edges.columns
    )

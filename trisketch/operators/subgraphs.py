"""Triangle enumeration for sampled subgraphs, without the cost of ranking every vertex of the full graph.

As in ``operators.graph``, every edge is oriented away from its lower-degree endpoint. Here the degrees are estimated
from a small row sample, and only the few high-degree vertices in it are ranked; edges between the other vertices
point to the greater id. Any vertex ordering yields the same triangles, and this one still keeps every forward
adjacency list short.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count_if,
    explode,
    least,
    size,
    when,
)

from trisketch.functions.stats import total
from trisketch.operators.edges import vertex_degrees
from trisketch.operators.graph import TRIANGLE_VERTICES
from trisketch.plans.combine import union_by_name
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import (
    hot_keys,
    is_hot_key,
    lookup_join,
    salted_join,
    task_count,
)

# Degrees are estimated from 1 in SAMPLING_INTERVAL rows. A vertex is heavy if sampled at least HEAVY_SAMPLE_COUNT times.
SAMPLING_INTERVAL = 64
HEAVY_SAMPLE_COUNT = 3


class Subgraphs:
    """Sampled subgraphs that are searched independently, identified by the INT column ``subgraph``.

    Edges may be duplicated and appear in both directions; self-loops and null endpoints are ignored.
    """

    def __init__(
        self,
        edges: DataFrame,
        assign_subgraphs: Callable[[DataFrame], DataFrame],
        replication_factor: int = 1,
        by: Sequence[str] = (),
    ) -> None:
        """Build the forward adjacency lists of each subgraph.

        ``assign_subgraphs`` must emit each row about ``replication_factor`` times, with a non-null ``subgraph``
        that depends only on the edge's endpoints.
        """
        self.keys = (*by, "subgraph")
        edges = edges.filter("u <> v").selectExpr(
            *by, "bigint(u) AS u", "bigint(v) AS v"
        )
        is_heavy = col("degree") >= HEAVY_SAMPLE_COUNT
        sampled_degrees = vertex_degrees(
            edges.sample(1 / SAMPLING_INTERVAL, seed=0), by
        )
        degrees = ScratchTable.write(
            sampled_degrees,
            "degrees",
            ends=total("degree"),
            heavy=count_if(is_heavy),
            most=F.max("degree"),
        )
        for endpoint in ("u", "v"):
            heavy_vertices = degrees.frame.filter(is_heavy).toDF(
                *by, endpoint, f"degree_{endpoint}"
            )
            edges = lookup_join(
                edges, heavy_vertices, [endpoint, *by], degrees.metrics["heavy"], "left"
            ).fillna(0, [f"degree_{endpoint}"])

        self._hubs = None
        if is_hot_key((degrees.metrics["most"] or 0) * SAMPLING_INTERVAL):
            self._hubs = hot_keys(
                degrees.frame, ["vertex", *by], col("degree") * SAMPLING_INTERVAL
            )
            # All duplicates of an edge are shuffled to one task. They can only cause skew if both endpoints are heavy.
            both_heavy = least("degree_u", "degree_v") > 0
            edges = union_by_name(
                edges.filter(~both_heavy), edges.filter(both_heavy).distinct()
            )

        is_forward = "degree_u < degree_v OR degree_u = degree_v AND u < v"
        # Make ``a`` non-nullable, or one consumer of the shuffle below would gain a null filter and break exchange reuse.
        endpoint_exprs = (
            f"coalesce(if({is_forward}, u, v), 0) AS a",
            f"if({is_forward}, v, u) AS b",
        )
        arcs = assign_subgraphs(edges).selectExpr(*self.keys, *endpoint_exprs)
        self._n_arcs = (
            degrees.metrics["ends"] * SAMPLING_INTERVAL // 2 * replication_factor
        )
        self._lists = (
            arcs.repartition(
                task_count(edges.sparkSession, self._n_arcs), "a", *self.keys
            )
            .groupBy("a", *self.keys)
            .agg(collect_set("b").alias("targets"))
        )

    def _probe(
        self, neighbors_expr: str = "if(size(targets) > 1, targets, NULL)"
    ) -> DataFrame:
        """Join each adjacency list (``targets``) to the list (``further``) of each vertex ``b`` in ``neighbors_expr``."""
        probes = self._lists.selectExpr("*", f"explode({neighbors_expr}) AS b")
        adjacency_lists = self._lists.toDF("b", *self.keys, "further")
        return salted_join(
            probes,
            adjacency_lists,
            ["b", *self.keys],
            self._n_arcs,
            self._hubs,
            spread_by=["a"],
        )

    def triangles(self) -> DataFrame:
        """Return one ``*keys, a, b, c`` row per triangle, with the vertices in no particular order."""
        triangles = self._probe().withColumn(
            "c", explode(array_intersect("targets", "further"))
        )
        return triangles.select(*self.keys, *TRIANGLE_VERTICES)

    def triangle_counts(self) -> DataFrame:
        """Return ``*keys, triangles``. Subgraphs without triangles may be omitted."""
        triangle_count = total(size(array_intersect("targets", "further"))).alias(
            "triangles"
        )
        return self._probe().groupBy(*self.keys).agg(triangle_count)

    def sizes(self) -> DataFrame:
        """Return ``*keys, n_edges, triangles``. Each list also matches itself, so one join counts distinct edges too."""
        joined = self._probe(
            "if(size(targets) > 1, array_append(targets, a), array(a))"
        )
        is_self_match = col("a") == col("b")
        return joined.groupBy(*self.keys).agg(
            total(when(is_self_match, size("targets"))).alias("n_edges"),
            total(
                when(~is_self_match, size(array_intersect("targets", "further")))
            ).alias("triangles"),
        )

"""Counts of the six connected four-vertex motifs.

See Pinar, Seshadhri and Vishal, "ESCAPE: efficiently counting all 5-vertex subgraphs", 2017. Only 4-cycles and
4-cliques need a search. The other motifs are derived from degrees and triangle counts, so all stars centred on a hub
are counted from a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, explode, size

from trisketch.functions.stats import n_choose_2, n_choose_3, decimal_product
from trisketch.operators.graph import Multigraph
from trisketch.plans.combine import add_up, count_by
from trisketch.plans.scratch import materialize

COUNT_TYPE = "DECIMAL(38,0)"
# For each motif, ordered densest first: the number of non-induced copies of it in each denser motif.
MOTIF_CONTAINMENT = {
    "cliques": {},
    "diamonds": {"cliques": 6},
    "tailed_triangles": {"diamonds": 4, "cliques": 12},
    "cycles": {"diamonds": 1, "cliques": 3},
    "stars": {"tailed_triangles": 1, "diamonds": 2, "cliques": 4},
    "paths": {"cycles": 4, "tailed_triangles": 2, "diamonds": 6, "cliques": 12},
}


def _count_four_cycles(graph: Multigraph) -> DataFrame:
    """Count 4-cycles as pairs of two-hop paths from a cycle's highest-ranked vertex to the opposite vertex."""
    arcs = graph.ranked_edges().selectExpr(
        "stack(2, rank_a, rank_b, rank_b, rank_a) AS (middle, opposite)"
    )
    paths = graph.with_forward_lists(arcs, "middle", "opposite").withColumn(
        "top", explode("ranks")
    )
    path_counts = count_by(
        paths.filter("top > opposite"), [*graph.by, "top", "opposite"], "paths"
    )
    return path_counts.select(
        *graph.by, n_choose_2("paths").cast(COUNT_TYPE).alias("cycles")
    )


def _count_four_cliques(graph: Multigraph) -> DataFrame:
    """Count 4-cliques as an edge plus two adjacent vertices that each close a triangle on it."""
    closing_ranks = graph.closing_ranks().filter("size(closing) > 1")
    triangles = closing_ranks.selectExpr(
        "rank_a", "closing", "explode(closing) AS third"
    )
    joined = graph.with_forward_lists(triangles, "third", "rank_a")
    return joined.select(
        *graph.by,
        size(array_intersect("closing", "ranks")).cast(COUNT_TYPE).alias("cliques"),
    )


def four_vertex_motifs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, paths, stars, cycles, tailed_triangles, diamonds, cliques`` for every graph in ``edges``.

    Every connected set of four vertices is counted once, as the motif of its induced subgraph.
    """
    graph = Multigraph(edges, by)
    sides = graph.ranked_triangles().selectExpr(
        *by,
        "stack(3, rank_a, rank_b, rank_a, rank_c, rank_b, rank_c) AS (rank_a, rank_b)",
        "1 AS support",
    )
    arcs = materialize(
        add_up([*by, "rank_a", "rank_b"], graph.ranked_edges(), sides),
        "supported-edges",
    )
    endpoints = arcs.selectExpr(*by, "explode(array(rank_a, rank_b)) AS rank")
    degrees = materialize(count_by(endpoints, [*by, "rank"], "degree"), "degrees")
    for end in "ab":
        arcs = graph.join_ranks(
            arcs, degrees.selectExpr("rank", f"degree AS degree_{end}"), f"rank_{end}"
        )

    degree_a = col("degree_a")
    degree_b = col("degree_b")
    support = col("support")
    per_edge = arcs.select(
        *by,
        (decimal_product(degree_a - 1, degree_b - 1) - support).alias("paths"),
        decimal_product(support, degree_a + degree_b - 4).alias("tails_twice"),
        n_choose_2(support).cast(COUNT_TYPE).alias("diamonds"),
    )
    stars = degrees.select(*by, n_choose_3("degree", wide=True).alias("stars"))
    counts = add_up(
        by,
        per_edge,
        stars,
        _count_four_cycles(graph),
        _count_four_cliques(graph),
        edges.select(*by),
    )
    counts = counts.withColumn("tailed_triangles", col("tails_twice") / 2)
    for motif, denser_motifs in MOTIF_CONTAINMENT.items():
        overcount = sum(
            copies * col(denser_motif) for denser_motif, copies in denser_motifs.items()
        )
        counts = counts.withColumn(
            motif, (col(motif).cast(COUNT_TYPE) - overcount).cast(COUNT_TYPE)
        )
    return counts.select(*by, *reversed(MOTIF_CONTAINMENT))

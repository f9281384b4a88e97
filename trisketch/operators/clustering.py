"""Triangle counts per vertex and per edge, and the clustering metrics derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_slope,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from trisketch.functions.hashing import DEFAULT_SEED, chance, uniform_hash
from trisketch.functions.stats import n_choose_2, safe_divide, total
from trisketch.operators.edges import symmetrize_edges, orient_edges
from trisketch.operators.graph import Graph, Multigraph
from trisketch.plans.combine import add_up, count_by, union_by_name
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.skew import lookup_join

# The error bound of a sampled clustering coefficient corresponds to this many standard deviations.
CONFIDENCE_SIGMAS = 5.0
# A vertex with q probes (sampled wedges) is downsampled to about NEIGHBORS_PER_PROBE * q + SPARE_NEIGHBORS neighbours.
NEIGHBORS_PER_PROBE = 4
SPARE_NEIGHBORS = 40


def vertex_clustering(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, vertex, degree, triangles, clustering`` for every vertex.

    ``clustering`` is the local clustering coefficient, the fraction of adjacent neighbour pairs; null for degree 1.
    """
    graph = Multigraph(edges, by)
    counts = add_up(
        ["rank"],
        graph.ranked_edges().selectExpr(
            "explode(array(rank_a, rank_b)) AS rank", "1 AS degree"
        ),
        graph.ranked_triangles().selectExpr(
            "explode(array(rank_a, rank_b, rank_c)) AS rank", "1 AS triangles"
        ),
    )
    clustering = safe_divide("triangles", n_choose_2("degree")).alias("clustering")
    return counts.join(graph.ranks, "rank").select(
        *by, "vertex", "degree", "triangles", clustering
    )


def triangle_edges(triangles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each triangle into its three edges as ``*by, u, v``, with ``u < v``."""
    edge_structs = (
        struct(least(*edge).alias("u"), greatest(*edge).alias("v"))
        for edge in ("ab", "ac", "bc")
    )
    return triangles.select(*by, inline(array(*edge_structs)))


def edge_support(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, u, v, support``, the number of triangles containing each edge (0 if there are none)."""
    contributions = triangle_edges(Multigraph(edges, by).triangles(), by).withColumn(
        "support", lit(1)
    )
    return add_up(
        [*by, "u", "v"], orient_edges(edges.select(*by, "u", "v")), contributions
    )


def graph_transitivity(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each graph's vertex, edge, wedge (two-edge path) and triangle counts, and two clustering metrics.

    ``transitivity`` is the fraction of wedges that are closed, and ``avg_clustering`` is the mean clustering
    coefficient of the vertices with at least two neighbours. Both are null if the graph has no wedges.
    """
    vertices = vertex_clustering(edges, by)
    if by:
        vertices = union_by_name(vertices, edges.select(*by))
    wedges = total(n_choose_2("degree"))
    closed_wedges = total("triangles")
    return vertices.groupBy(*by).agg(
        count("vertex").alias("n_vertices"),
        shiftright(total("degree"), 1).alias("n_edges"),
        wedges.alias("wedges"),
        call_function("div", closed_wedges, lit(3)).alias("triangles"),
        safe_divide(closed_wedges, wedges).alias("transitivity"),
        avg("clustering").alias("avg_clustering"),
    )


def triangle_degree_fit(edges: DataFrame) -> DataFrame:
    """Regress ``ln(1 + triangles)`` on ``ln(degree)`` over the vertices with at least two neighbours.

    Each such vertex gets the ``intercept``, the ``slope`` and its observed-to-fitted ``ratio``: far below
    1 is star-like, far above is clique-like. All three are null if there is only one distinct degree.
    """
    vertices = vertex_clustering(edges).filter(col("degree") > 1).drop("clustering")
    x, y = log("degree"), log1p("triangles")
    has_degree_variance = F.min("degree") < F.max("degree")
    vertex_table = ScratchTable.write(
        vertices,
        "vertex-triangles",
        intercept=when(has_degree_variance, regr_intercept(y, x)),
        slope=when(has_degree_variance, regr_slope(y, x)),
    )
    fitted = vertex_table.frame.withColumns(
        {
            name: lit(value).cast("double")
            for name, value in vertex_table.metrics.items()
        }
    )
    return fitted.withColumn(
        "ratio", (col("triangles") + 1) / exp(col("intercept") + col("slope") * x)
    )


def _floor_power_of_two(col_name: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(col_name)) - 1
    )


def approx_clustering_by_degree(
    edges: DataFrame, error: float = 0.02, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate mean clustering per power-of-two degree bin, as ``min_degree, n_vertices, est_clustering``.

    Samples random wedges in each bin and counts how many are closed (Seshadhri, Pinar and Kolda, "Triadic
    measures on graphs: the power of wedge sampling", 2013). The sample size depends only on the absolute
    ``error``, and no triangles are enumerated. Vertices of degree 1 are excluded.
    """
    if not 0 < error < 1:
        raise ValueError(f"error must lie between 0 and 1, got {error}")
    # Drawing from a downsampled neighbour list inflates the variance by a factor of 1 + 2 / NEIGHBORS_PER_PROBE.
    probes_per_bin = math.ceil(
        (1 + 2 / NEIGHBORS_PER_PROBE) * (CONFIDENCE_SIGMAS * 0.5 / error) ** 2
    )
    graph = Graph.from_raw(edges)
    binned_vertices = graph.degrees.filter(col("degree") > 1).withColumn(
        "min_degree", _floor_power_of_two("degree")
    )
    bin_sizes = materialize(
        count_by(binned_vertices, ["min_degree"], "n_vertices"), "degree-bands"
    )

    # Large bins probe a sample of their vertices once each; small bins probe every vertex equally often.
    sampling_rate = probes_per_bin / col("n_vertices")
    sampled_vertices = (
        lookup_join(binned_vertices, bin_sizes, ["min_degree"], table_rows=64)
        .filter(chance(seed, "vertex") < sampling_rate)
        .select("vertex", "degree", "min_degree", ceil(sampling_rate).alias("probes"))
    )
    centers = ScratchTable.write(sampled_vertices, "wedge-centers")
    target_neighbor_count = NEIGHBORS_PER_PROBE * col("probes") + SPARE_NEIGHBORS
    neighborhoods = (
        lookup_join(
            symmetrize_edges(graph.edges),
            centers.frame,
            ["vertex"],
            centers.rows,
            find_hot=graph.hub_vertices,
        )
        .filter(
            chance(seed + 1, "vertex", "neighbor") * col("degree")
            < target_neighbor_count
        )
        .groupBy("vertex", "min_degree", "probes")
        .agg(sort_array(collect_list("neighbor")).alias("neighbors"))
        .filter(size("neighbors") > 1)
    )
    n_neighbors = size("neighbors")
    first_idx = uniform_hash(seed + 2, "vertex", "probe") % n_neighbors
    second_idx = (
        first_idx + 1 + uniform_hash(seed + 3, "vertex", "probe") % (n_neighbors - 1)
    ) % n_neighbors
    wedges = neighborhoods.withColumn(
        "probe", explode(sequence(lit(1), "probes"))
    ).select(
        "min_degree",
        col("neighbors")[first_idx].alias("u"),
        col("neighbors")[second_idx].alias("v"),
    )
    probe_counts = ScratchTable.write(
        count_by(orient_edges(wedges), ["u", "v", "min_degree"], "probed"),
        "wedge-probes",
    )
    # Each edge matches at most one row per bin, so skip hot key detection.
    closed_wedges = lookup_join(
        graph.edges,
        probe_counts.frame,
        ["u", "v"],
        probe_counts.rows,
        find_hot=lambda: None,
    )
    counts = add_up(
        ["min_degree"],
        bin_sizes,
        probe_counts.frame.select("min_degree", "probed"),
        closed_wedges.select("min_degree", col("probed").alias("closed")),
    )
    return counts.select(
        "min_degree",
        "n_vertices",
        safe_divide("closed", "probed").alias("est_clustering"),
    )

"""Triangle-based graph structure queries: clustering, dense subgraphs, link prediction and spam detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.models.link_prediction import train_link_model
from trisketch.models.spam import train_spam_model
from trisketch.operators import (
    cliques,
    closure,
    clustering,
    cohesion,
    links,
    motifs,
    partitioning,
    recommendations,
)
from trisketch.plans.scratch import scratch_path
from trisketch.queries import sql
from trisketch.sources.tables import read_table


def vertex_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the triangle count and local clustering coefficient of each vertex."""
    return clustering.vertex_clustering(read_table(spark, sf_dir, "graph_edges"))


VERTEX_CLUSTERING_SQL = f"""
WITH {sql.graph_ctes()}
SELECT vertex, degree, triangles, triangles / nullif(degree * (degree - 1) / 2, 0) AS clustering FROM vertices
"""


def edge_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the triangles containing each edge, which distinguishes strong ties from bridges."""
    return clustering.edge_support(read_table(spark, sf_dir, "graph_edges"))


EDGE_SUPPORT_SQL = f"""
WITH {sql.graph_ctes()},
sides AS (SELECT unnest([v1, v1, v2]) AS u, unnest([v2, v3, v3]) AS v, 1 AS found FROM triangles)
SELECT u, v, count(found) AS support FROM edges LEFT JOIN sides USING (u, v) GROUP BY u, v
"""


def graph_transitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the transitivity of each graph: the fraction of its wedges (two-edge paths) that are closed."""
    return clustering.graph_transitivity(
        read_table(spark, sf_dir, "subgraph_edges"), by=["graph_id"]
    )


GRAPH_TRANSITIVITY_SQL = f"""
WITH {sql.graph_ctes("subgraph_edges", "graph_id")},
measured AS (SELECT g, degree, triangles AS t, degree * (degree - 1) // 2 AS w FROM vertices)
SELECT graph_id, count(degree) AS n_vertices, coalesce(sum(degree) // 2, 0)::BIGINT AS n_edges,
       coalesce(sum(w), 0)::BIGINT AS wedges, coalesce(sum(t) // 3, 0)::BIGINT AS triangles,
       sum(t) / nullif(sum(w), 0) AS transitivity, avg(t / nullif(w, 0)) AS avg_clustering
FROM (SELECT DISTINCT graph_id FROM subgraph_edges) LEFT JOIN measured ON g = graph_id GROUP BY graph_id
"""


def triangle_degree_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law of triangle count against degree and measure how star-like or clique-like each vertex is."""
    return clustering.triangle_degree_fit(read_table(spark, sf_dir, "graph_edges"))


TRIANGLE_DEGREE_FIT_SQL = f"""
WITH {sql.graph_ctes()},
points AS (SELECT *, ln(degree) AS x, ln(1 + triangles) AS y FROM vertices WHERE degree > 1),
fit AS (
    SELECT CASE WHEN count(DISTINCT degree) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT degree) > 1 THEN regr_slope(y, x) END AS slope
    FROM points)
SELECT vertex, degree, triangles, intercept, slope, (1 + triangles) / exp(intercept + slope * x) AS ratio
FROM points, fit
"""


def approx_clustering_by_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the mean clustering coefficient per degree bucket to within 0.02, without enumerating triangles."""
    return clustering.approx_clustering_by_degree(
        read_table(spark, sf_dir, "graph_edges"), error=0.02
    )


def pair_closures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the triangles that each candidate link would close (the common neighbours of its endpoints)."""
    return links.pair_closures(
        read_table(spark, sf_dir, "graph_edges"),
        read_table(spark, sf_dir, "vertex_pairs"),
    )


PAIR_CLOSURES_SQL = f"""
WITH {sql.graph_ctes()},
seen AS (
    SELECT pair_id, neighbor, count(*) AS ends, bool_or(neighbor IN (u, v)) AS is_end
    FROM (SELECT *, unnest([u, v]) AS vertex FROM vertex_pairs WHERE u <> v) JOIN arcs USING (vertex)
    GROUP BY pair_id, neighbor)
SELECT pair_id, CASE WHEN u <> v THEN count(*) FILTER (is_end) > 0 END AS is_edge,
       CASE WHEN u <> v THEN count(*) FILTER (ends = 2) END AS common_neighbors,
       common_neighbors / greatest(count(neighbor), 1) AS jaccard
FROM vertex_pairs LEFT JOIN seen USING (pair_id) GROUP BY pair_id, u, v
"""


def link_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top five new links for each vertex, ranked by number of common neighbours."""
    return recommendations.link_recommendations(
        read_table(spark, sf_dir, "graph_edges"), k=5
    )


LINK_RECOMMENDATIONS_SQL = f"""
WITH {sql.graph_ctes()},
pairs AS (
    SELECT x.vertex, y.vertex AS candidate, count(*) AS common_neighbors
    FROM arcs x JOIN arcs y ON x.neighbor = y.neighbor AND x.vertex <> y.vertex GROUP BY ALL)
SELECT vertex, row_number() OVER (PARTITION BY vertex ORDER BY common_neighbors DESC, candidate)::INT AS rank,
       candidate, common_neighbors
FROM pairs ANTI JOIN (SELECT vertex, neighbor AS candidate FROM arcs) USING (vertex, candidate) QUALIFY rank <= 5
"""


def four_vertex_motifs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count connected four-vertex motifs per graph, to distinguish graphs that triangle counts cannot."""
    return motifs.four_vertex_motifs(
        read_table(spark, sf_dir, "subgraph_edges"), by=["graph_id"]
    )


def core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each vertex's core number, for pruning vertices that cannot be in triangles or dense subgraphs."""
    return cohesion.core_numbers(read_table(spark, sf_dir, "graph_edges"))


def k_truss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5-truss: the maximal subgraph in which every edge belongs to at least three triangles."""
    return cohesion.k_truss(read_table(spark, sf_dir, "graph_edges"), k=5)


def truss_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each edge's trussness: the largest k for which it belongs to the k-truss."""
    return cohesion.truss_decomposition(read_table(spark, sf_dir, "graph_edges"))


def triangle_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find overlapping communities, defined as groups of edges connected through shared triangles."""
    return cohesion.triangle_communities(read_table(spark, sf_dir, "graph_edges"))


def triangle_preserving_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the vertices into eight groups, each at most 5% above the mean size, preserving most triangles."""
    edges = read_table(spark, sf_dir, "graph_edges")
    return partitioning.triangle_preserving_partition(edges, groups=8, imbalance=0.05)


def link_prediction(
    spark: SparkSession, sf_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Predict the probability that each candidate link forms. The model is saved with its holdout metrics."""
    edges = read_table(spark, sf_dir, "graph_edges")
    pairs = read_table(spark, sf_dir, "vertex_pairs")
    return train_link_model(edges, pairs, keep_at or scratch_path(spark, "link-model"))


def spam_vertex_scores(
    spark: SparkSession, sf_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Predict the probability that each vertex is spam. The model is saved with its holdout metrics."""
    edges = read_table(spark, sf_dir, "graph_edges")
    labels = read_table(spark, sf_dir, "vertex_labels")
    return train_spam_model(edges, labels, keep_at or scratch_path(spark, "spam-model"))


def maximal_cliques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all maximal cliques with at least three vertices."""
    cliques_df = cliques.maximal_cliques(read_table(spark, sf_dir, "graph_edges"))
    return cliques_df.selectExpr(
        "array_join(members, ',') AS members", "size(members) AS n_vertices"
    )


def triadic_closure_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group wedges into cohorts by open date and report how many close into triangles and their time to closure."""
    return closure.closure_cohorts(
        *(read_table(spark, sf_dir, name) for name in ("graph_edges", "edge_arrivals"))
    )


TRIADIC_CLOSURE_COHORTS_SQL = """
WITH links AS (
    SELECT u, v, epoch_us(linked_at) AS made FROM edge_arrivals WHERE linked_at IS NOT NULL
    UNION ALL SELECT u, v, -(1::BIGINT << 62) FROM graph_edges),
arcs AS (
    SELECT u, v, min(made) AS made FROM (FROM links UNION ALL SELECT v, u, made FROM links) WHERE u <> v GROUP BY ALL),
wedges AS (
    SELECT greatest(x.made, y.made) AS opened, z.made - opened AS wait
    FROM arcs x JOIN arcs y ON x.u = y.u AND x.v < y.v LEFT JOIN arcs z ON z.u = x.v AND z.v = y.v)
SELECT make_timestamp(opened)::DATE AS open_date, count(*) AS n_opened, count(wait) AS n_closed,
       count(*) FILTER (wait <= 86400000000) AS n_closed_1d, list_sort(list(wait))[n_closed // 2 + 1] AS median_wait_us
FROM wedges WHERE opened > -(1::BIGINT << 62) AND coalesce(wait, 1) > 0 GROUP BY open_date
"""

"""Cohesive subgraphs: k-cores, k-trusses and triangle-connected communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
)

from trisketch.functions.stats import coalesce_zero, total
from trisketch.operators.edges import symmetrize_edges, canonical_edges
from trisketch.operators.graph import TRIANGLE_EDGES, Graph, TiledGraph
from trisketch.plans.bulk_peeling import member_levels
from trisketch.plans.combine import count_by, outer_join_on_keys
from trisketch.plans.components import connected_components
from trisketch.plans.scratch import ScratchTable, materialize


def _index_edges_and_triangles(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the simple graph as ``edge, u, v`` and its triangles as triples of edge IDs, both materialized."""
    graph = Graph.from_simple(
        canonical_edges(edges).withColumn("label", monotonically_increasing_id())
    )
    triangles = materialize(graph.triangles().select(*TRIANGLE_EDGES), "triangles")
    return graph.edges.withColumnRenamed("label", "edge"), triangles


def _support_contributions(triangles: DataFrame) -> DataFrame:
    return triangles.select(
        explode(array(*TRIANGLE_EDGES)).alias("edge"), lit(1).alias("support")
    )


def _edge_levels(edges: DataFrame, how: str, only: int | None = None) -> DataFrame:
    """Join the simple graph's ``u, v`` edges to the ``member_levels`` computed from its triangles."""
    graph = TiledGraph(edges)
    levels = member_levels(
        ScratchTable.write(graph.triangles(as_sides=True), "triangles"),
        TRIANGLE_EDGES,
        only,
    )
    return (
        graph.edges()
        .withColumnRenamed("label", "member")
        .join(levels.hint("merge"), "member", how)
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, core`` for every vertex.

    ``core`` is the largest ``k`` such that the vertex belongs to a subgraph with minimum degree ``k``.
    """
    levels = member_levels(
        ScratchTable.write(canonical_edges(edges), "edges"), ("u", "v")
    )
    return levels.selectExpr(
        "member AS vertex", "n_groups AS degree", "int(level) AS core"
    )


def k_truss(edges: DataFrame, k: int) -> DataFrame:
    """Return ``u, v, support`` for the largest subgraph in which every edge is in at least ``k - 2`` triangles."""
    if k < 3:
        raise ValueError(f"k must be at least 3, got {k}")
    return _edge_levels(edges, "inner", only=k - 2).selectExpr(
        "u", "v", "n_groups AS support"
    )


def truss_decomposition(edges: DataFrame) -> DataFrame:
    """Return ``u, v, trussness``: the largest ``k`` whose ``k_truss`` contains the edge, or 2 if in no triangle."""
    return _edge_levels(edges, "left").select(
        "u", "v", (coalesce_zero("level") + 2).cast("int").alias("trussness")
    )


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Return ``min_u, min_v, n_edges, n_vertices, triangles`` per set of edges connected through shared triangles.

    A community is identified by its smallest edge. Communities may share vertices, but never edges.
    """
    indexed_edges, triangles = _index_edges_and_triangles(edges)
    edge_adjacency = triangles.select(
        col("ab").alias("x"), explode(array("ac", "bc")).alias("y")
    )
    community_edges = outer_join_on_keys(
        ["edge"],
        indexed_edges,
        connected_components(edge_adjacency).withColumnRenamed("node", "edge"),
        count_by(_support_contributions(triangles), ["edge"], "support"),
    ).filter(col("component").isNotNull())
    vertices = (
        symmetrize_edges(community_edges, "component", "support")
        .groupBy("component", "vertex")
        .agg(
            F.min("neighbor").alias("neighbor"),
            count("*").alias("degree"),
            total("support").alias("support"),
        )
    )
    # Each edge is counted twice (once per endpoint) and each triangle six times (twice per edge).
    return (
        vertices.groupBy("component")
        .agg(
            F.min("vertex").alias("min_u"),
            min_by("neighbor", "vertex").alias("min_v"),
            expr("sum(degree) div 2").alias("n_edges"),
            count("*").alias("n_vertices"),
            expr("sum(support) div 6").alias("triangles"),
        )
        .drop("component")
    )

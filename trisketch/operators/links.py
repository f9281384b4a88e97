"""Link prediction features for candidate vertex pairs, based on the triangles that each link would close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from trisketch.functions.stats import coalesce_zero, safe_divide
from trisketch.operators.edges import orient_edges, vertex_degrees
from trisketch.operators.graph import Graph, incident_edges
from trisketch.plans.combine import add_up, union_by_name
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import lookup_join

# Bit flags in a pair's label. A pair can be both an existing edge and a candidate.
EDGE_FLAG = 1
CANDIDATE_FLAG = 2


def pair_structure(edges: DataFrame, pairs: DataFrame) -> ScratchTable:
    """Return ``u, v, is_edge, common_neighbors, degree_u, degree_v, jaccard`` for every distinct pair, with ``u < v``.

    Joining the adjacency lists of both endpoints would replicate a hub's neighbours once for each of its pairs.
    Instead, the pairs are added to the graph as flagged edges. A common neighbour is then a triangle on the pair
    whose other two sides are existing edges, and triangle enumeration never expands a hub.
    """
    candidates = orient_edges(pairs.select("u", "v"))
    labeled_edges = union_by_name(
        incident_edges(orient_edges(edges.select("u", "v")), candidates).withColumn(
            "label", lit(EDGE_FLAG)
        ),
        candidates.withColumn("label", lit(CANDIDATE_FLAG)),
    )
    combined_graph = Graph.from_simple(
        labeled_edges.groupBy("u", "v").agg(bit_or("label").alias("label"))
    )

    def side_struct(side: str, other1: str, other2: str) -> Column:
        closes = expr(
            f"({side} & {CANDIDATE_FLAG}) > 0 AND ({other1} & {other2} & {EDGE_FLAG}) > 0"
        )
        return struct(
            least(*side).alias("u"), greatest(*side).alias("v"), closes.alias("closes")
        )

    side_array = array(
        side_struct("ab", "ac", "bc"),
        side_struct("ac", "ab", "bc"),
        side_struct("bc", "ab", "ac"),
    )
    sides = combined_graph.triangles().select(inline(side_array))
    pair_counts = add_up(
        ["u", "v"],
        combined_graph.edges.filter(col("label") >= CANDIDATE_FLAG),
        sides.filter("closes").select("u", "v", lit(1).alias("common_neighbors")),
    )
    # The combined graph has every edge incident to a pair's endpoints, so their degrees match the full graph.
    degrees = vertex_degrees(
        combined_graph.edges.filter(col("label") != CANDIDATE_FLAG)
    )
    for end in ("u", "v"):
        pair_counts = combined_graph.join_vertices(
            pair_counts,
            degrees.withColumnRenamed("degree", f"degree_{end}"),
            end,
            "left",
        )
    union_size = col("degree_u") + col("degree_v") - col("common_neighbors")
    features = pair_counts.fillna(0, ["degree_u", "degree_v"]).select(
        "u",
        "v",
        (col("label") == EDGE_FLAG + CANDIDATE_FLAG).alias("is_edge"),
        "common_neighbors",
        "degree_u",
        "degree_v",
        coalesce_zero(safe_divide("common_neighbors", union_size)).alias("jaccard"),
    )
    return ScratchTable.write(features, "pair-structure")


def with_pair_structure(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Order the endpoints of every row of ``pairs`` and add the ``pair_structure`` columns.

    The added columns are null if an endpoint is null or both are equal. An id missing from the graph has no neighbours.
    """
    structure = pair_structure(edges, pairs)
    ordered_pairs = pairs.withColumns({"u": least("u", "v"), "v": greatest("u", "v")})
    return lookup_join(
        ordered_pairs, structure.frame, ["u", "v"], structure.rows, "left"
    )


def pair_closures(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``pair_id, is_edge, common_neighbors, jaccard`` for every ``pair_id, u, v`` row of ``pairs``."""
    features = with_pair_structure(edges, pairs.select("pair_id", "u", "v"))
    return features.select("pair_id", "is_edge", "common_neighbors", "jaccard")

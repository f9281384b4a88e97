"""Balanced graph partitioning that cuts few triangles, so that the groups can be analysed separately."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from trisketch.functions.hashing import DEFAULT_SEED, uniform_hash
from trisketch.functions.stats import coalesce_zero, total
from trisketch.operators.clustering import triangle_edges
from trisketch.operators.edges import symmetrize_edges
from trisketch.operators.graph import TRIANGLE_VERTICES, TiledGraph
from trisketch.plans.blocks import run_starts
from trisketch.plans.combine import add_up, count_by, union_by_name
from trisketch.plans.prefix import running_totals
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.resident import PartitionedRows
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.skew import lookup_join
from trisketch.validation import require_positive

# A cluster label is a hash whose low bits are reserved for ordering the cluster's vertices pseudo-randomly.
VERTEX_BITS = 24


def _tie_breaker(seed: int) -> Column:
    return uniform_hash(seed, "vertex") % 2**VERTEX_BITS


def _propagate_labels(
    vertices: ScratchTable, triangles: PartitionedRows, passes: int, seed: int
) -> DataFrame:
    """Return ``vertex, cluster`` from label propagation in which a neighbour has one vote per shared triangle."""
    edge_support = ScratchTable.write(
        count_by(triangle_edges(triangles.rows()), ["u", "v"], "votes"), "edge-support"
    )
    arcs = symmetrize_edges(edge_support.frame, "votes")
    # Give each vertex a self-loop with the weight of its heaviest edge, which damps oscillation.
    self_votes = (
        union_by_name(arcs, vertices.frame)
        .groupBy("vertex")
        .agg(coalesce_zero(F.max("votes")).alias("votes"))
    )
    arcs = union_by_name(
        arcs, materialize(self_votes, "loyalty").withColumn("neighbor", col("vertex"))
    )
    arcs = PartitionedRows(
        arcs.select("vertex", "neighbor", "votes"),
        2 * edge_support.rows + vertices.rows,
        n_keys=2,
    )
    placement = arcs.placement

    def aggregate_votes(
        ids: np.ndarray, clusters: np.ndarray, columns: np.ndarray
    ) -> pa.Table:
        """Return each vertex's top cluster, or all of its partial vote totals if the vertex spans several blocks."""
        votes = pa.table(
            {
                "vertex": ids[columns[0]],
                "cluster": clusters[columns[1]],
                "votes": columns[2],
            }
        )
        totals = votes.group_by(["vertex", "cluster"], use_threads=False).aggregate(
            [("votes", "sum")]
        )
        totals = totals.rename_columns({"votes_sum": "votes"})
        ranked = totals.sort_by(
            [("vertex", "ascending"), ("votes", "descending"), ("cluster", "ascending")]
        )
        keep_mask = placement.parts(vertex_ids := ranked["vertex"].to_numpy()) > 1
        keep_mask[run_starts(vertex_ids)] = True
        return ranked.filter(keep_mask)

    initial_label = shiftleft(
        shiftright(uniform_hash(seed, "vertex"), VERTEX_BITS), VERTEX_BITS
    )
    clusters = vertices.frame.select("vertex", initial_label.alias("cluster"))
    for _ in range(passes):
        votes = arcs.join(
            clusters, aggregate_votes, "vertex BIGINT, cluster BIGINT, votes BIGINT"
        )
        top_clusters = top_k_per_group(
            add_up(["vertex", "cluster"], votes),
            1,
            [desc("votes"), "cluster"],
            ["vertex"],
        )
        clusters = materialize(top_clusters.select("vertex", "cluster"), "clusters")
    return clusters


def _add_positions(df: DataFrame, key: Column, *by: str) -> DataFrame:
    """Add ``position``, the 1-based row number within each group in ascending order of the numeric ``key``."""
    keyed = ScratchTable.write(
        df.withColumns({"key": key, "one": lit(1)}), "ordered-vertices"
    )
    return running_totals(keyed, {"position": "one"}, ["key", "vertex"], by)


def _triangle_vertex_groups(
    triangles: PartitionedRows, assignment: DataFrame
) -> DataFrame:
    """Return ``vertex, home, target, third``: each triangle vertex with its own group and those of the other two."""

    def explode_corners(
        ids: np.ndarray, groups: np.ndarray, corners: np.ndarray
    ) -> pa.Table:
        home, target, third = (
            np.roll(groups.astype(np.int32)[corners], shift, axis=0).ravel()
            for shift in range(3)
        )
        return pa.table(
            {
                "vertex": ids[corners].ravel(),
                "home": home,
                "target": target,
                "third": third,
            }
        )

    return triangles.join(
        assignment, explode_corners, "vertex BIGINT, home INT, target INT, third INT"
    )


def _refine_partition(
    triangles: PartitionedRows,
    assignment: DataFrame,
    groups: int,
    capacity: int,
    seed: int,
) -> DataFrame:
    """Move vertices to the group where they complete the most triangles, highest gain first, up to ``capacity``."""
    corners = _triangle_vertex_groups(triangles, assignment)
    target_counts = count_by(
        corners.filter("target = third"), ["vertex", "home", "target"], "whole"
    )
    best_moves = target_counts.groupBy("vertex").agg(
        F.max(struct("whole", "target")).target.alias("group_id"),
        (
            F.max("whole") - total(when(col("home") == col("target"), col("whole")))
        ).alias("gain"),
    )
    ranked_moves = _add_positions(
        best_moves.filter("gain > 0"),
        _tie_breaker(seed) / 2**VERTEX_BITS - col("gain"),
        "group_id",
    )
    sizes = count_by(assignment, ["group_id"], "size")
    moves = lookup_join(ranked_moves, sizes, ["group_id"], groups).filter(
        col("size") + col("position") <= capacity
    )
    return (
        union_by_name(
            assignment, moves.select("vertex", col("group_id").alias("moved_to"))
        )
        .groupBy("vertex")
        .agg(coalesce(F.max("moved_to"), F.max("group_id")).alias("group_id"))
    )


def triangle_preserving_partition(
    edges: DataFrame,
    groups: int,
    imbalance: float = 0.05,
    cluster_passes: int = 3,
    refine_passes: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``vertex, group_id, triangles, kept_triangles`` for a balanced partition that preserves most triangles.

    Vertices are clustered by shared triangles, sorted by cluster and split into ``groups`` equal parts. Refinement
    passes then move individual vertices to groups where they complete more triangles. No group exceeds the mean size
    by more than ``imbalance``. ``kept_triangles`` counts the vertex's triangles that lie entirely within its group.
    The partition is heuristic, but deterministic for a given input and seed.
    """
    require_positive(groups=groups, cluster_passes=cluster_passes)
    if imbalance < 0:
        raise ValueError(f"imbalance must not be negative, got {imbalance}")
    graph = TiledGraph(edges)
    vertices = ScratchTable.write(graph.vertices(), "vertices")
    triangle_table = ScratchTable.write(graph.triangles(), "triangles")
    triangles = PartitionedRows(
        triangle_table.frame, triangle_table.rows, n_keys=len(TRIANGLE_VERTICES)
    )
    triangle_table.discard()
    mean_size = vertices.rows / groups
    capacity = max(math.ceil(mean_size), math.floor(mean_size * (1 + imbalance)))

    ordered = _add_positions(
        _propagate_labels(vertices, triangles, cluster_passes, seed),
        col("cluster") + _tie_breaker(seed),
    )
    initial_group = expr(f"int((position - 1) * {groups} div {max(vertices.rows, 1)})")
    assignment = materialize(
        ordered.select("vertex", initial_group.alias("group_id")), "groups"
    )
    for _ in range(refine_passes):
        assignment = materialize(
            _refine_partition(triangles, assignment, groups, capacity, seed), "groups"
        )

    corners = _triangle_vertex_groups(triangles, assignment).select(
        "vertex",
        lit(1).alias("triangles"),
        expr("int(home = target AND home = third)").alias("kept_triangles"),
    )
    return add_up(["vertex"], assignment, corners).withColumn(
        "group_id", col("group_id").cast("int")
    )

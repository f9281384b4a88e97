"""Top-k link recommendations: for every vertex, the new links that would close the most triangles.

Two-hop paths through a hub are too numerous to enumerate, and do little to distinguish candidates. With ``m`` edges, a
hub is a vertex with more than ``sqrt(2m)`` neighbours, so there are fewer than ``sqrt(2m)`` hubs. Non-hub vertices
adjacent to the same hubs form an equivalence class, in which only the smallest ids can win a tie. Candidates come from
four sources, which together cover every vertex's top k:

- the top endpoints of the paths through non-hub vertices;
- for each subset of a vertex's hubs, the smallest ids that are also adjacent to that subset;
- a ranking computed once per class, where either of two classes has too many hubs to enumerate subsets;
- the paths through hubs that start at a hub.

Each source emits candidate lists for a vertex, with the number of hubs that each candidate shares with it. A subset may
undercount the shared hubs, but a top candidate always gets its full count from the subset of all common hubs. The
candidates are therefore shuffled once, as arrays, and exploded into pairs only in the task that aggregates and ranks them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from trisketch.operators.edges import symmetrize_edges
from trisketch.operators.graph import Graph
from trisketch.plans.combine import count_by, union_by_name
from trisketch.plans.paths import top_k_path_endpoints
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.skew import lookup_join, salted_join, sample_hot_keys, task_count
from trisketch.validation import require_positive

MOST_HUBS_FOR_SUBSETS = 10
# Longer vertex lists are split into tiles of this size, whose pairs are distributed across tasks. A vertex with a higher
# degree is flagged as wide: it may have too many candidates for one task.
VERTICES_PER_TILE = 1000
# The ``kind`` of the ids in a candidate list: endpoints of a path through a non-hub vertex, endpoints of a path through
# a hub that starts or ends at a hub, vertices that share hubs, or existing neighbours.
PATH, FROM_HUB, TO_HUB, SHARES, JOINED = range(5)
# The ``part`` value for all candidates of a vertex that is not wide.
UNSPLIT = -1


def _candidate_columns(ids: str, shared_expr: str, kind: int | Column) -> list[Column]:
    """Build the columns of a candidate list. Ids are split into high and low 32-bit arrays, which compress far better."""
    return [
        expr(f"transform({ids}, id -> int(shiftright(id, 32))) AS highs"),
        expr(f"transform({ids}, id -> int(shiftright(shiftleft(id, 32), 32))) AS lows"),
        expr(f"CAST({shared_expr} AS ARRAY<INT>) AS shared"),
        lit(kind).alias("kind"),
    ]


def _tile_pairs(arcs: DataFrame, max_degree: int, n_tasks: int) -> DataFrame:
    """Return ``neighbor, starts, ends``: every ordered pair of tiles of a non-hub vertex's neighbours, with their hubs."""
    tile_size = VERTICES_PER_TILE
    adjacency_agg = expr("sort_array(collect_list(struct(hubs, vertex))) AS ends")
    lists = arcs.repartition(n_tasks, "neighbor").groupBy("neighbor").agg(adjacency_agg)
    untiled = lists.filter(size("ends") <= tile_size).selectExpr(
        "neighbor", "ends AS starts", "ends"
    )
    if max_degree <= tile_size:
        return untiled
    tiled = (
        lists.filter(size("ends") > tile_size)
        .selectExpr("*", f"explode(sequence(1, size(ends), {tile_size})) AS i")
        .selectExpr("*", f"explode(sequence(1, size(ends), {tile_size})) AS j")
        .selectExpr(
            "neighbor",
            f"slice(ends, i, {tile_size}) AS starts",
            f"slice(ends, j, {tile_size}) AS ends",
        )
    )
    return union_by_name(untiled, tiled.repartition(n_tasks))


def _candidates_by_paths(tiles: DataFrame) -> DataFrame:
    """Emit all ``ends`` as candidates for each vertex in ``starts``, with exact shared hub counts."""
    lists = tiles.select(
        "neighbor",
        "starts",
        expr("ends.hubs AS others"),
        *_candidate_columns("ends.vertex", "NULL", PATH),
    )
    shared = expr(
        "if(hubs IS NULL, NULL, transform(others, own -> nvl(array_size(array_intersect(own, hubs)), 0)))"
    )
    return (
        lists.selectExpr("*", "inline(starts)")
        .withColumn("shared", shared)
        .drop("starts", "others", "hubs")
    )


def _smallest_ids(vertices: DataFrame, key: str, count: int) -> DataFrame:
    return (
        top_k_per_group(vertices, count, ["vertex"], [key])
        .groupBy(key)
        .agg(expr("sort_array(collect_list(vertex)) ids"))
    )


def _candidates_from_lists(
    vertices: DataFrame, lists: DataFrame, key: str, n_lists: int, shared_expr: str
) -> DataFrame:
    """Join each vertex to ``lists`` on ``key`` and emit the first ``needs`` entries of ``ids`` as its candidates."""
    joined = salted_join(
        vertices, lists, [key], n_lists, sample_hot_keys(vertices, [key])
    )
    return joined.withColumn("ids", expr("slice(ids, 1, needs)")).select(
        "vertex", *_candidate_columns("ids", shared_expr, SHARES)
    )


def _candidates_by_hub_subsets(vertices: DataFrame, max_candidates: int) -> DataFrame:
    subset_masks = "explode(sequence(1, shiftleft(1, size(hubs)) - 1)) AS bits"
    subsets = vertices.selectExpr("*", subset_masks).selectExpr(
        "vertex", "needs", "filter(hubs, (hub, i) -> bit_get(bits, i) = 1) AS subset"
    )
    subsets = ScratchTable.write(subsets, "hub-subsets")
    lists = _smallest_ids(subsets.frame, "subset", max_candidates)
    return _candidates_from_lists(
        subsets.frame,
        lists,
        "subset",
        subsets.rows,
        "array_repeat(size(subset), size(ids))",
    )


def _pairs_via_shared_hubs(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Return one ``u, v`` row per hub shared by ``u`` in ``ends`` and ``v`` in ``starts``. Both have ``vertex, hubs``."""

    def write_tiles(vertices: DataFrame) -> ScratchTable:
        arcs = vertices.selectExpr("vertex", "explode(hubs) AS hub")
        sizes = ScratchTable.write(count_by(arcs, ["hub"], "size"), "hub-sizes")
        tile = pmod(xxhash64("vertex"), ceil(col("size") / VERTICES_PER_TILE))
        grouped = lookup_join(arcs, sizes.frame, ["hub"], sizes.rows).groupBy(
            "hub", tile.alias("tile")
        )
        return ScratchTable.write(
            grouped.agg(collect_list("vertex").alias("ids")),
            "tiles",
            most=F.max("tile") + 1,
        )

    start_tiles = write_tiles(starts)
    end_tiles = write_tiles(ends)
    n_tasks = task_count(
        starts.sparkSession,
        start_tiles.rows
        * (end_tiles.metrics["most"] or 0)
        * VERTICES_PER_TILE**2
        // 16,
    )
    joined = start_tiles.frame.join(
        end_tiles.frame.toDF("hub", "last_tile", "ends"), "hub"
    ).repartition(n_tasks)
    return joined.selectExpr("explode(ends) AS u", "ids").selectExpr(
        "u", "explode(ids) AS v"
    )


def _candidates_by_hub_classes(vertices: DataFrame, max_candidates: int) -> DataFrame:
    """Return the top candidates by shared hub count alone, among the pairs in which either vertex has many hubs."""
    classes = vertices.groupBy("hubs").agg(
        F.min("vertex").alias("vertex"), F.max("needs").alias("needs")
    )
    classes = ScratchTable.write(
        classes.join(_smallest_ids(vertices, "hubs", max_candidates), "hubs"),
        "hub-classes",
    )
    many_hub_classes = classes.frame.filter(size("hubs") > MOST_HUBS_FOR_SUBSETS)
    shared_counts = count_by(
        _pairs_via_shared_hubs(many_hub_classes, classes.frame), ["u", "v"], "shared"
    )
    shared_counts = shared_counts.selectExpr(
        "stack(2, u, v, v, u) AS (vertex, other)", "shared"
    ).distinct()

    def select_top(candidates: DataFrame) -> DataFrame:
        ranked = top_k_per_group(
            candidates, max_candidates, [desc("shared"), "other"], ["vertex"]
        )
        return ranked.join(classes.frame.drop("ids"), "vertex").filter("rank <= needs")

    # A class is identified by its smallest id, so the top n vertices are always in the top n classes.
    top_classes = ScratchTable.write(select_top(shared_counts), "nearest-classes").frame
    members = classes.frame.selectExpr("vertex AS other", "ids")
    joined = salted_join(
        top_classes,
        members,
        ["other"],
        classes.rows,
        sample_hot_keys(top_classes, ["other"]),
    )
    top_members = select_top(
        joined.selectExpr(
            "vertex", "shared", "explode(slice(ids, 1, needs - rank + 1)) AS other"
        )
    )
    lists = top_members.groupBy("hubs").agg(
        expr("sort_array(collect_list(struct(rank, other, shared))) AS best")
    )
    lists = lists.selectExpr("hubs", "best.other AS ids", "best.shared AS shared")
    return _candidates_from_lists(
        vertices, lists, "hubs", classes.rows, "slice(shared, 1, needs)"
    )


def _flag_wide_vertices(graph: Graph, rows: DataFrame) -> DataFrame:
    wide_vertices = graph.degrees.filter(col("degree") > VERTICES_PER_TILE).selectExpr(
        "vertex", "true AS is_wide"
    )
    return lookup_join(
        rows,
        wide_vertices,
        ["vertex"],
        2 * graph.n_edges // VERTICES_PER_TILE,
        "left",
        graph.hub_vertices,
    )


def _rank_candidates(candidates: DataFrame, k: int, n_tasks: int) -> DataFrame:
    """Aggregate and rank the candidates. Those of an ``is_wide`` vertex are hash-partitioned into ``n_tasks`` parts."""
    decoded_id = "(shiftleft(bigint(highs[i]), 32) | (low & 4294967295))"
    # A path that returns to its start vertex identifies its middle vertex as an existing neighbour.
    candidate_id = f"if({decoded_id} = vertex, nvl(neighbor, vertex), {decoded_id})"
    parts = candidates.selectExpr(
        "*", "posexplode_outer(if(is_wide, lows, NULL)) AS (i, low)"
    ).selectExpr(
        "vertex",
        "neighbor",
        "kind",
        f"if(is_wide, pmod(xxhash64({candidate_id}), {n_tasks}), {UNSPLIT}) AS part",
        *(
            f"if(is_wide, array({name}[i]), {name}) AS {name}"
            for name in ("highs", "lows", "shared")
        ),
    )
    exploded = parts.repartition(n_tasks, "vertex", "part").selectExpr(
        "*", "posexplode(lows) AS (i, low)"
    )
    exploded = exploded.selectExpr(
        "vertex",
        "part",
        "shared[i] AS shared",
        f"if({decoded_id} = vertex, {JOINED}, kind) AS kind",
        f"{candidate_id} AS candidate",
    )
    common_hubs = (
        f"greatest(count_if(kind = {FROM_HUB}), count_if(kind = {TO_HUB}), max(shared))"
    )
    common_neighbors = expr(
        f"count_if(kind = {PATH}) + {common_hubs} AS common_neighbors"
    )
    scored = exploded.groupBy("vertex", "part", "candidate").agg(
        common_neighbors, F.max("kind").alias("kind")
    )
    order = [desc("common_neighbors"), "candidate"]
    partial_top_k = top_k_per_group(
        scored.filter(col("kind") != JOINED), k, order, ["vertex", "part"]
    )
    # Ranks are already final for most vertices. Only the partial results of wide vertices need to be merged.
    partial_top_k = materialize(partial_top_k.drop("kind"), "leaders")
    is_final = col("part") == UNSPLIT
    merged = top_k_per_group(
        partial_top_k.filter(~is_final).drop("part", "rank"), k, order, ["vertex"]
    )
    return union_by_name(partial_top_k.filter(is_final).drop("part"), merged)


def link_recommendations(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return ``vertex, rank, candidate, common_neighbors`` for each vertex's top ``k`` non-neighbours by common neighbours.

    Ties are broken by the smaller id. A candidate needs at least one common neighbour, so a vertex may have fewer
    than ``k`` candidates, or none.
    """
    require_positive(k=k)
    graph = Graph.from_raw(edges)
    hub_threshold = math.isqrt(2 * graph.n_edges)
    is_hub = col("degree") > hub_threshold
    has_many_hubs = size("hubs") > MOST_HUBS_FOR_SUBSETS
    hubs = graph.degrees.filter(is_hub).selectExpr("vertex AS neighbor")
    hub_arcs, non_hub_arcs = (
        lookup_join(
            symmetrize_edges(graph.edges), hubs, ["neighbor"], hub_threshold, how
        )
        for how in ("left_semi", "left_anti")
    )
    vertex_hubs = hub_arcs.groupBy("vertex").agg(
        sort_array(collect_list("neighbor")).alias("hubs")
    )
    # ``needs`` is the number of non-hub candidates that leaves k after excluding the vertex itself and its neighbours.
    vertex_hubs = vertex_hubs.join(graph.degrees, "vertex").withColumn(
        "needs", expr(f"int(degree - size(hubs) + {k + 1})")
    )
    metrics = {"hubs": count_if(is_hub), "rich": count_if(has_many_hubs & ~is_hub)}
    vertex_hubs = ScratchTable.write(
        vertex_hubs, "vertex-hubs", needs=F.max(when(~is_hub, col("needs"))), **metrics
    )

    non_hubs = vertex_hubs.frame.filter(~is_hub)
    max_candidates = vertex_hubs.metrics["needs"] or 1
    candidate_dfs = [
        _candidates_by_hub_subsets(non_hubs.filter(~has_many_hubs), max_candidates)
    ]
    if vertex_hubs.metrics["rich"]:
        candidate_dfs.append(_candidates_by_hub_classes(non_hubs, max_candidates))
    if vertex_hubs.metrics["hubs"]:
        paths = _pairs_via_shared_hubs(
            vertex_hubs.frame.filter(is_hub), vertex_hubs.frame
        )
        for src, dst, kind in (("u", "v", TO_HUB), ("v", "u", FROM_HUB)):
            candidate_dfs.append(
                paths.select(
                    col(src).alias("vertex"),
                    *_candidate_columns(f"array({dst})", "NULL", kind),
                )
            )
    candidate_dfs.append(
        vertex_hubs.frame.select("vertex", *_candidate_columns("hubs", "NULL", JOINED))
    )

    n_paths, max_degree = (
        graph.degrees.filter(~is_hub)
        .agg(F.sum(F.pow("degree", 2)), F.max("degree"))
        .first()
    )
    n_paths = int(n_paths or 0)
    hub_lists = vertex_hubs.frame.select("vertex", "hubs")
    arcs = lookup_join(
        _flag_wide_vertices(graph, non_hub_arcs),
        hub_lists,
        ["vertex"],
        graph.n_edges,
        "left",
        graph.hub_vertices,
    )
    ranked = top_k_path_endpoints(
        arcs, 2 * graph.n_edges, n_paths, [row.neighbor for row in hubs.collect()], k
    )
    candidate_dfs.append(
        ranked.select(
            "vertex",
            *_candidate_columns(
                "ids", "common", expr(f"if(is_joined, {JOINED}, {SHARES})")
            ),
        )
    )

    wide_counts = count_by(
        _flag_wide_vertices(graph, non_hub_arcs).filter("is_wide"), ["neighbor"], "n"
    )
    n_wide_paths = int(wide_counts.agg(F.sum(F.pow("n", 2))).first()[0] or 0)
    n_tasks = task_count(
        edges.sparkSession, n_wide_paths + 4 * graph.n_edges + 2 * k * graph.n_vertices
    )
    tiles = _tile_pairs(
        arcs.filter("is_wide"),
        max_degree or 0,
        task_count(edges.sparkSession, n_wide_paths),
    )
    top_k = _rank_candidates(
        _flag_wide_vertices(
            graph, union_by_name(*candidate_dfs, _candidates_by_paths(tiles))
        ),
        k,
        n_tasks,
    )
    return top_k.select("vertex", "rank", "candidate", "common_neighbors")

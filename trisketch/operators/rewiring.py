"""Degree-preserving random rewiring, a null model for how many triangles the degree sequence alone explains."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    conv,
    desc,
    explode,
    isnull,
    lead,
    lit,
    md5,
    row_number,
    shiftright,
    substring,
)

from trisketch.functions.stats import coalesce_zero, safe_divide
from trisketch.operators.edges import symmetrize_edges, canonical_edges, vertex_degrees
from trisketch.operators.graph import Multigraph, TiledGraph
from trisketch.plans.combine import add_up, count_by, union_by_name
from trisketch.plans.scratch import ScratchTable, WriteResult, materialize
from trisketch.plans.skew import task_count
from trisketch.validation import require_positive

ORIGINAL = -1
# A graph with more edges than this gets its own tiled triangle search. Each search may scan all original graphs, so
# only the ``MOST_LARGE_GRAPHS`` largest get one. The remaining graphs share a single search.
LARGE_GRAPH_EDGES = 250_000
MOST_LARGE_GRAPHS = 16


def rewired_edges(
    simple_edges: WriteResult, runs: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``*by, run_id, u, v``: one configuration model sample of a simple graph per run.

    The result includes self-loops and duplicate edges.

    Every edge is split into two stubs. A graph's stubs are ordered by the MD5 digest of ``<run>,<vertex>,<neighbor>``,
    which other tools can reproduce, and consecutive stubs are paired. Digests are uniformly distributed, so their
    leading digits range-partition the stubs evenly. Each range is sorted and paired in one task, and only its first
    and last stub can remain unpaired.

    The edges are written in sorted order, so a filter on ``by`` and ``run_id`` skips the Parquet pages of other graphs.
    """
    require_positive(runs=runs)
    stubs = symmetrize_edges(simple_edges.frame, *by).withColumn(
        "run_id", explode(lit(list(range(runs))))
    )
    digest = md5(concat_ws(",", "run_id", "vertex", "neighbor"))
    n_ranges = task_count(stubs.sparkSession, 2 * runs * simple_edges.rows)
    graph_keys = [*by, "run_id"]
    digest_prefix = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    stubs = stubs.withColumn(
        "_range", shiftright(digest_prefix * n_ranges, 32).cast("int")
    )

    # Each range starts with a header row that has a null vertex and holds the number of stubs in preceding ranges.
    preceding_window = (
        Window.partitionBy(*graph_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_sizes = count_by(stubs, [*graph_keys, "_range"], "_before")
    headers = range_sizes.withColumn(
        "_before", coalesce_zero(F.sum("_before").over(preceding_window))
    )
    stub_window = Window.partitionBy("_range", *graph_keys).orderBy(
        isnull("_before"), digest, "vertex", "neighbor"
    )
    running_window = stub_window.rowsBetween(Window.unboundedPreceding, 0)
    indexed_stubs = (
        union_by_name(stubs, headers)
        .repartitionById(n_ranges, "_range")
        .select(
            *graph_keys,
            col("vertex").alias("u"),
            lead("vertex").over(stub_window).alias("v"),
            (row_number().over(stub_window) == 2).alias("_is_first"),
            (
                F.max("_before").over(running_window)
                + row_number().over(stub_window)
                - 2
            ).alias("_place"),
        )
    )
    leading_stubs = indexed_stubs.filter(
        "u IS NOT NULL AND (_place % 2 = 0 OR _is_first)"
    )
    boundary_pair_id = "if(_place % 2 = 1 OR v IS NULL, _place div 2, NULL) AS _pair"
    paired = materialize(
        leading_stubs.selectExpr(*graph_keys, "u", "v", boundary_pair_id),
        "rewired-edges",
    )
    within_range = paired.filter("_pair IS NULL").selectExpr(
        *graph_keys, "least(u, v) AS u", "greatest(u, v) AS v"
    )
    cross_range = paired.filter("_pair IS NOT NULL").groupBy(*graph_keys, "_pair")
    cross_range = cross_range.agg(F.min("u").alias("u"), F.max("u").alias("v")).drop(
        "_pair"
    )
    return union_by_name(within_range, materialize(cross_range, "edges-across-ranges"))


def _large_graphs(simple_edges: WriteResult, by: Sequence[str]) -> list[Row]:
    """Return ``*by, n_edges`` for the graphs that get their own triangle search."""
    if simple_edges.rows <= LARGE_GRAPH_EDGES:
        return []
    large_graphs = count_by(simple_edges.frame, by, "n_edges").filter(
        col("n_edges") > LARGE_GRAPH_EDGES
    )
    return large_graphs.orderBy(desc("n_edges")).head(MOST_LARGE_GRAPHS)


def _graph_sizes(simple_edges: DataFrame, runs: int, by: Sequence[str]) -> DataFrame:
    """Return ``*by, run_id, n_edges, triangles`` for every graph and its rewired copies."""
    edge_table = ScratchTable.write(simple_edges, "edges")
    original = edge_table.frame.withColumn("run_id", lit(ORIGINAL))
    rewired = rewired_edges(edge_table, runs, by)
    edges = union_by_name(rewired, original)
    small_graph_edges = edge_table.frame
    sizes = []
    for *keys, n_edges in _large_graphs(edge_table, by):
        key_cols = [
            lit(key).cast(simple_edges.schema[name].dataType).alias(name)
            for name, key in zip(by, keys)
        ]
        # Compare the keys one by one: Parquet page skipping works for single columns, but not for structs.
        matches_graph = reduce(
            and_,
            (col(name).eqNullSafe(key) for name, key in zip(by, key_cols)),
            lit(True),
        )
        for run in (ORIGINAL, *range(runs)):
            run_edges = (
                original if run == ORIGINAL else rewired.filter(col("run_id") == run)
            )
            graph = TiledGraph(run_edges.filter(matches_graph), n_edges)
            run_cols = lit(run).alias("run_id"), lit(graph.n_edges).cast(
                "bigint"
            ).alias("n_edges")
            sizes.append(
                count_by(graph.triangles(), (), "triangles").select(
                    *key_cols, *run_cols, "triangles"
                )
            )
        edges = edges.filter(~matches_graph)
        small_graph_edges = small_graph_edges.filter(~matches_graph)
    # Rewiring preserves degrees, so those of the original graph can be reused for every run.
    degrees = vertex_degrees(small_graph_edges, by).withColumn(
        "run_id", explode(lit([ORIGINAL, *range(runs)]))
    )
    return materialize(
        union_by_name(Multigraph(edges, [*by, "run_id"], degrees).sizes(), *sizes),
        "graph-sizes",
    )


def triangles_vs_null_model(
    edges: DataFrame, graphs: DataFrame, runs: int
) -> DataFrame:
    """Return ``*keys, run_id, n_edges, triangles, random_edges, random_triangles, ratio`` for each key row in ``graphs``.

    Self-loops and duplicate edges are ignored, both before and after rewiring. ``ratio`` is the graph's triangle count
    divided by the mean over its runs, or null if that mean is 0.
    """
    by = graphs.columns
    run_ids = explode(lit(list(range(runs))))
    sizes = _graph_sizes(canonical_edges(edges, by), runs, by)
    is_original = col("run_id") == ORIGINAL
    report = add_up(
        [*by, "run_id"],
        union_by_name(graphs, sizes.filter(is_original)).withColumn("run_id", run_ids),
        sizes.filter(~is_original).toDF(
            *by, "run_id", "random_edges", "random_triangles"
        ),
    )
    return report.withColumn(
        "ratio",
        safe_divide("triangles", avg("random_triangles").over(Window.partitionBy(*by))),
    )

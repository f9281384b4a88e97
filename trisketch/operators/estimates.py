"""Triangle count estimators based on subgraph sampling, by vertex coloring or by edge bucketing.

With ``C`` colors a triangle is monochromatic with probability ``1 / C**2``, and with ``C`` buckets it falls in
a single bucket with the same probability, so both counts are scaled by ``C**2`` (Pagh and Tsourakakis,
"Colorful triangle counting and a MapReduce implementation", 2012). Each row of ``params`` defines one
coloring run. All runs share one scan and one triangle search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from trisketch.functions.hashing import DEFAULT_SEED, HashParams, HashRow, edge_bucket
from trisketch.functions.stats import coalesce_zero, relative_error, total, upper_median
from trisketch.operators.clustering import triangle_edges
from trisketch.operators.coloring import is_monochromatic
from trisketch.operators.edges import (
    bucket_edges,
    drop_null_edges,
    edge_endpoints,
    orient_edges,
)
from trisketch.operators.graph import TRIANGLE_VERTICES, Graph, Multigraph
from trisketch.operators.subgraphs import Subgraphs
from trisketch.plans.combine import add_up, count_by, numbers
from trisketch.plans.scratch import scratch_scope
from trisketch.validation import require_positive

METHODS = ("color", "partition", "exact")
# Inlining more runs than this in a filter makes the generated code too large for the JVM to compile.
MAX_INLINE_RUNS = 8


def _in_same_bucket(buckets: int, seed: int) -> Column:
    ab, ac, bc = (edge_bucket(*edge, buckets, seed) for edge in ("ab", "ac", "bc"))
    return when(ab == ac, ab == bc)


def _bucket_subgraphs(
    edges: DataFrame, buckets: int, seed: int, by: Sequence[str] = ()
) -> Subgraphs:
    """Build one subgraph per hash bucket."""
    require_positive(buckets=buckets)
    return Subgraphs(
        edges,
        lambda df: df.withColumn("subgraph", edge_bucket("u", "v", buckets, seed)),
        by=by,
    )


def _sample_subgraphs(
    edges: DataFrame,
    colors: int,
    params: HashParams,
    by: Sequence[str] = (),
    bucket_seed: int | None = None,
) -> Subgraphs:
    """Build one subgraph per run, keyed by ``idx``. ``bucket_seed`` adds one per bucket, with ids -1, -2, etc."""
    require_positive(colors=colors)
    runs, run = params.as_array(), col("_run")
    subgraph_id = run.idx

    def is_sampled(hash_row: HashRow | Column) -> Column:
        return is_monochromatic(["u", "v"], colors, params, hash_row)

    if bucket_seed is not None:
        # A null run is the sentinel for the bucket split, which retains every edge.
        runs = array_append(runs, None)
        subgraph_id = coalesce(
            subgraph_id, -1 - edge_bucket("u", "v", colors, bucket_seed)
        )
    else:
        # Filter out edges that no run samples before any further processing.
        can_inline = len(params) <= MAX_INLINE_RUNS
        edges = edges.filter(
            reduce(or_, map(is_sampled, params.rows))
            if can_inline
            else exists(runs, is_sampled)
        )

    def assign_subgraphs(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_run", explode(runs))
            .filter(run.isNull() | is_sampled(run))
            .withColumn("subgraph", subgraph_id)
        )

    return Subgraphs(
        edges,
        assign_subgraphs,
        math.ceil(len(params) / colors) + (bucket_seed is not None),
        by,
    )


def _sum_by_run(metrics: DataFrame, params: HashParams) -> DataFrame:
    """Sum the metrics by ``run_id``, filling in zeros for runs with no rows."""
    run_ids = numbers(
        metrics.sparkSession, "run_id", (hash_row.idx for hash_row in params.rows)
    )
    return add_up(["run_id"], metrics.withColumnRenamed("subgraph", "run_id"), run_ids)


def approx_triangles_by_color(
    edges: DataFrame, colors: int, params: HashParams
) -> DataFrame:
    """Return ``run_id, n_kept, estimate``: the sampled edge count and triangle estimate for each run."""
    runs = _sum_by_run(_sample_subgraphs(edges, colors, params).sizes(), params)
    return runs.select(
        "run_id",
        col("n_edges").alias("n_kept"),
        (col("triangles") * colors**2).alias("estimate"),
    )


def triangle_estimate_error(
    edges: DataFrame, colors: int, params: HashParams
) -> DataFrame:
    """Return ``run_id, estimate, std_error`` for each run, estimating the standard error from its own sample.

    With ``T`` triangles and ``P`` ordered pairs of triangles that share an edge, a run under a random
    coloring has variance ``T * (C**2 - 1) + P * (C - 1)``. Such a pair is sampled with probability
    ``1 / C**3``, so both terms can be estimated without the full graph.
    """
    triangles = _sample_subgraphs(edges, colors, params).triangles()
    supports = count_by(
        triangle_edges(triangles, ["subgraph"]), ["u", "v", "subgraph"], "support"
    )
    runs = _sum_by_run(
        supports.selectExpr(
            "subgraph", "support", "double(support) * (support - 1) AS pairs"
        ),
        params,
    )
    estimate = expr("support div 3") * colors**2
    variance = estimate * float(colors**2 - 1) + col("pairs") * float(
        colors**3 * (colors - 1)
    )
    return runs.select(
        "run_id", estimate.alias("estimate"), sqrt(variance).alias("std_error")
    )


def approx_triangles_by_partition(
    edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED, mode: str = "hash"
) -> DataFrame:
    """Return ``bucket, n_edges, triangles`` for each bucket, with the overall ``estimate`` on every row."""
    if mode == "hash":
        subgraphs = _bucket_subgraphs(edges, buckets, seed)
    else:
        subgraphs = Graph(bucket_edges(edges, buckets, seed, mode), ["bucket"])
    sizes = subgraphs.sizes().toDF("bucket", "n_edges", "triangles")
    counts = add_up(
        ["bucket"], sizes, numbers(edges.sparkSession, "bucket", range(buckets))
    )
    # There is only one row per bucket, so an unpartitioned window is safe.
    return counts.withColumn(
        "estimate", F.sum("triangles").over(Window.partitionBy()) * buckets**2
    )


def sampled_estimates(
    edges: DataFrame,
    colors: int,
    params: HashParams,
    methods: Sequence[str] = ("color", "partition"),
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``*by`` and one estimate per method (``color`` or ``partition``) without searching the full graph.

    ``color`` is the upper median of the runs. With ``by``, graphs with no sampled triangles are omitted;
    their estimates are 0.
    """
    is_color_run = col("subgraph") >= 0
    scaled_count = col("triangles") * colors**2
    if "color" not in methods:
        return (
            _bucket_subgraphs(edges, colors, seed, by)
            .triangle_counts()
            .groupBy(*by)
            .agg(total(scaled_count).alias("partition"))
        )
    estimates = {
        "color": upper_median(
            collect_list(when(is_color_run, scaled_count)), len(params)
        ),
        "partition": total(when(~is_color_run, scaled_count)),
    }
    samples = _sample_subgraphs(
        edges, colors, params, by, seed if "partition" in methods else None
    )
    return (
        samples.triangle_counts()
        .groupBy(*by)
        .agg(*(estimates[method].alias(method) for method in methods))
    )


def estimates_with_exact_count(
    graph: Multigraph,
    colors: int,
    params: HashParams,
    methods: Sequence[str] = METHODS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``sampled_estimates`` columns and the ``exact`` count, at the cost of the exact count alone.

    Each estimator counts the triangles that satisfy a predicate, so the predicates are evaluated on the full list.
    """
    run_counts = array(
        *(
            count_if(is_monochromatic(TRIANGLE_VERTICES, colors, params, hash_row))
            for hash_row in params.rows
        )
    )
    agg_exprs = {
        "exact": count("*"),
        "color": upper_median(run_counts, len(params)) * colors**2,
        "partition": count_if(_in_same_bucket(colors, seed)) * colors**2,
    }
    return (
        graph.triangles()
        .groupBy(*graph.by)
        .agg(*(agg_exprs[method].alias(method) for method in methods))
    )


def median_triangle_estimate(
    edges: DataFrame, colors: int, params: HashParams, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``*by, estimate`` for every graph: the upper median of its coloring runs, including zeros."""
    estimates = sampled_estimates(
        edges, colors, params, ["color"], by=by
    ).withColumnRenamed("color", "estimate")
    return add_up(by, estimates, edges.select(*by)) if by else estimates


def triangle_report(
    edges: DataFrame,
    colors: int,
    params: HashParams,
    methods: Sequence[str] = METHODS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``method, n_edges, colors, runs, triangles``, with one row for each of the selected ``METHODS``.

    ``n_edges`` counts the input rows with both endpoints, including duplicates and self-loops.
    """
    require_positive(colors=colors)
    if not methods or len(set(methods) & set(METHODS)) != len(methods):
        raise ValueError(
            f"methods must be different names out of {METHODS}, got {methods!r}"
        )
    if "exact" in methods:
        estimates = estimates_with_exact_count(
            Multigraph(edges), colors, params, methods, seed
        )
    else:
        estimates = sampled_estimates(edges, colors, params, methods, seed)
    summary = add_up((), estimates, count_by(drop_null_edges(edges), (), "n_edges"))
    return summary.unpivot("n_edges", list(methods), "method", "triangles").select(
        "method",
        "n_edges",
        lit(colors).alias("colors"),
        lit(len(params)).alias("runs"),
        "triangles",
    )


def color_count_sweep(
    edges: DataFrame, color_counts: Sequence[int], params: HashParams
) -> DataFrame:
    """Return the min, median and max estimate, exact count and median's relative error per value of ``colors``."""
    distinct_color_counts = sorted(set(color_counts))
    for colors in distinct_color_counts:
        require_positive(colors=colors)
    run = col("run")
    estimates = (
        (
            count_if(is_monochromatic(TRIANGLE_VERTICES, colors, params, run))
            * colors**2
        ).alias(f"with_{colors}")
        for colors in distinct_color_counts
    )
    triangles_by_run = (
        Multigraph(edges).triangles().withColumn("run", params.each_row())
    )
    runs = triangles_by_run.groupBy(run.idx).agg(
        count("*").alias("triangles"), *estimates
    )

    def summarize_runs(colors: int) -> Column:
        estimate_col = f"with_{colors}"
        return struct(
            lit(colors).alias("colors"),
            coalesce_zero(F.min(estimate_col)).alias("min_estimate"),
            upper_median(collect_list(estimate_col), len(params)).alias(
                "median_estimate"
            ),
            coalesce_zero(F.max(estimate_col)).alias("max_estimate"),
        )

    summary = runs.agg(
        array(*map(summarize_runs, distinct_color_counts)).alias("spreads"),
        coalesce_zero(F.max("triangles")).alias("triangles"),
    )
    return summary.select(inline("spreads"), "triangles").withColumn(
        "rel_error", relative_error("triangles", "median_estimate")
    )


def vertex_triangle_estimates(
    edges: DataFrame, colors: int, params: HashParams
) -> DataFrame:
    """Return ``vertex, sampled_triangles, est_triangles`` for every vertex, using the mean of the coloring runs."""
    triangles = _sample_subgraphs(edges, colors, params).triangles()
    triangle_vertices = triangles.select(
        explode(array(*TRIANGLE_VERTICES)).alias("vertex"),
        lit(1).alias("sampled_triangles"),
    )
    sampled_counts = add_up(
        ["vertex"], triangle_vertices, edge_endpoints(orient_edges(edges))
    )
    return sampled_counts.withColumn(
        "est_triangles", col("sampled_triangles") * colors**2 / len(params)
    )


def _has_converged(values: Sequence[int], tolerance: float) -> bool:
    """Return whether the standard error of the mean is at most ``tolerance`` times the mean, in exact arithmetic."""
    n = len(values)
    sum_values = sum(values)
    sum_squares = sum(value * value for value in values)
    return (
        n * sum_squares - sum_values**2
        <= Fraction(str(tolerance)) ** 2 * (n - 1) * sum_values**2
    )


def adaptive_triangle_estimate(
    edges: DataFrame,
    colors: int,
    params: HashParams,
    tolerance: float = 0.02,
    min_runs: int = 5,
) -> DataFrame:
    """Return one row of ``runs, converged, mean_estimate, median_estimate``, stopping early on convergence.

    ``runs`` is the length of the shortest prefix of ``params``, at least ``min_runs``, whose standard error is at
    most ``tolerance`` times its mean. If no prefix converges, all runs are used. Each batch doubles the number
    of completed runs, so few scans are needed and at most half of the work is wasted.
    """
    if not 2 <= min_runs <= len(params):
        raise ValueError(
            f"min_runs must lie between 2 and the {len(params)} runs available, got {min_runs}"
        )
    estimates: list[int] = []
    converged_at = None
    while converged_at is None and len(estimates) < len(params):
        batch_params = params.subset(len(estimates), max(min_runs, 2 * len(estimates)))
        with scratch_scope(edges.sparkSession):
            samples = _sample_subgraphs(edges, colors, batch_params)
            counts_by_run = dict(samples.triangle_counts().take(len(batch_params)))
        estimates += [
            counts_by_run.get(hash_row.idx, 0) * colors**2
            for hash_row in batch_params.rows
        ]
        converged_at = next(
            (
                n
                for n in range(min_runs, len(estimates) + 1)
                if _has_converged(estimates[:n], tolerance)
            ),
            None,
        )
    used_estimates = sorted(estimates[:converged_at])
    return edges.sparkSession.range(1, numPartitions=1).select(
        lit(len(used_estimates)).alias("runs"),
        lit(converged_at is not None).alias("converged"),
        lit(sum(used_estimates) / len(used_estimates)).alias("mean_estimate"),
        lit(used_estimates[len(used_estimates) // 2])
        .cast("bigint")
        .alias("median_estimate"),
    )

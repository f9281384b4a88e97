"""Normalization and summary statistics for edge tables.

An edge table has the BIGINT columns ``u`` and ``v``. Rows with a null endpoint are never treated as edges.
``by`` lists non-null grouping columns that identify separate graphs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from trisketch.functions.hashing import DEFAULT_SEED, edge_bucket
from trisketch.functions.stats import safe_divide, total
from trisketch.plans.scratch import materialize
from trisketch.validation import require_positive


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint."""
    return edges.filter(col("u").isNotNull() & col("v").isNotNull())


def orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``u < v``. Duplicates and other columns are preserved."""
    non_loop_edges = edges.filter(col("u") != col("v"))
    return non_loop_edges.withColumns(
        {"u": least("u", "v").cast("bigint"), "v": greatest("u", "v").cast("bigint")}
    )


def canonical_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the simple undirected graph as ``*by, u, v``: deduplicated, with ``u < v`` and no self-loops."""
    return orient_edges(edges).select(*by, "u", "v").distinct()


def edge_endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into two ``*by, vertex`` rows, one per endpoint."""
    return edges.select(*by, explode(array("u", "v")).alias("vertex"))


def symmetrize_edges(edges: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each edge into two ``*passthrough_cols, vertex, neighbor`` rows, one per direction."""
    directions = (
        struct(col(src).alias("vertex"), col(dst).alias("neighbor"))
        for src, dst in ("uv", "vu")
    )
    return edges.select(*passthrough_cols, inline(array(*directions)))


def vertex_degrees(simple_edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, vertex, degree`` for a graph that is already simple."""
    return (
        edge_endpoints(simple_edges, by)
        .groupBy(*by, "vertex")
        .agg(count("*").alias("degree"))
    )


def edge_count(edges: DataFrame) -> DataFrame:
    """Summarize a raw edge table and its simple graph in one row, using a single scan.

    ``n_edges`` counts rows with both endpoints, including duplicates and self-loops, and ``n_null_rows`` counts
    the rest. ``n_simple_edges`` and ``n_vertices`` describe the simple graph.
    """
    has_endpoints = col("u").isNotNull() & col("v").isNotNull()
    pair_counts = edges.groupBy(
        when(has_endpoints, least("u", "v")).alias("u"),
        when(has_endpoints, greatest("u", "v")).alias("v"),
    ).count()
    endpoints = pair_counts.select(
        "*", posexplode(array("u", "v")).alias("side", "vertex")
    )
    is_first_endpoint = col("side") == 0
    is_simple = col("u") < col("v")
    multiplicity = when(is_first_endpoint, col("count"))
    return endpoints.agg(
        total(when(has_endpoints, multiplicity)).alias("n_edges"),
        total(when(~has_endpoints, multiplicity)).alias("n_null_rows"),
        total(when(col("u") == col("v"), multiplicity)).alias("n_self_loops"),
        count_if(is_first_endpoint & is_simple).alias("n_simple_edges"),
        count_distinct(when(is_simple, col("vertex"))).alias("n_vertices"),
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``degree, n_vertices, share_at_least``: the vertex count per degree and the share at or above it."""
    counts = (
        vertex_degrees(canonical_edges(edges))
        .groupBy("degree")
        .agg(count("*").alias("n_vertices"))
    )
    # A graph with m edges has fewer than 2 * sqrt(m) distinct degrees, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy(desc("degree"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    vertex_count = F.sum("n_vertices")
    return counts.withColumn(
        "share_at_least",
        safe_divide(
            vertex_count.over(cumulative_window), vertex_count.over(full_window)
        ),
    )


def bucket_edges(
    edges: DataFrame,
    buckets: int,
    seed: int = DEFAULT_SEED,
    mode: str = "hash",
    by: Sequence[str] = (),
) -> DataFrame:
    """Split the simple graph's edges into disjoint buckets of about equal size, as ``*by, bucket, u, v``.

    ``mode="hash"`` depends only on the edge and the seed. ``mode="physical"`` uses round-robin repartitioning,
    so it depends on the input layout; the result is materialized to keep the assignment stable.
    """
    require_positive(buckets=buckets)
    simple_edges = canonical_edges(edges, by)
    if mode == "hash":
        return simple_edges.select(
            *by, edge_bucket("u", "v", buckets, seed).alias("bucket"), "u", "v"
        )
    if mode != "physical":
        raise ValueError(f"mode must be 'hash' or 'physical', got {mode!r}")
    # Spread each bucket over several partitions so that it does not have to fit in a single task.
    partitions_per_bucket = -(
        -edges.sparkSession.sparkContext.defaultParallelism // buckets
    )
    repartitioned = simple_edges.repartition(buckets * partitions_per_bucket)
    return materialize(
        repartitioned.select(
            *by, (spark_partition_id() % buckets).alias("bucket"), "u", "v"
        ),
        "buckets",
    )

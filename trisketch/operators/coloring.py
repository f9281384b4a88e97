"""Hash-based vertex coloring, which partitions a graph into subgraphs that can be counted independently.

Single-run operators use the first row of ``params`` as the hash function.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from trisketch.functions.hashing import HashParams, HashRow
from trisketch.functions.stats import coalesce_zero, total
from trisketch.operators.edges import canonical_edges, drop_null_edges
from trisketch.plans.combine import numbers, union_by_name
from trisketch.validation import require_positive

TRIPLE = ("c1", "c2", "c3")


def sorted_triple(
    x: Column, y: Column, z: Column, names: Sequence[str] = TRIPLE
) -> list[Column]:
    """Return the three values in ascending order, aliased to ``names``."""
    middle = greatest(least(x, y), least(greatest(x, y), z))
    return [
        value.alias(name)
        for value, name in zip((least(x, y, z), middle, greatest(x, y, z)), names)
    ]


def is_monochromatic(
    columns: Sequence[str], colors: int, params: HashParams, run: HashRow | Column
) -> Column:
    """Return whether ``run`` assigns the same color to the vertices in all ``columns``."""
    first, *others = (params.bucket(column, run, colors) for column in columns)
    return reduce(and_, (first == other for other in others))


def color_edges(edges: DataFrame, colors: int, params: HashParams) -> DataFrame:
    """Add ``color_u`` and ``color_v``, from 0 to ``colors - 1``. Duplicates and self-loops are preserved."""
    require_positive(colors=colors)
    hash_row = params.rows[0]
    return drop_null_edges(edges).withColumns(
        {
            f"color_{endpoint}": params.bucket(endpoint, hash_row, colors)
            for endpoint in "uv"
        }
    )


def monochromatic_edges(edges: DataFrame, colors: int, params: HashParams) -> DataFrame:
    """Return ``color`` and the input columns for edges whose endpoints share a color (about 1 in ``colors``)."""
    colored_edges = color_edges(edges, colors, params)
    return colored_edges.filter(col("color_u") == col("color_v")).select(
        col("color_u").alias("color"), *edges.columns
    )


def color_samples(edges: DataFrame, colors: int, params: HashParams) -> DataFrame:
    """Return ``run_id`` and the input columns for the monochromatic edges of every run, in a single scan."""
    require_positive(colors=colors)
    run = col("_run")
    return (
        edges.withColumn("_run", params.each_row())
        .filter(is_monochromatic(["u", "v"], colors, params, run))
        .select(run.idx.alias("run_id"), *edges.columns)
    )


def _replicate_to_triples(
    colored_df: DataFrame, colors: Column, *passthrough_cols: str
) -> DataFrame:
    replicated = colored_df.withColumn("i", explode(sequence(lit(0), colors - 1)))
    return replicated.select(
        *sorted_triple(col("color_u"), col("color_v"), col("i")), "i", *passthrough_cols
    )


def replicate_by_color_triple(
    edges: DataFrame, colors: int, params: HashParams
) -> DataFrame:
    """Replicate each edge once per possible third color ``i``, returning ``c1, c2, c3, i`` and the input columns.

    The subgraph of a sorted triple contains every triangle whose vertices have those three colors.
    """
    return _replicate_to_triples(
        color_edges(edges, colors, params), lit(colors), *edges.columns
    )


def triple_sizes(
    simple_edges: DataFrame, color_counts: Sequence[int], params: HashParams
) -> DataFrame:
    """Return ``colors, c1, c2, c3, n_edges``: the size of every non-empty triple, for each color count.

    Edges are pre-aggregated by color pair, so only the counts are replicated to the triples.
    """
    for colors in color_counts:
        require_positive(colors=colors)
    hash_row, colors = params.rows[0], col("colors")
    pair_counts = (
        simple_edges.withColumn("colors", explode(lit(sorted(set(color_counts)))))
        .groupBy(
            colors,
            *(
                params.bucket(endpoint, hash_row, colors).alias(f"color_{endpoint}")
                for endpoint in "uv"
            ),
        )
        .count()
    )
    replicated = _replicate_to_triples(pair_counts, colors, "colors", "count")
    return replicated.groupBy("colors", *TRIPLE).agg(F.sum("count").alias("n_edges"))


def color_load_plan(
    edges: DataFrame, color_counts: Sequence[int], params: HashParams
) -> DataFrame:
    """Compute the sizes of the colored subgraphs, with one row per value of ``colors``.

    ``n_kept`` and ``max_color_edges`` describe the estimator's sample. ``n_copies``, ``n_triples`` and
    ``max_triple_edges`` describe the subgraphs of ``replicate_by_color_triple``.
    """
    sizes = triple_sizes(canonical_edges(edges), color_counts, params)
    monochromatic_count = when(col("c1") == col("c3"), col("n_edges"))
    return (
        union_by_name(sizes, numbers(edges.sparkSession, "colors", color_counts))
        .groupBy("colors")
        .agg(
            total(monochromatic_count).alias("n_kept"),
            coalesce_zero(F.max(monochromatic_count)).alias("max_color_edges"),
            total("n_edges").alias("n_copies"),
            count("n_edges").alias("n_triples"),
            coalesce_zero(F.max("n_edges")).alias("max_triple_edges"),
        )
    )

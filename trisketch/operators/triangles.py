"""Exact triangle counts. Edge direction, duplicate edges, self-loops and null endpoints do not affect the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
)

from trisketch.functions.hashing import HashParams
from trisketch.functions.stats import floor_div
from trisketch.operators.coloring import TRIPLE, sorted_triple, triple_sizes
from trisketch.operators.edges import orient_edges
from trisketch.operators.graph import Graph, Multigraph
from trisketch.plans.combine import add_up, count_by
from trisketch.validation import require_positive

MICROSECONDS_PER_DAY = 86_400_000_000
# Days are processed in fixed-length periods, using a bitmask with one bit per day.
DAYS_PER_PERIOD = 28


def triangle_count(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``*by, triangles`` for every graph in the table, including those with no valid edges."""
    counts = Multigraph(edges, by).triangle_counts()
    return add_up(by, counts, edges.select(*by)) if by else counts


def _owned_triangles(graph: Multigraph, colors: int, params: HashParams) -> DataFrame:
    require_positive(colors=colors)
    color_triple = sorted_triple(
        *(params.bucket(vertex, params.rows[0], colors) for vertex in "abc")
    )
    return count_by(graph.triangles(), color_triple, "triangles")


def exact_triangle_count(
    edges: DataFrame, colors: int | None = None, params: HashParams | None = None
) -> DataFrame:
    """Return a single row with the number of ``triangles``.

    If ``colors`` is set, the count is summed over the colour triples. The result is the same for every colouring.
    """
    if colors is None:
        return triangle_count(edges)
    counts_by_triple = _owned_triangles(
        Multigraph(edges), colors, params or HashParams.from_seed(1)
    )
    return add_up((), counts_by_triple.select("triangles"))


def list_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``*by, v1, v2, v3`` row per triangle, with ``v1 < v2 < v3``."""
    sorted_vertices = sorted_triple(col("a"), col("b"), col("c"), ("v1", "v2", "v3"))
    return Multigraph(edges, by).triangles().select(*by, *sorted_vertices)


def triangles_by_color_triple(
    edges: DataFrame, colors: int, params: HashParams
) -> DataFrame:
    """Return ``c1, c2, c3, n_edges, triangles`` for every colour triple with at least one edge.

    Each triangle is assigned to the sorted triple of its vertex colours, so ``triangles`` sums to the exact count.
    Triangles are enumerated once and then coloured, which avoids replicating every edge ``colors`` times.
    """
    graph = Multigraph(edges)
    edge_counts = triple_sizes(graph.simple_edges(), [colors], params).drop("colors")
    return add_up(TRIPLE, edge_counts, _owned_triangles(graph, colors, params))


def daily_triangle_counts(
    links: DataFrame, timestamp_col: str, window_days: int = 7
) -> DataFrame:
    """Return ``link_date, n_edges, triangles, window_triangles`` for every UTC date with at least one link.

    ``triangles`` uses only that date's edges; ``window_triangles`` uses the trailing ``window_days``-day window
    ending on that date. One graph is built per period rather than per day and per window. Each edge is labelled
    with bitmasks of the days and windows that contain it, and a triangle is counted for every bit set in the
    bitwise AND of its three edges' masks.
    """
    require_positive(window_days=window_days)
    epoch_day = floor_div(unix_micros(timestamp_col), MICROSECONDS_PER_DAY)
    dated_edges = orient_edges(links).select("u", "v", epoch_day.alias("day")).dropna()
    periods = sequence(
        floor_div("day", DAYS_PER_PERIOD),
        floor_div(col("day") + window_days - 1, DAYS_PER_PERIOD),
    )
    day_offset = col("day") - col("period") * DAYS_PER_PERIOD

    def low_bits_mask(position: Column) -> Column:
        clamped = least(greatest(position, lit(0)), lit(DAYS_PER_PERIOD)).cast("int")
        return call_function("shiftleft", lit(1), clamped) - 1

    def aggregate_mask(n_days: int) -> Column:
        return bit_or(low_bits_mask(day_offset + n_days) - low_bits_mask(day_offset))

    label = struct(
        aggregate_mask(1).alias("days"), aggregate_mask(window_days).alias("windows")
    )
    labelled_edges = (
        dated_edges.withColumn("period", explode(periods))
        .groupBy("period", "u", "v")
        .agg(label.alias("label"))
    )
    graph = Graph.from_simple(labelled_edges, ["period"])

    def intersect_masks(field: str) -> Column:
        return expr(f"ab.{field} & ac.{field} & bc.{field}").alias(field)

    def explode_by_day(masks: DataFrame, **mask_fields: str) -> DataFrame:
        exploded = masks.withColumn(
            "bit", explode(sequence(lit(0), lit(DAYS_PER_PERIOD - 1)))
        )
        return exploded.select(
            date_from_unix_date(
                (col("period") * DAYS_PER_PERIOD + col("bit")).cast("int")
            ).alias("link_date"),
            *(
                (bit_get(field, "bit") * col("n")).alias(name)
                for name, field in mask_fields.items()
            ),
        )

    edge_masks = count_by(graph.edges, ["period", "label.days"], "n")
    triangle_masks = count_by(
        graph.triangles(),
        ["period", intersect_masks("days"), intersect_masks("windows")],
        "n",
    )
    daily_counts = add_up(
        ["link_date"],
        explode_by_day(edge_masks, n_edges="days"),
        explode_by_day(triangle_masks, triangles="days", window_triangles="windows"),
    )
    return daily_counts.filter(col("n_edges") > 0)

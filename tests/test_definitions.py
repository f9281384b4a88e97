"""Compare queries with pure-Python reference implementations, so SQL is not their only test oracle."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import correlation, linear_regression, mean, median_high

import pytest

from tests import awkward_tables, brute_force
from tests.brute_force import ReferenceCountSketch, top
from tests.helpers import assert_rows_equal
from trisketch.queries import (
    edges,
    frequencies,
    sketches,
    streams,
    structure,
    triangles,
)

TABLES = awkward_tables.tables()
GRAPH = TABLES["graph_edges"]
HASHES = TABLES["hash_params"]
AROUND = brute_force.neighbors(GRAPH)
SUPPORT = brute_force.supports(GRAPH)
TRIANGLES = brute_force.triangles(GRAPH)
OCCURRENCES = [
    (feed, batch, sent_at, item)
    for _, feed, batch, sent_at, item in TABLES["item_stream"]
    if item is not None
]
COUNTS = Counter(item for *_, item in OCCURRENCES)
LARGE_PRIME = 2**31 - 1
CASES = []


def reference_for(query):
    def register(reference_fn):
        CASES.append(pytest.param(query, reference_fn, id=query.__name__))
        return reference_fn

    return register


def vertex_color(vertex, params, num_colors):
    return (params.a * vertex + params.b) % 8191 % num_colors


def monochromatic_triangles(params, num_colors):
    return [
        triangle
        for triangle in TRIANGLES
        if len({vertex_color(vertex, params, num_colors) for vertex in triangle}) == 1
    ]


def compute_vertex_stats(edge_rows):
    """Return ``{vertex: (degree, triangle_count)}``."""
    triangle_counts = Counter(
        vertex for triangle in brute_force.triangles(edge_rows) for vertex in triangle
    )
    return {
        vertex: (len(neighbors), triangle_counts[vertex])
        for vertex, neighbors in brute_force.neighbors(edge_rows).items()
    }


def build_histograms(get_keys):
    """Build an item histogram for each grouping key returned by ``get_keys(feed, batch_id, sent_at)``."""
    histograms = defaultdict(Counter)
    for *metadata, item in OCCURRENCES:
        for key in get_keys(*metadata):
            histograms[key][item] += 1
    return histograms


def histograms_by_feed():
    return build_histograms(lambda feed, batch, sent_at: [feed])


def histograms_by_window(*offsets):
    return build_histograms(
        lambda feed, batch, sent_at: [
            (feed, sent_at.timestamp() // 5 * 5 - offset)
            for offset in offsets
            if sent_at
        ]
    )


def f2_norm(counts):
    return (
        sum(count**2 for count in counts.values()) / sum(counts.values()) ** 2
        if counts
        else None
    )


@reference_for(edges.edge_count)
def edge_count():
    non_null_edges = [edge for edge in GRAPH if None not in edge]
    yield len(non_null_edges), len(GRAPH) - len(non_null_edges), sum(
        u == v for u, v in non_null_edges
    ), len(SUPPORT), len(AROUND)


@reference_for(edges.degree_distribution)
def degree_distribution():
    degrees = [len(neighbors) for neighbors in AROUND.values()]
    return [
        (degree, degrees.count(degree), mean(float(d >= degree) for d in degrees))
        for degree in set(degrees)
    ]


@reference_for(edges.color_load_plan)
def color_load_plan():
    for num_colors in (2, 4, 8, 16):
        endpoint_colors = [
            [vertex_color(vertex, HASHES[0], num_colors) for vertex in edge]
            for edge in SUPPORT
        ]
        monochromatic = Counter(x for x, y in endpoint_colors if x == y)
        triples = Counter(
            tuple(sorted([*pair, third]))
            for pair in endpoint_colors
            for third in range(num_colors)
        )
        yield num_colors, monochromatic.total(), max(
            monochromatic.values()
        ), triples.total(), len(triples), max(triples.values())


@reference_for(triangles.color_count_sweep)
def color_count_sweep():
    for num_colors in (2, 4, 8, 16):
        estimates = [
            num_colors**2 * len(monochromatic_triangles(params, num_colors))
            for params in HASHES[:5]
        ]
        exact = len(TRIANGLES)
        yield num_colors, min(estimates), median_high(estimates), max(
            estimates
        ), exact, abs(median_high(estimates) - exact) / exact


@reference_for(triangles.vertex_triangle_estimates)
def vertex_triangle_estimates():
    counts = Counter(
        vertex
        for params in HASHES[:5]
        for triangle in monochromatic_triangles(params, 4)
        for vertex in triangle
    )
    return [(vertex, counts[vertex], 16 * counts[vertex] / 5) for vertex in AROUND]


@reference_for(structure.vertex_clustering)
def vertex_clustering():
    for vertex, (degree, n_triangles) in compute_vertex_stats(GRAPH).items():
        yield vertex, degree, n_triangles, (
            n_triangles / math.comb(degree, 2) if degree > 1 else None
        )


@reference_for(structure.edge_support)
def edge_support():
    return [(*edge, support) for edge, support in SUPPORT.items()]


@reference_for(structure.graph_transitivity)
def graph_transitivity():
    for graph_id in {row[0] for row in TABLES["subgraph_edges"]}:
        subgraph = [row[1:] for row in TABLES["subgraph_edges"] if row[0] == graph_id]
        adjacency, n_triangles = brute_force.neighbors(subgraph), len(
            brute_force.triangles(subgraph)
        )
        wedges = sum(math.comb(len(neighbors), 2) for neighbors in adjacency.values())
        coefficients = [
            coefficient
            for _, coefficient in brute_force.clustering_coefficients(subgraph).values()
        ]
        ratios = (
            (3 * n_triangles / wedges, mean(coefficients)) if wedges else (None, None)
        )
        yield graph_id, len(adjacency), len(
            brute_force.supports(subgraph)
        ), wedges, n_triangles, *ratios


@reference_for(structure.triangle_degree_fit)
def triangle_degree_fit():
    points = {
        vertex: stats
        for vertex, stats in compute_vertex_stats(GRAPH).items()
        if stats[0] > 1
    }
    slope, intercept = linear_regression(
        *zip(
            *(
                (math.log(d), math.log1p(n_triangles))
                for d, n_triangles in points.values()
            )
        )
    )
    for vertex, (degree, n_triangles) in points.items():
        yield vertex, degree, n_triangles, intercept, slope, (1 + n_triangles) / (
            math.exp(intercept) * degree**slope
        )


@reference_for(structure.pair_closures)
def pair_closures():
    for pair_id, u, v, *_ in TABLES["vertex_pairs"]:
        x, y = AROUND.get(u, set()), AROUND.get(v, set())
        is_valid_pair = None not in (u, v) and u != v
        yield pair_id, *(
            (v in x, len(x & y), len(x & y) / max(len(x | y), 1))
            if is_valid_pair
            else [None] * 3
        )


@reference_for(frequencies.item_counts)
def item_counts():
    for range_id, lo, hi in TABLES["item_ranges"]:
        in_range = {item: count for item, count in COUNTS.items() if lo <= item <= hi}
        yield range_id, COUNTS.total(), sum(in_range.values()), len(in_range), f2_norm(
            in_range
        )


@reference_for(frequencies.heavy_item_ranges)
def heavy_item_ranges():
    for feed, counts in histograms_by_feed().items():
        unassigned = set(counts)
        for level in range(16):
            for lo in {item - item % 16**level for item in counts}:
                in_range = {item for item in counts if lo <= item < lo + 16**level}
                if (
                    100 * (residual := sum(map(counts.get, in_range & unassigned)))
                    >= counts.total()
                ):
                    unassigned -= in_range
                    yield feed, level, lo, lo + 16**level - 1, sum(
                        map(counts.get, in_range)
                    ), residual, counts.total()


@reference_for(frequencies.frequency_skew_fit)
def frequency_skew_fit():
    for feed, counts in histograms_by_feed().items():
        x = [math.log(rank) for rank in range(1, len(counts) + 1)]
        y = sorted(map(math.log, counts.values()), reverse=True)
        if y[0] == y[-1]:
            yield feed, len(counts), None, None, None
        else:
            slope, intercept = linear_regression(x, y)
            yield feed, len(counts), -slope, intercept, correlation(x, y) ** 2


@reference_for(frequencies.item_line_validation)
def item_line_validation():
    def is_valid(line):
        return (
            re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", line)
            and -(2**63) <= int(line) < 2**63
        )

    for feed in {row[1] for row in TABLES["item_lines"]}:
        lines = [row[2:] for row in TABLES["item_lines"] if row[1] == feed]
        items = [int(line) for _, line in lines if is_valid(line)]
        invalid = [line_no for line_no, line in lines if not is_valid(line)]
        yield feed, len(lines), len(invalid), min(invalid, default=None), min(
            items
        ), max(items)


@reference_for(sketches.sketch_size_sweep)
def sketch_size_sweep():
    for prime, depth, width in product((8191, LARGE_PRIME), (1, 5, 9), (64, 512, 4096)):
        sketch = ReferenceCountSketch(COUNTS, HASHES[:depth], width, prime)
        error = mean(
            abs(count - sketch.estimate(item)) / count
            for item, count in top(COUNTS, 20)
        )
        yield prime, depth, width, error, f2_norm(
            COUNTS
        ), sketch.f2() / COUNTS.total() ** 2


@reference_for(sketches.sketch_top_k)
def sketch_top_k():
    sketch = ReferenceCountSketch(COUNTS, HASHES[:5], 512, LARGE_PRIME)
    for rank, (item, estimate) in enumerate(
        top({item: sketch.estimate(item) for item in COUNTS}, 100), 1
    ):
        yield rank, item, estimate, COUNTS[item], item in dict(top(COUNTS, 100))


@reference_for(sketches.sketch_join_size)
def sketch_join_size():
    for (a, x), (b, y) in combinations(sorted(histograms_by_feed().items()), 2):
        estimate = ReferenceCountSketch(x, HASHES[:5], 1024).product(
            ReferenceCountSketch(y, HASHES[:5], 1024)
        )
        yield a, b, sum(count * y[item] for item, count in x.items()), estimate


@reference_for(sketches.sketch_heavy_changes)
def sketch_heavy_changes():
    batch_ids = [row[2] for row in TABLES["item_stream"]]
    periods = build_histograms(
        lambda feed, batch, sent_at: [2 * batch > min(batch_ids) + max(batch_ids)]
    )
    changes = {item: periods[True][item] - periods[False][item] for item in COUNTS}
    sketch = ReferenceCountSketch(changes, HASHES[:5], 1024)
    for rank, (item, _) in enumerate(
        top({item: abs(change) for item, change in changes.items()}, 20), 1
    ):
        yield rank, item, periods[False][item], periods[True][item], sketch.estimate(
            item
        )


@reference_for(sketches.sketch_wedge_count)
def sketch_wedge_count():
    degrees = {vertex: len(neighbors) for vertex, neighbors in AROUND.items()}
    wedges = sum(math.comb(degree, 2) for degree in degrees.values())
    yield len(SUPPORT), wedges, ReferenceCountSketch(
        degrees, HASHES[:5], 1024
    ).f2() // 2 - len(SUPPORT)


@reference_for(streams.batch_frequencies)
def batch_frequencies():
    return [
        (*key, count)
        for key, count in Counter(
            (batch, item) for _, batch, _, item in OCCURRENCES
        ).items()
    ]


@reference_for(streams.running_frequencies)
def running_frequencies():
    for feed, counts in histograms_by_feed().items():
        yield from (
            (feed, item, count, 1000 <= item <= 1_500_000_000)
            for item, count in counts.items()
        )


@reference_for(streams.stream_dedup_frequencies)
def stream_dedup_frequencies():
    messages = {
        (msg_id, feed, item)
        for msg_id, feed, _, _, item in TABLES["item_stream"]
        if item is not None
    }
    return Counter(item for *_, item in messages).items()


@reference_for(streams.running_moments)
def running_moments():
    for last_batch in {batch for _, batch, _, _ in OCCURRENCES}:
        counts = Counter(
            item for _, batch, _, item in OCCURRENCES if batch <= last_batch
        )
        estimate = (
            ReferenceCountSketch(counts, HASHES[:5], 256).f2() / counts.total() ** 2
        )
        yield last_batch, counts.total(), len(counts), f2_norm(counts), estimate


@reference_for(streams.window_top_items)
def window_top_items():
    for window, counts in histograms_by_window(0).items():
        yield from (
            (*window, rank, *entry, counts.total())
            for rank, entry in enumerate(top(counts, 5), 1)
        )


@reference_for(streams.sliding_f2_estimate)
def sliding_f2_estimate():
    for window, counts in histograms_by_window(0, 5).items():
        yield *window, counts.total(), ReferenceCountSketch(
            counts, HASHES[:5], 256
        ).f2() / counts.total() ** 2


@reference_for(streams.running_triangle_count)
def running_triangle_count():
    seen_edges = list(GRAPH)
    before = (len(SUPPORT), len(TRIANGLES))
    for batch_id in sorted({row[1] for row in TABLES["edge_arrivals"]}):
        seen_edges += [row[3:] for row in TABLES["edge_arrivals"] if row[1] == batch_id]
        after = len(brute_force.supports(seen_edges)), len(
            brute_force.triangles(seen_edges)
        )
        yield batch_id, after[0] - before[0], after[1] - before[1], after[1]
        before = after


@pytest.mark.parametrize(("query", "expected"), CASES)
def test_query_matches_reference_implementation(spark, odd_tables, query, expected):
    assert_rows_equal(query(spark, odd_tables).collect(), expected())

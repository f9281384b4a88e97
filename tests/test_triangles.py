import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, sort_array

from tests import brute_force
from tests.helpers import (
    MAX_ID,
    MIN_ID,
    HASH_PARAMS,
    clique,
    get_executed_plan,
    frame,
    rows,
    wheel_graph,
)
from trisketch.functions.hashing import LARGE_PRIME, HashParams
from trisketch.operators import baskets, estimates, triangles
from trisketch.operators.coloring import (
    color_edges,
    monochromatic_edges,
    replicate_by_color_triple,
)
from trisketch.operators.edges import bucket_edges
from trisketch.operators.graph import Graph
from trisketch.queries.triangles import (
    approx_triangles_by_spark_partition,
    copurchase_triangles,
)
from trisketch.sources.tables import read_table

K8_EDGES = clique(range(1, 9))
KNOWN_COUNTS = {
    "path": ([(1, 2), (2, 3)], 0),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 0),
    "bowtie": (clique([1, 2, 3]) + clique([3, 4, 5]), 2),
    "k8": (K8_EDGES, 56),
    "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (None, 1)], 1),
    "loops": ([(1, 1), (None, None)], 0),
    "negative": (clique([-1, -2, -3]), 1),
    "extreme": (clique([MIN_ID, 0, MAX_ID]), 1),
    "wheel": (wheel_graph(1000), 1000),
}


def test_grouped_triangle_counts_match_known_values(spark):
    data = [
        (name, *edge) for name, (edges, _) in KNOWN_COUNTS.items() for edge in edges
    ]
    counts = triangles.triangle_count(
        frame(spark, data, "name STRING, u BIGINT, v BIGINT"), by=["name"]
    )
    assert dict(counts.collect()) == {
        name: count for name, (_, count) in KNOWN_COUNTS.items()
    }


def test_empty_input_has_zero_triangles_for_all_methods(spark):
    empty_df = frame(spark, [])
    assert rows(triangles.exact_triangle_count(empty_df)) == [(0,)]
    assert rows(estimates.median_triangle_estimate(empty_df, 2, HASH_PARAMS)) == [(0,)]
    assert (
        rows(
            estimates.triangle_report(empty_df, 2, HASH_PARAMS).select(
                "n_edges", "triangles"
            )
        )
        == [(0, 0)] * 3
    )


ends = st.sampled_from([None, MIN_ID, -1, 0, 1, 2, 8192, MAX_ID])


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(edges=st.lists(st.tuples(ends, ends), min_size=15, max_size=50))
def test_list_triangles_matches_brute_force(spark, edges):
    assert rows(triangles.list_triangles(frame(spark, edges))) == brute_force.triangles(
        edges
    )


def test_hub_salting_preserves_triangles_and_edge_labels(spark, as_if_large):
    simple_edges = brute_force.supports(brute_force.random_graph(2))
    graph = Graph(
        frame(
            spark,
            [(u, v, f"{u},{v}") for u, v in simple_edges],
            "u BIGINT, v BIGINT, label STRING",
        )
    )
    triangle_rows = graph.triangles().collect()
    assert graph.hubs is not None
    assert sorted(
        tuple(sorted(row[:3])) for row in triangle_rows
    ) == brute_force.triangles(simple_edges)
    for row in triangle_rows:
        for edge_col in ("ab", "ac", "bc"):
            assert row[edge_col] == "{},{}".format(
                *sorted(row[vertex_col] for vertex_col in edge_col)
            )


def test_duplicate_edges_between_hubs_are_counted_once(spark, as_if_large):
    edges = brute_force.random_graph(4)
    data = [
        (graph_id, *edge) for graph_id in (1, 2) for edge in edges + edges[:2] * 100
    ]
    triangles_df = triangles.list_triangles(
        frame(spark, data, "graph INT, u BIGINT, v BIGINT"), by=["graph"]
    )
    assert rows(triangles_df) == [
        (graph_id, *triangle)
        for graph_id in (1, 2)
        for triangle in brute_force.triangles(edges)
    ]


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize(
    "operator", [triangles.exact_triangle_count, triangles.list_triangles]
)
def test_triangle_search_runs_in_jvm_and_reuses_adjacency_shuffle(
    spark, request, operator, salted
):
    if salted:
        request.getfixturevalue("as_if_large")
    plan = get_executed_plan(operator(frame(spark, wheel_graph(50))))
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "Python", "Pandas", "Arrow")
    )
    assert any(
        "ReusedExchange" in line and "REPARTITION_BY_NUM" in line
        for line in plan.splitlines()
    )


def test_skewed_hub_is_not_expanded_into_neighbor_pairs(spark):
    # Pairing the hub's neighbours would produce 2 * 10**10 paths.
    spokes = spark.range(1, 200_001)
    rim = spokes.selectExpr("id AS u", "id % 200000 + 1 AS v")
    assert rows(
        triangles.exact_triangle_count(rim.union(spokes.selectExpr("0L", "id")))
    ) == [(200_000,)]


@pytest.mark.parametrize(
    ("colors", "coloring", "runs", "median"),
    [
        (2, [0, 1, 1, 0, 1, 0, 1, 0], [32, 80, 32, 32, 44], 32),
        (3, [2, 0, 0, 1, 2, 0, 1, 2], [18, 18, 45, 36, 18], 18),
    ],
)
def test_clique_coloring_and_estimates_match_known_values(
    spark, colors, coloring, runs, median
):
    edges = frame(spark, K8_EDGES)
    colored = [(u, v, coloring[u - 1], coloring[v - 1]) for u, v in K8_EDGES]
    assert rows(color_edges(edges, colors, HASH_PARAMS)) == colored
    assert rows(monochromatic_edges(edges, colors, HASH_PARAMS)) == sorted(
        (x, u, v) for u, v, x, y in colored if x == y
    )
    assert [
        row[2]
        for row in rows(estimates.approx_triangles_by_color(edges, colors, HASH_PARAMS))
    ] == runs
    assert rows(estimates.median_triangle_estimate(edges, colors, HASH_PARAMS)) == [
        (median,)
    ]


def test_even_run_count_returns_upper_median(spark):
    assert rows(
        estimates.median_triangle_estimate(
            frame(spark, K8_EDGES), 2, HASH_PARAMS.subset(0, 2)
        )
    ) == [(80,)]


def test_color_triple_counts_sum_to_exact_count(spark):
    edges = frame(spark, K8_EDGES)
    triples = triangles.triangles_by_color_triple(edges, 2, HASH_PARAMS)
    assert rows(triples) == [
        (0, 0, 0, 6, 4),
        (0, 0, 1, 22, 24),
        (0, 1, 1, 22, 24),
        (1, 1, 1, 6, 4),
    ]
    replica_counts = (
        replicate_by_color_triple(edges, 2, HASH_PARAMS)
        .groupBy("c1", "c2", "c3")
        .count()
    )
    assert rows(replica_counts) == rows(triples.drop("triangles"))
    assert rows(triangles.exact_triangle_count(edges, colors=5)) == [(56,)]


def test_replicated_edges_reproduce_color_triple_counts(spark):
    edges = frame(spark, brute_force.random_graph(5))
    key_cols = ["c1", "c2", "c3"]
    triangles_df = triangles.list_triangles(
        replicate_by_color_triple(edges, 3, HASH_PARAMS), by=key_cols
    )
    colors = sort_array(
        array(
            *(
                HASH_PARAMS.bucket(column, HASH_PARAMS.rows[0], 3)
                for column in ("v1", "v2", "v3")
            )
        )
    )
    actual_df = (
        triangles_df.where(colors == array(*key_cols)).groupBy(*key_cols).count()
    )
    expected_df = triangles.triangles_by_color_triple(edges, 3, HASH_PARAMS).where(
        "triangles > 0"
    )
    assert rows(actual_df) == rows(expected_df.drop("n_edges"))


def test_reported_std_error_matches_observed_stddev(spark, data_dir):
    edges = read_table(spark, str(data_dir / "sf0.01"), "graph_edges")
    runs = estimates.triangle_estimate_error(
        edges, 8, HashParams.from_seed(40, prime=LARGE_PRIME)
    )
    observed_stddev, reported_error = runs.agg(
        F.stddev("estimate"), avg("std_error")
    ).first()
    assert reported_error == pytest.approx(observed_stddev, rel=0.35)


def test_single_color_makes_both_estimates_exact(spark):
    assert rows(
        estimates.sampled_estimates(frame(spark, K8_EDGES * 2), 1, HASH_PARAMS)
    ) == [(56, 56)]


@pytest.mark.parametrize("methods", [["color", "partition"], ["color"], ["partition"]])
@pytest.mark.parametrize(("colors", "runs"), [(3, 2), (3, 5), (10, 9)])
def test_estimates_match_with_and_without_exact_count(
    spark, as_if_large, methods, colors, runs
):
    edges = frame(spark, brute_force.random_graph(3, edges=900))
    params = HashParams.from_seed(runs)
    estimates_df = estimates.triangle_report(edges, colors, params, methods)
    assert rows(estimates_df) == rows(
        estimates.triangle_report(edges, colors, params).where(
            col("method").isin(methods)
        )
    )


def test_physical_buckets_are_disjoint_and_stable_across_actions(spark):
    edges = clique(range(40))
    bucketed_df = bucket_edges(
        frame(spark, [*edges, *edges, (2, 1), (50, 50), (None, 1)]), 3, mode="physical"
    )
    bucketed_rows = rows(bucketed_df)
    assert sorted(row[1:] for row in bucketed_rows) == edges
    assert all(
        200 < size < 320 for _, size in rows(bucketed_df.groupBy("bucket").count())
    )
    expected = [
        (
            b,
            len(
                brute_force.triangles([row[1:] for row in bucketed_rows if row[0] == b])
            ),
        )
        for b in range(3)
    ]
    assert rows(triangles.triangle_count(bucketed_df, ["bucket"])) == expected


def test_spark_partition_estimate_is_close_to_exact_count(spark, small_tables):
    support = brute_force.supports(rows(read_table(spark, small_tables, "graph_edges")))
    exact = sum(support.values()) // 3
    stddev = (
        15 * exact + 3 * sum(count * (count - 1) for count in support.values())
    ) ** 0.5
    buckets, n_edges, n_triangles, estimate = zip(
        *rows(approx_triangles_by_spark_partition(spark, small_tables))
    )
    assert (buckets, sum(n_edges), estimate) == (
        (0, 1, 2, 3),
        len(support),
        (16 * sum(n_triangles),) * 4,
    )
    assert abs(estimate[0] - exact) <= 5 * stddev


def test_adaptive_estimate_stops_once_converged(spark):
    # Ids that are equal modulo the prime share a colour in every run.
    converged_df = estimates.adaptive_triangle_estimate(
        frame(spark, clique([1, 8192, 16383])), 3, HashParams.from_seed(9)
    )
    assert rows(converged_df) == [(5, True, 9.0, 9)]
    assert rows(
        estimates.adaptive_triangle_estimate(
            frame(spark, K8_EDGES), 2, HASH_PARAMS, min_runs=2
        )
    ) == [(5, False, 44.0, 32)]


def test_daily_counts_with_window_longer_than_period(spark):
    start = datetime(2025, 1, 1, 23, 30, tzinfo=timezone.utc)
    edges = [
        (start + timedelta(days=day), u, v)
        for day, u, v in [(0, 1, 2), (30, 2, 3), (59, 1, 3), (60, 1, 3)]
    ]
    daily_df = triangles.daily_triangle_counts(
        frame(spark, edges, "at TIMESTAMP, u BIGINT, v BIGINT"), "at", 60
    )
    assert rows(daily_df.where(col("window_triangles") > 0)) == [
        (date(2025, 3, 1), 1, 0, 1)
    ]


def test_large_basket_pairs_are_generated_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BASKET_BLOCK_SIZE", 4)
    line_items = [(1, part) for part in range(18)] * 2 + [
        (2, 0),
        (2, 50),
        (2, None),
        (3, 60),
        (None, 1),
        (None, 70),
    ]
    edges = baskets.cooccurrence_edges(
        frame(spark, line_items, "basket_id BIGINT, part BIGINT"), "basket_id", "part"
    )
    assert rows(edges) == sorted([*clique(range(18)), (0, 50)])


def test_closed_form_count_for_large_baskets_matches_expansion(
    spark, odd_tables, monkeypatch
):
    expanded = rows(copurchase_triangles(spark, odd_tables))
    monkeypatch.setattr(baskets, "BASKET_BLOCK_SIZE", 4)
    assert rows(copurchase_triangles(spark, odd_tables)) == expanded


def test_skewed_basket_is_not_expanded(spark):
    size = 60_000
    large_basket = spark.range(size).selectExpr("-1L AS basket", "id AS member")
    # Each small basket connects two members of the large basket to a vertex outside it, adding one triangle.
    small_baskets = spark.range(size * 2 // 3).selectExpr(
        "id", f"explode(array(id, id + 1, id + {size}))"
    )
    result = baskets.cooccurrence_triangles(
        large_basket.union(small_baskets), "basket", "member", 1, HASH_PARAMS
    )
    n_small = size * 2 // 3
    n_triangles = math.comb(size, 3) + n_small
    assert rows(result) == [
        (size + n_small, math.comb(size, 2) + 2 * n_small, n_triangles, n_triangles)
    ]


def test_overlapping_large_baskets_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(baskets, "BASKET_BLOCK_SIZE", 4)
    rng = random.Random(4)
    basket_members = [
        rng.sample(range(-20, 40), size) for size in [20, 15, 12, 9, 5] + [2, 3, 4] * 25
    ]
    edges = [edge for members in basket_members for edge in clique(members)]
    all_triangles = brute_force.triangles(edges)
    run_counts = sorted(
        sum(
            len({(row.a * x + row.b) % 8191 % 2 for x in triangle}) == 1
            for triangle in all_triangles
        )
        for row in HASH_PARAMS.rows
    )
    line_items = frame(
        spark,
        [
            (basket, member)
            for basket, members in enumerate(basket_members)
            for member in members
        ],
    )
    assert rows(
        baskets.cooccurrence_triangles(line_items, "u", "v", 2, HASH_PARAMS)
    ) == [
        (
            len(brute_force.neighbors(edges)),
            len(brute_force.supports(edges)),
            len(all_triangles),
            4 * run_counts[2],
        )
    ]


def test_small_baskets_avoid_per_edge_adjacency_lists(spark):
    line_items = spark.range(60).selectExpr("id div 20 AS basket", "id % 40 AS member")
    result = baskets.cooccurrence_triangles(
        line_items, "basket", "member", 1, HASH_PARAMS
    )
    assert (
        "array_intersect" not in result._jdf.queryExecution().optimizedPlan().toString()
    )
    assert rows(result) == [(40, 380, 2280, 2280)]


def test_three_overlapping_large_baskets_are_not_expanded(spark):
    # The baskets form a ring in which each shares 10,000 members with the next.
    size, overlap = 50_000, 10_000
    line_items = spark.range(3 * size).selectExpr(
        f"id div {size} AS basket", f"(id - basket * {overlap}) % 120000 AS member"
    )
    n_edges, n_triangles = (
        3 * (math.comb(size, k) - math.comb(overlap, k)) for k in (2, 3)
    )
    result = baskets.cooccurrence_triangles(
        line_items, "basket", "member", 1, HASH_PARAMS
    )
    assert rows(result) == [
        (120_000, n_edges, n_triangles + overlap**3, n_triangles + overlap**3)
    ]


def test_unsampled_edges_are_filtered_before_first_shuffle(spark):
    edges = spark.range(200).selectExpr("id AS u", "id * 7 % 31 AS v")
    plan = get_executed_plan(estimates.approx_triangles_by_color(edges, 4, HASH_PARAMS))
    scan_stage = plan.split("Range (0, 200")[0].rpartition("Exchange")[2]
    assert (
        "Filter" in scan_stage.rpartition("Generate")[2]
        and "8191" in scan_stage.rpartition("Generate")[2]
    )


def test_copurchase_graph_matches_known_counts(spark, small_tables):
    assert rows(copurchase_triangles(spark, small_tables)) == [
        (200, 8899, 125_968, 123_088)
    ]


@pytest.mark.parametrize(
    "call",
    [
        lambda edges: color_edges(edges, 0, HASH_PARAMS),
        lambda edges: bucket_edges(edges, 0),
        lambda edges: bucket_edges(edges, 2, mode="other"),
        lambda edges: estimates.median_triangle_estimate(edges, -1, HASH_PARAMS),
        lambda edges: estimates.triangle_report(edges, 2, HASH_PARAMS, ["guess"]),
        lambda edges: estimates.adaptive_triangle_estimate(
            edges, 2, HASH_PARAMS, min_runs=6
        ),
    ],
)
def test_invalid_arguments_are_rejected(spark, call):
    with pytest.raises(ValueError):
        call(frame(spark, K8_EDGES))

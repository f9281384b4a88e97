import math
import random
import threading
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from tests import brute_force
from tests.helpers import assert_matches_sql, clique, get_executed_plan, frame, rows
from trisketch.operators import cohesion, recommendations
from trisketch.operators.clustering import approx_clustering_by_degree
from trisketch.operators.motifs import four_vertex_motifs
from trisketch.operators.partitioning import triangle_preserving_partition
from trisketch.plans import peeling, scratch, skew
from trisketch.queries import structure
from trisketch.sources.tables import read_table

# A clique with an attached path that is peeled one vertex at a time, a triangle strip, two triangles that
# share only a vertex, and an edge shared by many triangles.
SAMPLE_EDGES = [
    *clique(range(6)),
    *((i, i + 1) for i in range(5, 10)),
    *((i, i + step) for i in range(20, 25) for step in (1, 2)),
    *clique([40, 41, 42]),
    *clique([42, 43, 44]),
    (-1, -2),
    *((hub, neighbor) for hub in (-1, -2) for neighbor in range(50, 60)),
    (3, 3),
    (None, 3),
    (1, 0),
]


def expected_cores(edges):
    adjacency = brute_force.neighbors(edges)
    return [
        (vertex, len(adjacency[vertex]), core)
        for vertex, core in brute_force.core_numbers(edges).items()
    ]


def expected_truss(edges, k=5):
    return [(*edge, support) for edge, support in brute_force.k_truss(edges, k).items()]


def expected_trussness(edges):
    return [(*edge, k) for edge, k in brute_force.truss_numbers(edges).items()]


@pytest.fixture
def early_regrouping(monkeypatch):
    monkeypatch.setattr(peeling, "REGROUPING_BASE", 3)


@pytest.fixture
def mixed_limits(monkeypatch):
    """Lower the thresholds so one run on the small graph exercises shuffles, broadcasts, regrouping and many blocks."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 300)
    monkeypatch.setattr(peeling, "GROUPS_PER_BLOCK", 300)
    monkeypatch.setattr(peeling, "REGROUPING_BASE", 4)


@pytest.fixture
def passes(monkeypatch):
    """Count peeling passes per thread, using blocks of 100 groups."""
    pass_counts = Counter()
    original_lower_levels = peeling._PeelingState.lower_levels

    def spy_lower_levels(self, regroup):
        pass_counts[threading.get_ident()] += 1
        return original_lower_levels(self, regroup)

    monkeypatch.setattr(peeling, "GROUPS_PER_BLOCK", 100)
    monkeypatch.setattr(peeling._PeelingState, "lower_levels", spy_lower_levels)
    return pass_counts


@pytest.fixture(scope="module")
def small_graph(spark, small_tables):
    return rows(read_table(spark, small_tables, "graph_edges"))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (structure.core_numbers, expected_cores),
        (structure.k_truss, expected_truss),
        (structure.truss_decomposition, expected_trussness),
        (structure.triangle_communities, brute_force.communities),
    ],
)
def test_cohesion_queries_match_brute_force(
    spark, small_tables, small_graph, query, expected
):
    assert rows(query(spark, small_tables)) == sorted(expected(small_graph))


OPERATORS = [
    pytest.param(cohesion.core_numbers, expected_cores, id="cores"),
    pytest.param(
        lambda edges: cohesion.k_truss(edges, 4),
        lambda edges: expected_truss(edges, 4),
        id="truss",
    ),
    pytest.param(cohesion.truss_decomposition, expected_trussness, id="trussness"),
    pytest.param(
        cohesion.triangle_communities, brute_force.communities, id="communities"
    ),
]


@pytest.mark.parametrize(("operator", "expected"), OPERATORS)
def test_cohesion_on_large_graph_code_paths(spark, as_if_large, operator, expected):
    assert rows(operator(frame(spark, SAMPLE_EDGES))) == sorted(expected(SAMPLE_EDGES))


@pytest.mark.parametrize(("operator", "expected"), OPERATORS[:3])
def test_cohesion_with_many_blocks(
    spark, small_graph, mixed_limits, operator, expected
):
    assert rows(operator(frame(spark, small_graph))) == sorted(expected(small_graph))


@pytest.mark.parametrize(("operator", "expected"), OPERATORS)
def test_cohesion_without_triangles(spark, operator, expected):
    edges = [(1, 2), (3, 3)]
    assert rows(operator(frame(spark, edges))) == sorted(expected(edges))


@pytest.mark.parametrize(("operator", "expected"), OPERATORS[:3])
def test_long_chains_do_not_need_one_pass_per_edge(
    spark, early_regrouping, operator, expected
):
    # Peeling cascades inwards from the ends of the path and the open triangle tube; the ring and closed band are stable.
    path = [(i, i + 1) for i in range(4, 1000)]
    ring = [(2000 + i, 2000 + (i + 1) % 50) for i in range(50)]
    tube = [(3000 + i, 3000 + i + step) for i in range(600) for step in (1, 4, 5)]
    band = [(4000 + i, 4000 + (i + step) % 60) for i in range(60) for step in (1, 2, 3)]
    edges = [*clique(range(5)), *path, *ring, *tube, *band]
    assert rows(operator(frame(spark, edges))) == sorted(expected(edges))


@pytest.mark.parametrize(
    ("steps", "length", "operator", "grade", "most_passes"),
    [
        pytest.param(
            [1], 20_000, cohesion.core_numbers, 1, 10, id="chain of 200 blocks"
        ),
        pytest.param(
            [1, 2],
            1000,
            cohesion.core_numbers,
            2,
            50,
            id="cores of a strip of 20 blocks",
        ),
        pytest.param(
            [1, 2],
            2000,
            cohesion.truss_decomposition,
            3,
            10,
            id="trusses of a strip of 20 blocks",
        ),
        pytest.param(
            [1, 4, 5], 2000, cohesion.truss_decomposition, 3, 10, id="tube of 40 blocks"
        ),
    ],
)
def test_pass_count_is_bounded_for_chains_spanning_many_blocks(
    spark, passes, steps, length, operator, grade, most_passes
):
    ids = random.Random(0).sample(range(10**9), length)
    edges = [
        (ids[i], ids[i + step])
        for i in range(length)
        for step in steps
        if i + step < length
    ]
    assert {row[-1] for row in operator(frame(spark, edges)).collect()} == {grade}
    assert passes.pop(threading.get_ident()) <= most_passes


def test_later_passes_write_only_changed_rows(spark, monkeypatch):
    def spy_write_observed(table, *args, **metrics):
        rows_written[-1] += (result := write_observed(table, *args, **metrics))[0]
        return result

    def spy_lower_levels(self, regroup):
        rows_written.append(0)
        changes.append(lower_levels(self, regroup))
        return changes[-1]

    rows_written = [0]
    changes = []
    write_observed = scratch.write_observed
    lower_levels = peeling._PeelingState.lower_levels
    monkeypatch.setattr(scratch, "write_observed", spy_write_observed)
    monkeypatch.setattr(peeling._PeelingState, "lower_levels", spy_lower_levels)
    # Each pass peels one vertex from each end of the path. The ring never changes, but stays active for as many passes.
    ring = spark.range(30_000).selectExpr("id AS u", "(id + 1) % 30000 AS v")
    cohesion.core_numbers(
        ring.union(frame(spark, [(-i, -i - 1) for i in range(1, 12)]))
    )
    assert changes == [2, 2, 2, 2, 2, 0] and rows_written[2:] == changes[1:]


def test_passes_recount_only_affected_vertices_with_broadcast_disabled(
    spark, monkeypatch
):
    def spy_count(self, votes):
        vote_counts.append(votes.count())
        return original_count(self, votes)

    vote_counts = []
    original_count = peeling._PeelingState._count
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(peeling._PeelingState, "_count", spy_count)
    edges = [
        *((i, (i + 1) % 500) for i in range(500)),
        *((-i, -i - 1) for i in range(1, 6)),
    ]
    assert rows(cohesion.core_numbers(frame(spark, edges))) == sorted(
        expected_cores(edges)
    )
    # Each end of the path has a vertex with two edges whose level dropped and, initially, a neighbour that loses one of them.
    assert vote_counts == [2 * len(edges), 6, 4]


def test_four_vertex_motifs_match_brute_force(spark):
    # The sorted degree sequence uniquely identifies each of the six motifs.
    patterns = [
        (1, 1, 2, 2),
        (1, 1, 1, 3),
        (2, 2, 2, 2),
        (1, 2, 2, 3),
        (2, 2, 3, 3),
        (3, 3, 3, 3),
    ]
    bipartite = [(u, v) for u in range(3) for v in range(3, 8)]
    graphs = {
        1: brute_force.random_graph(3, 24, 130),
        2: SAMPLE_EDGES,
        3: bipartite,
        4: [(1, 1)],
        5: clique(range(4)),
    }
    expected = []
    for graph_id, edges in graphs.items():
        adjacency = brute_force.neighbors(edges)
        counts = Counter(
            tuple(sorted(len(adjacency[x] & set(subset)) for x in subset))
            for subset in combinations(adjacency, 4)
        )
        expected.append((graph_id, *(counts[pattern] for pattern in patterns)))
    edges_df = frame(
        spark,
        [(key, *edge) for key, edges in graphs.items() for edge in edges],
        "g INT, u BIGINT, v BIGINT",
    )
    assert rows(four_vertex_motifs(edges_df, ["g"])) == expected


def test_hub_motifs_are_counted_without_enumeration(spark):
    n_leaves = 60_000
    bipartite_df = spark.range(n_leaves).selectExpr(
        "id AS u", "explode(array(-1L, -2L)) AS v"
    )
    assert rows(four_vertex_motifs(bipartite_df)) == [
        (0, 2 * math.comb(n_leaves, 3), math.comb(n_leaves, 2), 0, 0, 0)
    ]


@pytest.mark.parametrize("most_hubs", [0, 2, 10])
def test_recommendations_count_hubs_exactly(spark, as_if_large, monkeypatch, most_hubs):
    monkeypatch.setattr(recommendations, "MOST_HUBS_FOR_SUBSETS", most_hubs)
    monkeypatch.setattr(recommendations, "VERTICES_PER_TILE", 7)
    rng = random.Random(most_hubs)
    edges = [
        (hub, other)
        for hub in range(0, 250, 50)
        for other in rng.sample(range(-99, 250), 90)
    ]
    edges += [(rng.randrange(-99, 250), rng.randrange(-99, -80)) for _ in range(250)]
    adjacency = brute_force.neighbors(edges)
    expected = []
    for vertex, nbrs in adjacency.items():
        scored = sorted(
            (-len(nbrs & other_nbrs), other)
            for other, other_nbrs in adjacency.items()
            if other not in nbrs | {vertex}
        )
        expected += [
            (vertex, rank, other, -count)
            for rank, (count, other) in enumerate(scored[:3], 1)
            if count
        ]
    assert rows(recommendations.link_recommendations(frame(spark, edges), 3)) == sorted(
        expected
    )


def test_only_split_vertices_are_reranked(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "VERTICES_PER_TILE", 7)
    edges = [(0, leaf) for leaf in range(1, 12)] + [
        (1, 2),
        (2, 1),
        (2, 20),
        (3, 20),
        (20, 21),
        (5, 5),
        (None, 1),
    ]
    adjacency = brute_force.neighbors(edges)
    expected = []
    for vertex, nbrs in adjacency.items():
        scored = sorted(
            (-len(nbrs & other_nbrs), other)
            for other, other_nbrs in adjacency.items()
            if other not in nbrs | {vertex}
        )
        expected += [
            (vertex, rank, other, -count)
            for rank, (count, other) in enumerate(scored[:2], 1)
            if count
        ]
    result = recommendations.link_recommendations(frame(spark, edges), 2)
    assert rows(result) == sorted(expected)
    assert f"Not(EqualTo(part,{recommendations.UNSPLIT}))" in get_executed_plan(result)


def test_recommendations_do_not_enumerate_paths_through_hub(spark):
    star = spark.range(1, 100_000).selectExpr("0L AS u", "id AS v")
    counts = (
        recommendations.link_recommendations(star, 2)
        .groupBy("candidate", "common_neighbors")
        .count()
    )
    assert rows(counts) == [(1, 1, 99_998), (2, 1, 99_998), (3, 1, 2)]


def test_recommendations_reuse_ranking_for_leaves_sharing_many_hubs(spark):
    bipartite_df = spark.range(11 * 100_000).selectExpr(
        "-1 - id % 11 AS u", "1 + id div 11 AS v"
    )
    counts = (
        recommendations.link_recommendations(bipartite_df, 2)
        .groupBy("candidate", "common_neighbors")
        .count()
    )
    expected_hubs = [(-11, 100_000, 10), (-10, 100_000, 10), (-9, 100_000, 2)]
    assert rows(counts) == [
        *expected_hubs,
        (1, 11, 99_999),
        (2, 11, 99_999),
        (3, 11, 2),
    ]


def test_pair_closures_on_large_graph_code_paths(spark, odd_tables, as_if_large):
    assert_matches_sql(
        structure.pair_closures(spark, odd_tables),
        structure.PAIR_CLOSURES_SQL,
        odd_tables,
    )


def test_approx_clustering_is_within_error_bound(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    bands = defaultdict(list)
    for degree, clustering in brute_force.clustering_coefficients(
        rows(read_table(spark, sf_dir, "graph_edges"))
    ).values():
        bands[1 << degree.bit_length() - 1].append(clustering)
    assert rows(structure.approx_clustering_by_degree(spark, sf_dir)) == [
        (band, len(values), pytest.approx(mean(values), abs=0.02))
        for band, values in sorted(bands.items())
    ]


def test_approx_clustering_downsamples_hub_and_large_degree_band(spark):
    # The hub's 3,000 neighbours form 30 cliques; the square's vertices are in no triangles.
    edges = [
        edge
        for start in range(1, 3000, 100)
        for edge in clique([0, *range(start, start + 100)])
    ]
    square = [(-1, -2), (-2, -3), (-3, -4), (-4, -1), (-1, -5), (7, 7), (None, 7)]
    bands = approx_clustering_by_degree(frame(spark, edges + square), error=0.15)
    assert rows(bands) == [
        (2, 4, 0.0),
        (64, 3000, 1.0),
        (2048, 1, pytest.approx(99 / 2999, abs=0.15)),
    ]


def assert_valid_partition(result, edges, n_groups, imbalance=0.05):
    """Check coverage, balance and the reported counts, and return the fraction of triangles within a single group."""
    assignment = {vertex: group_id for vertex, group_id, _, _ in result}
    assert [row[0] for row in result] == sorted(brute_force.neighbors(edges))
    sizes = Counter(assignment.values())
    assert set(sizes) <= set(range(n_groups))
    assert max(sizes.values()) <= max(
        math.ceil(len(assignment) / n_groups),
        (1 + imbalance) * len(assignment) / n_groups,
    )
    triangles = brute_force.triangles(edges)
    preserved = [
        triangle
        for triangle in triangles
        if len({assignment[vertex] for vertex in triangle}) == 1
    ]
    total_counts, preserved_counts = (
        Counter(v for triangle in subset for v in triangle)
        for subset in (triangles, preserved)
    )
    assert [row[2:] for row in result] == [
        (total_counts[vertex], preserved_counts[vertex]) for vertex in assignment
    ]
    return len(preserved) / len(triangles)


def test_partition_is_balanced_and_preserves_most_triangles(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    edges = rows(read_table(spark, sf_dir, "graph_edges"))
    # A random split into eight groups would preserve one triangle in 64.
    assert (
        assert_valid_partition(
            rows(structure.triangle_preserving_partition(spark, sf_dir)), edges, 8
        )
        > 0.8
    )


def test_partition_recovers_planted_groups_regardless_of_input_layout(spark):
    edges = [edge for start in range(3) for edge in clique(range(start, 24, 3))] + [
        (0, 1),
        (1, 2),
        (5, 5),
        (None, 1),
    ]
    result = rows(
        triangle_preserving_partition(frame(spark, edges), 3, refine_passes=1)
    )
    assert assert_valid_partition(result, edges, 3) == 1
    shuffled_df = frame(spark, edges[::-1] * 2).repartition(3)
    assert (
        rows(triangle_preserving_partition(shuffled_df, 3, refine_passes=1)) == result
    )

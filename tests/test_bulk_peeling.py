"""Test k-core and k-truss on the bulk peeling path, used when updates are too large to broadcast."""

import pytest

from tests import brute_force
from tests.helpers import MAX_ID, MIN_ID, clique, frame, rows
from trisketch.operators import cohesion
from trisketch.plans import bulk_peeling, skew

EDGES = [
    *brute_force.random_graph(3, 14, 60),
    *clique([MIN_ID, MAX_ID, *range(4)]),
    *((0, i) for i in range(50, 70)),
]


@pytest.fixture
def in_bulk(monkeypatch):
    """Force bulk peeling with a few blocks, salting members of many groups across them."""
    monkeypatch.setattr(bulk_peeling, "BULK_GROUPS", 0)
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 50)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)


@pytest.fixture
def without_joins(in_bulk, monkeypatch):
    monkeypatch.setattr(
        bulk_peeling,
        "group_levels",
        lambda *_: pytest.fail("the groups are joined in every pass"),
    )


def test_truss_decomposition_avoids_triangle_join(spark, without_joins):
    expected = [(*edge, k) for edge, k in brute_force.truss_numbers(EDGES).items()]
    assert rows(cohesion.truss_decomposition(frame(spark, EDGES))) == sorted(expected)


def test_core_numbers_avoids_edge_join(spark, without_joins):
    adjacency = brute_force.neighbors(EDGES)
    expected = [
        (vertex, len(adjacency[vertex]), core)
        for vertex, core in brute_force.core_numbers(EDGES).items()
    ]
    assert rows(cohesion.core_numbers(frame(spark, EDGES))) == sorted(expected)


def test_only_stalled_chain_falls_back_to_group_levels(spark, in_bulk, monkeypatch):
    def spy_group_levels(groups, *args):
        group_counts.append(groups.count())
        return original_group_levels(groups, *args)

    group_counts = []
    original_group_levels = bulk_peeling.group_levels
    monkeypatch.setattr(bulk_peeling, "group_levels", spy_group_levels)
    monkeypatch.setattr(bulk_peeling, "STALL_PASSES", 2)
    monkeypatch.setattr(bulk_peeling, "HANDOVER_PASSES", 6)
    cores = cohesion.core_numbers(
        frame(spark, [*clique(range(6)), *((i, i + 1) for i in range(5, 13))])
    )
    chain_rows = [(i, 1 + (i < 13), 1) for i in range(6, 14)]
    assert rows(cores) == [
        (i, 5 + (i == 5), 5) for i in range(6)
    ] + chain_rows and group_counts == [8]


def test_k_truss_avoids_triangle_join(spark, without_joins):
    expected = [
        (*edge, support) for edge, support in brute_force.k_truss(EDGES, 5).items()
    ]
    assert rows(cohesion.k_truss(frame(spark, EDGES), 5)) == sorted(expected)

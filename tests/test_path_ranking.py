from tests.helpers import frame, rows
from trisketch.plans.paths import top_k_path_endpoints


def test_blocks_emit_only_top_k_path_endpoints(spark):
    # Vertex 0 is flagged is_wide, vertices 90 and up share hub -2, and all are adjacent to the intermediate vertex -1.
    adjacency = frame(
        spark, [(-1, vertex) for vertex in range(100)], "neighbor BIGINT, vertex BIGINT"
    )
    arcs = adjacency.selectExpr(
        "*", "if(vertex >= 90, array(-2L), NULL) AS hubs", "vertex = 0 AS is_wide"
    )
    top_endpoints = (
        top_k_path_endpoints(arcs, 100, 100**2, [-2], 2)
        .filter("NOT is_joined")
        .drop("is_joined")
    )
    expected = []
    for vertex in range(100):
        first_id, n_common = (90, 2) if vertex >= 90 else (0, 1)
        expected.append(
            (
                vertex,
                [other for other in range(first_id, 100) if other != vertex][:2],
                [n_common] * 2,
            )
        )
    assert rows(top_endpoints) == expected


def test_neighbors_are_emitted_only_when_shared_hubs_could_rank_them_in_top_k(spark):
    # All vertices share hub -9. Vertices 0 to 2 each have two endpoints that outrank a hub-only match, while 3 and 4
    # have only each other.
    data = [(-1, 0), (-1, 1), (-1, 2), (-2, 3), (-2, 4)]
    arcs = frame(spark, data, "neighbor BIGINT, vertex BIGINT").selectExpr(
        "*", "array(-9L) hubs", "false is_wide"
    )
    neighbors = (
        top_k_path_endpoints(arcs, 5, 13, [-9], 2)
        .filter("is_joined")
        .select("vertex", "ids")
    )
    assert rows(neighbors) == [(3, [-2]), (4, [-2])]

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import MAX_ID, MIN_ID, clique, frame, rows
from trisketch.operators import graph
from trisketch.plans import blocks, tiles


@pytest.mark.parametrize("gaps", [False, True])
@pytest.mark.parametrize(
    "columns", [[[]], [[MAX_ID, MIN_ID, 0, -1], [1, 2**40, -7, 0]]]
)
def test_pack_unpack_round_trip(columns, gaps):
    assert (
        blocks.unpack(blocks.pack(np.array(columns, np.int64), gaps)).tolist()
        == columns
    )


@pytest.mark.parametrize("colors", [3, graph.MAX_TILE_COLORS + 1])
def test_each_triangle_is_listed_once_as_edge_labels(spark, monkeypatch, colors):
    monkeypatch.setattr(tiles, "EDGES_PER_TRIPLE", 6)
    edges = [*brute_force.random_graph(1, 9, 40), *clique([MIN_ID, MAX_ID, 0, 1])]
    tiled = graph.TiledGraph(frame(spark, edges).coalesce(2), rows=colors**2)
    edge_by_label = {label: (u, v) for u, v, label in rows(tiled.edges())}
    assert tiled.colors == colors and list(edge_by_label.values()) == sorted(
        brute_force.supports(edges)
    )
    actual = [
        sorted({v for label in labels for v in edge_by_label[label]})
        for labels in rows(tiled.triangles(as_sides=True))
    ]
    assert sorted(actual) == sorted(map(sorted, brute_force.triangles(edges)))

"""Check that triangle enumeration on batch-labeled edges shuffles only the data needed for the counts."""

from itertools import combinations

from trisketch.operators.graph import TRIANGLE_EDGES, Graph
from trisketch.streaming import graphs

EDGE_STREAM_SCHEMA = "batch_id BIGINT, u BIGINT, v BIGINT"


def test_triangle_edges_are_found_without_vertex_ids(spark):
    edges = [(u, v, 10 * u + v) for u, v in [*combinations(range(1, 6), 2), (5, 6)]]
    graph = Graph.from_simple(
        spark.createDataFrame(edges, "u BIGINT, v BIGINT, label BIGINT")
    )
    triangle_edges = graph.triangles(with_corners=False)
    assert sorted(triangle_edges.collect()) == sorted(
        graph.triangles().select(*TRIANGLE_EDGES).collect()
    )
    assert triangle_edges.count() == 10
    assert (
        " AS b#" not in triangle_edges._jdf.queryExecution().optimizedPlan().toString()
    )


def test_new_edges_use_scalar_label_and_redelivered_edges_use_struct_label(
    spark, tmp_path, monkeypatch
):
    def spy_graph(edges, by):
        label_types.append(edges.schema["label"].dataType.typeName())
        return Graph(edges, by)

    def append_and_run(*arrivals):
        spark.createDataFrame(arrivals, EDGE_STREAM_SCHEMA).write.mode(
            "append"
        ).parquet(source_dir)
        job = graphs.RunningTriangleCount(spark, str(tmp_path / "job"), initial_edges)
        return sorted(
            map(
                tuple,
                job.run(
                    spark.readStream.schema(EDGE_STREAM_SCHEMA).parquet(source_dir)
                ).collect(),
            )
        )

    label_types = []
    source_dir = str(tmp_path / "arrivals")
    initial_edges = spark.createDataFrame(
        [(1, 2), (2, 1), (2, 3), (4, 4), (None, 1)], "u BIGINT, v BIGINT"
    )
    monkeypatch.setattr(graphs, "Graph", spy_graph)
    first_result = append_and_run(
        (1, 3, 1), (1, 1, 3), (2, None, 3), (3, 1, 4), (3, 2, 4)
    )
    assert first_result == [(1, 1, 1, 1), (2, 0, 0, 1), (3, 2, 1, 2)]
    assert append_and_run((2, 4, 1), (4, 3, 4)) == [
        (1, 1, 1, 1),
        (2, 1, 0, 1),
        (3, 1, 1, 2),
        (4, 1, 2, 4),
    ]
    assert label_types == ["long", "struct"]

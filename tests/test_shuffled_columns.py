"""Test which columns are shuffled by the steps of a running triangle count."""

import pyarrow.parquet as pq

from tests.helpers import MAX_ID, MIN_ID, make_arrow_table, clique, frame, rows
from trisketch.plans.scratch import materialize
from trisketch.stores.filing import BUCKET_BITS, bucket_edges
from trisketch.streaming import graphs

EDGE_STREAM_SCHEMA = "batch_id BIGINT, u BIGINT, v BIGINT"


def get_shuffled_columns(df):
    """Return the names of the columns in any shuffle exchange of the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    names = set()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            names.update(node.schema().fieldNames())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return names


def test_bucket_edges_does_not_shuffle_bucket_column(spark):
    edges = [(1, 2), (1, 2), (MIN_ID, MAX_ID), (None, 3)]
    bucketed = bucket_edges(frame(spark, edges))
    assert get_shuffled_columns(bucketed) == {"u", "v", "side"}
    bucket_exprs = ", ".join(
        f"shiftrightunsigned(xxhash64({column}), {64 - BUCKET_BITS})" for column in "uv"
    )
    assert rows(bucketed) == rows(
        frame(spark, edges).selectExpr("*", f"posexplode(array({bucket_exprs}))")
    )


def test_edges_are_merged_only_when_earlier_edges_exist(spark, tmp_path, monkeypatch):
    def spy_materialize(edges, name):
        shuffle_flags.append(bool(get_shuffled_columns(edges)))
        return materialize(edges, name)

    shuffle_flags = []
    initial_edges = [(1, 2), (2, 1), (2, 3), (None, 1), (4, 4)]
    micro_batches = [
        [(5, 3, 1), (5, 1, 3), (5, None, None), (6, 7, 7)],
        [(7, *edge) for edge in clique([MIN_ID, 9, MAX_ID])],
        [(4, 1, 3), (8, 4, 1), (8, 4, 2), (8, 2, 4)],
    ]
    monkeypatch.setattr(graphs, "materialize", spy_materialize)
    (source := tmp_path / "source").mkdir()
    for index, micro_batch in enumerate(micro_batches):
        pq.write_table(
            make_arrow_table(micro_batch, EDGE_STREAM_SCHEMA),
            source / f"{index}.parquet",
        )
        job = graphs.RunningTriangleCount(
            spark, tmp_path / "job", frame(spark, initial_edges)
        )
        result = job.run(
            spark.readStream.schema(EDGE_STREAM_SCHEMA).parquet(str(source))
        )
    assert rows(result) == [
        (4, 1, 1, 1),
        (5, 0, 0, 1),
        (6, 0, 0, 1),
        (7, 3, 1, 2),
        (8, 2, 1, 3),
    ]
    assert shuffle_flags == [False, False, True]

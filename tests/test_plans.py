import random
import tracemalloc
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, sort_array, spark_partition_id

from tests import brute_force
from tests.helpers import MAX_ID, MIN_ID, get_executed_plan, frame, make_item_df, rows
from trisketch.plans import components, skew
from trisketch.plans.components import connected_components
from trisketch.plans.prefix import add_row_index, running_top_k, running_totals
from trisketch.plans.ranking import nth_smallest, top_k_per_group
from trisketch.plans.scratch import (
    ScratchTable,
    materialize,
    scratch_path,
    scratch_scope,
)
from trisketch.sources.files import Files


def make_mock_session(master, checkpoint_dir):
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_shared_checkpoint_dir():
    assert scratch_path(make_mock_session("yarn", "hdfs:///shared"), "x").startswith(
        "hdfs:///shared/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_mock_session(master, None), "x")


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "inside").inputFiles()
    assert not any(map(Files(spark).exists, scoped_files))
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    facts = frame(
        spark,
        [(key, i) for i, key in enumerate([1] * 40 + [2] * 40 + [3, 4, None])],
        "key BIGINT, i BIGINT",
    )
    lookup = frame(spark, [(1, 10), (3, 30), (5, 50)], "key BIGINT, value BIGINT")
    assert rows(skew.lookup_join(facts, lookup, ["key"], 3, how)) == rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("key", ["0", "NULL"])
def test_salting_spreads_hot_key_across_partitions(spark, as_if_large, configure, key):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    facts = spark.range(2000).selectExpr(f"if(id < 1900, {key}, id) AS key", "id")
    joined = skew.lookup_join(
        facts, spark.range(2000).toDF("key"), ["key"], 2000, "left"
    )
    assert (
        max(size for _, size in rows(joined.groupBy(spark_partition_id()).count()))
        < 800
    )


def test_lookup_table_above_row_limit_is_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts, table = spark.range(10), spark.range(5)
    assert "BroadcastHashJoin" in get_executed_plan(
        skew.lookup_join(facts, table, ["id"], skew.BROADCAST_ROWS)
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        skew.lookup_join(facts, table, ["id"], skew.BROADCAST_ROWS + 1)
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_returns_ranked_rows(spark, k):
    top = top_k_per_group(
        spark.range(3000).selectExpr("id % 2 AS odd", "id"), k, [desc("id")], ["odd"]
    )
    assert rows(top) == sorted(
        (odd, 3000 + odd - 2 * rank, rank) for odd in (0, 1) for rank in range(1, k + 1)
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_k_per_group(
            spark.range(100).selectExpr("id % 2 AS odd", "id"), 3, ["id"], ["odd"]
        )
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_nth_smallest_with_ties_and_close_values(spark):
    values = [0, 0, 5, 6, 6, 2**40, 2**40 + 1, MAX_ID]
    df = make_item_df(spark, values)
    assert [nth_smallest(df, "item", n, 0, MAX_ID) for n in (1, 2, 3, 5, 7, 8)] == [
        0,
        0,
        5,
        6,
        2**40 + 1,
        MAX_ID,
    ]
    with pytest.raises(ValueError):
        nth_smallest(df, "item", 9, 0, MAX_ID)


def test_running_totals_accumulate_across_blocks(spark, as_if_large):
    keys = sorted(
        {MIN_ID, MAX_ID - 1, MAX_ID, *random.Random(1).sample(range(-500, 500), 200)}
    )
    table = ScratchTable.write(
        frame(spark, [(key, key % 7) for key in keys], "key BIGINT, value BIGINT"),
        "keys",
    )
    totals = running_totals(
        table, {"so_far": "value"}, ["key"], maxima={"most": "value"}
    )
    values = [key % 7 for key in keys]
    assert rows(totals.select("key", "so_far", "most")) == list(
        zip(keys, accumulate(values), accumulate(values, max))
    )


def test_row_index_is_contiguous_across_ranges(spark, as_if_large):
    table = ScratchTable.write(
        spark.range(300).selectExpr("id * 7 % 300 AS key"), "keys"
    )
    assert rows(add_row_index(table, [desc("key")], "place")) == [
        (key, 299 - key) for key in range(300)
    ]


def test_group_stats_are_added_to_every_row_of_skewed_group(spark, as_if_large):
    facts = spark.range(50).selectExpr("if(id < 45, 0, id) AS key", "id")
    result = skew.with_group_stats(facts, ["key"], F.max("id").alias("last"))
    assert rows(result) == [(0, i, 44) for i in range(45)] + [
        (i, i, i) for i in range(45, 50)
    ]


def test_running_top_k_retains_items_without_updates(spark):
    rng = random.Random(2)
    counts = {}
    updates = []
    expected = []
    for batch_id in sorted(rng.sample(range(-20, 45), 40)):
        for item in rng.sample(range(9), 2):
            counts[item] = counts.get(item, 0) + rng.randrange(1, 3)
            updates.append((batch_id, item, counts[item]))
        top_items = sorted(counts, key=lambda item: (-counts[item], item))[:3]
        expected += [
            (batch_id, rank, item, counts[item])
            for rank, item in enumerate(top_items, 1)
        ]
    df = frame(spark, updates, "batch_id BIGINT, item BIGINT, freq BIGINT")
    assert rows(running_top_k(df, 3, updates[0][0], updates[-1][0])) == expected


def test_connected_components_on_long_path_star_and_isolated_edge(spark, as_if_large):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(MIN_ID, -i) for i in range(1, 60)]
        + [(MAX_ID, 500), (500, MAX_ID)]
    )
    random.Random(3).shuffle(edges)
    labels = connected_components(
        frame(spark, edges, "x BIGINT, y BIGINT").repartition(6)
    )
    actual = labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    assert sorted(nodes for _, nodes in actual) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_chunk_contraction_has_bounded_peak_memory_per_edge(spark, alone):
    mock_edges = SimpleNamespace(
        select=lambda *_: SimpleNamespace(mapInArrow=lambda func, _: func)
    )
    contract = components._contract_chunks(mock_edges, 0, False)
    endpoints = np.random.default_rng(0).integers(10**5, size=400_000)
    batches = [
        pa.record_batch([x, y, x, y], ["x", "y", "rank_x", "rank_y"])
        for x, y in endpoints.reshape(20, 2, -1)
    ]
    tracemalloc.start()
    try:
        n_nodes = sum(map(len, contract(iter(batches))))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_nodes == len(set(endpoints)) and peak_bytes < 60 * len(endpoints) // 2

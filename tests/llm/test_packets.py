import pytest
from pyspark.sql.functions import col

from tests.helpers import get_executed_plan
from trisketch.llm.packets import group_round_robin


@pytest.mark.parametrize(("shards", "tasks"), [(2, 2), (12, 4), (40, 10)])
def test_shards_are_evenly_partitioned_in_one_shuffle(spark, configure, shards, tasks):
    configure({"spark.sql.shuffle.partitions": "4"})
    records_df = spark.range(5 * shards).select((col("id") % shards).alias("shard"))
    grouped_df = group_round_robin(records_df, "shard", shards).applyInArrow(
        lambda table: table[:1], "shard INT"
    )
    assert grouped_df.rdd.glom().map(len).collect() == [shards // tasks] * tasks
    assert "hashpartitioning" not in get_executed_plan(grouped_df)

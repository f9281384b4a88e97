import pyarrow as pa

from tests.helpers import MAX_ID, MIN_ID, get_executed_plan, frame, rows
from trisketch.plans.resident import PartitionedRows


def test_partitioned_rows_join_shuffles_only_values(spark, as_if_large):
    def build_output(keys, values, columns):
        return pa.table(
            {"u": keys[columns[0]], "v": keys[columns[1]], "value": values[columns[1]]}
        )

    data = [*((0, i) for i in range(1, 30)), (MIN_ID, MAX_ID), (7, MIN_ID)]
    partitioned = PartitionedRows(frame(spark, data), len(data), n_keys=2)
    values = frame(spark, [(key, key % 11 - 5) for key in (MIN_ID, MAX_ID, *range(40))])
    joined = partitioned.join(values, build_output, "u BIGINT, v BIGINT, value BIGINT")
    # The values are shuffled twice: first to the block that owns each key, then to the blocks holding the rows.
    assert get_executed_plan(joined).count("Exchange") == 2
    assert rows(joined) == sorted((u, v, v % 11 - 5) for u, v in data)

"""Cumulative aggregates over an ordered table, computed per block to avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from trisketch.functions.stats import coalesce_zero
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.scratch import ScratchTable, WriteResult
from trisketch.plans.skew import task_count

MAX_BLOCKS = 20_000


def running_totals(
    table: WriteResult,
    totals: Mapping[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add an inclusive running sum for each ``name: column`` in ``totals``, and a running maximum for ``maxima``.

    ``order_by`` must define a total order within each group, and its first column must be numeric and non-null.
    A table too large for one task is split into blocks at that column's quantiles. Rows are aggregated within
    their block, and only one subtotal per block is carried across a group.
    """
    columns = {**totals, **(maxima or {})}

    def aggregate(name: str, column: str) -> Column:
        return F.sum(column) if name in totals else F.max(column)

    def apply_carry(name: str, local: Column, carry: Column) -> Column:
        return (
            coalesce_zero(local) + coalesce_zero(carry)
            if name in totals
            else greatest(local, carry)
        )

    def add_running_aggregates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_df = df.withColumns(
            {
                name: aggregate(name, column).over(window)
                for name, column in columns.items()
            }
        )
        return running_df.withColumns({name: coalesce_zero(name) for name in totals})

    n_blocks = min(task_count(table.frame.sparkSession, table.rows), MAX_BLOCKS)
    if n_blocks == 1:
        return add_running_aggregates(table.frame, partition_by)

    quantiles = table.frame.approxQuantile(
        order_by[0], [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_by[0], outputCol="_block"
    ).transform(table.frame)
    keys = [*partition_by, "_block"]
    subtotals_df = bucketed_df.groupBy(*keys).agg(
        *(aggregate(name, column).alias(name) for name, column in columns.items())
    )
    preceding_blocks = (
        Window.partitionBy(*partition_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_columns = {name: f"_carry_{name}" for name in columns}
    carry_df = subtotals_df.select(
        *keys,
        *(
            aggregate(name, name).over(preceding_blocks).alias(carry_columns[name])
            for name in columns
        ),
    )
    return (
        add_running_aggregates(bucketed_df, keys)
        .join(carry_df, keys)
        .withColumns(
            {
                name: apply_carry(name, col(name), col(carry))
                for name, carry in carry_columns.items()
            }
        )
        .drop("_block", *carry_columns.values())
    )


def add_row_index(
    table: WriteResult, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a zero-based row index as column ``name``. ``order_by`` must define a total order.

    Rows are sorted and numbered per range partition. Only the partition sizes, at most ``MAX_BLOCKS`` rows, are
    processed in a single task.
    """
    n_partitions = min(task_count(table.frame.sparkSession, table.rows), MAX_BLOCKS)
    sorted_df = table.frame.repartitionByRange(
        n_partitions, *order_by
    ).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered_df = ScratchTable.write(
        sorted_df.withColumns(id_columns), "numbered"
    ).frame
    sizes_df = numbered_df.groupBy("_range").agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = sizes_df.select(
        "_range", (coalesce_zero(preceding_rows) - col("first")).alias("_shift")
    )
    row_index = (col("_serial") + col("_shift")).alias(name)
    return numbered_df.join(broadcast(offsets_df), "_range").select(
        *table.frame.columns, row_index
    )


def running_top_k(
    counts_df: DataFrame, k: int, first_batch: int, last_batch: int
) -> DataFrame:
    """Return ``batch_id, rank, item, freq`` for the ``k`` most frequent items as of each batch.

    ``counts_df`` holds ``batch_id, item, freq`` for ``first_batch`` to ``last_batch``. ``freq`` is cumulative
    and remains valid until the item's next row. The top ``k`` is computed for every aligned span of 1, 2, 4, ...
    batches; any prefix of the batches is a union of a logarithmic number of such spans.
    """

    def get_top_items(df: DataFrame, *keys: str) -> DataFrame:
        latest_df = df.groupBy(*keys, "item").agg(F.max("freq").alias("freq"))
        return top_k_per_group(latest_df, k, [desc("freq"), "item"], keys)

    def explode_levels(df: DataFrame, offset: Column) -> DataFrame:
        levels = sequence(lit(0), lit((last_batch - first_batch + 1).bit_length() - 1))
        span = call_function("shiftright", offset, col("level"))
        return df.withColumn("level", explode(levels)).withColumn("span", span)

    offset = col("batch_id") - first_batch
    span_top_k_df = get_top_items(explode_levels(counts_df, offset), "level", "span")
    # As in a Fenwick tree, each set bit of a batch's 1-based position maps to one span that ends at or before it.
    covering_spans_df = (
        explode_levels(counts_df.select("batch_id").distinct(), offset + 1)
        .filter(col("span") % 2 == 1)
        .withColumn("span", col("span") - 1)
    )
    return get_top_items(
        covering_spans_df.join(span_top_k_df, ["level", "span"]), "batch_id"
    ).select("batch_id", "rank", "item", "freq")

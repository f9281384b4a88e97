"""Cumulative metrics published after each batch of a ``batch_id, item`` stream.

A micro-batch may contain many batches, all of which are computed in one query plan. It may also contain late
rows for an earlier batch, in which case the metrics from that batch onwards are republished. The cost scales with
the affected batches rather than the full history: item totals live in Spark's state store, which is queried only
for incoming items, and the count as of an earlier batch is the total minus the counts in later batches.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc_nulls_last, lit, when

from trisketch.functions.stats import (
    normalized_f2,
    coalesce_zero,
    upper_median,
    decimal_square,
)
from trisketch.operators.frequencies import most_frequent, valid_occurrences
from trisketch.operators.sketch import (
    CELL_KEYS,
    SketchSpec,
    count_sketch,
    aggregate_cells,
)
from trisketch.plans.combine import add_up, union_by_name
from trisketch.plans.prefix import running_top_k, running_totals
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.stores.commits import Commit, Table, latest_by_key, sum_by_key
from trisketch.streaming.job import StreamJob, with_batch_id
from trisketch.validation import require_positive


def _merge_max_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_id", "item").agg(
        F.max("freq").alias("freq"), F.max("so_far").alias("so_far")
    )


# Each item's per-batch count (``freq``) and cumulative count (``so_far``). Late rows can only increase them.
COUNTS = Table(
    "counts",
    dict.fromkeys(("batch_id", "item", "freq", "so_far"), "BIGINT"),
    _merge_max_counts,
    ordered_by="batch_id",
)


@dataclass(frozen=True)
class BatchRange:
    """The batches to publish, ``first`` to ``last``, with their ``COUNTS`` rows and incoming counts (``arrived``)."""

    first: int
    last: int
    counts: DataFrame
    arrived: DataFrame


def _add_running_totals(
    recent_counts: DataFrame, totals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``so_far`` to ``recent_counts``: each key's maximum ``total`` minus its ``value_col`` sum in later batches.

    The inputs are pre-aggregated, so even a hot key has only one or two rows per batch.
    """
    key_window = Window.partitionBy(*keys)
    later_batches_window = key_window.orderBy(desc_nulls_last("batch_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_total = F.max("total").over(key_window) - coalesce_zero(
        F.sum(value_col).over(later_batches_window)
    )
    return (
        union_by_name(recent_counts, totals)
        .withColumn("so_far", running_total)
        .filter(col("batch_id").isNotNull())
    )


class PerBatchJob(StreamJob):
    """Maintains per-batch item counts. Subclasses publish metrics for the batches affected by each micro-batch."""

    output_mode = "update"
    large_state = True

    def plan(self, stream: DataFrame) -> DataFrame:
        """Union the incoming occurrences with one row per incoming item that holds its updated ``total``."""
        occurrences = valid_occurrences(stream, ["batch_id"])
        return union_by_name(
            occurrences, occurrences.groupBy("item").agg(count("*").alias("total"))
        )

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        batch_id = when(col("total").isNull(), col("batch_id")).alias("batch_id")
        aggregated = (
            with_batch_id(batch, commit).groupBy(batch_id, "item").sum("freq", "total")
        )
        aggregated = aggregated.toDF("batch_id", "item", "freq", "total")
        staged_batch = ScratchTable.write(
            aggregated, "arrivals", first=F.min("batch_id")
        )
        if not staged_batch.rows:
            return
        incoming_counts = staged_batch.frame.filter("total IS NULL").drop("total")
        first_batch_id = staged_batch.metrics["first"]
        stored_counts = self.store.read(COUNTS).filter(
            col("batch_id") >= first_batch_id
        )
        totals = union_by_name(
            staged_batch.frame.select("item", "total").dropna(),
            stored_counts.selectExpr("item", "so_far AS total"),
        )
        recent_counts = (
            add_up(["batch_id", "item"], incoming_counts, stored_counts.drop("so_far"))
            if commit.first
            else incoming_counts
        )
        counts = commit.write(
            COUNTS,
            _add_running_totals(recent_counts, totals, ["item"], "freq"),
            last=F.max("batch_id"),
        )
        self.publish(
            BatchRange(
                first_batch_id, counts.metrics["last"], counts.frame, incoming_counts
            ),
            commit,
        )

    @abstractmethod
    def publish(self, batch_range: BatchRange, commit: Commit) -> None:
        """Write the metrics for every batch in ``batch_range``."""


def _define_per_batch_table(name: str, **columns: str) -> Table:
    return Table(
        name,
        {"batch_id": "BIGINT", **columns},
        latest_by_key("batch_id"),
        ordered_by="batch_id",
    )


class RunningTopK(PerBatchJob):
    """Publishes the top ``k`` items by cumulative frequency after each batch with at least one occurrence."""

    LEADERS = _define_per_batch_table(
        "leaders", rank="INT", item="BIGINT", freq="BIGINT"
    )
    tables = (COUNTS, LEADERS)

    def __init__(self, spark: SparkSession, root: str, k: int) -> None:
        require_positive(k=k)
        super().__init__(spark, root, k=k)
        self.k = k

    def publish(self, batch_range: BatchRange, commit: Commit) -> None:
        counts = batch_range.counts.withColumn("freq", col("so_far"))
        # Counts never decrease, so a top-k item must also be in the top k of the items updated in its last batch.
        batch_top_k = most_frequent(counts, self.k, ["batch_id"]).select(
            "batch_id", "item", "freq"
        )
        prior_top_k = self.last_batch_before(self.LEADERS, batch_range.first).drop(
            "rank"
        )
        candidates = union_by_name(
            materialize(batch_top_k, "risers"),
            prior_top_k.withColumn("batch_id", lit(batch_range.first)),
        )
        commit.write(
            self.LEADERS,
            running_top_k(candidates, self.k, batch_range.first, batch_range.last),
        )

    def result(self) -> DataFrame:
        """Return ``batch_id, rank, item, freq``."""
        return self.store.read(self.LEADERS)


class RunningMoments(PerBatchJob):
    """Publishes the total count, distinct count, and exact and estimated second moment (F2) after each batch."""

    MOMENTS = _define_per_batch_table(
        "moments",
        n_total="BIGINT",
        n_distinct="BIGINT",
        f2_norm="DOUBLE",
        f2_norm_est="DOUBLE",
    )
    # Running sums carried into later micro-batches. Each batch has one row per sketch row and one for the exact values.
    SUMS = _define_per_batch_table(
        "sums", n_total="BIGINT", n_distinct="BIGINT", row_id="INT", f2="DECIMAL(38,0)"
    )
    EXACT_ROW = -1
    SKETCH = Table(
        "sketch",
        {"row_id": "INT", "bucket": "INT", "counter": "BIGINT"},
        sum_by_key(*CELL_KEYS),
    )
    tables = (COUNTS, SKETCH, SUMS, MOMENTS)

    def __init__(self, spark: SparkSession, root: str, spec: SketchSpec) -> None:
        super().__init__(spark, root, spec=spec)
        self.spec = spec

    def publish(self, batch_range: BatchRange, commit: Commit) -> None:
        def compute_f2_delta(delta_col: str) -> Column:
            return (
                decimal_square("so_far")
                - decimal_square(col("so_far") - col(delta_col))
            ).alias("f2")

        exact_deltas = batch_range.counts.select(
            "batch_id",
            lit(self.EXACT_ROW).alias("row_id"),
            col("freq").alias("n_total"),
            (col("so_far") == col("freq")).cast("int").alias("n_distinct"),
            compute_f2_delta("freq"),
        )
        incoming_cells = commit.write(
            self.SKETCH, count_sketch(batch_range.arrived, self.spec, weight="freq")
        ).frame
        totals = add_up(
            CELL_KEYS, incoming_cells, self.store.read(self.SKETCH, folded=False)
        ).withColumnRenamed("counter", "total")
        cells = _add_running_totals(
            aggregate_cells(self.spec.locate(batch_range.counts), ["batch_id"]),
            totals,
            CELL_KEYS,
            "counter",
        )
        sketch_deltas = cells.select("batch_id", "row_id", compute_f2_delta("counter"))
        metric_cols = ("n_total", "n_distinct", "f2")
        prior_sums = self.last_batch_before(self.SUMS, batch_range.first).withColumn(
            "batch_id", lit(batch_range.first)
        )
        deltas = ScratchTable.write(
            add_up(["batch_id", "row_id"], exact_deltas, sketch_deltas, prior_sums),
            "moment-steps",
        )
        running_sums = running_totals(
            deltas, dict(zip(metric_cols, metric_cols)), ["batch_id"], ["row_id"]
        )

        is_exact = col("row_id") == self.EXACT_ROW
        n_total = F.max("n_total")
        f2_estimate = upper_median(
            collect_list(when(~is_exact, col("f2"))), self.spec.depth
        )
        moments = (
            commit.write(self.SUMS, running_sums)
            .frame.groupBy("batch_id")
            .agg(
                n_total.alias("n_total"),
                F.max("n_distinct").alias("n_distinct"),
                normalized_f2(F.max(when(is_exact, col("f2"))), n_total).alias(
                    "f2_norm"
                ),
                normalized_f2(f2_estimate, n_total).alias("f2_norm_est"),
            )
        )
        commit.write(self.MOMENTS, moments)

    def result(self) -> DataFrame:
        """Return ``batch_id, n_total, n_distinct, f2_norm, f2_norm_est``."""
        return self.store.read(self.MOMENTS)

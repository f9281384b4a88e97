"""Streaming summaries of ``feed, item`` rows whose state does not grow with the number of distinct items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from trisketch.functions.stats import coalesce_zero
from trisketch.operators.frequencies import (
    filter_range,
    most_frequent,
    valid_occurrences,
)
from trisketch.operators.sketch import CELL_KEYS, SketchSpec, count_sketch
from trisketch.plans.combine import add_up
from trisketch.plans.scratch import materialize
from trisketch.stores.commits import Commit, Table, latest_by_key
from trisketch.streaming.job import StreamJob

CELL_COLUMNS = {"row_id": "INT", "bucket": "INT", "counter": "BIGINT", "hits": "BIGINT"}


class RunningCountSketch(StreamJob):
    """Maintain a Count Sketch of each feed's items in ``[left, right]``, using ``depth * width`` counters per feed."""

    CELLS = Table(
        "cells", {"feed": "INT", **CELL_COLUMNS}, latest_by_key("feed", *CELL_KEYS)
    )
    tables = (CELLS,)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: SketchSpec,
        left: int | None = None,
        right: int | None = None,
    ) -> None:
        super().__init__(spark, root, spec=spec, left=left, right=right)
        self.spec = spec
        self.left = left
        self.right = right

    def plan(self, stream: DataFrame) -> DataFrame:
        return count_sketch(
            filter_range(stream, self.left, self.right), self.spec, ["feed"]
        )

    def result(self) -> DataFrame:
        """Return the sketch cells as ``feed, row_id, bucket, counter, hits``."""
        return self.store.read(self.CELLS)


class ApproxDistinctItems(StreamJob):
    """Estimate the distinct item count per feed and overall, using one HyperLogLog sketch per feed.

    The standard error is about ``1.04 / sqrt(2**precision)``. The default precision gives 0.8% and uses 16 KB per feed.
    """

    SKETCHES = Table(
        "sketches", {"feed": "INT", "hll": "BINARY"}, latest_by_key("feed")
    )
    tables = (SKETCHES,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, precision: int = 14) -> None:
        super().__init__(spark, root, precision=precision)
        self.precision = precision

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("feed").agg(
            hll_sketch_agg("item", self.precision).alias("hll")
        )

    def result(self) -> DataFrame:
        """Return the distinct count estimates as ``feed, est_distinct, est_distinct_all``."""
        sketches = self.store.read(self.SKETCHES)
        overall_estimate = sketches.agg(
            hll_sketch_estimate(hll_union_agg("hll"))
        ).scalar()
        return sketches.select(
            "feed",
            hll_sketch_estimate("hll").alias("est_distinct"),
            overall_estimate.alias("est_distinct_all"),
        )


class HeavyHitters(StreamJob):
    """Find the items that make up at least ``share`` of their feed, using ``1 / error`` counters per feed.

    Every such item is reported, no item below ``share - error`` is reported, and estimates are off by at most
    ``error / 2`` times the feed's total count. These bounds are deterministic: the state is a Misra-Gries summary,
    which stays valid when a micro-batch's counts are merged in and the largest count beyond the capacity is
    subtracted from every counter (Agarwal et al., "Mergeable summaries", 2012).
    """

    FEEDS = Table("feeds", {"feed": "INT", "n_total": "BIGINT", "taken_off": "BIGINT"})
    COUNTERS = Table("counters", {"feed": "INT", "item": "BIGINT", "freq": "BIGINT"})
    tables = (FEEDS, COUNTERS)
    replaces_state = True

    def __init__(
        self, spark: SparkSession, root: str, share: float = 0.01, error: float = 0.0025
    ) -> None:
        if not 0 < error < share <= 1:
            raise ValueError(
                f"need 0 < error < share <= 1, got error {error} and share {share}"
            )
        super().__init__(spark, root, error=error)
        self.share = share
        self.capacity = math.ceil(1 / error)

    def plan(self, stream: DataFrame) -> DataFrame:
        return valid_occurrences(stream, ["feed"])

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        feeds, counters = self.store.read_together(*self.tables)
        merged = add_up(["feed", "item"], batch, counters)
        top_items = materialize(
            most_frequent(merged, self.capacity + 1, ["feed"]), "leading-items"
        )
        decrement = when(col("rank") > self.capacity, col("freq"))
        decremented = top_items.withColumn(
            "freq",
            col("freq")
            - coalesce_zero(F.max(decrement).over(Window.partitionBy("feed"))),
        )
        commit.write(self.COUNTERS, decremented.filter(col("freq") > 0))
        batch_counts = batch.select("feed", col("freq").alias("n_total"))
        commit.write(
            self.FEEDS,
            add_up(
                ["feed"],
                feeds,
                batch_counts,
                top_items.select("feed", decrement.alias("taken_off")),
            ),
        )

    def result(self) -> DataFrame:
        """Return the heavy hitters as ``feed, item, est_freq, n_total``."""
        feeds, counters = self.store.read_together(*self.tables)
        # The true count lies between the counter and the counter plus the feed's cumulative decrement.
        upper_bound = col("freq") + col("taken_off")
        return (
            counters.join(feeds, "feed")
            .filter(upper_bound / col("n_total") >= self.share)
            .select(
                "feed",
                "item",
                expr("freq + taken_off div 2").alias("est_freq"),
                "n_total",
            )
        )

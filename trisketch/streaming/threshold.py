"""Streaming jobs that read each feed in whole batches until it reaches a row count threshold.

A batch is admitted if the batches with a smaller ``batch_id`` hold fewer than ``threshold`` rows, so the total may
exceed the threshold. Rows may arrive out of order and be split arbitrarily across micro-batches. A feed's last
admitted batch is its cutoff. Once the feed has reached the threshold, late rows can only lower the cutoff, so rows
beyond it are never parsed. The job then restarts its query with the cutoff pushed down to the source, which skips
those rows. Histograms are stored per batch so that a batch evicted by late rows can be removed from the results.

A job stops once its stop condition is met and it has processed the input available at that point. To stop based on
the sender's manifests, which confirm that a batch is complete, see ``streaming.release``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, lit, row_number, when

from trisketch.functions.parsing import parse_item_lines
from trisketch.functions.stats import total
from trisketch.operators.accuracy import top_k_error
from trisketch.operators.frequencies import (
    DEFAULT_THRESHOLD,
    histogram_moments,
    in_range,
    item_frequencies,
)
from trisketch.operators.sketch import (
    CELL_KEYS,
    SketchSpec,
    estimate_f2,
    aggregate_cells,
)
from trisketch.plans.combine import add_up, count_by, outer_join_on_keys, union_by_name
from trisketch.plans.skew import lookup_join
from trisketch.sources.text import DEFAULT_FEED
from trisketch.stores.commits import Commit, Table, latest_by_key, sum_by_key
from trisketch.streaming.job import StreamJob, with_batch_id
from trisketch.streaming.summaries import CELL_COLUMNS
from trisketch.validation import require_positive

# Grace period for a sender to finish writing the batch that reaches the threshold.
STRAGGLER_WAIT_SECONDS = 1.0
# Maximum number of feeds in the pushdown filter. Late rows from other feeds are read and then discarded.
MAX_FILTERED_FEEDS = 100

# The admitted batches. ``is_cut`` marks each feed's cutoff batch, and ``so_far`` is the feed's cumulative row count,
# including the batch. ``n_new`` counts the batch's rows in the latest micro-batch.
SIZE_COLUMNS = {
    "feed": "INT",
    "batch_id": "BIGINT",
    "n_rows": "BIGINT",
    "n_numbered": "BIGINT",
}
PROGRESS_COLUMNS = {
    "n_new": "BIGINT",
    "n_batches": "BIGINT",
    "so_far": "BIGINT",
    "is_cut": "BOOLEAN",
}
BATCHES = Table("batches", SIZE_COLUMNS | PROGRESS_COLUMNS, latest_by_key("feed"))
# Per-batch frequencies of in-range items. Malformed lines are counted under a null item.
HISTOGRAMS = Table(
    "histograms",
    {"feed": "INT", "batch_id": "BIGINT", "item": "BIGINT", "freq": "BIGINT"},
    sum_by_key("feed", "batch_id", "item"),
)
SKETCH = Table(
    "sketch", {"feed": "INT", **CELL_COLUMNS}, sum_by_key("feed", *CELL_KEYS)
)


def _get_cutoffs(batches: DataFrame) -> DataFrame:
    return batches.filter("is_cut").selectExpr(
        "feed", "n_batches", "batch_id AS last_batch_id", "so_far AS n_total"
    )


class ThresholdJob(StreamJob):
    """Count the admitted rows per ``feed`` and ``batch_id``, and maintain histograms of their in-range items.

    A feed closes when it reaches the threshold or a malformed line is admitted. The job stops when ``n_feeds`` feeds
    are closed. If ``n_feeds`` is None, it runs until the source ends, since a new feed may still appear.
    """

    tables = (BATCHES, HISTOGRAMS)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        left: int,
        right: int,
        threshold: int,
        n_feeds: int | None,
        **settings,
    ) -> None:
        if threshold < 0:
            raise ValueError(f"threshold must not be negative, got {threshold}")
        super().__init__(
            spark, root, left=left, right=right, threshold=threshold, **settings
        )
        self.left = left
        self.right = right
        self.threshold = threshold
        self.n_feeds = n_feeds
        self._n_filtered = self._n_full = 0

    def before_cuts(self, df: DataFrame) -> DataFrame:
        """Drop rows beyond the cutoffs of feeds that reached the threshold, using a filter that can be pushed down."""
        self._n_filtered = self._n_full = 0
        if self.store.next_version == 0:
            return df
        full_feeds = _get_cutoffs(self.store.read(BATCHES)).filter(
            col("n_total") >= self.threshold
        )
        earliest_cutoffs = (
            full_feeds.orderBy("last_batch_id", "feed")
            .limit(MAX_FILTERED_FEEDS)
            .collect()
        )
        self._n_filtered = len(earliest_cutoffs)
        predicates = [
            f"(feed <> {row.feed} OR batch_id <= {row.last_batch_id})"
            for row in earliest_cutoffs
        ]
        return (
            df.filter(f"batch_id IS NULL OR {' AND '.join(predicates)}")
            if predicates
            else df
        )

    def has_better_plan(self) -> bool:
        return min(self._n_full, MAX_FILTERED_FEEDS) > self._n_filtered

    def with_items(self, admitted_df: DataFrame) -> DataFrame:
        """Return the admitted rows with an ``item`` column, which is null for malformed lines."""
        return admitted_df

    def merge(
        self, new_histograms: DataFrame, evicted_batches: DataFrame, commit: Commit
    ) -> None:
        """Hook for subclasses to update additional tables from ``new_histograms`` and ``evicted_batches``."""

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        df = with_batch_id(
            batch.withColumn("numbered", col("batch_id").isNotNull()), commit
        )
        new_counts = df.groupBy("feed", "batch_id").agg(
            count("*").alias("n_rows"), count_if("numbered").alias("n_numbered")
        )
        previous_batches = self.store.read(BATCHES)
        batch_sizes = self._admit(
            previous_batches.select(*SIZE_COLUMNS),
            new_counts.withColumn("n_new", col("n_rows")),
        )
        is_full = col("is_cut") & (col("so_far") >= self.threshold)
        last_updated_id = F.max(when(col("n_new") > 0, col("batch_id")))
        batches = commit.write(
            BATCHES,
            batch_sizes,
            feeds=count_if("is_cut"),
            full=count_if(is_full),
            last=last_updated_id,
        )
        # Restarting the query is not worthwhile if the backlog fits in the first micro-batch.
        self._n_full = batches.metrics["full"] if commit.first else 0
        if batches.metrics["last"] is None:
            return
        cutoffs = _get_cutoffs(batches.frame).select("feed", "last_batch_id")
        candidate_df = with_batch_id(
            batch.filter(f"batch_id IS NULL OR batch_id <= {batches.metrics['last']}"),
            commit,
        )
        admitted_df = lookup_join(
            candidate_df, cutoffs, ["feed"], batches.metrics["feeds"]
        ).filter("batch_id <= last_batch_id")
        items_df = self.with_items(admitted_df).filter(
            col("item").isNull() | in_range(self.left, self.right)
        )
        new_histograms = commit.write(
            HISTOGRAMS, count_by(items_df, ["feed", "batch_id", "item"], "freq")
        ).frame
        self.merge(
            new_histograms,
            previous_batches.join(batches.frame, ["feed", "batch_id"], "left_anti"),
            commit,
        )

    def _admit(self, *batch_sizes: DataFrame) -> DataFrame:
        """Sum the batch sizes and return the admitted batches, marking each feed's cutoff.

        The window sorts only one row per batch: at most ``threshold`` stored rows per feed, plus those from the
        current micro-batch.
        """
        feed_window = Window.partitionBy("feed").orderBy("batch_id")
        cumulative_df = add_up(["feed", "batch_id"], *batch_sizes).withColumns(
            {
                "n_batches": row_number().over(feed_window),
                "so_far": F.sum("n_rows").over(feed_window),
            }
        )
        admitted_batches = cumulative_df.filter(
            col("so_far") - col("n_rows") < self.threshold
        )
        return admitted_batches.withColumn(
            "is_cut", lead("batch_id").over(feed_window).isNull()
        )

    def _admitted(self, batches: DataFrame, histograms: DataFrame) -> DataFrame:
        """Filter out the histograms of evicted batches."""
        if self.store.next_version <= 1:
            return histograms
        cutoffs = _get_cutoffs(batches).select("feed", "last_batch_id")
        return (
            lookup_join(histograms, cutoffs, ["feed"], cutoffs.count())
            .filter("batch_id <= last_batch_id")
            .drop("last_batch_id")
        )

    def _feeds(self, batches: DataFrame, admitted_histograms: DataFrame) -> DataFrame:
        counts = admitted_histograms.groupBy("feed").agg(
            F.sum(when(col("item").isNotNull(), col("freq"))).alias("n_in_range"),
            F.sum(when(col("item").isNull(), col("freq"))).alias("n_malformed"),
        )
        feeds = outer_join_on_keys(["feed"], _get_cutoffs(batches), counts).fillna(0)
        return feeds.withColumn(
            "closed", (col("n_total") >= self.threshold) | (col("n_malformed") > 0)
        )

    def feeds(self) -> DataFrame:
        """Return ``feed, n_batches, last_batch_id, n_total, n_in_range, n_malformed, closed`` over admitted batches."""
        batches, histograms = self.store.read_together(BATCHES, HISTOGRAMS)
        return self._feeds(batches, self._admitted(batches, histograms))

    def has_enough(self) -> bool:
        if self.n_feeds is None or self.threshold == 0:
            return self.threshold == 0
        batches, histograms = self.store.read_together(BATCHES, HISTOGRAMS)
        first_malformed = (
            histograms.filter("item IS NULL")
            .groupBy("feed")
            .agg(F.min("batch_id").alias("malformed"))
        )
        is_closed = (col("n_total") >= self.threshold) | (
            col("malformed") <= col("last_batch_id")
        )
        return (
            outer_join_on_keys(["feed"], _get_cutoffs(batches), first_malformed)
            .filter(is_closed)
            .count()
            >= self.n_feeds
        )

    def straggler_seconds(self) -> float | None:
        # If the source provides no batch IDs, each micro-batch is its own batch, so no rows can be late.
        return (
            None
            if self.store.read(BATCHES).filter("n_numbered > 0").isEmpty()
            else STRAGGLER_WAIT_SECONDS
        )


class StreamUntilThreshold(ThresholdJob):
    """Read ``batch_id, item`` rows as a single feed and stop once ``threshold`` non-null items have arrived."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        left: int,
        right: int,
        threshold: int = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, root, left, right, threshold, n_feeds=1)

    def plan(self, stream: DataFrame) -> DataFrame:
        occurrences = stream.filter(col("item").isNotNull())
        return self.before_cuts(
            occurrences.select(lit(DEFAULT_FEED).alias("feed"), "batch_id", "item")
        )

    def result(self) -> DataFrame:
        """Return a single row of ``threshold, n_batches, last_batch_id, n_total, n_in_range, n_distinct``."""
        batches, histograms = self.store.read_together(BATCHES, HISTOGRAMS)
        return union_by_name(
            _get_cutoffs(batches),
            item_frequencies(self._admitted(batches, histograms), weight="freq"),
        ).agg(
            lit(self.threshold).cast("bigint").alias("threshold"),
            total("n_batches").alias("n_batches"),
            F.max("last_batch_id").alias("last_batch_id"),
            total("n_total").alias("n_total"),
            total("freq").alias("n_in_range"),
            count("item").alias("n_distinct"),
        )


class StreamFrequencies(ThresholdJob):
    """Compare exact frequencies with Count Sketch estimates for each feed in a ``feed, batch_id, line`` stream.

    An admitted line that is not an integer fails its feed, which is then excluded from the result. The
    other feeds continue, and ``feeds`` reports which ones failed.
    """

    tables = (*ThresholdJob.tables, SKETCH)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: SketchSpec,
        left: int,
        right: int,
        k: int,
        threshold: int = DEFAULT_THRESHOLD,
        n_feeds: int | None = None,
    ) -> None:
        require_positive(k=k)
        super().__init__(spark, root, left, right, threshold, n_feeds, spec=spec)
        self.spec, self.k = spec, k

    def plan(self, stream: DataFrame) -> DataFrame:
        return self.before_cuts(stream.select("feed", "batch_id", "line"))

    def with_items(self, admitted_df: DataFrame) -> DataFrame:
        return parse_item_lines(admitted_df)

    def merge(
        self, new_histograms: DataFrame, evicted_batches: DataFrame, commit: Commit
    ) -> None:
        if commit.first and (n_evicted := evicted_batches.count()):
            stored_histograms = self.store.read(HISTOGRAMS, folded=False)
            evicted_histograms = lookup_join(
                stored_histograms,
                evicted_batches,
                ["feed", "batch_id"],
                n_evicted,
                "left_semi",
            )
            new_histograms = union_by_name(
                new_histograms, evicted_histograms.withColumn("freq", -col("freq"))
            )
        deltas = self.spec.condense(
            new_histograms.dropna().select("feed", "item", "freq"), ["feed"]
        )
        commit.write(SKETCH, aggregate_cells(self.spec.locate(deltas), ["feed"]))

    def result(self) -> DataFrame:
        """Return one row per feed and top-``k`` in-range item, with exact and estimated counts and feed statistics."""
        batches, histograms, sketch = self.store.read_together(
            BATCHES, HISTOGRAMS, SKETCH
        )
        admitted_histograms = self._admitted(batches, histograms)
        histogram = item_frequencies(admitted_histograms, by=["feed"], weight="freq")
        feed_stats = outer_join_on_keys(
            ["feed"],
            self._feeds(batches, admitted_histograms),
            histogram_moments(histogram, ["feed"]).select(
                "feed", "n_distinct", "f2_norm"
            ),
            estimate_f2(sketch, self.spec, ["feed"]).select("feed", "f2_norm_est"),
        )
        errors = top_k_error(histogram, sketch, self.k, self.spec, ["feed"])
        return errors.join(feed_stats.filter(col("n_malformed") == 0), "feed").select(
            *(
                "feed",
                "item",
                "freq",
                "est_middle",
                "est_median",
                "n_total",
                "n_in_range",
                "n_distinct",
            ),
            *("avg_error_middle", "avg_error_median", "f2_norm", "f2_norm_est"),
        )

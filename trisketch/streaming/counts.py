"""Streaming jobs that ingest items and maintain exact counts.

The input has ``feed`` and ``item`` columns; some jobs also need ``batch_id`` or ``msg_id``. State never expires
and no watermark is set, so late rows are counted like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from trisketch.functions.parsing import parse_item_lines
from trisketch.operators.frequencies import in_range, item_counts, item_frequencies
from trisketch.stores.commits import Commit, Table, latest_by_key, sum_by_key
from trisketch.streaming.job import StreamJob, with_batch_id

BATCH_HISTOGRAMS = Table(
    "batch_histograms",
    {"batch_id": "BIGINT", "item": "BIGINT", "freq": "BIGINT"},
    sum_by_key("batch_id", "item"),
)


class ItemIngestionJob(StreamJob):
    """Parses ``feed, batch_id, line`` rows, appends them to a typed table and quarantines malformed lines unchanged.

    With ``strict``, a malformed line fails the job instead, and nothing from its micro-batch is committed.
    """

    ITEMS = Table("items", {"feed": "INT", "batch_id": "BIGINT", "item": "BIGINT"})
    QUARANTINE = Table(
        "quarantine", {"feed": "INT", "batch_id": "BIGINT", "line": "STRING"}
    )
    tables = (ITEMS, QUARANTINE)

    def __init__(self, spark: SparkSession, root: str, strict: bool = False) -> None:
        super().__init__(spark, root)
        self.strict = strict

    def plan(self, stream: DataFrame) -> DataFrame:
        return parse_item_lines(stream.select("feed", "batch_id", "line"), self.strict)

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        lines = with_batch_id(batch, commit)
        is_malformed = col("item").isNull()
        observation = Observation()
        commit.write(
            self.ITEMS,
            lines.observe(
                observation, count_if(is_malformed).alias("malformed")
            ).filter(~is_malformed),
        )
        if observation.get["malformed"]:
            commit.write(self.QUARANTINE, lines.filter(is_malformed))

    def result(self) -> DataFrame:
        """Return ``feed, batch_id, item`` for every valid line."""
        return self.store.read(self.ITEMS)

    def quarantine(self) -> DataFrame:
        """Return ``feed, batch_id, line`` for every malformed line."""
        return self.store.read(self.QUARANTINE)


class BatchFrequencies(StreamJob):
    """Computes the item histogram of each batch across all feeds. A batch may span several micro-batches."""

    tables = (BATCH_HISTOGRAMS,)

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select("batch_id", "item")

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        commit.write(
            BATCH_HISTOGRAMS,
            item_frequencies(with_batch_id(batch, commit), by=["batch_id"]),
        )

    def result(self) -> DataFrame:
        """Return ``batch_id, item, freq``."""
        return self.store.read(BATCH_HISTOGRAMS)


class RunningCounts(StreamJob):
    """Counts item occurrences per feed, both in total and within the range ``left`` to ``right``."""

    COUNTS = Table(
        "counts",
        {"feed": "INT", "n_total": "BIGINT", "n_in_range": "BIGINT"},
        latest_by_key("feed"),
    )
    tables = (COUNTS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, left: int, right: int) -> None:
        super().__init__(spark, root, left=left, right=right)
        self.left, self.right = left, right

    def plan(self, stream: DataFrame) -> DataFrame:
        return item_counts(stream, self.left, self.right, ["feed"])

    def result(self) -> DataFrame:
        """Return ``feed, n_total, n_in_range``."""
        return self.store.read(self.COUNTS)


class RunningFrequencies(StreamJob):
    """Maintains an exact cumulative histogram per feed. Each micro-batch upserts only the counts that changed."""

    HISTOGRAM = Table(
        "histogram",
        {"feed": "INT", "item": "BIGINT", "freq": "BIGINT"},
        latest_by_key("feed", "item"),
    )
    tables = (HISTOGRAM,)
    output_mode = "update"
    large_state = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        left: int | None = None,
        right: int | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.left, self.right = left, right

    def plan(self, stream: DataFrame) -> DataFrame:
        return item_frequencies(stream, by=["feed"])

    def result(self) -> DataFrame:
        """Return ``feed, item, freq, in_range``, where ``in_range`` flags items from ``left`` to ``right``."""
        return self.store.read(self.HISTOGRAM).withColumn(
            "in_range", in_range(self.left, self.right)
        )


class DeduplicatedFrequencies(StreamJob):
    """Maintains an exact histogram of an at-least-once source, counting each message once.

    Rows are deduplicated on ``feed``, ``msg_id`` and ``item`` regardless of how far apart they arrive, so the
    state retains every message.
    """

    HISTOGRAM = Table(
        "histogram", {"item": "BIGINT", "freq": "BIGINT"}, sum_by_key("item")
    )
    tables = (HISTOGRAM,)
    large_state = True

    def plan(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(col("item").isNotNull())
            .select("msg_id", "feed", "item")
            .dropDuplicates()
        )

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        commit.write(self.HISTOGRAM, item_frequencies(batch))

    def result(self) -> DataFrame:
        """Return ``item, freq``."""
        return self.store.read(self.HISTOGRAM)

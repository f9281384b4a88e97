"""Buffer an out-of-order stream and release its batches once the sender's manifests show they are complete.

A sent batch holds one feed's messages from one 100 ms slot of sender time. Its manifest gives the expected message
count. Unlike a watermark, a manifest needs no later input to prove that a batch is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from trisketch.functions.stats import floor_div, coalesce_zero
from trisketch.plans.combine import outer_join_on_keys, union_by_name
from trisketch.plans.prefix import running_totals
from trisketch.plans.scratch import ScratchTable, WriteResult
from trisketch.plans.skew import repartition_for_grouping, lookup_join
from trisketch.sources.text import BATCH_MILLISECONDS
from trisketch.stores.commits import Commit, Table, latest_by_key
from trisketch.streaming.job import StreamJob, with_batch_id

SLOT_MICROSECONDS = BATCH_MILLISECONDS * 1000
SENT_BATCH_KEY = ["feed", "slot"]
MESSAGE_KEY = [*SENT_BATCH_KEY, "msg_id"]


def _deduplicate_messages(rows: DataFrame) -> DataFrame:
    aggregates = F.min("batch_id").alias("batch_id"), F.min("item").alias("item")
    return (
        repartition_for_grouping(rows, MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(*aggregates)
    )


def _define_sent_batch_table(name: str, *value_cols: str, **options) -> Table:
    return Table(
        name,
        {"feed": "INT", **dict.fromkeys(("slot", *value_cols), "BIGINT")},
        ordered_by="slot",
        **options,
    )


MESSAGES = _define_sent_batch_table(
    "messages", "msg_id", "item", "batch_id", fold=_deduplicate_messages
)
ARRIVALS = _define_sent_batch_table(
    "arrivals",
    "n_arrived",
    "first_batch_id",
    "whole_batch_id",
    fold=latest_by_key(*SENT_BATCH_KEY),
)
RELEASES = _define_sent_batch_table("releases", "n_messages", "n_released")
RELEASED_MESSAGES = _define_sent_batch_table("released", "msg_id", "item")
FRONTIERS = Table(
    "frontiers",
    {"feed": "INT", "last_slot": "BIGINT", "n_before": "BIGINT"},
    latest_by_key("feed"),
)


def timestamp_to_slot(timestamp_col: str) -> Column:
    """Convert a timestamp column to the index of its 100 ms slot since the epoch."""
    return floor_div(unix_micros(timestamp_col), SLOT_MICROSECONDS).alias("slot")


def sent_start() -> Column:
    """Convert the ``slot`` column to the slot's start timestamp."""
    return timestamp_micros(col("slot") * SLOT_MICROSECONDS).alias("sent_start")


def _slot_range_aggregates() -> dict[str, Column]:
    return {"lowest": F.min("slot"), "highest": F.max("slot")}


def _filter_by_sent_batches(messages: DataFrame, batches: WriteResult) -> DataFrame:
    """Return the deduplicated messages of the given sent batches. The slot range filter enables Parquet data skipping."""
    in_range_df = messages.filter(
        col("slot").between(batches.metrics["lowest"], batches.metrics["highest"])
    )
    return _deduplicate_messages(
        lookup_join(
            in_range_df,
            batches.frame.select(*SENT_BATCH_KEY),
            SENT_BATCH_KEY,
            batches.rows,
            "left_semi",
        )
    )


class OrderedBatchBuffer(StreamJob):
    """Buffer ``feed, msg_id, sent_at, item, batch_id`` rows until their sent batch and all earlier ones are complete.

    ``manifests`` has one ``feed, sent_start, n_messages`` row per sent batch. Within a batch, rows are deduplicated
    by ``msg_id``, keeping the minimum ``batch_id`` as the arrival batch. Rows with a null ``sent_at`` are ignored.

    If ``threshold`` is set, a feed ends with the batch that brings its message count to the threshold, and the job
    stops as soon as no batch in the manifests is left to release.
    """

    tables = (MESSAGES, ARRIVALS, RELEASES, RELEASED_MESSAGES, FRONTIERS)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifests: DataFrame,
        threshold: int | None = None,
    ) -> None:
        super().__init__(spark, root, threshold=threshold)
        self.manifests = manifests.select(
            "feed", timestamp_to_slot("sent_start"), "n_messages"
        )
        self.threshold = threshold

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "feed", timestamp_to_slot("sent_at"), "msg_id", "item", "batch_id"
        ).dropna(subset="slot")

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        new_messages = commit.write(
            MESSAGES, _deduplicate_messages(with_batch_id(batch, commit))
        )
        if not new_messages.rows:
            return
        messages = union_by_name(
            self.store.read(MESSAGES, folded=False), new_messages.frame
        )
        updated_batches = ScratchTable.write(
            new_messages.frame.select(*SENT_BATCH_KEY).distinct(),
            "sent-batches",
            **_slot_range_aggregates(),
        )
        aggregates = count("*"), F.min("batch_id"), F.max("batch_id")
        arrivals = (
            _filter_by_sent_batches(messages, updated_batches)
            .groupBy(*SENT_BATCH_KEY)
            .agg(*aggregates)
            .toDF(*ARRIVALS.columns)
        )
        arrivals = commit.write(ARRIVALS, arrivals).frame

        pending = self._pending(arrivals).withColumn(
            "is_short", (col("n_arrived") < col("n_messages")).cast("int")
        )
        sum_cols = {"short_so_far": "is_short", "n_released": "n_messages"}
        cumulative_df = running_totals(
            ScratchTable.write(pending, "pending-batches"), sum_cols, ["slot"], ["feed"]
        )
        ready = cumulative_df.filter("short_so_far = 0").withColumn(
            "n_released", col("n_before") + col("n_released")
        )
        ready = ready.filter(self._wants_more(col("n_released") - col("n_messages")))
        if (releases := commit.write(RELEASES, ready, **_slot_range_aggregates())).rows:
            commit.write(RELEASED_MESSAGES, _filter_by_sent_batches(messages, releases))
            commit.write(
                FRONTIERS,
                releases.frame.groupBy("feed")
                .max("slot", "n_released")
                .toDF(*FRONTIERS.columns),
            )

    def _wants_more(self, n_released: Column) -> Column:
        return lit(True) if self.threshold is None else n_released < self.threshold

    def _awaited(self) -> DataFrame:
        """Return the manifests after each feed's last released slot, excluding feeds that reached the threshold."""
        with_frontiers = self.manifests.join(
            self.store.read(FRONTIERS), "feed", "left"
        ).fillna(0, ["n_before"])
        return with_frontiers.filter("(slot <= last_slot) IS NOT TRUE").filter(
            self._wants_more(col("n_before"))
        )

    def _pending(self, *new_arrivals: DataFrame) -> DataFrame:
        """Return the batches awaiting release with their ``n_arrived`` count, which never decreases."""
        unreleased = self._awaited()
        is_recent = col("slot") >= lit(unreleased.agg(F.min("slot")).first()[0])
        arrivals = union_by_name(
            self.store.read(ARRIVALS, folded=False), *new_arrivals
        ).filter(is_recent)
        joined_df = outer_join_on_keys(
            SENT_BATCH_KEY, unreleased, arrivals.select(*SENT_BATCH_KEY, "n_arrived")
        )
        return joined_df.dropna(subset="n_messages").withColumn(
            "n_arrived", coalesce_zero("n_arrived")
        )

    def has_enough(self) -> bool:
        return self.threshold is not None and self._awaited().isEmpty()

    def held_back(self) -> DataFrame:
        """Return ``feed, sent_start, n_messages, n_arrived`` for pending batches that are still missing messages."""
        return (
            self._pending()
            .filter("n_arrived < n_messages")
            .select("feed", sent_start(), "n_messages", "n_arrived")
        )

    def messages(self) -> DataFrame:
        """Return the deduplicated released messages as ``feed, sent_start, msg_id, item``."""
        return self.store.read(RELEASED_MESSAGES).select(
            "feed", sent_start(), "msg_id", "item"
        )

    def result(self) -> DataFrame:
        """Return ``feed, sent_start, n_messages, first_batch_id, whole_batch_id, released_batch_id, n_released``.

        There is one row per released batch. The three batch IDs mark the arrival of its first message, its last
        message, and the last message it had to wait for, including those of earlier batches.
        """
        releases, arrivals = self.store.read_together(RELEASES, ARRIVALS)
        released_batches = ScratchTable.write(
            releases.join(arrivals, SENT_BATCH_KEY), "released-batches"
        )
        cumulative_df = running_totals(
            released_batches,
            {},
            ["slot"],
            ["feed"],
            maxima={"released_batch_id": "whole_batch_id"},
        )
        return cumulative_df.select(
            "feed",
            sent_start(),
            "n_messages",
            "first_batch_id",
            "whole_batch_id",
            "released_batch_id",
            "n_released",
        )

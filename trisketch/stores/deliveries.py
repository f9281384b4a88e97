"""Persistent tables that merge incoming batches (deliveries) with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    col,
    first,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from trisketch.operators.edges import canonical_edges, orient_edges
from trisketch.operators.frequencies import item_frequencies, valid_occurrences
from trisketch.plans.combine import union_by_name
from trisketch.plans.scratch import ScratchTable, scratch_scope
from trisketch.plans.skew import lookup_join
from trisketch.sources.files import join_path
from trisketch.stores.commits import Table, TableSet
from trisketch.stores.inbox import StagingArea

APPLIED_DELIVERIES = Table(
    "applied", {"batch_id": "BIGINT", "checksum": "DECIMAL(38,0)"}
)
REJECTED_DELIVERIES = Table("refused", {"batch_id": "BIGINT", "offer": "STRING"})


class DeliveryStore(ABC):
    """A table with one row per key, plus a log of the deliveries applied to it.

    A delivery is the set of rows sharing a ``batch_id`` within one submission (``offer``). If it is submitted more
    than once, the first submission wins. A merge atomically commits only the changed keys and the applied batch IDs,
    so its cost scales with the delivery rather than the store, and an interrupted merge leaves the store unchanged.
    """

    table: ClassVar[Table]
    # The payload columns of a delivery, excluding ``batch_id``.
    contents: ClassVar[tuple[str, ...]]
    # Whether merging a row is idempotent, which allows a delivery to arrive in parts.
    accepts_parts: ClassVar[bool]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = TableSet(
            spark, root, [self.table, APPLIED_DELIVERIES, REJECTED_DELIVERIES]
        )

    @abstractmethod
    def _starting_rows(self, rows: DataFrame) -> DataFrame:
        """Build the table's initial contents, with one row per key."""

    @abstractmethod
    def _delivered_rows(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the valid delivery rows, mapped to the table's schema."""

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial table. This is a no-op if the store already exists, so jobs are safe to rerun."""
        if self._tables.next_version == 0:
            with self._tables.commit() as commit:
                commit.write(self.table, self._starting_rows(rows))

    def merge(self, deliveries_df: DataFrame) -> None:
        """Merge one submission of one or more complete deliveries, skipping those already applied.

        Raises ``ValueError`` if an applied ``batch_id`` arrives with different rows, unless ``accepts_parts`` is set.
        """
        self._merge(deliveries_df.withColumn("offer", lit("")), strict=True)

    def follow(self, staging_area: StagingArea, **trigger: Any) -> StreamingQuery:
        """Start a streaming query that merges staged submissions. Without a ``trigger``, it stops once caught up.

        A submission that reuses a ``batch_id`` with different rows is reported by ``refused`` and does not block others.
        """
        return self._start(
            staging_area.notices(),
            lambda df: self._merge(staging_area.rows(df), strict=False),
            trigger,
        )

    def _start(
        self,
        stream_df: DataFrame,
        merge_fn: Callable[[DataFrame], None],
        trigger: dict[str, Any],
    ) -> StreamingQuery:
        return (
            stream_df.writeStream.foreachBatch(lambda batch_df, _: merge_fn(batch_df))
            .option("checkpointLocation", join_path(self._tables.root, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _merge(self, deliveries_df: DataFrame, strict: bool) -> None:
        if self._tables.next_version == 0:
            raise RuntimeError(
                f"initialize the store at {self._tables.root} before merging into it"
            )
        checksum = F.sum(xxhash64(*self.contents).cast("decimal(38,0)")).alias(
            "checksum"
        )
        # Applied deliveries have a null ``offer``, so they sort ahead of all incoming submissions.
        checksums_df = union_by_name(
            self._tables.read(APPLIED_DELIVERIES),
            deliveries_df.groupBy("batch_id", "offer").agg(checksum),
        )
        dedup_keys = ["batch_id", "checksum"] if self.accepts_parts else ["batch_id"]
        window = Window.partitionBy(*dedup_keys).orderBy(asc_nulls_first("offer"))
        is_first = row_number().over(window) == 1
        is_conflict = first("checksum").over(window) != col("checksum")
        flagged_df = checksums_df.withColumns(
            {"fresh": is_first, "differs": is_conflict}
        ).filter(col("offer").isNotNull())
        with scratch_scope(deliveries_df.sparkSession):
            min_conflict_id = F.min(when(col("differs"), col("batch_id")))
            submissions = ScratchTable.write(
                flagged_df.filter("fresh OR differs"),
                "offers",
                conflict=min_conflict_id,
            )
            if strict and submissions.metrics["conflict"] is not None:
                raise ValueError(
                    f"delivery {submissions.metrics['conflict']} was merged before with other rows"
                )
            if not submissions.rows:
                return
            new_batches_df = submissions.frame.filter("fresh")
            new_rows_df = lookup_join(
                deliveries_df,
                new_batches_df,
                ["batch_id", "offer"],
                submissions.rows,
                "left_semi",
            )
            with self._tables.commit() as commit:
                commit.write(
                    self.table, self.table.fold(self._delivered_rows(new_rows_df))
                )
                commit.write(APPLIED_DELIVERIES, new_batches_df)
                if submissions.metrics["conflict"] is not None:
                    commit.write(
                        REJECTED_DELIVERIES, submissions.frame.filter("differs")
                    )

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._tables.read(self.table)

    def applied(self) -> DataFrame:
        """Return the ``batch_id`` of every delivery merged so far."""
        return self._tables.read(APPLIED_DELIVERIES).select("batch_id").distinct()

    def refused(self) -> DataFrame:
        """Return ``batch_id, offer`` for deliveries rejected because they were resubmitted with different rows."""
        return self._tables.read(REJECTED_DELIVERIES).distinct()

    def compact(self) -> None:
        """Compact the table into a single commit so that reads avoid a shuffle."""
        self._tables.compact()


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item").agg(
        F.sum("freq").alias("freq"), F.max("last_batch_id").alias("last_batch_id")
    )


class HistogramStore(DeliveryStore):
    """An item histogram (``item, freq, last_batch_id``) incremented by deliveries of ``batch_id, item, freq``."""

    table = Table(
        "histogram",
        {"item": "BIGINT", "freq": "BIGINT", "last_batch_id": "BIGINT"},
        _merge_counts,
    )
    contents = ("item", "freq")
    accepts_parts = False

    def _starting_rows(self, rows: DataFrame) -> DataFrame:
        return item_frequencies(rows).withColumn("last_batch_id", lit(None))

    def _delivered_rows(self, deliveries_df: DataFrame) -> DataFrame:
        return valid_occurrences(deliveries_df, ["batch_id"], "freq").withColumnRenamed(
            "batch_id", "last_batch_id"
        )


def _merge_edges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("u", "v").agg(
        bool_and("is_new").alias("is_new"),
        F.min("first_batch_id").alias("first_batch_id"),
        F.max("last_batch_id").alias("last_batch_id"),
    )


class GraphStore(DeliveryStore):
    """A simple graph (``u, v, is_new, first_batch_id, last_batch_id``) upserted from ``batch_id, u, v`` rows.

    ``is_new`` flags edges that were not in the initial graph. The batch IDs identify the first and
    last delivery that contained the edge, and are null if none did.
    """

    table = Table(
        "edges",
        {
            "u": "BIGINT",
            "v": "BIGINT",
            "is_new": "BOOLEAN",
            "first_batch_id": "BIGINT",
            "last_batch_id": "BIGINT",
        },
        _merge_edges,
    )
    contents = ("u", "v")
    accepts_parts = True

    def follow_rows(self, rows: DataFrame, **trigger: Any) -> StreamingQuery:
        """Merge a stream of rows without a staging area. Deliveries may be split, duplicated or out of order."""
        return self._start(rows, self.merge, trigger)

    def _starting_rows(self, rows: DataFrame) -> DataFrame:
        return canonical_edges(rows).selectExpr(
            "u",
            "v",
            "false AS is_new",
            "NULL AS first_batch_id",
            "NULL AS last_batch_id",
        )

    def _delivered_rows(self, deliveries_df: DataFrame) -> DataFrame:
        return orient_edges(deliveries_df).selectExpr(
            "u",
            "v",
            "true AS is_new",
            "batch_id AS first_batch_id",
            "batch_id AS last_batch_id",
        )

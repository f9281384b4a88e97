"""Base class for streaming jobs: one root directory, one commit per micro-batch, idempotent on replay."""

from __future__ import annotations

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from trisketch.plans.scratch import scratch_scope
from trisketch.session import session_defaults
from trisketch.sources.files import Files, join_path
from trisketch.stores.commits import Commit, Table, TableSet

# Use RocksDB to keep streaming state on disk instead of on the heap, and checkpoint only the changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
POLL_INTERVAL_SECONDS = 0.1
MIN_BATCH_ID = -(2**63)
NEARBY_BATCHES = 64
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Starting a query temporarily changes the session config, so queries must start one at a time.
_start_lock = threading.Lock()


def with_batch_id(batch: DataFrame, commit: Commit) -> DataFrame:
    """Fill null ``batch_id`` values with the micro-batch ID, for sources that do not provide their own."""
    return batch.withColumn("batch_id", coalesce("batch_id", lit(commit.last)))


class StreamJob(ABC):
    """A streaming query whose checkpoint and result tables are stored under ``root``.

    Rerunning a job with the same ``root`` resumes it. Each micro-batch is one commit, versioned by its
    micro-batch ID, so a replay after a failure is detected and not double-counted.
    ``result`` can be read at any time, including from another application.
    """

    tables: ClassVar[tuple[Table, ...]]
    # The output mode of ``plan``: "update" if it ends in an aggregation.
    output_mode: ClassVar[str] = "append"
    # Whether the state of ``plan`` grows with the stream.
    large_state: ClassVar[bool] = False
    # Whether each commit is a full snapshot of the job's bounded state instead of a delta.
    replaces_state: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, root: str, **settings: Any) -> None:
        """``settings`` are the job's parameters. They must match when the job is resumed."""
        self.spark = spark
        self.store = TableSet(spark, root, self.tables)
        self._settings = {
            "job": type(self).__name__,
            **{name: repr(value) for name, value in settings.items()},
        }
        self._finished_marker = join_path(root, "_FINISHED")
        self._has_committed = threading.Event()
        self._absorbing = threading.Lock()

    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        """Write one micro-batch of ``plan`` output. Until it is committed, ``store`` returns the previous state."""
        commit.write(self.tables[0], batch)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last commit."""

    def last_batch_before(self, table: Table, batch_id: int) -> DataFrame:
        """Return the table's rows for the latest batch before ``batch_id``, searching the nearest batches first."""
        rows = self.store.read(table, folded=False)
        is_earlier = col("batch_id") < batch_id
        prior_batch_id = None
        for lower_bound in (max(batch_id - NEARBY_BATCHES, MIN_BATCH_ID), MIN_BATCH_ID):
            if prior_batch_id is None and rows.inputFiles():
                prior_batch_id = (
                    rows.filter(is_earlier & (col("batch_id") >= lower_bound))
                    .agg(F.max("batch_id"))
                    .first()[0]
                )
        return self.store.read(table).filter(col("batch_id") == lit(prior_batch_id))

    def has_enough(self) -> bool:
        """Return whether the stop condition is met: as of the last commit, no input beyond the backlog is needed."""
        return False

    def has_better_plan(self) -> bool:
        """Return whether ``plan`` would now read less data than the running query. If so, ``run`` restarts it."""
        return False

    def straggler_seconds(self) -> float | None:
        """Return how long a live job waits for late data before its final read, or None if no data can be late."""
        return None

    def is_finished(self) -> bool:
        """Return whether the job was marked finished in this or an earlier run. If so, it ignores all further input."""
        return Files(self.spark).exists(self._finished_marker)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query in the background. Without a ``trigger``, it processes the available data and stops."""
        self.store.pin_settings(self._settings)
        transformed_stream = self.plan(stream)
        with _start_lock, session_defaults(
            stream.sparkSession, LARGE_STATE_SETTINGS if self.large_state else {}
        ):
            return (
                transformed_stream.writeStream.outputMode(self.output_mode)
                .foreachBatch(self._on_micro_batch)
                .option("checkpointLocation", join_path(self.store.root, "checkpoint"))
                .trigger(**(trigger or AVAILABLE_NOW_TRIGGER))
                .start()
            )

    def run(self, stream: DataFrame, **trigger: Any) -> DataFrame:
        """Run until the query terminates or the stop condition (``has_enough``) is met, and return the ``result``.

        The backlog may still contain rows that logically precede the stopping point. It is drained first, so
        the result does not depend on how the backlog is split or ordered.
        """
        self.store.pin_settings(self._settings)
        if self.is_finished():
            return self.result()
        if trigger in ({}, AVAILABLE_NOW_TRIGGER):
            self._follow(stream, AVAILABLE_NOW_TRIGGER)
        elif self._follow(stream, trigger, until_enough=True):
            if (grace_period_seconds := self.straggler_seconds()) is not None:
                time.sleep(grace_period_seconds)
                self._follow(stream, AVAILABLE_NOW_TRIGGER)
        if self.has_enough():
            Files(self.spark).create(self._finished_marker)
        return self.result()

    def _follow(
        self, stream: DataFrame, trigger: Mapping[str, Any], until_enough: bool = False
    ) -> bool:
        """Run a query until it terminates, and return whether it was stopped early by the stop condition."""
        query = self.start(stream, **trigger)
        self._has_committed.set()
        try:
            while not query.awaitTermination(POLL_INTERVAL_SECONDS):
                if self._has_committed.is_set():
                    self._has_committed.clear()
                    if until_enough and self.has_enough():
                        return True
                    if self.has_better_plan():
                        self._stop(query)
                        query = self.start(stream, **trigger)
            return False
        finally:
            self._stop(query)

    def _stop(self, query: StreamingQuery) -> None:
        """Stop the query and wait for any in-flight micro-batch handler.

        A handler can outlive its query, and must not write concurrently with the next query's handler.
        """
        query.stop()
        with self._absorbing:
            pass

    def _on_micro_batch(self, batch: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id < self.store.next_version:
            # Replay of a committed micro-batch. It must still be evaluated, or Spark's state store would miss it.
            batch.write.format("noop").mode("append").save()
        elif not self.is_finished():
            with self._absorbing, scratch_scope(self.spark), self.store.commit(
                micro_batch_id, self.replaces_state
            ) as commit:
                self.absorb(batch, commit)
            self._has_committed.set()

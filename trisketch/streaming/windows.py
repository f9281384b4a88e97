"""Event-time window aggregations over streams of ``feed, sent_at, item``.

There is no watermark: a row counts toward its window no matter how late it arrives, and updates previously
written results. Rows with a null ``sent_at`` are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from trisketch.operators.frequencies import most_frequent, valid_occurrences
from trisketch.operators.sketch import (
    CELL_KEYS,
    SketchSpec,
    count_sketch,
    estimate_f2,
    merge_sketches,
)
from trisketch.plans.combine import count_by
from trisketch.stores.commits import Commit, Table, latest_by_key
from trisketch.streaming.job import StreamJob
from trisketch.streaming.summaries import CELL_COLUMNS
from trisketch.validation import require_positive

WINDOW_KEY = ("feed", "window_start")


class WindowTopItems(StreamJob):
    """Track each feed's ``k`` most frequent items per tumbling window of ``seconds``.

    Counts only increase, so a window's new top ``k`` come from its previous top ``k`` and the top ``k`` updated items.
    A micro-batch therefore writes at most ``k`` items per window, plus the window's total under a null item.
    """

    LEADERS = Table(
        "leaders",
        {
            "feed": "INT",
            "window_start": "TIMESTAMP",
            "item": "BIGINT",
            "freq": "BIGINT",
        },
        latest_by_key(*WINDOW_KEY, "item"),
    )
    tables = (LEADERS,)
    output_mode = "update"
    large_state = True

    def __init__(self, spark: SparkSession, root: str, seconds: int, k: int) -> None:
        require_positive(seconds=seconds, k=k)
        super().__init__(spark, root, seconds=seconds, k=k)
        self.seconds, self.k = seconds, k

    def plan(self, stream: DataFrame) -> DataFrame:
        window_start = F.window("sent_at", f"{self.seconds} seconds").start
        occurrences = valid_occurrences(
            stream.withColumn("window_start", window_start), WINDOW_KEY
        )
        with_totals = occurrences.withColumn("item", explode(array("item", lit(None))))
        return count_by(with_totals, [*WINDOW_KEY, "item"], "freq")

    def _leading(self, counts: DataFrame) -> DataFrame:
        # The total row always ranks first: no count exceeds it, and a null item sorts first on ties.
        return most_frequent(counts, self.k + 1, WINDOW_KEY)

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        commit.write(self.LEADERS, self._leading(batch))

    def result(self) -> DataFrame:
        """Return the top items per window as ``feed, window_start, rank, item, freq, n_total``."""
        n_total = F.max("freq").over(Window.partitionBy(*WINDOW_KEY))
        return (
            self._leading(self.store.read(self.LEADERS))
            .select(
                *WINDOW_KEY,
                (col("rank") - 1).alias("rank"),
                "item",
                "freq",
                n_total.alias("n_total"),
            )
            .filter(col("rank") > 0)
        )


class SlidingF2Estimate(StreamJob):
    """Estimate each feed's second frequency moment (F2) over windows of ``seconds`` sliding by ``slide_seconds``.

    The state is one Count Sketch per pane, whose duration is the GCD of the window and slide durations. Each row
    updates only its pane's sketch, and a window's sketch is the sum of its panes.
    """

    PANES = Table(
        "panes",
        {"feed": "INT", "pane_start": "TIMESTAMP", **CELL_COLUMNS},
        latest_by_key("feed", "pane_start", *CELL_KEYS),
    )
    tables = (PANES,)
    output_mode = "update"
    large_state = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: SketchSpec,
        seconds: int,
        slide_seconds: int,
    ) -> None:
        require_positive(seconds=seconds, slide_seconds=slide_seconds)
        super().__init__(
            spark, root, spec=spec, seconds=seconds, slide_seconds=slide_seconds
        )
        self.spec = spec
        self.seconds = seconds
        self.slide_seconds = slide_seconds

    def plan(self, stream: DataFrame) -> DataFrame:
        pane = F.window(
            "sent_at", f"{math.gcd(self.seconds, self.slide_seconds)} seconds"
        )
        return count_sketch(
            stream.withColumn("pane_start", pane.start),
            self.spec,
            ["feed", "pane_start"],
        )

    def result(self) -> DataFrame:
        """Return the normalized F2 estimates as ``feed, window_start, n_total, f2_norm_est``."""
        window = F.window(
            "pane_start", f"{self.seconds} seconds", f"{self.slide_seconds} seconds"
        )
        sketches = merge_sketches(
            self.store.read(self.PANES).withColumn("window_start", window.start),
            WINDOW_KEY,
        )
        return estimate_f2(sketches, self.spec, WINDOW_KEY).drop("f2_est")

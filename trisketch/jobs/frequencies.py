"""Job that compares exact and sketch-estimated item frequencies over a text stream."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame

from trisketch.operators.frequencies import DEFAULT_THRESHOLD
from trisketch.operators.sketch import SketchSpec
from trisketch.sources.files import Files, join_path
from trisketch.sources.tables import write_table
from trisketch.streaming.threshold import StreamFrequencies

logger = logging.getLogger(__name__)

# Maximum number of failed feeds to log. The feeds table lists all of them.
MAX_LOGGED_FAILURES = 100


def frequency_job(
    lines: DataFrame,
    spec: SketchSpec,
    left: int,
    right: int,
    k: int,
    state_path: str,
    output_path: str,
    threshold: int = DEFAULT_THRESHOLD,
    n_feeds: int | None = None,
    **trigger_options: Any,
) -> DataFrame:
    """Consume a ``feed, batch_id, line`` stream until it ends or reaches the threshold, then write the report.

    Rerunning with the same ``state_path`` resumes the stream. Writes two tables to a new ``output_path``:
    ``report`` (see ``StreamFrequencies.result``) and ``feeds``, which records each feed's read progress and
    failure status.
    """
    spark = lines.sparkSession
    job = StreamFrequencies(spark, state_path, spec, left, right, k, threshold, n_feeds)
    if Files(spark).exists(join_path(output_path, "report")):
        raise FileExistsError(f"{output_path} holds a report already")
    report = write_table(
        job.run(lines, **trigger_options), join_path(output_path, "report")
    )
    feeds = write_table(job.feeds(), join_path(output_path, "feeds"))
    for feed in (
        feeds.filter("n_malformed > 0").orderBy("feed").take(MAX_LOGGED_FAILURES)
    ):
        logger.warning(
            "feed %d failed: %d admitted line(s) are not integers",
            feed.feed,
            feed.n_malformed,
        )
    return report

"""A staging directory through which producers submit deliveries to a store.

A delivery can span many files, and two of them may be identical, so submission boundaries cannot be inferred from
the data files. A producer therefore writes its rows as a Parquet table in any location, then publishes a small
manifest (a notice) that points to it. Stores stream the manifests, never the data files.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trisketch.plans.combine import count_by, union_by_name
from trisketch.plans.prefix import running_totals
from trisketch.plans.scratch import ScratchTable, scratch_scope
from trisketch.sources.files import Files, escape_glob, join_path
from trisketch.sources.tables import micro_batch_bytes

NOTICE = "offer STRING, path STRING, first BIGINT, last BIGINT"
NOTICES_PER_MERGE = 16
BYTES_PER_ROW = 8


class StagingArea:
    """Staged submissions of rows matching ``schema``, which must include a non-null ``batch_id``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema

    def offer(self, path: str) -> str:
        """Submit a fully written Parquet table of complete deliveries and return the submission ID.

        The table is not copied and must not change until it has been merged. A large table gets several manifests,
        each covering a ``batch_id`` range, so that the merge can checkpoint its progress.
        """
        submission_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        rows_per_manifest = max(
            micro_batch_bytes(self._spark) // (BYTES_PER_ROW * NOTICES_PER_MERGE), 1
        )
        with scratch_scope(self._spark):
            batch_sizes = ScratchTable.write(
                count_by(self._read(path).dropna(subset="batch_id"), ["batch_id"], "n"),
                "deliveries",
            )
            cumulative_df = running_totals(batch_sizes, {"so_far": "n"}, ["batch_id"])
            chunks = cumulative_df.groupBy(
                expr(f"(so_far - n) div {rows_per_manifest}")
            )
            for chunk_id, first_id, last_id in sorted(
                chunks.agg(F.min("batch_id"), F.max("batch_id")).collect()
            ):
                manifest = {
                    "offer": submission_id,
                    "path": str(path),
                    "first": first_id,
                    "last": last_id,
                }
                Files(self._spark).publish(
                    join_path(self._folder, f"{submission_id}-{chunk_id}.json"),
                    json.dumps(manifest),
                )
        return submission_id

    def notices(self) -> DataFrame:
        """Stream the manifests, at most ``NOTICES_PER_MERGE`` per micro-batch."""
        reader = self._spark.readStream.schema(NOTICE).option(
            "maxFilesPerTrigger", NOTICES_PER_MERGE
        )
        return reader.json(join_path(escape_glob(self._folder), "[0-9]*.json"))

    def rows(self, manifests_df: DataFrame) -> DataFrame:
        """Read the rows referenced by a micro-batch of manifests, adding their submission ID as ``offer``."""
        chunk_dfs = (
            self._read(path)
            .filter(col("batch_id").between(first_id, last_id))
            .withColumn("offer", lit(submission_id))
            for submission_id, path, first_id, last_id in manifests_df.collect()
        )
        return union_by_name(*chunk_dfs)

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(str(path))

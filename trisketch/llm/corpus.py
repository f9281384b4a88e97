"""The document table used by corpus-wide operators, and helpers for materializing their intermediate results."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from trisketch.functions.stats import total
from trisketch.plans.scratch import ScratchTable
from trisketch.session import session_defaults

# A task loads one block of documents at a time. The per-document overhead ensures empty documents are distributed too.
BLOCK_BYTES = 4 * 2**20
BYTES_PER_DOCUMENT = 16
BYTES_PER_WORD = 6

STEP_SPARK_CONF = {
    # A step's shuffle files can be as large as the corpus and are not needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default of 10,000 rows per batch suits narrow rows. With text it uses too much JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Packed integers rarely repeat but have a skewed byte distribution, so they only compress with entropy coding.
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_bytes(name: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, aliased as ``text``. Nulls become empty values."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias("text")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per ID, choosing the lexicographically greatest text.

    The duplicate check reads only the ID column, so full rows are not shuffled when IDs are already unique.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return valid_docs
    row = struct("*")
    return (
        valid_docs.groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by ``deduplicate_by_doc_id``, with their count and total text size in bytes."""

    frame: DataFrame
    documents: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        deduped_docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
        return cls(
            deduped_docs,
            *deduped_docs.agg(count("*"), total(length(text_bytes()))).first(),
        )

    @property
    def words(self) -> int:
        """Estimated word count, used to size shuffles."""
        return self.size // BYTES_PER_WORD + self.documents

    @property
    def block_count(self) -> int:
        min_blocks = math.ceil(
            (self.size + BYTES_PER_DOCUMENT * self.documents) / BLOCK_BYTES
        )
        return max(min_blocks, self.frame.sparkSession.sparkContext.defaultParallelism)

    def blocks(self) -> GroupedData:
        """Return ``block, doc_id, text`` rows grouped into blocks of about ``BLOCK_BYTES``.

        Documents are hash-partitioned by ID only, so blocks are deterministic across passes and task retries,
        and duplicate texts are spread across all blocks.
        """
        doc_id = col("doc_id").cast("bigint")
        block = pmod(xxhash64(doc_id), lit(self.block_count))
        return self.frame.select(
            block.alias("block"), doc_id.alias("doc_id"), text_bytes()
        ).groupBy("block")


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions.

    A plain broadcast pickles classes by reference, and executors may not be able to import them.
    """

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


def materialize_step(df: DataFrame, name: str, **metrics: Column) -> ScratchTable:
    """Write an intermediate table, using ``STEP_SPARK_CONF`` for any options the session has not set."""
    with session_defaults(df.sparkSession, STEP_SPARK_CONF):
        return ScratchTable.write(df, name, **metrics)


def materialize_with_cleanup(
    spark: SparkSession, name: str, build_fn: Callable[[], DataFrame]
) -> ScratchTable:
    """Like ``materialize_step``, but also delete the intermediate tables written by ``build_fn``."""
    with session_defaults(spark, STEP_SPARK_CONF):
        return ScratchTable.outcome(spark, name, build_fn)

"""Schemas and I/O for the standard input tables, stored as ``<folder>/<name>.parquet`` (a file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.hashing import DEFAULT_PRIME, HashParams
from trisketch.sources.files import Files, escape_glob, join_path

SCHEMAS = {
    "edge_lines": "line_id BIGINT, dataset STRING, file_name STRING, line STRING",
    "graph_edges": "u BIGINT, v BIGINT",
    "subgraph_edges": "graph_id BIGINT, u BIGINT, v BIGINT",
    "edge_arrivals": "arrival_id BIGINT, batch_id BIGINT, linked_at TIMESTAMP, u BIGINT, v BIGINT",
    "vertex_pairs": "pair_id BIGINT, u BIGINT, v BIGINT, linked INT, holdout BOOLEAN",
    "vertex_labels": "vertex BIGINT, spam INT, holdout BOOLEAN",
    "item_lines": "line_id BIGINT, feed INT, batch_id BIGINT, line STRING",
    "item_stream": "msg_id BIGINT, feed INT, batch_id BIGINT, sent_at TIMESTAMP, item BIGINT",
    "item_tallies": "batch_id BIGINT, item BIGINT, freq BIGINT",
    "item_probes": "probe_id BIGINT, item BIGINT",
    "item_ranges": "range_id BIGINT, lo BIGINT, hi BIGINT",
    "hash_params": "idx BIGINT, a BIGINT, b BIGINT, sign_a BIGINT, sign_b BIGINT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT",
}
# Process a backlog in micro-batches of about this many bytes per core, so progress is checkpointed frequently.
MICRO_BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def micro_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * MICRO_BATCH_BYTES_PER_CORE


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table as a file stream, in file modification time order regardless of ``batch_id``."""
    path = table_path(folder, name)
    if Files(spark).is_file(path):
        # The file stream source accepts a directory or a glob pattern, but not a plain path to a single file.
        path = join_path(escape_glob(str(folder)), f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", micro_batch_bytes(spark))
        .parquet(path)
    )


def read_hash_params(
    spark: SparkSession, folder: str, count: int, prime: int = DEFAULT_PRIME
) -> HashParams:
    """Load hash parameters from the first ``count`` rows of the ``hash_params`` table."""
    return HashParams.from_table(read_table(spark, folder, "hash_params"), count, prime)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, failing if the path already exists."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))

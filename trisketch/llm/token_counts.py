"""Compute document lengths in flat token files, which have no index and end each document with a separator id."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from trisketch.functions.stats import coalesce_zero
from trisketch.plans.scratch import materialize
from trisketch.validation import require_positive

BLOCKS_PER_TASK = 16


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    prefix = re.match(r"(\w+:(//[^/]*)?)?", path)[0]
    if not prefix:
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", prefix) + quote(path.removeprefix(prefix))
    )


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return ``path, length`` for the non-empty files under ``folder``, without reading their content."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(str(folder)).select("path", "length")


def _find_separators(blocks: DataFrame, separator: int, dtype: np.dtype) -> DataFrame:
    """Add a ``separators`` column with the file-relative token positions of each block's separators."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                fs, path = locate(block["path"])
                with fs.open_input_file(path) as file:
                    file.seek(block["first"] * dtype.itemsize)
                    content = file.read(
                        (block["end"] - block["first"]) * dtype.itemsize
                    )
                positions = block["first"] + np.flatnonzero(
                    np.frombuffer(content, dtype) == separator
                )
                yield batch[i : i + 1].append_column(
                    "separators", pa.array([positions], pa.list_(pa.int64()))
                )

    return blocks.mapInArrow(
        scan_blocks,
        "path STRING, tokens BIGINT, first BIGINT, end BIGINT, separators ARRAY<BIGINT>",
    )


def document_token_counts(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Return ``path, document, start, n_tokens, terminated`` for every document in ``files`` (``path, length``).

    Each file is an array of token ids of the given NumPy ``dtype``. ``document`` is the zero-based index within the
    file, ``start`` is the position of the first token, and ``n_tokens`` excludes the separator.

    Files are read in independent blocks of ``block_tokens``, so one huge file parallelizes as well as many small
    ones. A prefix scan over one summary row per block then gives each block the number of documents that ended
    before it and the position of the previous separator. A document may span any number of blocks.

    Consecutive separators delimit an empty document. Tokens after the last separator form a document with
    ``terminated`` set to false, and a truncated final token is ignored. An empty file has no documents. Rows with a
    null path or length are dropped, paths are deduplicated, and other columns are ignored.
    """
    require_positive(block_tokens=block_tokens)
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"separator {separator} does not fit {token_dtype}")
    token_count = expr(f"max(length) div {token_dtype.itemsize}").alias("tokens")
    file_sizes = (
        files.select("path", "length")
        .dropna()
        .groupBy("path")
        .agg(token_count)
        .filter("tokens > 0")
    )
    blocks = file_sizes.withColumn(
        "first", explode(sequence(lit(0), col("tokens") - 1, lit(block_tokens)))
    )
    blocks = blocks.withColumn("end", least(col("first") + block_tokens, "tokens"))
    num_partitions = max(
        math.ceil(blocks.count() / BLOCKS_PER_TASK),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    scanned = materialize(
        _find_separators(
            blocks.repartition(num_partitions, "path", "first"), separator, token_dtype
        ),
        "separators",
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned.selectExpr(
        "path", "first", "size(separators) AS n", "array_max(separators) AS last"
    )
    block_offsets = summaries.select(
        "path",
        "first",
        coalesce_zero(F.sum("n").over(preceding_blocks)).alias("documents_before"),
        coalesce(F.max("last").over(preceding_blocks), lit(-1)).alias(
            "separator_before"
        ),
    )

    bounds = concat(array("separator_before"), "separators")
    is_unterminated = (col("end") == col("tokens")) & (
        array_max(bounds) < col("tokens") - 1
    )
    # Force a sort-merge join: both sides grow with the corpus and need far more memory than their file sizes suggest,
    # so neither is safe to broadcast.
    joined = scanned.join(block_offsets.hint("merge"), ["path", "first"]).withColumn(
        "bounds",
        when(is_unterminated, array_append(bounds, col("tokens"))).otherwise(bounds),
    )
    bound_slices = (
        F.slice("bounds", start, size("bounds") - 1).alias(name)
        for start, name in ((1, "before"), (2, "end"))
    )
    exploded_bounds = posexplode(arrays_zip(*bound_slices)).alias("i", "at")
    documents = joined.select("path", "tokens", "documents_before", exploded_bounds)
    return documents.select(
        "path",
        (col("documents_before") + col("i")).alias("document"),
        (col("at.before") + 1).alias("start"),
        (col("at.end") - col("at.before") - 1).alias("n_tokens"),
        (col("at.end") < col("tokens")).alias("terminated"),
    )

"""Text readers for edge files and item streams."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    unix_millis,
    url_decode,
    when,
)

from trisketch.functions.parsing import (
    assert_condition,
    parse_edge_lines,
    parse_item_lines,
)
from trisketch.functions.stats import floor_div
from trisketch.sources.files import Files

SOCKET_SCHEME = "socket"
DEFAULT_FEED = 0
BATCH_MILLISECONDS = 100
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(committed|started)_.*|\..*\.crc|\.DS_Store"
)


def _unquote(path: Column) -> Column:
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless text files under ``path`` as ``dataset, file_name, line`` rows.

    Each directory directly under ``path`` is one dataset, named after that directory. Files directly in ``path``,
    or matched by ``path`` as a file or glob pattern, form a dataset named after the last path segment. A leading
    byte order mark is treated as an encoding marker and is not included in the first line.
    """
    fs = Files(spark)
    root = fs.uri(path).rstrip("/")
    lines_df = spark.read.option("recursiveFileLookup", True).text(str(path))
    # Slice the path as binary: this runs for every row and is several times faster than slicing a string.
    relative_path = substr(
        col("_metadata.file_path").cast("binary"), lit(len(root.encode()) + 2)
    ).cast("string")
    in_subfolder = relative_path.contains("/") & fs.exists(path)
    folder = when(in_subfolder, substring_index(relative_path, "/", 1)).otherwise(
        root.rpartition("/")[2]
    )
    return lines_df.select(
        _unquote(folder).alias("dataset"),
        _unquote(col("_metadata.file_name")).alias("file_name"),
        col("value").alias("line"),
    )


def list_datasets(spark: SparkSession, path: str) -> DataFrame:
    """List the datasets under ``path`` as ``dataset, skipped``, even those where ``read_edge_lines`` finds no lines.

    Spark skips files and directories whose names start with ``_`` or ``.``. Each one gets its own row, with its
    name in ``skipped``, unless it is empty or is writer metadata matching ``METADATA_FILE_PATTERN``.
    """
    fs, records, pattern = Files(spark), [], "*"
    root_dataset = unquote(fs.uri(path).rstrip("/").rpartition("/")[2])
    if fs.is_file(path):
        records.append((root_dataset, None))
    while fs.has_match(path, pattern):
        for entry, size in fs.entries(
            path, pattern if pattern == "*" else f"{pattern[:-1]}[_.]*"
        ):
            first, *rest = segments = entry.split("/")
            if not any(map(METADATA_FILE_PATTERN.fullmatch, segments)):
                is_skipped = (
                    segments[-1][0] in "_." and "=" not in segments[-1] and size != 0
                )
                dataset = first if rest or size is None else root_dataset
                records.append(
                    (dataset, "/".join(rest or segments) if is_skipped else None)
                )
        pattern += "/*"
    columns = [
        pa.array([row[index] for row in dict.fromkeys(records)], pa.string())
        for index in (0, 1)
    ]
    return spark.createDataFrame(pa.table(columns, ["dataset", "skipped"]))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read one graph's edges as ``u, v`` from a file, directory or glob pattern.

    Duplicates, reversed edges and self-loops are preserved. A malformed line fails the job with an error that
    includes the line and its file path.
    """
    lines_df = spark.read.text(str(path)).select(
        "_metadata.file_path", col("value").alias("line")
    )
    message = format_string(
        "malformed edge line (%s) in %s: '%s'", "problem", "file_path", "line"
    )
    return assert_condition(
        parse_edge_lines(lines_df), col("problem").isNull(), message
    ).select("u", "v")


def socket_address(source: str) -> tuple[str, int] | None:
    """Return the host and port of a ``socket://host:port`` source, or None for any other source."""
    parts = urlsplit(str(source))
    if parts.scheme != SOCKET_SCHEME:
        return None
    if not parts.hostname or parts.port is None:
        raise ValueError(
            f"a socket source is written {SOCKET_SCHEME}://host:port, got {source!r}"
        )
    return parts.hostname, parts.port


def count_feeds(spark: SparkSession, source: str) -> int:
    """Return the current number of ``feed=<n>`` subdirectories in a source, or 1 if there are none."""
    return (
        1
        if socket_address(source)
        else max(len(Files(spark).glob(source, "feed=*")), 1)
    )


def read_item_lines(
    spark: SparkSession, source: str, **options: str | int
) -> DataFrame:
    """Stream ``feed, batch_id, line`` rows from ``socket://host:port`` or a directory of text files.

    Files may be partitioned into ``feed=<n>`` and ``batch_id=<n>`` subdirectories. Otherwise ``feed`` defaults to 0
    and ``batch_id`` to the file's modification time in 100 ms intervals. For sockets ``batch_id`` is null, which the
    streaming jobs treat as one batch per micro-batch. Sockets are not replayable, so only file sources can be resumed.
    ``options`` are passed to the Spark stream reader.
    """
    reader = spark.readStream.options(**options)
    if address := socket_address(source):
        lines_df = (
            reader.format("socket").options(host=address[0], port=address[1]).load()
        )
        path, default_batch_id = lit(""), lit(None)
    else:
        lines_df = reader.option("recursiveFileLookup", True).text(str(source))
        path = col("_metadata.file_path")
        default_batch_id = floor_div(
            unix_millis("_metadata.file_modification_time"), BATCH_MILLISECONDS
        )

    def extract_partition_value(name: str, data_type: str) -> Column:
        digits = regexp_extract(path, f"/{name}=(-?[0-9]+)/", 1)
        return when(path.contains(f"/{name}="), digits.try_cast(data_type))

    return lines_df.select(
        coalesce(extract_partition_value("feed", "int"), lit(DEFAULT_FEED)).alias(
            "feed"
        ),
        coalesce(extract_partition_value("batch_id", "bigint"), default_batch_id).alias(
            "batch_id"
        ),
        col("value").alias("line"),
    )


def read_item_stream(
    spark: SparkSession, source: str, **options: str | int
) -> DataFrame:
    """Stream ``feed, batch_id, item`` rows from a text source. A malformed line fails the query."""
    return parse_item_lines(
        read_item_lines(spark, source, **options), strict=True
    ).drop("line")

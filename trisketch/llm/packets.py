"""Varint encoding of integer records into binary columns.

Shuffling one row per word would spend most of the bytes on row headers. Operators instead send one row per
destination: a packet of records encoded as variable-length integers. Encoding and decoding are vectorized,
with no per-packet Python overhead, so many small packets perform no worse than ordinary rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from trisketch.llm.text import lengths_to_offsets
from trisketch.plans.skew import MAX_TASKS

# A task holds one shard of records in memory at a time.
RECORDS_PER_SHARD = 500_000
SHARDS_PER_TASK = 4


def get_num_shards(spark: SparkSession, records: float) -> int:
    return max(
        math.ceil(records / RECORDS_PER_SHARD), spark.sparkContext.defaultParallelism
    )


def group_round_robin(rows: DataFrame, key: str, num_shards: int) -> GroupedData:
    """Group by ``key``, a 0-based id of equally sized shards, and assign the shards to tasks round-robin.

    Hash partitioning would give some tasks several times as many shards as others. Sizing tasks by bytes would
    overload them when packets are small relative to their processing cost.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        num_shards,
        max(
            shuffle_partitions, min(math.ceil(num_shards / SHARDS_PER_TASK), MAX_TASKS)
        ),
    )
    return (
        rows.withColumn(key, col(key).cast("int"))
        .repartitionById(num_tasks, key)
        .groupBy(key)
    )


def pack_records(
    records: np.ndarray, bounds: np.ndarray | None = None
) -> pa.BinaryArray:
    """Varint-encode ``records`` into one packet per pair of consecutive ``bounds``, or a single packet by default."""
    bounds = np.array([0, len(records)]) if bounds is None else bounds
    values = np.ascontiguousarray(records, np.int64).ravel().view(np.uint64)
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    packet_offsets = offsets[bounds * records.shape[1]].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(packet_offsets), pa.py_buffer(data)],
    )


def unpack_records(
    packets: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``packets`` into the records and bounds that were passed to ``pack_records``."""
    if isinstance(packets, pa.ChunkedArray):
        packets = packets.combine_chunks()
    packets = packets.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = packets.buffers()
    packet_offsets = np.frombuffer(offsets_buffer, np.int64)[
        packets.offset : packets.offset + len(packets) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        packet_offsets[0] : packet_offsets[-1]
    ]
    last_byte_positions = np.flatnonzero(data < 128)
    values = data[last_byte_positions].astype(np.int64)
    pending = np.flatnonzero(data[last_byte_positions - 1] > 127)
    positions = last_byte_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return (
        values.reshape(-1, width),
        np.searchsorted(last_byte_positions, packet_offsets - packet_offsets[0])
        // width,
    )


def per_row(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to one row at a time, where each row represents an entire block or shard."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from work(batch[i : i + 1]).to_batches()

    return rows.mapInArrow(map_rows, schema)


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by destination, the distinct destinations, and the group boundaries."""
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    sorted_destinations = downcast[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_destinations, prepend=-1))
    return order, sorted_destinations[starts], np.append(starts, len(order))

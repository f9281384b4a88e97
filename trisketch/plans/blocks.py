"""Integer tables encoded as compressed packets, for stages where per-row overhead would dominate the data size.

A packet is a ``block, kind, data`` row holding one task's records for one block. Spark shuffles and groups
the packets, and each task processes one bounded-size block at a time.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trisketch.plans.scratch import scratch_path
from trisketch.plans.skew import sample_hot_keys, task_count

PACKET_SCHEMA = "block INT, kind INT, data BINARY"
# Approximate number of rows a task buffers before packing them.
ROWS_PER_CHUNK = 500_000
HEADER_FORMAT = "<BI?"

Packet = tuple[int, int, bytes]
Route = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def pack(columns: Sequence[np.ndarray], gaps: bool = True) -> bytes:
    """Split integer columns into byte planes and compress them. If ``gaps`` is set, delta-encode the first column."""
    values = np.array(columns, "<i8", order="C")
    if gaps:
        values[0] = np.diff(values[0], prepend=0)
    byte_planes = (
        values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1).tobytes()
    )
    return struct.pack(HEADER_FORMAT, *values.shape, gaps) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack(data: bytes) -> np.ndarray:
    """Decode the columns encoded by ``pack``."""
    width, length, gaps = struct.unpack_from(HEADER_FORMAT, data)
    byte_planes = pa.decompress(
        data[struct.calcsize(HEADER_FORMAT) :], 8 * width * length, "zstd", asbytes=True
    )
    values = np.zeros((width, length, 8), np.uint8)
    for i, plane in enumerate(
        np.frombuffer(byte_planes, np.uint8).reshape(8 * width, length)
    ):
        if plane.any():
            values[i // 8, :, i % 8] = plane
    values = values.view("<i8").reshape(width, length)
    if gaps:
        np.cumsum(values[0], out=values[0])
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. ``values`` is sorted in place."""
    values.sort()
    return values[run_starts(values)]


def build_packets(
    block_ids: np.ndarray, kind: int, columns: np.ndarray
) -> Iterator[Packet]:
    """Yield one packet per non-empty destination block, preserving record order."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, run_starts(block_ids[order]))[1:]:
        yield int(block_ids[indices[0]]), kind, pack(columns[:, indices])


def packet_table(packets: Iterable[Packet]) -> pa.Table:
    packets, types = list(packets), {
        "block": pa.int32(),
        "kind": pa.int32(),
        "data": pa.binary(),
    }
    return pa.table(
        {
            name: pa.array([packet[i] for packet in packets], types[name])
            for i, name in enumerate(types)
        }
    )


def unpack_records(packets: pa.Table, kind: int = 0, width: int = 1) -> np.ndarray:
    """Decode and concatenate all packets of the given ``kind``. Return ``width`` empty columns if there are none."""
    payloads = (
        data
        for data, packet_kind in zip(packets["data"], packets["kind"].to_pylist())
        if packet_kind == kind
    )
    arrays = [unpack(data.as_py()) for data in payloads] or [
        np.empty((width, 0), np.int64)
    ]
    return arrays[0] if len(arrays) == 1 else np.concatenate(arrays, axis=1)


def hash_to_buckets(keys: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Hash each key to a zero-based bucket index."""
    hashes = keys.astype(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes ^= hashes >> 31
        hashes *= multiplier
    return (hashes >> 32).astype(np.int64) % n_buckets


class SaltedPartitioner(NamedTuple):
    """Hash-partitions keys into blocks, salting each ``hot`` key across ``salts`` consecutive blocks from ``home``."""

    blocks: int
    hot: np.ndarray
    salts: np.ndarray

    def home(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_buckets(keys, self.blocks)

    def parts(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.hot):
            return np.ones_like(keys)
        indices = np.searchsorted(self.hot[:-1], keys)
        return np.where(
            self.hot[indices] == keys, np.minimum(self.salts[indices], self.blocks), 1
        )

    def block(self, keys: np.ndarray, spread_by: np.ndarray) -> np.ndarray:
        return (
            self.home(keys) + hash_to_buckets(spread_by, self.parts(keys))
        ) % self.blocks


def place(keys: DataFrame, n_rows: int) -> SaltedPartitioner:
    """Build a partitioner with task-sized blocks for about ``n_rows`` records. ``keys`` must have a single column."""
    hot_keys = sample_hot_keys(keys, keys.columns)
    hot_key_rows = [] if hot_keys is None else sorted(map(tuple, hot_keys.collect()))
    return SaltedPartitioner(
        task_count(keys.sparkSession, n_rows),
        *np.array(hot_key_rows, np.int64).reshape(-1, 2).T,
    )


def pack_rows(df: DataFrame, route: Route) -> DataFrame:
    """Pack rows of non-null BIGINTs. ``route`` maps the input columns to destination block ids and record columns."""

    def pack_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        block_ids, columns = route(
            np.array(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
        )
        order = np.argsort(columns[0])
        return packet_table(
            build_packets(block_ids[order], 0, columns[:, order])
        ).to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            n_rows += batch.num_rows
            if n_rows >= ROWS_PER_CHUNK:
                yield from pack_chunk(chunk)
                chunk, n_rows = [], 0
        if n_rows:
            yield from pack_chunk(chunk)

    return df.mapInArrow(pack_partition, PACKET_SCHEMA)


def write_bucketed_packets(packets: DataFrame, n_blocks: int, name: str) -> DataFrame:
    """Write packets to a bucketed scratch table, so that grouping them by ``block`` needs no further shuffle."""
    spark = packets.sparkSession
    table_name = f"trisketch_{uuid.uuid4().hex}"
    packets.write.bucketBy(n_blocks, "block").saveAsTable(
        table_name, "parquet", path=scratch_path(spark, name)
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame has already resolved the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def cogroup_packets(
    stored: DataFrame,
    incoming: DataFrame,
    func: Callable[..., pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each block's ``stored`` packets (from ``write_bucketed_packets``) and ``incoming`` packets."""
    return (
        stored.groupBy("block")
        .cogroup(incoming.groupBy("block"))
        .applyInArrow(func, schema)
    )

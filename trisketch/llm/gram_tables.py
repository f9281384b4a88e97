"""Key-value tables that map integer tuples to integers, hash-partitioned on the full key.

Each text block sends one update or lookup per distinct key, and so does every node of the ``Tree`` between the blocks
and the table's shards. This bounds skew: a word or n-gram contributes at most about ``routing.FANOUT`` records to any
node or shard, regardless of its frequency or the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence

from trisketch.llm.corpus import materialize_with_cleanup, materialize_step
from trisketch.llm.packets import (
    pack_records,
    per_row,
    group_by_destination,
    get_num_shards,
    unpack_records,
)
from trisketch.llm.routing import Tree
from trisketch.llm.text import mix64
from trisketch.plans.combine import union_by_name

SHARD_SCHEMA = "shard BIGINT, packet BINARY"
MESSAGE_SCHEMA = "sender BIGINT, node BIGINT, packet BINARY"


def _encode_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each row as one integer, preserving equality and sort order. Only single-column keys may be negative."""
    codes = keys[:, 0]
    for column in keys.T[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + column
    return codes


def _sort_with_indices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted codes and their original indices.

    When a code and its index fit in one integer, sorting them bit-packed is three times as fast.
    """
    index_bits = len(codes).bit_length()
    if codes.view(np.uint64).max(initial=0) >> 63 - index_bits:
        order = np.argsort(codes)
        return codes[order], order
    packed = np.sort(codes << index_bits | np.arange(len(codes)))
    return packed >> index_bits, packed & 2**index_bits - 1


class DictionaryEncodedKeys(NamedTuple):
    """A dictionary-encoded key sequence: ``distinct`` holds the unique keys and ``numbers`` the indices into them."""

    distinct: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> DictionaryEncodedKeys:
        """Dictionary-encode ``rows``, with the distinct keys in ascending order."""
        codes, order = _sort_with_indices(_encode_keys(rows))
        is_first = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
        indices = np.empty_like(order)
        indices[order] = np.cumsum(is_first) - 1
        return cls(rows.take(order[is_first], axis=0), indices)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by distinct key. ``values`` has one row per key in the original sequence."""
        sums = np.zeros((values.shape[1], len(self.distinct)), np.int64)
        for total, column in zip(sums, values.T):
            np.add.at(total, self.numbers, column)
        return sums.T


@dataclass(frozen=True)
class TableLayout:
    """A table's record layout and shard count, with the record operations that run inside tasks."""

    key_width: int
    value_width: int
    shards: int

    def read(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize the ``packet`` column into keys and values."""
        records, _ = unpack_records(rows["packet"], self.key_width + self.value_width)
        return records[:, : self.key_width], records[:, self.key_width :]

    def add_up(self, partial_sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate one node's partial sums by key, returning the sorted distinct keys and their totals."""
        raw_keys, values = self.read(partial_sums)
        keys = DictionaryEncodedKeys.of(raw_keys)
        return keys.distinct, keys.sums(values)

    def answer(self, shard: pa.Table, requests: pa.Table) -> pa.BinaryArray:
        """Look up each request's keys in ``shard`` and return the values in key order, with zeros for missing keys."""
        keys, values = self.read(shard)
        lookup_keys, offsets = unpack_records(requests["packet"], self.key_width)
        stored_codes, lookup_codes = np.split(
            _encode_keys(np.vstack([keys, lookup_keys])), [len(keys)]
        )
        indices = np.searchsorted(stored_codes, lookup_codes)
        indices[np.append(stored_codes, 0)[indices] != lookup_codes] = len(stored_codes)
        return pack_records(
            np.pad(values, ((0, 1), (0, 0))).take(indices, axis=0), offsets
        )


def _build_response(requests: pa.Table, packets: pa.BinaryArray) -> pa.Table:
    return requests.select(["sender", "node"]).append_column("packet", packets)


class MessageRouter:
    """Routes ``MESSAGE_SCHEMA`` rows between ``blocks`` text blocks and a table with ``num_replicas`` replicas per shard.

    The replicas of shard ``s`` are the last-level nodes ``s``, ``s + shards`` and so on. Each serves a subset of the
    shard's keys.
    """

    def __init__(self, layout: TableLayout, blocks: int, num_replicas: int = 1) -> None:
        self.layout = layout
        self.tree = Tree(max(blocks, 1), layout.shards * num_replicas)

    def _route(
        self, keys: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = mix64(hashes + column.astype(np.uint64))
        return group_by_destination(
            hashes % np.uint64(self.tree.shards) // np.uint64(self.tree.span(level))
        )

    def send(self, sender: int, records: np.ndarray, level: int = 1) -> pa.Table:
        """Partition records into messages by their leading key columns.

        Block ids are arbitrary, so blocks are assigned to groups by hash.
        """
        order, shard_ranges, offsets = self._route(
            records[:, : self.layout.key_width], level
        )
        sender_index = (
            int(mix64(np.array([sender], np.uint64))[0]) % self.tree.blocks
            if level == 1
            else sender
        )
        nodes = self.tree.nodes(level, sender_index, shard_ranges)
        packets = pack_records(records.take(order, axis=0), offsets)
        return pa.table(
            {"sender": np.full(len(nodes), sender), "node": nodes, "packet": packets}
        )

    def tally(
        self,
        block_id: int,
        keys: DictionaryEncodedKeys,
        values: np.ndarray | None = None,
    ) -> pa.Table:
        """Pre-aggregate a block's values by key and return them as messages. Without ``values``, count the keys."""
        counts = np.bincount(keys.numbers, minlength=len(keys.distinct))
        records = np.hstack(
            [keys.distinct, counts[:, None] if values is None else keys.sums(values)]
        )
        return self.send(block_id, records.compress(counts > 0, axis=0))

    def combined(self, partial_sums_df: DataFrame, level: int = 1) -> DataFrame:
        """Tree-aggregate the partial sums sent to ``level``, returning the messages that reach the shards."""

        def aggregate_and_forward(messages: pa.Table) -> pa.Table:
            return self.send(
                messages["node"][0].as_py(),
                np.hstack(self.layout.add_up(messages)),
                level + 1,
            )

        if level == self.tree.levels:
            return partial_sums_df
        return self.combined(
            partial_sums_df.groupBy("node").applyInArrow(
                aggregate_and_forward, MESSAGE_SCHEMA
            ),
            level + 1,
        )

    def answered(
        self, requests_df: DataFrame, shards_df: DataFrame, level: int = 1
    ) -> DataFrame:
        """Return a response to each request sent to ``level``, with its values from ``shards_df`` in key order."""

        def look_up_in_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
            return _build_response(requests, self.layout.answer(shard, requests))

        def forward_requests(requests: pa.Table) -> pa.Table:
            keys, _ = unpack_records(requests["packet"], self.layout.key_width)
            return self.send(
                requests["node"][0].as_py(),
                DictionaryEncodedKeys.of(keys).distinct,
                level + 1,
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            keys, offsets = unpack_records(requests["packet"], self.layout.key_width)
            return _build_response(
                requests,
                pack_records(
                    self.align(DictionaryEncodedKeys.of(keys), responses, level + 1),
                    offsets,
                ),
            )

        if level == self.tree.levels:
            replica_nodes = explode(
                sequence("shard", lit(self.tree.shards - 1), lit(self.layout.shards))
            )
            replicas_df = shards_df.select(replica_nodes.alias("node"), "packet")
            return (
                replicas_df.groupBy("node")
                .cogroup(requests_df.groupBy("node"))
                .applyInArrow(look_up_in_shard, MESSAGE_SCHEMA)
            )
        responses_df = self.answered(
            requests_df.groupBy("node").applyInArrow(forward_requests, MESSAGE_SCHEMA),
            shards_df,
            level + 1,
        )
        return (
            requests_df.groupBy("node")
            .cogroup(responses_df.groupBy("sender"))
            .applyInArrow(relay_responses, MESSAGE_SCHEMA)
        )

    def align(
        self, keys: DictionaryEncodedKeys, responses: pa.Table, level: int = 1
    ) -> np.ndarray:
        """Expand this level's responses for the distinct keys into values for the full ``keys`` sequence."""
        positions = np.empty(len(keys.distinct), np.int64)
        positions[self._route(keys.distinct, level)[0]] = np.arange(len(positions))
        return unpack_records(
            responses.sort_by("node")["packet"], self.layout.value_width
        )[0].take(positions[keys.numbers], axis=0)


def get_block_id(rows: pa.Table | pa.RecordBatch) -> int:
    return rows["block"][0].as_py()


@dataclass(frozen=True)
class NGramTable:
    """A materialized table with one ``shard, packet`` row per shard. Records are sorted by key within each shard."""

    frame: DataFrame
    layout: TableLayout

    @classmethod
    def total(
        cls,
        spark: SparkSession,
        build_partial_sums: Callable[[], DataFrame],
        router: MessageRouter,
        transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> NGramTable:
        """Sum the output of ``router.tally`` by key, and store only the result of applying ``transform`` to the sums."""
        layout = router.layout

        def aggregate_shard(messages: pa.Table) -> pa.Table:
            keys, sums = layout.add_up(messages)
            return pa.table(
                {
                    "shard": messages["node"][:1],
                    "packet": pack_records(np.hstack([keys, transform(sums)])),
                }
            )

        def build_shards() -> DataFrame:
            return (
                router.combined(build_partial_sums())
                .groupBy("node")
                .applyInArrow(aggregate_shard, SHARD_SCHEMA)
            )

        output_layout = TableLayout(
            layout.key_width,
            transform(np.empty((0, layout.value_width), np.int64)).shape[1],
            layout.shards,
        )
        return cls(
            materialize_with_cleanup(spark, "gram-table", build_shards).frame,
            output_layout,
        )


def look_up(
    blocks: DataFrame,
    n_blocks: int,
    tables: Sequence[NGramTable],
    expected: float,
    keys_of: Callable[[pa.Table], Iterable[DictionaryEncodedKeys]],
    finish: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up the keys of each row of the materialized ``blocks`` in ``tables``, and call ``finish`` with the values.

    Each row must have a unique ``block``. ``keys_of`` yields a row's keys for each table in order, and ``expected``
    estimates the number of keys per table across all rows. A table's shards are replicated if that load is too high
    for them. Tables are queried sequentially, so only one table's requests use disk space at a time.
    """
    required_shards = get_num_shards(blocks.sparkSession, expected / 2)
    response_dfs = []
    routers = [
        MessageRouter(
            table.layout, n_blocks, math.ceil(required_shards / table.layout.shards)
        )
        for table in tables
    ]

    def build_requests(table_index: int, rows: pa.RecordBatch) -> pa.Table:
        return routers[table_index].send(
            get_block_id(rows), next(islice(keys_of(rows), table_index, None)).distinct
        )

    def process_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        per_table = (
            responses.filter(pc.equal(responses["source"], table_index))
            for table_index in range(len(routers))
        )
        return finish(
            rows, list(map(MessageRouter.align, routers, keys_of(rows), per_table))
        )

    for table_index, table in enumerate(tables):
        response_df = routers[table_index].answered(
            per_row(blocks, partial(build_requests, table_index), MESSAGE_SCHEMA),
            table.frame,
        )
        response_dfs.append(
            materialize_step(
                response_df.withColumn("source", lit(table_index)), "gram-answers"
            ).frame
        )
    return (
        blocks.groupBy("block")
        .cogroup(union_by_name(*response_dfs).groupBy("sender"))
        .applyInArrow(process_responses, schema)
    )

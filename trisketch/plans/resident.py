"""Pre-partitioned rows that can be joined repeatedly to changing per-key values without being reshuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trisketch.plans.blocks import (
    PACKET_SCHEMA,
    build_packets,
    cogroup_packets,
    pack_rows,
    pack,
    packet_table,
    write_bucketed_packets,
    place,
    unpack_records,
    unpack,
)

KEYS, ROWS = range(2)


class PartitionedRows:
    """About ``n_rows`` rows of BIGINTs, partitioned into blocks by their first column.

    The first ``n_keys`` columns are join keys. Each block registers its keys once with their home blocks, so later
    joins shuffle only the values.
    """

    def __init__(self, rows: DataFrame, n_rows: int, n_keys: int) -> None:
        self._columns, self._n_keys = rows.columns, n_keys
        self.placement = placement = place(rows.select(rows.columns[0]), n_rows)

        def encode_block(key: tuple, packets: pa.Table) -> pa.Table:
            columns = unpack_records(packets)
            block_id = key[0].as_py()
            columns = columns[:, np.argsort(columns[0])]
            ids, key_idx = np.unique(columns[:n_keys], return_inverse=True)
            columns[:n_keys] = key_idx.reshape(n_keys, -1)
            return packet_table(
                [(block_id, KEYS, pack([ids])), (block_id, ROWS, pack(columns))]
            )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, data in zip(batch["block"].to_pylist(), batch["data"]):
                    ids = unpack(data.as_py())
                    yield from packet_table(
                        build_packets(placement.home(ids[0]), block_id, ids)
                    ).to_batches()

        packets_df = pack_rows(
            rows,
            lambda columns: (
                placement.block(columns[0], columns[1:].sum(axis=0)),
                columns,
            ),
        )
        encoded_df = (
            packets_df.repartitionById(placement.blocks, "block")
            .groupBy("block")
            .applyInArrow(encode_block, PACKET_SCHEMA)
        )
        self._stored = write_bucketed_packets(
            encoded_df, placement.blocks, "resident-rows"
        )
        # In request and response packets, ``kind`` holds the source block ID.
        requests_df = self._stored.filter(col("kind") == KEYS).mapInArrow(
            build_requests, PACKET_SCHEMA
        )
        self._requests = write_bucketed_packets(
            requests_df.repartitionById(placement.blocks, "block"),
            placement.blocks,
            "requests",
        )

    def rows(self) -> DataFrame:
        """Return the stored rows, clustered by their first key."""
        column_names, n_keys = self._columns, self._n_keys

        def decode_block(stored: pa.Table) -> pa.Table:
            columns = unpack_records(stored, ROWS)
            columns[:n_keys] = unpack_records(stored, KEYS)[0][columns[:n_keys]]
            return pa.table(dict(zip(column_names, columns)))

        return self._stored.groupBy("block").applyInArrow(
            decode_block, ", ".join(f"{name} BIGINT" for name in column_names)
        )

    def join(
        self, values_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func(keys, values, columns)`` to each block. Key columns hold indices into ``keys`` and ``values``.

        ``values_df`` must have two columns, the key and its integer value, with exactly one row for every key.
        """
        placement = self.placement

        def build_responses(
            key: tuple, requests: pa.Table, packets: pa.Table
        ) -> pa.Table:
            records = unpack_records(packets, width=2)
            ids, values = records[:, np.argsort(records[0])]
            results = (
                values[np.searchsorted(ids, unpack(data.as_py()))]
                for data in requests["data"]
            )
            requesters = requests["kind"].to_pylist()
            return packet_table(
                (requester, key[0].as_py(), pack(result, gaps=False))
                for requester, result in zip(requesters, results)
            )

        def apply_to_block(stored: pa.Table, responses: pa.Table) -> pa.Table:
            ids = unpack_records(stored, KEYS)[0]
            payloads = responses.sort_by("kind")["data"].to_pylist()
            values = np.empty_like(ids)
            values[np.argsort(placement.home(ids), kind="stable")] = np.hstack(
                [*map(unpack, payloads)]
            )[0]
            return func(ids, values, unpack_records(stored, ROWS))

        values_df = values_df.select(
            *(col(name).cast("bigint") for name in values_df.columns)
        )
        packets_df = pack_rows(
            values_df, lambda columns: (placement.home(columns[0]), columns)
        )
        return cogroup_packets(
            self._stored,
            cogroup_packets(self._requests, packets_df, build_responses),
            apply_to_block,
            schema,
        )

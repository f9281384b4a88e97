"""Compute corpus-wide occurrence counts for the fingerprints in each block of documents.

Counts are sharded by fingerprint range, with partial aggregation at each ``Tree`` node on the path to a shard.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trisketch.llm.corpus import Corpus
from trisketch.llm.packets import (
    pack_records,
    group_by_destination,
    get_num_shards,
    unpack_records,
)
from trisketch.llm.routing import Tree
from trisketch.llm.text import TextBatch

# Number of bits that identify a fingerprint within its shard. About 1 in 500 fingerprints collides with another.
SLOT_BITS = 28
PACKET_SCHEMA = "asker BIGINT, node BIGINT, packet BINARY"


class Fingerprinted(Protocol):
    fingerprints: np.ndarray


Pieces = TypeVar("Pieces", bound=Fingerprinted)


class AggregationTree(Tree):
    """A tree whose nodes sum counts by hash slot."""

    def ask(
        self, level: int, sender_id: int, slots: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build the request packets that send a block's or node's distinct, ascending ``slots`` to ``level``."""
        range_ids, local_slots = np.divmod(slots, self.span(level) << SLOT_BITS)
        _, range_ids, bounds = group_by_destination(range_ids)
        nodes = self.nodes(level, sender_id, range_ids)
        packets = pack_records(np.column_stack([local_slots, counts]), bounds)
        return pa.table(
            {"asker": np.full(len(nodes), sender_id), "node": nodes, "packet": packets}
        )

    def answer(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return corpus-wide slot counts for each request to ``level``. Counts are in request order, so need no keys."""

        def sum_by_slot(
            node_requests: pa.Table,
        ) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], pa.Table]]:
            records, bounds = unpack_records(node_requests["packet"], 2)
            slots, slot_indices = np.unique(records[:, 0], return_inverse=True)

            def build_responses(totals: np.ndarray) -> pa.Table:
                return node_requests.select(["asker", "node"]).append_column(
                    "packet", pack_records(totals[slot_indices, None], bounds)
                )

            return (
                slots,
                np.bincount(slot_indices, records[:, 1]).astype(np.int64),
                build_responses,
            )

        def respond_with_totals(node_requests: pa.Table) -> pa.Table:
            _, counts, build_responses = sum_by_slot(node_requests)
            return build_responses(counts)

        def forward_requests(node_requests: pa.Table) -> pa.Table:
            (slots, counts, _), node = (
                sum_by_slot(node_requests),
                node_requests["node"][0].as_py(),
            )
            return self.ask(
                level + 1,
                node,
                (self.first_shard(level, node) << SLOT_BITS) + slots,
                counts,
            )

        def forward_responses(node_requests: pa.Table, responses: pa.Table) -> pa.Table:
            return sum_by_slot(node_requests)[2](unpack_totals(responses))

        if level == self.levels:
            return requests.groupBy("node").applyInArrow(
                respond_with_totals, PACKET_SCHEMA
            )
        next_level_responses = self.answer(
            requests.groupBy("node").applyInArrow(forward_requests, PACKET_SCHEMA),
            level + 1,
        )
        return (
            requests.groupBy("node")
            .cogroup(next_level_responses.groupBy("asker"))
            .applyInArrow(forward_responses, PACKET_SCHEMA)
        )


def unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode the counts from all responses to one sender, in slot order."""
    return unpack_records(responses.sort_by("node")["packet"], 1)[0][:, 0]


def with_corpus_counts(
    corpus: Corpus,
    expected_segments: float,
    extract: Callable[[TextBatch], Pieces],
    finalize: Callable[[TextBatch, Pieces, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``finalize`` on each block with its segments and the corpus-wide count of each segment's fingerprint.

    ``extract`` splits a block into segments with uniformly distributed fingerprints, about ``expected_segments``
    across the corpus. Equal fingerprints get equal counts. Hash collisions can overcount but never undercount, so a
    count of 1 guarantees that a segment is unique.

    Each block and intermediate node sends a distinct fingerprint only once, with its partial count, so even the
    most frequent fingerprint contributes at most ``routing.FANOUT`` records to any node.
    """
    tree = AggregationTree(
        corpus.block_count, get_num_shards(corpus.frame.sparkSession, expected_segments)
    )

    def get_slots(segments: Pieces) -> np.ndarray:
        return (segments.fingerprints % np.uint64(tree.shards << SLOT_BITS)).view(
            np.int64
        )

    def build_requests(rows: pa.Table) -> pa.Table:
        block_id = rows["block"][0].as_py()
        return tree.ask(
            1,
            block_id,
            *np.unique(
                get_slots(extract(TextBatch.of_block(rows))), return_counts=True
            ),
        )

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        texts = TextBatch.of_block(rows)
        segments = extract(texts)
        _, slot_indices = np.unique(get_slots(segments), return_inverse=True)
        return finalize(texts, segments, unpack_totals(responses)[slot_indices])

    responses = tree.answer(corpus.blocks().applyInArrow(build_requests, PACKET_SCHEMA))
    return (
        corpus.blocks()
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(finalize_block, schema)
    )

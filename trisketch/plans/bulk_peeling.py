"""Compute the same levels as ``peeling`` for tables with too many updates to broadcast.

Each group is stored once per member, in blocks that are never reshuffled or rewritten. In each pass, a block lowers
its members' levels to the h-index of their groups' levels, and notifies the blocks that share a group when that group's
level decreases. Only those updates and the compressed levels are shuffled. A member with very many groups is salted
across several blocks, which exchange their partial group counts per level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    sort_array,
)

from trisketch.functions.stats import total
from trisketch.plans.blocks import (
    PACKET_SCHEMA,
    Packet,
    SaltedPartitioner,
    build_packets,
    cogroup_packets,
    pack_rows,
    pack,
    packet_table,
    write_bucketed_packets,
    place,
    unpack_records,
    run_starts,
)
from trisketch.plans.combine import outer_join_on_keys
from trisketch.plans.peeling import group_levels
from trisketch.plans.scratch import ScratchTable, WriteResult, materialize

# Up to this many groups, ``peeling`` can broadcast nearly all of its updates.
BULK_GROUPS = 500_000
# Convergence has stalled if the number of level decreases has not halved within this many passes.
STALL_PASSES = 8
# Switching all groups to ``peeling`` and its optimizations shuffles about as many bytes as this many passes.
HANDOVER_PASSES = 128

MEMBERS, FILED, LEVELS, SHORTFALLS, NOTICES, TALLIES = range(6)


def member_levels(
    groups: WriteResult, member_cols: Sequence[str], only: int | None = None
) -> DataFrame:
    """Return ``member, level, n_groups`` for members above level 0. ``n_groups`` counts their groups above level 0.

    If ``only`` is set, every level is either that value or 0. Iterates until convergence.
    """
    if groups.rows <= BULK_GROUPS:
        return _aggregate_by_member(
            group_levels(groups.frame, member_cols, only), member_cols
        )
    peeling = _BulkPeeling(groups, member_cols, only)
    while not peeling.is_done():
        peeling.lower_levels()
        if (
            peeling.has_stalled()
            and len(peeling.falls) >= HANDOVER_PASSES * peeling.unsettled_share()
        ):
            remaining_groups, known_levels = peeling.unsettled()
            remaining_levels = _aggregate_by_member(
                group_levels(remaining_groups, member_cols, only, known_levels),
                member_cols,
            )
            return outer_join_on_keys(
                ["member"],
                peeling.levels().filter(col("level") > peeling.ceiling),
                remaining_levels,
            )
    return peeling.levels()


def _aggregate_by_member(levels: DataFrame, member_cols: Sequence[str]) -> DataFrame:
    exploded = levels.select(explode(array(*member_cols)).alias("member"), "level")
    return exploded.groupBy("member").agg(
        F.max("level").alias("level"), F.count("*").alias("n_groups")
    )


class _Block:
    """State of one block: member ``ids`` and ``levels``, and the group level (``reached``) of each membership.

    A membership is a ``group, owner`` pair, where ``owner`` is an index into ``ids``.
    """

    def __init__(self, stored: pa.Table, incoming: pa.Table, max_level: int) -> None:
        self.ids = unpack_records(stored, MEMBERS)[0]
        self.top = max_level
        self.tallies = unpack_records(incoming, TALLIES, 3)
        self.group, self.owner, *self.partners = unpack_records(stored, FILED, 3)
        self.starts = run_starts(self.group)
        self.levels = unpack_records(incoming, LEVELS)[0]
        level_deltas = unpack_records(incoming, SHORTFALLS)[0]
        if not len(self.levels):
            self.levels = np.full(len(self.ids), max_level)
            level_deltas = 0
        membership_levels = self.levels[self.owner] - level_deltas
        updated_groups, updated_levels = unpack_records(incoming, NOTICES, 2)
        np.minimum.at(
            membership_levels,
            np.searchsorted(self.group, updated_groups),
            updated_levels,
        )
        self.reached = np.repeat(
            np.minimum.reduceat(membership_levels, self.starts),
            np.diff(self.starts, append=len(membership_levels)),
        )

    def count(self, membership_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner[membership_mask], minlength=len(self.ids))

    def tally(self, member_mask: np.ndarray) -> np.ndarray:
        """Count the groups of the selected members by level, returning ``owner, level, count``."""
        membership_mask = member_mask[self.owner]
        keys, counts = np.unique(
            self.owner[membership_mask] * (self.top + 1)
            + self.reached[membership_mask],
            return_counts=True,
        )
        return np.array([*np.divmod(keys, self.top + 1), counts])

    def h_index(self, is_salted: np.ndarray) -> np.ndarray:
        """Return each member's level, capped at the h-index of its groups' levels."""
        received_counts = self.tallies[:, np.isin(self.tallies[0], self.ids[is_salted])]
        received_counts[0] = np.searchsorted(self.ids, received_counts[0])
        lacks_support = (
            self.count(self.reached >= self.levels[self.owner]) < self.levels
        )
        level_counts = np.concatenate(
            [self.tally(lacks_support & ~is_salted), received_counts], axis=1
        )
        owner, level, count = level_counts[
            :, np.lexsort((-level_counts[1], level_counts[0]))
        ]
        starts = run_starts(owner)
        running_count = np.cumsum(count)
        running_count -= np.repeat(
            (running_count - count)[starts], np.diff(starts, append=len(owner))
        )
        levels = self.levels.copy()
        levels[owner[starts]] = np.maximum.reduceat(
            np.minimum(level, running_count), starts
        )
        return levels

    def lower(
        self, number: int, levels: np.ndarray, partitioner: SaltedPartitioner
    ) -> Iterator[Packet]:
        """Apply the new levels and yield the packets for the next pass. ``number`` is this block's id."""
        self.levels, owner_levels = levels, levels[self.owner]
        decreased = np.flatnonzero(owner_levels < self.reached)
        self.reached[decreased] = owner_levels[decreased]
        yield number, LEVELS, pack([levels], gaps=False)
        yield number, SHORTFALLS, pack([owner_levels - self.reached], gaps=False)
        destinations = np.array(
            [block_ids[decreased] for block_ids in self.partners]
        ).ravel("F")
        yield from build_packets(
            destinations,
            NOTICES,
            np.repeat(
                [self.group[decreased], owner_levels[decreased]], len(self.partners), 1
            ),
        )

        level_counts = self.tally(partitioner.parts(self.ids) > 1)
        level_counts[0] = self.ids[level_counts[0]]
        n_salts = partitioner.parts(level_counts[0])
        replicated = np.repeat(level_counts, n_salts, axis=1)
        salt = np.arange(n_salts.sum()) - np.repeat(
            np.cumsum(n_salts) - n_salts, n_salts
        )
        yield from build_packets(
            (partitioner.home(replicated[0]) + salt) % partitioner.blocks,
            TALLIES,
            replicated,
        )


class _BulkPeeling:
    """Driver-side state: ``stored`` blocks, packets ``sent`` by the last pass, and decreases per pass (``falls``)."""

    def __init__(
        self, groups: WriteResult, member_cols: Sequence[str], only: int | None
    ) -> None:
        self.members = member_cols
        self.only = only
        self.top = only or groups.rows
        self.n_filed = groups.rows * len(member_cols)
        group_size = len(member_cols)
        self.placement = partitioner = place(
            groups.frame.select(explode(array(*member_cols))), self.n_filed
        )

        def route_memberships(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            group_ids = np.tile(columns[0], group_size)
            member_ids = columns[1:].ravel()
            block_ids = partitioner.block(member_ids, group_ids)
            return block_ids, np.array(
                [
                    group_ids,
                    member_ids,
                    *(
                        np.roll(block_ids, i * columns.shape[1])
                        for i in range(1, group_size)
                    ),
                ]
            )

        def build_block(key: tuple, packets: pa.Table) -> pa.Table:
            memberships = unpack_records(packets)
            block_id = key[0].as_py()
            memberships = memberships[:, np.lexsort(memberships[1::-1])]
            member_ids, memberships[1] = np.unique(memberships[1], return_inverse=True)
            return packet_table(
                [
                    (block_id, MEMBERS, pack([member_ids])),
                    (block_id, FILED, pack(memberships)),
                ]
            )

        packets = pack_rows(
            groups.frame.select(
                monotonically_increasing_id().alias("id"), *member_cols
            ),
            route_memberships,
        )
        blocks = (
            packets.repartitionById(partitioner.blocks, "block")
            .groupBy("block")
            .applyInArrow(build_block, PACKET_SCHEMA)
        )
        self.stored = write_bucketed_packets(blocks, partitioner.blocks, "filed-groups")
        self.sent = blocks.sparkSession.createDataFrame(packet_table([]))
        # The first pass depends only on the stored blocks, so its output does not need to be materialized.
        self.sent, self.written = self._pass(), None
        self.falls, self.highest = [], []

    @property
    def ceiling(self) -> int:
        """The level above which members have converged. Salted members see a decrease one pass after the others."""
        return max(self.highest[-2:]) if len(self.highest) > 1 else self.top

    def is_done(self) -> bool:
        return self.falls[-2:] == [0, 0]

    def has_stalled(self) -> bool:
        return (
            len(self.falls) % STALL_PASSES == 0
            and 2 * self.falls[-1] > self.falls[-STALL_PASSES]
        )

    def lower_levels(self) -> None:
        checkpoint = ScratchTable.write(
            self._pass(), "levels", falls=total("falls"), highest=F.max("highest")
        )
        if self.written:
            self.written.discard()
        self.sent, self.written = checkpoint.frame, checkpoint
        self.falls.append(checkpoint.metrics["falls"])
        self.highest.append(checkpoint.metrics["highest"])

    def levels(self) -> DataFrame:
        def extract_levels(_: int, block: _Block) -> pa.Table:
            return pa.table(
                {
                    "member": block.ids,
                    "level": block.levels,
                    "n": block.count(block.reached > 0),
                }
            )

        partial_levels = self._each_block(
            extract_levels, "member BIGINT, level BIGINT, n BIGINT"
        ).filter("level > 0")
        by_member = partial_levels.repartition(self.placement.blocks, "member").groupBy(
            "member"
        )
        return by_member.agg(
            F.max("level").alias("level"), F.sum("n").alias("n_groups")
        )

    def unsettled_share(self) -> float:
        ceiling = self.ceiling

        def count_unconverged(_: int, block: _Block) -> pa.Table:
            return pa.table(
                {
                    "n": [
                        np.count_nonzero(
                            (block.reached > 0) & (block.reached <= ceiling)
                        )
                    ]
                }
            )

        return (
            self._each_block(count_unconverged, "n BIGINT").agg(total("n")).first()[0]
            / self.n_filed
        )

    def unsettled(self) -> tuple[DataFrame, DataFrame]:
        """Return the unconverged groups (materialized) and their members' current levels, for ``group_levels``."""
        ceiling = self.ceiling

        def extract_unconverged(_: int, block: _Block) -> pa.Table:
            memberships = pa.table(
                {
                    "id": block.group,
                    "member": block.ids[block.owner],
                    "level": block.levels[block.owner],
                }
            )
            return memberships.filter((block.reached > 0) & (block.reached <= ceiling))

        memberships = materialize(
            self._each_block(
                extract_unconverged, "id BIGINT, member BIGINT, level BIGINT"
            ),
            "unsettled",
        )
        groups = memberships.groupBy("id").agg(
            sort_array(collect_list("member")).alias("ids")
        )
        groups = groups.select(
            *(col("ids")[i].alias(name) for i, name in enumerate(self.members))
        )
        known_levels = (
            memberships.drop("id")
            .distinct()
            .selectExpr("*", f"if(level <= {ceiling}, level, NULL) AS previous")
        )
        return materialize(groups, "groups"), known_levels

    def _each_block(
        self, work: Callable[[int, _Block], pa.Table], schema: str
    ) -> DataFrame:
        max_level = self.top

        def process_block(key: tuple, stored: pa.Table, incoming: pa.Table) -> pa.Table:
            return work(key[0].as_py(), _Block(stored, incoming, max_level))

        return cogroup_packets(self.stored, self.sent, process_block, schema)

    def _pass(self) -> DataFrame:
        """Return the packets produced by the next pass.

        Each block's first packet also holds its metrics: ``falls``, the number of members whose level decreased,
        and ``highest``, the maximum previous level among them.
        """
        only, partitioner = self.only, self.placement

        def update_block(block_id: int, block: _Block) -> pa.Table:
            levels = block.h_index(partitioner.parts(block.ids) > 1)
            levels[levels < (only or 0)] = 0
            previous_levels = block.levels[levels < block.levels]
            packets = packet_table(block.lower(block_id, levels, partitioner))
            for name, value in {
                "falls": len(previous_levels),
                "highest": previous_levels.max(initial=0),
            }.items():
                packets = packets.append_column(
                    name, pa.array([value] + [0] * (len(packets) - 1), pa.int64())
                )
            return packets

        return self._each_block(
            update_block, f"{PACKET_SCHEMA}, falls BIGINT, highest BIGINT"
        )

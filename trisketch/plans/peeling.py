"""Core decomposition of small fixed-size groups: edges over their vertices, or triangles over their edges.

A member's level is the largest ``k`` such that it belongs to ``k`` groups of level ``k`` or higher, and a group's
level is the minimum level of its members. Each member starts at its group count and iteratively lowers its
level toward the h-index of its groups' levels, so all levels converge simultaneously (Sariyüce,
Seshadhri and Pinar, "Local algorithms for hierarchical dense subgraph discovery", 2018).

Each iteration processes only the groups of members whose level just decreased. Those members are recounted. All others
update their support (the number of their groups at or above their level) incrementally by subtracting the groups they
lost, and are lowered when too few remain. Only changed values are written, to a change log that is merged with the
stored groups on read. The groups are rewritten only when the log grows too large. Changes only propagate downward,
so at that point groups above the highest changed level are final and are excluded from later iterations.

When decreases cascade sequentially, as along a chain, each iteration advances only one step. Once convergence stalls,
two optimizations speed up such cascades. Both only apply decreases that are inevitable, so neither affects the result:

- Connected members with no surplus support are lowered together. This handles a chain of any length at once, at the
  logarithmic cost of computing connected components.
- Neighboring members are partitioned with their groups into fixed-size blocks, which a cascade crosses in one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr

from trisketch.functions.stats import total
from trisketch.plans.combine import count_by, union_by_name
from trisketch.plans.components import connected_components, locality_order
from trisketch.plans.prefix import add_row_index, running_totals
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.skew import (
    fits_broadcast,
    hot_keys,
    is_hot_key,
    lookup_join,
    with_group_stats,
)

# Thresholds, relative to a member's level, at which its groups are counted. Counts allow map-side aggregation
# and need few extra iterations, whereas an exact h-index would require sorting all of a hub's groups.
PROBED_LEVELS = (
    "own",
    "own - 1",
    "own - 2",
    "own - 3",
    "own * 3 div 4",
    "own div 2",
    "own div 4",
    "floor(sqrt(own))",
)
# Rewrite the groups once the ratio of groups to logged changes drops to this value.
GROUPS_PER_CHANGE = 4
# Tiered compaction fan-out: this many log tables are merged into one table in the next tier.
LOG_FANOUT = 8
# First iteration at which the cascade optimizations may run, and the backoff multiplier after each run.
# They run only if the number of changes has not halved over the recent iterations.
REGROUPING_BASE = 8
GROUPS_PER_BLOCK = 250_000
# A member is fragile, and is assigned to a block, if at most this many times its level of its groups reach half its level.
FRAGILE_GROUPS_PER_LEVEL = 6

FALL = "member BIGINT, level BIGINT, previous BIGINT"


def group_levels(
    groups: DataFrame,
    members: Sequence[str],
    only: int | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``*members, level`` for the rows of the materialized table ``groups``, iterating until convergence.

    If ``only`` is set, return just the groups that reach that level, which takes fewer iterations. ``known`` provides
    ``member, level, previous`` to resume from: ``previous`` equals the level if it can still decrease, otherwise null.
    """
    state = _PeelingState(groups, members, only, known)
    change_counts = []
    next_regrouping = REGROUPING_BASE
    while not change_counts or change_counts[-1]:
        if (
            regroup := len(change_counts) + 1 >= next_regrouping
            and 2 * change_counts[-1] > change_counts[1 - REGROUPING_BASE]
        ):
            next_regrouping = (len(change_counts) + 1) * REGROUPING_BASE
        change_counts.append(state.lower_levels(regroup))
    return state.levels().filter("level > 0")


class _ChangeLog:
    """Member updates since the groups were last written, stored as one narrow table per ``step``.

    Each row has a member's ``level`` and either its ``previous`` level, if it decreased, or its new ``support``.
    """

    def __init__(self) -> None:
        self._tiers: list[list[ScratchTable]] = []

    @property
    def rows(self) -> int:
        return sum(table.rows for tier in self._tiers for table in tier)

    def append(self, table: ScratchTable, tier: int = 0) -> None:
        if tier == len(self._tiers):
            self._tiers.append([])
        if len(tier_tables := self._tiers[tier]) == LOG_FANOUT:
            self._tiers[tier] = []
            self.append(
                ScratchTable.write(
                    ScratchTable.together(tier_tables).coalesce(1), "levels"
                ),
                tier + 1,
            )
            for compacted in tier_tables:
                compacted.discard()
        self._tiers[tier].append(table)

    def read(self, step: int) -> DataFrame:
        """Return the latest ``member, level, support, previous``. ``previous`` is null unless lowered in ``step``."""
        changes_df = ScratchTable.together(
            [table for tier in self._tiers for table in tier]
        )
        if fits_broadcast(self.rows):
            changes_df = changes_df.coalesce(1)
        # Compare the step as a string so it is not inlined by codegen and all iterations reuse the generated code.
        previous = expr(f"max(if(step = '{step}', previous, NULL)) AS previous")
        support = expr(
            "max_by(support, if(support IS NULL, NULL, int(step))) AS support"
        )
        return changes_df.groupBy("member").agg(
            expr("min(level) AS level"), support, previous
        )

    def clear(self) -> None:
        while self._tiers:
            for table in self._tiers.pop():
                table.discard()


class _PeelingState:
    """The unconverged ``groups`` with per-member state columns, and the ``log`` of changes since they were written.

    The state columns are ``level_<member>``, ``support_<member>`` and ``previous_<member>`` (set if just lowered).
    """

    def __init__(
        self,
        groups: DataFrame,
        members: Sequence[str],
        only: int | None,
        known: DataFrame | None,
    ) -> None:
        self.spark = groups.sparkSession
        self.members = members
        self.only = only
        self.weakest = f"least({self._each('level_{0}')})"
        self.weakest_before = (
            f"least({self._each('coalesce(previous_{0}, level_{0})')})"
        )
        self.is_disturbed = self._each("previous_{0} IS NOT NULL", " OR ")
        state_columns = (
            f"{prefix}_{name}"
            for prefix in ("level", "support", "previous")
            for name in members
        )
        self.groups = groups.selectExpr(
            *members, *(f"bigint(NULL) AS {column}" for column in state_columns)
        )
        self.log = _ChangeLog()
        self.step = 0
        self.settled = []
        self.stored: ScratchTable | None = None
        self.blocks: ScratchTable | None = None

        # Initially, treat every member as just lowered to its starting level.
        counts_df = count_by(
            groups.select(explode(array(*members)).alias("member")),
            ["member"],
            "support",
        )
        initial_levels = dict.fromkeys(
            ["level", "previous"], expr(self._limited("support"))
        )
        counts_df = (
            counts_df.withColumns(initial_levels)
            if known is None
            else counts_df.join(known.hint("merge"), "member")
        )
        initial = self._record(counts_df, votes=total("support"), most=F.max("support"))
        # Only members at or below the ceiling still have all their groups in the working set.
        self.n_groups, self.ceiling = (
            initial.metrics["votes"] // len(members),
            self.highest,
        )
        self.hot = (
            hot_keys(initial.frame, ["member"], col("support"))
            if is_hot_key(initial.metrics["most"])
            else None
        )

    def levels(self) -> DataFrame:
        return union_by_name(*self.settled, self._current(self.groups)).selectExpr(
            *self.members, f"{self.weakest} AS level"
        )

    def lower_levels(self, regroup: bool) -> int:
        """Run one iteration and return the number of level decreases."""
        if (
            regroup
            or not fits_broadcast(self.log.rows)
            or self.log.rows * GROUPS_PER_CHANGE >= self.n_groups
        ):
            self._rewrite()
        if regroup:
            self.blocks = self._replace(
                self.blocks, ScratchTable.outcome(self.spark, "blocks", self._in_blocks)
            )
        change_dfs = [self._count(self._disturbed_votes())]
        if regroup:
            change_dfs.append(
                ScratchTable.outcome(
                    self.spark, "fallen-chains", self._fallen_chains
                ).frame
            )
        if self.blocks:
            change_dfs.append(self._cascades())
        return self._record(
            union_by_name(*change_dfs), falls=count("previous")
        ).metrics["falls"]

    def _each(self, template: str, separator: str = ", ") -> str:
        return separator.join(map(template.format, self.members))

    def _limited(self, level: str) -> str:
        return (
            level
            if self.only is None
            else f"if({level} >= {self.only}, {self.only}L, 0L)"
        )

    def _record(self, changes_df: DataFrame, **metrics: Column) -> ScratchTable:
        self.step += 1
        step_df = changes_df.selectExpr(
            "member", "level", "support", "previous", f"'{self.step}' AS step"
        )
        step_table = ScratchTable.write(
            step_df, "levels", highest=F.max("previous"), **metrics
        )
        self.highest = step_table.metrics["highest"] or 0
        self.log.append(step_table)
        return step_table

    @staticmethod
    def _replace(old: ScratchTable | None, new: ScratchTable) -> ScratchTable:
        if old:
            old.discard()
        return new

    def _join_members(
        self, groups: DataFrame, table: DataFrame, rows: int
    ) -> DataFrame:
        """Left-join ``table`` (one row per ``member``) on each member, adding columns as ``new_<column>_<member>``."""
        for name in self.members:
            renamed_df = table.toDF(
                name, *(f"new_{column}_{name}" for column in table.columns[1:])
            )
            groups = lookup_join(
                groups, renamed_df, [name], rows, "left", lambda: self.hot
            )
        return groups

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Apply the change log to stored groups and return their state as of the latest step."""
        if not self.log.rows:
            return stored_df

        def build_merge_expr(column: str) -> str:
            if column.startswith(("level_", "support_")):
                return f"coalesce(new_{column}, {column}) AS {column}"
            return (
                f"new_{column} AS {column}"
                if column.startswith("previous_")
                else column
            )

        joined_df = self._join_members(
            stored_df, self.log.read(self.step), self.log.rows
        )
        return joined_df.selectExpr(*map(build_merge_expr, stored_df.columns))

    def _rewrite(self) -> None:
        """Compact the log into the stored tables. Level-0 groups are kept until subtracted from their members' support."""
        groups = self._current(self.groups).filter(f"{self.weakest_before} > 0")
        is_final = expr(f"{self.weakest} > {self.highest}")
        self.stored = self._replace(
            self.stored,
            ScratchTable.write(groups, "groups", settled=count_if(is_final)),
        )
        if self.stored.metrics["settled"]:
            self.settled.append(
                materialize(self.stored.frame.filter(is_final), "settled")
            )
        self.groups, self.n_groups, self.ceiling = (
            self.stored.frame.filter(~is_final),
            self.stored.rows,
            self.highest,
        )
        if self.blocks:
            self.blocks = self._replace(
                self.blocks,
                ScratchTable.write(self._current(self.blocks.frame), "blocks"),
            )
        self.log.clear()

    def _votes(self, groups: DataFrame, *keep: str) -> DataFrame:
        """Explode groups to one row per ``member``, with its level (``own``) and the group's level (``weakest``)."""
        explode_expr = (
            f"inline(array({self._each('struct({0} AS member, level_{0} AS own)')}))"
        )
        return groups.selectExpr(explode_expr, f"{self.weakest} AS weakest", *keep)

    def _disturbed_votes(self) -> DataFrame:
        """Return, in one scan, all group memberships of just-lowered members and those that other members lost."""
        struct_fields = "{0} AS member, level_{0} AS own, support_{0} AS known, previous_{0} IS NOT NULL AS has_fallen"
        explode_expr = f"inline(array({self._each(f'struct({struct_fields})')}))"
        affected_df = self._current(self.groups).filter(self.is_disturbed)
        votes = affected_df.selectExpr(
            explode_expr,
            f"{self.weakest} AS weakest",
            f"{self.weakest_before} AS before",
        )
        return votes.filter(
            f"own > 0 AND own <= {self.ceiling} AND (has_fallen OR weakest < own AND own <= before)"
        )

    def _count(self, votes: DataFrame) -> DataFrame:
        """Aggregate ``votes`` into level and support updates.

        If ``c`` of a member's groups reach level ``t``, its level is either below ``t`` or at most ``c``.
        """
        thresholds = PROBED_LEVELS if self.only is None else PROBED_LEVELS[:1]
        bounds = ", ".join(
            f"greatest({level} - 1, count_if(weakest >= {level}))"
            for level in thresholds
        )
        upper_bound = f"if(has_fallen, least(own, {bounds}), if(known - count(*) < own, own - 1, own))"
        counts_df = votes.groupBy("member", "own", "known", "has_fallen").agg(
            expr(f"{self._limited(upper_bound)} AS level"),
            expr(
                "if(has_fallen, count_if(weakest >= own), known - count(*)) AS support"
            ),
        )
        return counts_df.filter("level < own OR support <> known").selectExpr(
            "member",
            "level",
            "if(level = own, support, NULL) AS support",
            "nullif(own, level) AS previous",
        )

    def _links(self, candidates: ScratchTable) -> DataFrame:
        """Return ``x, y`` edges between ``candidates`` that share the minimum level within a group."""
        joined_df = self._join_members(
            self.groups, candidates.frame.select("member", "own"), candidates.rows
        )
        min_members_df = joined_df.selectExpr(
            f"array({self._each(f'if(new_own_{{0}} = {self.weakest}, {{0}}, NULL)')}) AS ids"
        )
        return min_members_df.selectExpr(
            "array_min(ids) AS x", "explode(ids) AS y"
        ).filter("x <> y")

    def _supports(self, level: str) -> DataFrame:
        """Return ``member, own, support``, where ``support`` counts the member's groups at or above ``level``."""
        support = expr(f"count_if(weakest >= {level}) AS support")
        return (
            self._votes(self.groups)
            .filter(f"own <= {self.highest}")
            .groupBy("member", "own")
            .agg(support)
        )

    def _fallen_chains(self) -> DataFrame:
        """Return level decreases for members with no surplus support connected to one with insufficient support."""
        tight_members = ScratchTable.write(
            self._supports("own").filter("support <= own"), "tight-members"
        )
        components_df = connected_components(
            self._links(tight_members)
        ).withColumnRenamed("node", "member")
        chains_df = materialize(
            tight_members.frame.join(components_df, "member"), "chains"
        )
        lowered_df = with_group_stats(
            chains_df, ["component"], expr("max(support < own) AS falls")
        ).filter("falls")
        return lowered_df.selectExpr(
            "member", f"{self._limited('own - 1')} AS level", "own AS previous"
        )

    def _in_blocks(self) -> DataFrame:
        """Assign fragile members to blocks. Returns ``block, member, floor`` with each group at or above ``floor``."""
        floor = "(own + 1) div 2"
        fragile = ScratchTable.write(
            self._supports(floor).filter(
                f"support <= {FRAGILE_GROUPS_PER_LEVEL} * own"
            ),
            "fragile",
        )
        positions_df = locality_order(self._links(fragile)).withColumnRenamed(
            "node", "member"
        )
        positioned = ScratchTable.write(
            fragile.frame.join(positions_df, "member"), "placed"
        )
        indexed_df = add_row_index(positioned, [col("position"), col("member")], "i")
        cumulative_df = running_totals(
            ScratchTable.write(indexed_df.drop("position"), "ordered"),
            {"filled": "support"},
            ["i"],
        )
        assignments_df = cumulative_df.selectExpr(
            "member", f"filled div {GROUPS_PER_BLOCK * len(self.members)} AS block"
        )
        groups = self.groups.drop(*map("support_{}".format, self.members))
        votes = (
            self._votes(groups, "*")
            .withColumn("floor", expr(floor))
            .filter("weakest >= floor")
        )
        return lookup_join(
            votes, assignments_df, ["member"], fragile.rows, "inner", lambda: self.hot
        ).drop("own", "weakest")

    def _cascades(self) -> DataFrame:
        """Return the cascading level decreases within each block that contains a just-lowered member."""
        member_columns, only = self.members, self.only

        def propagate_decreases(block: pa.Table) -> pa.Table:
            block = block.sort_by("member")
            ids, first_idx, groups = np.unique(
                [block[name] for name in member_columns],
                return_index=True,
                return_inverse=True,
            )
            old_levels = np.array(
                [block[f"level_{name}"] for name in member_columns]
            ).ravel()[first_idx]
            groups = groups.reshape(len(member_columns), -1).T
            owners = np.searchsorted(ids, block["member"])
            offsets = np.searchsorted(owners, np.arange(len(ids) + 1))
            floors = block["floor"].to_pylist()
            support = np.bincount(
                owners, old_levels[groups].min(axis=1) >= old_levels[owners], len(ids)
            )
            levels = old_levels.tolist()
            worklist = set(np.flatnonzero(support < old_levels).tolist())
            while worklist:
                member = worklist.pop()
                if member_groups := groups[
                    offsets[member] : offsets[member + 1]
                ].tolist():
                    sorted_levels = sorted(
                        (min([levels[i] for i in group]) for group in member_groups),
                        reverse=True,
                    )
                    upper_bound = max(
                        sum(level > rank for rank, level in enumerate(sorted_levels)),
                        floors[offsets[member]] - 1,
                    )
                    if upper_bound < levels[member]:
                        levels[member] = upper_bound if only is None else 0
                        worklist.update(
                            i
                            for group in member_groups
                            for i in group
                            if levels[i] > levels[member]
                        )
            lowered = np.flatnonzero(levels < old_levels)
            return pa.table(
                {
                    "member": ids[lowered],
                    "level": np.array(levels)[lowered],
                    "previous": old_levels[lowered],
                }
            )

        blocks_df = self._current(self.blocks.frame)
        if self.log.rows:
            affected_df = blocks_df.filter(self.is_disturbed).select("block").distinct()
            blocks_df = lookup_join(
                blocks_df,
                affected_df,
                ["block"],
                self.blocks.rows // GROUPS_PER_BLOCK + 1,
                "left_semi",
            )
        return (
            blocks_df.select(*self.blocks.frame.columns)
            .groupBy("block")
            .applyInArrow(propagate_decreases, FALL)
        )

"""Merge-on-read Parquet tables with atomic commits.

A commit writes its changes to a new directory, ``<root>/commits/<first>-<last>-<id>/<table>``, and then creates a
marker file. Readers see only directories with a marker and merge their rows with a Spark aggregation.
Files are never overwritten or renamed, so on any file system a job can fail at any point and leave all
of its tables readable and mutually consistent. Each root supports only one writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank

from trisketch.plans.combine import add_up
from trisketch.plans.scratch import WriteResult, write_observed
from trisketch.sources.files import Files, join_path

MARKER = "_COMMITTED"
VERSION = "_version"
# Tiered compaction keeps reads fast: every 16 commits are merged into one, then every 16 of those, and so on.
COMPACTION_FANOUT = 16
# Retain superseded directories this long so that in-flight reads can finish.
RETENTION_SECONDS = 3600
# Predicate pushdown on a sorted table skips whole Parquet pages, so smaller pages improve data skipping.
SMALL_PAGES = {"parquet.page.row.count.limit": "1024"}

MergeFunction = Callable[[DataFrame], DataFrame]


def appended(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


def sum_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that sums each key's values across commits."""
    return lambda rows: add_up(keys, rows.drop(VERSION))


def latest_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps only the latest version of each key's rows (upsert semantics)."""

    def keep_latest(rows: DataFrame) -> DataFrame:
        version_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(VERSION)))
        return rows.withColumn("_age", version_rank).filter(col("_age") == 1)

    return keep_latest


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its schema, and the function (``fold``) that merges rows across commits.

    If ``ordered_by`` is set, files are sorted by that column so that filters on it skip most non-matching data.
    """

    name: str
    columns: Mapping[str, str]
    fold: MergeFunction = appended
    ordered_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def read(
        self, spark: SparkSession, folders: Sequence[str], folded: bool = True
    ) -> DataFrame:
        """Read the table from the given commit directories."""
        if not folders:
            return self.conform(
                spark.range(0).selectExpr(*(f"NULL AS {name}" for name in self.columns))
            ).limit(0)
        paths = (join_path(folder, self.name) for folder in folders)
        df = spark.read.schema(f"{self.schema}, {VERSION} BIGINT").parquet(*paths)
        return (self.fold(df) if folded and len(folders) > 1 else df).select(
            *self.columns
        )


@dataclass(frozen=True)
class Commit:
    """A directory containing the changes for versions ``first`` through ``last``."""

    folder: str
    first: int
    last: int

    def write(
        self, table: Table, changes_df: DataFrame, **metrics: Column
    ) -> WriteResult:
        """Write this commit's changes to a table and return them as read back. The changes must already be merged."""
        versioned_df = table.conform(changes_df).selectExpr(
            "*", f"{self.last}L AS {VERSION}"
        )
        options = None
        if table.ordered_by:
            versioned_df = versioned_df.sortWithinPartitions(table.ordered_by)
            options = SMALL_PAGES
        n_rows, observed_metrics = write_observed(
            versioned_df, join_path(self.folder, table.name), options, **metrics
        )
        return WriteResult(
            table.read(changes_df.sparkSession, [self.folder]), n_rows, observed_metrics
        )


def _get_next_version(commits: Iterable[Commit]) -> int:
    return max((commit.last + 1 for commit in commits), default=0)


class TableSet:
    """A group of tables under one root that are committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[Table],
        retention: float = RETENTION_SECONDS,
        keeps_base: bool = False,
    ) -> None:
        """``retention`` is how long, in seconds, a read can safely run alongside new commits.

        ``keeps_base`` excludes the oldest commit from automatic compaction. Use it when that commit is much larger
        than the others.
        """
        self.spark = spark
        self.root = str(root)
        self.tables = tuple(tables)
        self._files = Files(spark)
        self._retention = retention
        self._keeps_base = keeps_base
        self._own_folders: set[str] = set()
        self._superseded_at: dict[str, float] = {}
        self._live: dict[Commit, set[str]] = {}

    def _all_commits(self) -> list[Commit]:
        names = (
            path.rpartition("/")[2] for path in self._files.glob(self.root, "commits/*")
        )
        return [
            Commit(
                join_path(self.root, "commits", name), *map(int, name.split("-")[:2])
            )
            for name in names
        ]

    def _live_commits(self) -> dict[Commit, set[str]]:
        """Return the completed commits that are not superseded, oldest first, mapped to the tables they wrote."""
        live_commits, covered_version = {}, -1
        for commit in sorted(
            self._all_commits(),
            key=lambda commit: (commit.first, -commit.last, commit.folder),
        ):
            if commit.first > covered_version:
                # Completed commits are immutable, so their directory listings can be cached.
                listing = self._live.get(commit) or self._files.glob(commit.folder, "*")
                if MARKER in (
                    entry_names := {path.rpartition("/")[2] for path in listing}
                ):
                    live_commits[commit], covered_version = entry_names, commit.last
        self._live = live_commits
        return live_commits

    @property
    def next_version(self) -> int:
        """The last committed version plus one, or 0 before the first commit."""
        return _get_next_version(self._live_commits())

    def read(self, table: Table, folded: bool = True) -> DataFrame:
        """Read the table as of the latest commit. With ``folded=False``, rows are not merged across commits."""
        return self.read_together(table, folded=folded)[0]

    def read_together(self, *tables: Table, folded: bool = True) -> list[DataFrame]:
        """Read several tables from one consistent snapshot, even during a concurrent write."""
        live_commits = self._live_commits()
        return [
            table.read(
                self.spark,
                [
                    commit.folder
                    for commit in live_commits
                    if table.name in live_commits[commit]
                ],
                folded,
            )
            for table in tables
        ]

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories as of the latest commit."""
        live_commits = self._live_commits()
        return [
            join_path(commit.folder, table.name)
            for commit in live_commits
            if table.name in live_commits[commit]
        ]

    def pin_settings(self, settings: Mapping[str, Any]) -> None:
        """Persist the tables' build settings on first use, and raise ``ValueError`` if later settings differ."""
        path = join_path(self.root, "settings.json")
        settings_json = json.dumps(settings, sort_keys=True)
        if not self._files.exists(path):
            self._files.create(path, settings_json)
        elif (stored_json := self._files.read_text(path)) != settings_json:
            raise ValueError(
                f"{self.root} was built with {stored_json} and cannot go on with {settings_json}"
            )

    @contextmanager
    def commit(
        self, version: int | None = None, replace: bool = False
    ) -> Iterator[Commit]:
        """Commit the writes inside the block atomically. With ``replace``, they supersede all earlier commits."""
        live_commits = self._live_commits()
        first = _get_next_version(live_commits)
        last = first if version is None else version
        if last < first:
            raise ValueError(f"version {version} of {self.root} is committed already")
        self._remove_own(live_commits, self._retention)
        with self._new_commit(0 if replace else first, last) as commit:
            yield commit
        compaction_span = 1
        while (last + 1) % (compaction_span * COMPACTION_FANOUT) == 0:
            compaction_span *= COMPACTION_FANOUT
        if compaction_span > 1:
            self.compact(since=max(last + 1 - compaction_span, self._keeps_base))

    def compact(self, since: int = 0) -> None:
        """Compact the commits from version ``since`` onward into one, without changing the tables' contents."""
        candidates = {
            commit: names
            for commit, names in self._live_commits().items()
            if commit.first >= since
        }
        if len(candidates) < 2:
            return
        with self._new_commit(
            min(c.first for c in candidates), max(c.last for c in candidates)
        ) as compacted:
            for table in self.tables:
                if folders := [
                    c.folder for c in candidates if table.name in candidates[c]
                ]:
                    compacted.write(table, table.read(self.spark, folders))

    @contextmanager
    def _new_commit(self, first: int, last: int) -> Iterator[Commit]:
        folder = join_path(
            self.root, "commits", f"{first:012d}-{last:012d}-{uuid.uuid4().hex}"
        )
        self._own_folders.add(folder)
        yield Commit(folder, first, last)
        self._files.create(join_path(folder, MARKER))

    def remove_superseded(self) -> list[str]:
        """Delete this instance's superseded and incomplete commit directories, and return those of other writers."""
        self._remove_own(live_commits := self._live_commits(), retention=0)
        return sorted(
            commit.folder
            for commit in self._all_commits()
            if commit not in live_commits
        )

    def _remove_own(self, live_commits: Iterable[Commit], retention: float) -> None:
        """Delete directories written by this instance that have not been live for at least ``retention`` seconds."""
        now = time.monotonic()
        for folder in self._own_folders - {commit.folder for commit in live_commits}:
            if now - self._superseded_at.setdefault(folder, now) >= retention:
                self._files.remove(folder)
                self._own_folders.remove(folder)
                del self._superseded_at[folder]

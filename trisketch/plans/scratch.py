"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused by several steps or across iterations are written as Parquet under
``spark.checkpoint.dir``. This truncates their lineage, makes them resilient to executor loss, and gives
downstream steps their actual size.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from trisketch.sources.files import Files, join_path

_scope_paths: ContextVar[dict[str, None] | None] = ContextVar(
    "scratch_scope_paths", default=None
)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="trisketch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    path = join_path(_checkpoint_root(spark), "trisketch", f"{name}-{uuid.uuid4().hex}")
    if (paths := _scope_paths.get()) is not None:
        paths[path] = None
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Collection[str]]:
    """Delete the scratch tables created in this context on exit. Write out any results before exiting.

    Yields a live view of those tables' paths.
    """
    paths: dict[str, None] = {}
    token = _scope_paths.set(paths)
    try:
        yield paths.keys()
    finally:
        _scope_paths.reset(token)
        files = Files(spark)
        for path in paths:
            files.remove(path)


def write_observed(
    frame: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> tuple[int, dict[str, Any]]:
    """Write a new Parquet table and return its row count and the ``metrics`` observed during the write."""
    observation = Observation()
    metric_exprs = (
        column.alias(key) for key, column in {"rows": count("*"), **metrics}.items()
    )
    frame.observe(observation, *metric_exprs).write.options(**(options or {})).parquet(
        path
    )
    observed = dict(observation.get)
    return observed.pop("rows"), observed


@dataclass(frozen=True)
class WriteResult:
    """A table read back from storage, with the row count and metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]


@dataclass(frozen=True)
class ScratchTable(WriteResult):
    """A materialized intermediate table."""

    _path: str

    @classmethod
    def write(cls, frame: DataFrame, name: str, **metrics: Column) -> ScratchTable:
        """Eagerly write ``frame`` to a scratch table, computing the ``metrics`` aggregates in the same pass."""
        spark = frame.sparkSession
        path = scratch_path(spark, name)
        n_rows, observed = write_observed(frame, path, **metrics)
        return cls(
            spark.read.schema(frame.schema).parquet(path), n_rows, observed, path
        )

    @classmethod
    def outcome(
        cls, spark: SparkSession, name: str, build: Callable[[], DataFrame]
    ) -> ScratchTable:
        """Materialize the DataFrame returned by ``build``, then delete the scratch tables that ``build`` created."""
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            frame = build()
            n_rows, _ = write_observed(frame, path)
        return cls(spark.read.schema(frame.schema).parquet(path), n_rows, {}, path)

    @staticmethod
    def together(tables: Sequence[ScratchTable]) -> DataFrame:
        """Read the union of tables with the same schema in a single scan."""
        first_df = tables[0].frame
        return first_df.sparkSession.read.schema(first_df.schema).parquet(
            *(table._path for table in tables)
        )

    def discard(self) -> None:
        """Delete the table's files. Call only once nothing will read the table again."""
        Files(self.frame.sparkSession).remove(self._path)


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Eagerly write ``frame`` to a scratch table and return a DataFrame that reads it back."""
    return ScratchTable.write(frame, name).frame

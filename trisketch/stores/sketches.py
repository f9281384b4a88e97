"""Sketches persisted with their parameters, so they can be queried and merged without the source data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.hashing import HashParams, HashRow
from trisketch.operators.frequencies import top_k_items
from trisketch.operators.sketch import (
    LinearSketchSpec,
    MixedSketchSpec,
    SketchSpec,
    count_sketch,
    estimate_f2,
    estimate_frequencies,
    merge_sketches,
)
from trisketch.operators.sketch_analytics import (
    estimate_with_heavy_items,
    split_heavy_items,
)
from trisketch.plans.combine import union_by_name
from trisketch.plans.scratch import materialize
from trisketch.sources.files import Files, join_path
from trisketch.sources.tables import write_table

PARAMETERS_FILE = "parameters.json"


def _parse_sketch_spec(fields: dict[str, Any]) -> SketchSpec:
    if "params" not in fields:
        return MixedSketchSpec(**fields)
    hash_rows = tuple(HashRow(*row) for row in fields["params"]["rows"])
    return LinearSketchSpec(
        HashParams(hash_rows, fields["params"]["prime"]), fields["width"]
    )


@dataclass(frozen=True)
class StoredSketch:
    """Sketch cells stored in ``<path>/cells``, one sketch per ``by`` group, with the parameters used to build them."""

    cells: DataFrame
    spec: SketchSpec
    by: tuple[str, ...] = ()

    @classmethod
    def build(
        cls,
        items: DataFrame,
        spec: SketchSpec,
        path: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> StoredSketch:
        """Build a Count Sketch of ``items`` and save it to a new ``path``."""
        return cls(count_sketch(items, spec, by, weight), spec, tuple(by)).save(path)

    def save(self, path: str) -> StoredSketch:
        """Save the sketch to a new ``path``. The parameters are written last, so a partial write cannot be loaded."""
        cells = write_table(self.cells, join_path(path, "cells"))
        parameters = json.dumps({"spec": asdict(self.spec), "by": self.by})
        Files(cells.sparkSession).create(join_path(path, PARAMETERS_FILE), parameters)
        return StoredSketch(cells, self.spec, self.by)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredSketch:
        parameters = json.loads(
            Files(spark).read_text(join_path(path, PARAMETERS_FILE))
        )
        cells = spark.read.parquet(join_path(path, "cells"))
        return cls(
            cells, _parse_sketch_spec(parameters["spec"]), tuple(parameters["by"])
        )

    @classmethod
    def merge(cls, spark: SparkSession, paths: Sequence[str]) -> StoredSketch:
        """Sum all sketches under ``paths``. The result equals a single sketch built from all of their items."""
        first, *others = sketches = [cls.load(spark, path) for path in paths]
        for path, other in zip(paths[1:], others):
            if other.spec != first.spec:
                raise ValueError(
                    f"cannot merge {paths[0]} with {path}: their parameters differ"
                )
        return cls(
            merge_sketches(
                union_by_name(*(sketch.cells.drop(*sketch.by) for sketch in sketches))
            ),
            first.spec,
        )

    def frequencies(self, items: DataFrame) -> DataFrame:
        """Estimate the frequencies of ``items`` from this sketch. See ``estimate_frequencies``."""
        return estimate_frequencies(self.cells, items, self.spec, self.by)

    def f2(self) -> DataFrame:
        """Estimate the second frequency moment (F2) from this sketch. See ``estimate_f2``."""
        return estimate_f2(self.cells, self.spec, self.by)


@dataclass(frozen=True)
class LearnedSketch:
    """Exact counts of historical heavy hitters, stored in ``<path>/heavy``, plus a sketch of the remaining items."""

    heavy: DataFrame
    sketch: StoredSketch

    @classmethod
    def build(
        cls,
        histogram: DataFrame,
        history: DataFrame,
        k: int,
        spec: SketchSpec,
        path: str,
    ) -> LearnedSketch:
        """Learn the top ``k`` heavy hitters from ``history`` (``item, freq``), then summarise ``histogram``."""
        heavy_items = materialize(top_k_items(history, k, weight="freq"), "heavy-items")
        heavy_counts, cells = split_heavy_items(histogram, heavy_items, k, spec)
        return cls(
            write_table(heavy_counts, join_path(path, "heavy")),
            StoredSketch(cells, spec).save(path),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedSketch:
        return cls(
            spark.read.parquet(join_path(path, "heavy")), StoredSketch.load(spark, path)
        )

    def frequencies(self, items: DataFrame) -> DataFrame:
        """Add ``is_heavy`` and ``est_freq`` to a DataFrame with an ``item`` column."""
        return estimate_with_heavy_items(
            self.sketch.cells, self.heavy, items, self.sketch.spec
        )

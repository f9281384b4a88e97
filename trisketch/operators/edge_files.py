"""Validation of edge file lines, given as rows of ``dataset, file_name, line``."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from trisketch.functions.parsing import EDGE_PROBLEMS, parse_edge_lines
from trisketch.plans.combine import union_by_name
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import lookup_join

logger = logging.getLogger(__name__)


def edge_file_validation(lines: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_good`` and ``n_<problem>`` for each of ``EDGE_PROBLEMS``, per ``dataset, file_name``.

    If the input has a ``line_id`` column, ``first_bad_line_id`` identifies the first malformed line.
    """
    problem = col("problem")
    agg_exprs = [
        F.count("*").alias("n_lines"),
        count_if(problem.isNull()).alias("n_good"),
        *(count_if(problem == name).alias(f"n_{name}") for name in EDGE_PROBLEMS),
    ]
    if "line_id" in lines.columns:
        agg_exprs.append(
            F.min(when(problem.isNotNull(), col("line_id"))).alias("first_bad_line_id")
        )
    return parse_edge_lines(lines).groupBy("dataset", "file_name").agg(*agg_exprs)


def parse_and_persist(lines: DataFrame) -> ScratchTable:
    """Parse the lines and persist ``dataset, file_name, line, u, v, problem`` to avoid reparsing downstream.

    Only malformed lines retain their ``file_name`` and ``line``. The ``malformed`` metric counts them.
    """
    parsed = parse_edge_lines(lines.select("dataset", "file_name", "line"))
    diagnostic_cols = {
        name: when(col("problem").isNotNull(), col(name))
        for name in ("file_name", "line")
    }
    return ScratchTable.write(
        parsed.withColumns(diagnostic_cols),
        "parsed-lines",
        malformed=F.count("problem"),
    )


@dataclass(frozen=True)
class ValidatedDatasets:
    """Validation results for multiple datasets. A dataset fails if it has a malformed line or a skipped file."""

    # ``dataset, ok, n_edges``, where ``n_edges`` is the line count, or null for a failed dataset.
    status: DataFrame
    # ``dataset, u, v`` for every line of the datasets that passed validation.
    edges: DataFrame
    # ``dataset, file_name, line, problem`` for every malformed line and skipped file (the latter with a null ``line``).
    malformed: DataFrame


def skipped_files(listing: DataFrame) -> DataFrame:
    """Return ``dataset, file_name, line, problem`` for the files marked as skipped in a ``list_datasets`` listing."""
    skipped = listing.dropna().withColumnRenamed("skipped", "file_name")
    return skipped.withColumns(
        {"line": lit(None).cast("string"), "problem": lit("skipped")}
    )


def validate_datasets(lines: DataFrame, listing: DataFrame) -> ValidatedDatasets:
    """Parse multiple datasets together and assign a status to each one in the ``list_datasets`` listing.

    A malformed line or a skipped file fails only its own dataset. Each failed dataset is logged with an example.
    """
    parsed = parse_and_persist(lines)
    skipped = skipped_files(listing)
    is_valid = F.count("problem") == 0
    status = union_by_name(parsed.frame, skipped, listing).groupBy("dataset")
    status = status.agg(
        is_valid.alias("ok"), when(is_valid, F.count("u")).alias("n_edges")
    )
    edges = parsed.frame.select("dataset", "u", "v")
    malformed = union_by_name(
        parsed.frame.filter(col("problem").isNotNull()).drop("u", "v"), skipped
    )
    if parsed.metrics["malformed"] or not skipped.isEmpty():
        example = F.min(struct("file_name", "line", "problem")).alias("example")
        failures = ScratchTable.write(
            malformed.groupBy("dataset").agg(F.count("*").alias("n"), example),
            "failures",
        )
        _log_failures(failures.frame)
        edges = lookup_join(
            edges,
            failures.frame.select("dataset"),
            ["dataset"],
            failures.rows,
            "left_anti",
        )
    return ValidatedDatasets(status, edges, malformed)


def _log_failures(failures: DataFrame) -> None:
    message = "dataset %r failed: %d malformed line(s) or skipped file(s), such as %.200r (%s) in %s"
    for dataset, count, example in failures.sortWithinPartitions(
        "dataset"
    ).toLocalIterator():
        logger.warning(
            message, dataset, count, example.line, example.problem, example.file_name
        )

"""Jobs that count or estimate triangles in graphs read from edge files.

Each directory under the input path is one dataset, and all datasets are processed in a single query plan. A dataset
with a malformed line or a skipped file gets ``ok = false`` and null metrics without affecting the others. The jobs
write two tables to a new output path: ``report``, and ``malformed_lines``, which lists every invalid line and file.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from trisketch.functions.hashing import DEFAULT_SEED, HashParams
from trisketch.functions.stats import coalesce_zero
from trisketch.operators.edge_files import validate_datasets
from trisketch.operators.estimates import sampled_estimates
from trisketch.operators.graph import Multigraph
from trisketch.plans.combine import outer_join_on_keys
from trisketch.plans.scratch import scratch_scope
from trisketch.sources.files import Files, join_path
from trisketch.sources.tables import write_table
from trisketch.sources.text import list_datasets, read_edge_lines
from trisketch.validation import require_positive

DATASET_KEYS = ("dataset",)


class Mode(IntEnum):
    """Whether the counting job computes an estimate or an exact count."""

    ESTIMATE = 0
    EXACT = 1


def estimates_job(
    spark: SparkSession,
    colors: int,
    runs: int,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    params: HashParams | None = None,
) -> DataFrame:
    """Estimate each graph's triangle count in two ways: from ``runs`` colorings and from one edge partitioning.

    The report columns are ``dataset, ok, n_edges, colors, runs, color_estimate, partition_estimate``. The coloring
    hash parameters are generated from ``seed`` unless ``params`` is provided.
    """
    params = _get_coloring_params(colors, runs, seed, params)

    def estimate_triangles(edges: DataFrame) -> DataFrame:
        estimates = sampled_estimates(
            edges, colors, params, ("color", "partition"), seed, DATASET_KEYS
        )
        return estimates.toDF("dataset", "color_estimate", "partition_estimate")

    return _write_report(
        spark, input_path, output_path, estimate_triangles, colors=colors, runs=runs
    )


def counting_job(
    spark: SparkSession,
    colors: int,
    runs: int,
    mode: int,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    params: HashParams | None = None,
) -> DataFrame:
    """Compute each graph's estimated (``mode`` 0) or exact (``mode`` 1) triangle count.

    The report columns are ``dataset, ok, n_edges`` followed by either ``colors, runs, estimate`` or ``triangles``.
    The exact count does not depend on ``colors`` or ``runs``.
    """
    params = _get_coloring_params(colors, runs, seed, params)

    def estimate_triangles(edges: DataFrame) -> DataFrame:
        return sampled_estimates(
            edges, colors, params, ["color"], by=DATASET_KEYS
        ).toDF("dataset", "estimate")

    def count_triangles(edges: DataFrame) -> DataFrame:
        return Multigraph(edges, DATASET_KEYS).triangle_counts()

    if Mode(mode) is Mode.EXACT:
        return _write_report(spark, input_path, output_path, count_triangles)
    return _write_report(
        spark, input_path, output_path, estimate_triangles, colors=colors, runs=runs
    )


def _get_coloring_params(
    colors: int, runs: int, seed: int, params: HashParams | None
) -> HashParams:
    require_positive(colors=colors, runs=runs)
    if params is None:
        return HashParams.from_seed(runs, seed)
    if len(params) < runs:
        raise ValueError(f"{runs} runs need as many hash rows, got {len(params)}")
    return params.subset(0, runs)


def _write_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    count_fn: Callable[[DataFrame], DataFrame],
    **literal_cols: int,
) -> DataFrame:
    if Files(spark).exists(join_path(output_path, "report")):
        raise FileExistsError(f"{output_path} holds a report already")
    with scratch_scope(spark):
        datasets = validate_datasets(
            read_edge_lines(spark, input_path), list_datasets(spark, input_path)
        )
        counts = count_fn(datasets.edges)
        report = outer_join_on_keys(DATASET_KEYS, datasets.status, counts).select(
            *datasets.status.columns,
            *(lit(value).alias(name) for name, value in literal_cols.items()),
            *(
                when(col("ok"), coalesce_zero(name)).alias(name)
                for name in counts.columns[1:]
            ),
        )
        saved_report = write_table(report, join_path(output_path, "report"))
        write_table(datasets.malformed, join_path(output_path, "malformed_lines"))
    return saved_report

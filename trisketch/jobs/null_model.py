"""Job that compares each graph's triangle count against a null model of randomly rewired copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.edge_files import validate_datasets
from trisketch.operators.rewiring import triangles_vs_null_model
from trisketch.plans.scratch import scratch_scope
from trisketch.sources.files import Files, join_path
from trisketch.sources.tables import write_table
from trisketch.sources.text import list_datasets, read_edge_lines
from trisketch.validation import require_positive


def null_model_job(
    spark: SparkSession, runs: int, input_path: str, output_path: str
) -> DataFrame:
    """Return the report ``dataset, run_id, n_edges, triangles, random_edges, random_triangles, ratio``.

    Datasets with a malformed line or a skipped file are excluded without affecting the others. Writes the ``report``
    and ``malformed_lines`` tables to a new ``output_path``.
    """
    require_positive(runs=runs)
    if Files(spark).exists(join_path(output_path, "report")):
        raise FileExistsError(f"{output_path} holds a report already")
    with scratch_scope(spark):
        datasets = validate_datasets(
            read_edge_lines(spark, input_path), list_datasets(spark, input_path)
        )
        report = triangles_vs_null_model(
            datasets.edges, datasets.status.filter("ok").select("dataset"), runs
        )
        write_table(datasets.malformed, join_path(output_path, "malformed_lines"))
        return write_table(report, join_path(output_path, "report"))

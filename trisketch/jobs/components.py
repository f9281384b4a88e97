"""Job that computes each graph's connected components and exports the largest one as edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, min_by, size, struct

from trisketch.operators.edge_files import validate_datasets
from trisketch.operators.graph import Graph
from trisketch.plans.combine import outer_join_on_keys
from trisketch.plans.components import connected_components
from trisketch.plans.scratch import ScratchTable, materialize, scratch_scope
from trisketch.plans.skew import lookup_join, with_group_stats
from trisketch.sources.files import Files, join_path
from trisketch.sources.tables import write_table
from trisketch.sources.text import list_datasets, read_edge_lines


def components_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Return the report ``dataset, component_id, n_vertices, n_edges, triangles, is_largest``.

    A component's ID is its minimum vertex. The largest component has the most vertices, with ties broken by lowest
    ID. Datasets with a malformed line or a skipped file are excluded without affecting the others.

    Writes to a new ``output_path``: ``report``, ``malformed_lines``, ``vertices`` (``dataset, vertex,
    component_id``), and ``largest`` (edge files partitioned by dataset, in the input format of the counting jobs).
    """
    if Files(spark).exists(join_path(output_path, "report")):
        raise FileExistsError(f"{output_path} holds a report already")
    with scratch_scope(spark):
        datasets = validate_datasets(
            read_edge_lines(spark, input_path), list_datasets(spark, input_path)
        )
        write_table(datasets.malformed, join_path(output_path, "malformed_lines"))
        graph = Graph.from_raw(datasets.edges, ["dataset"])

        # Ranks are unique across datasets, so a single connected components run covers all of them.
        ranked_edges = graph.ranked_edges().selectExpr("rank_a AS x", "rank_b AS y")
        triangle_counts = (
            graph.closing_ranks()
            .groupBy(col("rank_a").alias("rank"))
            .agg(F.sum(size("closing")))
        )
        vertex_dfs = (
            graph.vertices,
            connected_components(ranked_edges).toDF("rank", "component"),
            triangle_counts.toDF("rank", "closed"),
        )
        vertices = materialize(
            outer_join_on_keys(["rank"], *vertex_dfs), "vertex-components"
        )
        components = vertices.groupBy("dataset", "component").agg(
            F.min("vertex").alias("component_id"),
            count("*").alias("n_vertices"),
            expr("sum(degree) div 2").alias("n_edges"),
            expr("coalesce(sum(closed), 0)").alias("triangles"),
        )
        largest = min_by("component", struct(-col("n_vertices"), "component_id")).alias(
            "largest"
        )
        components = with_group_stats(
            materialize(components, "component-sizes"), ["dataset"], largest
        )
        components = ScratchTable.write(
            components.withColumn("is_largest", expr("component = largest")),
            "components",
        )

        component_lookup = components.frame.select(
            "component", "component_id", "is_largest"
        )
        labeled_vertices = lookup_join(
            vertices, component_lookup, ["component"], components.rows
        )
        write_table(
            labeled_vertices.select("dataset", "vertex", "component_id"),
            join_path(output_path, "vertices"),
        )
        largest_edges = graph.join_vertices(
            graph.edges,
            labeled_vertices.filter("is_largest").select("dataset", "vertex"),
            "u",
            "left_semi",
        )
        lines = largest_edges.select("dataset", concat_ws(",", "u", "v"))
        lines.write.partitionBy("dataset").text(join_path(output_path, "largest"))
        return write_table(
            components.frame.drop("component", "largest"),
            join_path(output_path, "report"),
        )

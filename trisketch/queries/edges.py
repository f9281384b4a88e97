"""Queries that clean, colour, partition and profile edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import coloring, edge_files, edges
from trisketch.queries import sql
from trisketch.sources.tables import read_hash_params, read_table

COLORS = 4
COLOR_CHOICES = (2, 4, 8, 16)


def edge_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the malformed lines that would fail a run, per edge file and error type."""
    return edge_files.edge_file_validation(read_table(spark, sf_dir, "edge_lines"))


EDGE_FILE_VALIDATION_SQL = f"""
WITH {sql.PARSED_EDGE_LINES},
classed AS (
    SELECT *, CASE
        WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
        WHEN NOT contains(line, ',') THEN 'short'
        WHEN NOT regexp_full_match(split_part(line, ',', 1), {sql.INTEGER_PATTERN})
          OR NOT regexp_full_match(split_part(line, ',', 2), {sql.INTEGER_PATTERN}) THEN 'not_integer'
        WHEN NOT good THEN 'overflow'
        ELSE 'good' END AS class
    FROM parsed)
SELECT dataset, file_name, count(*) AS n_lines, count(*) FILTER (class = 'good') AS n_good,
       count(*) FILTER (class = 'blank') AS n_blank, count(*) FILTER (class = 'short') AS n_short,
       count(*) FILTER (class = 'not_integer') AS n_not_integer,
       count(*) FILTER (class = 'overflow') AS n_overflow,
       min(line_id) FILTER (class <> 'good') AS first_bad_line_id
FROM classed GROUP BY dataset, file_name
"""


def canonical_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise the raw edge table to a simple undirected graph."""
    return edges.canonical_edges(read_table(spark, sf_dir, "graph_edges"))


CANONICAL_EDGES_SQL = f"WITH {sql.graph_ctes()} SELECT u, v FROM edges"


def edge_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw edge rows and the edges that remain in the simple graph."""
    return edges.edge_count(read_table(spark, sf_dir, "graph_edges"))


EDGE_COUNT_SQL = f"""
WITH {sql.graph_ctes()}
SELECT count(*) FILTER (u IS NOT NULL AND v IS NOT NULL) AS n_edges,
       count(*) FILTER (u IS NULL OR v IS NULL) AS n_null_rows, count(*) FILTER (u = v) AS n_self_loops,
       (SELECT count(*) FROM edges) AS n_simple_edges, (SELECT count(*) FROM degrees) AS n_vertices
FROM graph_edges
"""


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count vertices by degree to show how skewed the graph is."""
    return edges.degree_distribution(read_table(spark, sf_dir, "graph_edges"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.graph_ctes()}
SELECT degree, count(*) AS n_vertices,
       sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS share_at_least
FROM degrees GROUP BY degree
"""


def bucket_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash the graph's edges into four deterministic buckets."""
    return edges.bucket_edges(read_table(spark, sf_dir, "graph_edges"), buckets=4)


BUCKET_EDGES_SQL = f"WITH {sql.graph_ctes()} SELECT {sql.edge_bucket('u', 'v', 4)} AS bucket, u, v FROM edges"


def color_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the endpoint colours to each edge row, using four colours."""
    return coloring.color_edges(
        read_table(spark, sf_dir, "graph_edges"),
        COLORS,
        read_hash_params(spark, sf_dir, 1),
    )


COLOR_EDGES_SQL = f"""
SELECT u, v, {sql.linear_hash("u", 4)} AS color_u, {sql.linear_hash("v", 4)} AS color_v
FROM graph_edges, hash_params h WHERE h.idx = 0 AND u IS NOT NULL AND v IS NOT NULL
"""


def monochromatic_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edge rows whose endpoints share one of four colours, the sample used to estimate triangle counts."""
    params = read_hash_params(spark, sf_dir, 1)
    return coloring.monochromatic_edges(
        read_table(spark, sf_dir, "graph_edges"), COLORS, params
    )


MONOCHROMATIC_EDGES_SQL = (
    f"SELECT color_u AS color, u, v FROM ({COLOR_EDGES_SQL}) WHERE color_u = color_v"
)


def replicate_by_color_triple(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicate each edge row to the four colour triples that contain its endpoint colours."""
    params = read_hash_params(spark, sf_dir, 1)
    return coloring.replicate_by_color_triple(
        read_table(spark, sf_dir, "graph_edges"), COLORS, params
    )


REPLICATE_BY_COLOR_TRIPLE_SQL = f"""
SELECT triple[1] AS c1, triple[2] AS c2, triple[3] AS c3, i, u, v
FROM (SELECT u, v, i, list_sort([color_u, color_v, i]) AS triple
      FROM ({COLOR_EDGES_SQL}), (VALUES (0), (1), (2), (3)) third(i))
"""


def color_load_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report subgraph sizes for 2, 4, 8 and 16 colours, to help choose the number of colours."""
    params = read_hash_params(spark, sf_dir, 1)
    return coloring.color_load_plan(
        read_table(spark, sf_dir, "graph_edges"), COLOR_CHOICES, params
    )


COLOR_LOAD_PLAN_SQL = f"""
WITH {sql.graph_ctes()},
choices(colors) AS (VALUES (2), (4), (8), (16)),
colored AS (
    SELECT colors, {sql.linear_hash("u", "colors")} AS cu, {sql.linear_hash("v", "colors")} AS cv
    FROM edges, choices, hash_params h WHERE h.idx = 0),
kept AS (SELECT colors, cu, count(*) AS n FROM colored WHERE cu = cv GROUP BY ALL),
copies AS (
    SELECT colors, list_sort([cu, cv, i]), count(*) AS n FROM colored, range(16) r(i) WHERE i < colors GROUP BY ALL)
SELECT colors,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM kept WHERE colors = c.colors) AS n_kept,
       (SELECT coalesce(max(n), 0) FROM kept WHERE colors = c.colors) AS max_color_edges,
       colors * (SELECT count(*) FROM edges) AS n_copies,
       (SELECT count(*) FROM copies WHERE colors = c.colors) AS n_triples,
       (SELECT coalesce(max(n), 0) FROM copies WHERE colors = c.colors) AS max_triple_edges
FROM choices c
"""

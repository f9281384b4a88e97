"""Queries that count, list and estimate triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators import baskets, estimates, triangles
from trisketch.plans.scratch import scratch_path
from trisketch.queries import sql
from trisketch.queries.edges import COLOR_CHOICES, COLORS
from trisketch.sources.tables import read_hash_params, read_table, write_table

RUNS = 5


def exact_triangle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact triangle count of ``graph_edges``."""
    return triangles.exact_triangle_count(read_table(spark, sf_dir, "graph_edges"))


EXACT_TRIANGLE_COUNT_SQL = (
    f"WITH {sql.graph_ctes()} SELECT count(*) AS triangles FROM triangles"
)


def triangle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact triangle count of each graph in ``subgraph_edges``."""
    return triangles.triangle_count(
        read_table(spark, sf_dir, "subgraph_edges"), by=["graph_id"]
    )


TRIANGLE_COUNT_SQL = f"""
WITH {sql.graph_ctes("subgraph_edges", "graph_id")}
SELECT graph_id, count(v1) AS triangles
FROM (SELECT DISTINCT graph_id FROM subgraph_edges) LEFT JOIN triangles ON g = graph_id GROUP BY graph_id
"""


def list_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enumerate all triangles in ``graph_edges`` and write them to a table."""
    triangles_df = triangles.list_triangles(read_table(spark, sf_dir, "graph_edges"))
    return write_table(triangles_df, scratch_path(spark, "triangle-list"))


LIST_TRIANGLES_SQL = f"WITH {sql.graph_ctes()} SELECT v1, v2, v3 FROM triangles"


def triangles_by_color_triple(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact triangle count for each triple of vertex colours, using four colours."""
    params = read_hash_params(spark, sf_dir, 1)
    return triangles.triangles_by_color_triple(
        read_table(spark, sf_dir, "graph_edges"), COLORS, params
    )


TRIANGLES_BY_COLOR_TRIPLE_SQL = f"""
WITH {sql.graph_ctes()},
sizes AS (
    SELECT list_sort([{sql.linear_hash("u", 4)}, {sql.linear_hash("v", 4)}, i::INT]) AS triple, count(*) AS n_edges
    FROM edges, range(4) r(i), hash_params h WHERE h.idx = 0 GROUP BY triple),
owned AS (
    SELECT list_sort([{sql.linear_hash("v1", 4)}, {sql.linear_hash("v2", 4)}, {sql.linear_hash("v3", 4)}]) AS triple, count(*) AS n
    FROM triangles, hash_params h WHERE h.idx = 0 GROUP BY triple)
SELECT triple[1] AS c1, triple[2] AS c2, triple[3] AS c3, n_edges, coalesce(n, 0) AS triangles
FROM sizes LEFT JOIN owned USING (triple)
"""


def daily_triangle_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count triangles among the edges of each day and each trailing seven-day window, to detect clustering spikes."""
    daily_counts = triangles.daily_triangle_counts(
        read_table(spark, sf_dir, "edge_arrivals"), "linked_at", window_days=7
    )
    return daily_counts.withColumnRenamed("window_triangles", "triangles_7d")


DAILY_TRIANGLE_COUNTS_SQL = f"""
WITH links AS (
    SELECT make_timestamp(epoch_us(linked_at))::DATE AS day, u, v
    FROM edge_arrivals WHERE u <> v AND linked_at IS NOT NULL),
days AS (SELECT DISTINCT day AS link_date FROM links),
spans AS (
    SELECT link_date, length, u, v
    FROM days, (VALUES (1), (7)) l(length), links WHERE day > link_date - length AND day <= link_date),
{sql.graph_ctes("spans", "link_date || '/' || length")}
SELECT link_date, (SELECT count(*) FROM edges WHERE g = link_date || '/1') AS n_edges,
       (SELECT count(*) FROM triangles WHERE g = link_date || '/1') AS triangles,
       (SELECT count(*) FROM triangles WHERE g = link_date || '/7') AS triangles_7d
FROM days
"""


def approx_triangles_by_color(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the triangle count in five four-colour runs, returning one row per run to show the variance."""
    params = read_hash_params(spark, sf_dir, RUNS)
    return estimates.approx_triangles_by_color(
        read_table(spark, sf_dir, "graph_edges"), COLORS, params
    )


APPROX_TRIANGLES_BY_COLOR_SQL = f"""
WITH {sql.graph_ctes()}, {sql.color_runs_cte(4, 5)}
SELECT idx::INT AS run_id,
       (SELECT count(*) FROM edges WHERE {sql.linear_hash("u", 4)} = {sql.linear_hash("v", 4)}) AS n_kept, estimate
FROM runs JOIN hash_params h USING (idx)
"""


def triangle_estimate_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five eight-colour triangle estimates, each with a standard error estimated from its own sample."""
    params = read_hash_params(spark, sf_dir, RUNS)
    return estimates.triangle_estimate_error(
        read_table(spark, sf_dir, "graph_edges"), 8, params
    )


TRIANGLE_ESTIMATE_ERROR_SQL = f"""
WITH {sql.graph_ctes()}, {sql.color_runs_cte(8, 5)},
sides AS (
    SELECT h.idx, unnest([v1, v1, v2]) AS u, unnest([v2, v3, v3]) AS v
    FROM triangles, hash_params h WHERE h.idx < 5 AND {sql.is_monochromatic(8)}),
shared AS (SELECT idx, count(*) * (count(*) - 1) AS pairs FROM sides GROUP BY idx, u, v)
SELECT idx::INT AS run_id, estimate, sqrt(63 * estimate + 7 * 512 * coalesce(sum(pairs), 0)) AS std_error
FROM runs LEFT JOIN shared USING (idx) GROUP BY idx, estimate
"""


def approx_triangles_by_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the triangle count by hash-partitioning the edges into eight buckets, with per-bucket counts."""
    return estimates.approx_triangles_by_partition(
        read_table(spark, sf_dir, "graph_edges"), buckets=8
    )


APPROX_TRIANGLES_BY_PARTITION_SQL = f"""
WITH {sql.graph_ctes()},
sizes AS (SELECT {sql.edge_bucket("u", "v", 8)} AS bucket, count(*) AS m FROM edges GROUP BY bucket),
whole AS (
    SELECT {sql.edge_bucket("v1", "v2", 8)} AS bucket, count(*) AS t
    FROM triangles WHERE {sql.in_same_bucket(8)} GROUP BY bucket)
SELECT bucket::INT AS bucket, coalesce(m, 0) AS n_edges, coalesce(t, 0) AS triangles,
       (64 * sum(coalesce(t, 0)) OVER ())::BIGINT AS estimate
FROM range(8) r(bucket) LEFT JOIN sizes USING (bucket) LEFT JOIN whole USING (bucket)
"""


def approx_triangles_by_spark_partition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the triangle count using four physical Spark partitions as buckets, which requires no hashing."""
    return estimates.approx_triangles_by_partition(
        read_table(spark, sf_dir, "graph_edges"), 4, mode="physical"
    )


def median_triangle_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the triangle count of each graph as the upper median of four two-colour runs."""
    edges = read_table(spark, sf_dir, "subgraph_edges")
    return estimates.median_triangle_estimate(
        edges, 2, read_hash_params(spark, sf_dir, 4), by=["graph_id"]
    )


MEDIAN_TRIANGLE_ESTIMATE_SQL = f"""
WITH {sql.graph_ctes("subgraph_edges", "graph_id")},
{sql.color_runs_cte(2, 4, "(SELECT DISTINCT graph_id AS g FROM subgraph_edges)")}
SELECT g AS graph_id, {sql.upper_median("estimate")} AS estimate FROM runs GROUP BY g
"""


def triangle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a table comparing the colouring estimate, the partition estimate and the exact triangle count."""
    params = read_hash_params(spark, sf_dir, RUNS)
    report = estimates.triangle_report(
        read_table(spark, sf_dir, "graph_edges"), COLORS, params
    )
    return write_table(report, scratch_path(spark, "triangle-report"))


TRIANGLE_REPORT_SQL = f"""
WITH {sql.graph_ctes()}, {sql.color_runs_cte(4, 5)},
methods(method, n) AS (
    SELECT 'exact', count(*) FROM triangles
    UNION ALL SELECT 'color', {sql.upper_median("estimate")} FROM runs
    UNION ALL SELECT 'partition', 16 * count(*) FROM triangles WHERE {sql.in_same_bucket(4)})
SELECT method, (SELECT count(*) FROM graph_edges WHERE u IS NOT NULL AND v IS NOT NULL) AS n_edges,
       4 AS colors, 5 AS runs, n AS triangles
FROM methods
"""


def color_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the error of the colouring estimate as the number of colours increases from 2 to 16."""
    params = read_hash_params(spark, sf_dir, RUNS)
    return estimates.color_count_sweep(
        read_table(spark, sf_dir, "graph_edges"), COLOR_CHOICES, params
    )


COLOR_COUNT_SWEEP_SQL = f"""
WITH {sql.graph_ctes()},
runs AS (
    SELECT colors, h.idx, count(v1) AS exact, colors * colors * count(*) FILTER ({sql.is_monochromatic("colors")}) AS estimate
    FROM (SELECT 0 AS g, unnest([2, 4, 8, 16]) AS colors) LEFT JOIN triangles USING (g), hash_params h
    WHERE h.idx < 5 GROUP BY colors, h.idx)
SELECT colors, min(estimate) AS min_estimate, {sql.upper_median("estimate")} AS median_estimate,
       max(estimate) AS max_estimate, max(exact) AS triangles,
       abs(median_estimate - max(exact)) / nullif(max(exact), 0) AS rel_error
FROM runs GROUP BY colors
"""


def adaptive_triangle_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run up to 32 eight-colour triangle estimates, stopping once the standard error is at most 2% of the mean."""
    edges = read_table(spark, sf_dir, "graph_edges")
    return estimates.adaptive_triangle_estimate(
        edges, 8, read_hash_params(spark, sf_dir, 32), 0.02, min_runs=5
    )


ADAPTIVE_TRIANGLE_ESTIMATE_SQL = f"""
WITH {sql.graph_ctes()}, {sql.color_runs_cte(8, 32)}
SELECT n::INT AS runs, stddev_samp(estimate) / sqrt(n) <= 0.02 * avg(estimate) AS converged,
       avg(estimate) AS mean_estimate, {sql.upper_median("estimate")} AS median_estimate
FROM range(5, 33) r(n) JOIN runs ON idx < n GROUP BY n HAVING converged OR n = 32 ORDER BY n LIMIT 1
"""


def vertex_triangle_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the triangle count of each vertex from five four-colour runs."""
    params = read_hash_params(spark, sf_dir, RUNS)
    return estimates.vertex_triangle_estimates(
        read_table(spark, sf_dir, "graph_edges"), COLORS, params
    )


VERTEX_TRIANGLE_ESTIMATES_SQL = f"""
WITH {sql.graph_ctes()},
found AS (
    SELECT unnest([v1, v2, v3]) AS corner FROM triangles, hash_params h WHERE h.idx < 5 AND {sql.is_monochromatic(4)})
SELECT vertex, count(corner) AS sampled_triangles, 16 * count(corner) / 5 AS est_triangles
FROM degrees LEFT JOIN found ON corner = vertex GROUP BY vertex
"""


def copurchase_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact and estimated triangle counts for the co-purchase graph, which links parts in the same order."""
    line_items = read_table(spark, sf_dir, "lineitem")
    params = read_hash_params(spark, sf_dir, RUNS)
    return baskets.cooccurrence_triangles(
        line_items, "l_orderkey", "l_partkey", COLORS, params
    )


COPURCHASE_TRIANGLES_SQL = f"""
WITH together AS (SELECT x.l_partkey AS u, y.l_partkey AS v FROM lineitem x JOIN lineitem y USING (l_orderkey)),
{sql.graph_ctes("together")}, {sql.color_runs_cte(4, 5)}
SELECT (SELECT count(*) FROM degrees) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM triangles) AS triangles, {sql.upper_median("estimate")} AS estimate
FROM runs
"""

"""SQL fragments shared by the DuckDB reference implementations of the queries."""

from __future__ import annotations

INTEGER_PATTERN = r"'[ \t]*[+-]?[0-9]+[ \t]*'"
IN_RANGE = "item BETWEEN 1000 AND 1500000000"
OCCURRENCES = "(SELECT *, 1 AS freq FROM item_stream WHERE item IS NOT NULL)"
TALLIES = "(SELECT * FROM item_tallies WHERE item IS NOT NULL AND freq >= 1)"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a text field as a single 64-bit integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, {INTEGER_PATTERN}) THEN TRY_CAST(trim({expr}, ' ' || chr(9)) AS BIGINT) END"


PARSED_EDGE_LINES = f"""parsed AS (
    SELECT *, {parse_integer("split_part(line, ',', 1)")} AS u, {parse_integer("split_part(line, ',', 2)")} AS v,
           u IS NOT NULL AND v IS NOT NULL AS good
    FROM edge_lines)"""


def linear_hash(
    expr: str,
    num_buckets: int | str,
    prime: int | str = 8191,
    a: str = "h.a",
    b: str = "h.b",
) -> str:
    """Return SQL that hashes ``expr`` to a colour or bucket using the ``hash_params`` row aliased as ``h``."""
    return f"((({a}::HUGEINT * {expr} + {b}) % {prime} + {prime}) % {prime} % {num_buckets})::INT"


def sign(expr: str, prime: int | str = 8191) -> str:
    return f"(2 * {linear_hash(expr, 2, prime, 'h.sign_a', 'h.sign_b')} - 1)"


def upper_median(expr: str) -> str:
    return f"list_sort(list({expr}))[count(*) // 2 + 1]"


def edge_bucket(u: str, v: str, num_buckets: int) -> str:
    return f"(('0x' || left(md5('42,' || {u} || ',' || {v}), 8))::BIGINT % {num_buckets})::INT"


def is_monochromatic(num_colors: int | str) -> str:
    """Return a SQL predicate testing whether all vertices of triangle ``v1, v2, v3`` have the same colour."""
    return f"{linear_hash('v1', num_colors)} = {linear_hash('v2', num_colors)} AND {linear_hash('v1', num_colors)} = {linear_hash('v3', num_colors)}"


def in_same_bucket(num_buckets: int) -> str:
    """Return a SQL predicate testing whether all edges of triangle ``v1, v2, v3`` hash to the same bucket."""
    bucket_12, bucket_13, bucket_23 = (
        edge_bucket(u, v, num_buckets)
        for u, v in (("v1", "v2"), ("v1", "v3"), ("v2", "v3"))
    )
    return f"{bucket_12} = {bucket_13} AND {bucket_12} = {bucket_23}"


def graph_ctes(source: str = "graph_edges", group_key: str = "0") -> str:
    """Return the CTEs ``edges``, ``degrees``, ``triangles`` and ``vertices``, keyed by graph ``g``."""
    return f"""edges AS (SELECT DISTINCT {group_key} AS g, least(u, v) AS u, greatest(u, v) AS v FROM {source} WHERE u <> v),
arcs AS (SELECT g, u AS vertex, v AS neighbor FROM edges UNION ALL SELECT g, v, u FROM edges),
degrees AS (SELECT g, vertex, count(*) AS degree FROM arcs GROUP BY g, vertex),
triangles AS (
    SELECT x.g, x.u AS v1, x.v AS v2, y.v AS v3
    FROM edges x JOIN edges y ON y.g = x.g AND y.u = x.v JOIN edges z ON z.g = x.g AND z.u = x.u AND z.v = y.v),
corners AS (SELECT g, unnest([v1, v2, v3]) AS vertex FROM triangles),
vertices AS (
    SELECT g, vertex, degree, coalesce(n, 0) AS triangles
    FROM degrees LEFT JOIN (SELECT g, vertex, count(*) AS n FROM corners GROUP BY ALL) USING (g, vertex))"""


# CTEs for when each edge and triangle first appeared, based on ``links.since``. Requires ``graph_ctes("links")``.
DATED_TRIANGLES = """dated_edges AS (
    SELECT least(u, v) AS lo, greatest(u, v) AS hi, min(since) AS since FROM links WHERE u <> v GROUP BY lo, hi),
dated_triangles AS (
    SELECT v1, v2, v3, greatest(x.since, y.since, z.since) AS since
    FROM triangles JOIN dated_edges x ON x.lo = v1 AND x.hi = v2 JOIN dated_edges y ON y.lo = v1 AND y.hi = v3
    JOIN dated_edges z ON z.lo = v2 AND z.hi = v3)"""


def color_runs_cte(
    num_colors: int, num_runs: int, graphs: str = "(SELECT 0 AS g)"
) -> str:
    """Return the CTE ``runs``, with a triangle count estimate per graph and run. Requires ``graph_ctes``."""
    return f"""runs AS (
    SELECT g, h.idx, {num_colors**2} * count(*) FILTER ({is_monochromatic(num_colors)}) AS estimate
    FROM {graphs} LEFT JOIN triangles USING (g), hash_params h WHERE h.idx < {num_runs} GROUP BY g, h.idx)"""


def sketch(
    source: str, depth: int, width: int, group_key: str = "0", prime: int = 8191
) -> str:
    """Return Count Sketch CTEs over the ``item, freq`` rows of ``source``, keyed by stream ``g``.

    ``histogram`` and ``moments`` hold exact values, ``cells`` the sketch counters, ``estimates`` the estimated
    frequency of each item in the histogram, and ``f2_estimates`` the estimated second moment.
    """
    return f"""histogram AS (SELECT {group_key} AS g, item, sum(freq)::BIGINT AS freq FROM {source} GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY freq DESC, item) AS rank FROM histogram),
moments AS (
    SELECT g, sum(freq)::BIGINT AS n, count(*) AS n_distinct, sum(freq::HUGEINT * freq) / (n::HUGEINT * n) AS f2_norm
    FROM histogram GROUP BY g),
located AS (
    SELECT g, item, freq, h.idx::INT AS row_id, {linear_hash("item", width, prime)} AS bucket, {sign("item", prime)} AS sign
    FROM histogram, hash_params h WHERE h.idx < {depth}),
cells AS (SELECT g, row_id, bucket, sum(sign * freq)::BIGINT AS counter FROM located GROUP BY ALL),
estimates AS (
    SELECT g, item, {upper_median("sign * counter")} AS est_median,
           max(sign * counter) FILTER (row_id = {depth // 2}) AS est_middle
    FROM located JOIN cells USING (g, row_id, bucket) GROUP BY g, item),
f2_estimates AS (
    SELECT g, {upper_median("f2")} AS f2_est, f2_est / (max(n)::HUGEINT * max(n)) AS f2_norm_est
    FROM (SELECT g, row_id, sum(counter::HUGEINT * counter) AS f2 FROM cells GROUP BY ALL) JOIN moments USING (g)
    GROUP BY g)"""

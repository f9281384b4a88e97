"""Triadic closure over time: how many of the wedges (two-edge paths) opened on each day are closed later.

Wedges are counted from each vertex's end-of-day degree rather than enumerated, because their number is quadratic in
a hub's degree. Only the three wedges of each triangle are processed individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from trisketch.functions.stats import floor_div, n_choose_2
from trisketch.operators.edges import symmetrize_edges, orient_edges
from trisketch.operators.graph import Graph
from trisketch.plans.combine import add_up, count_by, outer_join_on_keys, union_by_name
from trisketch.plans.prefix import running_totals
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import lookup_join

MICROSECONDS_PER_DAY = 86_400 * 10**6
# Sentinel creation time for the initial edges. It precedes every real timestamp.
INITIAL_EDGE_TIME = -(2**62)


def closure_cohorts(initial_edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return ``open_date, n_opened, n_closed, n_closed_1d, median_wait_us`` per UTC date on which a wedge opens.

    An edge in ``arrivals`` is created at its earliest ``linked_at``; rows with a null ``linked_at`` are ignored. A wedge
    opens when its second edge is created, unless its endpoints are connected at or before that time, and closes when
    they become connected. Wedges of two ``initial_edges`` never open. ``n_closed_1d`` counts the wedges closed within
    24 hours, and ``median_wait_us`` is the upper median of the time to closure.
    """
    timestamped_edges = union_by_name(
        initial_edges.select("u", "v", lit(INITIAL_EDGE_TIME).alias("made")),
        arrivals.select("u", "v", unix_micros("linked_at").alias("made")).filter(
            "made IS NOT NULL"
        ),
    )
    graph = Graph.from_simple(
        orient_edges(timestamped_edges)
        .groupBy("u", "v")
        .agg(F.min("made").alias("label"))
    )

    degree_deltas = count_by(
        symmetrize_edges(graph.edges, "label"),
        ["vertex", floor_div("label", MICROSECONDS_PER_DAY).alias("day")],
        "new",
    )
    degree = F.sum("new").over(Window.partitionBy("vertex").orderBy("day"))
    new_wedges = degree_deltas.select(
        "day", (n_choose_2(degree) - n_choose_2(degree - col("new"))).alias("n_opened")
    )

    wedges_sql = "stack(3, greatest(ab, ac), bc, greatest(ab, bc), ac, greatest(ac, bc), ab) AS (opened, joined)"
    wedges = (
        graph.triangles()
        .selectExpr(wedges_sql)
        .filter(col("opened") > INITIAL_EDGE_TIME)
    )
    wait = expr("greatest(joined - opened, 0) AS wait")
    wait_counts = ScratchTable.write(
        count_by(
            wedges, [floor_div("opened", MICROSECONDS_PER_DAY).alias("day"), wait], "n"
        ),
        "waits",
    )
    count_exprs = (
        "if(wait = 0, -n, 0) n_opened",
        "if(wait > 0, n, 0) n_closed",
        f"if(wait BETWEEN 1 AND {MICROSECONDS_PER_DAY}, n, 0) soon",
    )
    closure_counts = wait_counts.frame.selectExpr("day", "n AS seen", *count_exprs)
    cohorts = add_up(
        ["day"],
        new_wedges.filter(col("day") > INITIAL_EDGE_TIME // MICROSECONDS_PER_DAY),
        closure_counts,
    )
    cohorts = ScratchTable.write(cohorts.filter("n_opened > 0"), "cohorts")

    # Wedges that never opened have a wait of 0 and sort before all closed wedges, so offset the median past them.
    median_positions = cohorts.frame.selectExpr(
        "day", "seen - n_closed + n_closed div 2 AS middle"
    )
    cumulative = lookup_join(
        running_totals(wait_counts, {"so_far": "n"}, ["wait"], ["day"]),
        median_positions,
        ["day"],
        cohorts.rows,
    )
    medians = cumulative.filter("so_far - n <= middle AND middle < so_far").select(
        "day", "wait"
    )
    return outer_join_on_keys(["day"], cohorts.frame, medians).selectExpr(
        "date_from_unix_date(day) AS open_date",
        "n_opened",
        "n_closed",
        "soon AS n_closed_1d",
        "wait AS median_wait_us",
    )

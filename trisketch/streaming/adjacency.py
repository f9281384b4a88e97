"""Adjacency lists in Spark's keyed state, so a micro-batch looks up only the vertices it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from trisketch.operators.edges import symmetrize_edges

# A vertex that has appeared in more rows than this is a hub. Its edges must be stored outside the state store.
MOST_LISTED_EDGES = 3000


def lookup_prior_edges(stream: DataFrame) -> DataFrame:
    """Return the edges from earlier micro-batches incident to each ``vertex`` in the current micro-batch.

    The input has ``run_id, u, v, batch_id``. Each prior edge yields a row with ``run_id, neighbor, batch_id``, none of
    which may be null. A hub yields a single row with nulls in those columns. Use the update output mode.
    """
    # In a streaming query, this is the time the micro-batch was planned, and it does not change on replay.
    batch_timestamp = "conv(unix_millis(current_timestamp()), 10, 36)"
    encoded_arcs = symmetrize_edges(stream, "run_id", "batch_id").selectExpr(
        "vertex",
        f"concat_ws(',', {batch_timestamp}, run_id, neighbor, batch_id) AS arc",
    )
    # ``approx_top_k`` holds an exact set until it reaches capacity. Unlike ``collect_set``, it then stops growing.
    adjacency_list = expr(
        f"approx_top_k(arc, {MOST_LISTED_EDGES}, {MOST_LISTED_EDGES}).item AS arcs"
    )
    return (
        encoded_arcs.groupBy("vertex")
        .agg(count("*").alias("rows"), adjacency_list)
        .selectExpr(
            "vertex",
            f"explode_outer(if(rows <= {MOST_LISTED_EDGES}, arcs, NULL)) AS arc",
        )
        .filter(f"arc IS NULL OR NOT startswith(arc, {batch_timestamp} || ',')")
        .selectExpr("vertex", "split(arc, ',') AS arc")
        .selectExpr(
            "vertex",
            "int(arc[1]) AS run_id",
            "bigint(arc[2]) AS neighbor",
            "bigint(arc[3]) AS batch_id",
        )
    )

"""An append-only graph that maps sparse 64-bit vertex IDs to dense, stable indices for tools limited to 32-bit IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from trisketch.operators.edges import edge_endpoints, orient_edges
from trisketch.plans.combine import union_by_name
from trisketch.plans.prefix import add_row_index
from trisketch.plans.scratch import ScratchTable, materialize, scratch_scope
from trisketch.plans.skew import lookup_join
from trisketch.stores.commits import Table, TableSet

NUMBERS = Table("numbers", {"vertex": "BIGINT", "number": "INT"})
EDGES = Table("edges", {"u": "BIGINT", "v": "BIGINT", "new_u": "INT", "new_v": "INT"})
MOST_VERTICES = 2**31


class IndexedGraph:
    """A simple graph whose vertices are assigned contiguous zero-based indices in arrival order.

    A load commits its new indices and edges atomically and never modifies existing ones. An interrupted load therefore
    leaves the store unchanged, and loads are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = TableSet(spark, root, [NUMBERS, EDGES], keeps_base=True)

    def load(self, deliveries_df: DataFrame) -> None:
        """Append the ``u, v`` edges of one complete delivery, or of several identified by a ``batch_id`` column.

        New vertices are indexed by their earliest delivery and then by ID, so the result does not depend on how many
        consecutive deliveries are loaded at once. Raises ``OverflowError`` if the indices would exceed 32 bits.
        """
        edges_df, index_df = self._tables.read_together(EDGES, NUMBERS)
        min_batch_id = F.min(
            "batch_id" if "batch_id" in deliveries_df.columns else lit(0)
        ).alias("batch_id")
        with scratch_scope(deliveries_df.sparkSession):
            incoming = ScratchTable.write(
                orient_edges(deliveries_df).groupBy("u", "v").agg(min_batch_id),
                "offered-edges",
            )
            existing_edges_df = lookup_join(
                edges_df,
                incoming.frame,
                ["u", "v"],
                incoming.rows,
                "left_semi",
                lambda: None,
            )
            new_edges = ScratchTable.write(
                incoming.frame.join(existing_edges_df, ["u", "v"], "left_anti"),
                "new-edges",
            )
            if not new_edges.rows:
                return
            endpoints = ScratchTable.write(
                edge_endpoints(new_edges.frame, ["batch_id"])
                .groupBy("vertex")
                .agg(min_batch_id),
                "ends",
            )
            matched_df = materialize(
                lookup_join(
                    index_df,
                    endpoints.frame,
                    ["vertex"],
                    endpoints.rows,
                    "left_semi",
                    lambda: None,
                ),
                "known",
            )
            new_vertices = ScratchTable.write(
                endpoints.frame.join(matched_df, "vertex", "left_anti"), "newcomers"
            )
            next_index = index_df.count()
            if next_index + new_vertices.rows > MOST_VERTICES:
                raise OverflowError(
                    f"{next_index + new_vertices.rows} vertices cannot be numbered in 32 bits"
                )

            with self._tables.commit() as commit:
                ranked_df = add_row_index(
                    new_vertices, [col("batch_id"), col("vertex")], "place"
                )
                inserted_df = commit.write(
                    NUMBERS, ranked_df.withColumn("number", col("place") + next_index)
                ).frame
                remapped_df = new_edges.frame
                for key in ("u", "v"):
                    remapped_df = lookup_join(
                        remapped_df,
                        union_by_name(matched_df, inserted_df).toDF(key, f"new_{key}"),
                        [key],
                        endpoints.rows,
                    )
                commit.write(EDGES, remapped_df)

    def numbers(self) -> DataFrame:
        """Return the vertex-to-index mapping as ``vertex, number``."""
        return self._tables.read(NUMBERS)

    def edges(self) -> DataFrame:
        """Return the distinct edges (``u < v``) with their endpoint indices as ``u, v, new_u, new_v``."""
        return self._tables.read(EDGES)

    def export(self, folder: str) -> None:
        """Write the reindexed edges to a new directory in the edge file format read by the counting jobs."""
        self.edges().select(concat_ws(",", "new_u", "new_v")).write.text(str(folder))

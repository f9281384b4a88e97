"""A persistent graph that supports vertex deletion and incrementally updates the remaining vertices' metrics."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trisketch.operators.clustering import vertex_clustering
from trisketch.operators.edges import canonical_edges, edge_endpoints
from trisketch.operators.graph import Graph
from trisketch.plans.combine import add_up, count_by
from trisketch.plans.scratch import ScratchTable, scratch_scope
from trisketch.plans.skew import lookup_join
from trisketch.sources.files import join_path
from trisketch.stores.commits import RETENTION_SECONDS, Table, TableSet, sum_by_key
from trisketch.stores.filing import EDGE_COLUMNS, bucket_edges, lookup_edges_by_vertex

VERTEX_METRICS = ("degree", "triangles", "lost_edges", "lost_triangles")
EDGES = Table("edges", EDGE_COLUMNS, ordered_by="bucket")
VERTICES = Table(
    "vertices",
    dict.fromkeys(("vertex", *VERTEX_METRICS), "BIGINT"),
    sum_by_key("vertex"),
)
DELETED_VERTICES = Table("deleted", {"vertex": "BIGINT"})


def _exclude_deleted(
    df: DataFrame, tombstones_df: DataFrame, *vertex_cols: str
) -> DataFrame:
    filtered_df = df
    if n_deleted := tombstones_df.count():
        for key in vertex_cols:
            filtered_df = lookup_join(
                filtered_df, tombstones_df.toDF(key), [key], n_deleted, "left_anti"
            )
    return filtered_df.select(*df.columns)


class PurgeableGraph:
    """A simple graph stored as mutually consistent ``edges`` and ``vertices`` tables.

    Deletes are soft: they commit only tombstones and metric deltas for the deleted vertices and their neighbours.
    Only those vertices' edges are read, and triangles are searched only in the subgraph they induce. Deleted edges
    are hidden from subsequent reads, but remain in the data files until ``clean_up`` rewrites them.
    """

    def __init__(
        self, spark: SparkSession, root: str, retention: float = RETENTION_SECONDS
    ) -> None:
        self._tables = TableSet(
            spark, root, [EDGES, VERTICES, DELETED_VERTICES], retention, keeps_base=True
        )

    def initialize(self, edges_df: DataFrame) -> None:
        """Write the initial tables. This is a no-op if the store already exists, so jobs are safe to rerun."""
        if self._tables.next_version == 0:
            with scratch_scope(edges_df.sparkSession), self._tables.commit() as commit:
                canonical_df = ScratchTable.write(
                    canonical_edges(edges_df), "edges"
                ).frame
                commit.write(EDGES, bucket_edges(canonical_df))
                commit.write(
                    VERTICES,
                    vertex_clustering(canonical_df).selectExpr(
                        "*", "0 lost_edges", "0 lost_triangles"
                    ),
                )

    def delete(self, requests_df: DataFrame) -> None:
        """Soft-delete each requested ``vertex`` and its incident edges. IDs that are not in the graph are ignored."""
        if self._tables.next_version == 0:
            raise RuntimeError(
                f"initialize the store at {self._tables.root} before deleting from it"
            )
        edges_df, vertices_df, tombstones_df = self._tables.read_together(
            *self._tables.tables, folded=False
        )
        with scratch_scope(requests_df.sparkSession):
            pending = ScratchTable.write(
                requests_df.select("vertex")
                .distinct()
                .join(tombstones_df, "vertex", "left_anti"),
                "requests",
            )
            matched_df = lookup_join(
                vertices_df.select("vertex"),
                pending.frame,
                ["vertex"],
                pending.rows,
                "left_semi",
                lambda: None,
            )
            to_delete = ScratchTable.write(matched_df.distinct(), "deleted-vertices")
            if not to_delete.rows:
                return

            incident_df = (
                _exclude_deleted(
                    lookup_edges_by_vertex(edges_df, to_delete), tombstones_df, "u", "v"
                )
                .select("u", "v")
                .distinct()
            )
            affected = ScratchTable.write(
                count_by(edge_endpoints(incident_df), ["vertex"], "edges"),
                "touched-vertices",
            )
            flags_df = affected.frame.join(
                to_delete.frame.selectExpr("vertex", "true AS gone"), "vertex", "left"
            )
            subgraph_df = lookup_edges_by_vertex(edges_df.filter("side = 0"), affected)
            for key in ("u", "v"):
                subgraph_df = lookup_join(
                    subgraph_df,
                    flags_df.drop("edges").toDF(key, f"gone_{key}"),
                    [key],
                    affected.rows,
                )
            graph = Graph.from_simple(
                subgraph_df.selectExpr(
                    "u", "v", "coalesce(gone_u, gone_v, false) AS label"
                )
            )
            removed_triangles_df = graph.triangles().filter("ab OR ac OR bc")
            deltas_df = add_up(
                ["vertex"],
                affected.frame.selectExpr(
                    "vertex", "-edges AS degree", "edges AS lost_edges"
                ),
                removed_triangles_df.selectExpr(
                    "explode(array(a, b, c)) AS vertex",
                    "-1 AS triangles",
                    "1 AS lost_triangles",
                ),
            )
            with self._tables.commit() as commit:
                commit.write(DELETED_VERTICES, to_delete.frame)
                commit.write(VERTICES, deltas_df)

    def clean_up(self) -> list[str]:
        """Purge soft-deleted vertices by rewriting the tables and immediately deleting the old files.

        In-flight reads may fail. Only directories written by this instance are deleted. Returns the superseded
        directories from earlier runs, which are no longer read but must also be deleted to complete the erasure.
        """
        if not self._tables.read(DELETED_VERTICES).isEmpty():
            edges_df, tombstones_df = self._tables.read_together(
                EDGES, DELETED_VERTICES
            )
            with scratch_scope(self._tables.spark), self._tables.commit(
                replace=True
            ) as commit:
                commit.write(
                    EDGES,
                    _exclude_deleted(
                        edges_df, tombstones_df, "u", "v"
                    ).repartitionByRange("bucket", "u", "v"),
                )
                commit.write(VERTICES, self.vertices())
        return self._tables.remove_superseded()

    def follow(self, requests_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start a streaming query that applies delete requests. Without a ``trigger``, it stops once caught up."""
        return (
            requests_df.writeStream.foreachBatch(
                lambda batch_df, _: self.delete(batch_df)
            )
            .option("checkpointLocation", join_path(self._tables.root, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def edges(self) -> DataFrame:
        """Return the remaining edges as ``u, v`` with ``u < v``."""
        edges_df, tombstones_df = self._tables.read_together(EDGES, DELETED_VERTICES)
        return _exclude_deleted(
            edges_df.filter("side = 0").select("u", "v"), tombstones_df, "u", "v"
        )

    def vertices(self) -> DataFrame:
        """Return ``vertex, degree, triangles, lost_edges, lost_triangles`` for each initial vertex not yet deleted."""
        return _exclude_deleted(
            *self._tables.read_together(VERTICES, DELETED_VERTICES), "vertex"
        )

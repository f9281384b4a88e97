"""Connected components by iterative graph contraction. The iteration count is independent of graph diameter."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    size,
    when,
    xxhash64,
)

from trisketch.plans.blocks import distinct
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import lookup_join, sample_hot_keys, spread, task_count

# Approximate upper bound on the edges a task contracts at once, regardless of partition size.
LINKS_PER_CHUNK = 2_000_000


def _contract_chunks(links: DataFrame, seed: int, measure: bool) -> DataFrame:
    """Contract each chunk of edges into star graphs rooted at the nodes with the lowest random rank.

    Returns ``node, root, distance``. ``distance`` is the hop count to the root if ``measure`` is set, otherwise 0.
    """
    chunk_size = LINKS_PER_CHUNK

    def bfs_distances(edges: np.ndarray, root: np.ndarray) -> np.ndarray:
        neighbors = edges[::-1].ravel()[np.argsort(edges.ravel())]
        offsets = np.append(0, np.cumsum(np.bincount(edges.ravel())))
        distance = np.where(root == np.arange(len(root)), 0, -1)
        queue = np.flatnonzero(distance == 0).tolist()
        distance = distance.tolist()
        for node in queue:
            for neighbor in neighbors[offsets[node] : offsets[node + 1]].tolist():
                if distance[neighbor] < 0:
                    distance[neighbor] = distance[node] + 1
                    queue.append(neighbor)
        return np.array(distance)

    def index_nodes(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes sorted by rank and the edges as node indices. Consumes ``batches`` to free memory."""
        ranks = distinct(
            np.concatenate(
                [batch[f"rank_{end}"].to_numpy() for batch in batches for end in "xy"]
            )
        )
        nodes, edges = np.empty_like(ranks), []
        while batches:
            x, y, *batch_ranks = (
                column.to_numpy() for column in batches.pop(0).columns
            )
            edges.append(np.searchsorted(ranks, batch_ranks).astype(np.int32))
            nodes[edges[-1]] = x, y
        return nodes, np.concatenate(edges, axis=1)

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, edges = index_nodes(batches)
        root = np.arange(len(nodes), dtype=np.int32)
        all_edges = edges
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        distance = bfs_distances(all_edges, root) if measure else np.zeros_like(nodes)
        return pa.record_batch(
            {"node": nodes, "root": nodes[root], "distance": distance}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            n_rows += batch.num_rows
            if n_rows >= chunk_size:
                yield contract_chunk(chunk)
                chunk, n_rows = [], 0
        if n_rows:
            yield contract_chunk(chunk)

    # For a fixed seed, xxhash64 is a bijection on BIGINTs, so ranks never collide.
    ranked_df = links.select(
        "x", "y", *(xxhash64(lit(seed), end).alias(f"rank_{end}") for end in "xy")
    )
    return ranked_df.mapInArrow(
        contract_partition, "node BIGINT, root BIGINT, distance BIGINT"
    )


def _contract(links: DataFrame, measure: bool = False) -> list[ScratchTable]:
    """Contract the graph and return one table per iteration with each node's ``parent`` and ``distance`` to it.

    Each iteration contracts the edges chunk by chunk. A node assigned to several roots produces edges between
    those roots, which are the input to the next iteration. Ranks are re-randomized every time, so each iteration
    is expected to remove a constant fraction of the nodes (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    contractions: list[ScratchTable] = []
    for seed in count():
        rank = xxhash64(lit(seed), "root")
        # A node has at most one root per chunk.
        merged_df = (
            _contract_chunks(links, seed, measure)
            .groupBy("node")
            .agg(
                min_by("root", rank).alias("parent"),
                min_by("distance", rank).alias("distance"),
                collect_set("root").alias("roots"),
            )
        )
        contractions.append(
            ScratchTable.write(merged_df, "components", links=F.sum(size("roots") - 1))
        )
        n_remaining = contractions[-1].metrics["links"]
        if not n_remaining:
            return contractions
        links = contractions[-1].frame.select(
            explode("roots").alias("x"), col("parent").alias("y")
        )
        # Partition edges by their higher-ranked endpoint, so that node sees every neighbor it could merge into.
        x_is_higher = xxhash64(lit(seed + 1), "x") > xxhash64(lit(seed + 1), "y")
        owner = when(x_is_higher, col("x")).otherwise(col("y"))
        links = links.filter("x <> y").withColumn("owner", owner)
        hot_owners = (
            sample_hot_keys(links, ["owner"]) if n_remaining > LINKS_PER_CHUNK else None
        )
        links = spread(
            links.distinct(),
            "owner",
            hot_owners,
            task_count(links.sparkSession, n_remaining),
        )


def _propagate_parent_labels(
    contractions: list[ScratchTable], label: Column, kind: str
) -> DataFrame:
    """Propagate labels from the last iteration back to the first and return its ``node, label`` rows.

    ``label`` may reference ``inherited``, the parent's label in the next iteration, which has SQL type ``kind``.
    """
    labeled_df, n_labeled = None, 0
    for contraction in reversed(contractions):
        if labeled_df is None:
            nodes_df = contraction.frame.withColumn("inherited", lit(None).cast(kind))
        else:
            parents_df = labeled_df.toDF("parent", "inherited")
            nodes_df = lookup_join(
                contraction.frame.drop("roots"),
                parents_df,
                ["parent"],
                n_labeled,
                "left",
            )
        labeled_df = nodes_df.select("node", label)
        n_labeled = contraction.rows
    return labeled_df


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of the BIGINT edges ``x, y``. A component's ID is a member node."""
    return _propagate_parent_labels(
        _contract(links), coalesce("inherited", "parent").alias("component"), "BIGINT"
    )


def locality_order(links: DataFrame) -> DataFrame:
    """Return ``node, position``, an array sort key that keeps components contiguous and most neighbors close."""
    position = array_append(
        coalesce("inherited", array("parent")), col("distance")
    ).alias("position")
    return _propagate_parent_labels(
        _contract(links, measure=True), position, "ARRAY<BIGINT>"
    )

"""Triangle counting over an insert-only stream of edges."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, explode, expr, lit
from pyspark.sql.types import StructType

from trisketch.functions.hashing import DEFAULT_SEED, HashParams, uniform_hash
from trisketch.functions.stats import upper_median
from trisketch.operators.coloring import color_samples
from trisketch.operators.edges import canonical_edges, orient_edges
from trisketch.operators.graph import TRIANGLE_EDGES, Graph, Multigraph
from trisketch.plans.combine import add_up, numbers, union_by_name
from trisketch.plans.prefix import running_totals
from trisketch.plans.ranking import nth_smallest
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.sources.files import escape_glob, join_path
from trisketch.stores.commits import Commit, Table, TableSet, latest_by_key
from trisketch.stores.filing import EDGE_COLUMNS, bucket_edges, lookup_edges_by_vertex
from trisketch.streaming.adjacency import lookup_prior_edges
from trisketch.streaming.job import MIN_BATCH_ID, StreamJob, with_batch_id
from trisketch.validation import require_positive

# Sentinel batch ID for the graph's initial edges.
BEFORE_ALL_BATCHES = MIN_BATCH_ID
HASH_RANGE = 2**63


def _deduplicate_edges(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id", "u", "v").agg(F.min("batch_id").alias("batch_id"))


def _deduplicate_and_bucket_edges(rows: DataFrame) -> DataFrame:
    return bucket_edges(_deduplicate_edges(rows))


EDGES = Table(
    "edges",
    {"run_id": "INT", "batch_id": "BIGINT", **EDGE_COLUMNS},
    _deduplicate_and_bucket_edges,
    ordered_by="bucket",
)
GROWTH = Table(
    "growth",
    {
        "run_id": "INT",
        "batch_id": "BIGINT",
        "new_edges": "BIGINT",
        "new_triangles": "BIGINT",
        "triangles": "BIGINT",
    },
    latest_by_key("batch_id"),
    ordered_by="batch_id",
)
INITIAL = Table("edges", {"u": "BIGINT", "v": "BIGINT"})


def _unpack_batch_labels(rows: DataFrame, *label_cols: str) -> DataFrame:
    """Normalise ``label_cols`` to ``now, was`` structs. A scalar batch ID marks a new edge, so its ``was`` is null."""
    scalar_cols = (
        name
        for name in label_cols
        if not isinstance(rows.schema[name].dataType, StructType)
    )
    return rows.withColumns(
        {
            name: expr(f"struct({name} AS now, bigint(NULL) AS was)")
            for name in scalar_cols
        }
    )


def _compute_count_deltas(rows: DataFrame, delta_col: str) -> DataFrame:
    """For each row whose batch changed, emit +1 for its current batch (``now``) and -1 for any previous (``was``)."""
    deltas = rows.filter("NOT now <=> was").selectExpr(
        "run_id", f"stack(2, now, 1, was, -1) AS (batch_id, {delta_col})"
    )
    return deltas.filter("batch_id IS NOT NULL")


class IncrementalGraphJob(StreamJob):
    """Incrementally counts the triangles of one subgraph per run, after each batch of ``batch_id, u, v`` rows.

    An edge is attributed to the first batch that contained it, and a triangle to the latest batch of its three edges.
    A micro-batch searches only the neighbourhood of its own edges, once for all the batches it contains. Prior edges
    come from keyed state, or from the stored table for hubs, so the cost is independent of the rest of the graph.
    If late rows arrive for an earlier batch, the totals from that batch onwards are rewritten.
    """

    tables = (EDGES, GROWTH)
    output_mode = "update"
    large_state = True
    run_ids: Sequence[int]

    @abstractmethod
    def subgraphs(self, edges: DataFrame) -> DataFrame:
        """Return the edges of each run's subgraph, tagged with ``run_id``."""

    def plan(self, stream: DataFrame) -> DataFrame:
        """Union the input rows with the prior edges at their endpoints. Only prior edges have a ``vertex``."""
        rows = stream.select("batch_id", "u", "v")
        # Rows with a null batch ID get their micro-batch's ID, so they precede any rows that look them up later.
        filled_rows = rows.withColumn(
            "batch_id", coalesce("batch_id", lit(BEFORE_ALL_BATCHES))
        )
        return union_by_name(
            rows, lookup_prior_edges(self.subgraphs(orient_edges(filled_rows)))
        )

    def edges(self) -> DataFrame:
        """Return the stored edges as ``run_id, u, v, batch_id``, with the first batch that contained each."""
        return _deduplicate_edges(self.store.read(EDGES, folded=False))

    def _earlier(self, staged_batch: ScratchTable) -> DataFrame:
        """Return the prior edges as ``run_id, u, v, was``. The result may contain duplicates."""
        prior_edges = orient_edges(
            staged_batch.frame.selectExpr(
                "run_id", "vertex AS u", "neighbor AS v", "batch_id"
            )
        )
        if staged_batch.metrics["hubs"] and self.store.next_version:
            hubs = ScratchTable.write(
                staged_batch.frame.filter(
                    "vertex IS NOT NULL AND neighbor IS NULL"
                ).select("vertex"),
                "hubs",
            )
            prior_edges = union_by_name(
                prior_edges,
                lookup_edges_by_vertex(self.store.read(EDGES, folded=False), hubs),
            )
        return prior_edges.selectExpr("run_id", "u", "v", "batch_id AS was")

    def _nearby(
        self, incoming_edges: DataFrame, staged_batch: ScratchTable
    ) -> DataFrame:
        """Return the distinct incoming and prior edges as ``run_id, u, v, label``, labelled with their batch IDs."""
        if not (staged_batch.metrics["earlier"] and self.store.next_version):
            # The incoming edges are already distinct, and there are no prior edges to merge. The triangle search copies
            # a label once per wedge (two-edge path), so use a scalar batch ID instead of a struct.
            return incoming_edges.selectExpr("run_id", "u", "v", "batch_id AS label")
        batch_label = expr(
            "struct(least(min(batch_id), min(was)) AS now, min(was) AS was) AS label"
        )
        return (
            union_by_name(incoming_edges, self._earlier(staged_batch))
            .groupBy("run_id", "u", "v")
            .agg(batch_label)
        )

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        staged_batch = ScratchTable.write(
            with_batch_id(batch, commit),
            "micro-batch",
            first=expr("min(if(vertex IS NULL, batch_id, NULL))"),
            earlier=count("vertex"),
            hubs=expr("count(vertex) - count(neighbor)"),
        )
        if (first_batch_id := staged_batch.metrics["first"]) is None:
            return
        rows = staged_batch.frame.filter("vertex IS NULL").select("batch_id", "u", "v")
        incoming_edges = commit.write(
            EDGES, _deduplicate_and_bucket_edges(self.subgraphs(orient_edges(rows)))
        ).frame.filter("side = 0")
        neighborhood = materialize(self._nearby(incoming_edges, staged_batch), "nearby")
        triangles = Graph(neighborhood, ["run_id"]).triangles(with_corners=False)
        triangle_batches = _unpack_batch_labels(triangles, *TRIANGLE_EDGES).selectExpr(
            "run_id",
            "greatest(ab.now, ac.now, bc.now) AS now",
            "if(ab.was IS NULL OR ac.was IS NULL OR bc.was IS NULL, NULL, greatest(ab.was, ac.was, bc.was)) AS was",
        )

        prior_totals = self.last_batch_before(GROWTH, first_batch_id).selectExpr(
            "run_id", "triangles AS opening"
        )
        deltas = add_up(
            ["run_id", "batch_id"],
            rows.select("batch_id", explode(lit(list(self.run_ids))).alias("run_id")),
            self.store.read(GROWTH)
            .filter(col("batch_id") >= first_batch_id)
            .drop("triangles"),
            prior_totals.withColumn("batch_id", lit(first_batch_id)),
            _compute_count_deltas(
                _unpack_batch_labels(neighborhood, "label").select("run_id", "label.*"),
                "new_edges",
            ),
            _compute_count_deltas(triangle_batches, "new_triangles"),
        )
        deltas = ScratchTable.write(
            deltas.selectExpr("*", "opening + new_triangles AS step"), "growth-steps"
        )
        commit.write(
            GROWTH,
            running_totals(deltas, {"triangles": "step"}, ["batch_id"], ["run_id"]),
        )


class RunningTriangleCount(IncrementalGraphJob):
    """Computes the exact triangle count after each batch, for a graph bootstrapped from ``initial_edges``.

    ``initial_edges`` is read once, before the job first starts, and is included in the first micro-batch.
    """

    run_ids = (0,)

    def __init__(
        self, spark: SparkSession, root: str, initial_edges: DataFrame | None = None
    ) -> None:
        super().__init__(spark, root)
        self.initial_edges = initial_edges

    def plan(self, stream: DataFrame) -> DataFrame:
        # Only a stream can populate keyed state, so persist the initial graph and read it back as a second stream.
        initial_store = TableSet(
            self.spark, join_path(self.store.root, "initial"), [INITIAL]
        )
        if (
            self.initial_edges is not None
            and initial_store.next_version == self.store.next_version == 0
        ):
            with initial_store.commit() as commit:
                commit.write(INITIAL, canonical_edges(self.initial_edges))
        for folder in initial_store.folders(INITIAL):
            initial_stream = stream.sparkSession.readStream.schema(
                INITIAL.schema
            ).parquet(escape_glob(folder))
            stream = union_by_name(
                stream, initial_stream.withColumn("batch_id", lit(BEFORE_ALL_BATCHES))
            )
        return super().plan(stream)

    def subgraphs(self, edges: DataFrame) -> DataFrame:
        return edges.withColumn("run_id", lit(0))

    def result(self) -> DataFrame:
        """Return ``batch_id, new_edges, new_triangles, triangles`` for every batch, even one that adds no edges."""
        return (
            self.store.read(GROWTH)
            .filter(col("batch_id") > BEFORE_ALL_BATCHES)
            .drop("run_id")
        )


class RunningTriangleEstimate(IncrementalGraphJob):
    """Computes the median colour-sampling estimate after each batch. Only monochromatic edges are stored."""

    def __init__(
        self, spark: SparkSession, root: str, colors: int, params: HashParams
    ) -> None:
        require_positive(colors=colors)
        super().__init__(spark, root, colors=colors, params=params)
        self.colors, self.params = colors, params
        self.run_ids = [row.idx for row in params.rows]

    def subgraphs(self, edges: DataFrame) -> DataFrame:
        return color_samples(edges, self.colors, self.params)

    def result(self) -> DataFrame:
        """Return ``batch_id, estimate``."""
        median = upper_median(collect_list("triangles"), len(self.params))
        return (
            self.store.read(GROWTH)
            .groupBy("batch_id")
            .agg((median * self.colors**2).alias("estimate"))
        )


class FixedMemoryTriangleEstimate(StreamJob):
    """Estimates the triangle count of a ``u, v`` stream in a single pass, storing at most ``budget`` edges.

    Uses bottom-k sampling: the sample is the ``budget`` edges with the lowest hashes. Duplicate and reversed edges
    have the same hash, so they cannot bias the sample, which is also independent of arrival order. If the sample
    covers a fraction ``p`` of the hash range, it contains a given triangle with probability ``p**3``. As long as
    all edges fit, ``p`` is 1 and the count is exact.
    """

    SAMPLE = Table("sample", {"u": "BIGINT", "v": "BIGINT"})
    CUTOFF = Table("cutoff", {"highest_hash": "BIGINT"})
    tables = (SAMPLE, CUTOFF)
    replaces_state = True

    def __init__(
        self, spark: SparkSession, root: str, budget: int, seed: int = DEFAULT_SEED
    ) -> None:
        require_positive(budget=budget)
        super().__init__(spark, root, budget=budget, seed=seed)
        self.budget, self.seed = budget, seed

    def _state(self) -> tuple[DataFrame, int]:
        sample, cutoff = self.store.read_together(*self.tables)
        cutoff_row = cutoff.first()
        return sample, cutoff_row.highest_hash if cutoff_row else HASH_RANGE - 1

    def plan(self, stream: DataFrame) -> DataFrame:
        return orient_edges(stream.select("u", "v"))

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        sample, hash_cutoff = self._state()
        hashed_edges = union_by_name(batch, sample).withColumn(
            "hash", uniform_hash(self.seed, "u", "v")
        )
        candidates = ScratchTable.write(
            hashed_edges.filter(col("hash") <= hash_cutoff).distinct(), "candidates"
        )
        if candidates.rows > self.budget:
            hash_cutoff = (
                nth_smallest(candidates.frame, "hash", self.budget + 1, 0, hash_cutoff)
                - 1
            )
        commit.write(self.SAMPLE, candidates.frame.filter(col("hash") <= hash_cutoff))
        commit.write(self.CUTOFF, numbers(self.spark, "highest_hash", [hash_cutoff]))

    def result(self) -> DataFrame:
        """Return a single row of ``budget, estimate``."""
        sample, hash_cutoff = self._state()
        scale = (HASH_RANGE / (hash_cutoff + 1)) ** 3
        return (
            Multigraph(sample)
            .triangle_counts()
            .select(
                lit(self.budget).cast("bigint").alias("budget"),
                (col("triangles") * scale).alias("estimate"),
            )
        )

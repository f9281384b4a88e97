"""Co-occurrence graphs, where two members are adjacent if they share a basket, such as two parts in one order."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from trisketch.functions.hashing import HashParams
from trisketch.functions.stats import (
    floor_div,
    coalesce_zero,
    n_choose_2,
    total,
    n_choose_3,
    upper_median,
)
from trisketch.operators.coloring import is_monochromatic
from trisketch.operators.edges import canonical_edges, orient_edges
from trisketch.operators.graph import TRIANGLE_VERTICES, Graph, TiledGraph
from trisketch.plans.combine import add_up, count_by, union_by_name
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.plans.skew import lookup_join, task_count, with_group_stats
from trisketch.validation import require_positive

# Baskets with more members than this are treated as large and split into blocks for pair generation.
BASKET_BLOCK_SIZE = 256
# Sample ID of the full graph. Every other sample is one colour class of one run, with ID ``run * colors + color``.
WHOLE_GRAPH = -1


class _Baskets:
    """The ``basket, member`` rows of a table, and the sizes of its large baskets."""

    def __init__(self, rows: DataFrame, basket: str, member: str) -> None:
        self.members = rows.select(
            col(basket).alias("basket"), col(member).alias("member")
        ).dropna()
        size = col("size")
        pair_counts = (
            total(when(condition, size * (size / 2)))
            for condition in (lit(True), size <= BASKET_BLOCK_SIZE)
        )
        self._n_pairs, self.n_small_pairs, max_size = (
            self._sizes().agg(*pair_counts, coalesce_zero(F.max(size))).first()
        )
        self.large = None
        if max_size > BASKET_BLOCK_SIZE:
            self.members = materialize(self.members.distinct(), "basket-members")
            sizes = self._sizes().filter(col("size") > BASKET_BLOCK_SIZE)
            large_baskets = ScratchTable.write(sizes, "large-baskets")
            self.large = large_baskets if large_baskets.rows else None

    def _sizes(self) -> DataFrame:
        return count_by(self.members, ["basket"], "size")

    def in_large_baskets(self, how: str = "left_semi") -> DataFrame:
        return lookup_join(
            self.members, self.large.frame, ["basket"], self.large.rows, how
        )

    def pairs(self, small_only: bool = False) -> DataFrame:
        """Return ``u, v`` for every pair of members in each basket, skipping large baskets if ``small_only``."""
        members, n_blocks_sql = self.members, "1L"
        if self.large and small_only:
            members = self.in_large_baskets("left_anti")
        elif self.large:
            members = self.in_large_baskets("left")
            n_blocks_sql = f"coalesce(ceil(size / {BASKET_BLOCK_SIZE}), 1)"
        # Replicate each member to every tile (pair of blocks) of the basket that includes its own block.
        replicated = members.selectExpr(
            "*",
            f"pmod(xxhash64(member), {n_blocks_sql}) AS own",
            f"explode(sequence(0, {n_blocks_sql} - 1)) AS other",
        ).selectExpr(
            "basket",
            "member",
            "own",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
        tile_keys = ("basket", "low", "high")
        num_partitions = task_count(
            members.sparkSession,
            int(self.n_small_pairs if small_only else self._n_pairs),
        )
        tiles = (
            replicated.repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
            .agg(
                *(
                    expr(
                        f"collect_set(if(own = {side}, member, NULL)) AS {side}_members"
                    )
                    for side in tile_keys[1:]
                )
            )
        )
        pairs = tiles.withColumn("u", explode("low_members")).withColumn(
            "v", explode("high_members")
        )
        return pairs.filter("low < high OR u < v").select("u", "v")


def cooccurrence_edges(rows: DataFrame, basket: str, member: str) -> DataFrame:
    """Return the ``u, v`` edges of the simple graph that connects members sharing a basket.

    A basket of ``n`` members is a clique, so the output includes all its ``n * (n - 1) / 2`` edges. Large baskets
    are split into blocks so that each pair of blocks can be expanded by a different task.
    """
    return canonical_edges(_Baskets(rows, basket, member).pairs())


def cooccurrence_triangles(
    rows: DataFrame, basket: str, member: str, colors: int, params: HashParams
) -> DataFrame:
    """Return one row of ``n_vertices, n_edges, triangles, estimate`` for the ``cooccurrence_edges`` graph.

    ``estimate`` is the median of the colouring runs. Only small baskets are expanded into edges. Triangles with
    an edge in a large basket are counted in closed form by ``_EquivalenceClasses``.
    """
    require_positive(colors=colors)
    baskets = _Baskets(rows, basket, member)
    pairs = baskets.pairs(small_only=True)
    if baskets.large:
        classes = _EquivalenceClasses(baskets.in_large_baskets(), colors, params)
        residual_graph = classes.outside(Graph.from_raw(pairs))
        stats = add_up(
            (),
            _add_graph_stats(TiledGraph(residual_graph.edges), colors, params),
            *classes.figures(residual_graph),
        )
    else:
        stats = _add_graph_stats(
            TiledGraph(pairs, int(baskets.n_small_pairs)), colors, params
        )
    estimate = (
        upper_median(array(*(f"run_{row.idx}" for row in params.rows)), len(params))
        * colors**2
    )
    return stats.select(
        "n_vertices", "n_edges", "triangles", estimate.alias("estimate")
    )


def _add_graph_stats(graph: TiledGraph, colors: int, params: HashParams) -> DataFrame:
    run_counts = (
        count_if(is_monochromatic(TRIANGLE_VERTICES, colors, params, row)).alias(
            f"run_{row.idx}"
        )
        for row in params.rows
    )
    counts = graph.triangles().agg(count("*").alias("triangles"), *run_counts)
    return counts.selectExpr(
        "*",
        f"{graph.vertices().count()}L AS n_vertices",
        f"{graph.n_edges}L AS n_edges",
    )


class _EquivalenceClasses:
    """Members of large baskets, grouped into equivalence classes by the set of large baskets they belong to.

    Each class is a clique, and two classes that share a basket are fully connected. The cost therefore scales with
    the number of classes, at most ``2**n - 1`` for ``n`` large baskets, rather than the number of member pairs.
    Class IDs are negative.
    """

    def __init__(self, members: DataFrame, colors: int, params: HashParams) -> None:
        self.colors, self.params = colors, params
        members = materialize(
            members.selectExpr("basket", "bigint(member) AS vertex"),
            "large-basket-members",
        )
        # Fingerprint each basket set with two sums of 64-bit hashes, since the set may be too large to collect.
        hash_sums = (
            F.sum(xxhash64(lit(salt), "basket").cast("decimal(38,0)")).alias(salt)
            for salt in ("x", "y")
        )
        signatures = materialize(
            members.groupBy("vertex").agg(*hash_sums), "basket-signatures"
        )
        assignments = with_group_stats(
            signatures, ["x", "y"], F.min("vertex").alias("leader")
        )
        assignments = ScratchTable.write(
            assignments.selectExpr(
                "vertex", "leader", "-1 - monotonically_increasing_id() AS class"
            ),
            "led",
        )
        representatives = assignments.frame.filter("vertex = leader")
        vertex_classes = lookup_join(
            assignments.frame.drop("class"),
            representatives.drop("vertex"),
            ["leader"],
            assignments.rows,
        )
        self.members = ScratchTable.write(
            vertex_classes.select("vertex", "class"), "basket-classes"
        )
        basket_classes = lookup_join(
            members, representatives, ["vertex"], assignments.rows
        )
        self.joined = ScratchTable.write(
            cooccurrence_edges(basket_classes, "basket", "class"), "joined-classes"
        )

    def outside(self, graph: Graph) -> Graph:
        """Return the residual graph of edges in no large basket, with nullable endpoint classes ``class_u, class_v``."""
        edges = graph.edges
        for endpoint in ("u", "v"):
            classes = self.members.frame.toDF(endpoint, f"class_{endpoint}")
            edges = lookup_join(
                edges,
                classes,
                [endpoint],
                self.members.rows,
                "left",
                graph.hub_vertices,
            )
        symmetric_class_edges = union_by_name(
            *(
                self.joined.frame.toDF(*names)
                for names in permutations(("class_u", "class_v"))
            )
        )
        unmatched_edges = lookup_join(
            edges,
            symmetric_class_edges,
            ["class_u", "class_v"],
            2 * self.joined.rows,
            "left_anti",
        )
        return Graph.from_simple(
            unmatched_edges.filter("(class_u = class_v) IS NOT TRUE")
        )

    def _per_sample(self, rows: DataFrame, *vertex_cols: str) -> DataFrame:
        """Replicate each row once per ``sample`` that contains all the vertices in ``vertex_cols``."""
        sample_ids = (
            when(
                is_monochromatic(
                    [vertex_cols[0], *vertex_cols], self.colors, self.params, row
                ),
                row.idx * self.colors,
            )
            + self.params.bucket(vertex_cols[0], row, self.colors)
            for row in self.params.rows
        )
        return rows.withColumn(
            "sample", explode(array(lit(WHOLE_GRAPH), *sample_ids))
        ).dropna(subset="sample")

    def figures(self, residual_graph: Graph) -> list[DataFrame]:
        """Return the counts that the large baskets add to those of ``residual_graph``.

        Triangles are enumerated in one weighted graph per sample, whose nodes are the classes and the endpoints of
        residual edges. Each of its edges represents either two fully connected classes, or ``n`` residual edges
        between two classes or between a vertex and a class.
        """
        sampled_members = self._per_sample(self.members.frame, "vertex")
        sizes = ScratchTable.write(
            count_by(sampled_members, ["sample", "class"], "n"), "class-sizes"
        )
        u_sizes = sizes.frame.toDF("sample", "u", "size_u")
        class_edges = self.joined.frame.join(u_sizes, "u")
        class_edges = lookup_join(
            class_edges,
            sizes.frame.toDF("sample", "v", "size_v"),
            ["sample", "v"],
            sizes.rows,
        )

        sampled_edges = self._per_sample(
            residual_graph.edges.filter("class_u IS NOT NULL OR class_v IS NOT NULL"),
            "u",
            "v",
        )
        inter_class_edges = orient_edges(
            sampled_edges.selectExpr("sample", "class_u AS u", "class_v AS v")
        )
        class_vertex_edges = sampled_edges.selectExpr(
            "sample", "stack(2, class_u, v, class_v, u) AS (u, apex)"
        ).dropna()
        class_vertex_edges = residual_graph.join_vertices(
            class_vertex_edges, residual_graph.ranks, "apex"
        ).selectExpr("sample", "u", "rank AS v")
        edge_counts = count_by(
            union_by_name(inter_class_edges, class_vertex_edges),
            ["sample", "u", "v"],
            "n",
        )
        weighted_edges = union_by_name(class_edges, edge_counts).selectExpr(
            "sample", "u", "v", "struct(size_u, size_v, n) AS label"
        )
        graph = Graph.from_simple(weighted_edges, ["sample"])

        edges = graph.edges.select("sample", "v", "label.*")
        size_u, size_v = col("size_u"), col("size_v")
        counts = union_by_name(
            sizes.frame.select(
                "sample",
                n_choose_2("n").alias("n_edges"),
                n_choose_3("n").alias("triangles"),
            ),
            edges.select(
                "sample",
                (size_u * size_v).alias("n_edges"),
                (n_choose_2(size_u) * size_v + size_u * n_choose_2(size_v)).alias(
                    "triangles"
                ),
            ),
            edges.filter("v >= 0").select("sample", n_choose_2("n").alias("triangles")),
            graph.triangles().select("sample", _triangle_weight().alias("triangles")),
        )
        run = floor_div("sample", self.colors)
        is_whole_graph = col("sample") == WHOLE_GRAPH
        totals = counts.agg(
            *(
                total(when(is_whole_graph, col(name))).alias(name)
                for name in ("n_edges", "triangles")
            ),
            *(
                total(when(run == row.idx, col("triangles"))).alias(f"run_{row.idx}")
                for row in self.params.rows
            ),
        )
        return [
            totals,
            count_by(
                self.members.frame.join(residual_graph.ranks, "vertex", "left_anti"),
                (),
                "n_vertices",
            ),
        ]


def _triangle_weight() -> Column:
    """Return the number of member triangles a weighted-graph triangle represents, or null if counted elsewhere.

    Such a member triangle has no residual edge, one residual edge between two classes, or two that share a vertex.
    """

    def class_size(vertex: str, edge: str) -> Column:
        return when(col(vertex) == least(*edge), col(f"{edge}.size_u")).otherwise(
            col(f"{edge}.size_v")
        )

    cases = [
        when(
            col("ac.n").isNull(),
            class_size("a", "ab") * class_size("b", "ab") * class_size("c", "bc"),
        )
    ]
    for vertex, first, second, opposite in (
        ("a", "ab", "ac", "bc"),
        ("b", "ab", "bc", "ac"),
        ("c", "ac", "bc", "ab"),
    ):
        n_first, n_second, n_opposite = (
            col(f"{edge}.n") for edge in (first, second, opposite)
        )
        cases.append(when(n_second.isNull(), class_size(vertex, first) * n_opposite))
        cases.append(when((col(vertex) >= 0) & n_opposite.isNull(), n_first * n_second))
    return coalesce(*cases)

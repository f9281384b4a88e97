"""Test maximal cliques, triadic closure, rewiring and stable vertex indexing against reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests import awkward_tables, brute_force
from tests.helpers import (
    MAX_ID,
    MIN_ID,
    assert_rows_equal,
    clique,
    frame,
    rows,
    write_files,
)
from trisketch.jobs.null_model import null_model_job
from trisketch.operators import rewiring
from trisketch.operators.cliques import maximal_cliques
from trisketch.operators.closure import closure_cohorts
from trisketch.operators.rewiring import rewired_edges
from trisketch.plans import scratch
from trisketch.plans.scratch import ScratchTable
from trisketch.queries import structure
from trisketch.sources.tables import read_table
from trisketch.sources.text import read_edges
from trisketch.stores import numbering
from trisketch.stores.commits import Commit
from trisketch.stores.numbering import IndexedGraph

EDGE_STREAM_SCHEMA = "batch_id BIGINT, u BIGINT, v BIGINT"


def brute_force_cliques(edges):
    adjacency = brute_force.neighbors(edges)
    cliques = []
    stack = [([vertex], set(neighbors)) for vertex, neighbors in adjacency.items()]
    while stack:
        members, common = stack.pop()
        if len(members) > 2 and not common:
            cliques.append(members)
        stack += [
            ([*members, vertex], common & adjacency[vertex])
            for vertex in common
            if vertex > members[-1]
        ]
    return sorted(cliques)


@pytest.mark.parametrize("vertices, edges", [(40, 220), (18, 300), (30, 12)])
def test_maximal_cliques_match_brute_force(spark, as_if_large, vertices, edges):
    graph = brute_force.random_graph(edges, vertices, edges)
    assert sorted(
        row.members for row in maximal_cliques(frame(spark, graph)).collect()
    ) == brute_force_cliques(graph)


def test_clique_report_lists_ids_in_numeric_order(spark, small_tables):
    expected = brute_force_cliques(rows(read_table(spark, small_tables, "graph_edges")))
    expected_rows = [
        (",".join(map(str, members)), len(members)) for members in expected
    ]
    assert rows(structure.maximal_cliques(spark, small_tables)) == sorted(expected_rows)


def test_maximal_cliques_handles_large_clique_and_high_degree_hubs(spark):
    hub_edges = spark.range(100_000).selectExpr(
        "-1 - id % 2 AS u", "100 + id div 2 AS v"
    )
    cliques = maximal_cliques(
        hub_edges.union(frame(spark, [(-1, -2), *clique(range(80))]))
    )
    assert rows(
        cliques.selectExpr("size(members) AS size").groupBy("size").count()
    ) == [(3, 50_000), (80, 1)]


def test_closure_cohorts_match_brute_force(spark, odd_tables, as_if_large):
    tables = awkward_tables.tables()
    edge_times = {}
    delays_by_date = defaultdict(list)
    base_time = awkward_tables.START_TIME - timedelta(days=9999)
    for *_, linked_at, u, v in [
        (base_time, *edge) for edge in tables["graph_edges"]
    ] + tables["edge_arrivals"]:
        if None not in (linked_at, u, v) and u != v:
            edge_times[frozenset((u, v))] = min(
                linked_at, edge_times.get(frozenset((u, v)), linked_at)
            )
    for a, b in combinations(edge_times, 2):
        opened, closed = max(edge_times[a], edge_times[b]), edge_times.get(a ^ b)
        if a & b and opened > base_time and not (closed and closed <= opened):
            delays_by_date[opened.date()].append(
                closed and (closed - opened) // timedelta(microseconds=1)
            )
    expected = []
    for day, delays in delays_by_date.items():
        closed = sorted(filter(None, delays))
        n_within_day = sum(delay <= 86_400 * 10**6 for delay in closed)
        expected.append(
            (
                day,
                len(delays),
                len(closed),
                n_within_day,
                closed[len(closed) // 2] if closed else None,
            )
        )
    assert rows(structure.triadic_closure_cohorts(spark, odd_tables)) == sorted(
        expected
    )


def test_hub_wedges_are_counted_without_enumeration(spark):
    star = spark.range(1, 200_001).selectExpr(
        "0L AS u", "id AS v", "timestamp_seconds(5) AS linked_at"
    )
    closing_edge = spark.sql(
        "SELECT 1L AS u, 2L AS v, timestamp_seconds(86405) AS linked_at"
    )
    cohorts = closure_cohorts(frame(spark, []), star.union(closing_edge)).drop(
        "open_date"
    )
    assert rows(cohorts) == [(200_000 * 199_999 // 2, 1, 1, 86_400 * 10**6)]


def test_rewiring_preserves_degrees(spark, as_if_large):
    edges = list(brute_force.supports(brute_force.random_graph(3)))
    rewired = rows(rewired_edges(ScratchTable.write(frame(spark, edges), "edges"), 2))
    for run in range(2):
        assert Counter(
            vertex for row in rewired if row[0] == run for vertex in row[1:]
        ) == Counter(sum(edges, ()))


def rewire_by_hash(edges, run):
    stubs = [stub for u, v in edges for stub in ((u, v), (v, u))]
    endpoints = [
        x
        for x, y in sorted(
            stubs, key=lambda stub: hashlib.md5(b"%d,%d,%d" % (run, *stub)).digest()
        )
    ]
    return [(min(pair), max(pair)) for pair in zip(endpoints[::2], endpoints[1::2])]


def test_stubs_are_paired_across_ranges_without_materialization(
    spark, as_if_large, monkeypatch
):
    def spy_write_observed(*args, **metrics):
        row_counts.append((result := write_observed(*args, **metrics))[0])
        return result

    edges = clique(range(9))
    row_counts = []
    write_observed = scratch.write_observed
    edge_table = ScratchTable.write(frame(spark, edges), "edges")
    monkeypatch.setattr(scratch, "write_observed", spy_write_observed)
    expected = [(run, *edge) for run in range(2) for edge in rewire_by_hash(edges, run)]
    assert rows(rewired_edges(edge_table, 2)) == sorted(expected)
    assert sum(row_counts) < 1.5 * len(expected)


def test_null_model_matches_brute_force_for_large_and_small_graphs(spark, monkeypatch):
    monkeypatch.setattr(rewiring, "LARGE_GRAPH_EDGES", 20)
    graphs = {"large": clique(range(9)), "small": clique(range(5))}
    expected = []
    for name, edges in graphs.items():
        variants, measures = (edges, rewire_by_hash(edges, 0)), (
            brute_force.supports,
            brute_force.triangles,
        )
        expected.append(
            (
                name,
                0,
                *(len(measure(graph)) for graph in variants for measure in measures),
            )
        )
    df = frame(
        spark,
        [(name, *edge) for name in graphs for edge in graphs[name]],
        "g STRING, u BIGINT, v BIGINT",
    )
    assert (
        rows(
            rewiring.triangles_vs_null_model(df, df.select("g").distinct(), 1).drop(
                "ratio"
            )
        )
        == expected
    )


def test_large_graph_search_filters_materialized_edges_without_shuffle(
    spark, monkeypatch
):
    def spy_tiled_graph(edges, size):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return tiled_graph(edges, size)

    plans = []
    tiled_graph = rewiring.TiledGraph
    dirty_edges = [(1, 0), (0, 1), (3, 3), (None, 2)]
    monkeypatch.setattr(rewiring, "LARGE_GRAPH_EDGES", 20)
    monkeypatch.setattr(rewiring, "TiledGraph", spy_tiled_graph)
    graphs = {"small": clique(range(5)), None: clique(range(9))}
    expected = [("edgeless", 0, 0, 0, 0, 0)]
    for name, edges in graphs.items():
        variants, measures = (edges, rewire_by_hash(edges, 0)), (
            brute_force.supports,
            brute_force.triangles,
        )
        expected.append(
            (
                name,
                0,
                *(len(measure(graph)) for graph in variants for measure in measures),
            )
        )
    data = [(name, *edge) for name in graphs for edge in graphs[name] + dirty_edges] + [
        ("edgeless", 3, 3)
    ]
    df = frame(spark, data, "g STRING, u BIGINT, v BIGINT")
    assert (
        rows(
            rewiring.triangles_vs_null_model(df, df.select("g").distinct(), 1).drop(
                "ratio"
            )
        )
        == expected
    )
    assert len(plans) == 2
    assert all("IsNull(g)" in plan and "Exchange" not in plan for plan in plans)


def test_degree_computation_does_not_scan_rewired_edges(
    spark, as_if_large, monkeypatch
):
    def spy_write_observed(table, path, **metrics):
        if "degree" in table.columns:
            input_files.extend(table.inputFiles())
        return write_observed(table, path, **metrics)

    input_files = []
    write_observed = scratch.write_observed
    dirty_edges = [(1, 0), (0, 1), (3, 3), (None, 2)]
    monkeypatch.setattr(scratch, "write_observed", spy_write_observed)
    graphs = {"dense": clique(range(7)), "path": [(0, 1), (1, 2)]}
    expected = [("x", run, 0, 0, 0, 0) for run in (0, 1)]
    for name, edges in graphs.items():
        for run in (0, 1):
            variants, measures = (edges, rewire_by_hash(edges, run)), (
                brute_force.supports,
                brute_force.triangles,
            )
            expected.append(
                (
                    name,
                    run,
                    *(
                        len(measure(graph))
                        for graph in variants
                        for measure in measures
                    ),
                )
            )
    data = [(name, *edge) for name in graphs for edge in graphs[name] + dirty_edges] + [
        ("x", 3, 3)
    ]
    df = frame(spark, data, "g STRING, u BIGINT, v BIGINT")
    report = rewiring.triangles_vs_null_model(df, df.select("g").distinct(), 2)
    assert rows(report.drop("ratio")) == sorted(expected)
    assert input_files and not any("/rewired-edges-" in path for path in input_files)


def test_null_model_job_reports_every_valid_dataset(spark, tmp_path):
    edges = [*clique(range(-4, 5)), *clique([4, 10, 11, 12])]
    sizes = []
    for run in range(3):
        stubs = [stub for u, v in edges for stub in ((u, v), (v, u))]
        endpoints = [
            x
            for x, y in sorted(
                stubs, key=lambda stub: hashlib.md5(b"%d,%d,%d" % (run, *stub)).digest()
            )
        ]
        rewired = list(zip(endpoints[::2], endpoints[1::2]))
        sizes.append(
            (len(brute_force.supports(rewired)), len(brute_force.triangles(rewired)))
        )
    # The synthetic header line makes the "broken" dataset fail validation.
    files = {
        "dense/0": "".join(f"{v},{u}\n" for u, v in edges * 2),
        "loop/0": "1,1\n",
        "broken/0": "u,v\n1,2\n",
    }
    report = null_model_job(
        spark, 3, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    ratio = 88 / (sum(triangles for _, triangles in sizes) / 3)
    expected = [("dense", run, 42, 88, *sizes[run], ratio) for run in range(3)]
    assert_rows_equal(
        report.collect(),
        expected + [("loop", run, 0, 0, 0, 0, None) for run in range(3)],
    )
    malformed = spark.read.parquet(str(tmp_path / "out/malformed_lines"))
    assert rows(malformed.select("dataset", "line")) == [("broken", "u,v")]


@pytest.mark.parametrize("loads", [[(0, 3)], [(0, 0), (1, 2), (0, 1), (3, 3)]])
def test_vertex_indices_do_not_depend_on_load_batching(
    spark, tmp_path, as_if_large, loads
):
    rng, indices = random.Random(0), {}
    data = [
        (i // 20, *rng.choices([None, MIN_ID, MAX_ID, *range(-i, i)], k=2))
        for i in range(80)
    ]
    valid_rows = [row for row in data if None not in row and row[1] != row[2]]
    for _, vertex in sorted(
        (batch_id, endpoint) for batch_id, *edge in valid_rows for endpoint in edge
    ):
        indices.setdefault(vertex, len(indices))
    for first, last in loads:
        store = IndexedGraph(spark, tmp_path / "store")
        store.load(
            frame(
                spark,
                [row for row in data if first <= row[0] <= last],
                EDGE_STREAM_SCHEMA,
            )
        )
    expected = sorted(
        {
            (min(edge), max(edge), indices[min(edge)], indices[max(edge)])
            for _, *edge in valid_rows
        }
    )
    assert (
        rows(store.numbers()) == sorted(indices.items())
        and rows(store.edges()) == expected
    )
    store.export(tmp_path / "files")
    assert rows(read_edges(spark, tmp_path / "files")) == sorted(
        row[2:] for row in expected
    )


def test_interrupted_or_overflowing_load_leaves_vertex_indices_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail_after_first_write(commit, table, changes):
        original_write(commit, table, changes)
        raise InterruptedError

    store = IndexedGraph(spark, tmp_path)
    original_write = Commit.write
    store.load(frame(spark, [(9, 7)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", fail_after_first_write)
        store.load(frame(spark, [(7, 8)]))
    monkeypatch.setattr(numbering, "MOST_VERTICES", 3)
    with pytest.raises(OverflowError, match="4 vertices"):
        store.load(frame(spark, [(1, 2)]))
    IndexedGraph(spark, tmp_path).load(frame(spark, [(7, 8)]))
    assert rows(store.edges()) == [(7, 8, 0, 2), (7, 9, 0, 1)]

import shutil

import pyarrow.parquet as pq
import pytest

from tests.helpers import HASH_PARAMS, clique, frame, make_item_df, rows
from trisketch.operators.sketch import LinearSketchSpec, MixedSketchSpec, count_sketch
from trisketch.sources.tables import SCHEMAS
from trisketch.stores.commits import Commit, Table, TableSet, latest_by_key, sum_by_key
from trisketch.stores.datasets import DatasetStore
from trisketch.stores.deliveries import APPLIED_DELIVERIES, GraphStore, HistogramStore
from trisketch.stores.purging import PurgeableGraph
from trisketch.stores.sketches import LearnedSketch, StoredSketch

COLUMNS = {"u": "BIGINT", "v": "BIGINT"}
SUMS = Table("sums", COLUMNS, sum_by_key("u"))
NEWEST = Table("newest", COLUMNS, latest_by_key("u"))
LOG = Table("log", COLUMNS)
SKETCH_SPEC = LinearSketchSpec(HASH_PARAMS, width=8)


def test_compaction_preserves_data_and_bounds_commit_directory_count(
    spark, tmp_path, early_compaction
):
    store = TableSet(spark, tmp_path, [SUMS, NEWEST, LOG], retention=0)
    assert rows(store.read(SUMS)) == []
    changes = [(0, 9), (1, 8), (0, 7), (1, 6), (0, 5)]
    for change in changes:
        with store.commit() as commit:
            for table in store.tables:
                commit.write(table, frame(spark, [change]))
    assert rows(store.read(SUMS)) == [(0, 21), (1, 14)]
    assert rows(store.read(NEWEST)) == [(0, 5), (1, 6)]
    assert rows(store.read(LOG)) == sorted(changes)
    assert len(list((tmp_path / "commits").iterdir())) == 2


@pytest.mark.parametrize("replace", [False, True])
def test_snapshot_read_is_isolated_from_compaction_and_later_commits(
    spark, tmp_path, early_compaction, replace
):
    store = TableSet(spark, tmp_path, [NEWEST])
    snapshot_df = None
    for value in range(5):
        with store.commit(replace=replace) as commit:
            commit.write(NEWEST, frame(spark, [(0, value)]))
        snapshot_df = snapshot_df or TableSet(spark, tmp_path, [NEWEST]).read(NEWEST)
    assert (rows(snapshot_df), rows(store.read(NEWEST))) == ([(0, 0)], [(0, 4)])


def test_commits_from_previous_runs_are_superseded_but_not_deleted(spark, tmp_path):
    for value in (1, 2, 3):
        store = TableSet(spark, tmp_path, [LOG])
        with store.commit(replace=True) as commit:
            commit.write(LOG, frame(spark, [(0, value)]))
    assert rows(store.read(LOG)) == [(0, 3)]
    assert len(list((tmp_path / "commits").iterdir())) == 3


def test_commit_rejects_duplicate_version(spark, tmp_path):
    store = TableSet(spark, tmp_path, [LOG])
    with store.commit(0):
        pass
    with pytest.raises(ValueError, match="committed already"), store.commit(0):
        pass


COUNT_ROWS = [
    (1, 5, 10),
    (1, 5, 10),
    (1, 6, 0),
    (2, 7, 1),
    (2, None, 4),
    (3, 5, 100),
    (3, 7, -1),
]
MERGED_ROWS = [(4, 1, None), (5, 122, 3), (7, 1, 2)]


def tallies(spark, *batch_ids):
    return frame(
        spark,
        [row for row in COUNT_ROWS if row[0] in batch_ids],
        SCHEMAS["item_tallies"],
    )


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    for batch_ids in ([3], [1, 3], [1, 2, 3], [2]):
        store = HistogramStore(spark, tmp_path)
        store.initialize(make_item_df(spark, [4, 5, 5, None]))
        store.merge(tallies(spark, *batch_ids))
    assert rows(store.read()) == MERGED_ROWS
    store.compact()
    assert rows(store.read()) == MERGED_ROWS
    assert rows(store.applied()) == [(1,), (2,), (3,)]


def test_merge_rejects_conflicting_rows_for_applied_batch_id(spark, tmp_path):
    store = HistogramStore(spark, tmp_path)
    store.initialize(make_item_df(spark, []))
    store.merge(tallies(spark, 2))
    with pytest.raises(ValueError, match="delivery 2 was merged before"):
        store.merge(frame(spark, [(2, 8, 1), (3, 9, 1)], SCHEMAS["item_tallies"]))
    assert rows(store.read()) == [(7, 1, 2)]


def test_interrupted_merge_leaves_store_unchanged(spark, tmp_path, monkeypatch):
    store = HistogramStore(spark, tmp_path)
    original_write = Commit.write
    store.initialize(make_item_df(spark, [4, 5, 5]))

    def fail_after_writing_counts(commit, table, changes):
        written = original_write(commit, table, changes)
        if table is not APPLIED_DELIVERIES:
            raise InterruptedError
        return written

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", fail_after_writing_counts)
        store.merge(tallies(spark, 1, 2, 3))
    reopened_store = HistogramStore(spark, tmp_path)
    assert rows(reopened_store.read()) == [(4, 1, None), (5, 2, None)]
    reopened_store.merge(tallies(spark, 1, 2, 3))
    assert rows(reopened_store.read()) == MERGED_ROWS


def test_graph_store_deduplicates_edges(spark, tmp_path):
    store = GraphStore(spark, tmp_path)
    schema = "batch_id BIGINT, u BIGINT, v BIGINT"
    with pytest.raises(RuntimeError, match="initialize"):
        store.merge(frame(spark, [], schema))
    store.initialize(frame(spark, [(2, 1), (1, 2), (2, 3), (4, 4)]))
    store.merge(frame(spark, [(7, 1, 2), (7, 9, 8), (7, None, 1)], schema))
    store.merge(frame(spark, [(5, 2, 1), (5, 8, 9), (7, 1, 2)], schema))
    assert rows(store.read()) == [
        (1, 2, False, 5, 7),
        (2, 3, False, None, None),
        (8, 9, True, 5, 7),
    ]


def test_graph_store_accepts_delivery_split_across_merges(spark, tmp_path):
    store = GraphStore(spark, tmp_path)
    store.initialize(frame(spark, []))
    for chunk in ([(7, 1, 2)], [(7, 3, 4)], [(7, 1, 2), (7, 3, 4)]):
        store.merge(frame(spark, chunk, "batch_id BIGINT, u BIGINT, v BIGINT"))
    assert rows(store.read()) == [(1, 2, True, 7, 7), (3, 4, True, 7, 7)]


def test_vertex_stats_stay_correct_across_batched_and_interrupted_deletes(
    spark, tmp_path, monkeypatch
):
    def make_delete_requests(*vertices):
        return frame(spark, [(vertex,) for vertex in vertices], "vertex BIGINT")

    def fail_after_first_write(commit, table, changes):
        original_write(commit, table, changes)
        raise InterruptedError

    store = PurgeableGraph(spark, tmp_path)
    original_write = Commit.write
    store.initialize(frame(spark, [*clique(range(5)), (0, 9), (9, 0), (7, 7)]))
    store.delete(make_delete_requests(0, 0, 7, None))
    state_before = rows(store.edges()), rows(store.vertices())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", fail_after_first_write)
        store.delete(make_delete_requests(1))
    reopened_store = PurgeableGraph(spark, tmp_path)
    assert (
        rows(reopened_store.edges()),
        rows(reopened_store.vertices()),
    ) == state_before
    for _ in range(2):
        reopened_store.delete(make_delete_requests(0, 1))
    assert rows(reopened_store.edges()) == clique([2, 3, 4])
    assert rows(reopened_store.vertices()) == [
        (2, 2, 1, 2, 5),
        (3, 2, 1, 2, 5),
        (4, 2, 1, 2, 5),
        (9, 0, 0, 1, 0),
    ]


def read_stored_rows(store_dir, table):
    return [
        row
        for path in store_dir.glob(f"commits/*/{table}/*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]


@pytest.mark.parametrize("size", [2000, 20_000])
def test_delete_writes_only_changed_rows_regardless_of_store_size(
    spark, tmp_path, size
):
    store = PurgeableGraph(spark, tmp_path)
    store.initialize(
        spark.range(2 * size).selectExpr("id div 2 AS u", "id div 2 + 1 + id % 2 AS v")
    )
    row_count_before = len(read_stored_rows(tmp_path, "*"))
    store.delete(frame(spark, [(50,)], "vertex BIGINT"))
    assert len(read_stored_rows(tmp_path, "*")) - row_count_before == 1 + 5
    changed_vertices = [
        (48, 3, 2, 1, 1),
        (49, 3, 1, 1, 2),
        (51, 3, 1, 1, 2),
        (52, 3, 2, 1, 1),
    ]
    assert (
        rows(store.vertices().filter("lost_edges > 0")) == changed_vertices
        and store.edges().count() == 2 * size - 4
    )


@pytest.mark.parametrize("restarted", [False, True])
def test_clean_up_removes_or_reports_all_directories_with_deleted_edges(
    spark, tmp_path, early_compaction, restarted
):
    store = PurgeableGraph(spark, tmp_path)
    store.initialize(frame(spark, clique(range(100, 108))))
    for vertex in range(100, 104):
        store.delete(frame(spark, [(vertex,)], "vertex BIGINT"))
    store = PurgeableGraph(spark, tmp_path) if restarted else store
    stale_dirs = store.clean_up()
    assert bool(stale_dirs) == restarted
    for stale_dir in stale_dirs:
        shutil.rmtree(stale_dir)
    assert not any(
        set(row.values()) & set(range(100, 104))
        for row in read_stored_rows(tmp_path, "*")
    )
    store.delete(frame(spark, [(100,), (104,)], "vertex BIGINT"))
    assert rows(store.edges()) == clique(range(105, 108))
    assert rows(store.vertices()) == [
        (vertex, 2, 1, 5, 20) for vertex in range(105, 108)
    ]


def test_reload_overwrites_only_the_reloaded_datasets(spark, tmp_path):
    def make_lines_df(**datasets):
        records = [
            (name, "0.txt", line) for name, lines in datasets.items() for line in lines
        ]
        return frame(spark, records, "dataset STRING, file_name STRING, line STRING")

    store = DatasetStore(spark, str(tmp_path))
    assert rows(store.edges()) == []
    # The malformed lines are synthetic test data.
    summary_df = store.load(
        make_lines_df(a=["1,2", "2,01", "3,3", " u,v "], b=["5,4", ""], c=["1,2"])
    )
    assert rows(summary_df) == [
        ("a", 4, 1, 1, 1, 1, 2),
        ("b", 2, 1, 0, 0, 1, 2),
        ("c", 1, 0, 0, 0, 1, 2),
    ]
    assert rows(store.quarantine("a")) == [("a", "0.txt", " u,v ", "not_integer")]

    store.load(make_lines_df(a=["7,8"], c=["1,1"]))
    assert rows(store.edges()) == [("a", 7, 8), ("b", 4, 5)]
    assert (rows(store.edges("a")), rows(store.edges("c"))) == ([("a", 7, 8)], [])
    assert rows(store.quarantine()) == [("b", "0.txt", "", "blank")]
    assert rows(store.summary().select("dataset", "n_lines")) == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]


@pytest.mark.parametrize("spec", [SKETCH_SPEC, MixedSketchSpec(3, 8)])
def test_merged_sketches_match_single_sketch_of_all_items(spark, tmp_path, spec):
    items_by_path = {
        str(tmp_path / "first"): [1, 1, 2, None],
        str(tmp_path / "second"): [2, 3, -9],
    }
    for path, items in items_by_path.items():
        StoredSketch.build(make_item_df(spark, items), spec, path)
    StoredSketch.merge(spark, list(items_by_path)).save(str(tmp_path / "merged"))
    merged = StoredSketch.load(spark, str(tmp_path / "merged"))
    assert merged.spec == spec
    assert rows(merged.cells.drop("n_sketches")) == rows(
        count_sketch(make_item_df(spark, [1, 1, 2, 2, 3, -9]), spec)
    )
    assert merged.f2().first().n_total == 6


@pytest.mark.parametrize(
    "other", [LinearSketchSpec(HASH_PARAMS, width=9), LinearSketchSpec.from_seed(5, 8)]
)
def test_merge_rejects_sketches_with_different_parameters(spark, tmp_path, other):
    paths = [str(tmp_path / "first"), str(tmp_path / "second")]
    for path, spec in zip(paths, (SKETCH_SPEC, other)):
        StoredSketch.build(make_item_df(spark, [1]), spec, path)
    with pytest.raises(ValueError, match="parameters differ"):
        StoredSketch.merge(spark, paths)


def test_learned_sketch_avoids_collisions_with_heavy_hitters(spark, tmp_path):
    schema = "item BIGINT, freq BIGINT"
    histogram_df = frame(spark, [(1, 1000), (8192, 3)], schema)
    history_df = frame(spark, [(1, 9), (16383, 8), (2, 1)], schema)
    LearnedSketch.build(histogram_df, history_df, 2, SKETCH_SPEC, str(tmp_path))
    estimates_df = LearnedSketch.load(spark, str(tmp_path)).frequencies(
        make_item_df(spark, [1, 8192, 16383])
    )
    assert rows(estimates_df) == [(1, True, 1000), (8192, False, 3), (16383, True, 0)]

"""Streaming job results must not depend on micro-batch boundaries, replays or restarts."""

import hashlib
import os
import random
import re
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests import awkward_tables, brute_force
from tests.helpers import (
    MAX_ID,
    MIN_ID,
    HASH_PARAMS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    clique,
    frame,
    make_item_df,
    rows,
)
from trisketch.operators.frequencies import distinct_items
from trisketch.operators.sketch import LinearSketchSpec
from trisketch.plans.scratch import scratch_scope
from trisketch.queries import streams
from trisketch.queries.frequencies import LEFT, RIGHT
from trisketch.sources.files import Files
from trisketch.sources.tables import SCHEMAS, read_hash_params, read_table
from trisketch.stores.deliveries import HistogramStore
from trisketch.stores.inbox import StagingArea
from trisketch.streaming import (
    adjacency,
    counts,
    graphs,
    history,
    membership,
    release,
    summaries,
    threshold,
    windows,
)


class Source:
    """A streaming file source that reads one Parquet file per micro-batch."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "source"
        self.schema = SCHEMAS[table]
        self.files = 0
        self.folder.mkdir()

    def add(self, *chunks):
        for chunk in chunks:
            self.files += 1
            temp_path = self.folder / f".{self.files}"
            pq.write_table(make_arrow_table(chunk, self.schema), temp_path)
            os.utime(temp_path, (self.files, self.files))
            temp_path.rename(self.folder / f"{self.files}.parquet")
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )


def cut(data, n_chunks):
    return [
        data[len(data) * i // n_chunks : len(data) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def fail_after_commit(job, stream):
    """Fail after the job commits but before Spark does, so that Spark replays the micro-batch on the next run."""
    original_handler = job._on_micro_batch

    def process_batch_then_fail(batch_df, micro_batch_id):
        original_handler(batch_df, micro_batch_id)
        raise InterruptedError("stopped by the test")

    job._on_micro_batch = process_batch_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.run(stream)


def run_with_restart(make_job, source, chunks):
    fail_after_commit(make_job(), source.add(chunks[0]))
    job = make_job()
    return job, job.run(source.add(*chunks[1:]))


def make_item_stream_rows(*batches, feed=0):
    """Build ``item_stream`` rows from ``(batch_id, items)`` pairs."""
    return [
        (0, feed, batch_id, None, item) for batch_id, items in batches for item in items
    ]


def get_job_arguments(name, spark, folder):
    params = read_hash_params(spark, folder, 5)
    edges_df = read_table(spark, folder, "graph_edges")
    narrow_spec = LinearSketchSpec(params, 256)
    wide_spec = LinearSketchSpec(params, 1024)
    return {
        "read_item_stream": ("item_lines", counts.ItemIngestionJob),
        "stream_frequency_job": (
            "item_lines",
            threshold.StreamFrequencies,
            wide_spec,
            LEFT,
            RIGHT,
            20,
        ),
        "batch_frequencies": ("item_stream", counts.BatchFrequencies),
        "running_counts": ("item_stream", counts.RunningCounts, LEFT, RIGHT),
        "running_frequencies": ("item_stream", counts.RunningFrequencies, LEFT, RIGHT),
        "stream_dedup_frequencies": ("item_stream", counts.DeduplicatedFrequencies),
        "running_count_sketch": (
            "item_stream",
            summaries.RunningCountSketch,
            wide_spec,
            LEFT,
            RIGHT,
        ),
        "stream_item_sample": ("item_stream", membership.DistinctItemSample, 500),
        "running_top_k": ("item_stream", history.RunningTopK, 10),
        "running_moments": ("item_stream", history.RunningMoments, narrow_spec),
        "window_top_items": ("item_stream", windows.WindowTopItems, 5, 5),
        "sliding_f2_estimate": (
            "item_stream",
            windows.SlidingF2Estimate,
            narrow_spec,
            10,
            5,
        ),
        "running_triangle_count": (
            "edge_arrivals",
            graphs.RunningTriangleCount,
            edges_df,
        ),
        "running_triangle_estimate": (
            "edge_arrivals",
            graphs.RunningTriangleEstimate,
            4,
            params.subset(0, 3),
        ),
    }[name]


PER_BATCH_QUERIES = [
    "running_top_k",
    "running_moments",
    "running_triangle_count",
    "running_triangle_estimate",
]
ORDER_INDEPENDENT_QUERIES = [
    *(
        "read_item_stream",
        "stream_frequency_job",
        "batch_frequencies",
        "running_counts",
        "running_frequencies",
    ),
    *(
        "stream_dedup_frequencies",
        "running_count_sketch",
        "window_top_items",
        "sliding_f2_estimate",
    ),
    "stream_item_sample",
]


@pytest.mark.parametrize(
    ("name", "arrival"),
    [(name, "in order") for name in PER_BATCH_QUERIES]
    + [(name, "late") for name in PER_BATCH_QUERIES + ORDER_INDEPENDENT_QUERIES],
)
def test_chunked_stream_matches_sql_after_restart(
    spark, odd_tables, tmp_path, early_compaction, name, arrival
):
    table, job_class, *job_args = get_job_arguments(name, spark, odd_tables)
    batch_id_index = read_table(spark, odd_tables, table).columns.index("batch_id")
    first, second, third = cut(
        sorted(awkward_tables.tables()[table], key=lambda row: row[batch_id_index]), 3
    )
    chunks = (
        [first, second, third]
        if arrival == "in order"
        else [first + third[::2], third[1::2], second]
    )
    source = Source(spark, tmp_path, table)
    _, result = run_with_restart(
        lambda: job_class(spark, tmp_path / "job", *job_args), source, chunks
    )
    assert_matches_sql(
        result.drop("hits"), getattr(streams, f"{name.upper()}_SQL"), odd_tables
    )


def test_counts_are_readable_while_query_is_active(spark, tmp_path):
    source = Source(spark, tmp_path, "item_stream")
    job = counts.RunningCounts(spark, tmp_path / "job", 1, 5)
    reader = counts.RunningCounts(spark, tmp_path / "job", 1, 5)
    assert rows(reader.result()) == []
    query = job.start(
        source.add(make_item_stream_rows((0, [1, 9]))), processingTime="50 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(reader.result()) == [(0, 2, 1)]
        source.add(make_item_stream_rows((1, [2, None])))
        query.processAllAvailable()
        assert query.isActive
        assert rows(reader.result()) == [(0, 3, 2)]
    finally:
        query.stop()


def test_job_rejects_restart_with_different_parameters(spark, tmp_path):
    stream = Source(spark, tmp_path, "item_stream").add(make_item_stream_rows((0, [1])))
    counts.RunningCounts(spark, tmp_path / "job", 1, 5).run(stream)
    with pytest.raises(ValueError, match="cannot go on"):
        counts.RunningCounts(spark, tmp_path / "job", 1, 6).run(stream)


def test_malformed_lines_are_quarantined_or_fail_strict_ingestion(spark, tmp_path):
    # The malformed lines are synthetic test data.
    stream = Source(spark, tmp_path, "item_lines").add(
        [(0, 1, 7, "+5"), (1, 1, 7, " five "), (2, 1, 7, "")]
    )
    strict_job = counts.ItemIngestionJob(spark, tmp_path / "job", strict=True)
    with pytest.raises(StreamingQueryException, match="malformed item line ' five '"):
        strict_job.run(stream)
    assert rows(strict_job.result()) == []
    lenient_job = counts.ItemIngestionJob(spark, tmp_path / "job")
    assert rows(lenient_job.run(stream)) == [(1, 7, 5)]
    assert rows(lenient_job.quarantine()) == [(1, 7, ""), (1, 7, " five ")]


def test_unbounded_stream_stops_after_batch_that_reaches_threshold(
    spark, tmp_path, alone
):
    def make_job():
        return threshold.StreamUntilThreshold(
            spark, tmp_path / "job", 1, 5, threshold=7
        )

    source = Source(spark, tmp_path, "item_stream")
    fail_after_commit(
        make_job(),
        source.add(make_item_stream_rows((0, [1, 1, 2, 3, 9, None]), (4, [1, 2, 4]))),
    )
    stream = source.add(
        make_item_stream_rows((4, [0, 1]), (5, [5, 2])),
        make_item_stream_rows((5, [1, 3, 7])),
    )
    expected = [(7, 2, 4, 10, 8, 4)]
    assert rows(make_job().run(stream, processingTime="50 milliseconds")) == expected
    assert not spark.streams.active

    stream = source.add(make_item_stream_rows((4, [5]), (6, [5])))
    assert rows(make_job().run(stream)) == expected
    make_job().start(stream).awaitTermination()
    assert rows(make_job().result()) == expected


def test_job_without_batch_ids_stops_after_micro_batch_that_reaches_threshold(
    spark, tmp_path
):
    stream = Source(spark, tmp_path, "item_stream").add(
        make_item_stream_rows((None, [1, 9])), make_item_stream_rows((None, [2, 2]))
    )
    job = threshold.StreamUntilThreshold(spark, tmp_path / "job", 1, 5, threshold=3)
    assert rows(job.run(stream, processingTime="50 milliseconds")) == [
        (3, 2, 1, 4, 3, 2)
    ]


def test_thresholds_and_failures_are_isolated_per_feed(spark, tmp_path):
    # The malformed line "x" is synthetic: it arrives before the threshold is reached in feed 2, and after it in feed 1.
    lines = {
        1: [["1", "1"], ["2", "9"], ["x"]],
        2: [["1"], ["x"], ["1"]],
        3: [[], ["4"], ["4"]],
    }
    chunks = [
        [(0, feed, batch_id, line) for feed in lines for line in lines[feed][batch_id]]
        for batch_id in range(3)
    ]
    job = threshold.StreamFrequencies(
        spark,
        tmp_path / "job",
        LinearSketchSpec(HASH_PARAMS, 64),
        1,
        5,
        k=1,
        threshold=3,
    )
    report_df = job.run(Source(spark, tmp_path, "item_lines").add(*chunks))
    assert rows(report_df.select("feed", "item", "freq", "est_median", "n_total")) == [
        (1, 1, 2, 2, 4),
        (3, 4, 2, 2, 2),
    ]
    assert rows(job.feeds().select("feed", "n_malformed", "closed")) == [
        (1, 0, True),
        (2, 1, True),
        (3, 0, False),
    ]


def test_sketch_state_does_not_grow_with_item_count(spark, tmp_path):
    stream = Source(spark, tmp_path, "item_stream").add(
        make_item_stream_rows((0, range(500))),
        make_item_stream_rows((1, range(500, 999))),
    )
    query = summaries.RunningCountSketch(
        spark, tmp_path / "job", LinearSketchSpec(HASH_PARAMS, 4)
    ).start(stream)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 5 * 4


def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, tmp_path, alone
):
    stream = Source(spark, tmp_path, "item_stream").add(make_item_stream_rows((0, [1])))
    query = counts.RunningFrequencies(spark, tmp_path / "job").start(stream)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def assert_heavy_hitters(reported, data, share, error):
    exact_counts = Counter(
        (feed, item) for _, feed, _, _, item in data if item is not None
    )
    feed_totals = Counter(feed for feed, _ in exact_counts.elements())
    assert {
        key
        for key, count in exact_counts.items()
        if count >= share * feed_totals[key[0]]
    } <= {row[:2] for row in reported}
    for feed, item, estimate, n_total in reported:
        assert n_total == feed_totals[feed]
        assert exact_counts[feed, item] >= (share - error) * n_total
        assert abs(estimate - exact_counts[feed, item]) <= error * n_total


def test_heavy_hitters_query_is_within_error_bounds(spark, small_tables):
    data = rows(read_table(spark, small_tables, "item_stream"))
    assert_heavy_hitters(
        rows(streams.stream_heavy_hitters(spark, small_tables)), data, 0.01, 0.0025
    )


def test_heavy_hitters_are_within_error_bounds_with_few_counters(spark, tmp_path):
    rng = random.Random(5)
    # Item 0 is evicted from the counters at first, but ends up as exactly 20% of its feed.
    item_chunks = [
        [0] * 5 + [*range(1, 16)] * 13,
        [0] * 55 + rng.choices(range(1, 40), k=145),
        [0] * 60 + [None, *range(1, 141)],
    ]
    chunks = [
        make_item_stream_rows((0, items)) + make_item_stream_rows((0, [7]), feed=1)
        for items in item_chunks
    ]
    job, result = run_with_restart(
        lambda: summaries.HeavyHitters(spark, tmp_path / "job", share=0.2, error=0.1),
        Source(spark, tmp_path, "item_stream"),
        chunks,
    )
    assert_heavy_hitters(rows(result), sum(chunks, []), 0.2, 0.1)
    assert job.store.read(job.COUNTERS, folded=False).filter("feed = 0").count() <= 10


def test_approximate_distinct_counts_survive_restart(spark, tmp_path):
    chunks = [
        make_item_stream_rows((0, range(30_000)))
        + make_item_stream_rows((0, [None]), feed=2),
        make_item_stream_rows((1, range(20_000, 50_000)))
        + make_item_stream_rows((1, range(40_000, 60_000)), feed=1),
    ]
    _, result = run_with_restart(
        lambda: summaries.ApproxDistinctItems(spark, tmp_path / "job"),
        Source(spark, tmp_path, "item_stream"),
        chunks,
    )
    expected = [(0, 50_000, 60_000), (1, 20_000, 60_000), (2, 0, 60_000)]
    assert rows(result) == [pytest.approx(row, rel=0.05) for row in expected]


def test_approximate_distinct_query_is_within_tolerance(spark, odd_tables):
    items_df = read_table(spark, odd_tables, "item_stream")
    total_distinct = distinct_items(items_df).first().n_distinct
    assert rows(streams.approx_distinct_items(spark, odd_tables)) == [
        pytest.approx((feed, count, total_distinct), rel=0.05)
        for feed, count, _ in rows(distinct_items(items_df, by=["feed"]))
    ]


def test_running_triangle_estimate_stores_only_edges_sampled_by_each_run(
    spark, tmp_path
):
    edges = clique(range(1, 9))
    params = HASH_PARAMS.subset(0, 2)
    job = graphs.RunningTriangleEstimate(spark, tmp_path / "job", 2, params)
    stream = Source(spark, tmp_path, "edge_arrivals").add(
        [(0, 3, None, *edge) for edge in edges]
    )
    assert rows(job.run(stream)) == [(3, 80)]
    colors = {
        (row.idx, x): (row.a * x + row.b) % 8191 % 2
        for row in params.rows
        for x in range(1, 9)
    }
    monochromatic_edges = [
        (run, u, v)
        for run in range(2)
        for u, v in edges
        if colors[run, u] == colors[run, v]
    ]
    assert rows(job.edges().drop("batch_id")) == monochromatic_edges


def test_fixed_memory_estimate_is_bounded_and_independent_of_chunking(
    spark, small_tables, tmp_path
):
    edges = rows(read_table(spark, small_tables, "graph_edges"))
    [(budget, estimate)] = rows(
        streams.fixed_memory_triangle_estimate(spark, small_tables)
    )
    support = brute_force.supports(edges)
    exact = sum(support.values()) // 3
    sample_rate = budget / len(support)
    assert (
        abs(estimate - exact)
        <= 4
        * (exact / sample_rate**3 + sum(s * s for s in support.values()) / sample_rate)
        ** 0.5
    )

    chunks = cut(edges + [(v, u) for u, v in edges[:500]], 3)
    job, result = run_with_restart(
        lambda: graphs.FixedMemoryTriangleEstimate(spark, tmp_path / "job", budget),
        Source(spark, tmp_path, "graph_edges"),
        chunks,
    )
    assert rows(result) == [(budget, estimate)]
    assert job.store.read(job.SAMPLE, folded=False).count() == budget


def test_fixed_memory_estimate_is_exact_when_edges_fit_in_budget(spark, tmp_path):
    stream = Source(spark, tmp_path, "graph_edges").add(
        *cut(clique(range(8)) * 3 + [(1, 1), (None, 2)], 2)
    )
    assert rows(
        graphs.FixedMemoryTriangleEstimate(spark, tmp_path / "job", budget=28).run(
            stream
        )
    ) == [(28, 56.0)]


@pytest.mark.parametrize(
    "restarts", [False, True], ids=["in one trigger", "restarted after each offer"]
)
def test_store_merges_each_staged_delivery_exactly_once(spark, tmp_path, restarts):
    uploads = {
        "in two files": [[(1, 0, 5)], [(1, 9, 1)]],
        "in equal parts": [[(2, 7, 10)], [(2, 7, 10)]],
        "again, cut otherwise": [[(1, 0, 5), (1, 9, 1), (2, 7, 10)], [(2, 7, 10)]],
        "changed": [[(1, 0, 999)]],
        "behind the changed one": [[(3, 9, 2)]],
    }
    staging_area = StagingArea(spark, tmp_path / "inbox", SCHEMAS["item_tallies"])
    staged_names = {}

    def merge_staged_uploads():
        store = HistogramStore(spark, tmp_path / "store")
        store.initialize(spark.range(1).select(col("id").alias("item")))
        store.follow(staging_area).awaitTermination()
        return store

    assert rows(merge_staged_uploads().read()) == [(0, 1, None)]
    for index, (label, chunks) in enumerate(uploads.items()):
        (tmp_path / str(index)).mkdir()
        source = Source(spark, tmp_path / str(index), "item_tallies")
        source.add(*chunks)
        staged_names[label] = staging_area.offer(source.folder)
        if restarts:
            merge_staged_uploads()
    store = merge_staged_uploads()
    assert rows(store.read()) == [(0, 6, 1), (7, 20, 2), (9, 3, 3)]
    assert rows(store.refused()) == [(1, staged_names["changed"])]


@pytest.fixture(scope="module")
def tables_in_pieces(tmp_path_factory):
    """Write each edge-case table as three Parquet files, so that streamed tables arrive out of batch order."""
    folder = tmp_path_factory.mktemp("pieces")
    for name, data in awkward_tables.tables().items():
        (folder / f"{name}.parquet").mkdir()
        for index, chunk in enumerate(cut(data, 3)):
            pq.write_table(
                make_arrow_table(chunk, SCHEMAS[name]),
                folder / f"{name}.parquet" / f"{index}.parquet",
            )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [*PER_BATCH_QUERIES, "stream_frequency_job", "stream_until_threshold"]
    + ["histogram_upsert", "edge_store_upsert", "edge_store_purge"],
)
def test_multi_file_input_produces_multiple_commits(
    spark, odd_tables, tables_in_pieces, file_by_file, name
):
    with scratch_scope(spark) as scratch_dirs:
        result = getattr(streams, name)(spark, tables_in_pieces)
        assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), odd_tables)
        assert (
            max(len(Files(spark).glob(path, "commits/*")) for path in scratch_dirs) >= 3
        )


def take_until_threshold(data, threshold):
    """Return the ``(batch_id, value)`` pairs of whole batches, in batch order, until the threshold is reached."""
    selected = []
    for batch_id in sorted({batch_id for batch_id, _ in data}):
        if len(selected) < threshold:
            selected += [pair for pair in data if pair[0] == batch_id]
    return selected


@pytest.mark.parametrize("pieces", [1, 2, 5])
def test_threshold_cutoff_is_independent_of_chunking_for_out_of_order_stream(
    spark, tmp_path, pieces
):
    def make_job():
        return threshold.StreamUntilThreshold(spark, tmp_path / "job", LEFT, RIGHT, 200)

    data = awkward_tables.tables()["item_stream"]
    source = Source(spark, tmp_path, "item_stream")
    batch_ids, items = zip(
        *take_until_threshold(
            [(row[2], row[4]) for row in data if row[4] is not None], 200
        )
    )
    items_in_range = [item for item in items if LEFT <= item <= RIGHT]
    expected = [
        (
            200,
            len(set(batch_ids)),
            max(batch_ids),
            len(items),
            len(items_in_range),
            len(set(items_in_range)),
        )
    ]
    job, result = run_with_restart(make_job, source, cut(data, pieces))
    assert job.is_finished() and rows(result) == expected
    assert rows(make_job().run(source.add(data))) == expected


@pytest.mark.parametrize("pieces", [1, 2, 5])
def test_evicted_batches_are_retracted_from_counts_and_sketch(spark, tmp_path, pieces):
    # Batches arrive in descending order, so the malformed lines in feed 2 are accepted and later evicted.
    data = sorted(awkward_tables.tables()["item_lines"], key=lambda row: -row[2])
    spec = LinearSketchSpec(HASH_PARAMS, 8)
    expected = []
    for feed in range(3):
        items = [
            int(line)
            for _, line in take_until_threshold(
                [row[2:] for row in data if row[1] == feed], 40
            )
        ]
        counts = Counter(item for item in items if LEFT <= item <= RIGHT)
        sketch = brute_force.ReferenceCountSketch(counts, HASH_PARAMS.rows, 8)
        feed_stats = (
            len(items),
            counts.total(),
            len(counts),
            sketch.f2() / counts.total() ** 2,
        )
        expected += [
            (feed, item, freq, sketch.estimate(item), *feed_stats)
            for item, freq in brute_force.top(counts, 3)
        ]
    _, report_df = run_with_restart(
        lambda: threshold.StreamFrequencies(
            spark, tmp_path / "job", spec, LEFT, RIGHT, 3, 40, n_feeds=3
        ),
        Source(spark, tmp_path, "item_lines"),
        cut(data, pieces),
    )
    columns = (
        "feed",
        "item",
        "freq",
        "est_median",
        "n_total",
        "n_in_range",
        "n_distinct",
        "f2_norm_est",
    )
    assert_rows_equal(report_df.select(*columns).collect(), expected)


def test_processing_time_job_stops_when_last_batch_reaches_threshold(spark, tmp_path):
    stream = Source(spark, tmp_path, "item_stream").add(
        make_item_stream_rows((7, [1, 2, 9]))
    )
    job = threshold.StreamUntilThreshold(spark, tmp_path / "job", 1, 5, threshold=2)
    assert rows(job.run(stream, processingTime="50 milliseconds")) == [
        (2, 1, 7, 3, 2, 2)
    ]


def get_bytes_read(spark):
    """Return the total number of bytes Spark has read from the local file system so far."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@pytest.mark.parametrize("name", PER_BATCH_QUERIES[:3])
def test_small_micro_batch_reads_similar_bytes_with_10x_state(
    spark, odd_tables, tmp_path, configure, name
):
    # Vectored reads would bypass the bytesRead counter.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    table, job_class, *job_args = get_job_arguments(name, spark, odd_tables)

    def generate_rows(batch_id, size):
        ids = random.Random(0).choices(range(2**40), k=size)
        if table != "edge_arrivals":
            return [(0, 0, batch_id, None, i) for i in ids]
        # Stored vertices have degree 20, and the new edges touch the same 2,000 vertices at both graph sizes.
        endpoints = (
            (i // 10, i // 10 + 1 + i % 10) if batch_id == 1 else (i, i - 15)
            for i in range(size)
        )
        return [(0, batch_id, None, ids[u], ids[v]) for u, v in endpoints]

    def measure_read_and_state_bytes(size):
        (folder := tmp_path / str(size)).mkdir()
        source = Source(spark, folder, table)
        job = job_class(spark, folder / "job", *job_args)
        query = job.start(
            source.add(generate_rows(1, size)), processingTime="50 milliseconds"
        )
        try:
            query.processAllAvailable()
            bytes_before = get_bytes_read(spark)
            source.add(generate_rows(2, 2000 if table == "edge_arrivals" else 1))
            query.processAllAvailable()
        finally:
            query.stop()
        return get_bytes_read(spark) - bytes_before, sum(
            path.stat().st_size for path in folder.glob("job/commits/*/*/*.parquet")
        )

    (read_bytes, state_bytes), (read_bytes_10x, state_bytes_10x) = (
        measure_read_and_state_bytes(20_000),
        measure_read_and_state_bytes(200_000),
    )
    assert (
        read_bytes > 0
        and read_bytes_10x - read_bytes < (state_bytes_10x - state_bytes) / 20
    )


def test_triangle_count_stays_correct_when_vertices_become_hubs(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(adjacency, "MOST_LISTED_EDGES", 48)
    job = graphs.RunningTriangleCount(
        spark, tmp_path / "job", read_table(spark, odd_tables, "graph_edges")
    )
    result = job.run(
        Source(spark, tmp_path, "edge_arrivals").add(
            *cut(awkward_tables.tables()["edge_arrivals"], 3)
        )
    )
    assert_matches_sql(result, streams.RUNNING_TRIANGLE_COUNT_SQL, odd_tables)


def test_batch_cutoff_is_pushed_down_once_feed_reaches_threshold(spark, tmp_path):
    def start_and_record_query(stream, **trigger):
        queries.append(original_start(stream, **trigger))
        return queries[-1]

    job = threshold.StreamFrequencies(
        spark, tmp_path / "job", LinearSketchSpec(HASH_PARAMS, 8), 0, 9, 5, threshold=2
    )
    queries, original_start, job.start = [], job.start, start_and_record_query
    chunks = [
        [(0, 0, 3, "1")],
        [(0, 0, 5, "2")],
        [(0, 0, 6, "3")],
        [(0, 0, 7, "x"), (0, 1, 7, "4")],
        [(0, 0, 4, "5")],
    ]
    result = job.run(Source(spark, tmp_path, "item_lines").add(*chunks))
    assert rows(result.select("feed", "item")) == [(0, 1), (0, 5), (1, 4)]
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(batch_id,5\)",
        queries[-1]._jsq.explainInternal(False),
    )


def test_full_sample_retains_lowest_hash_items_with_exact_counts(spark, tmp_path):
    items = random.Random(0).choices(range(-150, 150), k=900)
    chunks = [
        make_item_stream_rows((0, item_chunk))
        + make_item_stream_rows((0, [7, None]), feed=1)
        for item_chunk in cut(items, 3)
    ]
    source = Source(spark, tmp_path, "item_stream")
    _, result = run_with_restart(
        lambda: membership.DistinctItemSample(spark, tmp_path / "job", 20),
        source,
        chunks,
    )
    sampled_items = sorted(
        set(items), key=lambda item: hashlib.md5(b"42,%d" % item).digest()
    )[:20]
    expected = [
        (0, item, rank, items.count(item)) for rank, item in enumerate(sampled_items, 1)
    ]
    assert rows(result) == [*sorted(expected), (1, 7, 1, 3)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, as_if_large
):
    def make_job(capacity=6000):
        return membership.ItemBloomFilter(spark, tmp_path / "job", capacity)

    seen = [MIN_ID, MAX_ID, *range(-2999 * 16382, 2999 * 16382, 16382)]
    chunks = [
        make_item_stream_rows((0, [*item_chunk, None])) for item_chunk in cut(seen, 3)
    ]
    _, blocks_df = run_with_restart(
        make_job, Source(spark, tmp_path, "item_stream"), chunks
    )
    assert blocks_df.count() * len(blocks_df.columns) * 64 <= 16 * len(seen)
    unseen = [item + 8191 for item in seen[2:]]
    might_contain = dict(
        make_job().probe(make_item_df(spark, [*seen, *unseen, None])).collect()
    )
    assert (
        all(might_contain[item] for item in seen)
        and might_contain[None] is None
        and sum(map(might_contain.get, unseen)) < 30
    )
    with pytest.raises(ValueError, match="cannot go on"):
        make_job(9000).probe(make_item_df(spark, seen))


def test_buffered_batches_are_emitted_in_order_once_complete(spark, tmp_path):
    def timestamp_at(tenths):
        return awkward_tables.START_TIME + timedelta(milliseconds=100 * tenths)

    def make_message_rows(batch_id, *messages):
        return [
            (msg_id, feed, batch_id, timestamp_at(tenths), msg_id)
            for feed, tenths, msg_id in messages
        ]

    def make_job():
        return release.OrderedBatchBuffer(
            spark, tmp_path / "job", manifests_df, threshold=3
        )

    manifest_rows = [
        (0, timestamp_at(0), 2),
        (0, timestamp_at(1), 2),
        (0, timestamp_at(5), 1),
        (1, timestamp_at(0), 1),
    ]
    manifests_df = frame(
        spark, manifest_rows, "feed INT, sent_start TIMESTAMP, n_messages BIGINT"
    )
    source = Source(spark, tmp_path, "item_stream")
    first_chunk = make_message_rows(
        4, (0, 0, 1), (0, 0.5, 1), (0, 1, 3), (0, 1.9, 4), (0, 5, 5), (1, 0, 1)
    )
    job, _ = run_with_restart(make_job, source, [first_chunk])
    assert rows(job.messages().select("feed", "msg_id")) == [(1, 1)]
    assert rows(job.held_back()) == [(0, timestamp_at(0).timestamp(), 2, 1)]

    result = make_job().run(
        source.add(make_message_rows(9, (0, 0, 2), (1, 0, 1))),
        processingTime="50 milliseconds",
    )
    assert rows(result.drop("sent_start")) == [
        (0, 2, 4, 4, 9, 4),
        (0, 2, 4, 9, 9, 2),
        (1, 1, 4, 4, 4, 1),
    ]
    assert rows(job.messages().select("feed", "msg_id")) == [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 1),
    ]
    assert job.is_finished() and rows(job.held_back()) == []


def test_message_deduplication_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr("trisketch.plans.skew.MAX_TASK_ROWS", 100)
    messages_df = spark.range(1000).selectExpr(
        "id % 2 feed", "id % 3 slot", "id % 900 msg_id", "id item", "id batch_id"
    )
    partition_ids_df = release.MESSAGES.fold(messages_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 150

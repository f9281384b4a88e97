"""End-to-end tests for the jobs and the CLI, from text input to reports. All malformed lines are synthetic."""

import gzip
import os

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.helpers import HASH_PARAMS, clique, frame, rows, write_files
from trisketch import cli
from trisketch.jobs.components import components_job
from trisketch.jobs.triangles import counting_job, estimates_job
from trisketch.queries.frequencies import top_k_items
from trisketch.sources.text import (
    count_feeds,
    list_datasets,
    read_edge_lines,
    read_edges,
    read_item_stream,
    socket_address,
)
from trisketch.stores.datasets import DatasetStore
from trisketch.stores.sketches import StoredSketch

K8_LINES = [f"{u},{v}\n" for u, v in clique(range(1, 9))]
DATASETS = {
    "k8/first.txt": "".join(K8_LINES[:10]),
    "k8/more/second.txt": "".join(K8_LINES[10:]) + "2,1,again\r\n3,3",
    "path a+b/edges.txt": "1,2\n2,3\n",
    "broken/edges.txt": "u,v\n1,2\n2,3\n1,3\n",
}


@pytest.fixture
def datasets(tmp_path):
    return write_files(tmp_path / "edge files", DATASETS)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_read_edges_keeps_every_line_of_plain_and_compressed_files(spark, tmp_path):
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"2,1\n"))
    input_dir = write_files(tmp_path, {"a.txt": "1,2\r\n1,2,9\n 3,+3"})
    assert rows(read_edges(spark, input_dir)) == [(1, 2), (1, 2), (2, 1), (3, 3)]


def test_read_edges_raises_on_malformed_line_even_when_only_counting(spark, datasets):
    with pytest.raises(
        PySparkException, match=r"\(not_integer\) in .*broken/edges.txt: 'u,v'"
    ):
        read_edges(spark, f"{datasets}/broken").count()


def test_dataset_names_are_derived_from_paths(spark, datasets):
    def get_dataset_names(path):
        return rows(read_edge_lines(spark, path).select("dataset").distinct())

    assert get_dataset_names(datasets) == [("broken",), ("k8",), ("path a+b",)]
    assert get_dataset_names(f"{datasets}/path a+b/") == [("path a+b",)]
    assert get_dataset_names(f"{datasets}/k8/first.txt") == [("first.txt",)]
    assert get_dataset_names(f"{datasets}/*/*.txt") == [("*.txt",)]


def test_malformed_line_fails_only_its_dataset_and_is_reported(
    spark, datasets, tmp_path, caplog
):
    report = estimates_job(spark, 1, 3, datasets, str(tmp_path / "out"))
    assert rows(report) == [
        ("broken", False, None, 1, 3, None, None),
        ("k8", True, 30, 1, 3, 56, 56),
        ("path a+b", True, 2, 1, 3, 0, 0),
    ]
    malformed = spark.read.parquet(str(tmp_path / "out/malformed_lines"))
    assert rows(malformed) == [("broken", "edges.txt", "u,v", "not_integer")]
    assert "dataset 'broken' failed" in caplog.text and "'u,v'" in caplog.text
    with pytest.raises(FileExistsError):
        estimates_job(spark, 1, 3, datasets, str(tmp_path / "out"))


def test_empty_datasets_and_skipped_files_are_reported(spark, tmp_path):
    triangle = "1,2\n2,3\n1,3\n"
    files = {
        **{
            "good/edges.txt": f"\ufeff{triangle}",
            "good/_SUCCESS": "done",
            "good/.empty": "",
            "_SUCCESS": "",
        },
        **{"empty/edges.txt": "", "_hidden/edges.txt": triangle},
        **{"partial/edges.txt": triangle, "partial/deep/_more.txt": "3,4\n"},
    }
    input_dir = write_files(tmp_path / "in", files)
    report = counting_job(spark, 1, 1, 1, input_dir, str(tmp_path / "out"))
    assert rows(report) == [
        ("_hidden", False, None, None),
        ("empty", True, 0, 0),
        ("good", True, 3, 1),
        ("partial", False, None, None),
    ]
    skipped = [
        ("_hidden", "_hidden", None, "skipped"),
        ("partial", "deep/_more.txt", None, "skipped"),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "out/malformed_lines"))) == skipped

    store = DatasetStore(spark, str(tmp_path / "store"))
    loaded = store.load(
        read_edge_lines(spark, input_dir), list_datasets(spark, input_dir)
    )
    assert rows(loaded.select("dataset", "n_stored")) == [
        ("_hidden", 0),
        ("empty", 0),
        ("good", 3),
        ("partial", 3),
    ]
    assert rows(store.quarantine()) == skipped


def test_components_job_reports_sizes_and_exports_largest_component(spark, tmp_path):
    # In "islands", two four-vertex components tie for largest.
    files = {
        **DATASETS,
        "islands/edges.txt": "5,6\n6,7\n7,5\n7,8\n6,5\n-1,1\n1,2\n2,3\n9,9\n20,21\n",
    }
    report = components_job(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert rows(report) == [
        ("islands", -1, 4, 3, 0, True),
        ("islands", 5, 4, 4, 1, False),
        ("islands", 20, 2, 1, 0, False),
        ("k8", 1, 8, 28, 56, True),
        ("path a+b", 1, 3, 2, 0, True),
    ]
    vertices = spark.read.parquet(str(tmp_path / "out/vertices")).filter(
        "dataset = 'islands' AND vertex IN (3, 8, 9)"
    )
    assert rows(vertices) == [("islands", 3, -1), ("islands", 8, 5)]
    counts = counting_job(
        spark, 1, 1, 1, str(tmp_path / "out/largest"), str(tmp_path / "again")
    )
    assert rows(counts.drop("dataset")) == [(True, 2, 0), (True, 3, 0), (True, 28, 56)]


def test_counting_job_estimates_with_given_hash_params(spark, datasets, tmp_path):
    report = counting_job(
        spark, 2, 2, 0, datasets, str(tmp_path / "out"), params=HASH_PARAMS
    )
    assert rows(report.filter("dataset = 'k8'")) == [("k8", True, 30, 2, 2, 80)]


@pytest.mark.parametrize(("colors", "runs", "mode"), [(0, 1, 0), (1, 0, 1), (1, 1, 2)])
def test_counting_job_rejects_invalid_arguments(
    spark, datasets, tmp_path, colors, runs, mode
):
    with pytest.raises(ValueError):
        counting_job(spark, colors, runs, mode, datasets, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "estimate-triangles 4 5 --output out",
        "estimate-triangles 4 5 in",
        "estimate-triangles 0 5 in --output out",
        "count-triangles 4 0 1 in --output out",
        "count-triangles 4 5 2 in --output out",
        "stream-frequencies 5 64 1 9 in --state state --output out",
        "stream-frequencies 0 64 1 9 3 in --state state --output out",
        "stream-frequencies 5 0 1 9 3 in --state state --output out",
        "stream-frequencies 5 64 1 9 0 in --state state --output out",
        "stream-frequencies 5 64 1 9 3 in --state state --output out --feeds 0",
    ],
)
def test_cli_rejects_missing_and_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_cli_counts_validates_and_loads(spark, run, datasets, tmp_path, capsys):
    run("count-triangles", 3, 1, 1, datasets, "--output", tmp_path / "exact")
    assert "|k8      |true |30     |56       |" in capsys.readouterr().out
    run("validate-edges", datasets, "--output", tmp_path / "check")
    assert (
        spark.read.parquet(str(tmp_path / "check"))
        .filter("n_good < n_lines")
        .first()
        .dataset
        == "broken"
    )
    run("load-edges", datasets, "--store", tmp_path / "store")
    assert DatasetStore(spark, str(tmp_path / "store")).edges("k8").count() == 28


@pytest.mark.parametrize(
    "options", [[], ["--files-per-batch", 2, "--follow"]], ids=["at once", "following"]
)
def test_cli_streams_directory_until_threshold(spark, run, tmp_path, options):
    batches = {
        "0.txt": "1\n1\n2\n3\n9\n",
        "1.txt": "1\n2\n4\n0\n1\n",
        "2.txt": "5\n2\n1\n3\n7\n",
    }
    source = write_files(tmp_path / "in", batches)
    for mtime, name in enumerate(batches):
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    path_args = ["--state", tmp_path / "state", "--output", tmp_path / "out"]
    run(
        "stream-frequencies",
        3,
        64,
        1,
        5,
        2,
        source,
        "--threshold",
        7,
        *path_args,
        *options,
    )
    report = spark.read.parquet(str(tmp_path / "out/report"))
    assert rows(
        report.select("item", "freq", "n_total", "n_in_range", "n_distinct", "f2_norm")
    ) == [
        (1, 4, 10, 8, 4, 22 / 64),
        (2, 2, 10, 8, 4, 22 / 64),
    ]


def test_cli_lists_and_runs_builtin_queries(spark, run, small_tables, tmp_path, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query", "--help")
    assert "stream_heavy_hitters" in capsys.readouterr().out
    run("query", "top_k_items", small_tables, "--output", tmp_path / "top")
    assert rows(spark.read.parquet(str(tmp_path / "top"))) == rows(
        top_k_items(spark, small_tables)
    )


def test_cli_saves_sketch_to_given_path(spark, run, small_tables, tmp_path):
    run(
        "query",
        "count_sketch",
        small_tables,
        "--output",
        tmp_path / "cells",
        "--keep",
        tmp_path / "sketch",
    )
    sketch = StoredSketch.load(spark, str(tmp_path / "sketch"))
    assert rows(sketch.cells.drop("hits")) == rows(
        spark.read.parquet(str(tmp_path / "cells"))
    )


def test_item_stream_derives_feed_and_batch_id_from_partition_paths(spark, tmp_path):
    def run_stream():
        writer = read_item_stream(spark, source).writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        writer.trigger(availableNow=True).start(
            str(tmp_path / "items")
        ).awaitTermination()

    source = write_files(
        tmp_path / "in",
        {"feed=3/batch_id=12/a.txt": " 5\n", "feed=4/a.txt": "-6\n", "a.txt": "7"},
    )
    for name in ("a.txt", "feed=4/a.txt"):
        os.utime(tmp_path / "in" / name, (0, 2.55))
    assert count_feeds(spark, source) == 2
    run_stream()
    assert rows(spark.read.parquet(str(tmp_path / "items"))) == [
        (0, 25, 7),
        (3, 12, 5),
        (4, 25, -6),
    ]
    write_files(tmp_path / "in", {"b.txt": "1.5\n"})
    with pytest.raises(StreamingQueryException, match="malformed item line '1.5'"):
        run_stream()


def test_socket_sources_are_recognised(spark):
    # Defining the stream does not open a connection.
    stream = read_item_stream(spark, "socket://localhost:9999")
    assert stream.isStreaming and stream.dtypes == [
        ("feed", "int"),
        ("batch_id", "bigint"),
        ("item", "bigint"),
    ]
    assert socket_address("socket://localhost:9999") == ("localhost", 9999)
    assert socket_address("hdfs://namenode:8020/items") is None
    with pytest.raises(ValueError):
        socket_address("socket://localhost")


def test_cli_renumbers_vertices_and_compares_with_rewired_graphs(spark, run, tmp_path):
    frame(spark, clique([-(2**60), 5, 2**40, 2**50])).write.parquet(
        str(tmp_path / "edges")
    )
    run(
        "renumber-vertices",
        tmp_path / "edges",
        "--store",
        tmp_path / "store",
        "--output",
        tmp_path / "files",
    )
    assert rows(read_edges(spark, tmp_path / "files")) == clique(range(4))
    run("compare-rewired", 2, tmp_path / "files", "--output", tmp_path / "out")
    report = spark.read.parquet(str(tmp_path / "out/report"))
    assert rows(report.select("run_id", "n_edges", "triangles")) == [
        (0, 6, 4),
        (1, 6, 4),
    ]

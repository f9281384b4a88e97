"""The command line: ``python -m trisketch <job> ...``, locally or under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.hashing import DEFAULT_PRIME, DEFAULT_SEED, HashParams
from trisketch.jobs.components import components_job
from trisketch.jobs.frequencies import frequency_job
from trisketch.jobs.null_model import null_model_job
from trisketch.jobs.triangles import Mode, counting_job, estimates_job
from trisketch.operators.edge_files import edge_file_validation
from trisketch.operators.frequencies import DEFAULT_THRESHOLD
from trisketch.operators.sketch import LinearSketchSpec
from trisketch.plans.scratch import scratch_scope
from trisketch.queries import (
    edges,
    frequencies,
    sketches,
    streams,
    structure,
    triangles,
)
from trisketch.session import build_session
from trisketch.sources.tables import write_table
from trisketch.sources.text import (
    BATCH_MILLISECONDS,
    count_feeds,
    list_datasets,
    read_edge_lines,
    read_item_lines,
    socket_address,
)
from trisketch.stores.datasets import DatasetStore
from trisketch.stores.numbering import IndexedGraph

LIVE_TRIGGER = {"processingTime": f"{BATCH_MILLISECONDS} milliseconds"}
SHOWN_ROWS = 200


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, got {text}")
    return int(text)


def _estimate_triangles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    params = HashParams.from_seed(args.runs, args.seed, args.prime)
    return estimates_job(
        spark, args.colors, args.runs, args.input, args.output, args.seed, params
    ).orderBy("dataset")


def _count_triangles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    params = HashParams.from_seed(args.runs, args.seed, args.prime)
    report = counting_job(
        spark, args.colors, args.runs, args.mode, args.input, args.output, params=params
    )
    return report.orderBy("dataset")


def _find_components(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = components_job(spark, args.input, args.output)
    return report.orderBy(report.n_vertices.desc(), "dataset", "component_id")


def _compare_rewired(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return null_model_job(spark, args.runs, args.input, args.output).orderBy(
        "dataset", "run_id"
    )


def _renumber_vertices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = IndexedGraph(spark, args.store)
    for table in args.tables:
        store.load(spark.read.parquet(table))
    store.export(args.output)
    return store.numbers().orderBy("number")


def _validate_edges(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = write_table(
        edge_file_validation(read_edge_lines(spark, args.input)), args.output
    )
    return report.orderBy("dataset", "file_name")


def _load_edges(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_edge_lines(spark, args.input)
    listing = list_datasets(spark, args.input)
    return DatasetStore(spark, args.store).load(lines, listing).orderBy("dataset")


def _stream_frequencies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = (
        {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    )
    report = frequency_job(
        read_item_lines(spark, args.source, **options),
        LinearSketchSpec.from_seed(args.depth, args.width, args.seed, args.prime),
        args.left,
        args.right,
        args.k,
        args.state,
        args.output,
        args.threshold,
        n_feeds=args.feeds or count_feeds(spark, args.source),
        **(LIVE_TRIGGER if args.follow or socket_address(args.source) else {}),
    )
    return report.orderBy("feed", report.freq.desc(), "item")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    with scratch_scope(spark):
        kept_at = [args.keep] if args.keep else []
        return write_table(args.query(spark, args.tables, *kept_at), args.output)


def _discover_queries() -> Iterator[Callable[[SparkSession, str], DataFrame]]:
    for module in (edges, triangles, structure, frequencies, sketches, streams):
        for function in filter(inspect.isfunction, vars(module).values()):
            if list(inspect.signature(function).parameters) in (
                ["spark", "sf_dir"],
                ["spark", "sf_dir", "keep_at"],
            ):
                yield function


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trisketch", description="Count triangles and item frequencies on Spark."
    )
    commands = parser.add_subparsers(title="jobs", dest="job", required=True)

    hashing = argparse.ArgumentParser(add_help=False)
    hashing.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="fixes all hashing (default: %(default)s)",
    )
    hashing.add_argument(
        "--prime",
        type=_positive,
        default=DEFAULT_PRIME,
        help="hash modulus (default: %(default)s)",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, help="new folder for the report")
    coloring = argparse.ArgumentParser(add_help=False, parents=[hashing, output])
    coloring.add_argument("colors", type=_positive, help="number of colours")
    coloring.add_argument(
        "runs", type=_positive, help="number of colourings to take the median of"
    )
    edge_input = (
        "an edge file, a folder of them, or a folder with one such folder per dataset"
    )

    def add(
        name: str, run: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=summary, description=summary, parents=list(parents)
        )
        command.set_defaults(run=run)
        return command

    command = add(
        "estimate-triangles",
        _estimate_triangles,
        "estimate by colouring and by splitting edges",
        coloring,
    )
    command.add_argument("input", help=edge_input)

    command = add(
        "count-triangles",
        _count_triangles,
        "estimate by colouring, or count exactly",
        coloring,
    )
    command.add_argument(
        "mode",
        type=int,
        choices=[mode.value for mode in Mode],
        help="0 estimates, 1 counts exactly",
    )
    command.add_argument("input", help=edge_input)

    command = add(
        "find-components",
        _find_components,
        "size each graph's components and extract the largest",
        output,
    )
    command.add_argument("input", help=edge_input)

    command = add(
        "compare-rewired",
        _compare_rewired,
        "compare triangles with those of rewired copies",
        output,
    )
    command.add_argument("runs", type=_positive, help="number of rewired copies")
    command.add_argument("input", help=edge_input)

    command = add(
        "renumber-vertices",
        _renumber_vertices,
        "give vertices lasting 32-bit numbers and export the edges",
    )
    command.add_argument(
        "tables",
        nargs="+",
        help="Parquet tables of u, v and perhaps batch_id, in order of arrival",
    )
    command.add_argument(
        "--store", required=True, help="folder of the numbers, new or existing"
    )
    command.add_argument(
        "--output", required=True, help="new folder for the edge files"
    )

    command = add(
        "validate-edges",
        _validate_edges,
        "count each file's malformed lines, by cause",
        output,
    )
    command.add_argument("input", help=edge_input)

    command = add(
        "load-edges", _load_edges, "load edge files into a store of simple graphs"
    )
    command.add_argument("input", help=edge_input)
    command.add_argument(
        "--store", required=True, help="folder of the store, new or existing"
    )

    command = add(
        "stream-frequencies",
        _stream_frequencies,
        "compare exact and sketched frequencies",
        hashing,
        output,
    )
    command.add_argument("depth", type=_positive, help="rows of the sketch")
    command.add_argument("width", type=_positive, help="buckets per row")
    command.add_argument("left", type=int, help="smallest item of interest")
    command.add_argument("right", type=int, help="greatest item of interest")
    command.add_argument("k", type=_positive, help="number of top items to report")
    command.add_argument("source", help="a folder of text files, or socket://host:port")
    command.add_argument(
        "--state",
        required=True,
        help="folder of the job's state; give it again to resume",
    )
    command.add_argument(
        "--threshold",
        type=_positive,
        default=DEFAULT_THRESHOLD,
        help="lines to read per feed",
    )
    command.add_argument(
        "--feeds",
        type=_positive,
        help="feeds to wait for (default: those present at the start)",
    )
    command.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    command.add_argument(
        "--files-per-batch",
        type=_positive,
        help="most files to read in one micro-batch",
    )

    command = add(
        "query", _run_query, "run a ready-made query over a folder of Parquet tables"
    )
    names = command.add_subparsers(title="queries", metavar="NAME", required=True)
    for query in _discover_queries():
        command = names.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%"), parents=[output]
        )
        command.add_argument("tables", help="folder that holds the tables")
        if "keep_at" in inspect.signature(query).parameters:
            command.add_argument(
                "--keep", help="new folder in which to keep the model or sketch"
            )
        command.set_defaults(query=query, keep=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print the start of its report."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    spark = build_session(f"trisketch {args.job}")
    started = time.perf_counter()
    args.run(spark, args).show(SHOWN_ROWS, truncate=False)
    print(f"{args.job} took {time.perf_counter() - started:.1f} s")
    return 0

"""The command line: ``python -m trisketch.llm <report or job> <input folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from trisketch.llm import queries
from trisketch.llm.pii import PiiDetector
from trisketch.llm.token_counts import document_token_counts, list_token_files
from trisketch.llm.token_files import TokenFiles, read_ranks
from trisketch.plans.scratch import scratch_scope
from trisketch.session import build_session
from trisketch.sources.files import Files
from trisketch.sources.tables import write_table

TABLES = "folder that holds documents, pages, benchmark and labels"


def tokenize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the documents as flat token files, and report where each one stands and how many tokens it has."""
    docs = queries.read_corpus_table(spark, args.folder, "documents")
    return TokenFiles(
        docs, unquote(Files(spark).uri(args.files)), read_ranks(args.vocabulary)
    ).index()


def token_counts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The length of every document in flat token files that have no index."""
    return document_token_counts(
        list_token_files(spark, args.folder), args.separator, args.dtype
    )


def redact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The documents' texts with their personal data replaced by its kind."""
    return PiiDetector(
        queries.read_corpus_table(spark, args.folder, "documents")
    ).redacted()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trisketch.llm", description="Write a report on a corpus as Parquet."
    )
    commands = parser.add_subparsers(
        title="reports and jobs", metavar="NAME", required=True
    )

    def add(
        named: Callable, run: Callable, folder: str = TABLES
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            named.__name__, help=named.__doc__.splitlines()[0].replace("%", "%%")
        )
        command.add_argument("folder", help=folder)
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(name=named.__name__, run=run)
        return command

    for _, report in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(report).parameters) == ["spark", "folder"]:
            add(report, lambda spark, args, report=report: report(spark, args.folder))
    add(redact, redact)
    command = add(tokenize, tokenize)
    command.add_argument("--files", required=True, help="folder for the token files")
    command.add_argument(
        "--vocabulary",
        help="a tiktoken rank file; by default the one in $TOKENIZER_DIR",
    )
    command = add(token_counts, token_counts, "folder of *.bin files")
    command.add_argument(
        "--separator", type=int, required=True, help="the id that ends a document"
    )
    command.add_argument(
        "--dtype", default="<u2", help="NumPy's name for the type of the ids"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"trisketch {args.name}")
    with scratch_scope(spark):
        write_table(args.run(spark, args), args.output).show()


if __name__ == "__main__":
    main()

"""From raw documents to a training mix: filter by quality, drop copies and benchmark leaks, and weigh the sources.

``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage drops rows with a null
``doc_id``, deduplicates by ``doc_id``, treats null text as empty, and returns an empty result for empty input. Very
long texts are evaluated in full and kept or dropped as a whole. Other columns pass through unchanged, regardless of
their names. Only the last stage adds a column, ``epoch``, prefixed with underscores if that name already exists.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trisketch.llm.corpus import deduplicate_by_doc_id, materialize_with_cleanup
from trisketch.llm.decontamination import find_contamination
from trisketch.llm.exact_dedup import find_exact_duplicates
from trisketch.llm.jaccard import JaccardJoin
from trisketch.llm.mixing import apply_mix
from trisketch.llm.queries import (
    score_document_quality,
    read_corpus_table,
    plan_standard_mix,
)
from trisketch.plans.scratch import ScratchTable, scratch_scope
from trisketch.plans.skew import lookup_join
from trisketch.session import build_session


def _drop_rejected(
    spark: SparkSession, docs: DataFrame, find_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Drop rejected documents with an anti join. Only their ids are retained, and broadcast if there are few."""
    rejected_ids = materialize_with_cleanup(
        spark, "rejected-documents", lambda: find_rejected().select("doc_id")
    )
    filtered_df = lookup_join(
        deduplicate_by_doc_id(docs),
        rejected_ids.frame,
        ["doc_id"],
        rejected_ids.rows,
        "left_anti",
        lambda: None,
    )
    return filtered_df.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score above the cutoff of a ranking model trained on the labelled documents."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return _drop_rejected(
        spark, docs, lambda: score_document_quality(docs, labels).filter("NOT kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id in each group."""
    return _drop_rejected(
        spark, docs, lambda: find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    make_jaccard_join = partial(JaccardJoin, docs, n=5, threshold=0.8)
    return _drop_rejected(
        spark,
        docs,
        lambda: make_jaccard_join().components().filter("doc_id <> component_id"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        spark,
        docs,
        lambda: find_contamination(docs, benchmark).filter("size(spans) > 0"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its target. ``epoch`` numbers the copies of a document."""
    plan = ScratchTable.outcome(
        spark, "mix-plan", lambda: plan_standard_mix(docs).select("doc_id", "copies")
    )
    return apply_mix(docs, plan.frame)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet and discarding the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = ScratchTable.outcome(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
        if previous_output:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the mixed corpus"
    )
    args = parser.parse_args()
    spark = build_session("trisketch corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

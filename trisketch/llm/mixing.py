"""Mix sources according to target weights, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trisketch.functions.stats import coalesce_zero
from trisketch.llm.corpus import deduplicate_by_doc_id, text_bytes, materialize_step
from trisketch.llm.text import SPLIT_AT_SPACE, TextBatch, iter_text_batches
from trisketch.plans.prefix import add_row_index
from trisketch.plans.scratch import ScratchTable, materialize

# Each source's documents are hashed into buckets of about this size, so no task needs more than one bucket at a time.
DOCUMENTS_PER_BUCKET = 100_000
MIN_BUCKETS = 1024


def _join_on_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on ``source`` and ``keys``, with null-safe equality on ``source``."""
    wrapped = [df.withColumn("source", array("source")) for df in (left, right)]
    return (
        wrapped[0]
        .join(wrapped[1], ["source", *keys], "left")
        .withColumn("source", col("source")[0])
    )


def count_document_words(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, source, size``, where ``size`` is the number of words delimited by ASCII whitespace.

    Null text has size 0, and very long texts are counted in full. Drops rows with a null ``doc_id``, deduplicates
    by ``doc_id`` (keeping the greatest text), and ignores other columns. Empty input returns no rows.
    """

    def count_words(texts: TextBatch) -> pa.RecordBatch:
        return texts.rows.append_column(
            "size", pa.array(texts.words(SPLIT_AT_SPACE).per_text)
        )

    corpus = deduplicate_by_doc_id(docs.select("doc_id", "source", "text"))
    texts = corpus.select(
        col("doc_id").cast("bigint"), col("source").cast("string"), text_bytes()
    )
    sizes = texts.mapInArrow(
        lambda batches: map(count_words, iter_text_batches(batches)),
        "doc_id BIGINT, source STRING, size BIGINT",
    )
    return materialize_step(sizes, "document-sizes").frame


def cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = ScratchTable.write(sizes.select("source").distinct(), "sources")
    indexed_sources = add_row_index(sources, [asc_nulls_last("source")], "place")
    weight = get(
        lit([float(weight) for weight in pattern]),
        (col("place") % len(pattern)).cast("int"),
    )
    return indexed_sources.select("source", weight.alias("weight"))


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to rows of ``source_size, weight`` using capped water-filling.

    The budget is allocated in proportion to weight. Sources that would exceed ``max_epochs`` times their size are
    capped, and the remainder is redistributed until none exceeds its cap. If all are capped, some budget is unused.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _exclusive_cumsum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(column).over(window))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies``, giving each document's number of copies in the mix.

    ``sizes`` has one ``doc_id, source, size`` row per document, in words, tokens or any other unit. The budget is
    ``scale`` times the total size, split by ``weights`` (``source, weight``) as described in ``allocate_targets``.

    Each document gets one copy per full epoch of its source. For the remaining partial epoch, documents are sampled
    in a seeded random order until the target is met, so each source is within half a document of its target. The
    result is deterministic for a given seed, regardless of partitioning.

    A null source is treated as a regular source. Missing, null and negative weights count as 0, and multiple weights
    for a source are summed. A null size counts as 0, and a source of size 0 gets no copies. Documents are never
    split, however long. Empty input returns no rows.
    """
    if scale < 0 or max_epochs <= 0:
        raise ValueError(
            f"scale must not be negative and max_epochs must be positive, got {scale} and {max_epochs}"
        )
    sizes = sizes.select("doc_id", "source", coalesce_zero("size").alias("size"))
    num_docs, total_size = sizes.agg(count("*"), coalesce_zero(F.sum("size"))).first()
    weights = weights.groupBy("source").agg(
        F.sum(greatest("weight", lit(0.0))).alias("weight")
    )
    sources = _join_on_source(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = allocate_targets(
        materialize(sources.fillna(0, "weight"), "source-sizes"),
        scale * total_size,
        max_epochs,
    )

    bucket = pmod("draw", lit(max(MIN_BUCKETS, num_docs // DOCUMENTS_PER_BUCKET)))
    bucketed_docs = sizes.withColumn("draw", xxhash64(lit(seed), "doc_id")).withColumn(
        "lot", bucket
    )
    buckets = _join_on_source(
        bucketed_docs.groupBy("source", "lot").agg(F.sum("size").alias("lot_size")),
        targets,
    )
    buckets = buckets.withColumn(
        "before_lot", _exclusive_cumsum("lot_size", ["source"], ["lot"])
    )
    preceding_size = col("before_lot") + _exclusive_cumsum(
        "size", ["source", "lot"], ["draw", "doc_id"]
    )
    full_epochs = coalesce_zero(floor(try_divide("target", "source_size")))
    in_partial_epoch = preceding_size + col("size") / 2 < col(
        "target"
    ) - full_epochs * col("source_size")
    return _join_on_source(bucketed_docs, buckets, "lot").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (full_epochs + in_partial_epoch.cast("int")).alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, numbering its copies from 0 in an ``epoch`` column.

    If ``docs`` already has that column, it is preserved and the new name is prefixed with underscores until unique.
    """
    epoch_col = "epoch"
    while epoch_col in map(str.lower, docs.columns):
        epoch_col = f"_{epoch_col}"
    unique_docs = deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("row"))
    selected_docs = unique_docs.join(
        plan.filter("copies > 0").select("doc_id", "copies"), "doc_id"
    )
    return selected_docs.select(
        "row.*", explode(sequence(lit(0), col("copies") - 1)).alias(epoch_col)
    )

"""Chi-square divergence of each source's term distribution from that of its language and of the other sources.

A group is a ``(lang, source)`` pair. For each group, and for the language as a whole, every vocabulary term has a
smoothed relative frequency in parts per billion: ``1 + floor(10**9 * (count + 1) / (total + vocabulary))``. The
divergence of frequency ``p`` from ``q`` is the chi-square term ``floor((p - q)**2 / q)``. All calculations use integer
arithmetic, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from trisketch.functions.stats import total
from trisketch.llm.corpus import text_bytes, materialize_step
from trisketch.llm.skyband import merged_skybands
from trisketch.llm.text import (
    SPLIT_AT_NON_LETTERS,
    TextBatch,
    iter_table_chunks,
    factorize,
    iter_text_batches,
)
from trisketch.plans.combine import union_by_name
from trisketch.plans.ranking import top_k_per_group
from trisketch.plans.skew import lookup_join
from trisketch.validation import require_positive

GROUP = ["lang", "source"]
SHARE_UNITS = 10**9
# Number of per-document term counts a task pre-aggregates before emitting them.
COUNTS_PER_CHUNK = 2_000_000
# Sources are compared in tiles. A task processes one shard of counts for a pair of tiles, in batches of terms.
SOURCES_PER_TILE = 64
COUNTS_PER_SHARD = 250_000
TERMS_PER_MATRIX = 8192


def _count_terms_by_document(texts: TextBatch) -> pa.RecordBatch:
    words = texts.words(SPLIT_AT_NON_LETTERS)
    terms = words.values().dictionary_encode()
    keys = np.repeat(np.arange(len(texts.rows)) << 32, words.per_text) | np.asarray(
        terms.indices
    )
    keys, counts = np.unique(keys, return_counts=True)
    decoded_terms = terms.dictionary.take(keys % 2**32).cast(pa.binary())
    return (
        texts.rows.take(keys >> 32)
        .append_column("term", decoded_terms)
        .append_column("count", pa.array(counts))
    )


def _partial_term_counts(texts: DataFrame) -> DataFrame:
    """Return partial aggregates ``lang, source, term, count, documents``, with one row per chunk, group and term."""
    chunk_rows = COUNTS_PER_CHUNK
    keys = [*GROUP, "term"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_table_chunks(
            map(_count_terms_by_document, iter_text_batches(batches)), chunk_rows
        ):
            aggregated = chunk.group_by(keys, use_threads=False).aggregate(
                [("count", "sum"), ("count", "count")]
            )
            yield from aggregated.rename_columns(
                {"count_sum": "count", "count_count": "documents"}
            ).to_batches(2**16)

    return texts.mapInArrow(
        aggregate_partition,
        "lang STRING, source STRING, term BINARY, count BIGINT, documents BIGINT",
    )


def _relative_frequency(count: str, total_count: str) -> Column:
    """Return the smoothed frequency, using DECIMAL for counts above about nine billion to avoid BIGINT overflow."""
    bigint_expr, decimal_expr = (
        f"cast({count} + 1 AS {sql_type}) * {SHARE_UNITS}"
        for sql_type in ("BIGINT", "DECIMAL(19, 0)")
    )
    divisor = f"({total_count} + vocabulary)"
    return expr(
        f"1 + if({count} < {2**63 // SHARE_UNITS}, {bigint_expr} div {divisor}, {decimal_expr} div {divisor})"
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_tiles(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Return ``lang, source, other, value``: one term shard's partial divergence for each source pair in two tiles.

    Rows with a null term list the sources, with ``share`` holding each one's default frequency for absent terms.
    Shard 0 initializes each pair to a baseline that assumes all terms are absent from both sources. Each observed count
    then adjusts that baseline, so terms absent from both sources need no computation.
    """
    lang, low_tile, high_tile, shard = (value.as_py() for value in key)
    sources = rows.filter(pc.is_null(rows["term"])).sort_by("place")
    counts = rows.filter(pc.is_valid(rows["term"]))
    default_freqs = np.asarray(sources["share"])
    tiles = np.asarray(sources["tile"])
    pair_mask = (tiles[:, None] + tiles == low_tile + high_tile) & ~np.eye(
        len(tiles), dtype=bool
    )
    baseline = _chi_square_term(default_freqs[:, None], default_freqs)
    sums = baseline * (sources["vocabulary"][0].as_py() if shard == 0 else 0)

    term_indices = factorize(counts["term"])
    source_indices = np.searchsorted(sources["place"], counts["place"])
    batch_ids, term_indices = np.divmod(term_indices, TERMS_PER_MATRIX)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        freqs = np.zeros(
            (term_indices[in_batch].max() + 1, len(default_freqs)), np.int64
        )
        freqs[term_indices[in_batch], source_indices[in_batch]] = np.asarray(
            counts["share"]
        )[in_batch]
        for i, other_mask in enumerate(pair_mask):
            observed_freqs = freqs[freqs[:, i] > 0]
            source_freqs = observed_freqs[:, [i]]
            other_freqs = observed_freqs[:, other_mask]
            forward_delta = (
                _chi_square_term(
                    source_freqs,
                    np.where(other_freqs > 0, other_freqs, default_freqs[other_mask]),
                )
                - baseline[i, other_mask]
            )
            reverse_delta = (
                _chi_square_term(default_freqs[other_mask], source_freqs)
                - baseline[other_mask, i]
            )
            sums[i, other_mask] += forward_delta.sum(axis=0)
            sums[other_mask, i] += reverse_delta.sum(axis=0, where=other_freqs == 0)
    source_names, other_names = (
        sources["source"].take(indices) for indices in np.nonzero(pair_mask)
    )
    return pa.table(
        {
            "lang": pa.repeat(lang, len(source_names)),
            "source": source_names,
            "other": other_names,
            "value": sums[pair_mask],
        }
    )


class SourceAudit:
    """Term counts for ``lang, source, text`` rows, and two divergence reports derived from them.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary consists of
    the terms that appear in at least ``min_documents`` of its documents.

    Every row counts as a document: IDs are not read and rows are not deduplicated. A null text, language or source is
    treated as an empty string. A group with no terms is still included, with a uniform distribution. Each text is
    processed by a single task regardless of length. Other columns are ignored, and empty input produces empty reports.
    """

    def __init__(self, docs: DataFrame, min_documents: int = 3) -> None:
        require_positive(min_documents=min_documents)
        group_cols = (
            coalesce(col(name).cast("string"), lit("")).alias(name) for name in GROUP
        )
        texts = docs.select(*group_cols, text_bytes())
        # After aggregation a term has one row per source, so each window partition is bounded by the source count.
        term_window = Window.partitionBy("lang", "term")
        counts = (
            _partial_term_counts(texts)
            .repartition("lang", "term")
            .groupBy("lang", "term", "source")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .withColumns(
                {
                    "lang_count": F.sum("count").over(term_window),
                    "documents": F.sum("documents").over(term_window),
                    "is_first": col("source") == F.min("source").over(term_window),
                }
            )
        )
        self._counts = materialize_step(
            counts.filter(col("documents") >= min_documents).drop("documents"),
            "term-counts",
        )

        group_aggs = (
            total("count").alias("total"),
            F.count("term").alias("terms"),
            count_if("is_first").alias("firsts"),
        )
        groups = union_by_name(self._counts.frame, texts.select(*GROUP)).groupBy(*GROUP)
        lang_window = Window.partitionBy("lang")
        lang_totals = {
            "lang_total": F.sum("total").over(lang_window),
            "vocabulary": F.sum("firsts").over(lang_window),
        }
        self._groups = materialize_step(
            groups.agg(*group_aggs).withColumns(lang_totals).drop("firsts"),
            "source-totals",
        )

    def distinctive_terms(self, k: int = 200) -> DataFrame:
        """Return ``lang, source, term, count, lang_count, value, rank`` for each group's top ``k`` overrepresented terms.

        Terms with a higher relative frequency in the group than in its language are ranked by descending divergence,
        with ties broken by term in UTF-8 order. Only the terms in each group's k-skyband are scored.
        """
        require_positive(k=k)
        skyband = merged_skybands(self._counts.frame, self._counts.rows, k)
        freq_cols = {
            "p": _relative_frequency("count", "total"),
            "q": _relative_frequency("lang_count", "lang_total"),
        }
        scored = (
            lookup_join(
                skyband,
                self._groups.frame,
                GROUP,
                self._groups.rows,
                find_hot=lambda: None,
            )
            .withColumns(freq_cols)
            .filter("p > q")
            .selectExpr(
                *GROUP,
                "string(term) AS term",
                "count",
                "lang_count",
                "(p - q) * (p - q) div q AS value",
            )
        )
        return top_k_per_group(scored, k, [desc("value"), "term"], GROUP)

    def source_distances(self) -> DataFrame:
        """Return ``lang, source, other, value, rank``: each source's total divergence from each other in its language.

        Rows are ranked by descending divergence, with ties broken by ``other`` in UTF-8 order. The value is 0 if the
        vocabulary is empty.
        """
        lang_window = Window.partitionBy("lang")
        tile_layout = (
            self._groups.frame.withColumn(
                "place", row_number().over(lang_window.orderBy("source")) - 1
            )
            .withColumn("tile", expr(f"place div {SOURCES_PER_TILE}"))
            .withColumn(
                "tile_counts", F.sum("terms").over(Window.partitionBy("lang", "tile"))
            )
            .withColumn(
                "shards",
                floor(F.max("tile_counts").over(lang_window) / COUNTS_PER_SHARD) + 1,
            )
            .withColumn("last_tile", F.max("tile").over(lang_window))
        )
        tile_cols = ["lang", "place", "tile", "last_tile"]
        counts = lookup_join(
            self._counts.frame, tile_layout, GROUP, self._groups.rows
        ).select(
            *tile_cols,
            "term",
            _relative_frequency("count", "total").alias("share"),
            expr("pmod(xxhash64(term), shards) AS shard"),
        )
        default_freq = (
            when(col("vocabulary") > 0, _relative_frequency("0", "total"))
            .otherwise(1)
            .alias("share")
        )
        exploded_shards = expr("explode(sequence(0, shards - 1)) AS shard")
        distances = (
            union_by_name(
                counts,
                tile_layout.select(
                    *tile_cols, "source", "vocabulary", default_freq, exploded_shards
                ),
            )
            .selectExpr("*", "explode(sequence(0, last_tile)) AS facing")
            .withColumns(
                {
                    "low_tile": least("tile", "facing"),
                    "high_tile": greatest("tile", "facing"),
                }
            )
            .drop("last_tile", "facing")
            .groupBy("lang", "low_tile", "high_tile", "shard")
            .applyInArrow(
                _compare_tiles, "lang STRING, source STRING, other STRING, value BIGINT"
            )
            .groupBy(*GROUP, "other")
            .agg(F.sum("value").alias("value"))
        )
        rank_window = Window.partitionBy(*GROUP).orderBy(desc("value"), "other")
        return distances.withColumn("rank", row_number().over(rank_window))

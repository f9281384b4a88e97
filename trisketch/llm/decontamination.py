"""Benchmark contamination detection using an Aho-Corasick automaton over the benchmark's word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    try_element_at,
    when,
)

from trisketch.functions.stats import coalesce_zero, total
from trisketch.llm.aho_corasick import BYTES_PER_STATE, UNKNOWN, AhoCorasick
from trisketch.llm.corpus import (
    broadcast_with_classes,
    deduplicate_by_doc_id,
    text_bytes,
)
from trisketch.llm.text import (
    SPLIT_AT_PUNCTUATION,
    TextBatch,
    cuts,
    expand_ranges,
    to_list_array,
    iter_text_batches,
)
from trisketch.plans.combine import union_by_name
from trisketch.plans.prefix import running_totals
from trisketch.plans.scratch import ScratchTable, materialize
from trisketch.validation import require_positive

# Broadcast size limit, since every Python worker holds a copy. Fits about 1.4 million benchmark words.
MAX_AUTOMATON_BYTES = 256 * 2**20
# Per-word overhead excluding states and characters: the n-gram's final state and item index, and a vocabulary offset.
BYTES_PER_WORD = 20
# Many items can share a passage, such as an instruction, so matches are joined to items in chunks of this size.
ITEMS_PER_CHUNK = 2_000_000
WORD = r"[0-9A-Za-z\P{ASCII}]+"

SPAN = "STRUCT<first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>"
MATCHES = f"doc_id BIGINT, n_words BIGINT, spans ARRAY<{SPAN}>, item_ids ARRAY<STRING>"


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of non-negative 32-bit integers, in ascending order."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _merge_overlapping(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_order = np.argsort(starts)
    starts = starts[sort_order]
    max_ends = np.maximum.accumulate(ends[sort_order])
    is_new_span = starts >= np.append(0, max_ends)[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


class BenchmarkScanner:
    """An automaton over all n-grams of ``item_id, text`` rows, with an index from each n-gram to its items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TextBatch.of(items).words(SPLIT_AT_PUNCTUATION)
        encoded_words = words.values().dictionary_encode()
        lengths = np.minimum(words.per_text, window)
        ngram_counts = np.where(lengths > 0, words.per_text - lengths + 1, 0)
        starts = expand_ranges(words.bounds[:-1], ngram_counts)
        self.vocabulary = encoded_words.dictionary
        self.automaton = AhoCorasick(
            np.asarray(encoded_words.indices), starts, np.repeat(lengths, ngram_counts)
        )

        self.item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = np.repeat(
            np.asarray(pc.index_in(items["item_id"], self.item_ids).fill_null(-1)),
            ngram_counts,
        )
        self.finals, self.items = _distinct_pairs(
            self.automaton.finals[item_indices >= 0], item_indices[item_indices >= 0]
        )

    def _quoted_items(
        self, text_indices: np.ndarray, final_states: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return the sorted IDs of the items matched in each text, given every match's text index and final state."""
        text_indices, final_states = _distinct_pairs(text_indices, final_states)
        starts, ends = (
            self.finals.searchsorted(final_states, side) for side in ("left", "right")
        )
        counts = ends - starts
        pair_chunks = [(text_indices[:0], final_states[:0])]
        for chunk in cuts(counts, ITEMS_PER_CHUNK):
            item_indices = self.items[expand_ranges(starts[chunk], counts[chunk])]
            pair_chunks.append(
                _distinct_pairs(
                    np.repeat(text_indices[chunk], counts[chunk]), item_indices
                )
            )
        text_indices, item_indices = _distinct_pairs(
            *map(np.concatenate, zip(*pair_chunks))
        )
        return to_list_array(
            text_indices.searchsorted(np.arange(n_texts + 1)),
            self.item_ids.take(item_indices),
        )

    def scan(self, texts: TextBatch) -> pa.RecordBatch:
        """Return one row per text with the ``MATCHES`` schema."""
        words = texts.words(SPLIT_AT_PUNCTUATION)
        word_ids = np.asarray(
            pc.index_in(words.values(), self.vocabulary).fill_null(UNKNOWN)
        )
        ends, final_states = self.automaton.matches(word_ids)
        starts = ends - self.automaton.lengths(final_states)
        text_indices = words.text_of(starts)
        within_text = text_indices == words.text_of(ends - 1)

        starts, ends = _merge_overlapping(starts[within_text], ends[within_text])
        text_offsets = words.bounds[words.text_of(starts)]
        char_offsets = texts.char_offsets(
            np.stack([words.starts[starts], words.ends[ends - 1]])
        )
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets, *char_offsets],
            ["first_word", "end_word", "start", "end"],
        )
        return pa.record_batch(
            {
                "doc_id": texts.rows["doc_id"],
                "n_words": words.per_text,
                "spans": to_list_array(np.searchsorted(starts, words.bounds), spans),
                "item_ids": self._quoted_items(
                    text_indices[within_text],
                    final_states[within_text],
                    len(texts.rows),
                ),
            }
        )


def _matches(texts: DataFrame, scanner_bc: Broadcast[BenchmarkScanner]) -> DataFrame:
    return texts.mapInArrow(
        lambda batches: map(scanner_bc.value.scan, iter_text_batches(batches)), MATCHES
    )


def split_by_size(items: DataFrame, size: Column, limit: int) -> list[DataFrame]:
    """Split the items into parts whose total ``size``, excluding each part's last item, is below ``limit``."""
    sized_items = ScratchTable.write(
        items.withColumns({"size": size, "serial": monotonically_increasing_id()}),
        "items",
    )
    cumulative_df = running_totals(sized_items, {"reached": "size"}, ["serial"])
    partitioned_df = materialize(
        cumulative_df.withColumn("part", expr(f"(reached - size) div {limit}")),
        "item-parts",
    )
    parts = partitioned_df.select("part").distinct().collect()
    return [
        partitioned_df.filter(col("part") == row.part).select(*items.columns)
        for row in parts
    ]


def _merge_span(spans: Column, span: Column) -> Column:
    """Append ``span`` to ``spans``, merging it with the last one if they overlap. Spans must arrive in start order."""
    last = try_element_at(spans, lit(-1))
    merged = last
    for field in ("end_word", "end"):
        merged = merged.withField(field, greatest(last[field], span[field]))
    extended = array_append(F.slice(spans, 1, F.size(spans) - 1), merged)
    return when(span["first_word"] < last["end_word"], extended).otherwise(
        array_append(spans, span)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, spans, item_ids``: the spans and ``benchmark`` items matched in each document.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as a question and its answer. Words are
    runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match is ``window`` consecutive words of
    a field, or the whole field if it is shorter. Overlapping matches are merged into spans, given as zero-based,
    end-exclusive offsets in words (``first_word, end_word``) and in code points of the original text
    (``start, end``). ``item_ids`` is a sorted array of strings.

    The automaton is built once and broadcast, so the texts are scanned once without a shuffle. A benchmark that could
    exceed ``max_automaton_bytes`` is split into parts, each over the limit by at most one item and scanned separately.

    Null texts and fields have no words. Items with a null ID are matched but omitted from ``item_ids``, and duplicate
    item IDs are listed once. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id`` (keeping
    the greatest text), and other columns are ignored. Each text is scanned by a single task regardless of length. An
    empty benchmark produces no matches, and empty ``docs`` produce an empty result.
    """
    require_positive(window=window, max_automaton_bytes=max_automaton_bytes)
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), text_bytes()
    )
    passages = explode(array(*map(text_bytes, fields))).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), passages)
        .filter(length("text") > 0)
        .distinct()
    )
    word_count = regexp_count(col("text").cast("string"), lit(WORD)).cast("bigint")
    size = (
        word_count * (window * BYTES_PER_STATE + BYTES_PER_WORD)
        + length("text")
        + coalesce_zero(octet_length("item_id"))
    )

    def broadcast_scanner(items_df: DataFrame) -> Broadcast[BenchmarkScanner]:
        return broadcast_with_classes(
            docs.sparkSession, BenchmarkScanner(items_df.toArrow(), window)
        )

    if items.agg(total(size)).first()[0] <= max_automaton_bytes:
        return _matches(texts, broadcast_scanner(items))

    scan_results = []
    for scanner_bc in map(
        broadcast_scanner, split_by_size(items, size, max_automaton_bytes)
    ):
        matches = _matches(texts, scanner_bc)
        # The first scan emits a row for every document, so later scans only need to keep rows with matches.
        scan_results.append(
            materialize(
                matches.filter(F.size("spans") > 0) if scan_results else matches,
                "quotations",
            )
        )
        scanner_bc.destroy()
    spans, item_ids = (
        array_sort(flatten(collect_list(name))) for name in ("spans", "item_ids")
    )
    return (
        union_by_name(*scan_results)
        .groupBy("doc_id", "n_words")
        .agg(spans.alias("spans"), array_distinct(item_ids).alias("item_ids"))
        .withColumn(
            "spans", aggregate("spans", array().cast(f"ARRAY<{SPAN}>"), _merge_span)
        )
    )

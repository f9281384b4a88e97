"""Group rare spellings under frequent words at edit distance 1.

Blocking avoids an all-pairs comparison of the vocabulary. If two neighboring words first differ within a window of the
longer word's positions, they share the prefix before that window and the suffix after it. Each word therefore gets two
blocking keys, one omitting its first half and one omitting its second half, and oversized buckets have their window
halved again. Every neighbor pair belongs to exactly one bucket, where a ``PositionIndex`` finds it. Pairs are never
materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
)

from trisketch.functions.stats import total
from trisketch.llm.corpus import materialize_with_cleanup, materialize_step
from trisketch.llm.exact_dedup import lower_ascii
from trisketch.llm.position_index import PositionIndex, to_bitset, find_first_set_bits
from trisketch.llm.text import cuts, lengths_to_offsets
from trisketch.plans.combine import union_by_name
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import lookup_join
from trisketch.validation import require_positive

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
# Buckets with more words than this are split. A word counts one extra time per LETTERS_PER_WORD letters.
WORDS_PER_BUCKET = 2048
LETTERS_PER_WORD = 256
# Target number of words in an index shared by small buckets, and target number of letters per task.
WORDS_PER_INDEX = 256
LETTERS_PER_SHARD = 500_000

NEIGHBORS = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "form": pa.string(),
        "form_n": pa.int64(),
    }
)


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Null texts produce no rows, and long texts are not truncated. Null and duplicate IDs pass through unchanged, and
    other columns are ignored.
    """
    require_positive(min_length=min_length)
    tokens = regexp_extract_all(
        col("text").cast("string"), lit(f"{letters}{{{min_length},}}"), 0
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", lower_ascii(col("run")).alias("word")
    )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Halve each entry's window (``start`` to ``end`` in a word of ``size`` letters) and assign a bucket per half."""
    midpoint = "int((start + end) div 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, start, {midpoint}, {midpoint}, end) AS (start, end)",
    )
    bucket_expr = "xxhash64(size, start, end, left(word, start), right(word, size - end)) AS bucket"
    return halves.filter("start < end").selectExpr("*", bucket_expr)


def _generate_blocking_buckets(vocabulary: DataFrame) -> Iterator[DataFrame]:
    """Yield ``word, n, size, start, end, bucket``, bucketing each word as both the longer and the shorter of a pair."""
    sized_words = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS size"
    )
    entries = _split_windows(sized_words.selectExpr("*", "0 AS start", "size AS end"))
    while True:
        load = F.sum(expr(f"1 + size div {LETTERS_PER_WORD}")).alias("load")
        splittable = entries.filter("end - start > 1").groupBy("bucket").agg(load)
        oversized = materialize_step(
            splittable.filter(col("load") > WORDS_PER_BUCKET).select("bucket"),
            "full-buckets",
        )
        if not oversized.rows:
            yield entries
            return
        yield lookup_join(
            entries, oversized.frame, ["bucket"], oversized.rows, "left_anti"
        )
        entries_to_split = lookup_join(
            entries, oversized.frame, ["bucket"], oversized.rows, "left_semi"
        )
        entries = materialize_step(
            _split_windows(entries_to_split), "halved-buckets"
        ).frame


def _find_near_matches(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    """Return each word's neighbor count and most frequent neighbor within complete buckets that share a window."""
    size, start, end, _ = (value.as_py() for value in key)
    entries = entries.sort_by("bucket")
    _, bucket_sizes = np.unique(entries["bucket"], return_counts=True)
    entries = entries.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
    bucket_sizes = bucket_sizes[bucket_sizes > 1]
    matches = []
    offsets = lengths_to_offsets(bucket_sizes)
    for batch in cuts(bucket_sizes, WORDS_PER_INDEX):
        # Sort so that the first set bit of a bitset identifies the best canonical form.
        words = entries[offsets[batch.start] : offsets[batch.stop]].sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        index = PositionIndex(words["word"].to_pylist())
        neighbors = index.neighbors(start, end)
        neighbors[index.lengths < size] &= to_bitset(index.lengths == size)
        n_near = np.bitwise_count(neighbors).sum(axis=1, dtype=np.int64)
        has_match = n_near > 0
        best = words.take(find_first_set_bits(neighbors[has_match]))
        matches.append(
            pa.table(
                [
                    words["word"].filter(has_match),
                    n_near[has_match],
                    best["word"],
                    best["n"],
                ],
                NEIGHBORS,
            )
        )
    return pa.concat_tables(matches or [NEIGHBORS.empty_table()]).combine_chunks()


def _resolve_roots(forms: DataFrame) -> ScratchTable:
    """Return ``word, root`` for words with a ``form``. Pointer jumping doubles the links followed on each pass."""
    roots = materialize_step(
        forms.filter("form IS NOT NULL").selectExpr("word", "form AS root"), "roots"
    )
    while True:
        next_hops = roots.frame.selectExpr("word AS root", "root AS further")
        joined = lookup_join(
            roots.frame.select("word", "root"), next_hops, ["root"], roots.rows, "left"
        )
        updated = joined.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots = materialize_step(updated, "roots", moved=count_if("moved"))
        if not roots.metrics["moved"]:
            return roots


def group_variants(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` per vocabulary word, given one row per ``word`` occurrence.

    The vocabulary contains the words of at least ``min_length`` code points that occur ``n >= min_count`` times. Two
    words are neighbors if they differ by one inserted, deleted or substituted code point, and ``n_near`` counts a
    word's neighbors. Its canonical ``form`` is its most frequent neighbor, with ties broken by code point order,
    provided that the neighbor's count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the last word in the chain of ``form`` links.

    Null words and other columns are ignored, and word length is unlimited. Empty input produces empty output.
    """
    require_positive(min_length=min_length, min_count=min_count)
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1, or forms could lead in a circle, got {dominance!r}"
        )
    spark = occurrences.sparkSession

    def build_variant_groups() -> DataFrame:
        words = occurrences.select(col("word").cast("string")).filter(
            length("word") >= min_length
        )
        counts = (
            words.groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        vocabulary = materialize_step(
            counts, "vocabulary", letters=total(length("word"))
        )
        shard = pmod(
            "bucket",
            lit(max(math.ceil(vocabulary.metrics["letters"] / LETTERS_PER_SHARD), 1)),
        )
        entries = union_by_name(
            *_generate_blocking_buckets(vocabulary.frame)
        ).withColumn("shard", shard)
        matches = entries.groupBy("size", "start", "end", "shard").applyInArrow(
            _find_near_matches, "word STRING, n_near BIGINT, form STRING, form_n BIGINT"
        )
        best_match = F.min(
            when(col("n_near") > 0, struct(-col("form_n"), "form", "form_n"))
        )
        dominant_match = when(
            best_match["form_n"] >= dominance * F.max("n"), best_match
        )
        agg_exprs = (
            F.max("n").alias("n"),
            total("n_near").alias("n_near"),
            dominant_match.alias("best"),
        )
        forms = union_by_name(vocabulary.frame, matches).groupBy("word").agg(*agg_exprs)
        forms = materialize_step(
            forms.select("word", "best.form", "n", "n_near", "best.form_n"), "forms"
        ).frame
        roots = _resolve_roots(forms)
        with_roots = lookup_join(
            forms,
            roots.frame.select("word", "root"),
            ["word"],
            roots.rows,
            "left",
            lambda: None,
        )
        return with_roots.select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    return materialize_with_cleanup(
        spark, "spelling-variants", build_variant_groups
    ).frame

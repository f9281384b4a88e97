"""Exact Jaccard similarity join on word n-grams, using prefix filtering.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008. Each document's
shingles are sorted in a global order, rarest first. Two similar sets must share a shingle in their prefixes, so
only the prefixes are joined. The join applies the length and positional filters, plus a bitmap filter on parity
signatures for templated text such as form letters, where even the rarest shingles are common. The suffix filter
runs on the sets in vectorized batches just before verification, and each pair is verified only once.

Shingles are compared by 56-bit fingerprints, and whole sets by 128-bit fingerprints.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trisketch.llm.corpus import Corpus, materialize_step
from trisketch.llm.occurrences import with_corpus_counts
from trisketch.llm.packets import get_num_shards
from trisketch.llm.set_overlap import SIGNATURE_WORDS, SortedSets, bitmap_signature
from trisketch.llm.text import SPLIT_AT_SPACE, TextBatch, mix64, lengths_to_offsets
from trisketch.plans.combine import union_by_name
from trisketch.plans.components import connected_components
from trisketch.plans.scratch import ScratchTable
from trisketch.plans.skew import join_group_stats, with_group_stats
from trisketch.validation import require_positive

FINGERPRINT_BITS = 56
# Approximate size limits for one partition of a posting list (the documents that share a prefix shingle).
PART_DOCUMENTS = 500
PART_SHINGLES = 500_000
# In pass n, about PROBE_GROWTH**n documents of each posting list are probed against the rest.
PROBE_GROWTH = 8
PAIRS_PER_STEP = 2**15

SIGNATURE = [f"bits_{word}" for word in range(SIGNATURE_WORDS)]
SETS = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "set_id": pa.binary(),
        "n_unique": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shingles": pa.binary(),
        **dict.fromkeys(SIGNATURE, pa.int64()),
    }
)
SIMILARITIES = "x BIGINT, y BIGINT, similarity DOUBLE"


@dataclass(frozen=True)
class ShingleSets:
    fingerprints: np.ndarray
    bounds: np.ndarray


def _build_shingle_sets(texts: TextBatch, n: int) -> ShingleSets:
    words = texts.words(SPLIT_AT_SPACE)
    hashes = words.fingerprints()
    words_remaining = (
        np.repeat(words.bounds[1:], words.per_text) - np.arange(len(hashes)) - 1
    )
    shingles = mix64(hashes)
    for offset in range(1, n):
        shingles = np.where(
            words_remaining >= offset,
            mix64(shingles ^ np.roll(hashes, -offset)),
            shingles,
        )
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        doc_shingles = np.sort(shingles[start : min(max(end - n, start) + 1, end)])
        sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return ShingleSets(
        np.concatenate(sets),
        lengths_to_offsets([len(doc_shingles) for doc_shingles in sets]),
    )


def _order_shingles_by_frequency(
    texts: TextBatch, sets: ShingleSets, counts: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Return one row per document, with shingles encoded as integers that sort by frequency (4 buckets per doubling).

    Shingles unique to the document sort first and are counted but not stored. A document whose prefix contains only
    unique shingles cannot match any other, so only its id and size are stored.
    """
    frequency_buckets = np.minimum(4 * np.log2(counts), 127).astype(np.int64)
    sort_keys = frequency_buckets << FINGERPRINT_BITS | (
        sets.fingerprints >> 64 - FINGERPRINT_BITS
    ).view(np.int64)
    unique_counts = np.diff(lengths_to_offsets(counts == 1)[sets.bounds]).tolist()
    rows = []
    for doc_id, n_unique, (start, end) in zip(
        texts.rows["doc_id"].to_pylist(), unique_counts, pairwise(sets.bounds.tolist())
    ):
        size = end - start
        prefix_length = min(size - math.ceil(threshold * size) + 1, size)
        rows.append({"doc_id": doc_id, "size": size})
        if n_unique < prefix_length:
            doc_shingles = np.sort(sort_keys[start:end])
            rows[-1].update(
                zip(SIGNATURE, bitmap_signature(doc_shingles).tolist()),
                set_id=xxhash.xxh3_128_digest(doc_shingles),
                n_unique=n_unique,
                prefix=doc_shingles[n_unique:prefix_length],
                shingles=doc_shingles[n_unique:].tobytes(),
            )
    return pa.Table.from_pylist(rows, SETS)


def _verify_candidate_pairs(
    pairs: pa.Table, documents: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return ``x, y, similarity`` for every pair. The similarity is null if it is below the threshold."""
    documents, overlap_ratio = documents.sort_by("doc_id"), threshold / (1 + threshold)
    sets = SortedSets(
        [
            np.frombuffer(shingles, np.int64)
            for shingles in documents["shingles"].to_pylist()
        ]
    )
    unique_counts = np.asarray(documents["n_unique"])
    similarities = []
    for batch in pairs.combine_chunks().to_batches(PAIRS_PER_STEP):
        x, y = (np.searchsorted(documents["doc_id"], batch[name]) for name in "xy")
        i, j = (sets.places(side, np.asarray(batch["gram"])) for side in (x, y))
        total_sizes = (
            unique_counts[x] + sets.sizes[x] + unique_counts[y] + sets.sizes[y]
        )
        min_overlaps = -(
            -total_sizes * overlap_ratio.numerator // overlap_ratio.denominator
        )
        prefix_distances = (
            unique_counts[x]
            + unique_counts[y]
            + np.abs((i - sets.bounds[x]) - (j - sets.bounds[y]))
        )
        passes_filter = (
            prefix_distances + sets.suffix_distances(x, y, i + 1, j + 1)
            <= total_sizes - 2 * min_overlaps
        )
        overlaps = np.zeros(len(batch), np.int64)
        overlaps[passes_filter] = sets.overlaps(x[passes_filter], y[passes_filter])
        similarities.append(
            pa.array(overlaps / (total_sizes - overlaps), mask=overlaps < min_overlaps)
        )
    return pairs.select(["x", "y"]).append_column(
        "similarity", pa.chunked_array(similarities)
    )


class JaccardJoin:
    """Self-join of ``doc_id, text`` rows on the Jaccard similarity of their sets of ``n``-word shingles.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text of fewer than ``n`` words yields a single
    shingle. A null or blank text yields none and never matches. Two documents match if their similarity is at
    least ``threshold``. The comparison uses integer arithmetic, so a pair exactly at the threshold matches.

    Documents with identical sets are exact duplicates, and only their representative (the smallest id) is joined.
    Rows with a null ``doc_id`` are dropped, rows that share a ``doc_id`` are deduplicated (keeping the maximum
    text), and other columns are ignored. Long texts are not truncated, so all of a text's shingles must fit in one
    task's memory. Empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, n: int = 5, threshold: float = 0.8) -> None:
        require_positive(n=n)
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold!r}"
            )
        self.spark = docs.sparkSession
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        corpus = Corpus.of(docs)
        steps = partial(_build_shingle_sets, n=n), partial(
            _order_shingles_by_frequency, threshold=self.threshold
        )
        ordered_sets_df = with_corpus_counts(
            corpus, corpus.words, *steps, from_arrow_schema(SETS).toDDL()
        )
        self._sets = materialize_step(ordered_sets_df, "shingle-sets").frame
        self._joinable = self._sets.where(col("set_id").isNotNull())
        representative = F.min("doc_id").alias("representative")
        duplicate_groups_df = with_group_stats(
            self._joinable.select("doc_id", "set_id"), ["set_id"], representative
        )
        self._copies = materialize_step(
            duplicate_groups_df.select("doc_id", "representative"), "shingle-copies"
        ).frame

    def membership(self) -> DataFrame:
        """Return ``doc_id, n_shingles, representative`` for every document."""
        return self._sets.join(self._copies, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("representative", "doc_id").alias("representative"),
        )

    def links(self) -> DataFrame:
        """Return ``x, y, similarity`` for every matching pair of representatives, with ``x < y``.

        The output is quadratic in the number of near-duplicates of a text. ``components`` avoids computing every pair.
        """
        postings = self._open_lists(self._prefixes())
        return self._verify(self._candidates(postings.frame, lit(True))).frame.dropna()

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, using the smallest id in each connected component as its id.

        Documents that are already connected do not need to be compared. Each pass therefore probes only a sample of
        each posting list against the rest, then removes the probes from the list. A list is finished once its
        remaining documents are connected. Each near-duplicate thus costs a few comparisons, regardless of cluster size.
        """
        postings = self._open_lists(self._prefixes())
        verified_dfs = []
        labels_df = self.spark.createDataFrame([], "doc_id BIGINT, component BIGINT")
        for iteration in count(1):
            if not postings.rows:
                break
            uniform_hash = pmod(xxhash64(lit(iteration), "doc_id"), lit(2**40)) / 2**40
            is_sampled = (col("component") != col("largest")) & (
                uniform_hash * col("outsiders") < PROBE_GROWTH**iteration
            )
            is_probe = is_sampled | (col("doc_id") == col("head"))
            candidates_df = self._candidates(postings.frame, is_probe)
            if verified_dfs:
                candidates_df = candidates_df.join(
                    union_by_name(*verified_dfs), ["x", "y"], "left_anti"
                )
            verified = self._verify(candidates_df)
            verified_dfs.append(verified.frame)
            if verified.metrics["links"]:
                components_df = connected_components(
                    union_by_name(*verified_dfs).dropna().select("x", "y")
                )
                labels_df = materialize_step(
                    components_df.toDF("doc_id", "component"), "linked-documents"
                ).frame
            pending_df = postings.frame.where(
                ~is_probe & (col("outsiders") > PROBE_GROWTH**iteration)
            )
            relabelled_df = pending_df.select(
                "gram", "doc_id", "size", "position", *SIGNATURE
            ).join(labels_df, "doc_id", "left")
            previous_postings = postings
            postings = self._open_lists(
                relabelled_df.withColumn("component", nvl("component", "doc_id"))
            )
            previous_postings.discard()

        min_ids_df = with_group_stats(
            labels_df, ["component"], F.min("doc_id").alias("smallest")
        )
        min_ids_df = union_by_name(
            self._copies,
            min_ids_df.select(col("doc_id").alias("representative"), "smallest"),
        )
        component_id = nvl(F.min("smallest"), F.min("doc_id")).alias("component_id")
        members_df = with_group_stats(
            min_ids_df, ["representative"], component_id
        ).dropna(subset="doc_id")
        return self._sets.join(members_df, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            nvl("component_id", "doc_id").alias("component_id"),
        )

    def _may_reach(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets whose sizes sum to ``total_size`` meet the threshold with the given ``overlap``."""
        return (
            overlap * (self.threshold.numerator + self.threshold.denominator)
            >= total_size * self.threshold.numerator
        )

    def _prefixes(self) -> DataFrame:
        """Explode the representatives' prefixes into ``gram, doc_id, size, position, *SIGNATURE, component`` rows.

        Each document starts in its own component.
        """
        representatives_df = self._joinable.join(
            self._copies.where("doc_id = representative"), "doc_id", "left_semi"
        )
        postings_df = representatives_df.select(
            "doc_id",
            "size",
            "n_unique",
            *SIGNATURE,
            posexplode("prefix").alias("index", "gram"),
        )
        position = (col("n_unique") + col("index")).alias("position")
        return postings_df.select(
            "gram",
            "doc_id",
            "size",
            position,
            *SIGNATURE,
            col("doc_id").alias("component"),
        )

    def _open_lists(self, postings_df: DataFrame) -> ScratchTable:
        """Materialize the posting lists that span multiple components, with per-list statistics for the next pass.

        ``largest`` is the list's largest component, ``outsiders`` counts the postings outside it, and ``head`` is the
        document with the fewest rarer shingles. Among near-duplicates, that is the one closest to the original.
        """
        weight = greatest(col("size") / PART_SHINGLES, lit(1 / PART_DOCUMENTS))
        component_stats_df = postings_df.groupBy("gram", "component").agg(
            F.count("*").alias("rows"),
            F.sum(weight).alias("weight"),
            F.min("size").alias("least_size"),
            F.min(struct("position", "doc_id")).alias("head"),
        )
        list_stats_df = component_stats_df.groupBy("gram").agg(
            F.sum("rows").alias("rows"),
            (F.sum("rows") - F.max("rows")).alias("outsiders"),
            F.max(struct("rows", "component"))["component"].alias("largest"),
            ceil(F.sum("weight")).alias("parts"),
            F.min("least_size").alias("least_size"),
            F.min("head")["doc_id"].alias("head"),
        )
        with_stats_df = join_group_stats(
            postings_df, list_stats_df.where("outsiders > 0"), ["gram"]
        )
        can_meet_threshold = self._may_reach(
            col("size") - col("position"), col("size") + col("least_size")
        )
        return materialize_step(
            with_stats_df.where(can_meet_threshold).drop("least_size"), "prefix-lists"
        )

    def _candidates(self, postings_df: DataFrame, is_probe: Column) -> DataFrame:
        """Join probes to their posting lists and return ``x, y, sizes, tile`` for distinct pairs that pass the filters.

        Long lists are hash-partitioned for the join. A tile is a pair of partitions, which bounds the sets it needs.
        """
        columns = ["doc_id", "size", "position", "component", "part", *SIGNATURE]
        postings_df = postings_df.withColumn("part", pmod(xxhash64("doc_id"), "parts"))
        all_partitions = explode(sequence(lit(0), col("parts") - 1)).alias("part")
        probe_columns = (col(name).alias(f"probe_{name}") for name in columns)
        probes_df = postings_df.where(is_probe).select(
            "gram", *probe_columns, all_partitions
        )
        min_size = least("size", "probe_size")
        max_size = greatest("size", "probe_size")
        max_overlap = least(
            col("size") - col("position"), col("probe_size") - col("probe_position")
        )
        hamming_distance = expr(
            " + ".join(f"bit_count({bits} ^ probe_{bits})" for bits in SIGNATURE)
        )
        return (
            postings_df.select("gram", *columns)
            .join(probes_df.hint("merge"), ["gram", "part"])
            .where(col("component") != col("probe_component"))
            .where(
                min_size * self.threshold.denominator
                >= max_size * self.threshold.numerator
            )
            .where(self._may_reach(max_overlap, min_size + max_size))
            .where(
                self._may_reach(
                    shiftright(min_size + max_size - hamming_distance, 1),
                    min_size + max_size,
                )
            )
            .groupBy(
                least("doc_id", "probe_doc_id").alias("x"),
                greatest("doc_id", "probe_doc_id").alias("y"),
            )
            .agg(
                F.max(min_size + max_size).alias("sizes"),
                F.min(struct("gram", "part", "probe_part")).alias("tile"),
            )
        )

    def _verify(self, candidates_df: DataFrame) -> ScratchTable:
        """Verify each candidate pair. A set is shuffled once per bucket of tiles that needs it, not once per pair."""
        candidates_table = materialize_step(
            candidates_df, "candidate-pairs", shingles=F.sum("sizes")
        )
        num_buckets = get_num_shards(
            self.spark, candidates_table.metrics["shingles"] or 0
        )
        pairs_df = candidates_table.frame.select(
            pmod(xxhash64("tile"), lit(num_buckets)).alias("bundle"),
            "x",
            "y",
            "tile.gram",
        )
        required_ids_df = pairs_df.select(
            col("bundle").alias("wanted_by"), explode(array("x", "y")).alias("doc_id")
        )
        sets_df = required_ids_df.distinct().join(
            self._joinable.select("doc_id", "n_unique", "shingles"), "doc_id"
        )
        cogrouped = pairs_df.groupBy("bundle").cogroup(sets_df.groupBy("wanted_by"))
        threshold = self.threshold
        similarities_df = cogrouped.applyInArrow(
            lambda pairs, documents: _verify_candidate_pairs(
                pairs, documents, threshold
            ),
            SIMILARITIES,
        )
        verified = materialize_step(
            similarities_df, "verified-pairs", links=F.count("similarity")
        )
        candidates_table.discard()
        return verified

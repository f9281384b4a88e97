"""Predefined reports over the corpus tables in a folder. Each report is a function of ``(spark, folder)``.

Each runs one operator with its standard parameters and returns metrics and digests, usually one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from trisketch.llm.decontamination import find_contamination
from trisketch.llm.divergence import SourceAudit
from trisketch.llm.exact_dedup import find_exact_duplicates
from trisketch.llm.extraction import extract_main_text
from trisketch.llm.extraction_training import fit_token_weights
from trisketch.llm.jaccard import JaccardJoin
from trisketch.llm.katz import KatzModel
from trisketch.llm.license_templates import TEMPLATES
from trisketch.llm.licenses import scan_licenses
from trisketch.llm.mixing import cyclic_weights, plan_mix, count_document_words
from trisketch.llm.pii import PiiDetector
from trisketch.llm.quality import QualityRanking, preferences_from_labels
from trisketch.llm.spelling import group_variants, word_occurrences
from trisketch.llm.suffix_dedup import remove_repeated_spans
from trisketch.plans.combine import union_by_name
from trisketch.sources.files import join_path

LEAST_QUALITY_SCORE = 0.3
BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")
SHORTEST_VARIANT = 6
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` Parquet table."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def in_fold(fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``, one of five deterministic folds."""
    return crc32(col("doc_id").cast("string")) % 5 == fold


def _total_span_length(spans: str, start: str, end: str) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span[end] - span[start]
    )


def _join_sorted_distinct(array_col: str) -> Column:
    return array_join(array_sort(array_distinct(array_col)), ",")


def score_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, strength, score, kept``, training on the ``quality`` column of ``labels`` outside fold 0."""
    train_labels = labels.filter(~in_fold(0)).select(
        "doc_id", col("quality").alias("label")
    )
    train_labels = train_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    ranking = QualityRanking(docs, preferences_from_labels(train_labels))
    return ranking.cut(
        ranking.poor_share(train_labels, LEAST_QUALITY_SCORE), LEAST_QUALITY_SCORE
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix of 150% of the corpus word count, with cyclic source weights 5, 2, 1 and at most two epochs."""
    word_counts = count_document_words(docs)
    return plan_mix(
        word_counts, cyclic_weights(word_counts, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match the benchmark in runs of ten or more, and which items match."""
    matches = find_contamination(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    )
    return matches.select(
        "doc_id",
        "n_words",
        _total_span_length("spans", "first_word", "end_word").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under a Katz model and a unigram baseline. Fold 1 is held out."""
    docs = read_corpus_table(spark, folder, "documents")
    model = KatzModel.train(docs.filter(~in_fold(1)))
    return model.score(docs).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, with weights fitted on example pages and input pages that mark their article."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses and the positions where it mentions one of the three most common ones.

    ``score`` is the highest template coverage of any finding, or 0 if there are no findings.
    """
    base_template_ids = [
        i for i, template in enumerate(TEMPLATES) if template.text in BASE_LICENSE_NAMES
    ]
    matches = scan_licenses(read_corpus_table(spark, folder, "documents"))
    return matches.withColumn(
        "base", F.filter("findings", lambda x: x["template"].isin(base_template_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct("base.label").alias("base_labels"),
        _join_sorted_distinct("findings.label").alias("labels"),
        coalesce(array_max("findings.coverage"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score, from 0 to 1. Labels in fold 0 are held out."""
    scores = score_document_quality(
        *(read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    )
    return scores.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains of each document after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_spans(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed", "start", "end").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents"))


EXACT_COPIES_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW copies AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, along with its source's target."""
    plan = plan_standard_mix(read_corpus_table(spark, folder, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components, at Jaccard similarity >= 0.9 over three-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, folder, "documents"), n=3, threshold=0.9
    ).components()


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source's distance to the other sources in its language, and its 200 most overrepresented terms."""
    audit = SourceAudit(read_corpus_table(spark, folder, "documents"))
    return union_by_name(
        audit.source_distances().selectExpr(
            "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
        ),
        audit.distinctive_terms().selectExpr(
            "lang", "source", "'term' AS part", "term AS item", "value", "rank"
        ),
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT document) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
shares AS (
    SELECT lang, source, term, counts.n IS NOT NULL AS occurs,
           1 + 1000000000::HUGEINT * (coalesce(counts.n, 0) + 1) // sum(coalesce(counts.n, 0) + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (kept.n + 1) // sum(kept.n + 1) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE occurs AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word of six or more letters to a much more frequent spelling at edit distance 1, if there is one."""
    words = word_occurrences(
        read_corpus_table(spark, folder, "documents"), SHORTEST_VARIANT
    )
    return group_variants(words, SHORTEST_VARIANT)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those identifiable by format alone."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pii_spans = PiiDetector(read_corpus_table(spark, folder, "documents")).spans()
    return pii_spans.withColumn(
        "certain", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )

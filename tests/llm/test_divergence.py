import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, frame, rows
from tests.llm.samples import LOWER_ASCII, edge_case_texts, with_conflicting_columns
from trisketch.llm import divergence, queries, skyband
from trisketch.llm.divergence import SourceAudit

DOCUMENT_SCHEMA = "lang STRING, source STRING, text STRING"
TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force_reports(data, k, min_documents=3):
    """Compute the expected source distances and distinctive terms from each group's full term distribution."""
    distances, distinctive = [], []
    data = [
        (lang or "", source or "", (text or "").translate(LOWER_ASCII))
        for lang, source, text in data
    ]
    for lang in {row[0] for row in data}:
        docs = [
            (source, TERM_PATTERN.findall(text))
            for doc_lang, source, text in data
            if doc_lang == lang
        ]
        doc_freq = Counter(term for _, terms in docs for term in set(terms))
        vocabulary = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = {
            name: Counter(
                term for source, terms in docs if source == name for term in terms
            )
            for name, _ in docs
        }
        counts[None] = sum(counts.values(), Counter())
        totals = {
            name: sum(term_counts[term] + 1 for term in vocabulary)
            for name, term_counts in counts.items()
        }
        freqs = {
            name: [
                1 + 10**9 * (term_counts[term] + 1) // totals[name]
                for term in vocabulary
            ]
            for name, term_counts in counts.items()
        }
        lang_freqs = freqs.pop(None)
        for source, source_freqs in freqs.items():
            other_sources = set(freqs) - {source}
            neg_distances = [
                (
                    -sum((p - q) ** 2 // q for p, q in zip(source_freqs, freqs[other])),
                    other,
                )
                for other in other_sources
            ]
            distances += [
                (lang, source, other, -value, rank)
                for rank, (value, other) in enumerate(sorted(neg_distances), 1)
            ]
            term_freqs = zip(vocabulary, source_freqs, lang_freqs)
            overrepresented = [
                (-((p - q) ** 2 // q), term)
                for term, p, q in term_freqs
                if counts[source][term] and p > q
            ]
            for rank, (value, term) in enumerate(sorted(overrepresented)[:k], 1):
                distinctive.append(
                    (
                        lang,
                        source,
                        term,
                        counts[source][term],
                        counts[None][term],
                        -value,
                        rank,
                    )
                )
    return sorted(distances), sorted(distinctive)


def collect_reports(docs, k, min_documents=3):
    audit = SourceAudit(docs, min_documents)
    return rows(audit.source_distances()), rows(audit.distinctive_terms(k))


def make_skewed_corpus(n_docs=400):
    """Generate a synthetic corpus where one source has a third of the documents and each favours different words."""
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdÉé￮😀", k=rng.randrange(1, 6))) for _ in range(1500)
    ]
    sources = rng.choices(range(9), [4, *[1] * 8], k=n_docs)
    texts = (
        [
            words[int(1400 ** rng.random()) + source * rng.randrange(2)]
            for _ in range(80)
        ]
        for source in sources
    )
    return [
        (rng.choice("xxy"), f"s{source}", " 7".join(text))
        for source, text in zip(sources, texts)
    ]


@pytest.mark.parametrize("size, k", [(0, 3), (2, 3), (70, 1), (300, 5), (2500, 20)])
def test_skyband_returns_terms_with_fewer_than_k_dominators(size, k):
    rng = np.random.default_rng(size)
    counts = rng.zipf(1.7, size)
    lang_counts = counts + rng.zipf(1.5, size)
    dominator_counts = [
        ((counts[:i] >= counts[i]) & (lang_counts[:i] <= lang_counts[i])).sum()
        for i in range(size)
    ]
    assert skyband.skyband(counts, lang_counts, k).tolist() == [
        i for i in range(size) if dominator_counts[i] < k
    ]


def test_merged_partition_skybands_match_global_skyband(spark):
    counts = np.random.default_rng(0).zipf(1.7, (2, 6000)).cumsum(axis=0)
    data = [
        ("x", "s", f"{i:04}", int(count), int(lang_count))
        for i, (count, lang_count) in enumerate(counts.T)
    ]
    terms_df = frame(
        spark,
        data,
        "lang STRING, source STRING, term STRING, count BIGINT, lang_count BIGINT",
    )
    merged = rows(skyband.merged_skybands(terms_df.repartition(5), len(data), 4))
    assert (
        merged == [data[i] for i in skyband.skyband(*counts, 4)]
        and len(merged) < len(data) / 5
    )


@pytest.mark.parametrize("k, min_documents", [(200, 3), (3, 1)])
def test_matches_brute_force(spark, k, min_documents):
    data = make_skewed_corpus()
    assert collect_reports(
        frame(spark, data, DOCUMENT_SCHEMA), k, min_documents
    ) == brute_force_reports(data, k, min_documents)


def test_chunking_tiling_and_sharding_do_not_affect_results(
    spark, as_if_large, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    limits = dict(
        COUNTS_PER_CHUNK=500,
        SOURCES_PER_TILE=2,
        COUNTS_PER_SHARD=200,
        TERMS_PER_MATRIX=16,
    )
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    monkeypatch.setattr(skyband, "ROWS_PER_CHUNK", 300)
    monkeypatch.setattr(skyband, "MERGE_FAN_IN", 4)
    data = [*make_skewed_corpus(), ("x", "silent", None)]
    assert collect_reports(
        frame(spark, data, DOCUMENT_SCHEMA), 5
    ) == brute_force_reports(data, 5)


def test_relative_frequency_is_exact_when_intermediates_exceed_64_bits(spark):
    counts = [2**63 // 10**9 - 1, 2**63 // 10**9, 7 * 10**13 + 1]
    counts_df = frame(
        spark,
        [(count, 3 * count + 5, 11) for count in counts],
        "n BIGINT, total BIGINT, vocabulary BIGINT",
    )
    expected = [
        (count, 1 + 10**9 * (count + 1) // (3 * count + 16)) for count in counts
    ]
    assert (
        rows(counts_df.select("n", divergence._relative_frequency("n", "total")))
        == expected
    )


def test_edge_case_rows(spark):
    texts = list(edge_case_texts().values())
    data = [
        ([None, ""][i % 2], [None, "", "a", "b"][i % 7 % 4], text)
        for i, text in enumerate(texts * 3)
    ]
    data += [
        ("", "no terms", "1 2"),
        ("rare", "a", "once"),
        ("rare", "b", None),
        *[("alone", "a", "a b b")] * 3,
    ]
    docs = with_conflicting_columns(frame(spark, data, DOCUMENT_SCHEMA)).selectExpr(
        "*", "1 AS term", "2 AS value", "3 AS rank"
    )
    distances, distinctive = collect_reports(docs, 200)
    assert (distances, distinctive) == brute_force_reports(data, 200)
    assert ("rare", "a", "b", 0, 1) in distances


def test_empty_input(spark):
    assert collect_reports(frame(spark, [], DOCUMENT_SCHEMA), 200) == ([], [])


def test_report_matches_sql(spark, small_tables):
    assert_matches_sql(
        queries.source_divergence(spark, small_tables),
        queries.SOURCE_DIVERGENCE_SQL,
        small_tables,
    )

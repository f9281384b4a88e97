import zlib
from itertools import product

import numpy as np
import pytest

from tests.helpers import frame, rows
from tests.llm.samples import (
    collect_by_id,
    documents,
    edge_case_texts,
    prose,
    stored,
    with_dirty_data,
    with_conflicting_columns,
)
from trisketch.llm import queries
from trisketch.llm.quality import (
    QualityRanking,
    fit_bradley_terry,
    preferences_from_labels,
)

PAIRS = "better BIGINT, worse BIGINT"
LABELS = "doc_id BIGINT, quality INT"


def make_noisy_text(seed, noise_ratio):
    """Generate synthetic text with a fraction of its words replaced by symbols."""
    words = prose(seed, 100).split()
    return " ".join(
        "$$$" if i < 100 * noise_ratio else word for i, word in enumerate(words)
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    a, b = rng.integers(400, size=(2, 30_000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp((features[b] - features[a]) @ true_weights)
    )
    fitted = fit_bradley_terry(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a), 1e-6
    )
    assert fitted == pytest.approx(true_weights, abs=0.06)


def test_bradley_terry_loss_is_no_worse_than_grid_search():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(12, 2))
    pairs = rng.integers(12, size=(40, 2))

    def loss(weights):
        pair_losses = [
            np.log1p(np.exp((features[worse] - features[better]) @ weights))
            for better, worse in pairs
        ]
        return np.mean(pair_losses) + 0.05 / 2 * np.dot(weights, weights)

    fitted = fit_bradley_terry(features, *pairs.T, 0.05)
    grid_best = min(product(np.arange(-1, 1, 0.04), repeat=2), key=loss)
    assert loss(fitted) <= loss(grid_best) and fitted == pytest.approx(
        grid_best, abs=0.04
    )


def test_cutoff_rejects_as_many_documents_as_fraction_allows(spark):
    texts = {i: make_noisy_text(i % 30, i % 5 / 5) for i in range(80)}
    ranking = QualityRanking(
        documents(spark, texts),
        frame(spark, [(i, i + 1) for i in range(0, 30, 5)], PAIRS),
    )
    for fraction in (0.01, 0.25, 0.33, 0.5, 0.99):
        scored = ranking.cut(fraction).collect()
        assert all(
            row.kept
            == (sum(other.strength <= row.strength for other in scored) > fraction * 80)
            for row in scored
        )


def test_graded_preferences_rank_unseen_documents_with_exact_quantile_cutoff(spark):
    texts = {i: make_noisy_text(i, i % 5 / 5) for i in range(200)}
    pairs = [
        (i, j)
        for i in range(100)
        for j in range(100)
        if i % 5 < j % 5 and (i + j) % 7 == 0
    ]
    ranking = QualityRanking(
        documents(spark, texts),
        frame(spark, [*pairs, (None, 1), (3, 3), (1, 999)], PAIRS),
    )
    for fraction, max_noise_level in ((0, 4), (0.4, 2), (1, -1)):
        scored = collect_by_id(ranking.cut(fraction, 0.3))
        assert {doc_id for doc_id, (_, _, kept) in scored.items() if kept} == {
            i for i in texts if i % 5 <= max_noise_level
        }
        assert all(
            0 <= score <= 1 and kept == (score >= 0.3)
            for _, score, kept in scored.values()
        )


def test_learns_lexical_signal_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    texts = {i: prose(i, 150) + " w17é w23é w31é" * 3 * (i % 2) for i in range(1200)}
    labels = [(i, int(i % 2 != (rng.random() < 0.15))) for i in range(800)]
    scored = collect_by_id(
        queries.score_document_quality(
            documents(spark, texts), frame(spark, labels, LABELS)
        )
    )
    negative_scores, positive_scores = (
        np.array([scored[i][1] for i in range(800 + parity, 1200, 2)])
        for parity in (0, 1)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.95


def test_preference_sample_is_bounded_and_independent_of_partitioning(spark):
    labels = spark.range(5000).selectExpr("id AS doc_id", "int(id % 10 > 0) AS label")
    pairs = rows(preferences_from_labels(labels, max_labels=100, pairs=300))
    assert pairs == rows(
        preferences_from_labels(labels.repartition(7), max_labels=100, pairs=300)
    )
    assert (
        len(set(pairs)) == 300
        and len({doc_id for pair in pairs for doc_id in pair}) <= 100
    )
    assert all(better % 10 and not worse % 10 for better, worse in pairs)


def test_handles_edge_case_rows(spark):
    texts = edge_case_texts() | {i: make_noisy_text(i, i % 2) for i in range(100, 160)}
    labels = [(i, 1 - i % 2) for i in range(100, 140)] * 2 + [
        (None, 1),
        (141, None),
        (143, 7),
        (999, 0),
    ]
    docs = with_dirty_data(documents(spark, texts))
    scored = collect_by_id(
        queries.score_document_quality(
            docs, with_conflicting_columns(frame(spark, labels, LABELS))
        )
    )
    assert scored.keys() == texts.keys() and all(
        0 <= score <= 1 for _, score, _ in scored.values()
    )
    assert scored[-1] == scored[0] == scored[12]
    assert [scored[i][2] for i in range(140, 160)] == [True, False] * 10


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_keeps_all_documents_when_a_class_is_missing(spark, labels):
    scored_df = queries.score_document_quality(
        documents(spark, {1: "a", 2: "$", 3: None}), frame(spark, labels, LABELS)
    )
    assert rows(scored_df.select("strength", "kept")) == [(0, True)] * 3


def test_empty_input(spark):
    assert (
        queries.score_document_quality(
            documents(spark, {}), frame(spark, [(1, 1), (2, 0)], LABELS)
        ).collect()
        == []
    )


def test_report_is_accurate_on_holdout_without_label_leakage(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = stored(folder, "labels", "doc_id", "quality")
    report = collect_by_id(queries.quality_scores(spark, folder))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, _, _) in report.items()
    )
    assert (
        np.mean(
            [
                report[doc_id][2] == label
                for doc_id, label in labels.items()
                if report[doc_id][0]
            ]
        )
        >= 0.97
    )

    flipped_df = frame(
        spark,
        [(doc_id, label ^ report[doc_id][0]) for doc_id, label in labels.items()],
        LABELS,
    )
    rescored_df = queries.score_document_quality(
        queries.read_corpus_table(spark, folder, "documents").repartition(3), flipped_df
    )
    assert rows(rescored_df.select("doc_id", "score")) == sorted(
        (doc_id, row[1]) for doc_id, row in report.items()
    )

from statistics import mean

import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.helpers import assert_rows_equal, frame, rows
from trisketch.models.link_prediction import score_links, train_link_model
from trisketch.models.logistic import LogisticModel, read_metrics, evaluate_scores
from trisketch.models.spam import score_vertices, train_spam_model
from trisketch.queries import structure
from trisketch.sources.tables import read_table


def auc(scored):
    positives, negatives = (
        [score for score, label in scored if label == target] for target in (1, 0)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def assert_model_quality(spark, path, scored, baseline):
    metrics = read_metrics(spark, path).first()
    assert metrics.n_rows == len(scored)
    assert metrics.auc == pytest.approx(auc(scored))
    assert metrics.auc >= auc(baseline)
    assert metrics.mean_score == pytest.approx(
        mean(label for _, label in scored), abs=0.05
    )


def test_link_model_beats_common_neighbors_baseline_on_holdout(
    spark, data_dir, tmp_path
):
    edges, pairs = (
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("graph_edges", "vertex_pairs")
    )
    scores = dict(train_link_model(edges, pairs, str(tmp_path)).collect())
    adjacency = brute_force.neighbors(rows(edges))
    holdout = pairs.filter("holdout AND u <> v AND linked IN (0, 1)").collect()
    baseline = [
        (len(adjacency[pair.u] & adjacency[pair.v]), pair.linked) for pair in holdout
    ]
    assert_model_quality(
        spark,
        str(tmp_path),
        [(scores[pair.pair_id], pair.linked) for pair in holdout],
        baseline,
    )

    reversed_pairs = pairs.selectExpr("pair_id", "v AS u", "u AS v")
    assert dict(score_links(edges, reversed_pairs, str(tmp_path)).collect()) == scores


def test_spam_model_beats_clustering_coefficient_baseline_on_holdout(
    spark, data_dir, tmp_path
):
    edges, labels = (
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("graph_edges", "vertex_labels")
    )
    scores = dict(train_spam_model(edges, labels, str(tmp_path)).collect())
    clustering = brute_force.clustering_coefficients(rows(edges))
    holdout = [
        row
        for row in labels.filter("holdout AND spam IN (0, 1)").collect()
        if row.vertex in scores
    ]
    baseline = [(-clustering.get(row.vertex, (1, 1))[1], row.spam) for row in holdout]
    assert_model_quality(
        spark,
        str(tmp_path),
        [(scores[row.vertex], row.spam) for row in holdout],
        baseline,
    )
    assert dict(score_vertices(edges, str(tmp_path)).collect()) == scores


def test_link_scores_are_null_only_for_invalid_pairs_and_ignore_holdout_labels(
    spark, odd_tables, tmp_path
):
    edges, pairs = (
        read_table(spark, odd_tables, name) for name in ("graph_edges", "vertex_pairs")
    )
    scores = rows(structure.link_prediction(spark, odd_tables))
    pair_validity = rows(pairs.selectExpr("pair_id", "(u <> v) IS TRUE"))
    assert [(pair_id, score is not None) for pair_id, score in scores] == pair_validity
    flipped = pairs.withColumn("linked", expr("if(holdout, 1 - linked, linked)"))
    assert_rows_equal(train_link_model(edges, flipped, str(tmp_path)).collect(), scores)


def test_spam_scores_cover_all_vertices_and_ignore_holdout_labels(
    spark, odd_tables, tmp_path
):
    edges, labels = (
        read_table(spark, odd_tables, name) for name in ("graph_edges", "vertex_labels")
    )
    scores = rows(structure.spam_vertex_scores(spark, odd_tables))
    assert [vertex for vertex, score in scores if 0 <= score <= 1] == sorted(
        brute_force.neighbors(rows(edges))
    )
    flipped = labels.withColumn("spam", expr("if(holdout, 1 - spam, spam)"))
    assert_rows_equal(train_spam_model(edges, flipped, str(tmp_path)).collect(), scores)


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0.5), ([1, 1, None, 7], 0.75), ([0, 0], 0.25)]
)
def test_model_predicts_smoothed_base_rate_when_a_class_is_missing(
    spark, labels, chance
):
    model = LogisticModel.fit(
        frame(spark, [(1.0, label) for label in labels], "x DOUBLE, y INT"), ["x"], "y"
    )
    assert frame(spark, [(5.0,)], "x DOUBLE").select(model.score()).first()[
        0
    ] == pytest.approx(chance)


def test_auc_gives_half_credit_for_ties(spark):
    scored = frame(
        spark,
        [(0.2, 0), (0.5, 0), (0.5, 1), (0.8, 1), (None, 1), (0.9, None)],
        "score DOUBLE, y INT",
    )
    assert_rows_equal(evaluate_scores(scored, "y").collect(), [(4, 0.5, 0.5, 0.875)])

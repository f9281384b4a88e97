"""Spam account detection. A spam account's neighbours are rarely connected, so it forms few triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.models.logistic import LogisticModel, train_and_score
from trisketch.operators.clustering import vertex_clustering
from trisketch.plans.scratch import materialize

# A degree-1 vertex has no open wedges, so its null clustering coefficient is imputed as 1.
FEATURES = {
    "closure": "coalesce(clustering, 1)",
    "root_closure": "sqrt(coalesce(clustering, 1))",
    "log_degree": "ln(degree)",
    "log_triangles": "log1p(triangles)",
    "is_leaf": "double(degree = 1)",
}


def _build_features(edges: DataFrame) -> DataFrame:
    return vertex_clustering(edges).select(
        "vertex", *(F.expr(expr).alias(name) for name, expr in FEATURES.items())
    )


def train_spam_model(edges: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Train on ``vertex, spam, holdout`` labels, save the model and return ``vertex, score`` for every vertex.

    ``labels`` must have at most one row per vertex. Labels for IDs that are not in the graph are ignored.
    """
    features = materialize(
        _build_features(edges).join(labels, "vertex", "left"), "vertex-features"
    )
    return train_and_score(features, list(FEATURES), "spam", path).select(
        "vertex", "score"
    )


def score_vertices(edges: DataFrame, path: str) -> DataFrame:
    """Return ``vertex, score`` for every vertex of a graph, using the model saved under ``path``."""
    model = LogisticModel.load(edges.sparkSession, path)
    return _build_features(edges).select("vertex", model.score().alias("score"))

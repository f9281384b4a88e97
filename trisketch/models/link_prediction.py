"""Link prediction for candidate vertex pairs, based on the triangles they would close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.models.logistic import LogisticModel, train_and_score
from trisketch.operators.links import with_pair_structure

# All features are symmetric in u and v, so a reversed pair gets the same score.
FEATURES = {
    "log_common": "log1p(common_neighbors)",
    "has_common": "double(common_neighbors > 0)",
    "overlap": "jaccard",
    "log_low_degree": "log1p(least(degree_u, degree_v))",
    "log_high_degree": "log1p(greatest(degree_u, degree_v))",
    "joined": "double(is_edge)",
}


def _with_features(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    return with_pair_structure(edges, pairs).withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )


def train_link_model(edges: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Train on ``pair_id, u, v, linked, holdout`` rows, save the model and return ``pair_id, score``.

    ``score`` is the predicted probability that ``linked`` is 1. It is null for a self-loop or a null endpoint.
    """
    return train_and_score(
        _with_features(edges, pairs), list(FEATURES), "linked", path
    ).select("pair_id", "score")


def score_links(edges: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Return ``pair_id, score`` for new ``pair_id, u, v`` rows, using the model saved under ``path``."""
    model = LogisticModel.load(edges.sparkSession, path)
    return _with_features(edges, pairs).select("pair_id", model.score().alias("score"))

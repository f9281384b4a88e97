"""Logistic regression trained with MLlib, saved as a small table and applied as a column expression."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    lit,
    map_from_arrays,
)

from trisketch.functions.stats import safe_divide, total
from trisketch.plans.prefix import running_totals
from trisketch.plans.scratch import ScratchTable, write_observed
from trisketch.sources.files import join_path

logger = logging.getLogger(__name__)

INTERCEPT = "(intercept)"
REGULARIZATION = 1e-3
CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model that predicts the probability of label 1 from named feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str) -> LogisticModel:
        """Fit on the rows labelled 0 or 1. If either class is missing, predict the smoothed positive rate."""
        labelled = df.filter(col(label).isin(0, 1)).select(label, *features).dropna()
        training = ScratchTable.write(labelled, "training-rows", positives=total(label))
        n_positives = training.metrics["positives"]
        if n_positives in (0, training.rows):
            odds = (n_positives + 1) / (training.rows - n_positives + 1)
            return cls(math.log(odds), dict.fromkeys(features, 0.0))
        vectors = training.frame.select(
            label, array_to_vector(array(*features)).alias("features")
        )
        fitted = LogisticRegression(
            labelCol=label, regParam=REGULARIZATION, tol=CONVERGENCE_TOLERANCE
        ).fit(vectors)
        return cls(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist())),
        )

    def score(self) -> Column:
        """Return the predicted probability, or null if any feature is null."""
        margin = sum(
            (col(name) * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a ``term, weight`` table under ``path``."""
        terms = {INTERCEPT: self.intercept, **self.weights}
        weight_map = map_from_arrays(lit(list(terms)), lit(list(terms.values())))
        table = spark.range(1, numPartitions=1).select(
            explode(weight_map).alias("term", "weight")
        )
        table.write.parquet(join_path(path, "weights"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        terms = dict(
            spark.read.schema("term STRING, weight DOUBLE")
            .parquet(join_path(path, "weights"))
            .collect()
        )
        return cls(terms.pop(INTERCEPT), terms)


def evaluate_scores(scored: DataFrame, label: str) -> DataFrame:
    """Return one row of ``n_rows, positive_share, mean_score, auc`` for the scored rows labelled 0 or 1.

    ``auc`` is the exact area under the ROC curve, with ties weighted 0.5.
    """
    score_counts = (
        scored.filter(col(label).isin(0, 1) & col("score").isNotNull())
        .groupBy("score")
        .agg(
            count_if(col(label) == 1).alias("positives"),
            count_if(col(label) == 0).alias("negatives"),
        )
    )
    cumulative = running_totals(
        ScratchTable.write(score_counts, "score-ties"),
        {"negatives_so_far": "negatives"},
        ["score"],
    )
    row_count = col("positives") + col("negatives")
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    return cumulative.agg(
        total(row_count).alias("n_rows"),
        safe_divide(F.sum("positives"), F.sum(row_count)).alias("positive_share"),
        safe_divide(F.sum(col("score") * row_count), F.sum(row_count)).alias(
            "mean_score"
        ),
        safe_divide(
            safe_divide(F.sum(concordant_pairs), F.sum("positives")), F.sum("negatives")
        ).alias("auc"),
    )


def train_and_score(
    df: DataFrame, features: Sequence[str], label: str, path: str
) -> DataFrame:
    """Train on the rows where ``holdout`` is false and add a ``score`` column to all rows.

    The model is saved under ``path``. Its holdout metrics are logged and written to ``<path>/quality``.
    """
    model = LogisticModel.fit(df.filter(~col("holdout")), features, label)
    model.save(df.sparkSession, path)
    scored = df.withColumn("score", model.score())
    metrics_df = evaluate_scores(scored.filter("holdout"), label)
    _, metrics = write_observed(
        metrics_df,
        join_path(path, "quality"),
        **{name: F.max(name) for name in metrics_df.columns},
    )
    logger.info("model stored in %s; on the held-out rows: %s", path, metrics)
    return scored


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the holdout metrics that ``train_and_score`` saved with a model."""
    return spark.read.parquet(join_path(path, "quality"))

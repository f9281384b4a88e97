"""Rank documents by quality with a Bradley-Terry model and threshold the ranking at a quantile.

A document's strength is a linear function of its text features, and document ``a`` is preferred to ``b`` with
probability ``sigmoid(strength(a) - strength(b))``. The model is trained on a bounded sample of pairwise preferences.
Strengths and their quantile are then computed over all documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, exp, lit, xxhash64

from trisketch.llm.corpus import deduplicate_by_doc_id, text_bytes, materialize_step
from trisketch.llm.quality_features import (
    NUM_FEATURES,
    NUM_SHAPE_FEATURES,
    extract_text_features,
)
from trisketch.llm.text import TextBatch, to_list_array, iter_text_batches
from trisketch.validation import require_positive

NEWTON_STEPS = 25
# Ridge penalties are tried in order until the validation cost on a 25% holdout stops improving.
RIDGE_GRID = (1e-1, 1e-2, 1e-3, 1e-4)
# Each factor of ten away from this default must gain one unit of log likelihood on the holdout.
DEFAULT_RIDGE = 1e-3
# Strengths are clipped and quantized to multiples of 1 / STRENGTH_SCALE to keep their exact histogram small.
STRENGTH_SCALE = 1024
MAX_STRENGTH = 64


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _map_text_features(
    docs: DataFrame, column_ddl: str, transform: Callable[[np.ndarray], pa.Array]
) -> DataFrame:
    """Return ``doc_id`` and a column computed by ``transform`` from the text features.

    ``column_ddl`` gives the column's name and type, e.g. ``"strength DOUBLE"``.
    """

    def process_batch(batch: TextBatch) -> pa.RecordBatch:
        return batch.rows.append_column(
            column_ddl.split()[0], transform(extract_text_features(batch))
        )

    texts_df = docs.select(col("doc_id").cast("bigint"), text_bytes())
    return texts_df.mapInArrow(
        lambda batches: map(process_batch, iter_text_batches(batches)),
        f"doc_id BIGINT, {column_ddl}",
    )


def _clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document, dropping labels other than 0 and 1. Conflicts resolve to 1."""
    valid_df = labels.select("doc_id", "label").filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def preferences_from_labels(
    labels: DataFrame, max_labels: int = 10_000, pairs: int = 40_000, seed: int = 0
) -> DataFrame:
    """Sample up to ``pairs`` random ``better, worse`` pairs of a positive (1) and a negative (0) document.

    Pairs are drawn from at most ``max_labels`` rows of ``doc_id, label``, half from each class, selected by a seeded
    hash. The result is empty if either class is missing.
    """
    require_positive(max_labels=max_labels, pairs=pairs)
    hashed_df = _clean_binary_labels(labels).withColumn(
        "draw", xxhash64(lit(seed), col("doc_id").cast("bigint"))
    )
    samples = (
        hashed_df.filter(col("label") == label).orderBy("draw").limit(max_labels // 2)
        for label in (1, 0)
    )
    positive_ids, negative_ids = (
        np.array([row.doc_id for row in sample.collect()], np.int64)
        for sample in samples
    )
    total_pairs = len(positive_ids) * len(negative_ids)
    pair_indices = np.random.default_rng(seed).choice(
        total_pairs, min(pairs, total_pairs), replace=False
    )
    better, worse = np.divmod(pair_indices, max(len(negative_ids), 1))
    return labels.sparkSession.createDataFrame(
        pa.table({"better": positive_ids[better], "worse": negative_ids[worse]})
    )


def fit_bradley_terry(
    features: np.ndarray, better: np.ndarray, worse: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the weights that minimise the mean logistic loss on pairwise feature differences plus a ridge penalty.

    Uses Hessian-free Newton-CG, so the matrix of pairwise differences is never materialized.
    """
    num_pairs = max(len(better), 1)

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[better] - strengths[worse]

    def backpropagate(per_pair: np.ndarray) -> np.ndarray:
        per_document = np.bincount(better, per_pair, len(features)) - np.bincount(
            worse, per_pair, len(features)
        )
        return per_document @ features / num_pairs

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).sum() / num_pairs
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        misrank_prob = _sigmoid(-compute_margins(weights))
        residual = backpropagate(misrank_prob) - ridge * weights
        step = np.zeros_like(weights)
        direction = residual
        residual_sq = residual @ residual
        if residual_sq < 1e-14:
            break
        tolerance = residual_sq / 100
        while residual_sq > tolerance:
            hessian_product = (
                backpropagate(
                    misrank_prob * (1 - misrank_prob) * compute_margins(direction)
                )
                + ridge * direction
            )
            step_size = residual_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_sq * direction
            residual_sq = residual @ residual
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
    return weights


def _select_ridge(
    features: np.ndarray,
    better: np.ndarray,
    worse: np.ndarray,
    holdout_docs: np.ndarray,
) -> float:
    """Select the ridge penalty by holdout validation. Noisy preferences need a stronger penalty than clean ones."""
    holdout_pairs = holdout_docs[better] | holdout_docs[worse]
    pair_weight = min(
        holdout_docs[np.unique(side)].sum() for side in (better, worse)
    ) / max(holdout_pairs.sum(), 1)
    best_ridge, best_cost = RIDGE_GRID[0], np.inf
    for ridge in RIDGE_GRID:
        strengths = features @ fit_bradley_terry(
            features, better[~holdout_pairs], worse[~holdout_pairs], ridge
        )
        loss = np.logaddexp(
            0, strengths[worse[holdout_pairs]] - strengths[better[holdout_pairs]]
        ).sum()
        if (
            cost := pair_weight * loss + abs(math.log10(ridge / DEFAULT_RIDGE))
        ) >= best_cost:
            break
        best_ridge, best_cost = ridge, cost
    return best_ridge


def _fit_intercept(
    strengths: np.ndarray, label_counts: np.ndarray, num_positive: int
) -> float:
    """Find the intercept that calibrates strengths to log odds of label 1.

    Uses bisection to match the expected number of positives to ``num_positive``.
    """
    low = -2.0 * MAX_STRENGTH
    high = 2.0 * MAX_STRENGTH
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if label_counts @ _sigmoid(strengths + middle) < num_positive
            else (low, middle)
        )
    return low


class QualityRanking:
    """Rank ``docs`` (``doc_id, text``) with a model trained on pairwise ``preferences`` (``better, worse``).

    Training uses a hash-based sample of at most ``max_pairs`` preferences covering at most ``max_documents`` documents.
    Preferences with a null or unknown id are ignored. If none remain, all strengths are 0 and every document is kept.
    Strengths are log odds quantized to steps of 1/1024 and clipped to [-64, 64], so values beyond that range, where
    the probability has saturated, tie at the bound.

    Null text is treated as empty, and long texts are scored in full. Identical texts get the same strength and are
    kept or rejected together. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id`` (keeping
    the maximum text), and other columns are ignored. Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 40_000,
        max_documents: int = 20_000,
    ) -> None:
        require_positive(max_pairs=max_pairs, max_documents=max_documents)
        texts_df = deduplicate_by_doc_id(docs.select("doc_id", "text"))
        self.weights = weights = self._fit(
            texts_df, preferences, max_pairs, max_documents
        )

        def predict_strengths(features: np.ndarray) -> pa.Array:
            clipped = np.clip(
                (features * weights[1:]).sum(axis=1) + weights[0],
                -MAX_STRENGTH,
                MAX_STRENGTH,
            )
            return pa.array(np.rint(clipped * STRENGTH_SCALE) / STRENGTH_SCALE)

        self.strengths = materialize_step(
            _map_text_features(texts_df, "strength DOUBLE", predict_strengths),
            "strengths",
        ).frame

    @staticmethod
    def _fit(
        texts_df: DataFrame, preferences: DataFrame, max_pairs: int, max_documents: int
    ) -> np.ndarray:
        """Return an intercept that centres the sample's strengths at zero, followed by the feature weights."""
        valid_pairs_df = preferences.select("better", "worse").filter("better <> worse")
        pairs, sampled_ids = [], set()
        for pair in (
            valid_pairs_df.orderBy(xxhash64("better", "worse"), "better")
            .limit(max_pairs)
            .collect()
        ):
            if len(sampled_ids) + len(set(pair) - sampled_ids) <= max_documents:
                pairs.append(pair)
                sampled_ids.update(pair)
        sampled_ids_df = texts_df.sparkSession.createDataFrame(
            pa.table({"doc_id": pa.array(sampled_ids, pa.int64())})
        )
        sample = _map_text_features(
            texts_df.join(broadcast(sampled_ids_df), "doc_id", "left_semi"),
            "features ARRAY<FLOAT>",
            lambda features: to_list_array(
                np.arange(len(features) + 1) * NUM_FEATURES, features.ravel()
            ),
        ).toArrow()
        sample = sample.sort_by("doc_id")
        doc_ids = np.asarray(sample["doc_id"])
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        better, worse = np.searchsorted(
            doc_ids, pairs[np.isin(pairs, doc_ids).all(axis=1)]
        ).T
        if not len(better):
            return np.zeros(1 + NUM_FEATURES)

        features = np.asarray(
            sample["features"].combine_chunks().flatten(), np.float64
        ).reshape(-1, NUM_FEATURES)
        holdout_docs = np.array([zlib.crc32(row) % 4 == 0 for row in features])
        mean = features.mean(axis=0)
        scale = np.ones(NUM_FEATURES)
        scale[:NUM_SHAPE_FEATURES] = np.maximum(
            features[:, :NUM_SHAPE_FEATURES].std(axis=0), 0.05
        )
        features -= mean
        features /= scale
        weights = (
            fit_bradley_terry(
                features,
                better,
                worse,
                _select_ridge(features, better, worse, holdout_docs),
            )
            / scale
        )
        return np.append(-mean @ weights, weights)

    def poor_share(self, labels: DataFrame, probability: float = 0.5) -> float:
        """Return the fraction of documents whose P(label = 1), calibrated on ``labels``, is below ``probability``.

        Returns 0 unless the labelled documents include both classes and there are at least two distinct strengths.
        """
        joined_df = self.strengths.join(_clean_binary_labels(labels), "doc_id", "left")
        histogram_df = joined_df.groupBy("strength").agg(
            count("*"), count("label"), count_if(col("label") == 1)
        )
        strengths, doc_counts, label_counts, positive_counts = (
            np.array(sorted(histogram_df.collect())).reshape(-1, 4).T
        )
        if len(strengths) < 2 or not 0 < positive_counts.sum() < label_counts.sum():
            return 0.0
        is_low_quality = (
            _sigmoid(
                strengths
                + _fit_intercept(strengths, label_counts, positive_counts.sum())
            )
            < probability
        )
        return float(doc_counts[is_low_quality].sum() / doc_counts.sum())

    def quantile(self, share: float) -> float:
        """Return the exact strength threshold with at most ``share`` of all documents below it.

        The threshold is the midpoint between two adjacent observed strengths.
        """
        if not 0 <= share <= 1:
            raise ValueError(f"share must be between 0 and 1, got {share!r}")
        strengths, doc_counts = np.array(
            sorted(self.strengths.groupBy("strength").count().collect()) or [(0, 1)]
        ).T
        cutoff_index = np.count_nonzero(
            np.cumsum(doc_counts) / doc_counts.sum() <= share
        )
        return float(
            np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])[
                cutoff_index : cutoff_index + 2
            ].mean()
        )

    def cut(self, share: float, score_at_cut: float = 0.5) -> DataFrame:
        """Return ``doc_id, strength, score, kept``, marking the lowest-ranked ``share`` of documents as not kept.

        ``score`` is the sigmoid of the strength, shifted so that the threshold maps to ``score_at_cut``.
        """
        margin = col("strength") - self.quantile(share)
        score = 1 / (1 + exp(-margin - math.log(score_at_cut / (1 - score_at_cut))))
        return self.strengths.withColumns({"score": score, "kept": margin > 0})

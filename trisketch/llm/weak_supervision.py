"""Train a classifier from the votes of noisy labeling functions, without ground-truth labels.

See Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm", 1979, and Ratner
and others, "Data programming", 2016. Expectation-maximization (EM) estimates each labeler's vote rate on positive and
negative candidates. It needs only the count of each vote combination, which Spark aggregates over all candidates.
The resulting probabilities are soft labels for a classifier, which can also learn from words that no labeler covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    concat,
    exp,
    expr,
    get,
    lit,
    split,
    transform,
    xxhash64,
)

from trisketch.llm.corpus import materialize_step
from trisketch.llm.fitting import fit_logistic, sigmoid
from trisketch.llm.pii_labelers import LabelingFunction

# Feature hashing keeps the classifier's size independent of the corpus.
NUM_HASH_FEATURES = 2**15
# Limiting the labelers per kind keeps the number of vote combinations small.
MAX_LABELERS_PER_KIND = 12
# Priors: the fraction of positive candidates, and a labeler's vote rate when its vote would be correct or incorrect.
ASSUMED_SHARE = 0.2
ASSUMED_RIGHT = 0.5
ASSUMED_WRONG = 0.05
# Prior strength: a fixed pseudo-count plus a fraction of the observed candidates. This prevents label switching.
ASSUMED_CANDIDATES, ASSUMED_WEIGHT = 10, 0.02
EM_STEPS = 1000
L2_PENALTY = 0.3
# Examples on which every labeler abstains are only weak negative evidence, so they are down-weighted.
ABSTAIN_WEIGHT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior (``share``) and each labeler's vote ``rates`` on negatives (row 0) and positives."""

    votes: np.ndarray
    share: float
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, vote_mask: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit with EM. Each ``vote_mask`` row marks which labelers cast their ``votes``; ``counts`` is its frequency."""
        prior_rates = np.where([votes < 0, votes > 0], ASSUMED_RIGHT, ASSUMED_WRONG)
        model = cls(votes, ASSUMED_SHARE, prior_rates)
        for _ in range(EM_STEPS):
            positives = counts * model.posterior(vote_mask)
            expected = np.stack([counts - positives, positives])
            class_sizes = expected.sum(axis=1, keepdims=True)
            prior_weights = ASSUMED_CANDIDATES + ASSUMED_WEIGHT * class_sizes
            share = (positives.sum() + ASSUMED_CANDIDATES * ASSUMED_SHARE) / (
                counts.sum() + ASSUMED_CANDIDATES
            )
            previous = model
            model = cls(
                votes,
                share,
                (expected @ vote_mask + prior_weights * prior_rates)
                / (class_sizes + prior_weights),
            )
            if (
                np.abs(model.rates - previous.rates).sum()
                + abs(model.share / previous.share - 1)
                < 1e-7
            ):
                break
        return model

    def posterior(self, vote_mask: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each vote combination, or 0 if it has no positive vote."""
        likelihood_ratios = np.where(
            vote_mask,
            self.rates[1] / self.rates[0],
            (1 - self.rates[1]) / (1 - self.rates[0]),
        )
        has_positive_vote = (vote_mask & (self.votes > 0)).any(axis=1)
        return has_positive_vote * sigmoid(
            np.log(self.share / (1 - self.share))
            + np.log(likelihood_ratios).sum(axis=1)
        )

    @property
    def reliabilities(self) -> np.ndarray:
        """Each labeler's estimated precision: the fraction of its votes that are correct."""
        on_negative, on_positive = self.rates * [[1 - self.share], [self.share]]
        return np.where(self.votes > 0, on_positive, on_negative) / (
            on_negative + on_positive
        )


def labeler_votes(labelers: Sequence[LabelingFunction]) -> Column:
    """Return an array column with the indices of the labelers that vote on a candidate."""
    vote_exprs = (
        f"if(kind = '{labeler.kind}', if({labeler.condition}, {i}, NULL), NULL)"
        for i, labeler in enumerate(labelers)
    )
    return expr(f"array_compact(array({', '.join(['int(NULL)', *vote_exprs])}))")


def _sample_examples(
    examples: DataFrame, histogram: Sequence[Row], max_examples: int
) -> list[Row]:
    """Sample up to ``max_examples`` distinct examples per kind, using a hash filter sized from the known counts."""
    hashed = examples.select(
        "kind", xxhash64("votes", "features").alias("draw"), "votes", "features"
    )
    predicates = []
    for kind, kind_rows in groupby(histogram, lambda row: row.kind):
        predicates.append(
            f"kind = '{kind}' AND pmod(draw, {sum(row['count'] for row in kind_rows)}) < {max_examples}"
        )
    sampled = sorted(hashed.filter(" OR ".join(predicates) or "false").collect())
    return [
        row
        for _, group in groupby(sampled, lambda row: row.kind)
        for row in islice(group, max_examples)
    ]


class SpanClassifier:
    """A logistic regression on the votes and features of ``candidates``, trained on the label model's probabilities.

    ``candidates`` has ``kind``, ``votes`` from ``labeler_votes``, and ``features`` (indices below ``NUM_HASH_FEATURES``).
    Candidates are deduplicated on all three columns so that copies of one document cannot dominate training. The label
    models are fitted on all candidates, and the classifier on a hash-based sample of at most ``max_examples`` per kind.
    """

    def __init__(
        self,
        candidates: DataFrame,
        labelers: Sequence[LabelingFunction],
        max_examples: int,
    ) -> None:
        kinds = [labeler.kind for labeler in labelers]
        if any(kinds.count(kind) > MAX_LABELERS_PER_KIND for kind in kinds):
            raise ValueError(
                f"a kind may have {MAX_LABELERS_PER_KIND} labelers at most"
            )
        deduped = materialize_step(
            candidates.select("kind", "votes", "features").distinct(), "span-examples"
        )
        histogram = sorted(deduped.frame.groupBy("kind", "votes").count().collect())
        sample = _sample_examples(deduped.frame, histogram, max_examples)
        deduped.discard()

        self.reliabilities: dict[LabelingFunction, float] = {}
        labels = {}
        for kind in {row.kind for row in histogram}:
            labeler_ids, kind_rows = [i for i, k in enumerate(kinds) if k == kind], [
                row for row in histogram if row.kind == kind
            ]
            vote_mask = np.array(
                [
                    [labeler_id in row.votes for labeler_id in labeler_ids]
                    for row in kind_rows
                ],
                bool,
            )
            votes = np.array([labelers[i].vote for i in labeler_ids])
            counts = np.array([row["count"] for row in kind_rows])
            model = LabelModel.fit(votes, vote_mask, counts)
            self.reliabilities.update(
                zip((labelers[i] for i in labeler_ids), model.reliabilities.tolist())
            )
            labels.update(
                zip(
                    ((kind, *row.votes) for row in kind_rows),
                    model.posterior(vote_mask),
                )
            )

        # Include each example a second time without its votes, since the votes alone would fully determine its label.
        with_votes = [
            [
                *row.features,
                *(NUM_HASH_FEATURES + labeler_id for labeler_id in row.votes),
            ]
            for row in sample
        ]
        targets = np.tile([labels[(row.kind, *row.votes)] for row in sample], 2)
        weights = np.tile([1.0 if row.votes else ABSTAIN_WEIGHT for row in sample], 2)
        examples = with_votes + [row.features for row in sample]
        self.weights = fit_logistic(
            examples,
            targets * weights,
            weights,
            NUM_HASH_FEATURES + len(labelers),
            L2_PENALTY,
        )

    def probability(self) -> Column:
        """Return the probability that a candidate is positive, computed from its ``votes`` and ``features`` columns."""
        weights_csv = ",".join(f"{weight:.4g}" for weight in self.weights)
        weights = split(lit(weights_csv), ",").cast("array<double>")
        feature_ids = concat(
            "features",
            transform("votes", lambda labeler_id: labeler_id + NUM_HASH_FEATURES),
        )
        return 1 / (
            1
            + exp(
                -aggregate(feature_ids, lit(0.0), lambda acc, i: acc + get(weights, i))
            )
        )

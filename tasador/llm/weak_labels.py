"""Weak supervision for quality labels: heuristic labellers vote, and expectation-maximisation estimates their accuracy.

Uses the Dawid-Skene (1979) model. Each document is either good or junk. Given that class, each labeller votes
correctly with its own probability, one for good documents and one for junk. Abstentions carry no information.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, JUNK = 1, 0, -1
# Vote patterns are counted in Spark and fitted on the driver; this limit caps them at 3**12.
MAX_LABELLERS = 12

# Priors and their strength as a pseudocount of documents. A heuristic typically accepts most good documents but
# detects only some kinds of junk.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_JUNK = 0.5
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Labeller:
    """Votes when a measure reaches the ``good`` or ``junk`` threshold; abstains between them and on short texts."""

    measure: str
    good: float
    junk: float
    min_words: int = 1

    def vote(self, measures: Column) -> Column:
        scaled_value = (measures[self.measure] - self.junk) / (self.good - self.junk)
        is_too_short = measures["n_words"] < self.min_words
        return (
            F.when(is_too_short, ABSTAIN)
            .when(scaled_value >= 1, GOOD)
            .when(scaled_value <= 0, JUNK)
            .otherwise(ABSTAIN)
        )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good documents and each labeller's accuracy on good and junk documents."""

    good_share: float
    on_good: Sequence[float]
    on_junk: Sequence[float]

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and each labeller's log-likelihood ratios for good and junk votes."""
        good_accuracy = np.array(self.on_good)
        junk_accuracy = np.array(self.on_junk)
        prior_log_odds = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior_log_odds,
            np.log(good_accuracy / (1 - junk_accuracy)),
            np.log((1 - good_accuracy) / junk_accuracy),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        prior_log_odds, good_weights, junk_weights = self._log_odds()
        evidence = [
            F.when(votes[i] == GOOD, float(good_weight))
            .when(votes[i] == JUNK, float(junk_weight))
            .otherwise(0.0)
            for i, (good_weight, junk_weight) in enumerate(
                zip(good_weights, junk_weights)
            )
        ]
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior_log_odds))))

    def _improved(self, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        prior_log_odds, good_weights, junk_weights = self._log_odds()
        good_counts = counts / (
            1
            + np.exp(
                -(
                    prior_log_odds
                    + (votes == GOOD) @ good_weights
                    + (votes == JUNK) @ junk_weights
                )
            )
        )

        def smoothed_rate(count, total, prior: float):
            return (count + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)

        junk_counts = counts - good_counts
        has_voted = votes != ABSTAIN
        return LabelModel(
            float(smoothed_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)),
            smoothed_rate(
                good_counts @ (votes == GOOD), good_counts @ has_voted, _PRIOR_ON_GOOD
            ).tolist(),
            smoothed_rate(
                junk_counts @ (votes == JUNK), junk_counts @ has_voted, _PRIOR_ON_JUNK
            ).tolist(),
        )


def fit_label_model(
    votes_df: DataFrame,
    num_labellers: int,
    tolerance: float = 1e-9,
    max_iterations: int = 1000,
) -> LabelModel:
    """Fit the label model to the ``votes`` array column. Empty input returns the prior."""
    if not 0 < num_labellers <= MAX_LABELLERS:
        raise ValueError(f"Between 1 and {MAX_LABELLERS} labellers are needed.")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns]).reshape(-1, num_labellers)
    counts = np.array([row["count"] for row in patterns], float)
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        [_PRIOR_ON_GOOD] * num_labellers,
        [_PRIOR_ON_JUNK] * num_labellers,
    )
    for _ in range(max_iterations):
        previous_model = model
        model = model._improved(votes, counts)
        if np.allclose(
            [*previous_model.on_good, *previous_model.on_junk],
            [*model.on_good, *model.on_junk],
            rtol=0,
            atol=tolerance,
        ):
            break
    return model

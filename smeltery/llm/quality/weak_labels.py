"""Weak supervision: infer labels from heuristic labeling functions, without labeled data.

Each labeling function votes good (1) or bad (-1), or abstains (0). Votes are assumed conditionally
independent given the true class, with one accuracy per function. Expectation-maximization (EM)
estimates the accuracies from the agreement between overlapping votes (Dawid and Skene, 1979).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from smeltery.llm.quality.features import METRIC_NAMES

GOOD, ABSTAIN, BAD = 1, 0, -1

# The driver collects one count per vote pattern, so up to 3**_MAX_LABELLERS rows.
_MAX_LABELLERS = 12
# Smooth each accuracy estimate with pseudo-votes at the prior accuracy, which keeps it below 1.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
_TOLERANCE, _MAX_STEPS = 1e-9, 1000


def heuristic_labellers() -> dict[str, Column]:
    """Return overlapping labeling functions over the `METRIC_NAMES` columns.

    Documents with only a few words provide too little evidence and never get a bad vote.
    """
    (
        n_words,
        symbols,
        uppercase,
        plain_words,
        short_words,
        sentence_ends,
        local_repeats,
        repetition,
    ) = map(col, METRIC_NAMES)
    is_varied = repetition < 0.1
    is_long = n_words >= 40
    is_punctuated = sentence_ends.between(0.04, 0.3) & (plain_words > 0.8)

    def vote(is_bad: Column, is_good: Column) -> Column:
        return when(is_bad & (n_words >= 4), BAD).when(is_good, GOOD).otherwise(ABSTAIN)

    return {
        "symbols": vote(symbols > 0.2, (symbols < 0.02) & is_varied & (n_words > 0)),
        "plain_words": vote(plain_words < 0.5, (plain_words > 0.9) & is_varied),
        "shouting": vote(
            uppercase > 0.4,
            (uppercase < 0.05) & (plain_words > 0.8) & (local_repeats < 0.1),
        ),
        "function_words": vote(
            is_long & (short_words < 0.08), short_words.between(0.2, 0.6) & is_varied
        ),
        "sentences": vote(is_long & (sentence_ends < 0.015), is_punctuated & is_varied),
        "stutters": vote(
            local_repeats > 0.3, (local_repeats < 0.05) & (symbols < 0.1) & is_long
        ),
        "echoes": vote(repetition > 0.4, (repetition < 0.02) & (plain_words > 0.7)),
    }


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labeling function's accuracy when voting."""

    good_share: float
    accuracies: Mapping[str, float]

    def posterior(self, labeling_functions: Mapping[str, Column]) -> Column:
        """Return the probability that a document is good, given its votes."""
        weighted_votes = (
            labeling_functions[name] * float(_logit(a))
            for name, a in self.accuracies.items()
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(float(_logit(self.good_share))))))


def fit_label_model(
    metrics: DataFrame, labeling_functions: Mapping[str, Column]
) -> LabelModel:
    """Fit the accuracies to the votes on all rows with EM. Without votes they stay at the prior."""
    if len(labeling_functions) > _MAX_LABELLERS:
        raise ValueError(f"at most {_MAX_LABELLERS} labellers are supported")
    patterns = sorted(metrics.groupBy(*labeling_functions.values()).count().collect())
    table = np.array(patterns, float).reshape(-1, len(labeling_functions) + 1)
    votes, counts = table[:, :-1], table[:, -1]
    class_prior = 0.5
    accuracies = np.full(len(labeling_functions), _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (1 + np.exp(-_logit(class_prior) - votes @ _logit(accuracies)))
        n_correct = (counts * p_good) @ (votes == GOOD) + (counts * (1 - p_good)) @ (
            votes == BAD
        )
        prev_accuracies = accuracies
        accuracies = (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        class_prior = (counts @ p_good + 1) / (counts.sum() + 2)
        if abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return LabelModel(
        float(class_prior), dict(zip(labeling_functions, accuracies.tolist()))
    )


def _logit(probability):
    return np.log(probability / (1 - probability))

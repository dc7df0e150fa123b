"""Train a span classifier from vote pattern counts using data programming (Ratner et al., 2016).

The counts are sufficient statistics whose number is bounded by the labelers, not by corpus size.
"""

from dataclasses import dataclass

import numpy as np

from ludorec.llm.boosting import sigmoid
from ludorec.llm.pii.labelers import FEATURE_CARDINALITIES

# Prior on each labeler's reliability, and the strength of that prior as a pseudo-count of votes.
ASSUMED_RELIABILITY, ASSUMED_VOTES = 0.9, 50.0
# Labelers are assumed to be better than random, which also prevents label switching.
RELIABILITY_RANGE = (0.55, 0.995)
L2_PENALTY = 1.0
MAX_ITERATIONS = 200
TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression for one entity type, with the labeler reliabilities used to train it."""

    reliabilities: np.ndarray
    bias: float
    vote_weights: np.ndarray
    trait_weights: np.ndarray


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    Only agreement between labelers is informative, so patterns with a single vote are excluded.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], ASSUMED_RELIABILITY)
    for _ in range(MAX_ITERATIONS):
        pii_prob = sigmoid(_logit(prior) + votes @ _logit(reliabilities))
        n_correct = (counts * pii_prob) @ (votes > 0) + (counts * (1 - pii_prob)) @ (
            votes < 0
        )
        n_votes = counts @ np.abs(votes)
        estimate = (n_correct + ASSUMED_RELIABILITY * ASSUMED_VOTES) / (
            n_votes + ASSUMED_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities


def fit_classifier(
    votes: np.ndarray, feature_indices: np.ndarray, counts: np.ndarray, prior: float
) -> SpanClassifier:
    """Fit a classifier on labels from the weighted vote, weighting each by its confidence.

    The categorical features generalise from high-confidence spans to those on which the labelers
    abstain or disagree. The L2 penalty shrinks the weights towards the weighted vote, so an entity
    type with no training data falls back to that vote.
    """
    reliabilities = estimate_reliabilities(votes, counts, prior)
    one_hot = np.zeros((len(feature_indices), sum(FEATURE_CARDINALITIES)))
    np.put_along_axis(one_hot, feature_indices, 1, axis=1)
    features = np.column_stack([np.ones(len(votes)), votes, one_hot])
    prior_weights = np.concatenate(
        [[_logit(prior)], _logit(reliabilities), np.zeros(sum(FEATURE_CARDINALITIES))]
    )
    pii_prob = sigmoid(features @ prior_weights)
    labels = pii_prob > 0.5
    sample_weights = counts * np.abs(2 * pii_prob - 1)
    # The logistic loss has curvature at most 1/4, so each step with this Hessian bound lowers it.
    inv_hessian = np.linalg.inv(
        features.T * (sample_weights / 4) @ features
        + L2_PENALTY * np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(MAX_ITERATIONS):
        gradient = features.T @ (
            sample_weights * (sigmoid(features @ weights) - labels)
        ) + L2_PENALTY * (weights - prior_weights)
        weights = weights - inv_hessian @ gradient
    bias, vote_weights, feature_weights = np.split(weights, [1, 1 + votes.shape[1]])
    return SpanClassifier(reliabilities, bias.item(), vote_weights, feature_weights)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))

"""Weak supervision from labelers of unknown accuracy (Dawid and Skene, 1979; Ratner et al., 2016).

Spark counts the candidates for each combination of votes. These counts are sufficient for EM to
estimate labeler accuracies, and their number is bounded by the labeler count, not the data size.
The resulting soft labels train a naive Bayes classifier on hashed features of all candidates,
which generalizes the votes to candidates with similar text or context.
"""

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.operators.joins import join_skewed
from reachmill.operators.profiles import ProfileSpec
from reachmill.sources.workspace import materialize, profiled

log = logging.getLogger(__name__)

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Labelers are assumed to be better than random but never perfect.
_ACCURACY_RANGE = 0.55, 0.99
_CONVERGENCE_TOLERANCE = 1e-7
# An undecided candidate adds this weight to both classes, so a feature provides little evidence
# when the labelers abstain on most candidates that have it.
_UNCERTAINTY_MARGIN = 0.1
# Features are correlated rather than independent, so their evidence is discounted by this factor.
_FEATURE_WEIGHT = 0.5


def classify(
    candidates: DataFrame, key_cols: Sequence[str], labeler_cols: Sequence[str]
) -> DataFrame:
    """Replace ``features`` with the ``probability`` that each candidate is a true positive.

    ``candidates`` should be materialized. Each labeler column holds 1 (positive), -1 (negative) or
    0 (abstain). ``features`` is a non-empty array of hashes, and ``key_cols`` uniquely identify a
    candidate. A candidate's odds are its vote odds times the leave-one-out odds of its features.
    """
    labelled_df = candidates.withColumn(
        "log_odds", _log_odds_of_votes(candidates, labeler_cols)
    )
    soft_label = F.tanh(F.col("log_odds") / 2)
    class_weights = {
        "real": F.greatest(soft_label, F.lit(0))
        + _UNCERTAINTY_MARGIN * (1 - F.abs(soft_label)),
        "unreal": F.greatest(-soft_label, F.lit(0))
        + _UNCERTAINTY_MARGIN * (1 - F.abs(soft_label)),
    }
    exploded_df = labelled_df.withColumns(class_weights).selectExpr(
        *key_cols, *class_weights, "explode(features) AS feature"
    )
    features = profiled(exploded_df, ProfileSpec(keys=["feature"]))
    totals_df = features.rows.groupBy("feature").agg(
        *(F.sum(c).alias(f"all_{c}") for c in class_weights)
    )
    evidence_df = (
        join_skewed(
            features.rows,
            materialize(totals_df),
            "feature",
            hot=features.hot("feature"),
            by=key_cols,
        )
        .groupBy(*key_cols)
        .agg(
            F.expr(
                "sum(ln((1 + all_real - real) / (1 + all_unreal - unreal))) AS evidence"
            )
        )
    )
    odds_against = F.exp(-F.col("log_odds") - _FEATURE_WEIGHT * F.col("evidence"))
    scored_df = labelled_df.join(evidence_df, list(key_cols)).withColumn(
        "probability", 1 / (1 + odds_against)
    )
    return scored_df.drop("features", "log_odds", "evidence")


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and each vote combination's positive-class posterior with EM."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    while True:
        posteriors = (
            1 + np.tanh(votes @ np.log(accuracies / (1 - accuracies)) / 2)
        ) / 2
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies, prev_accuracies = estimates.clip(*_ACCURACY_RANGE), accuracies
        if np.abs(accuracies - prev_accuracies).max() < _CONVERGENCE_TOLERANCE:
            return accuracies, posteriors


def _log_odds_of_votes(candidates: DataFrame, labeler_cols: Sequence[str]) -> Column:
    vote_counts = np.array(
        sorted(candidates.groupBy(*labeler_cols).count().collect()), float
    )
    vote_counts = vote_counts.reshape(-1, len(labeler_cols) + 1)
    accuracies = dict(
        zip(
            labeler_cols,
            estimate_accuracies(vote_counts[:, :-1], vote_counts[:, -1])[0].tolist(),
        )
    )
    log.info("estimated accuracies: %s", accuracies)
    return sum(
        F.col(name) * math.log(accuracy / (1 - accuracy))
        for name, accuracy in accuracies.items()
    )

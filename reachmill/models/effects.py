"""Estimate the effect of content age on click-through rate."""

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.rows import create_small_dataframe
from reachmill.period import MonthLike
from reachmill.plans import reports
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike

MAX_AGE_MONTHS = 12

_EFFECT_SCHEMA = """
    channel_name string, observations bigint, clicked bigint, intercept double, slope double"""


def content_age_effect(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a per-channel logistic regression of the month's clicks on content age in months.

    ``odds_ratio`` is the factor by which each month of age changes the odds of a click. Ages are
    clamped to 0-12. The coefficients are null when they cannot be estimated from the data.
    """
    plan = MonthPlan(spark, source, month, settings)
    age = F.least(F.greatest(reports.content_age(), F.lit(0)), F.lit(MAX_AGE_MONTHS))
    agg_exprs = [F.expr("sum(fact_rows) AS fact_rows"), F.expr("sum(clicks) AS clicks")]
    # Row and click counts per age are sufficient statistics: at most 13 rows per channel.
    counts_df = (
        plan.reported_exposure.groupBy("campaign_id")
        .agg(*agg_exprs)
        .join(plan.reported_campaigns, "campaign_id")
        .groupBy("channel_name", age.alias("age"))
        .agg(*agg_exprs)
    )
    results = []
    for channel, rows in groupby(
        sorted(counts_df.collect()), key=lambda row: row.channel_name
    ):
        ages, trials, clicks = np.array([row[1:] for row in rows]).T
        coefs = fit_logistic(ages, trials, clicks) or (None, None)
        results.append((channel, int(trials.sum()), int(clicks.sum()), *coefs))
    return create_small_dataframe(spark, results, _EFFECT_SCHEMA).withColumn(
        "odds_ratio", F.exp("slope")
    )


def fit_logistic(
    x: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[float, float] | None:
    """Return the maximum likelihood intercept and slope, or None if x separates the outcomes."""
    x_pos = x[successes > 0]
    x_neg = x[successes < trials]
    if not (
        x_pos.size
        and x_neg.size
        and x_pos.max() > x_neg.min()
        and x_neg.max() > x_pos.min()
    ):
        return None
    design = np.column_stack([np.ones(len(x)), x])

    def log_likelihood(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return successes @ logits - trials @ np.logaddexp(0, logits)

    coefs = np.zeros(2)
    for _ in range(200):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        fisher_info = design.T @ (design * (trials * probs * (1 - probs))[:, None])
        step = np.linalg.solve(fisher_info, design.T @ (successes - trials * probs))
        # Use step halving because Newton's method can overshoot far from the optimum.
        while np.abs(step).max() > 1e-3 and log_likelihood(
            coefs + step
        ) < log_likelihood(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-12:
            break
    return float(coefs[0]), float(coefs[1])

"""Fit the risk score weights to observed readmissions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, greatest, lit, log1p

from chartmill.operators.tables import literal_table
from chartmill.rules import DETAIL, RuleSet
from chartmill.sources.extracts import Extracts
from chartmill.sources.scratch import checkpoint
from chartmill.utilization.admissions import admission_outcomes

_MAX_STEPS = 100
_STEP_TOLERANCE = 1e-8
_MAX_CONDITION_NUMBER = 1e12


def fit_logistic(
    counts_df: DataFrame, features: Sequence[Column]
) -> list[float] | None:
    """Return the maximum-likelihood intercept and weights, or None if no unique finite fit exists.

    ``counts_df`` holds the ``positives`` and ``negatives`` per feature combination. Each Newton
    step is one Spark aggregation. MLlib's solver would return coefficients even under collinearity
    or perfect separation; this solver detects both from the Hessian.
    """
    terms = [lit(1.0), *features]
    weights = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = math.inf
    for _ in range(_MAX_STEPS):
        loss, gradient, hessian = _likelihood_terms(counts_df, terms, weights + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        # A total loss below ln 2 means every example is classified correctly (perfect separation).
        if loss < math.log(2) or np.linalg.cond(hessian) > _MAX_CONDITION_NUMBER:
            return None
        weights, best_loss = weights + step, loss
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return (weights + step).tolist()
    return None


def _likelihood_terms(
    counts_df: DataFrame, terms: Sequence[Column], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss (negative log-likelihood), log-likelihood gradient and loss Hessian."""
    log_odds = col("log_odds")
    positives = col("positives")
    negatives = col("negatives")
    p_negative = exp(-_softplus(log_odds))
    p_positive = exp(-_softplus(-log_odds))
    scored = counts_df.withColumn(
        "log_odds", sum(t * w for t, w in zip(terms, weights.tolist()))
    )
    scored = scored.withColumns(
        {
            "residual": positives * p_negative - negatives * p_positive,
            "spread": (positives + negatives) * p_positive * p_negative,
        }
    )
    loss, gradient, hessian = scored.agg(
        F.sum(positives * _softplus(-log_odds) + negatives * _softplus(log_odds)),
        array(*(F.sum(col("residual") * t) for t in terms)),
        array(*(array(*(F.sum(col("spread") * t * u) for u in terms)) for t in terms)),
    ).first()
    return loss or 0.0, np.array(gradient), np.array(hessian)


def _softplus(x: Column) -> Column:
    """Compute ln(1 + e^x) without overflow."""
    return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))


def risk_weight_fit(
    spark: SparkSession, data_dir: str, *, rules: RuleSet = DETAIL
) -> DataFrame:
    """Estimate the effect of chronic and acute encounters on the log-odds of 30-day readmission.

    The features are ln(1 + count) of each encounter type up to the admission. The weights are null
    if no unique finite fit exists.
    """
    counts_df = checkpoint(
        admission_outcomes(Extracts(spark, data_dir), rules)
        .groupBy("chronic_count", "acute_count")
        .agg(
            count_if(col("readmitted") == 1).alias("positives"),
            count_if(col("readmitted") == 0).alias("negatives"),
        )
    )
    weights = (
        fit_logistic(counts_df, [log1p("chronic_count"), log1p("acute_count")])
        or [None] * 3
    )
    positives, negatives = (
        counts_df.agg(F.sum("positives"), F.sum("negatives")).fillna(0).first()
    )
    return literal_table(
        spark,
        [
            (term, weight, positives + negatives, positives)
            for term, weight in zip(("intercept", "chronic", "acute"), weights)
        ],
        "term string, weight double, admissions bigint, readmissions bigint",
    )

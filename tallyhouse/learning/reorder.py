"""Reorder propensity model based on the review score, delivery time and lateness of a buyer's first order."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit, log1p

from tallyhouse.plans import facts
from tallyhouse.sources.scratch import checkpoint

FEATURES = ("review_score", "delivery_time_days", "was_late")


def build_first_order_features(buyer_orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Return features and the ``reordered`` label for buyers whose first order was delivered, dated and reviewed."""
    return (
        facts.with_review_score(
            facts.dated_deliveries(facts.opening_orders(buyer_orders)), scores
        )
        .filter(col("review_score").isNotNull())
        .withColumn("was_late", 1 - col("on_time_flag"))
        .select("customer_unique_id", "reordered", *FEATURES)
    )


def fit_logistic(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    penalty: float = 1.0,
    max_steps: int = 200,
) -> dict[str, float]:
    """Fit an L2-regularised logistic regression and return the ``intercept`` and feature coefficients.

    Minimises the summed log loss plus ``penalty / 2`` times the sum of squared feature coefficients. Returns an empty
    dict unless both classes are present. Rows are pre-aggregated by feature values, which leaves few groups when the
    features are integers. Each Newton iteration is then one aggregation over the counts, and a few iterations reach
    machine precision.
    """
    counts = checkpoint(
        df.groupBy(*features).agg(
            count("*").alias("rows"), count_if(label_col).alias("positives")
        )
    )
    row_count, positive_count = counts.agg(F.sum("rows"), F.sum("positives")).first()
    if not row_count or positive_count in (0, row_count):
        return {}

    names = ["intercept", *features]
    ridge = penalty * np.diag([0.0] + [1.0] * len(features))
    weights = np.append(
        np.log(positive_count / (row_count - positive_count)), np.zeros(len(features))
    )
    best_loss = np.inf
    step = np.zeros(len(names))
    for _ in range(max_steps):
        trial_weights = weights + step
        loss, gradient, hessian = _log_loss(
            counts, dict(zip(names, trial_weights.tolist()))
        )
        loss += trial_weights @ ridge @ trial_weights / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        # Convergence is quadratic near the optimum, so the step after this one would be negligible.
        if np.abs(step).max() < 1e-7:
            return dict(zip(names, np.round(weights + step, 12).tolist()))
    raise RuntimeError(f"The logistic fit did not converge within {max_steps} steps.")


def probability(coefficients: Mapping[str, float]) -> Column:
    """Return the predicted probability of the positive class, or null if ``coefficients`` is empty."""
    return (
        1 / (1 + exp(-_log_odds(coefficients)))
        if coefficients
        else lit(None).cast("double")
    )


def _feature_column(name: str) -> Column:
    return lit(1.0) if name == "intercept" else col(name).cast("double")


def _log_odds(coefficients: Mapping[str, float]) -> Column:
    return sum(_feature_column(name) * value for name, value in coefficients.items())


def _log_loss(
    counts: DataFrame, coefficients: Mapping[str, float]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the unregularised log loss, its gradient and its Hessian."""
    scored = counts.withColumns(
        {"log_odds": _log_odds(coefficients), "chance": probability(coefficients)}
    )
    row_count, positive_count, log_odds, prob = map(
        col, ("rows", "positives", "log_odds", "chance")
    )
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    error = row_count * prob - positive_count
    variance = row_count * prob * (1 - prob)
    terms = [_feature_column(name) for name in coefficients]
    loss, gradient, hessian = scored.agg(
        F.sum(row_count * softplus - positive_count * log_odds),
        array(*(F.sum(error * a) for a in terms)),
        array(*(array(*(F.sum(variance * a * b) for b in terms)) for a in terms)),
    ).first()
    return loss, np.array(gradient), np.array(hessian)

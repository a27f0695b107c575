"""Logistic regression that is fitted by Spark ML and applied as a plain column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

L2_PENALTY = 0.001

# Convergence tolerance for the gradient or the improvement per iteration, relative to the loss.
TOLERANCE = 1e-4
_UNLIMITED_ITERATIONS = 2**31 - 1

# Non-deterministic aggregation order causes floating-point noise in the fit. Rounding makes runs reproducible.
ROUNDING_DECIMALS = 5

# Replaces the infinite intercept that results when all examples have the same label.
SATURATED_LOG_ODDS = 10.0


@dataclass(frozen=True)
class LogisticModel:
    """Model with weights keyed by feature column. With no weights and a zero intercept, it always predicts 0.5."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def probability(self) -> Column:
        terms = [
            f"{self.intercept}D",
            *(f"{weight}D * {name}" for name, weight in self.weights.items()),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LogisticModel:
    """Fit a model to convergence that predicts the boolean ``label`` from non-null numeric feature columns."""
    if examples.isEmpty():
        return LogisticModel({})
    training_df = examples.select(
        array_to_vector(F.array(*features)), label.cast("double")
    ).toDF("features", "label")
    estimator = LogisticRegression(
        family="binomial",
        regParam=L2_PENALTY,
        tol=TOLERANCE,
        maxIter=_UNLIMITED_ITERATIONS,
    )
    model = estimator.fit(training_df)
    *previous_losses, loss = model.summary.objectiveHistory
    # Check convergence, since the optimiser also stops silently when its line search fails.
    if (
        previous_losses
        and not previous_losses[-1] - loss <= math.sqrt(TOLERANCE) * loss
    ):
        raise ArithmeticError(
            f"The fit stopped while its loss was still falling, from {previous_losses[-1]} to {loss}."
        )
    if math.isinf(model.intercept):
        return LogisticModel({}, math.copysign(SATURATED_LOG_ODDS, model.intercept))
    weights = (
        round(float(weight), ROUNDING_DECIMALS)
        for weight in model.coefficients.toArray()
    )
    return LogisticModel(
        dict(zip(features, weights, strict=True)),
        round(model.intercept, ROUNDING_DECIMALS),
    )

"""Logistic regression that returns the fitted model as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.scratch import materialize

# L2 penalty expressed in trials: enough to regularize small datasets, negligible on large ones.
L2_PENALTY_TRIALS = 5.0

# Coefficients are rounded to this many decimals to hide nondeterminism from task summation order.
COEFFICIENT_DECIMALS = 6


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def smoothed_rate(
    successes: Column, trials: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the success rate, smoothed toward ``prior`` with ``prior_weight`` pseudo-trials."""
    return (successes + prior_weight * prior) / (trials + prior_weight)


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], successes: Column, trials: Column
) -> Column:
    """Fit a logistic regression and return the success probability as an expression of ``features``.

    An example may represent multiple trials. Unless both classes are present, no model is fitted
    and the Laplace-smoothed overall rate is returned.
    """
    features = [feature.cast("double") for feature in features]
    training_df = materialize(
        examples.filter(trials > 0).select(
            array_to_vector(F.array(features)).alias("features"),
            successes.alias("successes"),
            trials.alias("trials"),
        )
    )
    n_successes, n_trials = training_df.agg(total("successes"), total("trials")).first()
    if n_successes in (0, n_trials):
        return F.lit((n_successes + 1) / (n_trials + 2))
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trials",
        regParam=L2_PENALTY_TRIALS / n_trials,
        tol=1e-4,
    ).fit(training_df.withColumn("label", F.col("successes") / F.col("trials")))
    coefficients = [model.intercept, *model.coefficients]
    intercept, *slopes = (
        round(float(value), COEFFICIENT_DECIMALS) for value in coefficients
    )
    return sigmoid(
        intercept + sum(slope * feature for slope, feature in zip(slopes, features))
    )

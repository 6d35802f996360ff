"""Ridge regressions fitted with Spark ML and evaluated as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.session import materialize_counting

# Coefficients are rounded because their last digits depend on task completion order.
_COEFFICIENT_DECIMALS = 6


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def value(self, features: Mapping[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Convert the linear score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value(features)))


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    ridge: float,
    weight: Column | int = 1,
) -> LinearScore:
    """Fit a logistic regression for `label`, or return a zero model unless both classes are present.

    Rows with identical features and label are first aggregated into one weighted example, so with
    low-cardinality features the cost of a solver iteration is independent of the row count.
    """
    examples = df.groupBy(
        _assemble_features(features), label.cast("double").alias("label")
    )
    examples = examples.agg(F.sum(F.lit(weight)).alias("weight"))
    examples, positive_count, negative_count = materialize_counting(
        examples, "label = 1", "label = 0"
    )
    if not (positive_count and negative_count):
        return LinearScore(0.0, {})
    return _fit(
        LogisticRegression(regParam=ridge, tol=1e-4, weightCol="weight"),
        examples,
        features,
    )


def fit_linear(
    df: DataFrame, features: Mapping[str, Column], label: Column, ridge: float
) -> LinearScore:
    """Fit a linear regression for `label`, predicting 0 for empty input. `ridge` is independent of the label's scale."""
    examples = df.select(
        _assemble_features(features), label.cast("double").alias("label")
    )
    mean, stddev = examples.agg(F.avg("label"), F.stddev_pop("label")).first()
    if not stddev:
        return LinearScore(mean or 0.0, {})
    return _fit(
        LinearRegression(regParam=ridge * stddev, solver="normal"), examples, features
    )


def _assemble_features(features: Mapping[str, Column]) -> Column:
    return F.array(*(feature.cast("double") for feature in features.values())).alias(
        "features"
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Mapping[str, Column],
) -> LinearScore:
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    coefficients = (model.intercept, *model.coefficients)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DECIMALS) for value in coefficients
    )
    return LinearScore(intercept, dict(zip(features, weights)))

"""Logistic regression with distributed training and scoring via a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    lit,
    stddev_pop,
    zeroifnull,
)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on mean-centred features; the intercept is the log odds at the means."""

    intercept: float
    weights: Mapping[str, float]
    means: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability of class 1. Never null, as missing features are mean-imputed."""
        terms = (
            weight * _centre_feature(name, self.means[name])
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float = 1e-3
) -> LogisticModel:
    """Fit an L2-regularised logistic regression on all rows with a non-null 0/1 ``label_col``.

    Iteratively reweighted least squares needs only a few passes, each of which aggregates the data
    into one small matrix. If either class is absent or all features are constant, the result is an
    intercept-only model that predicts the smoothed base rate.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    summary = labelled_df.agg(
        count_if(col(label_col) == 1).alias("ones"),
        count_if(col(label_col) == 0).alias("zeros"),
        array(*map(avg, feature_cols)).alias("means"),
        array(*map(stddev_pop, feature_cols)).alias("spreads"),
    ).first()
    means = dict(zip(feature_cols, summary.means))
    stddevs = {
        name: std
        for name, std in zip(feature_cols, summary.spreads)
        if std and std > 1e-9
    }
    if not (summary.ones and summary.zeros and stddevs):
        return LogisticModel(math.log((summary.ones + 1) / (summary.zeros + 1)), {}, {})

    standardised = array(
        *(_centre_feature(name, means[name]) / std for name, std in stddevs.items())
    )
    training_df = labelled_df.select(
        array_to_vector(standardised).alias("features"), col(label_col).alias("label")
    ).persist()
    try:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-3
        ).fit(training_df)
    finally:
        training_df.unpersist()
    weights = {
        name: float(w) / std
        for (name, std), w in zip(stddevs.items(), model.coefficients)
    }
    return LogisticModel(model.intercept, weights, means)


def _centre_feature(name: str, mean: float) -> Column:
    return zeroifnull(col(name) - mean)

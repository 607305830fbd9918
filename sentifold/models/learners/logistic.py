"""Logistic regression with an L2 penalty of 0.5 * ||w||^2.

There are only a few features, so Newton's method converges to the exact minimum in a few steps. Each step
computes the loss, gradient and Hessian for all folds in a single aggregation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from sentifold.functions.scores import sum_terms, log_loss_from_logits, sigmoid
from sentifold.models.learners.base import get_fold_parameters
from sentifold.models.learners.newton import (
    ObjectiveEvaluation,
    minimize,
    add_l2_penalty,
)
from sentifold.operators.folds import explode_training_folds, count_training_classes
from sentifold.settings import FOLDS

TOLERANCE = 1e-6


def _margin(coefficients: Mapping[int, np.ndarray], features: Sequence[str]) -> Column:
    fold_coefs = get_fold_parameters(coefficients)
    return fold_coefs[0] + sum_terms(
        [fold_coefs[index] * col(name) for index, name in enumerate(features, start=1)]
    )


def _loss_and_derivatives(features: Sequence[str]) -> list[Column]:
    """Build the loss, gradient and flattened Hessian aggregates from ``margin`` and its probability ``p``."""
    inputs = ["1", *features]
    gradient = [f"sum((p - sentiment) * {x})" for x in inputs]
    hessian = [f"sum(p * (1 - p) * ({x} * {y}))" for x in inputs for y in inputs]
    loss = F.sum(log_loss_from_logits(col("margin"), col("sentiment")))
    return [loss, array(*map(expr, gradient)), array(*map(expr, hessian))]


@dataclass(frozen=True)
class Logistic:
    """Logistic regression model with an intercept and weights per fold."""

    threshold: ClassVar[float] = 0.5
    features: Sequence[str]
    coefficients: Mapping[int, np.ndarray]

    @classmethod
    def fit(cls, matrix: DataFrame, features: Sequence[str]) -> "Logistic":
        """Fit every fold whose training set contains both classes."""
        n_coefs = len(features) + 1
        agg_exprs = _loss_and_derivatives(features)
        train_df = explode_training_folds(matrix)
        probability = sigmoid(col("margin"))

        def evaluate(trials: dict[int, np.ndarray]) -> dict[int, ObjectiveEvaluation]:
            rows = train_df.filter(col("fold").isin(*trials)).withColumn(
                "margin", _margin(trials, features)
            )
            totals = (
                rows.withColumn("p", probability)
                .groupBy("fold")
                .agg(*agg_exprs)
                .collect()
            )
            return {
                fold: add_l2_penalty(
                    ObjectiveEvaluation(
                        loss,
                        np.array(gradient),
                        np.reshape(hessian, (n_coefs, n_coefs)),
                    ),
                    trials[fold],
                )
                for fold, loss, gradient, hessian in totals
            }

        class_counts = zip(FOLDS, *count_training_classes(matrix))
        initial_coefs = {
            fold: np.zeros(n_coefs)
            for fold, n_negative, n_positive in class_counts
            if n_negative and n_positive
        }
        return cls(features, minimize(evaluate, initial_coefs, TOLERANCE))

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1 as ``output_col``, or null if the fold's training set lacked a class."""
        return rows.withColumn(
            output_col, sigmoid(_margin(self.coefficients, self.features))
        )

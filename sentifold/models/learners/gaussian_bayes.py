"""Gaussian naive Bayes, fitted with a single aggregation of counts, means and variances per fold and class."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, var_pop

from sentifold.functions.scores import sum_terms
from sentifold.models.learners.base import get_fold_parameters
from sentifold.operators.folds import explode_training_folds
from sentifold.settings import FOLDS

# Variance smoothing: this fraction of the largest feature variance over both classes is added to every variance.
VARIANCE_FLOOR = 1e-9


@dataclass(frozen=True)
class GaussianBayes:
    """One Gaussian naive Bayes model per fold.

    ``classes[label][fold]`` holds ``[log(prior * normalizing factor), *means, *variances]``.
    """

    threshold: ClassVar[float] = 0.0
    features: Sequence[str]
    classes: tuple[dict[int, list[float]], dict[int, list[float]]]

    @classmethod
    def fit(cls, matrix: DataFrame, features: Sequence[str]) -> "GaussianBayes":
        """Fit every fold whose training data has both classes and at least one non-constant feature."""
        groups = explode_training_folds(matrix).groupBy("fold", "sentiment")
        moments = groups.agg(
            count("*"), array(*map(avg, features)), array(*map(var_pop, features))
        )
        class_stats = {
            (fold, label): values for fold, label, *values in moments.collect()
        }
        class_params = ({}, {})
        for fold in FOLDS:
            if (fold, 0) not in class_stats or (fold, 1) not in class_stats:
                continue
            counts, means, variances = map(
                np.array, zip(class_stats[fold, 0], class_stats[fold, 1])
            )
            priors = counts / counts.sum()
            # Law of total variance: mean within-class variance plus between-class variance.
            total_variances = (
                priors @ variances + priors.prod() * (means[1] - means[0]) ** 2
            )
            variances = variances + VARIANCE_FLOOR * total_variances.max()
            if variances.min() > 0:
                for label in (0, 1):
                    constant = (
                        math.log(priors[label]) - np.log(variances[label]).sum() / 2
                    )
                    class_params[label][fold] = [
                        constant,
                        *means[label],
                        *variances[label],
                    ]
        return cls(features, class_params)

    def _log_density(self, label: int) -> Column:
        params = get_fold_parameters(self.classes[label])
        terms = []
        for index, feature in enumerate(self.features, start=1):
            deviation = col(feature) - params[index]
            variance = params[index + len(self.features)]
            terms.append(deviation * deviation / (2 * variance))
        return params[0] - sum_terms(terms)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log-odds of class 1 as ``output_col``, or null for a fold without a model."""
        return df.withColumn(output_col, self._log_density(1) - self._log_density(0))

"""Shared interface and helpers for the meta-learners."""

from collections.abc import Mapping, Sequence
from typing import ClassVar, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, zeroifnull

from sentifold.functions.literals import lookup_by_index
from sentifold.functions.scores import binarize
from sentifold.settings import FOLDS


class Learner(Protocol):
    """A meta-learner with one model per fold. A score strictly above ``threshold`` predicts class 1."""

    threshold: ClassVar[float]

    @classmethod
    def fit(cls, matrix: DataFrame, features: Sequence[str]) -> Self:
        """Fit each fold on the other folds' rows of a materialized matrix (review_id, fold, sentiment, features...)."""

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add scores as ``output_col`` to any DataFrame with the features, using the model for each row's ``fold``."""


def predict_class(learner: Learner, score_col: str) -> Column:
    """Convert a learner's score to a class label, defaulting to 0 for a fold without a model."""
    return zeroifnull(binarize(col(score_col), learner.threshold))


def get_fold_parameters(parameters: Mapping[int, Sequence[float]]) -> Column:
    """Return the parameter array for each row's ``fold``, or null for a fold without a model."""
    arrays = [
        list(map(float, parameters[fold])) if fold in parameters else None
        for fold in FOLDS
    ]
    return lookup_by_index(arrays, "fold", "array<double>")

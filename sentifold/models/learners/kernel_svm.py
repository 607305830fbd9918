"""A soft-margin support vector classifier with C = 1 and an approximate RBF kernel.

The kernel is approximated from a few well-spread training rows (the Nystroem method), so the classifier is linear
in that many components, regardless of the feature count. A smoothed hinge loss is minimized over all rows with
Newton's method, using one pass per step for all folds. The centres and initial coefficients come from a sample.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, count, explode, var_pop
from pyspark.sql.types import DoubleType

from sentifold.models.learners.newton import (
    ObjectiveEvaluation,
    minimize,
    add_l2_penalty,
)
from sentifold.operators.folds import explode_training_folds
from sentifold.operators.sampling import bounded_sample
from sentifold.settings import N_FOLDS, TRAINING_SEED

N_CENTRES = 32
SAMPLE_ROWS = 5000
HINGE_SMOOTHING = (1.0, 0.3, 0.1)
TOLERANCE = 0.01
MIN_GAIN = 1e-3


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(centres.shape[1])
    )


@dataclass(frozen=True)
class Basis:
    """The Nystroem basis for one fold. After ``whitening``, the kernel norm penalty is a plain L2 penalty."""

    gamma: float
    centres: np.ndarray
    whitening: np.ndarray

    @classmethod
    def spanning(cls, points: np.ndarray, gamma: float) -> "Basis":
        """Build a basis, selecting its centres by farthest-point sampling."""
        centres = []
        min_sq_distances = np.full(len(points), np.inf)
        while len(centres) < N_CENTRES and min_sq_distances.max() > 0:
            centres.append(points[min_sq_distances.argmax()])
            min_sq_distances = np.minimum(
                min_sq_distances, ((points - centres[-1]) ** 2).sum(axis=1)
            )
        centre_matrix = np.array(centres)
        eigvals, eigvecs = np.linalg.eigh(
            np.exp(-gamma * _squared_distances(centre_matrix, centre_matrix))
        )
        return cls(
            gamma,
            centre_matrix,
            eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8]),
        )

    def kernel(self, points: np.ndarray) -> np.ndarray:
        """Compute the RBF kernel matrix between the points and the centres."""
        return np.exp(-self.gamma * _squared_distances(points, self.centres))

    def inputs(self, points: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept column followed by the whitened kernel features."""
        return np.column_stack(
            [np.ones(len(points)), self.kernel(points) @ self.whitening]
        )


def _get_training_data(
    rows: pa.Table | pa.RecordBatch, fold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract a fold's training features and -1/+1 labels from (fold, sentiment, features...) rows."""
    folds, labels, *features = (column.to_numpy() for column in rows.columns)
    return np.column_stack(features)[folds != fold], 2.0 * labels[folds != fold] - 1


def _smoothed_hinge_loss(
    inputs: np.ndarray, labels: np.ndarray, coefficients: np.ndarray, smoothing: float
) -> ObjectiveEvaluation:
    """Evaluate the hinge loss and its derivatives, smoothed quadratically over a width of ``smoothing``."""
    slack = 1 - labels * (inputs @ coefficients)
    slope = np.clip(slack / smoothing, 0, 1)
    quadratic_inputs = inputs[(slope > 0) & (slope < 1)]
    return ObjectiveEvaluation(
        slope @ (slack - slope * smoothing / 2),
        -(slope * labels) @ inputs,
        quadratic_inputs.T @ quadratic_inputs / smoothing,
    )


def _objective(
    loss: ObjectiveEvaluation, coefficients: np.ndarray
) -> ObjectiveEvaluation:
    # Damp the Hessian, because the intercept has zero curvature when no row is near the margin.
    return add_l2_penalty(
        loss._replace(hessian=loss.hessian + 1e-3 * np.eye(len(coefficients))),
        coefficients,
    )


def _starting_point(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit warm-start coefficients on a sample, progressively reducing the hinge smoothing."""

    def evaluate(
        smoothing: float, trials: dict[int, np.ndarray]
    ) -> dict[int, ObjectiveEvaluation]:
        return {
            0: _objective(
                _smoothed_hinge_loss(inputs, labels, trials[0], smoothing), trials[0]
            )
        }

    coefficients = np.zeros(inputs.shape[1])
    for smoothing in HINGE_SMOOTHING:
        coefficients = minimize(
            partial(evaluate, smoothing), {0: coefficients}, TOLERANCE
        )[0]
    return coefficients


def _evaluate(
    rows: DataFrame, bases: Mapping[int, Basis], trials: dict[int, np.ndarray]
) -> dict[int, ObjectiveEvaluation]:
    """Evaluate each fold's objective on its full training set."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for fold, coefficients in trials.items():
                points, labels = _get_training_data(batch, fold)
                value, gradient, hessian = _smoothed_hinge_loss(
                    bases[fold].inputs(points),
                    labels,
                    coefficients,
                    HINGE_SMOOTHING[-1],
                )
                totals[fold] = totals.get(fold, 0) + np.hstack(
                    [value, gradient, hessian.ravel()]
                )
        for fold, total in totals.items():
            yield pa.record_batch(
                {
                    "fold": np.full(len(total), fold),
                    "place": np.arange(len(total)),
                    "part": total,
                }
            )

    partial_sums = rows.mapInArrow(
        aggregate_partition, "fold long, place long, part double"
    )
    sums = (
        partial_sums.groupBy("fold", "place")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    evaluations = {}
    for fold, coefficients in trials.items():
        n_coefs, total = (
            len(coefficients),
            sums["total"].to_numpy()[sums["fold"].to_numpy() == fold],
        )
        (value,), gradient, hessian = np.split(total, [1, 1 + n_coefs])
        evaluations[fold] = _objective(
            ObjectiveEvaluation(value, gradient, hessian.reshape(n_coefs, n_coefs)),
            coefficients,
        )
    return evaluations


@dataclass(frozen=True)
class KernelSvm:
    """Kernel SVM with a basis and coefficients per fold. Folds trained on a single class use a constant margin."""

    threshold: ClassVar[float] = 0.0
    features: Sequence[str]
    bases: Mapping[int, Basis]
    coefficients: Mapping[int, np.ndarray]
    constants: Mapping[int, float]

    @classmethod
    def fit(cls, matrix: DataFrame, features: Sequence[str]) -> "KernelSvm":
        """Fit all folds, with gamma = 1 / (n_features * variance of all feature values)."""
        feature_values = explode_training_folds(matrix).select(
            "fold", "sentiment", explode(array(*features)).alias("value")
        )
        fold_stats = (
            feature_values.groupBy("fold")
            .agg(count("*"), avg("sentiment"), var_pop("value"))
            .collect()
        )
        n_rows = sum(stats[1] for stats in fold_stats) // len(features) // (N_FOLDS - 1)
        columns = ["fold", "sentiment", *features]
        sample_df = bounded_sample(
            matrix, SAMPLE_ROWS, TRAINING_SEED, "review_id", n_rows=n_rows
        )
        sample = sample_df.select(columns).toArrow()

        bases, initial_coefs, constants = {}, {}, {}
        for fold, _, positive_rate, variance in fold_stats:
            points, labels = _get_training_data(sample, fold)
            if positive_rate in (0, 1):
                constants[fold] = 2 * positive_rate - 1
                continue
            # Round to float32 for reproducibility: the low-order bits depend on Spark's summation order.
            bases[fold] = Basis.spanning(
                points, float(np.float32(1 / (len(features) * (variance or 1))))
            )
            initial_coefs[fold] = _starting_point(bases[fold].inputs(points), labels)
        solutions = minimize(
            partial(_evaluate, matrix.select(columns), bases),
            initial_coefs,
            TOLERANCE,
            MIN_GAIN,
        )
        return cls(
            features,
            bases,
            {fold: solution.round(6) for fold, solution in solutions.items()},
            constants,
        )

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the decision value as ``output_col``. Folds without training rows score 0."""

        def compute_margins(fold_array: pa.Array, feature_array: pa.Array) -> pa.Array:
            folds = fold_array.to_numpy()
            points = feature_array.flatten().to_numpy().reshape(-1, len(self.features))
            margins = np.zeros(len(points))
            for fold, constant in self.constants.items():
                margins[folds == fold] = constant
            for fold, basis in self.bases.items():
                intercept = self.coefficients[fold][0]
                weights = basis.whitening @ self.coefficients[fold][1:]
                margins[folds == fold] = intercept + (
                    basis.kernel(points[folds == fold]) * weights
                ).sum(axis=1)
            return pa.array(margins)

        return rows.withColumn(
            output_col,
            arrow_udf(compute_margins, DoubleType())("fold", array(*self.features)),
        )

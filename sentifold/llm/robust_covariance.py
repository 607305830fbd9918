"""Compute robust distances using the minimum covariance determinant (MCD), for many cohorts of any size at once.

The MCD estimate is the mean and covariance of the fixed-size subset of a cohort with the smallest covariance
determinant, so the remaining points may be arbitrary outliers. Fitting follows FAST-MCD (Rousseeuw and Van Driessen):
many random initializations are tried on one block of the cohort, and the best is refined on the whole cohort by
concentration steps (C-steps), each of which refits on the points nearest under the current fit. In each step, every
block sums its moments by distance bin (the ``ring`` column), and the bins are merged in order of increasing distance.
This avoids sorting a cohort or loading it into a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from sentifold.functions.draws import random_int
from sentifold.llm import arrays
from sentifold.llm.frames import skew_aware_join, materialize_table
from sentifold.runtime import materialize, releasing

POINTS_PER_BLOCK = 1500
N_STARTS = 20
DISTANCE_BINS_PER_DOUBLING = 32
MAX_STEPS = 200
TOLERANCE = 1e-3

_FIT_SCHEMA = "cohort long, moments array<double>, log_determinant double"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty cube-root transformation."""
    return dof * _cube_root_distribution(dof).inv_cdf(probability) ** 3


def _cube_root_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _pairwise_products(points: np.ndarray) -> np.ndarray:
    """Return the distinct pairwise products of (1, *point) for each point. Summing over points gives the *moments*."""
    augmented = np.column_stack([np.ones(len(points)), points])
    rows, columns = np.triu_indices(augmented.shape[1])
    return augmented[:, rows] * augmented[:, columns]


@dataclass(frozen=True)
class RobustCovariance:
    """An MCD estimator fitted on a ``support`` fraction of each cohort.

    ``least_deviations`` are minimum standard deviations, whose squares are added to the covariance diagonal. They keep
    it invertible when a feature is constant within the support, and set the scale of a meaningful difference.
    """

    least_deviations: tuple[float, ...]
    support: float = 0.6

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.least_deviations)

    def estimate(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate mean and covariance from the support's moments, with a consistency correction for normal data."""
        matrix = np.zeros((self.width + 1, self.width + 1))
        matrix[np.triu_indices_from(matrix)] = matrix.T[
            np.triu_indices_from(matrix)
        ] = (moments / moments[0])
        mean, dof = matrix[0, 1:], self.width + 2
        cutoff = chi_square_quantile(self.support, self.width)
        correction = self.support / _cube_root_distribution(dof).cdf(
            (cutoff / dof) ** (1 / 3)
        )
        return (
            mean,
            correction * (matrix[1:, 1:] - np.outer(mean, mean))
            + np.diag(self.least_deviations) ** 2,
        )

    def squared_distances(self, points: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each point."""
        mean, covariance = self.estimate(moments)
        return (
            ((points - mean) @ np.linalg.inv(np.linalg.cholesky(covariance)).T) ** 2
        ).sum(axis=1)

    def distances(self, points: DataFrame, sizes: DataFrame) -> DataFrame:
        """Return (cohort, point_id, distance) for each (cohort, point_id, vector) row in ``points``.

        Only the cohorts listed in ``sizes`` (cohort, n_points) are included.
        """
        with releasing(points.sparkSession):
            return materialize(self._fit_and_measure(points, sizes))

    def _fit_and_measure(self, points: DataFrame, sizes: DataFrame) -> DataFrame:
        n_blocks = ceil(col("n_points") / POINTS_PER_BLOCK)
        members = sort_array(collect_list(struct("point_id", "vector"))).alias(
            "members"
        )
        joined = skew_aware_join(points, sizes, "cohort", "n_points")
        blocks = materialize_table(
            joined.groupBy(
                "cohort", random_int(n_blocks, "point_id").alias("block")
            ).agg(members)
        )

        def join_fits(fits: DataFrame) -> DataFrame:
            replicated = fits.join(sizes, "cohort").withColumn(
                "block", explode(sequence(lit(0), n_blocks - 1))
            )
            return blocks.join(
                replicated.select("cohort", "block", "moments"), ["cohort", "block"]
            )

        sums = array(
            *[
                F.sum(col("moments")[index])
                for index in range((self.width + 1) * (self.width + 2) // 2)
            ]
        )
        initial_fits = (
            blocks.filter("block = 0")
            .groupBy("cohort")
            .applyInArrow(lambda block: self._start(block), _FIT_SCHEMA)
        )
        fits = materialize_table(
            initial_fits.withColumns(
                {"log_determinant": lit(np.inf), "least_before": lit(np.inf)}
            )
        )
        for _ in range(MAX_STEPS):
            bins = join_fits(fits).mapInArrow(
                self._sum_rings, "cohort long, ring long, moments array<double>"
            )
            merged = bins.groupBy("cohort", "ring").agg(sums.alias("moments"))
            refitted = merged.groupBy("cohort").applyInArrow(
                lambda group: self._refit(group), _FIT_SCHEMA
            )
            previous_best = fits.select(
                "cohort", least("log_determinant", "least_before").alias("least_before")
            )
            fits = materialize_table(refitted.join(previous_best, "cohort"))
            if fits.filter(
                col("log_determinant") < col("least_before") - TOLERANCE
            ).isEmpty():
                return join_fits(fits).mapInArrow(
                    self._measure, "cohort long, point_id long, distance double"
                )
        raise ArithmeticError(
            f"the covariances did not settle within {MAX_STEPS} steps"
        )

    def _log_determinant(self, moments: np.ndarray) -> float:
        return np.linalg.slogdet(self.estimate(moments)[1])[1]

    def _as_fit(self, group: pa.Table, moments: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "cohort": group["cohort"][:1],
                "moments": [moments],
                "log_determinant": [self._log_determinant(moments)],
            }
        )

    def _start(self, block: pa.Table) -> pa.Table:
        points = arrays.as_matrix(
            block["members"][0].values.field("vector"), self.width
        )
        products = _pairwise_products(points)
        n_support = int(np.ceil(self.support * len(points)))

        def run_c_steps(moments: np.ndarray, n_steps: int) -> np.ndarray:
            for _ in range(n_steps):
                nearest = np.argpartition(
                    self.squared_distances(points, moments), n_support - 1
                )[:n_support]
                moments = products[nearest].sum(axis=0)
            return moments

        subsets = np.random.default_rng(0).integers(
            len(points), size=(N_STARTS, self.width + 1)
        )
        best = min(
            (run_c_steps(products[subset].sum(axis=0), 2) for subset in subsets),
            key=self._log_determinant,
        )
        return self._as_fit(block, run_c_steps(best, N_STARTS))

    def _measured(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            for cohort, members, moments in zip(
                batch["cohort"].to_pylist(), batch["members"], batch["moments"]
            ):
                ids, vectors = members.values.flatten()
                points = arrays.as_matrix(vectors, self.width)
                yield cohort, ids, points, self.squared_distances(
                    points, moments.values.to_numpy()
                )

    def _sum_rings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cohort, _, points, sq_dists in self._measured(batches):
            order = np.argsort(sq_dists, kind="stable")
            bins = (
                DISTANCE_BINS_PER_DOUBLING * np.log2(sq_dists[order] + 1e-6)
            ).astype(np.int64)
            starts = np.flatnonzero(arrays.run_start_mask(bins))
            moments = arrays.matrix_to_list_array(
                np.add.reduceat(_pairwise_products(points[order]), starts)
            )
            yield pa.record_batch(
                {
                    "cohort": np.full(len(starts), cohort),
                    "ring": bins[starts],
                    "moments": moments,
                }
            )

    def _refit(self, bins: pa.Table) -> pa.Table:
        """Refit on the nearest ``support`` fraction. Points in the boundary bin get an equal fractional weight."""
        moments = arrays.as_matrix(
            bins.sort_by("ring")["moments"], len(bins["moments"][0])
        )
        counts = moments[:, 0]
        n_remaining = np.ceil(self.support * counts.sum()) - (
            np.cumsum(counts) - counts
        )
        return self._as_fit(bins, np.clip(n_remaining / counts, 0, 1) @ moments)

    def _measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cohort, ids, _, sq_dists in self._measured(batches):
            yield pa.record_batch(
                {
                    "cohort": np.full(len(ids), cohort),
                    "point_id": ids,
                    "distance": np.sqrt(sq_dists),
                }
            )

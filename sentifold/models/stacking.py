"""Stacked ensemble that takes a majority vote across four learners per fold, then across the five folds."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, expr

from sentifold.models.learners.base import Learner, predict_class
from sentifold.models.learners.forest import FOREST_PARTITIONS, Forest
from sentifold.models.learners.gaussian_bayes import GaussianBayes
from sentifold.models.learners.kernel_svm import KernelSvm
from sentifold.models.learners.logistic import Logistic
from sentifold.operators.ensembles import vote_across_folds, majority_vote
from sentifold.operators.folds import all_folds, explode_all_folds, require_disjoint
from sentifold.runtime import run_in_parallel, create_local_dataframe
from sentifold.settings import ALL_FOLDS, ALL_MODELS, FOLDS
from sentifold.sources.outputs import Output
from sentifold.sources.sinks import write_reports

LEARNERS = {
    "logistic": Logistic,
    "forest": Forest,
    "bayes": GaussianBayes,
    "svm": KernelSvm,
}
VOTE = "vote"


def fit_learner(
    name: str,
    matrix: DataFrame,
    features: Sequence[str],
    forest_parts: int = FOREST_PARTITIONS,
) -> Learner:
    """Fit one of the :data:`LEARNERS`."""
    return (
        Forest.fit(matrix, features, forest_parts)
        if name == "forest"
        else LEARNERS[name].fit(matrix, features)
    )


@dataclass(frozen=True)
class Stack:
    """Ensemble of the fitted meta-learners for all folds."""

    learners: Mapping[str, Learner]

    @classmethod
    def fit(
        cls,
        matrix: DataFrame,
        features: Sequence[str],
        forest_parts: int = FOREST_PARTITIONS,
    ) -> "Stack":
        """Fit the learners in parallel on a materialized feature matrix. Fails if its folds are not disjoint."""
        fit_tasks = [
            partial(fit_learner, name, matrix, features, forest_parts)
            for name in LEARNERS
        ]
        *learners, _ = run_in_parallel(
            matrix.sparkSession, [*fit_tasks, partial(require_disjoint, matrix)]
        )
        return cls(dict(zip(LEARNERS, learners)))

    def vote(self, rows: DataFrame) -> DataFrame:
        """Add each learner's prediction for the row's ``fold`` and the majority ``vote``. Ties resolve to 0."""
        for name, learner in self.learners.items():
            rows = learner.score(rows, name).withColumn(
                name, predict_class(learner, name)
            )
        return rows.withColumn(
            VOTE, majority_vote(expr(" + ".join(self.learners)), len(self.learners))
        )

    def settle(self, reviews: DataFrame) -> DataFrame:
        """Return (review_id, positive_folds, category) by majority vote across folds. Requires all features."""
        fold_predictions = self.vote(reviews.withColumn("fold", explode(all_folds())))
        votes = vote_across_folds(
            fold_predictions.select("review_id", col(VOTE).alias("category"))
        )
        return votes.select("review_id", "positive_folds", "category")

    def accuracies(self, matrix: DataFrame) -> DataFrame:
        """Compute per-fold training and validation accuracy for each learner and for the majority vote."""
        names = [*self.learners, VOTE]
        accuracy_exprs = [
            avg((col(name) == col("sentiment")).cast("int")).alias(name)
            for name in names
        ]
        metrics = (
            self.vote(explode_all_folds(matrix))
            .groupBy("fold", "split")
            .agg(count("*").alias("n"), *accuracy_exprs)
        )
        metrics_by_split = {
            (row.fold, row.split): row.asDict() for row in metrics.collect()
        }
        rows = []
        for fold, name in itertools.product(FOLDS, names):
            train = metrics_by_split.get((fold, "train"), {})
            val = metrics_by_split.get((fold, "val"), {})
            rows.append(
                (
                    fold,
                    name,
                    train.get("n", 0),
                    val.get("n", 0),
                    train.get(name),
                    val.get(name),
                )
            )
        schema = "fold int, learner string, n_train bigint, n_val bigint, train_accuracy double, val_accuracy double"
        return create_local_dataframe(matrix.sparkSession, rows, schema)

    def report(self, matrix: DataFrame, output: Output) -> DataFrame:
        """Write the reports ``learner_accuracies`` and ``mean_accuracies``, and give the former."""
        accuracies = self.accuracies(matrix)
        write_reports(
            {
                "learner_accuracies": accuracies,
                "mean_accuracies": mean_accuracies(accuracies),
            },
            output,
        )
        return accuracies


def mean_accuracies(accuracies: DataFrame) -> DataFrame:
    """Average :meth:`Stack.accuracies` per fold (learner 'all'), per learner (fold -1) and overall."""
    means = accuracies.groupingSets([["fold"], ["learner"], []], "fold", "learner").agg(
        avg("train_accuracy").alias("train_accuracy"),
        avg("val_accuracy").alias("val_accuracy"),
    )
    return means.fillna({"learner": ALL_MODELS, "fold": ALL_FOLDS})

"""A small seeded random forest per fold, fitted with MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from sentifold.operators.folds import count_training_classes
from sentifold.runtime import cached, run_in_parallel
from sentifold.settings import FOLDS, TRAINING_SEED

N_TREES = 10
MAX_DEPTH = 3
FOREST_PARTITIONS = 4

# Declaring the class count and vector size in column metadata saves MLlib a pass over the data for each.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def _assemble_features(features: Sequence[str]) -> Column:
    size_metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(array(*features)).alias("features", metadata=size_metadata)


@dataclass(frozen=True)
class Forest:
    """One random forest per fold, or a constant probability if a fold's training data is missing a class."""

    threshold: ClassVar[float] = 0.5
    features: Sequence[str]
    models: Sequence[RandomForestClassificationModel | float]

    @classmethod
    def fit(
        cls,
        matrix: DataFrame,
        features: Sequence[str],
        n_partitions: int = FOREST_PARTITIONS,
    ) -> "Forest":
        """Fit the five forests in parallel.

        MLlib's bootstrap sampling depends on partitioning and row order, so rows are hashed into ``n_partitions``
        partitions and sorted by id alone. Like the seed, the partition count is a model parameter: increase it for
        a large matrix, and keep it fixed to reproduce the same forests on any cluster.
        """
        repartitioned = matrix.repartition(
            n_partitions, "review_id"
        ).sortWithinPartitions("review_id")
        label = col("sentiment").alias("label", metadata=_BINARY_LABEL_METADATA)
        train_df = repartitioned.select(
            "fold", "sentiment", label, _assemble_features(features)
        )

        def fit_fold(
            fold: int, negatives: int, positives: int
        ) -> RandomForestClassificationModel | float:
            if not (negatives and positives):
                return float(positives > 0)
            estimator = RandomForestClassifier(
                numTrees=N_TREES, maxDepth=MAX_DEPTH, seed=TRAINING_SEED + fold
            )
            model = estimator.fit(train_df.filter(col("fold") != fold))
            return (
                model.setPredictionCol("")
                .setRawPredictionCol("")
                .setProbabilityCol(f"forest_{fold}")
            )

        with cached(train_df):
            fold_args = zip(FOLDS, *count_training_classes(train_df))
            return cls(
                features,
                run_in_parallel(
                    matrix.sparkSession,
                    [partial(fit_fold, *args) for args in fold_args],
                ),
            )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1 as ``output_col``."""
        scored = df.select("*", _assemble_features(self.features))
        fold_probabilities = []
        for fold, model in zip(FOLDS, self.models):
            if isinstance(model, float):
                probability = lit(model)
            else:
                scored = model.transform(scored)
                probability = vector_to_array(col(model.getProbabilityCol()))[1]
            fold_probabilities.append(when(col("fold") == fold, probability))
        return scored.select(
            *df.columns, coalesce(*fold_probabilities).alias(output_col)
        )

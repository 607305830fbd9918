"""Ensemble test probabilities across models and folds by averaging, weighted blending and majority voting."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, posexplode

from sentifold.functions.literals import array_literal
from sentifold.functions.scores import sum_terms, binarize
from sentifold.operators.predictions import feature_names
from sentifold.runtime import create_local_dataframe
from sentifold.settings import N_FOLDS, NETWORKS

# The model order for blend weights, and the weights used for the weighted submission.
BLEND_ORDER = ("masked", "recurrent", "causal")
BLEND_WEIGHTS = (2.0, 3.0, 2.0)


def average_over_folds(predictions: DataFrame) -> DataFrame:
    """Average the probability over the available folds for each model and review."""
    return (
        predictions.groupBy("model", "review_id")
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg("probability").alias("probability"),
        )
        .withColumn("complete", col("n_folds") == N_FOLDS)
    )


def _weighted_sum(weights: Sequence[Column | float], models: Sequence[str]) -> Column:
    return sum_terms(
        [col(name) * weight for name, weight in zip(feature_names(models), weights)]
    )


def require_weights(weights: Sequence[float], models: Sequence[str]) -> None:
    """Raise ValueError unless there is one non-negative weight per model and at least one is positive."""
    if len(weights) != len(models):
        raise ValueError(
            f"{len(weights)} weights were given for the {len(models)} models {tuple(models)}"
        )
    if sum(weights) <= 0 or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")


def blend(
    features: DataFrame, weights: Sequence[float], models: Sequence[str] = BLEND_ORDER
) -> DataFrame:
    """Add the weighted mean ``probability`` of the models and its ``category``; null if a model is missing."""
    require_weights(weights, models)
    blended = features.withColumn(
        "probability", _weighted_sum(weights, models) / sum_terms(weights)
    )
    return blended.withColumn("category", binarize(col("probability"), 0.5))


def majority_vote(n_positive: Column, n_votes: Column | int) -> Column:
    """Return class 1 if more than half of the votes are positive. Ties resolve to class 0."""
    return (2 * n_positive > n_votes).cast("int")


def vote_across_models(predictions: DataFrame) -> DataFrame:
    """Take a hard majority vote across the available models for each fold and review."""
    return (
        predictions.groupBy("fold", "review_id")
        .agg(
            count("*").cast("int").alias("n_votes"),
            count_if(col("probability") > 0.5).cast("int").alias("n_positive"),
        )
        .withColumn("category", majority_vote(col("n_positive"), col("n_votes")))
    )


def vote_across_folds(fold_votes: DataFrame) -> DataFrame:
    """Return the majority ``category`` across folds for each review."""
    vote_counts = fold_votes.groupBy("review_id").agg(
        count("*").cast("int").alias("n_folds"),
        F.sum("category").cast("int").alias("positive_folds"),
    )
    n_folds = col("n_folds")
    n_positive = col("positive_folds")
    return vote_counts.withColumns(
        {
            "category": majority_vote(n_positive, n_folds),
            "unanimous": n_positive.isin(0, n_folds),
        }
    )


def rank_blend_weights(
    matrix: DataFrame, max_weight: int, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Grid search integer weight combinations up to ``max_weight`` with a GCD of 1, and rank them by accuracy.

    One pass over the matrix counts correct predictions for all candidates; only those counts are shuffled.
    """
    grid = itertools.product(range(max_weight + 1), repeat=len(models))
    candidates = [weights for weights in grid if math.gcd(*weights) == 1]
    weights = [col("weights")[index] for index in range(len(models))]
    predicted = majority_vote(_weighted_sum(weights, models), sum_terms(weights))
    counts = (
        matrix.select(
            "*",
            posexplode(array_literal(candidates, "array<int>")).alias(
                "candidate", "weights"
            ),
        )
        .groupBy("candidate")
        .agg(
            count_if(predicted == col("sentiment")).alias("n_correct"),
            count("*").alias("n_rows"),
        )
        .collect()
    )
    results = {
        row.candidate: (row.n_correct, row.n_correct / row.n_rows) for row in counts
    }
    ranked = []
    for index, candidate in enumerate(candidates):
        n_correct, accuracy = results.get(index, (0, None))
        ranked.append(
            (
                *candidate,
                n_correct,
                accuracy,
                1 + sum(row.n_correct > n_correct for row in counts),
            )
        )
    schema = ", ".join(
        [
            *[f"`w_{model}` int" for model in models],
            "n_correct bigint, accuracy double, place int",
        ]
    )
    return create_local_dataframe(matrix.sparkSession, ranked, schema)

"""Jobs that ensemble the test probabilities of ``models`` by averaging, weighting or voting, without a meta-model.

Predictions are deduplicated to the latest valid value per model, fold and review, and those for unknown
reviews are ignored. The predicted class is 1 only when strictly above 0.5, so ties resolve to 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sentifold.guards import require_empty
from sentifold.operators import ensembles, predictions
from sentifold.operators.ordering import with_global_row_number
from sentifold.plans import inputs
from sentifold.settings import NETWORKS
from sentifold.sources.outputs import Output
from sentifold.sources.sinks import write_submission


def _test_predictions(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> DataFrame:
    latest_predictions = inputs.read_latest_predictions(spark, data_dir, models)
    return predictions.filter_test_predictions(
        latest_predictions, inputs.read_test_review_ids(spark, data_dir)
    )


def average_test_folds(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    models: Sequence[str] = NETWORKS,
) -> DataFrame:
    """Average each model's predictions across folds per test review; ``strict`` fails unless all five are present.

    Missing folds are excluded from the mean rather than treated as 0.

    Returns (model, review_id, n_folds, probability, complete).
    """
    means = ensembles.average_over_folds(_test_predictions(spark, data_dir, models))
    if strict:
        require_empty(means.filter("not complete"), "some reviews lack a fold")
    return means


def majority_vote(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Take a hard majority vote across models for each fold and test review, ignoring missing predictions.

    Returns (fold, review_id, n_votes, n_positive, category).
    """
    return ensembles.vote_across_models(_test_predictions(spark, data_dir, models))


def fold_mode_vote(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Classify each test review by the mode of its per-fold :func:`majority_vote` results, and flag disagreement.

    Returns (review_id, n_folds, positive_folds, category, unanimous); the last two are null if there are no votes.
    """
    votes = ensembles.vote_across_folds(majority_vote(spark, data_dir, models))
    reviews_with_votes = inputs.read_test_review_ids(spark, data_dir).join(
        votes, "review_id", "left"
    )
    return reviews_with_votes.fillna(0, ["n_folds", "positive_folds"])


def weighted_submission(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    weights: Sequence[float] = ensembles.BLEND_WEIGHTS,
    strict: bool = False,
    models: Sequence[str] = ensembles.BLEND_ORDER,
) -> DataFrame:
    """Build a submission by blending ``models`` (by default masked, recurrent and causal) with ``weights``.

    Each model is first averaged across folds. Writes the CSV ``submission`` (Id, Category), where Id is
    the row number in review ID order. Reviews missing a model's prediction are written to ``incomplete``
    instead, or fail the job if ``strict`` is set.

    Returns (id, review_id, probability, category); the last two are null for an incomplete review.
    """
    reviews = with_global_row_number(
        inputs.read_test_review_ids(spark, data_dir), "review_id", "id"
    )
    features = predictions.with_fold_averaged_features(
        inputs.read_latest_predictions(spark, data_dir, models), reviews, models
    )
    blended = ensembles.blend(features, weights, models).select(
        "id", "review_id", "probability", "category"
    )
    return write_submission(blended, Output.of_job(spark, out), strict)


def average_submission(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict: bool = False,
    models: Sequence[str] = ensembles.BLEND_ORDER,
) -> DataFrame:
    """Build a submission by running :func:`weighted_submission` with equal weights.

    Returns (id, review_id, probability, category).
    """
    return weighted_submission(
        spark, data_dir, out, [1.0] * len(models), strict, models
    )


def search_ensemble_weights(
    spark: SparkSession,
    data_dir: str,
    max_weight: int = 5,
    models: Sequence[str] = NETWORKS,
) -> DataFrame:
    """Grid-search integer blend weights up to ``max_weight`` and rank them by out-of-fold accuracy.

    Weight combinations that are multiples of another are skipped, and ties share a rank.

    Returns (w_recurrent, w_causal, w_masked, n_correct, accuracy, place).
    """
    return ensembles.rank_blend_weights(
        inputs.read_stacking_features(spark, data_dir, models), max_weight, models
    )

"""Jobs that store and validate incoming predictions and evaluate them against the labels.

The ``predictions`` table holds 30 files: for each network and fold, the probabilities for that fold's
held-out reviews ('val') and for all test reviews ('test'). An out-of-fold prediction is the latest prediction
for a labelled review from the fold that held it out. The predicted class is 1 if the probability is strictly
above 0.5. Every job also accepts ``models`` other than the three default networks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sentifold.guards import require_empty
from sentifold.operators import metrics, predictions
from sentifold.plans import inputs
from sentifold.runtime import materialize
from sentifold.settings import NETWORKS
from sentifold.sources.outputs import Output
from sentifold.sources.prediction_store import PredictionStore
from sentifold.sources.tables import read_table


def _read_out_of_fold(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> DataFrame:
    latest_df = inputs.read_latest_predictions(spark, data_dir, models)
    return predictions.filter_out_of_fold(
        latest_df, inputs.read_labelled_reviews(spark, data_dir)
    )


def current_predictions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    models: Sequence[str] = NETWORKS,
) -> DataFrame:
    """Upsert a batch of predictions, keeping the latest value per model, split, fold and review.

    A row is valid if it has a known model, split and fold, and a probability in [0, 1]. Timestamp ties are broken
    by the highest probability, so merges are idempotent and order-independent.

    The target is the ``current`` table, which other jobs read when ``out`` is their data directory. A merge rewrites
    only the affected partitions. Invalid rows from all batches are quarantined in ``unusable_predictions``,
    each with a rejection reason.

    Returns (model, split, fold, review_id, probability, written_at).
    """
    store = PredictionStore(Output.of_job(spark, out))
    store.merge(read_table(spark, data_dir, "predictions"), models)
    return store.read()


def check_prediction_files(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Check that the 15 validation and 15 test prediction files cover exactly the expected reviews.

    Missing files also get a row in the report.

    Returns (model, split, fold, n_expected, n_found, n_missing, n_unexpected, complete).
    """
    folds = inputs.folds(spark, data_dir)
    latest_df = inputs.read_latest_predictions(spark, data_dir, models)
    return predictions.compute_coverage(
        latest_df, folds, read_table(spark, data_dir, "test_reviews"), models
    )


def fold_leakage(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    models: Sequence[str] = NETWORKS,
) -> DataFrame:
    """Find validation predictions for reviews the network was trained on; with ``strict``, fail if any exist.

    Leaked predictions are overly optimistic and would cause a stacker to overweight that network.

    Returns (model, fold, review_id, own_fold, probability).
    """
    latest_df = inputs.read_latest_predictions(spark, data_dir, models)
    leaked_df = predictions.find_leaked_predictions(
        latest_df, inputs.read_labelled_reviews(spark, data_dir)
    )
    if strict:
        require_empty(leaked_df, "networks scored reviews that they trained on")
    return leaked_df


def oof_matrix(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    models: Sequence[str] = NETWORKS,
) -> DataFrame:
    """Build the stacker's training table: each labelled review with its three out-of-fold probabilities.

    Missing values are not imputed: reviews missing a model's prediction are dropped and listed in ``left_out``.

    Returns (review_id, pos, fold, p_recurrent, p_causal, p_masked, sentiment).
    """
    reviews_df = inputs.folds(spark, data_dir).numbered
    features_df = predictions.with_out_of_fold_features(
        inputs.read_latest_predictions(spark, data_dir, models), reviews_df, models
    )
    columns = [
        "review_id",
        "pos",
        "fold",
        *predictions.feature_names(models),
        "sentiment",
    ]
    matrix_df = materialize(features_df.select(columns))
    (Output.of_job(spark, out) / "left_out").write(
        predictions.find_missing_models(matrix_df)
    )
    return matrix_df.dropna()


def oof_model_metrics(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Report each network's accuracy and binary cross-entropy over all its out-of-fold predictions.

    The true-class probability is clipped to a minimum of 1e-12 to keep the loss finite.

    Returns (model, n_reviews, n_correct, accuracy, log_loss).
    """
    return metrics.model_metrics(_read_out_of_fold(spark, data_dir, models))


def per_class_report(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Report each network's out-of-fold precision, recall, F1 and support, by class and averaged.

    ``scope`` is '0', '1', 'micro', 'macro' or 'weighted'. A metric with a zero denominator is reported as 0.

    Returns (model, scope, precision_score, recall_score, f1_score, support).
    """
    return metrics.class_report(_read_out_of_fold(spark, data_dir, models))


def cv_summary(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Summarize validation accuracy per model and fold, per model (fold -1), per fold (model 'all') and overall.

    Each (model, fold) cell is weighted equally, regardless of its prediction count.

    Returns (model, fold, n_cells, n_predictions, mean_accuracy, min_accuracy, max_accuracy).
    """
    return metrics.summarize_accuracy(
        metrics.compute_fold_accuracies(_read_out_of_fold(spark, data_dir, models))
    )


def model_pair_agreement(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Report out-of-fold error overlap for each model pair; pairs with few shared errors are worth ensembling.

    Only reviews scored by both models are included. ``correlation`` is the Pearson correlation, or null if either
    model's probabilities are constant.

    Returns (model_a, model_b, n_reviews, both_right, only_a_right, only_b_right, both_wrong, agreement, correlation).
    """
    return metrics.compute_pairwise_agreement(
        _read_out_of_fold(spark, data_dir, models), models
    )

"""Jobs that train stacking meta-learners on the out-of-fold probabilities of the base ``models``.

Only labelled reviews scored by every base model (by default, the three networks) are used. Each fold's
meta-learner is fitted on the other folds, so a fold's labels never leak into its own results.
``forest_parts`` is the partition count for random forest training; like a seed, it affects the fitted model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sentifold.models import stacking
from sentifold.models.learners.base import predict_class
from sentifold.models.learners.forest import FOREST_PARTITIONS
from sentifold.operators import metrics, predictions
from sentifold.operators.ordering import with_global_row_number
from sentifold.plans import inputs
from sentifold.runtime import run_in_parallel, materialize
from sentifold.settings import NETWORKS
from sentifold.sources.outputs import Output
from sentifold.sources.sinks import write_reports, write_submission


def _held_out_scores(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str],
    learner_name: str,
    score_col: str,
    **options: int
) -> DataFrame:
    features = materialize(inputs.read_stacking_features(spark, data_dir, models))
    model = stacking.fit_learner(
        learner_name, features, predictions.feature_names(models), **options
    )
    category = predict_class(model, score_col).alias("category")
    return model.score(features, score_col).select(
        "review_id", "fold", "sentiment", score_col, category
    )


def stack_logistic(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Fit a logistic regression with an L2 penalty of 0.5 * ||w||^2 per fold and score the held-out rows.

    Returns (review_id, fold, sentiment, probability). The probability is null if the training split lacks a class.
    """
    return _held_out_scores(spark, data_dir, models, "logistic", "probability").drop(
        "category"
    )


def stack_gaussian_bayes(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Fit Gaussian naive Bayes per fold and score the held-out rows.

    Returns (review_id, fold, sentiment, log_odds, category). ``log_odds`` is null and ``category`` is 0 if
    the fold's training rows lack a class or have zero variance.
    """
    return _held_out_scores(spark, data_dir, models, "bayes", "log_odds")


def stack_random_forest(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = NETWORKS,
    forest_parts: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Fit a seeded random forest (10 trees, depth 3) per fold and score the held-out rows.

    Returns (review_id, fold, sentiment, probability, category).
    """
    return _held_out_scores(
        spark, data_dir, models, "forest", "probability", forest_parts=forest_parts
    )


def stack_kernel_svm(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Fit an SVM with an approximate RBF kernel per fold and score the held-out rows.

    Returns (review_id, fold, sentiment, margin, category).
    """
    return _held_out_scores(spark, data_dir, models, "svm", "margin")


def stack_cv_accuracy(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    models: Sequence[str] = NETWORKS,
    forest_parts: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Cross-validate the 'logistic', 'forest', 'bayes' and 'svm' learners and their 3-of-4 majority 'vote'.

    Also writes the mean accuracy per fold, per learner and overall to ``reports``.

    Returns (fold, learner, n_train, n_val, train_accuracy, val_accuracy).
    """
    features = materialize(inputs.read_stacking_features(spark, data_dir, models))
    stack = stacking.Stack.fit(
        features, predictions.feature_names(models), forest_parts
    )
    return stack.report(features, Output.of_job(spark, out))


def stacked_submission(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    models: Sequence[str] = NETWORKS,
    forest_parts: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Train four meta-learners per fold, classify the test set by majority vote, and write a submission.

    The test features are each network's probability averaged over its folds. A fold votes 1 if at least three
    of its learners do, and a review gets class 1 if at least three folds vote 1.

    Writes the ``submission`` CSV (Id, Category), the ``incomplete`` reviews missing a network's predictions,
    and ``reports`` on faulty prediction files, network metrics and meta-learner accuracy.

    Returns (id, review_id, complete, positive_folds, category).
    """
    output = Output.of_job(spark, out)
    folds = inputs.folds(spark, data_dir)
    test_ids = inputs.read_test_review_ids(spark, data_dir)
    labels = folds.labelled.select("review_id", "fold", "sentiment")
    latest_preds = materialize(
        inputs.read_latest_predictions(spark, data_dir, models).drop("written_at")
    )

    def write_base_model_reports() -> None:
        oof_preds = predictions.filter_out_of_fold(latest_preds, labels)
        reports = {
            "faulty_files": predictions.compute_coverage(
                latest_preds, folds, test_ids, models
            ).filter("not complete"),
            "model_metrics": metrics.model_metrics(oof_preds),
            "class_report": metrics.class_report(oof_preds),
        }
        write_reports(reports, output)

    features = materialize(
        predictions.with_out_of_fold_features(latest_preds, labels, models).dropna()
    )
    stack, indexed_test_ids, _ = run_in_parallel(
        spark,
        [
            lambda: stacking.Stack.fit(
                features, predictions.feature_names(models), forest_parts
            ),
            lambda: with_global_row_number(test_ids, "review_id", "id"),
            write_base_model_reports,
        ],
    )

    def create_submission() -> DataFrame:
        votes = stack.settle(
            predictions.with_fold_averaged_features(
                latest_preds, test_ids, models
            ).dropna()
        )
        columns = [
            "id",
            "review_id",
            "category is not null as complete",
            "positive_folds",
            "category",
        ]
        return write_submission(
            indexed_test_ids.join(votes, "review_id", "left").selectExpr(*columns),
            output,
        )

    return run_in_parallel(
        spark, [create_submission, lambda: stack.report(features, output)]
    )[0]

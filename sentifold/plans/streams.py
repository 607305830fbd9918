"""Streaming jobs that incrementally update an output table from an input table.

A run processes all available files and returns the output table. The next run with the same ``out``
processes only new files. If the trigger interval ``every`` is set, the job keeps polling for files;
``files_per_batch`` limits the number of files per micro-batch.

Late rows are never dropped, and a stopped job resumes without data loss or duplicates, so the output
does not depend on arrival order or micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sentifold.models.word_models import NaiveBayes
from sentifold.operators.ensembles import BLEND_ORDER, BLEND_WEIGHTS
from sentifold.operators.reviews import tokenize
from sentifold.plans import inputs
from sentifold.settings import NETWORKS
from sentifold.sources.outputs import Output
from sentifold.sources.tables import stream_table
from sentifold.streaming.predictions import (
    blend_prediction_stream,
    update_confusion_counts,
)
from sentifold.streaming.reviews import ingest_file_stream, score_review_stream
from sentifold.streaming.training import process_log_stream, process_step_stream


def stream_ingest_reviews(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest review files into the ``reviews`` and ``quarantine`` tables.

    The batch ingestion rules apply, so a later file with a conflicting id can retract a stored review.

    Returns (split, review_id, sentiment, text, file_path).
    """
    file_stream = stream_table(spark, data_dir, "review_files", files_per_batch)
    return ingest_file_stream(file_stream, Output.of_job(spark, out), every)


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    models: str | None = None,
) -> DataFrame:
    """Classify incoming test reviews by the mean probability of five saved naive Bayes models.

    ``models`` is the saved model directory. If omitted, the job loads the models that text_multinomial_bayes
    saved in ``out``, or fits and saves them there on the first run.
    Each review is appended to ``scores`` exactly once.

    Returns (review_id, probability, category).
    """
    output = Output.of_job(spark, out)
    model_dir = Output(spark, models) if models else output / NaiveBayes.name / "models"
    if models or model_dir.exists():
        classifier = NaiveBayes.load(model_dir)
    else:
        classifier = NaiveBayes.fit(
            tokenize(inputs.read_labelled_reviews(spark, data_dir)), model_dir
        )
    review_stream = stream_table(spark, data_dir, "test_reviews", files_per_batch)
    return score_review_stream(review_stream, classifier, output, every)


def stream_ensemble_average(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    weights: Sequence[float] = BLEND_WEIGHTS,
    models: Sequence[str] = BLEND_ORDER,
) -> DataFrame:
    """Update the weighted ``blend`` of test probabilities as new and corrected predictions arrive.

    A review appears once all ``models`` have scored it and is updated when more folds or newer scores
    arrive. ``weights`` has one entry per model; the default order is masked, recurrent, causal.

    Returns (review_id, n_predictions, probability, category).
    """
    prediction_stream = stream_table(spark, data_dir, "predictions", files_per_batch)
    test_ids = inputs.read_test_review_ids(spark, data_dir)
    return blend_prediction_stream(
        prediction_stream, test_ids, models, weights, Output.of_job(spark, out), every
    )


def stream_validation_metrics(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    models: Sequence[str] = NETWORKS,
) -> DataFrame:
    """Update the confusion counts and accuracy per model and fold in ``metrics`` as predictions arrive.

    Only out-of-fold predictions are counted. A newer prediction replaces the previous one's contribution,
    and stale predictions that arrive late are ignored.

    Returns (model, fold, true_pos, false_pos, true_neg, false_neg, accuracy).
    """
    prediction_stream = stream_table(spark, data_dir, "predictions", files_per_batch)
    labelled = inputs.read_labelled_reviews(spark, data_dir)
    return update_confusion_counts(
        prediction_stream, labelled, models, Output.of_job(spark, out), every
    )


def stream_best_checkpoints(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream training logs, writing each run's best checkpoints to ``best`` and corrupt lines to ``corrupt_lines``.

    Ties go to the earlier line, even if it arrives last. A corrupt line never fails the job.

    Returns (run_id, n_evaluations, best_acc, best_acc_updates, best_cost, best_cost_updates).
    """
    return process_log_stream(
        stream_table(spark, data_dir, "run_logs", files_per_batch),
        Output.of_job(spark, out),
        every,
    )


def stream_training_hours(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate training steps by run and UTC hour into ``hours`` to detect stalled or diverged runs early.

    Means exclude non-finite values. A step counts as diverged if its loss is NaN or infinite.

    Returns (run_id, hour_start, n_steps, last_step, mean_loss, mean_accuracy, n_diverged).
    """
    return process_step_stream(
        stream_table(spark, data_dir, "train_steps", files_per_batch),
        Output.of_job(spark, out),
        every,
    )

"""Jobs that analyze the logs, steps and outputs of training runs.

Log jobs read the ``run_logs`` table, or the ``logs`` directory of JSON Lines files if one is given.
Line 0 of a log holds the run's arguments, and later lines hold evaluations. Rows delivered more than once
are deduplicated in all three tables.
"""

from pyspark.sql import DataFrame, SparkSession

from sentifold.operators import run_logs, training_metrics
from sentifold.runtime import materialize
from sentifold.sources.outputs import Output
from sentifold.sources.raw_files import read_log_folder
from sentifold.sources.tables import read_table


def _read_log_records(
    spark: SparkSession, data_dir: str, logs: str | None
) -> DataFrame:
    return run_logs.parse_lines(
        read_log_folder(spark, logs)
        if logs
        else read_table(spark, data_dir, "run_logs")
    )


def read_run_logs(
    spark: SparkSession, data_dir: str, out: str | None = None, logs: str | None = None
) -> DataFrame:
    """Parse the logs into typed records whose ``kind`` is 'header', 'evaluation' or 'corrupt'.

    A valid line is a single complete JSON object that is either line 0 or has an integer ``n_updates``.
    Corrupt lines are not partially parsed; their raw text is written to ``corrupt_lines``. Fields that are
    missing, non-finite or not of the column's numeric type are null.

    Returns (run_id, line_no, kind, fold_id, n_batch, lr, lm_coef, n_epochs, n_updates, tr_cost, va_cost,
    tr_acc, va_acc, unix_time).
    """
    records = materialize(
        _read_log_records(spark, data_dir, logs).dropDuplicates(run_logs.LINE_KEY)
    )
    (Output.of_job(spark, out) / "corrupt_lines").write(run_logs.corrupt_lines(records))
    return records.drop("raw_line")


def best_checkpoints(
    spark: SparkSession, data_dir: str, logs: str | None = None
) -> DataFrame:
    """Select each run's best checkpoint by validation accuracy and by validation loss; ties go to the earliest.

    A checkpoint is identified by its update count. An accuracy of 0 is treated as missing.

    Returns (run_id, n_evaluations, best_acc, best_acc_updates, best_cost, best_cost_updates).
    """
    return run_logs.get_best_per_run(
        run_logs.evaluations(_read_log_records(spark, data_dir, logs))
    )


def choose_fold_checkpoints(
    spark: SparkSession, data_dir: str, logs: str | None = None
) -> DataFrame:
    """Select the checkpoint for scoring each fold: the one with the highest validation accuracy across runs.

    Runs without a header have no fold and are excluded. Ties go to the lowest run id.

    Returns (fold_id, n_runs, run_id, best_acc_updates, best_acc).
    """
    return run_logs.get_best_per_fold(_read_log_records(spark, data_dir, logs))


def checkpoint_saves(
    spark: SparkSession, data_dir: str, logs: str | None = None
) -> DataFrame:
    """List every evaluation at which a run improved on its best 'accuracy' or 'loss' and so saved a checkpoint.

    Only a strict improvement triggers a save. A run's last save for each metric is its best checkpoint.

    Returns (run_id, line_no, measure, n_updates, new_best, previous_best).
    """
    return run_logs.find_checkpoint_saves(
        run_logs.evaluations(_read_log_records(spark, data_dir, logs))
    )


def compare_run_settings(
    spark: SparkSession, data_dir: str, logs: str | None = None
) -> DataFrame:
    """Compare hyperparameter settings by the best validation accuracy of their runs.

    ``cv_acc`` is the mean of the per-fold means, so folds are weighted equally regardless of run count.

    Returns (lr, n_batch, lm_coef, n_runs, n_folds, cv_acc, top_acc, top_run_id).
    """
    return run_logs.compare_hyperparameters(_read_log_records(spark, data_dir, logs))


def running_train_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean loss and accuracy within each run and epoch, ignoring non-finite values.

    ``reported`` flags the reporting steps, which occur every fifth of an epoch.

    Returns (run_id, step, epoch, running_loss, running_accuracy, reported).
    """
    return training_metrics.compute_running_means(
        read_table(spark, data_dir, "train_steps")
    )


def masked_sequence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training example's mean next-token loss, masking out padding positions.

    The mean is null if there are no targets or if any target's loss is missing or non-finite.

    Returns (run_id, step, slot, n_targets, lm_loss).
    """
    return training_metrics.compute_example_losses(
        read_table(spark, data_dir, "train_outputs")
    ).drop("class_loss")


def combined_step_loss(
    spark: SparkSession, data_dir: str, lm_coef: float = 0.5
) -> DataFrame:
    """Compute each step's total loss: summed classification loss plus ``lm_coef`` times summed language-model loss.

    Only examples with a label and two finite logits have a classification loss.

    Returns (run_id, step, n_examples, n_labeled, class_loss, lm_loss, total_loss).
    """
    return training_metrics.compute_step_losses(
        read_table(spark, data_dir, "train_outputs"), lm_coef
    )


def run_fbeta(
    spark: SparkSession, data_dir: str, beta: float = 2.0, threshold: float = 0.2
) -> DataFrame:
    """Compute each run's mean F-beta over its labelled examples, treating outputs as multi-label predictions.

    A class is predicted if its sigmoid exceeds ``threshold``, so an example can have zero, one or two predicted classes.

    Returns (run_id, n_examples, fbeta).
    """
    return training_metrics.compute_mean_fbeta(
        read_table(spark, data_dir, "train_outputs"), beta, threshold
    )


def run_accuracy(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each run's training accuracy under the argmax and threshold decision rules.

    Training logs use the argmax of the two logits, while exported predictions check whether the positive logit's
    sigmoid exceeds ``threshold``. Many disagreements mean that a run's log overstates the accuracy of its exports.

    Returns (run_id, n_examples, argmax_accuracy, threshold_accuracy, n_disagreements).
    """
    return training_metrics.compute_accuracy_by_rule(
        read_table(spark, data_dir, "train_outputs"), threshold
    )

"""Jobs that process raw network outputs.

A network scores a list of reviews in order and returns batches of logits, stored in the ``logit_batches`` table.
Entries have no review id: the only join key is ``id``, an entry's position within its model, split and fold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from sentifold.functions.scores import argmax, softmax
from sentifold.guards import require_empty
from sentifold.operators import logits
from sentifold.plans import inputs
from sentifold.runtime import run_in_parallel, materialize
from sentifold.settings import PREDICTION_FILE_KEY
from sentifold.sources.outputs import Output, in_scopes
from sentifold.sources.sinks import (
    write_delivery,
    write_log,
    write_prediction_files,
    write_reports,
)
from sentifold.sources.tables import read_table


def flatten_logit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the output batches into one numbered row per scored review, dropping null padding entries.

    An entry is ``usable`` if it holds one or two finite logits. Other entries get null logits but keep their
    id, so that later entries stay aligned with their reviews.

    Returns (model, split, fold, id, batch_id, usable, logits).
    """
    return logits.flatten_batches(read_table(spark, data_dir, "logit_batches"))


def softmax_scores(
    spark: SparkSession, data_dir: str, temperature: float = 2.0
) -> DataFrame:
    """Apply softmax to pairs of class logits, with and without ``temperature`` scaling, and take the argmax class.

    Extreme logits saturate to 0 and 1, never NaN. Ties resolve to the first class.

    Returns (model, split, fold, id, probabilities, softened, best_class).
    """
    logit_pairs = flatten_logit_batches(spark, data_dir).filter(size("logits") == 2)
    return logit_pairs.select(
        *PREDICTION_FILE_KEY,
        "id",
        softmax(col("logits")).alias("probabilities"),
        softmax(col("logits"), temperature).alias("softened"),
        argmax(col("logits")).alias("best_class"),
    )


def export_predictions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model: str | None = None,
    fold: int | None = None,
) -> DataFrame:
    """Export the output batches as class files and probability tables per model, split and fold.

    Writes ``classes`` (CSV: Id, Category), ``probabilities`` (Id, Probability) and ``unusable``, which counts
    each file's entries without a probability; these keep their id, with empty values. Re-exporting one
    ``model`` or ``fold`` overwrites only its partitions.

    Returns (model, split, fold, id, probability, category).
    """
    partition_filter = {
        column: [value]
        for column, value in {"model": model, "fold": fold}.items()
        if value is not None
    }
    output = Output.of_job(spark, out)
    batches = read_table(spark, data_dir, "logit_batches").filter(
        in_scopes([partition_filter])
    )
    entries = logits.with_probabilities(logits.flatten_batches(batches))
    scores = materialize(
        entries.select(*PREDICTION_FILE_KEY, "id", "probability", "category")
    )
    run_in_parallel(
        spark,
        [
            lambda: write_prediction_files(
                scores, output, PREDICTION_FILE_KEY, [partition_filter]
            ),
            lambda: (output / "unusable").write(
                logits.count_invalid_outputs(scores),
                PREDICTION_FILE_KEY,
                replaces=[partition_filter],
            ),
        ],
    )
    return scores


def link_network_outputs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join each network output to its review by position, producing predictions that ensembles can use.

    Outputs come from ``logit_batches``, or from the ``files`` directory of (Id, Probability) files per model, split
    and fold. Each gets a ``status``: 'linked', 'unusable', 'no_review' (position out of range) or 'unknown_file'.

    Overwrites ``predictions`` with the linked outputs and writes the rest to ``unlinked_outputs``. A file whose
    output count differs from its review count may be misaligned: it is listed in the ``output_lengths`` report
    or, if ``strict`` is set, fails the job before anything is written.

    Returns (model, split, fold, id, review_id, probability, category, status), one row per output.
    """
    output = Output.of_job(spark, out)
    folds = inputs.folds(spark, data_dir)
    network_outputs = materialize(inputs.read_linked_outputs(folds, data_dir, files))
    length_mismatches = logits.wrong_lengths(
        network_outputs, folds, inputs.read_test_review_ids(spark, data_dir).count()
    )
    if strict:
        require_empty(
            length_mismatches, "some files do not have as many outputs as reviews"
        )
    run_in_parallel(
        spark,
        [
            lambda: write_delivery(
                network_outputs.filter(col("status") == logits.LINKED), output
            ),
            lambda: (output / "unlinked_outputs").write(
                logits.get_unlinked_outputs(network_outputs)
            ),
            lambda: write_reports({"output_lengths": length_mismatches}, output),
        ],
    )
    return network_outputs


def evaluate_network_outputs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join each network's validation outputs to the labels by position, and log accuracy and loss per fold.

    The predicted class is the argmax of two logits, or is set by the sign of a single logit; a tie gives 0. Unusable
    and unmatched outputs are skipped. Writes the JSON Lines ``log``, and ``wrong_lengths`` for outputs
    whose count differs from the fold size, which indicates misaligned positions.

    Returns (model, fold, n_scored, n_skipped, accuracy, loss).
    """
    output = Output.of_job(spark, out)
    folds = inputs.folds(spark, data_dir)
    batch_metrics = logits.compute_batch_metrics(
        read_table(spark, data_dir, "logit_batches"), folds
    )
    fold_metrics = materialize(logits.aggregate_batch_metrics(batch_metrics))
    results = fold_metrics.selectExpr(
        "model",
        "fold",
        "n_scored",
        "n_skipped",
        "row_accuracy as accuracy",
        "row_loss as loss",
    )
    arguments = {
        "data_dir": str(data_dir),
        "out": output.folder,
        "fold_size": folds.size,
    }
    run_in_parallel(
        spark,
        [
            lambda: write_log(results, ["model", "fold"], arguments, output / "log"),
            lambda: (output / "wrong_lengths").write(
                logits.find_length_mismatches(fold_metrics, folds)
            ),
        ],
    )
    return results


def batch_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy and loss averaged over batches, as a training loop does, and over reviews.

    The batch average weights a partial batch the same as a full one, which explains why a training log and a
    later evaluation can differ.

    Returns (model, fold, n_batches, batch_accuracy, batch_loss, row_accuracy, row_loss).
    """
    batch_metrics = logits.compute_batch_metrics(
        read_table(spark, data_dir, "logit_batches"), inputs.folds(spark, data_dir)
    )
    return (
        logits.aggregate_batch_metrics(batch_metrics)
        .filter("n_scored > 0")
        .drop("n_scored", "n_skipped")
    )

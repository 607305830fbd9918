"""Flatten raw model output batches to one row per review, compute probabilities and join labels by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    count_if,
    element_at,
    forall,
    isnull,
    posexplode,
    size,
    try_divide,
    when,
    zeroifnull,
)

from sentifold.functions import scores
from sentifold.functions.literals import lookup_by_index
from sentifold.operators.folds import Folds
from sentifold.operators.ordering import (
    Earlier,
    bucket_by_value,
    with_preceding_aggregates,
)
from sentifold.operators.predictions import SPLITS
from sentifold.settings import PREDICTION_FILE_KEY, FOLDS

LINKED = "linked"


def flatten_batches(batches: DataFrame) -> DataFrame:
    """Explode batches to one row per non-padding entry, with a zero-based ``id`` per model, split and fold.

    Batch offsets come from a running sum of batch sizes, so entries are never sorted. An entry is
    ``usable`` if it has one or two finite logits; other entries keep their id but get null logits.
    """
    unpadded = bucket_by_value(batches, "batch_id").withColumn(
        "logits", array_compact("logits")
    )
    with_offsets = with_preceding_aggregates(
        unpadded,
        PREDICTION_FILE_KEY,
        ["batch_id"],
        first_id=Earlier.sum(size("logits")),
    )
    entries = with_offsets.select(
        *PREDICTION_FILE_KEY,
        "batch_id",
        "first_id",
        posexplode("logits").alias("place", "logits"),
    )
    is_usable = size("logits").isin(1, 2) & forall("logits", scores.is_finite)
    return entries.withColumn("usable", is_usable).select(
        *PREDICTION_FILE_KEY,
        (col("first_id") + col("place")).alias("id"),
        "batch_id",
        "usable",
        when(col("usable"), col("logits")).alias("logits"),
    )


def _positive_logit() -> Column:
    return element_at("logits", -1).cast("double")


def _logit_difference() -> Column:
    return _positive_logit() - when(size("logits") == 2, col("logits")[0]).otherwise(
        0.0
    )


def with_probabilities(entries: DataFrame) -> DataFrame:
    """Add ``probability`` and ``category`` using each model's output activation.

    The recurrent model applies softmax to its two logits. The others apply sigmoid to the positive
    logit only, which can disagree with the argmax of the logits.
    """
    margin = when(col("model") == "recurrent", _logit_difference()).otherwise(
        _positive_logit()
    )
    return entries.withColumns(
        {"probability": scores.sigmoid(margin), "category": scores.binarize(margin, 0)}
    )


def compute_batch_metrics(batches: DataFrame, folds: Folds) -> DataFrame:
    """Count total, scored (usable and matched to a review) and correct entries and sum the loss per validation batch."""
    entries = flatten_batches(batches.filter(col("split") == "val"))
    labels = folds.numbered.select("fold", col("fold_pos").alias("id"), "sentiment")
    label = col("sentiment")
    margin = when(label.isNotNull(), _logit_difference())
    return (
        entries.join(labels, ["fold", "id"], "left")
        .groupBy("model", "fold", "batch_id")
        .agg(
            count("*").alias("n_entries"),
            count(margin).alias("n_scored"),
            count_if(scores.binarize(margin, 0) == label).alias("n_right"),
            F.sum(scores.log_loss_from_logits(margin, label)).alias("loss"),
        )
    )


def aggregate_batch_metrics(batch_metrics: DataFrame) -> DataFrame:
    """Compute accuracy and loss per model and fold, averaged both over reviews and over batch means."""
    return batch_metrics.groupBy("model", "fold").agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum(col("n_entries") - col("n_scored")).alias("n_skipped"),
        count_if(col("n_scored") > 0).alias("n_batches"),
        avg(try_divide("n_right", "n_scored")).alias("batch_accuracy"),
        avg(try_divide("loss", "n_scored")).alias("batch_loss"),
        try_divide(F.sum("n_right"), F.sum("n_scored")).alias("row_accuracy"),
        try_divide(F.sum("loss"), F.sum("n_scored")).alias("row_loss"),
    )


def find_length_mismatches(metrics: DataFrame, folds: Folds) -> DataFrame:
    """Return the (model, fold) pairs whose output count differs from the fold's validation set size."""
    counts = metrics.select(
        "model",
        "fold",
        (col("n_scored") + col("n_skipped")).alias("n_outputs"),
        zeroifnull(lookup_by_index(folds.val_sizes, "fold", "bigint")).alias(
            "n_reviews"
        ),
    )
    return counts.filter("n_outputs != n_reviews")


def link_reviews(entries: DataFrame, scoring_order: DataFrame) -> DataFrame:
    """Join each entry to the ``review_id`` at its position in ``scoring_order``, and add a ``status``.

    The status is 'unknown_file' for an unknown split or fold, 'no_review' for an out-of-range position,
    'unusable' if the probability is missing or outside [0, 1], and 'linked' otherwise.
    """
    # All folds score the same list of test reviews, but each has its own list of validation reviews.
    keyed_entries = entries.withColumn(
        "list_no", when(col("split") == "val", col("fold")).otherwise(0)
    )
    reviews = scoring_order.select(
        "split", zeroifnull("own_fold").alias("list_no"), "id", "review_id"
    )
    status = (
        when(~(col("split").isin(*SPLITS) & col("fold").isin(*FOLDS)), "unknown_file")
        .when(isnull("review_id"), "no_review")
        .when(col("probability").between(0, 1), LINKED)
        .otherwise("unusable")
    )
    joined = keyed_entries.join(reviews, ["split", "list_no", "id"], "left")
    return joined.select(
        *PREDICTION_FILE_KEY,
        "id",
        "review_id",
        "probability",
        "category",
        status.alias("status"),
    )


def get_unlinked_outputs(outputs: DataFrame) -> DataFrame:
    """Return the rows from :func:`link_reviews` that yield no prediction, each with its ``reason``."""
    return outputs.filter(col("status") != LINKED).withColumnRenamed("status", "reason")


def wrong_lengths(outputs: DataFrame, folds: Folds, n_test_reviews: int) -> DataFrame:
    """Return the files from :func:`link_reviews` whose output and review counts differ, as they may be misaligned."""
    n_reviews = when(
        col("split") == "val", lookup_by_index(folds.val_sizes, "fold", "bigint")
    ).otherwise(n_test_reviews)
    counts = (
        outputs.filter("status != 'unknown_file'")
        .groupBy(*PREDICTION_FILE_KEY)
        .agg(count("*").alias("n_outputs"))
    )
    return counts.withColumn("n_reviews", n_reviews).filter("n_outputs != n_reviews")


def count_invalid_outputs(outputs: DataFrame) -> DataFrame:
    """Return the entry count, null-probability count and first invalid id per model, split and fold."""
    unusable_id = when(isnull("probability"), col("id"))
    return outputs.groupBy(*PREDICTION_FILE_KEY).agg(
        count("*").alias("n_entries"),
        count(unusable_id).alias("n_unusable"),
        F.min(unusable_id).alias("first_id"),
    )

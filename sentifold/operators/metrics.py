"""Evaluation metrics for out-of-fold predictions (model, fold, probability, sentiment)."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    inline_outer,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from sentifold.functions.scores import binarize, log_loss_from_probability
from sentifold.operators.predictions import feature_names, pivot_by_model
from sentifold.settings import ALL_FOLDS, ALL_MODELS

CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def _predicted_class() -> Column:
    return binarize(col("probability"), 0.5)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def model_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy and binary cross-entropy per model, pooled across all folds."""
    n_correct = count_if(_predicted_class() == col("sentiment"))
    return predictions_df.groupBy("model").agg(
        count("*").alias("n_reviews"),
        n_correct.alias("n_correct"),
        (n_correct / count("*")).alias("accuracy"),
        avg(log_loss_from_probability(col("probability"), col("sentiment"))).alias(
            "log_loss"
        ),
    )


def class_report(predictions_df: DataFrame) -> DataFrame:
    """Compute each model's precision, recall, F1 and support, per class and as micro, macro and weighted averages."""

    def build_report_row(scope: str, values: list[Column], support: Column) -> Column:
        score_cols = [value.alias(score) for value, score in zip(values, CLASS_SCORES)]
        return struct(lit(scope).alias("scope"), *score_cols, support.alias("support"))

    def compute_class_scores(label: int) -> tuple[list[Column], Column]:
        is_predicted = _predicted_class() == label
        is_actual = col("sentiment") == label
        tp = count_if(is_predicted & is_actual)
        n_predicted = count_if(is_predicted)
        support = count_if(is_actual)
        return [
            _safe_divide(tp, n_predicted),
            _safe_divide(tp, support),
            _safe_divide(2 * tp, n_predicted + support),
        ], support

    (neg_scores, n_neg), (pos_scores, n_pos) = compute_class_scores(
        0
    ), compute_class_scores(1)
    total = count("*")
    accuracy = count_if(_predicted_class() == col("sentiment")) / total
    report_rows = array(
        build_report_row("0", neg_scores, n_neg),
        build_report_row("1", pos_scores, n_pos),
        build_report_row("micro", [accuracy] * len(CLASS_SCORES), total),
        build_report_row(
            "macro", [(a + b) / 2 for a, b in zip(neg_scores, pos_scores)], total
        ),
        build_report_row(
            "weighted",
            [(a * n_neg + b * n_pos) / total for a, b in zip(neg_scores, pos_scores)],
            total,
        ),
    )
    return (
        predictions_df.groupBy("model")
        .agg(report_rows.alias("scopes"))
        .select("model", inline_outer("scopes"))
    )


def compute_fold_accuracies(predictions_df: DataFrame) -> DataFrame:
    """Return (model, fold, n_predictions, accuracy) for each model and fold."""
    is_correct = (_predicted_class() == col("sentiment")).cast("int")
    return predictions_df.groupBy("model", "fold").agg(
        count("*").alias("n_predictions"), avg(is_correct).alias("accuracy")
    )


def summarize_accuracy(fold_accuracies_df: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_fold_accuracies` by (model, fold), model (fold -1), fold (model 'all') and overall.

    Each (model, fold) pair has equal weight, regardless of its number of predictions.
    """
    return (
        fold_accuracies_df.cube("model", "fold")
        .agg(
            count("*").cast("int").alias("n_cells"),
            F.sum("n_predictions").alias("n_predictions"),
            avg("accuracy").alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
        )
        .fillna({"model": ALL_MODELS, "fold": ALL_FOLDS})
    )


def compute_pairwise_agreement(
    predictions_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute correctness counts, agreement and correlation for each model pair, on the reviews both predict.

    Predictions are pivoted to one row per review to avoid a self-join.
    """
    model_cols = sorted(zip(models, feature_names(models)))
    pairs = [
        struct(
            lit(a).alias("model_a"),
            lit(b).alias("model_b"),
            col(col_a).alias("a"),
            col(col_b).alias("b"),
        )
        for (a, col_a), (b, col_b) in itertools.combinations(model_cols, 2)
    ]
    if not pairs:
        raise ValueError("at least two models are needed")
    pairs_df = pivot_by_model(
        predictions_df, ["review_id", "sentiment"], models
    ).select("sentiment", inline(array(*pairs)))
    a_correct, b_correct = (
        binarize(col(side), 0.5) == col("sentiment") for side in "ab"
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        pairs_df.dropna()
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("n_reviews"),
            count_if(a_correct & b_correct).alias("both_right"),
            count_if(a_correct & ~b_correct).alias("only_a_right"),
            count_if(~a_correct & b_correct).alias("only_b_right"),
            count_if(~a_correct & ~b_correct).alias("both_wrong"),
            avg((a_correct == b_correct).cast("int")).alias("agreement"),
            when(both_have_variance, correlation).alias("correlation"),
        )
    )

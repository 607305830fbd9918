"""Prediction streams in which the latest score takes precedence, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    flatten,
    get,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from sentifold.functions.scores import array_sum, binarize
from sentifold.operators.ensembles import blend
from sentifold.operators.predictions import feature_names, recency_key, usable
from sentifold.runtime import run_in_parallel, staged
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output
from sentifold.streaming.live_table import (
    LiveTable,
    upsert_live_tables,
    build_id_range_filter,
    run_streams,
)

# Maps each confusion matrix cell to its (predicted, actual) classes.
OUTCOMES = {
    "true_pos": (1, 1),
    "false_pos": (1, 0),
    "true_neg": (0, 0),
    "false_neg": (0, 1),
}


def blend_prediction_stream(
    predictions_df: DataFrame,
    test_reviews_df: DataFrame,
    models: Sequence[str],
    weights: Sequence[float],
    output: Output,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return the weighted blend for each test review scored by all models.

    Each review's state holds the latest probability per model and fold. A batch rewrites only the reviews it contains.
    """

    def get_latest_probabilities(model: str) -> Column:
        fold_conditions = [
            (col("model") == model) & (col("fold") == fold) for fold in FOLDS
        ]
        return array_compact(
            array(
                *[
                    F.max(when(condition, recency_key()))["probability"]
                    for condition in fold_conditions
                ]
            )
        )

    test_predictions_df = usable(predictions_df, models).filter(col("split") == "test")
    latest_df = test_predictions_df.groupBy("review_id").agg(
        array(*map(get_latest_probabilities, models)).alias("by_model")
    )
    means = [
        try_divide(array_sum(get("by_model", i)), size(get("by_model", i)))
        for i in range(len(models))
    ]
    features_df = latest_df.withColumns(dict(zip(feature_names(models), means)))
    blended_df = (
        blend(features_df, weights, models)
        .filter(col("probability").isNotNull())
        .join(test_reviews_df.select("review_id"), "review_id", "left_semi")
        .select(
            "review_id",
            size(flatten("by_model")).alias("n_predictions"),
            "probability",
            "category",
        )
    )
    return upsert_live_tables(
        {"blend": (blended_df, ["review_id"])}, output, trigger_interval
    )["blend"]


def _outcome_counts(outcomes_df: DataFrame, sign: int) -> DataFrame:
    """Convert each (model, fold, predicted, sentiment) row to signed confusion count deltas."""
    delta_exprs = [
        f"{sign} * bigint(predicted = {predicted} and sentiment = {actual}) as {name}"
        for name, (predicted, actual) in OUTCOMES.items()
    ]
    return outcomes_df.selectExpr("model", "fold", *delta_exprs)


def _aggregate_confusion_counts(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("model", "fold").agg(
        *[F.sum(name).alias(name) for name in OUTCOMES]
    )
    return totals_df.withColumn(
        "accuracy", expr(f"(true_pos + true_neg) / ({' + '.join(OUTCOMES)})")
    )


def update_confusion_counts(
    predictions_df: DataFrame,
    labels_df: DataFrame,
    models: Sequence[str],
    output: Output,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return ``metrics``, the confusion counts and accuracy per model and fold.

    Spark's state holds each prediction's latest score, and ``outcomes`` stores its last counted outcome. Each batch
    retracts the previous outcomes of its predictions from the counts and adds the new ones. It scans only its own
    id ranges of the outcomes, and of the labels if they are stored in id order.
    """
    key = ["review_id", "model", "fold"]
    validation_df = usable(predictions_df, models).filter(col("split") == "val")
    latest_df = validation_df.groupBy(key).agg(
        binarize(F.max(recency_key())["probability"], 0.5).alias("predicted")
    )
    schema = StructType([*latest_df.schema, labels_df.schema["sentiment"]])
    outcomes = LiveTable(output / "outcomes", schema, key, sorted_by="review_id")
    metrics = LiveTable(
        output / "metrics",
        _aggregate_confusion_counts(_outcome_counts(outcomes.read(0), 1)).schema,
        ["model", "fold"],
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as incoming_df:
            id_range_filter = build_id_range_filter(incoming_df, "review_id")
            new_outcomes_df = incoming_df.join(
                labels_df.filter(id_range_filter), ["review_id", "fold"]
            ).select(schema.names)
            prior_outcomes_df = (
                outcomes.read(before=batch_id)
                .filter(id_range_filter)
                .join(incoming_df, key, "left_semi")
            )
            deltas_df = _outcome_counts(new_outcomes_df, 1).union(
                _outcome_counts(prior_outcomes_df, -1)
            )
            totals_df = _aggregate_confusion_counts(
                deltas_df.union(metrics.read(before=batch_id).drop("accuracy"))
            )
            run_in_parallel(
                output.spark,
                [
                    lambda: outcomes.record(new_outcomes_df, batch_id),
                    lambda: metrics.record(totals_df, batch_id),
                ],
            )

    run_streams({"metrics": (latest_df, update_metrics)}, output, trigger_interval)
    return metrics.read()

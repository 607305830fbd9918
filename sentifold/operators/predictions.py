"""Validation, deduplication, coverage checks and out-of-fold features for ingested predictions."""

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnan,
    isnull,
    size,
    struct,
    when,
)

from sentifold.operators.folds import Folds
from sentifold.runtime import create_local_dataframe
from sentifold.settings import PREDICTION_FILE_KEY, FOLDS, NETWORKS

SPLITS = ("val", "test")


def _validation_rules(models: Sequence[str]) -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by rejection reason."""
    return {
        "unknown_model": col("model").isin(*models),
        "unknown_split": col("split").isin(*SPLITS),
        "unknown_fold": col("fold").isin(*FOLDS),
        "no_probability": col("probability").isNotNull() & ~isnan("probability"),
        "probability_out_of_range": col("probability").between(0, 1),
    }


def usable(predictions_df: DataFrame, models: Sequence[str] = NETWORKS) -> DataFrame:
    """Return the rows that pass all validation rules, with ``probability`` cast to double."""
    for rule in _validation_rules(models).values():
        predictions_df = predictions_df.filter(rule)
    return predictions_df.withColumn("probability", col("probability").cast("double"))


def unusable(predictions_df: DataFrame, models: Sequence[str] = NETWORKS) -> DataFrame:
    """Return the rows that fail validation, with the first failed rule as ``reason``."""
    reason = coalesce(
        *[
            when(rule, None).otherwise(name)
            for name, rule in _validation_rules(models).items()
        ]
    )
    return predictions_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def recency_key() -> Column:
    """Return the sort key for deduplication: latest ``written_at``, with ties broken by highest probability."""
    return struct("written_at", "probability")


def get_latest_predictions(
    predictions_df: DataFrame, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Return the latest valid prediction per model, split, fold and review, regardless of arrival order."""
    # Spark uses a sort-based aggregate here, which is fastest with the highest-cardinality key first.
    latest_df = (
        usable(predictions_df, models)
        .groupBy("review_id", *PREDICTION_FILE_KEY)
        .agg(F.max(recency_key()).alias("latest"))
    )
    return latest_df.select(
        *PREDICTION_FILE_KEY, "review_id", "latest.probability", "latest.written_at"
    )


def filter_test_predictions(latest_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the test predictions whose review exists in ``test_df``."""
    return latest_df.filter(col("split") == "test").join(
        test_df.select("review_id"), "review_id", "left_semi"
    )


def _with_own_fold(latest_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    reviews_df = labelled_df.select(
        "review_id", "sentiment", col("fold").alias("own_fold")
    )
    return latest_df.filter(col("split") == "val").join(reviews_df, "review_id")


def filter_out_of_fold(latest_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return validation predictions from the fold that held each review out, with the review's ``sentiment``."""
    return (
        _with_own_fold(latest_df, labelled_df)
        .filter("fold = own_fold")
        .drop("own_fold")
    )


def find_leaked_predictions(latest_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return validation predictions from folds whose training set included the review."""
    leaked_df = _with_own_fold(latest_df, labelled_df).filter("fold != own_fold")
    return leaked_df.select("model", "fold", "review_id", "own_fold", "probability")


def compute_coverage(
    latest_df: DataFrame,
    folds: Folds,
    test_df: DataFrame,
    models: Sequence[str] = NETWORKS,
) -> DataFrame:
    """Count the expected, found, missing and unexpected reviews in each of a model's ten prediction files."""
    val_keys_df = folds.labelled.selectExpr(
        "'val' as split", "review_id", "fold as own_fold"
    )
    test_keys_df = test_df.selectExpr("'test' as split", "review_id", "-1 as own_fold")
    actual_df = (
        latest_df.join(
            val_keys_df.unionByName(test_keys_df), ["split", "review_id"], "left"
        )
        .groupBy(*PREDICTION_FILE_KEY)
        .agg(
            count("*").alias("n_present"),
            count_if(expr("own_fold in (fold, -1)")).alias("n_found"),
        )
    )
    sizes = {"val": folds.val_sizes, "test": [test_df.count()] * len(FOLDS)}
    expected_df = create_local_dataframe(
        latest_df.sparkSession,
        [
            (model, split, fold, sizes[split][fold])
            for model, split, fold in itertools.product(models, SPLITS, FOLDS)
        ],
        "model string, split string, fold int, n_expected bigint",
    )
    counts_df = expected_df.join(actual_df, list(PREDICTION_FILE_KEY), "left").fillna(0)
    return counts_df.selectExpr(
        *PREDICTION_FILE_KEY,
        "n_expected",
        "n_found",
        "n_expected - n_found as n_missing",
        "n_present - n_found as n_unexpected",
        "n_found = n_expected and n_found = n_present as complete",
    )


def feature_names(models: Sequence[str]) -> list[str]:
    """Return the name of each model's pivoted probability column."""
    names = [
        "p_" + re.sub(r"\W", "_", model.lower(), flags=re.ASCII) for model in models
    ]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"one or more models with distinct names are needed, not {tuple(models)}"
        )
    return names


def pivot_by_model(
    predictions_df: DataFrame, key_cols: Sequence[str], models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Pivot to one row per key, with each model's mean probability as ``p_<model>`` (null if missing)."""
    means = [avg(when(col("model") == model, col("probability"))) for model in models]
    return predictions_df.groupBy(*key_cols).agg(
        *[mean.alias(name) for mean, name in zip(means, feature_names(models))]
    )


def with_out_of_fold_features(
    latest_df: DataFrame, labelled_df: DataFrame, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Add each model's out-of-fold probability to all labelled reviews (null if missing)."""
    features_df = pivot_by_model(
        latest_df.filter(col("split") == "val"), ["review_id", "fold"], models
    )
    return labelled_df.join(features_df, ["review_id", "fold"], "left")


def with_fold_averaged_features(
    latest_df: DataFrame, test_df: DataFrame, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Add each model's mean probability across folds to all test reviews (null if missing)."""
    features_df = pivot_by_model(
        latest_df.filter(col("split") == "test"), ["review_id"], models
    )
    return test_df.join(features_df, "review_id", "left")


def find_missing_models(
    features_df: DataFrame, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Return (review_id, missing_models) for rows missing at least one model's probability."""
    missing_models = [
        when(isnull(name), model) for model, name in zip(models, feature_names(models))
    ]
    missing_df = features_df.select(
        "review_id", array_compact(array(*missing_models)).alias("missing_models")
    )
    return missing_df.filter(size("missing_models") > 0)

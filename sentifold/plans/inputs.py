"""Input readers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sentifold.functions.scores import binarize
from sentifold.operators import logits
from sentifold.operators.folds import Folds
from sentifold.operators.predictions import (
    get_latest_predictions,
    with_out_of_fold_features,
)
from sentifold.operators.reviews import union_splits, build_scoring_order
from sentifold.operators.tokenizers import BytePairs, WordPieces
from sentifold.settings import NETWORKS
from sentifold.sources.outputs import Output
from sentifold.sources.prediction_store import PredictionStore
from sentifold.sources.raw_files import read_lines, read_probability_files
from sentifold.sources.tables import read_table


def folds(spark: SparkSession, data_dir: str) -> Folds:
    """Split the train reviews into five folds."""
    return Folds.of(read_table(spark, data_dir, "train_reviews"))


def read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train reviews with their assigned ``fold``."""
    return folds(spark, data_dir).labelled


def read_validated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_labelled_reviews`, but first validate that each fold's train and val sets are disjoint."""
    return folds(spark, data_dir).checked().labelled


def read_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test reviews into one DataFrame with a ``split`` column."""
    return union_test_reviews(read_table(spark, data_dir, "train_reviews"), data_dir)


def union_test_reviews(train: DataFrame, data_dir: str) -> DataFrame:
    """Union ``train`` with the test reviews, which have no fold and use their id as the sort key ``row_no``."""
    test = read_table(train.sparkSession, data_dir, "test_reviews")
    return union_splits(train, test.withColumn("row_no", col("review_id")))


def corpus_lines(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    """Read corpus lines from the file or directory at ``path`` if given, otherwise from the ``corpus_lines`` table."""
    return (
        read_lines(spark, path, with_place=True)
        if path
        else read_table(spark, data_dir, "corpus_lines")
    )


def load_wordpiece_tokenizer(
    spark: SparkSession, data_dir: str, cased: bool = False
) -> WordPieces:
    """Load the masked network's WordPiece tokenizer."""
    return WordPieces.load(read_table(spark, data_dir, "wordpiece_vocab"), cased)


def load_bpe_tokenizer(spark: SparkSession, data_dir: str) -> BytePairs:
    """Load the causal network's BPE tokenizer."""
    return BytePairs.load(
        read_table(spark, data_dir, "bpe_vocab"),
        read_table(spark, data_dir, "bpe_merges"),
    )


def read_latest_predictions(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Read the latest probability per model, split, fold and review, using the prediction store if one exists."""
    store = PredictionStore(Output(spark, str(data_dir)))
    if store.exists():
        return store.read().filter(col("model").isin(*models))
    return get_latest_predictions(read_table(spark, data_dir, "predictions"), models)


def read_linked_outputs(
    train_folds: Folds, data_dir: str, probabilities_dir: str | None = None
) -> DataFrame:
    """Read network outputs from ``logit_batches``, or from ``probabilities_dir`` if given, and join them to reviews."""
    spark = train_folds.reviews.sparkSession
    if probabilities_dir:
        entries = read_probability_files(spark, probabilities_dir).withColumn(
            "category", binarize(col("probability"), 0.5)
        )
    else:
        entries = logits.with_probabilities(
            logits.flatten_batches(read_table(spark, data_dir, "logit_batches"))
        )
    return logits.link_reviews(
        entries, build_scoring_order(train_folds, read_test_review_ids(spark, data_dir))
    )


def read_test_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the test reviews."""
    return read_table(spark, data_dir, "test_reviews").select("review_id")


def read_stacking_features(
    spark: SparkSession, data_dir: str, models: Sequence[str] = NETWORKS
) -> DataFrame:
    """Return (review_id, fold, sentiment, p_<model>...) for reviews with out-of-fold predictions from all models."""
    labels = read_labelled_reviews(spark, data_dir).select(
        "review_id", "fold", "sentiment"
    )
    return with_out_of_fold_features(
        read_latest_predictions(spark, data_dir, models), labels, models
    ).dropna()

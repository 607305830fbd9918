"""Jobs that order the stored reviews and split them into folds and batches.

Labelled reviews are stored pre-shuffled, ordered by ``row_no``. Cross-validation splits them into five
contiguous folds of ceil(n/5) reviews. Each fold holds out its own reviews ('val') and trains on the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from sentifold.operators.batches import group_into_batches, build_training_batches
from sentifold.operators.folds import (
    compute_class_balance,
    build_fold_splits,
    select_train_eval_rows,
    shuffled,
)
from sentifold.operators.reviews import build_scoring_order
from sentifold.plans import inputs
from sentifold.settings import ALL_FOLDS, SHUFFLE_SEED, TRAINING_SEED
from sentifold.sources.tables import read_table


def shuffle_reviews(
    spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED
) -> DataFrame:
    """Shuffle the labelled reviews deterministically and assign five folds from the new order.

    The order depends only on ``seed`` and the set of ids, so it is reproducible on any cluster.

    Returns (review_id, sentiment, pos, fold).
    """
    return shuffled(
        read_table(spark, data_dir, "train_reviews").select("review_id", "sentiment"),
        seed,
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labelled reviews from 0 in stored order and split them into five contiguous folds.

    Returns (review_id, pos, fold, fold_pos), where ``fold_pos`` is the index within the fold.
    """
    return inputs.folds(spark, data_dir).numbered.select(
        "review_id", "pos", "fold", "fold_pos"
    )


def kfold_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fold's training and validation reviews in row order; fail if the splits overlap.

    Returns (fold, review_id, split, split_pos, sentiment), where ``split_pos`` is the index within the split.
    """
    folds = inputs.folds(spark, data_dir).checked()
    return build_fold_splits(folds.numbered, folds.val_sizes).select(
        "fold", "review_id", "split", "split_pos", "sentiment"
    )


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each fold's training and validation splits.

    An imbalanced fold indicates that the stored order is poorly shuffled. A class with no reviews still gets a row.

    Returns (fold, split, sentiment, n_reviews, share).
    """
    return compute_class_balance(inputs.read_labelled_reviews(spark, data_dir))


def training_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first n training reviews of each fold for measuring training accuracy.

    n is the fold's validation size, so both accuracies use the same sample size. The text is not cleaned.

    Returns (fold, review_id, probe_pos, sentiment, text).
    """
    return select_train_eval_rows(inputs.folds(spark, data_dir)).select(
        "fold", "review_id", "probe_pos", "sentiment", "text"
    )


def scoring_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 64,
    drop_short: bool = False,
    max_batches: int | None = None,
) -> DataFrame:
    """Batch each fold's validation reviews and the test reviews (fold -1), preserving their order.

    Network outputs have no review id, so they are later joined back to the reviews by position.
    Per split and fold, ``drop_short`` drops an incomplete last batch and ``max_batches`` keeps the first n batches.

    Returns (split, fold, batch_no, review_ids, n_reviews).
    """
    scoring_order = build_scoring_order(
        inputs.folds(spark, data_dir), inputs.read_test_review_ids(spark, data_dir)
    )
    scoring_rows = scoring_order.withColumns(
        {"fold": coalesce("own_fold", lit(ALL_FOLDS)), "pos": col("id")}
    )
    batches = group_into_batches(
        scoring_rows,
        ["split", "fold"],
        ["review_id"],
        batch_size,
        drop_short,
        max_batches,
    )
    return batches.selectExpr(
        "split",
        "fold",
        "batch_no",
        "members.review_id as review_ids",
        "size(members) as n_reviews",
    )


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch_size: int = 8,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Reshuffle each fold's training reviews every epoch and group them into full batches with labels.

    Each epoch's last batch is dropped if incomplete. ``update_no`` numbers a fold's batches from 1
    across all epochs.

    Returns (fold, epoch, batch_no, update_no, review_ids, sentiments).
    """
    return build_training_batches(
        inputs.folds(spark, data_dir), epochs, batch_size, seed
    )

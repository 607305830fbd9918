"""Per-fold word vocabularies, built from each fold's training reviews only.

Words are counted in a single pass, using each review's held-out fold. A fold's training count is the total
minus its held-out count, which avoids duplicating the text for each of the five folds.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    posexplode_outer,
    try_divide,
    when,
)

from sentifold.operators.lookup import occurrences, encode_tokens
from sentifold.operators.ordering import with_group_row_number, bucket_by_sort_order
from sentifold.runtime import materialize, create_local_dataframe
from sentifold.settings import FOLDS

MIN_FREQUENCY = 10
UNKNOWN_WORD_ID = 0


def per_fold_array(column_for_fold: Callable[[int], Column]) -> Column:
    """Build an array column with one element per fold."""
    return array(*map(column_for_fold, FOLDS))


def count_words(reviews: DataFrame) -> DataFrame:
    """Count words across all tokenized reviews, returning (word, n_occurrences)."""
    return (
        occurrences(reviews)
        .dropna()
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
    )


def count_training_words(
    reviews: DataFrame, min_count: int, words: Column | str = "tokens"
) -> DataFrame:
    """Return (fold, word, n_occurrences, n_positive) for words seen at least ``min_count`` times in a fold's training set."""
    labelled_words = occurrences(
        reviews.filter("fold is not null"), "fold", "sentiment", words=words
    )

    def training_counts(fold: int) -> Column:
        is_train = f"fold != {fold}"
        is_train_positive = f"fold != {fold} and sentiment = 1"
        return expr(
            f"struct(count_if({is_train}) as n_occurrences, count_if({is_train_positive}) as n_positive)"
        )

    counts = (
        labelled_words.filter("word is not null")
        .groupBy("word")
        .agg(per_fold_array(training_counts).alias("folds"))
    )
    by_fold = counts.select("word", posexplode_outer("folds").alias("fold", "counts"))
    return by_fold.select("fold", "word", "counts.*").filter(
        col("n_occurrences") >= max(min_count, 1)
    )


def build_fold_vocabularies(
    reviews: DataFrame, min_frequency: int = MIN_FREQUENCY
) -> DataFrame:
    """Return (fold, word, word_id, n_occurrences), assigning IDs from 1 by descending count and then by word."""
    counts = count_training_words(reviews, min_frequency).drop("n_positive")
    order_by = [desc("n_occurrences"), "word"]
    ranked = with_group_row_number(
        bucket_by_sort_order(counts, "fold", *order_by), ["fold"], order_by, "rank"
    )
    return ranked.select(
        "fold", "word", (col("rank") + 1).cast("int").alias("word_id"), "n_occurrences"
    )


def pivot_by_fold(df: DataFrame, value_col: str) -> DataFrame:
    """Pivot to one row per word with ``<value_col>_<fold>`` columns and materialize, so one lookup covers all folds."""
    columns = [
        F.max(when(col("fold") == fold, col(value_col))).alias(f"{value_col}_{fold}")
        for fold in FOLDS
    ]
    return materialize(df.groupBy("word").agg(*columns))


def with_word_ids(
    reviews: DataFrame, key_cols: Sequence[str], vocabularies: DataFrame
) -> DataFrame:
    """Replace ``tokens`` in materialized reviews with ``ids_by_fold``, which holds one array of word IDs per fold."""
    encoded = encode_tokens(
        reviews, key_cols, pivot_by_fold(vocabularies, "word_id"), UNKNOWN_WORD_ID
    )
    return encoded.withColumn("ids_by_fold", array("tokens.*")).drop("tokens")


def compute_oov_rates(
    reviews: DataFrame, min_frequency: int = MIN_FREQUENCY
) -> DataFrame:
    """Compute token counts and out-of-vocabulary (OOV) statistics for each fold's train, val and test splits."""

    def count_by_split(fold: int) -> Column:
        return expr(
            f"struct(count_if(fold != {fold}) as train, count_if(fold = {fold}) as val)"
        )

    by_word = occurrences(reviews, "fold").filter("word is not null").groupBy("word")
    counts = (
        by_word.agg(
            per_fold_array(count_by_split).alias("folds"),
            count_if(isnull("fold")).alias("test"),
        )
        .select(posexplode_outer("folds").alias("fold", "counts"), "test")
        .select("fold", "counts.*", "test")
    )
    zero_counts = create_local_dataframe(
        reviews.sparkSession,
        itertools.product(FOLDS, [0], [0], [0]),
        "fold int, train bigint, val bigint, test bigint",
    )
    flagged = counts.unionByName(zero_counts).withColumn(
        "unknown", col("train") < max(min_frequency, 1)
    )
    oov_count = when(col("unknown"), col("n")).otherwise(0)
    return (
        flagged.unpivot(["fold", "unknown"], ["train", "val", "test"], "split", "n")
        .groupBy("fold", "split")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.sum(oov_count).alias("n_unknown"),
            count_if(oov_count > 0).alias("n_unknown_words"),
        )
        .withColumn("unknown_rate", try_divide("n_unknown", "n_tokens"))
    )

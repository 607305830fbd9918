"""Single-pass text profiling: style features, vocabulary statistics and length distributions."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    least,
    lit,
    size,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    zeroifnull,
)

from sentifold.operators.folds import explode_all_folds
from sentifold.operators.lookup import occurrences
from sentifold.runtime import create_local_dataframe
from sentifold.settings import FOLDS

# A theta sketch with 2**14 entries has a standard error of 0.8%, and is exact below that many distinct words.
SKETCH_SIZE_BITS = 14

# Partial sketches are first merged into this many groups, so that no single task has to read them all.
SKETCH_MERGE_GROUPS = 1024

# Content-independent style features, as SQL expressions over a review's tokens; 0 for empty reviews.
STYLE_FEATURES = {
    "log_length": "ln(1 + size(tokens))",
    "token_length": "try_divide(length(array_join(tokens, '')), size(tokens))",
    "distinct_share": "try_divide(size(array_distinct(tokens)), size(tokens))",
    "exclamation_share": "1 - try_divide(size(array_remove(tokens, '!')), size(tokens))",
    "question_share": "1 - try_divide(size(array_remove(tokens, '?')), size(tokens))",
}


def _merge_group() -> Column:
    return (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("team")


def with_style_features(reviews_df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the :data:`STYLE_FEATURES` columns."""
    features = {name: zeroifnull(F.expr(expr)) for name, expr in STYLE_FEATURES.items()}
    return reviews_df.withColumns(features).drop("tokens")


def estimate_vocabulary_sizes(reviews_df: DataFrame) -> DataFrame:
    """Compute exact token counts and approximate distinct word counts for each fold's train and val splits.

    Each fold's held-out reviews are sketched once, then the sketches are unioned. Theta sketches retain the
    smallest hashes, so the result does not depend on partitioning.
    """
    sketches_df = (
        occurrences(reviews_df, "fold")
        .groupBy("fold", _merge_group())
        .agg(
            count("word").alias("n_tokens"),
            theta_sketch_agg("word", SKETCH_SIZE_BITS).alias("words"),
        )
    )
    estimate = theta_sketch_estimate(theta_union_agg("words", SKETCH_SIZE_BITS))
    grouped_sketches = explode_all_folds(sketches_df).groupBy("fold", "split")
    sizes_df = grouped_sketches.agg(
        F.sum("n_tokens").alias("n_tokens"), estimate.alias("distinct_words")
    )
    all_splits_df = create_local_dataframe(
        reviews_df.sparkSession,
        itertools.product(FOLDS, ("train", "val")),
        "fold int, split string",
    )
    return all_splits_df.join(sizes_df, ["fold", "split"], "left").fillna(0)


def frequent_words(reviews_df: DataFrame, min_support: float) -> DataFrame:
    """Find each class's words with a relative frequency of at least ``min_support``, and none below half of that.

    Frequent-item sketches are shuffled instead of words. A sketch with k counters has an error below
    3.5 / k of the token count; k is chosen to keep that under a quarter of ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    n_counters = math.ceil(16 / min_support)
    sketches_df = (
        occurrences(reviews_df, "sentiment")
        .filter("word is not null")
        .groupBy("sentiment", _merge_group())
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {n_counters}) as words"),
            count("*").alias("n_tokens"),
        )
    )
    top_k_df = sketches_df.groupBy("sentiment").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(words, {n_counters}), {top_k}) as top"
        ),
        F.sum("n_tokens").alias("class_tokens"),
    )
    words_df = top_k_df.select(
        "sentiment", inline("top").alias("word", "est_occurrences"), "class_tokens"
    )
    return words_df.filter(
        col("est_occurrences") >= 0.75 * min_support * col("class_tokens")
    )


def _length_histogram(encoded_df: DataFrame) -> DataFrame:
    """Return (split, length, count). It stays small: k distinct lengths require at least k * (k - 1) / 2 tokens."""
    return (
        encoded_df.select("split", size("token_ids").alias("length"))
        .groupBy("split", "length")
        .count()
    )


def compute_length_quantiles(
    encoded_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``token_ids`` length percentiles per split from a histogram, which is smaller than a sketch."""
    split_window = Window.partitionBy("split")
    cumulative_df = _length_histogram(encoded_df).withColumns(
        {
            "n_reviews": F.sum("count").over(split_window),
            "n_up_to": F.sum("count").over(split_window.orderBy("length")),
        }
    )
    return (
        cumulative_df.withColumn("pct", explode(lit(list(percentiles))))
        .filter("n_up_to * 100 >= n_reviews * pct")
        .groupBy("split", "pct", "n_reviews")
        .agg(F.min("length").alias("n_tokens"))
    )


def compute_truncation_and_padding(
    encoded_df: DataFrame, max_lengths: Sequence[int]
) -> DataFrame:
    """Compute truncation and padding per split and maximum length, reserving two positions for special tokens."""
    length = col("length")
    n_reviews = col("count")
    capacity = col("max_length") - 2
    truncated_length = least(length, capacity)
    return (
        _length_histogram(encoded_df)
        .withColumn("max_length", explode(lit(list(max_lengths))))
        .groupBy("split", "max_length")
        .agg(
            F.sum(n_reviews).alias("n_reviews"),
            F.sum(when(length > capacity, n_reviews).otherwise(0)).alias("n_truncated"),
            F.sum(n_reviews * truncated_length).alias("tokens_kept"),
            F.sum(n_reviews * (length - truncated_length)).alias("tokens_lost"),
            F.sum(n_reviews * (capacity - truncated_length)).alias("padding"),
        )
    )

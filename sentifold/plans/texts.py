"""Jobs for text cleaning, sentence splitting, tokenization and word counts.

``split`` is 'train' for labelled reviews and 'test' for unlabelled ones. Null text is treated as empty.
The text processing rules are defined in :mod:`sentifold.functions.text`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode, size

from sentifold.functions import text
from sentifold.operators import profiles
from sentifold.operators.reviews import cleaned, tokenize
from sentifold.operators.vocabulary import (
    MIN_FREQUENCY,
    build_fold_vocabularies,
    compute_oov_rates,
)
from sentifold.plans import inputs
from sentifold.settings import NO_LABEL
from sentifold.sources.tables import read_table


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove scraping artifacts (markup, entities and escape sequences) from all reviews.

    Applies a fixed list of replacements in order, decodes HTML character references once, then collapses
    consecutive spaces. The result is the input text for every model.

    Returns (split, review_id, label, text); test reviews get the label -1.
    """
    label = coalesce("sentiment", lit(NO_LABEL)).alias("label")
    return cleaned(inputs.read_all_reviews(spark, data_dir)).select(
        "split", "review_id", label, "text"
    )


def repair_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair Unicode in the cleaned reviews so that each word has a single representation.

    Fixes mojibake (UTF-8 decoded as Windows-1252), drops control characters other than tabs and line
    endings, and normalizes the text to NFC.

    Returns (split, review_id, text, changed).
    """
    repaired = clean_reviews(spark, data_dir).withColumn(
        "repaired", text.repair_characters(col("text"))
    )
    return repaired.selectExpr(
        "split", "review_id", "repaired as text", "repaired != text as changed"
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize dashes, punctuation spacing and whitespace in the cleaned reviews, preserving case.

    Returns (split, review_id, text).
    """
    return clean_reviews(spark, data_dir).select(
        "split", "review_id", text.standardize(col("text")).alias("text")
    )


def split_sentences(
    spark: SparkSession, data_dir: str, line_feed: str = ""
) -> DataFrame:
    """Split the cleaned reviews into trimmed sentences after each '.', '!' or '?' followed by whitespace.

    Each line feed is first replaced with ``line_feed``. The default concatenates adjacent lines; pass a space
    to allow a sentence boundary there.

    Returns (split, review_id, sentence_no, sentence).
    """
    sentence_cols = posexplode(text.sentences(col("text"), line_feed)).alias(
        "sentence_no", "sentence"
    )
    return clean_reviews(spark, data_dir).select("split", "review_id", sentence_cols)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned reviews into the lowercase tokens used by all word-level jobs.

    A token is a run of letters, a run of numeric characters, a line feed, or any other non-whitespace character.

    Returns (split, review_id, tokens, n_tokens).
    """
    reviews = tokenize(inputs.read_all_reviews(spark, data_dir))
    return reviews.select(
        "split", "review_id", "tokens", size("tokens").alias("n_tokens")
    )


def build_fold_vocabulary(
    spark: SparkSession, data_dir: str, min_frequency: int = MIN_FREQUENCY
) -> DataFrame:
    """Assign ids to the words that occur at least ``min_frequency`` times in each fold's training reviews.

    Ids start at 1, ordered by descending count and then by word; 0 is reserved for out-of-vocabulary words.
    A fold's held-out reviews never affect its vocabulary.

    Returns (fold, word, word_id, n_occurrences).
    """
    return build_fold_vocabularies(
        tokenize(inputs.read_labelled_reviews(spark, data_dir)), min_frequency
    )


def unknown_word_rates(
    spark: SparkSession, data_dir: str, min_frequency: int = MIN_FREQUENCY
) -> DataFrame:
    """Compute each fold's out-of-vocabulary rate on the training, validation and test splits.

    Returns (fold, split, n_tokens, n_unknown, n_unknown_words, unknown_rate); all counts are exact.
    """
    reviews = inputs.union_test_reviews(
        inputs.read_labelled_reviews(spark, data_dir), data_dir
    )
    return compute_oov_rates(tokenize(reviews), min_frequency)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count of each fold's training and validation splits without shuffling words.

    Returns (fold, split, n_tokens, distinct_words). Token counts are exact; the estimate is deterministic
    and has a standard error below 1%.
    """
    return profiles.estimate_vocabulary_sizes(
        tokenize(inputs.read_labelled_reviews(spark, data_dir))
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Preview the vocabulary by finding words with a relative frequency of at least ``share`` within a class.

    Words with a frequency below ``share / 2`` are never reported, and the frequency error is at most ``share / 2``.

    Returns (sentiment, word, est_occurrences, class_tokens).
    """
    return profiles.frequent_words(
        tokenize(read_table(spark, data_dir, "train_reviews")), share
    )

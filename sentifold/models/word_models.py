"""Text classifiers backed by word weight tables: naive Bayes and mean word log-odds.

Both are fitted from counts, with one aggregation for all folds, and scored with one lookup per word.
Input reviews have the schema (split, review_id, fold, sentiment, tokens); ``fold`` is null for test reviews.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    get,
    log,
    sqrt,
    struct,
    zeroifnull,
)

from sentifold.functions.literals import lookup_by_index
from sentifold.functions.scores import binarize, sigmoid
from sentifold.operators.folds import explode_scoring_folds, count_training_classes
from sentifold.operators.lookup import look_up_words, occurrences
from sentifold.operators.vocabulary import (
    MIN_FREQUENCY,
    per_fold_array,
    pivot_by_fold,
    count_training_words,
)
from sentifold.runtime import materialize
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output


def load_model_metadata(output: Output, kind: str) -> dict[str, Any]:
    """Load the saved models' metadata, raising ``ValueError`` if they are not of the given ``kind``."""
    metadata = output.details()
    if metadata.get("kind") != kind:
        raise ValueError(f"{output.folder} holds no models of the kind {kind}")
    return metadata


def _apply_weights(
    reviews: DataFrame,
    words: Column,
    weights: DataFrame,
    aggregate_weights: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate word weights per review and scoring fold, flattening the struct from ``aggregate_weights``."""
    weighted_words = look_up_words(
        occurrences(reviews, "review_id", "fold", words=words), weights
    )
    by_fold = per_fold_array(lambda fold: aggregate_weights(col(f"weight_{fold}")))
    scores = explode_scoring_folds(
        weighted_words.groupBy("review_id", "fold").agg(by_fold.alias("by_fold"))
    )
    return scores.withColumn("result", get("by_fold", "fold")).select(
        "fold", "split", "review_id", "result.*"
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Laplace-smoothed multinomial naive Bayes, with prior log-odds and word log-likelihood ratios per fold."""

    name: ClassVar[str] = "text_multinomial_bayes"
    priors: list[float]
    weights: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, output: Output, origin: str = "") -> "NaiveBayes":
        """Fit all folds, save a (fold, word, weight) table and return the reloaded models."""
        counts = materialize(count_training_words(reviews, MIN_FREQUENCY))
        positive_count = col("n_positive") + 1
        negative_count = col("n_occurrences") - col("n_positive") + 1
        totals = (
            counts.groupBy("fold")
            .agg(F.sum(negative_count), F.sum(positive_count))
            .collect()
        )
        totals_by_fold = {fold: sums for fold, *sums in totals}

        def compute_likelihood(count: Column, label: int) -> Column:
            return count / lookup_by_index(
                [totals_by_fold.get(fold, (1, 1))[label] for fold in FOLDS],
                "fold",
                "bigint",
            )

        weights = counts.select(
            "fold",
            "word",
            log(
                compute_likelihood(positive_count, 1)
                / compute_likelihood(negative_count, 0)
            ).alias("weight"),
        )
        priors = [
            math.log((n1 + 1) / (n0 + 1))
            for n0, n1 in zip(*count_training_classes(reviews))
        ]
        output.write(weights, ["fold"], kind=cls.name, priors=priors, origin=origin)
        return cls.load(output)

    @classmethod
    def load(cls, output: Output) -> "NaiveBayes":
        """Load the models saved by :meth:`fit`."""
        return cls(
            load_model_metadata(output, cls.name)["priors"],
            pivot_by_fold(output.read(), "weight"),
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Return (fold, split, review_id, log_odds, category) for each fold's validation set and the test set."""
        weight_sums = _apply_weights(
            reviews,
            col("tokens"),
            self.weights,
            lambda weight: struct(F.sum(weight).alias("log_odds")),
        )
        scores = weight_sums.withColumn(
            "log_odds",
            lookup_by_index(self.priors, "fold", "double") + zeroifnull("log_odds"),
        )
        return scores.withColumn("category", binarize(col("log_odds"), 0))

    @staticmethod
    def probability() -> Column:
        """Return the probability of class 1 for rows produced by :meth:`score`."""
        return sigmoid(col("log_odds"))


@dataclass(frozen=True)
class WordLogOdds:
    """Per-fold classifier that weights words by the smoothed log ratio of positive to negative document frequency."""

    name: ClassVar[str] = "text_word_log_odds"
    weights: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, output: Output, origin: str = "") -> "WordLogOdds":
        """Fit all folds, save a (fold, word, weight) table and return the reloaded models."""
        vocabulary = count_training_words(reviews, MIN_FREQUENCY)
        counts = count_training_words(reviews, 1, array_distinct("tokens")).join(
            vocabulary, ["fold", "word"], "left_semi"
        )
        negative_totals, positive_totals = count_training_classes(reviews)

        def compute_log_likelihood(
            n_reviews: Column, class_totals: list[int]
        ) -> Column:
            return log(
                (n_reviews + 1) / (lookup_by_index(class_totals, "fold", "bigint") + 2)
            )

        positive_count = col("n_positive")
        negative_count = col("n_occurrences") - col("n_positive")
        weight = compute_log_likelihood(
            positive_count, positive_totals
        ) - compute_log_likelihood(negative_count, negative_totals)
        output.write(
            counts.select("fold", "word", weight.alias("weight")),
            ["fold"],
            kind=cls.name,
            origin=origin,
        )
        return cls.load(output)

    @classmethod
    def load(cls, output: Output) -> "WordLogOdds":
        """Load the models saved by :meth:`fit`."""
        load_model_metadata(output, cls.name)
        return cls(pivot_by_fold(output.read(), "weight"))

    def score(self, reviews: DataFrame) -> DataFrame:
        """Return (fold, split, review_id, n_words, score, category), scoring by the mean weight of distinct words."""

        def aggregate_weights(weight: Column) -> Column:
            return struct(
                F.count(weight).cast("int").alias("n_words"),
                zeroifnull(avg(weight)).alias("score"),
            )

        scores = _apply_weights(
            reviews, array_distinct("tokens"), self.weights, aggregate_weights
        )
        return scores.withColumn("category", binarize(col("score"), 0))

    @staticmethod
    def probability() -> Column:
        """Estimate the probability of class 1 for rows produced by :meth:`score`. Confidence grows with word count."""
        return sigmoid(col("score") * sqrt("n_words"))

"""Logistic regression on hashed TF-IDF features, fitted per fold with MLlib.

Feature hashing bounds the model size regardless of vocabulary size. Input reviews have the schema
(review_id, fold, sentiment, tokens); ``fold`` is null for test reviews.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from sentifold.functions.scores import binarize
from sentifold.models.word_models import load_model_metadata
from sentifold.operators.folds import count_training_classes
from sentifold.runtime import run_in_parallel, materialize, get_shuffle_partitions
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output

N_FEATURES = 2**17
MIN_DOC_FREQ = 5
L1_STRENGTH = 0.8
L1_RATIO = 0.1
TOLERANCE = 1e-4
MAX_ITERATIONS = 200


def compute_term_counts(reviews: DataFrame, n_features: int) -> DataFrame:
    """Materialize (review_id, fold, sentiment, counts) for reuse across folds. No-op if ``counts`` already exists."""
    if "counts" in reviews.columns:
        return reviews
    term_counts = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=n_features
    ).transform(reviews)
    return materialize(term_counts.select("review_id", "fold", "sentiment", "counts"))


def _fit_fold(term_counts: DataFrame, fold: int, n_train: int) -> PipelineModel:
    # Cap the partition count, because each partition sends a dense vector on every iteration.
    train_df = term_counts.filter(col("fold") != fold).coalesce(
        get_shuffle_partitions(term_counts.sparkSession)
    )
    idf = IDF(inputCol="counts", outputCol="weighted", minDocFreq=MIN_DOC_FREQ).fit(
        train_df
    )
    normalizer = Normalizer(inputCol="weighted", outputCol="features")
    # Regularizing standardized weights keeps rare words from stalling the optimizer. The L1 term drops words
    # whose association with a class is at or below chance level, which scales as 1 / sqrt(n_train).
    regression = LogisticRegression(
        labelCol="sentiment",
        family="binomial",
        regParam=L1_STRENGTH / (L1_RATIO * math.sqrt(n_train)),
        elasticNetParam=L1_RATIO,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        aggregationDepth=3,
    )
    model = regression.fit(normalizer.transform(idf.transform(train_df)))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the regression of fold {fold} did not converge within {MAX_ITERATIONS} iterations"
        )
    return PipelineModel([idf, normalizer, model])


@dataclass(frozen=True)
class TfidfLogistic:
    """TF-IDF logistic regression per fold. Folds whose training set lacks a class use a constant probability."""

    name: ClassVar[str] = "text_tfidf_logistic"
    n_features: int
    models: Sequence[PipelineModel | float]

    @classmethod
    def fit(
        cls,
        reviews: DataFrame,
        output: Output,
        origin: str = "",
        n_features: int = N_FEATURES,
    ) -> "TfidfLogistic":
        """Fit all folds in parallel on materialized reviews, then save and reload the models."""
        class_counts = list(zip(FOLDS, *count_training_classes(reviews)))
        constants = [
            None if n0 and n1 else (n1 + 1) / (n0 + n1 + 2)
            for _, n0, n1 in class_counts
        ]
        term_counts = compute_term_counts(reviews, n_features)

        def fit_and_save_fold(path: str, fold: int, n_train: int) -> None:
            _fit_fold(term_counts, fold, n_train).save(f"{path}/fold={fold}")

        def fit_and_save_all(path: str) -> None:
            fit_tasks = [
                partial(fit_and_save_fold, path, fold, n0 + n1)
                for fold, n0, n1 in class_counts
                if n0 and n1
            ]
            run_in_parallel(output.spark, fit_tasks)

        output.publish(
            fit_and_save_all,
            kind=cls.name,
            n_features=n_features,
            constants=constants,
            origin=origin,
        )
        return cls.load(output)

    @classmethod
    def load(cls, output: Output) -> "TfidfLogistic":
        """Load the models saved by :meth:`fit`."""
        path = output.latest()
        metadata = load_model_metadata(output, cls.name)

        def load_fold(fold: int) -> PipelineModel | float:
            return metadata["constants"][fold] or PipelineModel.load(
                f"{path}/fold={fold}"
            )

        return cls(
            metadata["n_features"],
            run_in_parallel(output.spark, [partial(load_fold, fold) for fold in FOLDS]),
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Return (fold, split, review_id, probability, category) for each fold's validation set and the test set."""
        term_counts = compute_term_counts(reviews, self.n_features)
        fold_scores = []
        for fold, model in zip(FOLDS, self.models):
            holdout_df = term_counts.filter(f"fold = {fold} or fold is null")
            if isinstance(model, float):
                probability = lit(model)
            else:
                holdout_df = model.transform(holdout_df)
                probability = vector_to_array(col("probability"))[1]
            split_exprs = [
                f"{fold} as fold",
                "if(fold is null, 'test', 'val') as split",
            ]
            fold_scores.append(
                holdout_df.withColumn("probability", probability).selectExpr(
                    *split_exprs, "review_id", "probability"
                )
            )
        return reduce(DataFrame.union, fold_scores).withColumn(
            "category", binarize(col("probability"), 0.5)
        )

    @staticmethod
    def probability() -> Column:
        """Return the probability of class 1 for rows produced by :meth:`score`."""
        return col("probability")

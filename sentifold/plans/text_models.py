"""Jobs that train one text classifier per fold on the reviews.

Each fold's model, including its vocabulary, is fitted only on that fold's training reviews. It then scores
the held-out reviews (``split`` 'val') and all test reviews ('test'). Each job writes to a subdirectory of
``out`` named after the job, so all jobs can share the same ``out``.
"""

from pyspark.sql import DataFrame, SparkSession

from sentifold.models.epoch_training import EpochTraining
from sentifold.models.learners.base import predict_class
from sentifold.models.learners.gaussian_bayes import GaussianBayes
from sentifold.models.tfidf import N_FEATURES, TfidfLogistic, compute_term_counts
from sentifold.models.word_models import NaiveBayes, WordLogOdds
from sentifold.operators.folds import explode_scoring_folds
from sentifold.operators.profiles import STYLE_FEATURES, with_style_features
from sentifold.operators.reviews import (
    build_scoring_order,
    materialize_tokens,
    tokenize,
)
from sentifold.plans import inputs
from sentifold.runtime import materialize, self_cleaning
from sentifold.sources.outputs import Output
from sentifold.sources.sinks import write_prediction_files
from sentifold.sources.tables import tables_fingerprint

SCORE_PARTITION_COLUMNS = ("fold", "split")


def _fit_and_score(
    model_cls: type[NaiveBayes | WordLogOdds], data_dir: str, output: Output
) -> DataFrame:
    reviews = materialize_tokens(
        inputs.union_test_reviews(
            inputs.read_labelled_reviews(output.spark, data_dir), data_dir
        )
    )
    job_dir = output / model_cls.name
    return (job_dir / "scores").write(
        model_cls.fit(reviews, job_dir / "models").score(reviews),
        SCORE_PARTITION_COLUMNS,
    )


@self_cleaning
def text_multinomial_bayes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train multinomial naive Bayes with add-one smoothing on each fold's vocabulary.

    Overwrites ``models`` and ``scores``. The saved models can be used to score new reviews.

    Returns (fold, split, review_id, log_odds, category).
    """
    return _fit_and_score(NaiveBayes, data_dir, Output.of_job(spark, out))


@self_cleaning
def text_word_log_odds(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score reviews per fold by the mean log-odds of their distinct words, which normalizes for review length.

    A word's weight compares its smoothed relative document frequency in positive and negative training reviews.
    Overwrites ``models`` and ``scores``.

    Returns (fold, split, review_id, n_words, score, category).
    """
    return _fit_and_score(WordLogOdds, data_dir, Output.of_job(spark, out))


def text_gaussian_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Gaussian naive Bayes per fold on style features: length, lexical diversity and punctuation.

    It uses no word features, so it is the baseline for the other classifiers. Accuracy well above 0.5 means
    that the classes differ in style, a spurious signal that a model may learn instead of sentiment.

    Returns (fold, split, review_id, log_odds, category). ``log_odds`` is null and ``category`` is 0 if the
    fold's training reviews lack a class.
    """
    reviews = inputs.union_test_reviews(
        inputs.read_labelled_reviews(spark, data_dir), data_dir
    )
    features = materialize(with_style_features(tokenize(reviews)))
    model = GaussianBayes.fit(features, list(STYLE_FEATURES))
    category = predict_class(model, "log_odds").alias("category")
    return model.score(explode_scoring_folds(features), "log_odds").select(
        *SCORE_PARTITION_COLUMNS, "review_id", "log_odds", category
    )


def text_tfidf_logistic(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a logistic regression per fold on TF-IDF features, with words hashed into ``n_features`` buckets.

    Increase ``n_features`` for vocabularies with millions of words. The job fails if a fit does not converge.
    Saved ``models`` are reused if the training reviews and ``n_features`` are unchanged. Overwrites ``classes``
    and ``probabilities`` for each fold and split, where Id is the review's index within its split.

    Returns (fold, split, review_id, probability, category).
    """
    output = Output.of_job(spark, out) / TfidfLogistic.name
    folds = inputs.folds(spark, data_dir)
    reviews = compute_term_counts(
        tokenize(inputs.union_test_reviews(folds.labelled, data_dir)), n_features
    )
    model_dir = output / "models"
    fingerprint = tables_fingerprint(spark, data_dir, "train_reviews")
    if model_dir.exists(origin=fingerprint, n_features=n_features):
        models = TfidfLogistic.load(model_dir)
    else:
        models = TfidfLogistic.fit(reviews, model_dir, fingerprint, n_features)

    scoring_order = build_scoring_order(
        folds, inputs.read_test_review_ids(spark, data_dir)
    )
    scores = materialize(
        models.score(reviews).join(
            scoring_order.drop("own_fold"), ["split", "review_id"]
        )
    )
    write_prediction_files(scores, output, SCORE_PARTITION_COLUMNS)
    return scores.select(
        *SCORE_PARTITION_COLUMNS, "review_id", "probability", "category"
    )


@self_cleaning
def train_with_checkpoints(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    epochs: int = 12,
    learning_rate: float = 20.0,
) -> DataFrame:
    """Train a bag-of-words classifier per fold with full-batch gradient descent and save the best checkpoints.

    Writes ``epochs`` (an interrupted run resumes from the latest), ``logs`` (one JSON Lines file per fold) and
    ``models`` (each fold's best epoch by validation accuracy and by validation loss; ties go to the earliest).
    The job fails if ``out`` already holds a finished run, so its models are never overwritten.

    Returns (fold, epoch, train_loss, val_loss, train_accuracy, val_accuracy, best_accuracy, best_loss).
    """
    fingerprint = tables_fingerprint(spark, data_dir, "train_reviews")
    trainer = EpochTraining(
        Output.of_job(spark, out) / "train_with_checkpoints",
        epochs,
        learning_rate,
        fingerprint,
    )
    trainer.require_unfinished()
    return trainer.run(
        materialize_tokens(inputs.read_labelled_reviews(spark, data_dir))
    )

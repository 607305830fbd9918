"""Jobs that merge any models' probabilities into one prediction store and build submissions from it.

The store is written as the ``current`` output. If a data directory contains one, the validation, blending and
stacking jobs read it instead of the ``predictions`` table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, avg, col, count, lit, size, when

from sentifold.functions.scores import sigmoid
from sentifold.models import stacking
from sentifold.models.learners.forest import FOREST_PARTITIONS
from sentifold.models.tfidf import TfidfLogistic
from sentifold.models.word_models import NaiveBayes, WordLogOdds
from sentifold.operators import ensembles, logits, metrics, predictions
from sentifold.operators.folds import explode_scoring_folds
from sentifold.operators.ordering import with_global_row_number
from sentifold.operators.reviews import materialize_tokens
from sentifold.plans import inputs
from sentifold.runtime import run_in_parallel, materialize, self_cleaning
from sentifold.settings import NETWORKS
from sentifold.sources.outputs import Output
from sentifold.sources.prediction_store import PredictionStore
from sentifold.sources.sinks import write_reports, write_submission
from sentifold.sources.tables import read_table

# Models trained by these jobs: name -> (model class, function that builds the probability column for scored rows).
TEXT_MODELS = {
    NaiveBayes.name: (NaiveBayes, NaiveBayes.probability),
    WordLogOdds.name: (WordLogOdds, lambda: sigmoid(col("score"))),
    TfidfLogistic.name: (TfidfLogistic, TfidfLogistic.probability),
}
WORD_MODELS = (NaiveBayes.name, WordLogOdds.name)


@self_cleaning
def deliver_text_scores(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    models: Sequence[str] = WORD_MODELS,
) -> DataFrame:
    """Train text classifiers per fold and upsert each model's probabilities into the store as one batch.

    ``models`` are named after their jobs: text_multinomial_bayes, text_word_log_odds or text_tfidf_logistic.

    Returns (model, split, fold, review_id, probability) for these models.
    """
    if unknown_models := set(models) - TEXT_MODELS.keys():
        raise ValueError(
            f"{sorted(unknown_models)} are none of the text models {list(TEXT_MODELS)}"
        )
    output = Output.of_job(spark, out)
    reviews = materialize_tokens(
        inputs.union_test_reviews(
            inputs.read_labelled_reviews(spark, data_dir), data_dir
        )
    )

    def fit_and_score(name: str) -> DataFrame:
        model_cls, probability_fn = TEXT_MODELS[name]
        scored = model_cls.fit(reviews, output / name / "models").score(reviews)
        return materialize(
            scored.select(
                "split", "fold", "review_id", probability_fn().alias("probability")
            )
        )

    store = PredictionStore(output)
    for name, scores in zip(
        models,
        run_in_parallel(spark, [partial(fit_and_score, name) for name in models]),
    ):
        store.overrule(scores, name)
    return store.read().filter(col("model").isin(*models)).drop("written_at")


def _aggregate_stacked_predictions(
    stack: stacking.Stack, complete_features: DataFrame
) -> DataFrame:
    """Compute the mean logistic probability and majority vote across scoring folds, per split and review."""
    fold_votes = stack.vote(
        stack.learners["logistic"].score(
            explode_scoring_folds(complete_features), "probability"
        )
    )
    return fold_votes.groupBy("split", "review_id").agg(
        when(count("probability") == count("*"), avg("probability")).alias(
            "logistic_probability"
        ),
        ensembles.majority_vote(F.sum(stacking.VOTE), count("*")).alias(
            "stack_category"
        ),
    )


def ensemble_listed_models(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    models: Sequence[str] = (*ensembles.BLEND_ORDER, *WORD_MODELS),
    weights: Sequence[float] = (*ensembles.BLEND_WEIGHTS, 1.0, 1.0),
    forest_parts: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Evaluate, blend and stack the given ``models`` from one prediction store, and write both submissions.

    Text models are trained here; all others are read from the ``predictions`` table. Each model contributes one
    feature: its out-of-fold probability for a labelled review ('val'), or its mean across folds for a test review.
    A review missing any model's prediction gets no result. ``weights`` holds one blend weight per model.

    Writes the store, ``blend`` and ``stack`` (each with a CSV ``submission`` and the ``incomplete`` reviews), and
    ``reports`` on the base models and the meta-learners.

    Returns (split, review_id, n_models, blend_probability, blend_category, logistic_probability, stack_category).
    """
    ensembles.require_weights(weights, models)
    output = Output.of_job(spark, out)
    feature_columns = predictions.feature_names(models)
    store = PredictionStore(output)
    if external_models := [name for name in models if name not in TEXT_MODELS]:
        store.merge(read_table(spark, data_dir, "predictions"), external_models)
    if models_to_train := [name for name in models if name in TEXT_MODELS]:
        deliver_text_scores(spark, data_dir, output.folder, models_to_train)

    latest_predictions = store.read().filter(col("model").isin(*models))
    labels = inputs.read_labelled_reviews(spark, data_dir).select(
        "review_id", "fold", "sentiment"
    )
    test_ids = with_global_row_number(
        inputs.read_test_review_ids(spark, data_dir), "review_id", "id"
    )
    val_features = predictions.with_out_of_fold_features(
        latest_predictions, labels, models
    ).withColumn("split", lit("val"))
    test_features = predictions.with_fold_averaged_features(
        latest_predictions, test_ids, models
    ).withColumn("split", lit("test"))
    features = materialize(
        val_features.unionByName(test_features, allowMissingColumns=True)
    )
    complete_features = features.dropna(subset=feature_columns).drop("id", "split")
    train_features = complete_features.filter(col("fold").isNotNull())
    stack = stacking.Stack.fit(train_features, feature_columns, forest_parts)

    blended = ensembles.blend(features, weights, models).withColumn(
        "n_models", size(array_compact(array(*feature_columns)))
    )
    results = materialize(
        blended.join(
            _aggregate_stacked_predictions(stack, complete_features),
            ["split", "review_id"],
            "left",
        )
    )
    test_results = results.filter(col("split") == "test")
    out_of_fold = predictions.filter_out_of_fold(latest_predictions, labels)
    reports = {
        "model_metrics": metrics.model_metrics(out_of_fold),
        "class_report": metrics.class_report(out_of_fold),
    }
    run_in_parallel(
        spark,
        [
            lambda: write_submission(test_results, output / "blend"),
            lambda: write_submission(
                test_results.withColumn("category", col("stack_category")),
                output / "stack",
            ),
            lambda: write_reports(reports, output),
            lambda: stack.report(train_features, output),
        ],
    )
    blend_exprs = ["probability as blend_probability", "category as blend_category"]
    return results.selectExpr(
        "split",
        "review_id",
        "n_models",
        *blend_exprs,
        "logistic_probability",
        "stack_category",
    )


def refresh_submission(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert newer network outputs into the prediction store, recompute the blend and flag changed categories.

    The store is initialized from the ``predictions`` table. Each network's linked outputs from ``logit_batches``
    are then upserted separately; these upserts are idempotent and order-independent.

    Writes the store, ``unlinked_outputs`` with their reasons, the CSV ``submission``, the ``incomplete`` reviews, and
    ``reports`` on faulty prediction files and on each network's accuracy before and after the refresh.

    Returns (id, review_id, n_new, n_old, probability, category, previous_category, changed).
    """
    output = Output.of_job(spark, out)
    folds = inputs.folds(spark, data_dir)
    store = PredictionStore(output)
    source_predictions = read_table(spark, data_dir, "predictions")
    network_outputs, _ = run_in_parallel(
        spark,
        [
            lambda: materialize(inputs.read_linked_outputs(folds, data_dir)),
            lambda: store.merge(source_predictions, NETWORKS),
        ],
    )
    linked_outputs = network_outputs.filter(col("status") == logits.LINKED)
    for model in NETWORKS:
        store.overrule(linked_outputs.filter(col("model") == model), model)

    previous_predictions = predictions.get_latest_predictions(source_predictions)
    updated_predictions = store.read()
    test_ids = inputs.read_test_review_ids(spark, data_dir)

    def blend_predictions(scores: DataFrame, reviews: DataFrame) -> DataFrame:
        return ensembles.blend(
            predictions.with_fold_averaged_features(scores, reviews),
            ensembles.BLEND_WEIGHTS,
        )

    def count_test_predictions(scores: DataFrame, count_column: str) -> DataFrame:
        return (
            predictions.usable(scores)
            .filter("split = 'test'")
            .groupBy("review_id")
            .agg(count("*").alias(count_column))
        )

    def compute_metrics(scores: DataFrame, stage: str) -> DataFrame:
        return metrics.model_metrics(
            predictions.filter_out_of_fold(scores, folds.labelled)
        ).withColumn("stage", lit(stage))

    results = (
        blend_predictions(
            updated_predictions, with_global_row_number(test_ids, "review_id", "id")
        )
        .join(
            blend_predictions(previous_predictions, test_ids).selectExpr(
                "review_id", "category as previous_category"
            ),
            "review_id",
        )
        .join(
            count_test_predictions(updated_predictions, "n_stored"), "review_id", "left"
        )
        .join(count_test_predictions(linked_outputs, "n_new"), "review_id", "left")
        .fillna(0, ["n_stored", "n_new"])
        .selectExpr(
            "id",
            "review_id",
            "int(n_new) as n_new",
            "int(n_stored - n_new) as n_old",
            "probability",
            "category",
            "previous_category",
            "category is distinct from previous_category as changed",
        )
    )
    reports = {
        "faulty_files": predictions.compute_coverage(
            updated_predictions, folds, test_ids
        ).filter("not complete"),
        "refreshed_metrics": compute_metrics(previous_predictions, "before").union(
            compute_metrics(updated_predictions, "after")
        ),
    }
    return run_in_parallel(
        spark,
        [
            lambda: write_submission(results, output),
            lambda: write_reports(reports, output),
            lambda: (output / "unlinked_outputs").write(
                logits.get_unlinked_outputs(network_outputs)
            ),
        ],
    )[0]

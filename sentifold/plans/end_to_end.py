"""End-to-end pipeline from raw review files to a stacked submission, in resumable stages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sentifold.models import stacking
from sentifold.models.learners.forest import FOREST_PARTITIONS
from sentifold.models.tfidf import TfidfLogistic
from sentifold.models.word_models import NaiveBayes, WordLogOdds
from sentifold.operators import metrics, predictions
from sentifold.operators.ordering import with_global_row_number
from sentifold.operators.reviews import union_splits, tokenize_and_pack, unpack_tokens
from sentifold.plans import inputs
from sentifold.plans.ingestion import ingest_review_tree
from sentifold.runtime import run_in_parallel, materialize, self_cleaning
from sentifold.sources.outputs import Output
from sentifold.sources.sinks import write_class_files, write_reports
from sentifold.sources.tables import fingerprint, tables_fingerprint
from sentifold.sources.trees import list_tree

BASE_MODELS = {"bayes": NaiveBayes, "log_odds": WordLogOdds, "tfidf": TfidfLogistic}


def _ingested_reviews(
    data_dir: str, tree: str | None, output: Output, origin: str
) -> DataFrame:
    """Return both splits with their folds. A success marker records that ingestion wrote all of its tables."""
    review_tables = output / "reviews"
    success_marker = output / "reviews" / "receipt"
    if not success_marker.exists(origin=origin):
        success_marker.publish(
            lambda _: ingest_review_tree(
                output.spark, data_dir, review_tables.folder, tree
            ),
            origin=origin,
        )
    return inputs.union_test_reviews(
        inputs.read_validated_reviews(output.spark, review_tables.folder),
        review_tables.folder,
    )


def _run_base_model(
    name: str, reviews: DataFrame, output: Output, origin: str
) -> DataFrame:
    """Load or compute one base model's predictions, in single precision to match the network predictions."""

    def predict() -> DataFrame:
        model_cls = BASE_MODELS[name]
        checkpoint = output / "models" / name
        model = (
            model_cls.load(checkpoint)
            if checkpoint.exists(origin=origin)
            else model_cls.fit(reviews, checkpoint, origin)
        )
        probability = model.probability().cast("float").alias("probability")
        return model.score(reviews).select(
            lit(name).alias("model"), "split", "fold", "review_id", probability
        )

    return (output / "predictions" / name).read_or_write(predict, origin=origin)


def _run_stacking(
    reviews: DataFrame, base_predictions: DataFrame, output: Output, forest_parts: int
) -> DataFrame:
    """Fit the stack, write the cross-validation reports and return each review's predicted category."""
    models = list(BASE_MODELS)
    labels = reviews.filter(col("split") == "train").select(
        "review_id", "fold", "sentiment"
    )
    test_ids = with_global_row_number(
        reviews.filter(col("split") == "test").select("review_id"), "review_id", "id"
    )
    train_features = materialize(
        predictions.with_out_of_fold_features(base_predictions, labels, models)
    )
    stack = stacking.Stack.fit(
        train_features, predictions.feature_names(models), forest_parts
    )

    val_votes = stack.vote(train_features).select(
        "review_id", "sentiment", col(stacking.VOTE).alias("category")
    )
    test_votes = stack.settle(
        predictions.with_fold_averaged_features(base_predictions, test_ids, models)
    )
    final_predictions = union_splits(val_votes, test_ids.join(test_votes, "review_id"))
    model_metrics = metrics.model_metrics(
        predictions.filter_out_of_fold(base_predictions, labels)
    )
    return run_in_parallel(
        output.spark,
        [
            lambda: materialize(
                final_predictions.select(
                    "split", "review_id", "id", "sentiment", "category"
                )
            ),
            lambda: stack.report(train_features, output),
            lambda: write_reports({"model_metrics": model_metrics}, output),
        ],
    )[0]


@self_cleaning
def files_to_submission(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tree: str | None = None,
    forest_parts: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Ingest the review files, train three text classifiers per fold, stack them and write a submission.

    The stages write ``reviews`` (including the quarantine table), ``tokens``, ``models``, ``predictions``,
    ``reports``, ``verdicts`` and the CSV ``submission``. A rerun with the same ``out`` and input files
    resumes from the first incomplete stage. Features come only from the text, never from ids or ratings.

    Returns (split, review_id, id, sentiment, category). A train review's category is the learners'
    out-of-fold vote, and a test review's is the majority vote across the five folds.
    """
    output = Output.of_job(spark, out)
    origin = (
        fingerprint(list_tree(spark, tree))
        if tree
        else tables_fingerprint(spark, data_dir, "review_files")
    )

    def tokenize() -> DataFrame:
        return tokenize_and_pack(_ingested_reviews(data_dir, tree, output, origin))

    def classify() -> DataFrame:
        reviews = unpack_tokens(
            (output / "tokens").read_or_write(tokenize, origin=origin)
        )
        base_predictions = run_in_parallel(
            spark,
            [
                partial(_run_base_model, name, reviews, output, origin)
                for name in BASE_MODELS
            ],
        )
        return _run_stacking(
            reviews, reduce(DataFrame.union, base_predictions), output, forest_parts
        )

    final_predictions = (output / "verdicts").read_or_write(classify, origin=origin)
    if not (output / "submission").exists(origin=origin):
        write_class_files(
            final_predictions.filter(col("split") == "test"),
            output / "submission",
            origin=origin,
        )
    return final_predictions

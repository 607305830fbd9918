"""A bag-of-words classifier trained with full-batch gradient descent, resumable after any epoch.

A review's features are its k distinct vocabulary words, each with the value 1/sqrt(k). The weights of all
folds form one table (word, feature, weight_0, ..., weight_4) that stays on the cluster; ``feature`` is
the word's numeric id, and a weight is null if the word is not in that fold's vocabulary. Each epoch
writes a new weights table, which truncates the lineage and serves as the checkpoint to resume from.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from sentifold.functions.scores import binarize, log_loss_from_logits, sigmoid
from sentifold.models.history import TrainingHistory, Record
from sentifold.operators.folds import count_training_classes
from sentifold.operators.lookup import WordLookup, encode_tokens
from sentifold.operators.vocabulary import (
    MIN_FREQUENCY,
    pivot_by_fold,
    count_training_words,
)
from sentifold.runtime import (
    cached,
    run_in_parallel,
    materialize,
    get_shuffle_partitions,
    create_local_dataframe,
)
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output

METRICS = ("train_loss", "val_loss", "train_accuracy", "val_accuracy")
REVIEWS_PER_TASK = 2000

_NO_FEATURE = -1


class GradientSteps:
    """The Spark computations of an epoch, run for all folds at once.

    Reviews are cached as arrays of feature ids, partitioned by review id. If the weights can be
    broadcast, only each task's partial gradient is shuffled.
    """

    def __init__(
        self, reviews: DataFrame, weights: DataFrame, learning_rate: float
    ) -> None:
        train_sizes = [
            negatives + positives
            for negatives, positives in zip(*count_training_classes(reviews))
        ]
        n_partitions = min(
            max(train_sizes) // REVIEWS_PER_TASK + 1,
            get_shuffle_partitions(reviews.sparkSession),
        )
        review_cols = ["review_id", "fold", "sentiment"]
        encoded = encode_tokens(
            reviews, ["review_id"], weights.select("word", "feature"), _NO_FEATURE
        )
        feature_ids = array_remove(array_distinct("tokens.feature"), _NO_FEATURE).alias(
            "features"
        )
        self.bags = (
            encoded.select(*review_cols, feature_ids)
            .repartition(n_partitions, "review_id")
            .persist()
        )
        occurrences = self.bags.select(
            *review_cols, explode_outer("features").alias("feature")
        )
        self.lookup = WordLookup.plan(occurrences, weights.drop("word"), "feature")
        self.per_review, self.measures = [], []
        for fold, n_train in zip(FOLDS, train_sizes):
            self.per_review += self._margin_and_push(
                fold, learning_rate / max(n_train, 1)
            )
            self.measures.append(self._measures(fold))

    @staticmethod
    def _margin_and_push(fold: int, step_size: float) -> list[Column]:
        feature_value = expr(f"zeroifnull(try_divide(1, sqrt(count(weight_{fold}))))")
        margin = zeroifnull(F.sum(f"weight_{fold}")) * feature_value
        update = when(
            col("fold") != fold,
            step_size * (col("sentiment") - sigmoid(margin)) * feature_value,
        )
        return [margin.alias(f"margin_{fold}"), update.alias(f"push_{fold}")]

    @staticmethod
    def _measures(fold: int) -> Column:
        margin = col(f"margin_{fold}")
        label = col("sentiment")
        held_out = col("fold") == fold
        loss = log_loss_from_logits(margin, label)
        correct = (binarize(margin, 0) == label).cast("int")
        return array(
            *[
                avg(when(mask, metric))
                for metric in (loss, correct)
                for mask in (~held_out, held_out)
            ]
        )

    def forward(self, weights: DataFrame) -> DataFrame:
        """Compute, per review and fold, the margin and the weight update for each of the review's words."""
        return (
            self.lookup.join(weights.drop("word"))
            .groupBy("review_id", "fold", "sentiment")
            .agg(*self.per_review)
        )

    def evaluate(self, margins: DataFrame) -> list[Record]:
        """Return each fold's mean loss and accuracy on its training and validation reviews."""
        results = margins.agg(*self.measures).first()
        return [
            {"fold": fold, **dict(zip(METRICS, values))}
            for fold, values in zip(FOLDS, results)
        ]

    def step(self, weights: DataFrame, margins: DataFrame) -> DataFrame:
        """Return the weights after one gradient descent step on each fold's mean training loss."""
        updates = self.bags.join(margins, "review_id").withColumn(
            "feature", explode("features")
        )
        totals = updates.groupBy("feature").agg(
            *[expr(f"sum(push_{fold}) as push_{fold}") for fold in FOLDS]
        )
        weight_exprs = [
            f"weight_{fold} + zeroifnull(push_{fold}) as weight_{fold}"
            for fold in FOLDS
        ]
        return weights.join(totals, "feature").selectExpr(
            "word", "feature", *weight_exprs
        )

    def close(self) -> None:
        """Unpersist the cached reviews."""
        self.bags.unpersist()


@dataclass(frozen=True)
class EpochTraining:
    """A training run that writes ``epochs/<n>``, ``logs`` (one file per fold) and ``models`` under ``output``.

    ``origin`` identifies the input; checkpoints from a different input or learning rate are not resumed.
    """

    output: Output
    n_epochs: int
    learning_rate: float
    origin: str

    @property
    def arguments(self) -> Mapping[str, Any]:
        """All parameters that determine an epoch's weights."""
        return {
            "learning_rate": self.learning_rate,
            "min_frequency": MIN_FREQUENCY,
            "origin": self.origin,
        }

    def require_unfinished(self) -> None:
        """Raise ``FileExistsError`` if the run has already finished, to avoid overwriting its models."""
        if (self.output / "models").exists():
            raise FileExistsError(
                f"{self.output.folder} already holds finished models; choose another folder"
            )

    def run(self, reviews: DataFrame) -> DataFrame:
        """Train on materialized (review_id, fold, sentiment, tokens) and return metrics per fold and epoch."""
        self.require_unfinished()
        first_epoch, weights, history = self._starting_point(reviews)
        steps = GradientSteps(reviews, weights, self.learning_rate)
        try:
            for epoch in range(first_epoch, self.n_epochs + 1):
                weights = self._advance(steps, epoch, weights, history)
        finally:
            steps.close()
        self._save_best(history, weights)

        metric_fields = ", ".join(f"{name} double" for name in METRICS)
        schema = f"fold int, epoch int, {metric_fields}, best_accuracy boolean, best_loss boolean"
        return create_local_dataframe(self.output.spark, history.marked(), schema)

    def _epoch(self, epoch: int) -> Output:
        return self.output / f"epochs/{epoch:04d}"

    def _starting_point(
        self, reviews: DataFrame
    ) -> tuple[int, DataFrame, TrainingHistory]:
        for epoch in range(self.n_epochs, 0, -1):
            checkpoint = self._epoch(epoch)
            if checkpoint.exists(**self.arguments):
                return (
                    epoch,
                    checkpoint.read(),
                    TrainingHistory("epoch", checkpoint.details()["history"]),
                )
        weights = pivot_by_fold(
            count_training_words(reviews, MIN_FREQUENCY).withColumn("weight", lit(0.0)),
            "weight",
        )
        return (
            0,
            materialize(weights.withColumn("feature", monotonically_increasing_id())),
            TrainingHistory("epoch"),
        )

    def _advance(
        self,
        steps: GradientSteps,
        epoch: int,
        weights: DataFrame,
        history: TrainingHistory,
    ) -> DataFrame:
        """Log the metrics for ``epoch`` and checkpoint the next epoch's weights, sharing one forward pass."""

        def write_next_checkpoint() -> DataFrame:
            if epoch == self.n_epochs:
                return weights
            return self._epoch(epoch + 1).write(
                steps.step(weights, margins), history=history.records, **self.arguments
            )

        with cached(steps.forward(weights)) as margins:
            if epoch == 0:
                return write_next_checkpoint()
            history.add(epoch, steps.evaluate(margins))
            write_logs = partial(
                history.publish,
                self.output / "logs",
                {"n_epochs": self.n_epochs, **self.arguments},
            )
            return run_in_parallel(
                self.output.spark, [write_next_checkpoint, write_logs]
            )[0]

    def _save_best(self, history: TrainingHistory, last_weights: DataFrame) -> None:
        """Write the best models as (fold, measure, epoch, word, weight), reading each selected checkpoint once."""
        best = [
            (fold, metric, epoch) for (fold, metric), epoch in history.best().items()
        ]
        best_epochs = create_local_dataframe(
            self.output.spark, best, "fold int, measure string, epoch int"
        )
        by_epoch = {
            epoch: self._epoch(epoch).read() for epoch in {epoch for *_, epoch in best}
        } or {0: last_weights}
        by_fold = posexplode(array(*[f"weight_{fold}" for fold in FOLDS])).alias(
            "fold", "weight"
        )
        dfs = [
            weights.select(lit(epoch).alias("epoch"), "word", by_fold)
            for epoch, weights in by_epoch.items()
        ]
        models = (
            reduce(DataFrame.union, dfs)
            .filter("weight is not null")
            .join(best_epochs, ["fold", "epoch"])
        )
        (self.output / "models").write(
            models.select("fold", "measure", "epoch", "word", "weight"),
            ["fold", "measure"],
        )

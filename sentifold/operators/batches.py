"""Batch reviews sequentially for scoring, or reshuffled each epoch for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from sentifold.functions.draws import random_bits
from sentifold.functions.literals import lookup_by_index
from sentifold.operators.folds import Folds, explode_training_folds
from sentifold.operators.ordering import Slices, with_group_row_number


def group_into_batches(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    batch_size: int,
    drop_short: bool = False,
    max_batches: int | None = None,
) -> DataFrame:
    """Return one row per group and ``batch_no``, with ``value_cols`` of up to ``batch_size`` rows in ``members``.

    The input must have a ``pos`` column holding a contiguous, zero-based row index within each group.
    """
    if batch_size < 1:
        raise ValueError("a batch holds at least one row")
    if max_batches is not None:
        rows = rows.filter(col("pos") < batch_size * max_batches)
    batches = rows.groupBy(
        *group_cols, expr(f"pos div {batch_size:d}").alias("batch_no")
    ).agg(sort_array(collect_list(struct("pos", *value_cols))).alias("members"))
    return batches.filter(size("members") == batch_size) if drop_short else batches


def build_training_batches(
    folds: Folds, epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Batch each fold's training reviews, reshuffling every epoch and dropping incomplete batches."""
    epoch_rows = (
        explode_training_folds(folds.labelled.select("review_id", "sentiment", "fold"))
        .withColumn("epoch", explode(lit(list(range(epochs))).cast("array<int>")))
        .withColumn("draw", random_bits(seed, "fold", "epoch", "review_id"))
    )
    sliced = Slices.of_random_bits(epoch_rows, "draw").assign(epoch_rows)
    ordered = with_group_row_number(sliced, ["fold", "epoch"], ["draw"], "pos")
    batches = group_into_batches(
        ordered,
        ["fold", "epoch"],
        ["review_id", "sentiment"],
        batch_size,
        drop_short=True,
    )
    batches_per_epoch = lookup_by_index(
        [n_train // batch_size for n_train in folds.train_sizes], "fold", "bigint"
    )
    return batches.select(
        "fold",
        "epoch",
        "batch_no",
        (col("epoch") * batches_per_epoch + col("batch_no") + 1).alias("update_no"),
        col("members.review_id").alias("review_ids"),
        col("members.sentiment").alias("sentiments"),
    )

"""Step-level and example-level metrics for training runs. Rows delivered more than once are deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    floor,
    forall,
    get,
    isnotnull,
    size,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from sentifold.functions import scores, sequences
from sentifold.operators.ordering import (
    BUCKET_COLUMN,
    Earlier,
    bucket_by_value,
    with_preceding_aggregates,
)

STEP_KEY = ["run_id", "step"]
EXAMPLE_KEY = [*STEP_KEY, "slot"]
REPORTS_PER_EPOCH = 5


def compute_running_means(steps: DataFrame) -> DataFrame:
    """Compute the running mean loss and accuracy within each epoch, and flag the steps where a report is due."""
    metrics = ("loss", "accuracy")
    sanitized = bucket_by_value(steps, "step").select(
        *STEP_KEY,
        "epoch",
        "epoch_steps",
        BUCKET_COLUMN,
        *[scores.finite_or_null(col(name)).alias(name) for name in metrics],
    )
    aggregates = {f"{name}_sum": Earlier.sum(col(name)) for name in metrics}
    aggregates |= {
        f"{name}_count": Earlier.sum(isnotnull(name).cast("int")) for name in metrics
    }
    preceding_totals = with_preceding_aggregates(
        sanitized.dropDuplicates([*STEP_KEY, "epoch", BUCKET_COLUMN]),
        ["run_id", "epoch"],
        ["step"],
        **aggregates,
    )

    def running_mean(name: str) -> Column:
        count = col(f"{name}_count") + isnotnull(name).cast("int")
        return try_divide(col(f"{name}_sum") + zeroifnull(name), count).alias(
            f"running_{name}"
        )

    is_report_step = expr(
        f"step > 1 and step % greatest(1, epoch_steps div {REPORTS_PER_EPOCH}) = 0"
    )
    return preceding_totals.select(
        *STEP_KEY,
        "epoch",
        *map(running_mean, metrics),
        is_report_step.alias("reported"),
    )


def compute_hourly_progress(steps: DataFrame) -> DataFrame:
    """Aggregate completed steps, mean loss, mean accuracy and diverged steps by run and UTC hour."""
    loss = col("loss")
    hour_start = timestamp_seconds(floor(unix_seconds("logged_at") / 3600) * 3600)
    return (
        steps.dropDuplicates(STEP_KEY)
        .groupBy("run_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_steps"),
            F.max("step").alias("last_step"),
            avg(scores.finite_or_null(loss)).alias("mean_loss"),
            avg(scores.finite_or_null(col("accuracy"))).alias("mean_accuracy"),
            count_if(loss.isNotNull() & ~scores.is_finite(loss)).alias("n_diverged"),
        )
    )


def _is_labelled() -> Column:
    logits = col("class_logits")
    return (
        col("sentiment").isin(0, 1)
        & (size(logits) == 2)
        & forall(logits, scores.is_finite)
    )


def compute_example_losses(outputs: DataFrame) -> DataFrame:
    """Compute ``n_targets``, ``lm_loss`` (mean target loss) and ``class_loss`` per example; null where undefined.

    Arrays are reduced to scalars before deduplication to avoid shuffling them.
    """
    mask = col("token_mask")
    logits = col("class_logits").cast("array<double>")
    with_targets = outputs.withColumns(
        {
            "n_targets": sequences.count_ones(sequences.shift_left(mask)),
            "target_losses": F.filter(
                "token_losses", lambda _, index: get(mask, index + 1) == 1
            ),
        }
    )
    has_all_losses = size("target_losses") == col("n_targets")
    mean_loss = when(
        has_all_losses, try_divide(scores.array_sum(col("target_losses")), "n_targets")
    )
    class_loss = scores.log_loss_from_logits(
        get(logits, 1) - get(logits, 0), col("sentiment")
    )
    losses = with_targets.withColumn("mean", mean_loss).select(
        *EXAMPLE_KEY,
        "n_targets",
        scores.finite_or_null(col("mean")).alias("lm_loss"),
        when(_is_labelled(), class_loss).alias("class_loss"),
    )
    return losses.dropDuplicates(EXAMPLE_KEY)


def compute_step_losses(outputs: DataFrame, lm_coef: float) -> DataFrame:
    """Compute each step's total loss: summed classification loss plus ``lm_coef`` times summed language-model loss."""
    return (
        compute_example_losses(outputs)
        .groupBy(*STEP_KEY)
        .agg(
            F.count("*").cast("int").alias("n_examples"),
            F.count("class_loss").cast("int").alias("n_labeled"),
            zeroifnull(F.sum("class_loss")).alias("class_loss"),
            zeroifnull(F.sum("lm_loss")).alias("lm_loss"),
        )
        .withColumn("total_loss", col("class_loss") + lm_coef * col("lm_loss"))
    )


def compute_mean_fbeta(outputs: DataFrame, beta: float, threshold: float) -> DataFrame:
    """Average the per-example F-beta score over each run's labelled examples; null if the run has none."""
    score = scores.example_fbeta(col("class_logits"), col("sentiment"), beta, threshold)
    return (
        outputs.select(*EXAMPLE_KEY, when(_is_labelled(), score).alias("score"))
        .dropDuplicates(EXAMPLE_KEY)
        .groupBy("run_id")
        .agg(F.count("score").alias("n_examples"), avg("score").alias("fbeta"))
    )


def compute_accuracy_by_rule(outputs: DataFrame, threshold: float) -> DataFrame:
    """Compute per-run accuracy for argmax and for thresholding the positive logit's sigmoid; null without labels."""
    logits = when(_is_labelled(), col("class_logits").cast("array<double>"))
    threshold_prediction = scores.binarize(scores.sigmoid(get(logits, 1)), threshold)
    predictions = outputs.withColumns(
        {"by_argmax": scores.argmax(logits), "by_threshold": threshold_prediction}
    )
    return (
        predictions.dropDuplicates(EXAMPLE_KEY)
        .groupBy("run_id")
        .agg(
            F.count("by_argmax").alias("n_examples"),
            expr("avg(int(by_argmax = sentiment)) as argmax_accuracy"),
            expr("avg(int(by_threshold = sentiment)) as threshold_accuracy"),
            expr("count_if(by_argmax != by_threshold) as n_disagreements"),
        )
    )

"""Numerically stable expressions for logits, probabilities, class predictions and losses."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    exp,
    get,
    greatest,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
)

MIN_PROBABILITY = 1e-12


def is_finite(value: Column) -> Column:
    """Return true if ``value`` is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value.cast("double"))


def sum_terms(terms: Sequence[Column | float]) -> Column | float:
    """Sum ``terms`` from left to right using plain addition."""
    return reduce(operator.add, terms)


def array_sum(values: Column) -> Column:
    """Sum an array in double precision. Returns null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def binarize(score: Column, threshold: float) -> Column:
    """Return 1 if ``score`` is strictly above ``threshold`` and 0 otherwise, preserving nulls."""
    return (score > threshold).cast("int")


def log_loss_from_logits(logit: Column, label: Column) -> Column:
    """Compute binary cross-entropy from a logit and a 0/1 label."""
    wrong_class_logit = when(label == 1, -logit).otherwise(logit)
    return greatest(wrong_class_logit, lit(0.0)) + log1p(exp(-F.abs(logit)))


def log_loss_from_probability(probability: Column, label: Column) -> Column:
    """Compute binary cross-entropy from a probability, clipped to stay finite for confidently wrong predictions."""
    true_class_probability = when(label == 1, probability).otherwise(1.0 - probability)
    return -log(greatest(true_class_probability, lit(MIN_PROBABILITY)))


def softmax(logits: Column, temperature: float = 1.0) -> Column:
    """Convert a small array of logits to class probabilities. A higher temperature flattens the distribution."""
    if temperature <= 0:
        raise ValueError("the temperature must be positive")
    double_logits = logits.cast("array<double>")
    return transform(
        double_logits,
        lambda x: 1.0
        / array_sum(transform(double_logits, lambda y: exp((y - x) / temperature))),
    )


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def rating_to_soft_labels(rating: Column, n_classes: int) -> Column:
    """Convert a rating to soft labels by interpolating between the two nearest ordinal classes."""
    weights = [
        greatest(1.0 - F.abs(rating - level), lit(0.0)) for level in range(n_classes)
    ]
    return array(*weights).cast("array<float>")


def example_fbeta(
    logits: Column, label: Column, beta: float, threshold: float, eps: float = 1e-9
) -> Column:
    """Compute the per-example F-beta score, predicting every class whose sigmoid exceeds ``threshold``."""
    n_predicted = size(
        F.filter(logits, lambda logit: sigmoid(logit.cast("double")) > threshold)
    )
    true_positive = (sigmoid(get(logits, label).cast("double")) > threshold).cast(
        "double"
    )
    precision = true_positive / (n_predicted + eps)
    recall = true_positive / (1 + eps)
    return (1 + beta**2) * precision * recall / (beta**2 * precision + recall + eps)

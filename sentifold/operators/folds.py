"""Five contiguous cross-validation folds over the stored row order.

A review's own fold is the one that holds it out for validation. It is a column, so one pass covers all folds.
"""

import itertools
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from sentifold.functions.draws import random_bits
from sentifold.functions.literals import lookup_by_index
from sentifold.guards import require_empty
from sentifold.operators.ordering import Ranking, Slices
from sentifold.runtime import create_local_dataframe
from sentifold.settings import FOLDS, N_FOLDS


def fold_size(n_rows: int) -> int:
    """Return the number of rows in a full fold. Trailing folds may be smaller or empty."""
    return max(1, -(-n_rows // N_FOLDS))


def all_folds() -> Column:
    """Return an array column of all fold numbers."""
    return sequence(lit(0), lit(N_FOLDS - 1))


def explode_all_folds(rows: DataFrame) -> DataFrame:
    """Replicate each row for every ``fold`` and add its ``split``. The original fold is renamed to ``own_fold``.

    A row is 'val' in its own fold and 'train' in the others. A row without a fold is 'test' in all folds.
    """
    split = expr(
        "case when own_fold is null then 'test' when own_fold = fold then 'val' else 'train' end"
    )
    exploded = rows.withColumnRenamed("fold", "own_fold").withColumn(
        "fold", explode(all_folds())
    )
    return exploded.withColumn("split", split)


def explode_training_folds(rows: DataFrame) -> DataFrame:
    """Replicate each row for the four folds that train on it."""
    return explode_all_folds(rows).filter(col("split") == "train").drop("split")


def explode_scoring_folds(rows: DataFrame) -> DataFrame:
    """Replicate each row for the folds that may score it: its own ('val'), or all if it has none ('test')."""
    return explode_all_folds(rows).filter(col("split") != "train")


def count_training_classes(reviews: DataFrame) -> tuple[list[int], list[int]]:
    """Count the negative and positive reviews in each fold's training set."""
    count_exprs = [
        f"count_if(fold != {fold} and sentiment = {label})"
        for label in (0, 1)
        for fold in FOLDS
    ]
    counts = list(reviews.selectExpr(*count_exprs).first())
    return counts[:N_FOLDS], counts[N_FOLDS:]


def filter_fold_split(rows: DataFrame, fold: int, split: str) -> DataFrame:
    """Return one fold's 'train', 'val' or 'test' split from rows tagged with their own ``fold``."""
    own_fold = col("fold")
    return rows.filter(
        {"train": own_fold != fold, "val": own_fold == fold, "test": own_fold.isNull()}[
            split
        ]
    )


def require_disjoint(rows: DataFrame) -> None:
    """Fail if a fold's train and val sets overlap, which happens when two folds hold out the same review id."""
    fold_ranges = rows.groupBy("review_id").agg(
        F.min("fold").alias("fold"), F.max("fold").alias("other_fold")
    )
    require_empty(
        fold_ranges.filter("fold != other_fold"),
        "a fold's train and val sets share reviews",
    )


@dataclass(frozen=True)
class Folds:
    """Cross-validation fold assignments for a table of labelled reviews."""

    reviews: DataFrame
    ranking: Ranking

    @classmethod
    def of(cls, reviews: DataFrame) -> "Folds":
        """Build folds from reviews ordered by their unique ``row_no``."""
        return cls(reviews, Ranking.of(reviews, "row_no"))

    @property
    def size(self) -> int:
        """Number of rows in a full fold."""
        return fold_size(self.ranking.n_rows)

    @property
    def val_sizes(self) -> list[int]:
        """Number of validation reviews per fold."""
        return [
            min(self.size, max(0, self.ranking.n_rows - fold * self.size))
            for fold in FOLDS
        ]

    @property
    def train_sizes(self) -> list[int]:
        """Number of training reviews per fold."""
        return [self.ranking.n_rows - val_size for val_size in self.val_sizes]

    @cached_property
    def borders(self) -> list[int]:
        """The starting ``row_no`` of each non-empty fold after the first."""
        return self.ranking.values_at(
            self.reviews, range(self.size, self.ranking.n_rows, self.size)
        )

    @cached_property
    def labelled(self) -> DataFrame:
        """The reviews with ``fold``, assigned without a shuffle by comparing ``row_no`` to the fold boundaries."""
        fold_expr = " + ".join(
            ["0", *[f"int(row_no >= {boundary:d})" for boundary in self.borders]]
        )
        return self.reviews.withColumn("fold", expr(fold_expr))

    @cached_property
    def numbered(self) -> DataFrame:
        """The reviews with ``pos`` (global rank), ``fold`` and ``fold_pos`` (rank within the fold)."""
        return self.ranking.number(self.reviews, "pos").selectExpr(
            "*", f"int(pos div {self.size}) as fold", f"pos % {self.size} as fold_pos"
        )

    def checked(self) -> "Folds":
        """Validate that each fold's train and val sets are disjoint, and return ``self``."""
        require_disjoint(self.labelled)
        return self


def build_fold_splits(numbered: DataFrame, val_sizes: list[int]) -> DataFrame:
    """Build every fold's splits from rows with ``fold`` and ``pos``. ``split_pos`` is the position within a split."""
    first_pos = lookup_by_index(
        list(itertools.accumulate(val_sizes, initial=0)), "fold", "bigint"
    )
    offset = (
        when(col("split") == "val", first_pos)
        .when(
            col("own_fold") > col("fold"), lookup_by_index(val_sizes, "fold", "bigint")
        )
        .otherwise(0)
    )
    return (
        explode_all_folds(numbered)
        .withColumn("split_pos", col("pos") - offset)
        .drop("own_fold", "pos")
    )


def select_train_eval_rows(folds: Folds) -> DataFrame:
    """Select each fold's first training reviews, up to its validation set size, numbered by ``probe_pos``."""
    # These rows all fall in the first two folds, and filtering to a prefix of the order preserves ranks.
    prefix = folds.reviews
    if len(folds.borders) > 1:
        prefix = prefix.filter(col("row_no") < folds.borders[1])
    splits = build_fold_splits(Folds(prefix, folds.ranking).numbered, folds.val_sizes)
    is_eval_row = (col("split") == "train") & (
        col("split_pos") < lookup_by_index(folds.val_sizes, "fold", "bigint")
    )
    return splits.filter(is_eval_row).withColumnRenamed("split_pos", "probe_pos")


def compute_class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the count and share of each class in every fold's train and val sets, including absent classes."""
    zero_rows = itertools.product(FOLDS, (0, 1), [0])
    zero_counts = create_local_dataframe(
        labelled.sparkSession, zero_rows, "fold int, sentiment int, count bigint"
    )
    counts = labelled.groupBy("fold", "sentiment").count().unionByName(zero_counts)
    class_counts = [
        F.sum(when(col("sentiment") == label, col("count"))) for label in (0, 1)
    ]
    by_split = explode_all_folds(counts).groupBy("fold", "split")
    return (
        by_split.agg(
            array(*class_counts).alias("counts"), F.sum("count").alias("total")
        )
        .select(
            "fold",
            "split",
            posexplode("counts").alias("sentiment", "n_reviews"),
            "total",
        )
        .withColumn("share", try_divide("n_reviews", "total"))
        .drop("total")
    )


def shuffled(reviews: DataFrame, seed: int) -> DataFrame:
    """Add ``pos`` and ``fold`` for a random order that depends only on the seed and the set of review ids.

    For a given seed the hash is a one-to-one map of 64-bit ids, so the order has no ties.
    """
    hashed = reviews.withColumn(
        "draw", random_bits(seed, col("review_id").cast("bigint"))
    )
    ranking = Ranking.over(hashed, Slices.of_random_bits(hashed, "draw"))
    numbered = ranking.number(hashed, "pos").drop("draw")
    return numbered.withColumn(
        "fold", expr(f"int(pos div {fold_size(ranking.n_rows)})")
    )

"""Row numbers and running aggregates that avoid sorting an entire group in one task.

The sort key is split into range buckets of roughly equal size. Window functions run within each group and
bucket, and the contribution of preceding buckets is joined in from a table of per-bucket aggregates. This
spreads a skewed file, run or fold across all tasks, even if it holds most of the rows.
"""

import bisect
import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from sentifold.functions.literals import lookup_by_index
from sentifold.runtime import materialize, get_shuffle_partitions

BUCKET_COLUMN = "order_slice"
BUCKETS_PER_PARTITION = 4
SAMPLES_PER_BUCKET = 100
MIN_BUCKET_WIDTH_SETTING = "spark.sentifold.minSliceWidth"
DEFAULT_MIN_BUCKET_WIDTH = 512


def _n_buckets(df: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


@dataclass(frozen=True)
class Slices:
    """Contiguous range buckets over an integer column. A row's bucket depends only on its value."""

    column: str
    cuts: tuple[float, ...]

    @classmethod
    def by_quantiles(cls, df: DataFrame, column: str) -> "Slices":
        """Build buckets with roughly equal row counts, regardless of gaps in the column's values.

        Boundaries come from a sample whose size depends on the bucket count, not the data volume. (A quantile
        sketch of that precision would send a large summary from every task to a single task.) They affect only
        load balancing, and have a minimum spacing so that small groups are not fragmented.
        """
        n_buckets, n_rows = _n_buckets(df), df.count()
        min_width = int(
            df.sparkSession.conf.get(
                MIN_BUCKET_WIDTH_SETTING, str(DEFAULT_MIN_BUCKET_WIDTH)
            )
        )
        fraction = min(1.0, n_buckets * SAMPLES_PER_BUCKET / max(n_rows, 1))
        sample = np.sort(
            df.select(column).sample(fraction, seed=0).toArrow()[column].to_numpy()
        )
        quantiles = sample[:: max(1, len(sample) // n_buckets)].tolist()
        return cls(
            column,
            tuple(
                sorted(
                    {float(value // min_width * min_width) for value in quantiles}
                    or {0.0}
                )
            ),
        )

    @classmethod
    def of_random_bits(cls, df: DataFrame, column: str) -> "Slices":
        """Build equal-width buckets for a column of random 64-bit integers, without scanning the data."""
        n_buckets = _n_buckets(df)
        return cls(
            column,
            tuple(2.0**64 * i / n_buckets - 2.0**63 for i in range(1, n_buckets)),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket index as :data:`BUCKET_COLUMN`."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=self.column,
            outputCol=BUCKET_COLUMN,
        )
        return bucketizer.transform(df).withColumn(
            BUCKET_COLUMN, coalesce(col(BUCKET_COLUMN).cast("int"), lit(0))
        )


def bucket_by_value(df: DataFrame, column: str) -> DataFrame:
    """Add :data:`BUCKET_COLUMN` for a single integer sort column. Scans that column once up front."""
    return Slices.by_quantiles(df, column).assign(df)


def bucket_by_sort_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add :data:`BUCKET_COLUMN` for any sort order. Materialized to keep Spark's sampled range boundaries stable."""
    return materialize(
        df.repartitionByRange(*order).withColumn(BUCKET_COLUMN, spark_partition_id())
    )


@dataclass(frozen=True)
class Earlier:
    """An aggregate over the preceding rows of a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> "Earlier":
        """Build the sum of the preceding values; 0 if there are none."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    @classmethod
    def max(cls, value: Column) -> "Earlier":
        """Build the maximum of the preceding values; null if there are none."""
        return cls(value, F.max, greatest)

    @classmethod
    def min(cls, value: Column) -> "Earlier":
        """Build the minimum of the preceding values; null if there are none."""
        return cls(value, F.min, least)


def with_preceding_aggregates(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **aggs: Earlier,
) -> DataFrame:
    """Add one column per entry in ``aggs``. The input must have :data:`BUCKET_COLUMN`, which is dropped.

    ``order`` must be unique within a group, and ``group_cols`` must not contain nulls.
    """
    bucket_key = [*group_cols, BUCKET_COLUMN]
    row_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*group_cols)
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    partial_df = bucketed_df.withColumns(
        {name: agg.aggregate(agg.value).over(row_window) for name, agg in aggs.items()}
    )
    per_bucket_df = bucketed_df.groupBy(*bucket_key).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
    )
    preceding_buckets_df = per_bucket_df.select(
        *bucket_key,
        *[
            agg.aggregate(name).over(bucket_window).alias(f"carried_{name}")
            for name, agg in aggs.items()
        ],
    )
    return partial_df.join(preceding_buckets_df, bucket_key).select(
        *[name for name in bucketed_df.columns if name != BUCKET_COLUMN],
        *[
            agg.combine(col(f"carried_{name}"), col(name)).alias(name)
            for name, agg in aggs.items()
        ],
    )


def with_group_row_number(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per group, sorted by ``order``; see :func:`with_preceding_aggregates`."""
    return with_preceding_aggregates(
        bucketed_df, group_cols, order, **{output_col: Earlier.sum(lit(1))}
    )


@dataclass(frozen=True)
class Ranking:
    """A global ranking by a unique integer column, stored as range buckets and their starting ranks."""

    slices: Slices
    starts: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Ranking":
        """Build a ranking of ``df``, reading only ``column``."""
        return cls.over(df, Slices.by_quantiles(df, column))

    @classmethod
    def over(cls, df: DataFrame, buckets: Slices) -> "Ranking":
        """Build a ranking of ``df`` over the given buckets. Collects one count per bucket to the driver."""
        counts = dict(buckets.assign(df).groupBy(BUCKET_COLUMN).count().collect())
        sizes = [counts.get(index, 0) for index in range(len(buckets.cuts) + 1)]
        return cls(buckets, tuple(itertools.accumulate(sizes, initial=0)))

    @property
    def n_rows(self) -> int:
        """The total number of ranked rows."""
        return self.starts[-1]

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a zero-based rank. ``df`` must hold the rows the ranking was built from; other columns may differ."""
        return self._ranked(self.slices.assign(df), output_col)

    def values_at(self, df: DataFrame, ranks: Sequence[int]) -> list[int]:
        """Return the exact values at a few ranks, ascending. Only the buckets containing them are shuffled."""
        bucket_ids = [bisect.bisect_right(self.starts, rank) - 1 for rank in ranks]
        candidates_df = self.slices.assign(df.select(self.slices.column)).filter(
            col(BUCKET_COLUMN).isin(bucket_ids)
        )
        matched_df = self._ranked(candidates_df, "rank").filter(
            col("rank").isin(list(ranks))
        )
        return sorted(row[self.slices.column] for row in matched_df.collect())

    def _ranked(self, bucketed_df: DataFrame, output_col: str) -> DataFrame:
        rank_in_bucket = row_number().over(
            Window.partitionBy(BUCKET_COLUMN).orderBy(self.slices.column)
        )
        return bucketed_df.withColumn(
            output_col,
            lookup_by_index(self.starts, BUCKET_COLUMN, "bigint") + rank_in_bucket - 1,
        ).drop(BUCKET_COLUMN)


def with_global_row_number(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a zero-based global row number, sorted by a unique integer column."""
    return Ranking.of(df, column).number(df, output_col)

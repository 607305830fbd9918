"""Bounded-size sampling for fitting steps that need their data on a single node."""

from pyspark.sql import Column, DataFrame

from sentifold.functions.draws import random_uniform


def bounded_sample(
    df: DataFrame, max_rows: int, *key: Column | str | int, n_rows: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows, chosen and ordered by a hash of their unique ``key``, regardless of partitioning.

    Most rows are filtered out map-side. Pass the row count as ``n_rows`` to skip counting them.
    """
    random_value = random_uniform(*key)
    fraction = 2 * max_rows / max(df.count() if n_rows is None else n_rows, 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)

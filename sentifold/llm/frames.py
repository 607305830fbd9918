"""Shared DataFrame utilities for materialization, deduplication, repartitioning and skew-aware joins."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, struct

from sentifold.functions.draws import random_int
from sentifold.runtime import (
    configured,
    get_shuffle_partitions,
    repartition_if_small,
    stage,
)

MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000
TEXT_BYTES_PER_CORE = 2 * 2**20
ARROW_BATCH_BYTES = 6 * 2**20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SALT_COLUMN = "join_salt"
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def low_disk_usage(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that enables zstd for Parquet and deletes shuffle files as soon as a query ends."""
    return configured(spark, _LOW_DISK_CONF)


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in shared storage so that it survives executor loss."""
    with low_disk_usage(df.sparkSession):
        return stage(df)


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most :data:`MAX_BROADCAST_ROWS` rows. Assumes narrow rows."""
    return (
        broadcast(df)
        if (df.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS
        else df
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, comparing columns in order.

    Only the key column is shuffled unless there are duplicate keys.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .isEmpty()
    ):
        return non_null_df
    return (
        non_null_df.groupBy(key)
        .agg(F.max(struct("*")).alias("greatest"))
        .select("greatest.*")
    )


def rebalance_texts(docs: DataFrame) -> DataFrame:
    """Prepare texts for expensive processing, repartitioning the corpus if it is too small to use all cores.

    By default Spark sends Arrow batches of up to 64 MB to Python, and several copies of each batch are held
    off-heap. If no limit is configured, this sets it to :data:`ARROW_BATCH_BYTES` for the rest of the session.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return repartition_if_small(docs, "doc_id", bytes_per_core=TEXT_BYTES_PER_CORE)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which has one row per key, using a salted join key.

    The salt is derived from column ``by`` and spreads each key across all partitions. Lookup rows are replicated
    only for the salt values that occur with their key. ``df`` is scanned twice.
    """
    salted_df = df.withColumn(
        _SALT_COLUMN, random_int(get_shuffle_partitions(df.sparkSession), by)
    )
    salted_lookup_df = (
        salted_df.select(*key, _SALT_COLUMN).distinct().join(lookup_df, list(key))
    )
    return salted_df.join(salted_lookup_df, [*key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    by: str,
    most_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the narrow ``lookup_df`` is small enough; otherwise use :func:`salted_join`.

    ``most_rows`` is an upper bound on the row count of ``lookup_df``.
    """
    if most_rows <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], by, how)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, n_rows: str
) -> DataFrame:
    """Inner join a potentially skewed ``df`` to a narrow ``lookup_df`` with one row per key.

    ``n_rows`` names the lookup column holding each key's row count. The most frequent keys use a broadcast join.
    The rest use a shuffle join, since none has a large enough share of the rows to cause skew.
    """
    hot_keys_df = broadcast(lookup_df.orderBy(desc(n_rows), key).limit(MAX_HOT_KEYS))
    if lookup_df.count() <= MAX_HOT_KEYS:
        return df.join(hot_keys_df, key)
    return df.join(hot_keys_df, key).unionByName(
        df.join(hot_keys_df, key, "left_anti").join(lookup_df, key)
    )

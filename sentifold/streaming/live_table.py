"""Parquet sink and query runner for the streaming jobs."""

import operator
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from sentifold.runtime import configured
from sentifold.sources import filesystem
from sentifold.sources.outputs import DONE_MARKER, VERSION_PATTERN, Output

BATCH_COLUMN = "stream_batch"
TOMBSTONE_COLUMN = "removed"
IDS_PER_RANGE = 4096
MAX_RANGES = 32

BatchWriter = Callable[[DataFrame, int], None]

_COMMITTED_BATCH_GLOB = f"*/{VERSION_PATTERN}/{DONE_MARKER}"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read Parquet table to which each micro-batch writes only its changed rows, exactly once.

    Reads return the latest row per ``key``; without a key, the table is append-only. Whenever ``fan_in`` segments
    covering the same number of batches accumulate, they are compacted into one, so read and write amplification
    grow only logarithmically with the number of batches. If ``sorted_by`` is set, segments are sorted by that
    column so that filters on it can skip most rows.
    """

    output: Output
    schema: StructType
    key: Sequence[str] = ()
    fan_in: int = 8
    sorted_by: str | None = None

    @classmethod
    def open(cls, output: Output) -> "LiveTable":
        """Open the table that a stream maintains in ``output`` so another job can read it."""
        metadata = _batch_folder(output, _n_batches(output) - 1).details()
        schema = StructType(StructType.fromJson(metadata["schema"]).fields[:-2])
        return cls(output, schema, metadata["key"], metadata["fan_in"])

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows. Rows where :data:`TOMBSTONE_COLUMN` is true delete their key."""
        target = _batch_folder(self.output, batch_id)
        if target.exists():
            # A replayed batch must still be computed, or Spark would not commit the stream's state.
            changes_df.write.format("noop").mode("append").save()
            return
        is_deleted = (
            col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes_df.columns
            else lit(False)
        )
        df = changes_df.select(
            *self.schema.names,
            lit(batch_id).cast("bigint").alias(BATCH_COLUMN),
            is_deleted.alias(TOMBSTONE_COLUMN),
        )
        if paths_to_compact := self._parts(
            batch_id + 1 - self._span(batch_id + 1), batch_id
        ):
            df = self._newest(self._scan(paths_to_compact).union(df))
            df = (
                df.repartitionByRange(self.sorted_by)
                if self.sorted_by
                else df.hint("rebalance")
            )
        sorted_df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        target.write(sorted_df, key=list(self.key), fan_in=self.fan_in)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding the batch id ``before``."""
        if before is None:
            before = _n_batches(self.output)
        paths = self._parts(0, before)
        df = self._newest(self._scan(paths)) if len(paths) > 1 else self._scan(paths)
        return df.filter(~col(TOMBSTONE_COLUMN)).select(self.schema.names)

    def _span(self, end: int) -> int:
        """Return the number of batches in the segment ending at batch ``end`` (exclusive)."""
        return 1 if end % self.fan_in else self.fan_in * self._span(end // self.fan_in)

    def _parts(self, start: int, end: int) -> list[str]:
        if end == start:
            return []
        return [
            *self._parts(start, end - self._span(end)),
            _batch_folder(self.output, end - 1).latest(),
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        storage_schema = StructType(
            [
                *self.schema,
                StructField(BATCH_COLUMN, LongType()),
                StructField(TOMBSTONE_COLUMN, BooleanType()),
            ]
        )
        return self.output.spark.read.schema(storage_schema).parquet(
            *map(filesystem.literal_path, paths)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(BATCH_COLUMN))
        )
        return df.withColumn("age", recency_rank).filter("age = 1").drop("age")


def _batch_folder(output: Output, batch_id: int) -> Output:
    return output / f"{batch_id:010d}"


def _n_batches(output: Output) -> int:
    markers = filesystem.find(output.spark, output.folder, _COMMITTED_BATCH_GLOB)
    return int(markers[-1].split("/")[0]) + 1 if markers else 0


def build_id_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a filter of a few ranges covering all ids in a batch, enabling data skipping on a sorted table."""
    bucket = expr(f"({column} div {IDS_PER_RANGE}) % {MAX_RANGES}")
    ranges = batch_df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(
        operator.or_,
        [col(column).between(low, high) for _, low, high in ranges],
        lit(False),
    )


def run_streams(
    sinks: Mapping[str, tuple[DataFrame, BatchWriter]],
    output: Output,
    trigger_interval: str | None = None,
) -> None:
    """Run each named stream with its batch writer, resuming from the checkpoint in ``output``.

    Returns once all available input is processed, or keeps polling if given a ``trigger_interval`` such as
    '1 minute'. If one stream fails, all are stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        with _use_rocksdb_state_store(output.spark):
            for name, (changes_df, write_batch) in sinks.items():
                writer = (
                    changes_df.writeStream.outputMode("update")
                    .foreachBatch(write_batch)
                    .trigger(**trigger)
                )
                queries.append(
                    writer.start(checkpointLocation=f"{output.folder}/progress/{name}")
                )
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def upsert_live_tables(
    streams: Mapping[str, tuple[DataFrame, Sequence[str]]],
    output: Output,
    trigger_interval: str | None = None,
) -> dict[str, DataFrame]:
    """Upsert each change stream by its key into a live table of the same name and return the table snapshots."""
    tables = {
        name: LiveTable(output / name, changes_df.schema, key)
        for name, (changes_df, key) in streams.items()
    }
    run_streams(
        {name: (streams[name][0], table.record) for name, table in tables.items()},
        output,
        trigger_interval,
    )
    return {name: table.read() for name, table in tables.items()}


def _use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Default to the RocksDB state store, since state grows with the input. Session settings take precedence."""
    return configured(
        spark,
        {
            name: value
            for name, value in _ROCKSDB_STATE_CONFIG.items()
            if not spark.conf.get(name, None)
        },
    )

"""Streams of log lines and steps from active training runs. Redelivered rows are counted only once."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentifold.operators import run_logs, training_metrics
from sentifold.sources.outputs import Output
from sentifold.streaming.live_table import upsert_live_tables


def deduplicate_arrow_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch.

    Unlike a batch job, a stream shuffles all rows before it drops duplicates. Without this step, every copy
    of a frequently redelivered row would go to the same task, causing skew.
    """

    def keep_first_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def process_log_stream(
    lines_df: DataFrame, output: Output, trigger_interval: str | None = None
) -> DataFrame:
    """Update ``best`` (each run's best checkpoints) and ``corrupt_lines``, and return ``best``."""
    records_df = run_logs.parse_lines(
        deduplicate_arrow_batches(lines_df, run_logs.LINE_KEY)
    )
    best_df = run_logs.get_best_per_run(run_logs.evaluations(records_df))
    streams = {
        "best": (best_df, ["run_id"]),
        "corrupt_lines": (run_logs.corrupt_lines(records_df), []),
    }
    return upsert_live_tables(streams, output, trigger_interval)["best"]


def process_step_stream(
    steps_df: DataFrame, output: Output, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert each run's hourly progress into ``hours`` and return the table."""
    hourly_df = training_metrics.compute_hourly_progress(
        deduplicate_arrow_batches(steps_df, training_metrics.STEP_KEY)
    )
    return upsert_live_tables(
        {"hours": (hourly_df, ["run_id", "hour_start"])}, output, trigger_interval
    )["hours"]

"""Tests that streaming jobs reach the same final state regardless of arrival order, restarts and batch replays."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from sentifold.plans import ingestion, streams, training_runs
from sentifold.sources.outputs import Output
from sentifold.streaming.live_table import LiveTable, build_id_range_filter
from tests import odd_tables
from tests.helpers import assert_rows, deliver, collect_rows, write_tables

STREAMED_TABLES = {
    streams.stream_ingest_reviews: "review_files",
    streams.stream_score_reviews: "test_reviews",
    streams.stream_ensemble_average: "predictions",
    streams.stream_validation_metrics: "predictions",
    streams.stream_best_checkpoints: "run_logs",
    streams.stream_training_hours: "train_steps",
}


def write_tables_and_split_rows(folder, table_name, n_parts):
    """Write all edge-case tables except `table_name`; return the folder and that table's rows in shuffled parts."""
    tables = odd_tables.build()
    rows = tables.pop(table_name)
    random.Random(5).shuffle(rows)
    return write_tables(folder, **tables), [
        rows[part::n_parts] for part in range(n_parts)
    ]


@pytest.mark.parametrize("job, name", STREAMED_TABLES.items())
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, odd, tmp_path, monkeypatch, job, name
):
    (folder, parts), output_dir = write_tables_and_split_rows(
        tmp_path / "data", name, 4
    ), str(tmp_path / "out")
    deliver(folder, name, parts[0])
    job(spark, folder, output_dir)

    original_record = LiveTable.record

    def fail_before_write(*_):
        raise InterruptedError

    def fail_after_write(self, changes, batch_id):
        original_record(self, changes, batch_id)
        raise InterruptedError

    deliver(folder, name, parts[1])
    for failing_write in (fail_before_write, fail_after_write):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(LiveTable, "record", failing_write)
            job(spark, folder, output_dir)

    deliver(folder, name, parts[2])
    deliver(folder, name, parts[3])
    os.utime(Path(folder, f"{name}.parquet", "part-3.parquet"), (0, 0))
    assert_rows(
        job(spark, folder, output_dir, files_per_batch=1), collect_rows(job(spark, odd))
    )


def test_later_files_retract_and_restore_reviews(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    steps = [
        ("train/pos/1_9.txt", ["train/pos/1_9.txt"], []),
        ("train/neg/12501_1.txt", ["train/neg/12501_1.txt"], ["overridden"]),
        ("train/neg/12501_2.txt", ["train/pos/1_9.txt"], ["repeated_id"] * 2),
        ("train/pos/01_9.txt", [], ["repeated_id"] * 4),
    ]
    for path, expected_paths, expected_reasons in steps:
        deliver(tmp_path, "review_files", [(path, f"text of {path}", odd_tables.START)])
        reviews = collect_rows(
            streams.stream_ingest_reviews(spark, str(tmp_path), output_dir)
        )
        assert [row[3:] for row in reviews] == [
            (f"text of {name}", name) for name in expected_paths
        ]
        assert [
            row[1]
            for row in collect_rows(
                LiveTable.open(Output(spark, f"{output_dir}/quarantine")).read()
            )
        ] == expected_reasons


@pytest.mark.parametrize(
    "stream, batch, name",
    [
        (streams.stream_ingest_reviews, ingestion.ingest_review_tree, "quarantine"),
        (streams.stream_best_checkpoints, training_runs.read_run_logs, "corrupt_lines"),
    ],
)
def test_streaming_and_batch_jobs_quarantine_same_rows(
    spark, odd, tmp_path, stream, batch, name
):
    folder, parts = write_tables_and_split_rows(
        tmp_path / "data", STREAMED_TABLES[stream], 3
    )
    for part in parts:
        deliver(folder, STREAMED_TABLES[stream], part)
    stream(spark, folder, f"{tmp_path}/stream", files_per_batch=1)
    batch(spark, odd, f"{tmp_path}/batch")
    stream_quarantine_df = LiveTable.open(
        Output(spark, f"{tmp_path}/stream/{name}")
    ).read()
    assert_rows(
        stream_quarantine_df,
        collect_rows(Output(spark, f"{tmp_path}/batch/{name}").read()),
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = LiveTable(
        Output(spark, str(tmp_path)),
        StructType.fromDDL("key int, value int"),
        ["key"],
        3,
    )
    expected = {}
    for batch_id in range(10):
        changes = [(batch_id % 5, batch_id, False), ((batch_id + 2) % 5, None, True)]
        assert dict(collect_rows(table.read())) == expected
        table.record(
            spark.createDataFrame(changes, "key int, value int, removed boolean"),
            batch_id,
        )
        assert dict(collect_rows(table.read(before=batch_id))) == expected
        expected[batch_id % 5] = batch_id
        expected.pop((batch_id + 2) % 5, None)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_limits_files_read_per_batch(spark, tmp_path):
    table = LiveTable(
        Output(spark, str(tmp_path)),
        StructType.fromDDL("id bigint"),
        fan_in=3,
        sorted_by="id",
    )
    file_counts = []
    for batch_id in range(28):
        table.record(
            spark.range(10_000 * batch_id, 10_000 * batch_id + 10, numPartitions=1),
            batch_id,
        )
        file_counts.append(len(table.read(before=batch_id + 1).inputFiles()))
    assert max(file_counts) == 6 and file_counts[-1] == 2
    assert LiveTable.open(table.output).read().count() == 280
    batch_df = spark.createDataFrame([(3,), (5,), (200_001,)], "id bigint")
    assert_rows(
        table.read().filter(build_id_range_filter(batch_df, "id")),
        [(3,), (4,), (5,), (200_001,)],
    )

"""Tests for job outputs and for reading raw input files."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sentifold import cli
from sentifold.guards import DataError, collect_bounded
from sentifold.plans import (
    blending,
    causal_inputs,
    network_outputs,
    training_runs,
    validation,
    validation_sql,
)
from sentifold.runtime import configured
from sentifold.sources import raw_files
from sentifold.sources.outputs import Output
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_matches_sql,
    assert_rows,
    read_csv_rows,
    read_part_files,
    collect_rows,
    read_table_rows,
    write_tables,
)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "the [first] results"))


def test_failed_write_preserves_previous_version(spark, output):
    with pytest.raises(FileNotFoundError):
        output.read()
    output.write(spark.range(3))
    with pytest.raises(PySparkException):
        output.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) as id")
        )
    assert output.read().count() == 3
    assert output.write(spark.range(5)).count() == output.read().count() == 5


def test_collect_bounded_enforces_row_limit(spark):
    assert collect_bounded(spark.range(5), 5, "the range").num_rows == 5
    with pytest.raises(DataError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "the range")


def test_submission_files(spark, odd, output):
    with configured(spark, CLUSTER_LIKE_CONFIG):
        rows = sorted(
            collect_rows(blending.weighted_submission(spark, odd, output.folder))
        )
    assert rows[0][2:] == (0.5, 0)
    assert read_csv_rows((output / "submission").latest()) == [
        (row[0], row[3]) for row in rows if row[3] is not None
    ]
    assert_rows(
        (output / "incomplete").read(), [row[:2] for row in rows if row[3] is None]
    )


def test_blend_weights(spark, odd):
    expected = collect_rows(blending.weighted_submission(spark, odd))
    assert_rows(
        blending.weighted_submission(spark, odd, weights=[20, 30, 20]), expected
    )
    assert_rows(
        blending.weighted_submission(spark, odd, weights=[0.2, 0.3, 0.2]), expected
    )
    with pytest.raises(ValueError, match="2 weights were given for the 3 models"):
        blending.weighted_submission(spark, odd, weights=[1, 2])


@pytest.mark.parametrize(
    "job",
    [
        blending.average_submission,
        blending.weighted_submission,
        blending.average_test_folds,
        validation.fold_leakage,
    ],
)
def test_strict_modes(spark, odd, empty, job):
    with pytest.raises(DataError):
        job(spark, odd, strict=True)
    assert job(spark, empty, strict=True).isEmpty()


def test_prediction_merge_is_order_independent_and_idempotent(
    spark, odd, tmp_path, output
):
    rows = read_table_rows(odd, "predictions")
    partition_rows = [row for row in rows[1::2] if row[1:4] == ("causal", "val", 1)]
    batches = [
        rows[::2],
        [row for row in rows[1::2] if row[1:4] != ("causal", "val", 1)],
        [],
        partition_rows,
        partition_rows,
    ]
    for batch_id, batch in enumerate(batches):
        folder = write_tables(tmp_path / str(batch_id), predictions=batch)
        merged_df = validation.current_predictions(spark, folder, output.folder)
    assert_matches_sql(merged_df, odd, validation_sql.CURRENT_PREDICTIONS)
    assert len(list(Path((output / "current").latest()).glob("*/*/fold=*"))) == 1

    validation.current_predictions(spark, odd, str(tmp_path / "at once"))
    quarantine_df = (output / "unusable_predictions").read()
    expected_df = Output(spark, f"{tmp_path}/at once/unusable_predictions").read()
    assert_rows(
        quarantine_df.groupBy("reason").count(),
        collect_rows(expected_df.groupBy("reason").count()),
    )
    assert quarantine_df.select("reason").distinct().count() == 5


def test_reviews_with_missing_predictions_are_reported(spark, odd, output):
    complete_ids = [
        row[0] for row in collect_rows(validation.oof_matrix(spark, odd, output.folder))
    ]
    excluded = dict(collect_rows((output / "left_out").read()))
    assert excluded and all(excluded.values())
    assert sorted([*complete_ids, *excluded]) == sorted(
        row[0] for row in read_table_rows(odd, "train_reviews")
    )


def test_full_and_partial_prediction_exports(spark, tiny, output):
    with configured(spark, CLUSTER_LIKE_CONFIG):
        rows = sorted(
            collect_rows(network_outputs.export_predictions(spark, tiny, output.folder))
        )
    network_outputs.export_predictions(
        spark, tiny, output.folder, model="causal", fold=2
    )
    partitions = {row[:3] for row in rows}
    assert len(partitions) == 30
    for model, split, fold in partitions:
        folder = (output / "classes").partition_folder(
            model=model, split=split, fold=fold
        )
        assert Path(folder).parents[2].name == (
            "v000002" if (model, fold) == ("causal", 2) else "v000001"
        )
        assert read_csv_rows(folder) == [
            (r[3], r[5]) for r in rows if r[:3] == (model, split, fold)
        ]
    assert_rows((output / "probabilities").read(), [row[:5] for row in rows])
    unusable_counts = collect_rows((output / "unusable").read().select("n_unusable"))
    assert sum(count for (count,) in unusable_counts) == sum(
        row[4] is None for row in rows
    )


def test_evaluation_log_and_length_report(spark, odd, output):
    metrics_df = network_outputs.evaluate_network_outputs(spark, odd, output.folder)
    header, *records = map(
        json.loads, "".join(read_part_files((output / "log").latest())).splitlines()
    )
    assert header["data_dir"] == odd and all(
        record.pop("time") >= header["time"] for record in records
    )
    assert [tuple(record.values()) for record in records] == sorted(
        collect_rows(metrics_df)
    )
    lengths = {
        row[:2]: row[2:] for row in collect_rows((output / "wrong_lengths").read())
    }
    assert lengths["broken", 0] == (1, 14) and lengths["causal", 9][1] == 0


def test_reads_run_logs_from_directory(spark, tmp_path, output):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "run_7.jsonl").write_text(
        '{"fold_id": 1}\n{"n_updates": 5, "va_acc": 80}\n{"n_upd\n'
    )
    (log_dir / "first try.jsonl").write_text(
        '{"fold_id": 2}\r\n{"n_updates": 6, "va_acc": 70}'
    )
    records = sorted(
        collect_rows(
            training_runs.read_run_logs(spark, "unused", output.folder, str(log_dir))
        )
    )
    assert [row[1:4] for row in records[:2]] == [
        (0, "header", 2),
        (1, "evaluation", None),
    ]
    assert [row[:3] for row in records[2:]] == [
        (7, 0, "header"),
        (7, 1, "evaluation"),
        (7, 2, "corrupt"),
    ]
    assert collect_rows((output / "corrupt_lines").read()) == [(7, 2, '{"n_upd')]


def test_reads_raw_tokenizer_files(spark, odd, tmp_path):
    merges_path = tmp_path / "merges.txt"
    vocab_path = tmp_path / "vocabulary.json"
    merges_path.write_text(
        "\n".join(line for _, line in sorted(read_table_rows(odd, "bpe_merges"))),
        "utf-8",
    )
    vocab_path.write_text(
        json.dumps(
            dict(read_table_rows(odd, "bpe_vocab")), ensure_ascii=False, indent=1
        ),
        "utf-8",
    )
    for job, path in {
        causal_inputs.read_merge_rules: merges_path,
        causal_inputs.read_bpe_vocabulary: vocab_path,
    }.items():
        assert_rows(job(spark, "unused", file=str(path)), collect_rows(job(spark, odd)))


def test_cli_runs_job_and_saves_results(spark, odd, tmp_path, output):
    save_path = str(tmp_path / "rows")
    cli.main(
        [
            "weighted_submission",
            odd,
            "--out",
            output.folder,
            "--weights",
            "1",
            "1",
            "1",
            "--save",
            save_path,
        ]
    )
    assert_rows(
        spark.read.parquet(save_path),
        collect_rows(blending.average_submission(spark, odd)),
    )
    assert (output / "submission").exists()
    assert "files_to_submission" in cli.build_parser().format_help()


def test_cli_prints_output_path(spark, odd, capsys):
    cli.main(["read_run_logs", odd])
    folder = capsys.readouterr().out.splitlines()[0].removeprefix("Results go to ")
    assert (Output(spark, folder) / "corrupt_lines").exists()


def test_rejects_oversized_tokenizer_file(spark, tmp_path, monkeypatch):
    (tmp_path / "vocabulary.json").write_text('{"a": 0}')
    monkeypatch.setattr(raw_files, "MAX_WHOLE_FILE_BYTES", 7)
    with pytest.raises(DataError, match="more than 7 bytes"):
        causal_inputs.read_bpe_vocabulary(
            spark, "unused", f"{tmp_path}/vocabulary.json"
        )


def test_links_or_quarantines_outputs_and_reports_length_mismatches(
    spark, tmp_path, output
):
    batches = [
        ("val", 0, [[1.0], [None]]),
        ("val", 1, [[1.0]]),
        ("test", 0, [[1.0], [1.0]]),
        ("test", 7, [[1.0]]),
    ]
    folder = write_tables(
        tmp_path,
        logit_batches=[
            (batch_id, "masked", *batch) for batch_id, batch in enumerate(batches)
        ],
        train_reviews=[(n + 100, n, 1, "") for n in range(10)],
        test_reviews=[(5, "")],
    )
    with pytest.raises(DataError, match="as many outputs as reviews"):
        network_outputs.link_network_outputs(spark, folder, output.folder, strict=True)
    assert not (output / "predictions").exists()

    assert (
        network_outputs.link_network_outputs(spark, folder, output.folder).count() == 6
    )
    assert_rows(
        (output / "predictions").read().select("review_id"), [(100,), (102,), (5,)]
    )
    assert_rows(
        (output / "unlinked_outputs").read().select("reason"),
        [("unusable",), ("no_review",), ("unknown_file",)],
    )
    assert_rows(
        (output / "reports/output_lengths").read(),
        [("masked", "val", 1, 1, 2), ("masked", "test", 0, 2, 1)],
    )

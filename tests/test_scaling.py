"""Tests for cluster scalability: physical plans, fault tolerance and staging of intermediate tables."""

import contextlib
import io
import re
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from sentifold import runtime
from sentifold.plans import (
    blending,
    causal_inputs,
    corpora,
    masked_inputs,
    network_outputs,
    splits,
    texts,
)
from sentifold.plans.recurrent_inputs import build_recurrent_lm_blocks
from sentifold.plans.text_models import train_with_checkpoints
from sentifold.plans.training_runs import checkpoint_saves, running_train_metrics
from sentifold.runtime import configured
from sentifold.sources.outputs import Output
from sentifold.streaming.training import deduplicate_arrow_batches
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    simulate_executor_loss,
    collect_rows,
)


@pytest.fixture
def plan_of(spark, odd, monkeypatch):
    """Return a function that captures the physical plan a job would use for large inputs."""
    monkeypatch.setattr(runtime, "SMALL_BYTES_PER_CORE", 0)
    config = CLUSTER_LIKE_CONFIG | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }

    def explain(job):
        with configured(spark, config), contextlib.redirect_stdout(
            io.StringIO()
        ) as stdout:
            job(spark, odd).explain()
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize(
    "job",
    [
        texts.tokenize_words,
        texts.split_sentences,
        masked_inputs.wordpiece_tokenize,
        causal_inputs.build_causal_inputs,
        corpora.mask_tokens,
    ],
)
def test_text_encoding_avoids_exchanges_and_non_vectorized_udfs(plan_of, job):
    assert not re.search("Exchange|BatchEvalPython", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        splits.shuffle_reviews,
        splits.epoch_batches,
        texts.build_fold_vocabulary,
        corpora.read_lm_corpus,
        corpora.next_sentence_samples,
        network_outputs.flatten_logit_batches,
        checkpoint_saves,
        running_train_metrics,
    ],
)
def test_plans_avoid_whole_group_windows_and_cross_joins(plan_of, job):
    plan = plan_of(job)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)
    assert all(
        "order_slice" in spec
        for spec in re.findall(r"windowspecdefinition\(([^(]*(?:ASC|DESC))", plan)
    )


def test_fold_assignment_prunes_text_column(plan_of):
    assert "ReadSchema: struct<review_id:bigint,row_no:bigint>" in plan_of(
        splits.assign_folds
    )


def test_prediction_split_filter_is_pushed_down(plan_of):
    assert "EqualTo(split,test)" in plan_of(blending.average_test_folds)


def test_sentence_pairs_scans_corpus_once(plan_of):
    assert plan_of(corpora.sentence_pairs).count("FileScan") == 1


def test_deduplicates_rows_within_each_arrow_batch(spark):
    input_df = spark.range(3000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) as step", "float('nan') as loss"
    )
    steps = [
        step
        for step, loss in collect_rows(deduplicate_arrow_batches(input_df, ["step"]))
        if loss is not None
    ]
    assert sorted(steps) == [-1] * 3 + [step for step in range(3000) if step % 3]


@pytest.mark.parametrize(
    "job",
    [
        corpora.build_masked_lm_samples,
        build_recurrent_lm_blocks,
        partial(train_with_checkpoints, epochs=2),
    ],
    ids=["samples", "blocks", "training"],
)
def test_jobs_recover_from_executor_loss(spark, odd, monkeypatch, job):
    def publish_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        return original_publish(*args, **kwargs)

    expected = collect_rows(job(spark, odd))
    original_publish = Output.publish
    monkeypatch.setattr(Output, "publish", publish_after_executor_loss)
    assert_rows(job(spark, odd), expected)


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path):
    config = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with configured(spark, config):
        files = runtime.stage(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(stub_session)


def test_staged_table_is_deleted_on_context_exit(spark):
    with runtime.staged(spark.range(3)) as staged_df:
        folder = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staged_df.count() == 3 and folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_job_cleans_up_staged_tables(spark, odd, tmp_path):
    checkpoint_dir = tmp_path / "shared"
    config = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(checkpoint_dir),
    }
    with configured(spark, config):
        blocks_df = build_recurrent_lm_blocks(spark, odd, str(tmp_path / "out"))
    assert blocks_df.count() > 0 and not list((checkpoint_dir / "sentifold").iterdir())

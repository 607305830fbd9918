"""Tests that each job with a reference SQL query returns the same result as that query."""

import pytest

from sentifold.plans import (
    blending,
    blending_sql,
    causal_inputs,
    causal_inputs_sql,
    corpora,
    corpora_sql,
    ensembling,
    ensembling_sql,
    ingestion,
    ingestion_sql,
    network_outputs,
    network_outputs_sql,
    splits,
    splits_sql,
    stacking,
    stacking_sql,
    streams,
    streams_sql,
    training_runs,
    training_runs_sql,
    validation,
    validation_sql,
)
from sentifold.runtime import configured
from tests.helpers import CLUSTER_LIKE_CONFIG, assert_matches_sql

SQL_BY_JOB = {
    ingestion.scan_review_files: ingestion_sql.SCAN_REVIEW_FILES,
    ingestion.duplicate_review_ids: ingestion_sql.DUPLICATE_REVIEW_IDS,
    ingestion.soft_rating_labels: ingestion_sql.SOFT_RATING_LABELS,
    splits.assign_folds: splits_sql.ASSIGN_FOLDS,
    splits.kfold_membership: splits_sql.KFOLD_MEMBERSHIP,
    splits.fold_class_balance: splits_sql.FOLD_CLASS_BALANCE,
    splits.training_probe_rows: splits_sql.TRAINING_PROBE_ROWS,
    splits.scoring_batches: splits_sql.SCORING_BATCHES,
    causal_inputs.read_bpe_vocabulary: causal_inputs_sql.READ_BPE_VOCABULARY,
    causal_inputs.read_merge_rules: causal_inputs_sql.READ_MERGE_RULES,
    corpora.read_lm_corpus: corpora_sql.READ_LM_CORPUS,
    corpora.lm_corpus_stats: corpora_sql.LM_CORPUS_STATS,
    corpora.sentence_pairs: corpora_sql.SENTENCE_PAIRS,
    network_outputs.flatten_logit_batches: network_outputs_sql.FLATTEN_LOGIT_BATCHES,
    network_outputs.softmax_scores: network_outputs_sql.SOFTMAX_SCORES,
    network_outputs.export_predictions: network_outputs_sql.EXPORT_PREDICTIONS,
    network_outputs.link_network_outputs: network_outputs_sql.LINK_NETWORK_OUTPUTS,
    network_outputs.evaluate_network_outputs: network_outputs_sql.EVALUATE_NETWORK_OUTPUTS,
    network_outputs.batch_mean_metrics: network_outputs_sql.BATCH_MEAN_METRICS,
    training_runs.read_run_logs: training_runs_sql.READ_RUN_LOGS,
    training_runs.best_checkpoints: training_runs_sql.BEST_CHECKPOINTS,
    training_runs.choose_fold_checkpoints: training_runs_sql.CHOOSE_FOLD_CHECKPOINTS,
    training_runs.checkpoint_saves: training_runs_sql.CHECKPOINT_SAVES,
    training_runs.compare_run_settings: training_runs_sql.COMPARE_RUN_SETTINGS,
    training_runs.running_train_metrics: training_runs_sql.RUNNING_TRAIN_METRICS,
    training_runs.masked_sequence_loss: training_runs_sql.MASKED_SEQUENCE_LOSS,
    training_runs.combined_step_loss: training_runs_sql.COMBINED_STEP_LOSS,
    training_runs.run_fbeta: training_runs_sql.RUN_FBETA,
    training_runs.run_accuracy: training_runs_sql.RUN_ACCURACY,
    validation.current_predictions: validation_sql.CURRENT_PREDICTIONS,
    validation.check_prediction_files: validation_sql.CHECK_PREDICTION_FILES,
    validation.fold_leakage: validation_sql.FOLD_LEAKAGE,
    validation.oof_matrix: validation_sql.OOF_MATRIX,
    validation.oof_model_metrics: validation_sql.OOF_MODEL_METRICS,
    validation.per_class_report: validation_sql.PER_CLASS_REPORT,
    validation.cv_summary: validation_sql.CV_SUMMARY,
    validation.model_pair_agreement: validation_sql.MODEL_PAIR_AGREEMENT,
    ensembling.refresh_submission: ensembling_sql.REFRESH_SUBMISSION,
    blending.average_test_folds: blending_sql.AVERAGE_TEST_FOLDS,
    blending.majority_vote: blending_sql.MAJORITY_VOTE,
    blending.fold_mode_vote: blending_sql.FOLD_MODE_VOTE,
    blending.weighted_submission: blending_sql.WEIGHTED_SUBMISSION,
    blending.average_submission: blending_sql.AVERAGE_SUBMISSION,
    blending.search_ensemble_weights: blending_sql.SEARCH_ENSEMBLE_WEIGHTS,
    stacking.stack_gaussian_bayes: stacking_sql.STACK_GAUSSIAN_BAYES,
    streams.stream_ingest_reviews: streams_sql.STREAM_INGEST_REVIEWS,
    streams.stream_ensemble_average: streams_sql.STREAM_ENSEMBLE_AVERAGE,
    streams.stream_validation_metrics: streams_sql.STREAM_VALIDATION_METRICS,
    streams.stream_best_checkpoints: streams_sql.STREAM_BEST_CHECKPOINTS,
    streams.stream_training_hours: streams_sql.STREAM_TRAINING_HOURS,
}
SQL_CASES = [pytest.param(job, sql, id=job.__name__) for job, sql in SQL_BY_JOB.items()]


@pytest.mark.parametrize("job, sql", SQL_CASES)
def test_job_matches_sql(spark, data, job, sql):
    assert_matches_sql(job(spark, data), data, sql)


@pytest.mark.parametrize("job, sql", SQL_CASES)
def test_job_matches_sql_with_shuffle_joins(spark, odd, job, sql):
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert_matches_sql(job(spark, odd), odd, sql)

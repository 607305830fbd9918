"""Test against hand-computed results for small synthetic datasets with ties, nulls and duplicates."""

import json
from datetime import timedelta
from math import exp, log

import pytest

from sentifold.plans import (
    blending,
    ingestion,
    network_outputs,
    splits,
    streams,
    training_runs,
    validation,
)
from tests.helpers import assert_rows, write_tables
from tests.odd_tables import NAN, START

LATER = START + timedelta(hours=1)


def sigmoid(x):
    return 1 / (1 + exp(-x))


@pytest.fixture(scope="module")
def scored(tmp_path_factory):
    """Return a data directory with ten labelled reviews (two per fold), three test reviews and model predictions."""
    val = [
        (0, "masked", 0, 0.25, START),
        *[(0, "masked", 0, 0.75, LATER)] * 2,
        (1, "masked", 0, 0.5, START),
        (1, "masked", 0, NAN, LATER),
        (2, "masked", 1, 0.0, START),
        (3, "masked", 0, 1.0, START),
        (0, "causal", 0, 0.25, START),
        (0, "causal", 0, 1.0, START),
        (1, "causal", 0, 0.75, START),
        (2, "causal", 1, None, START),
        (0, "recurrent", 0, 0.25, START),
        (1, "recurrent", 0, 0.25, START),
    ]
    test = [
        *[(1, "masked", 0, 1.0, START)] * 2,
        (1, "causal", 0, 0.5, START),
        (1, "masked", 1, 0.51, START),
        (1, "causal", 1, 0.51, START),
        (1, "recurrent", 1, 0.0, START),
        (2, "causal", 3, 0.9, START),
        (3, "causal", 3, 1.5, START),
        (9, "causal", 3, 0.9, START),
    ]
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        train_reviews=[
            (n, n * n, label, None)
            for n, label in enumerate([1, 0, 1, 1, 0, 0, 1, 0, 1, 0])
        ],
        test_reviews=[(1, ""), (2, ""), (3, "")],
        predictions=[
            (*row[:2], split, *row[2:])
            for split, rows in {"val": val, "test": test}.items()
            for row in rows
        ],
    )


def test_oof_model_metrics(spark, scored):
    expected = [
        ("masked", 3, 2, 2 / 3, -log(0.75 * 0.5 * 1e-12) / 3),
        ("causal", 2, 1, 0.5, -log(0.25) / 2),
        ("recurrent", 2, 1, 0.5, -log(0.25 * 0.75) / 2),
    ]
    assert_rows(validation.oof_model_metrics(spark, scored), expected)


def test_per_class_report(spark, scored):
    expected = [
        ("masked", "0", 0.5, 1.0, 2 / 3, 1),
        ("masked", "1", 1.0, 0.5, 2 / 3, 2),
        ("masked", "micro", 2 / 3, 2 / 3, 2 / 3, 3),
        ("masked", "macro", 0.75, 0.75, 2 / 3, 3),
        ("masked", "weighted", 5 / 6, 2 / 3, 2 / 3, 3),
        ("causal", "0", 0.0, 0.0, 0.0, 1),
        ("recurrent", "0", 0.5, 1.0, 2 / 3, 1),
    ]
    assert_rows(
        validation.per_class_report(spark, scored).filter(
            "model = 'masked' or scope = '0'"
        ),
        expected,
    )


def test_cv_accuracy_summary(spark, scored):
    expected = [
        ("masked", 0, 1, 2, 1.0, 1.0, 1.0),
        ("masked", 1, 1, 1, 0.0, 0.0, 0.0),
        ("masked", -1, 2, 3, 0.5, 0.0, 1.0),
        *[
            (model, fold, 1, 2, 0.5, 0.5, 0.5)
            for model in ("causal", "recurrent")
            for fold in (0, -1)
        ],
        ("all", 0, 3, 6, 2 / 3, 0.5, 1.0),
        ("all", 1, 1, 1, 0.0, 0.0, 0.0),
        ("all", -1, 4, 7, 0.5, 0.0, 1.0),
    ]
    assert_rows(validation.cv_summary(spark, scored), expected)


def test_model_pair_agreement(spark, scored):
    expected = [
        ("causal", "masked", 2, 1, 0, 1, 0, 0.5, 1.0),
        ("causal", "recurrent", 2, 0, 1, 1, 0, 0.0, None),
        ("masked", "recurrent", 2, 1, 1, 0, 0, 0.5, None),
    ]
    assert_rows(validation.model_pair_agreement(spark, scored), expected)


def test_search_ensemble_weights(spark, scored):
    best = [(0, 0, 1), (1, 1, 0), (1, 1, 1)]
    others = [(0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1)]
    expected = [(*weights, 2, 1.0, 1) for weights in best] + [
        (*weights, 1, 0.5, 4) for weights in others
    ]
    assert_rows(blending.search_ensemble_weights(spark, scored, max_weight=1), expected)


def test_majority_vote_across_models_and_folds(spark, scored):
    assert_rows(
        blending.majority_vote(spark, scored),
        [(0, 1, 2, 1, 0), (1, 1, 3, 2, 1), (3, 2, 1, 1, 1)],
    )
    assert_rows(
        blending.fold_mode_vote(spark, scored),
        [(1, 2, 1, 0, False), (2, 1, 1, 1, True), (3, 0, 0, None, None)],
    )


def test_streaming_jobs_filter_to_selected_models(spark, scored):
    ensemble_df = streams.stream_ensemble_average(
        spark, scored, weights=[3, 1], models=["masked", "causal"]
    )
    assert_rows(
        ensemble_df.selectExpr("review_id", "n_predictions", "round(probability, 6)"),
        [(1, 4, 0.6925)],
    )
    metrics_df = streams.stream_validation_metrics(spark, scored, models=["masked"])
    assert_rows(
        metrics_df, [("masked", 0, 1, 0, 1, 0, 1.0), ("masked", 1, 0, 0, 0, 1, 0.0)]
    )


def test_class_balance_and_probe_rows_with_small_and_empty_folds(spark, tmp_path):
    reviews = [
        (7, -5, 1, None),
        (3, 0, 1, "a"),
        (5, 9, 0, "a"),
        (4, 10, 1, ""),
        (6, 11, 0, ""),
        (2, 12, 0, ""),
        (1, 99, 0, ""),
    ]
    folder = write_tables(tmp_path, train_reviews=reviews)
    balance_df = splits.fold_class_balance(spark, folder)
    assert balance_df.count() == 20
    assert_rows(
        balance_df.filter("fold in (0, 4)"),
        [
            (0, "val", 0, 0, 0.0),
            (0, "val", 1, 2, 1.0),
            (0, "train", 0, 4, 0.8),
            (0, "train", 1, 1, 0.2),
        ]
        + [
            (4, "val", 0, 0, None),
            (4, "val", 1, 0, None),
            (4, "train", 0, 4, 4 / 7),
            (4, "train", 1, 3, 3 / 7),
        ],
    )
    first, second = (7, 0, 1, None), (3, 1, 1, "a")
    probes = [
        (0, 5, 0, 0, "a"),
        (0, 4, 1, 1, ""),
        (1, *first),
        (1, *second),
        (2, *first),
        (2, *second),
        (3, *first),
    ]
    assert_rows(splits.training_probe_rows(spark, folder), probes)


def test_soft_rating_labels(spark, tmp_path):
    expected = [
        ("train/neg/1_0.txt", 0.0, [1, 0, 0, 0, 0, 0]),
        ("train/neg/1_3.txt", 1.5, [0, 0.5, 0.5, 0, 0, 0]),
        ("train/pos/2_10.txt", 5.0, [0, 0, 0, 0, 0, 1]),
        ("train/pos/3_11.txt", 5.5, [0, 0, 0, 0, 0, 0.5]),
        ("train/pos/4_12.txt", 6.0, [0] * 6),
    ]
    files = [(row[0], "", START) for row in expected] + [
        ("train/pos/5_9.txt", None, START),
        ("test/1.txt", "", START),
    ]
    assert_rows(
        ingestion.soft_rating_labels(spark, write_tables(tmp_path, review_files=files)),
        expected,
    )


def test_softmax_scores_and_batch_mean_metrics(spark, tmp_path):
    batches = [
        (9, "causal", "val", 0, [[0.0, 2.0], [-3e38, 3e38]]),
        (5, "causal", "val", 0, [[1.0], None, [4.0, 4.0]]),
        (7, "causal", "val", 1, [[NAN, 0.0]]),
    ]
    folder = write_tables(
        tmp_path,
        logit_batches=batches,
        train_reviews=[(n, n, 1, "") for n in range(15)],
    )
    expected_scores = [
        (1, [0.5, 0.5], [0.5, 0.5], 0),
        (2, [sigmoid(-2), sigmoid(2)], [sigmoid(-1), sigmoid(1)], 1),
        (3, [0.0, 1.0], [0.0, 1.0], 1),
    ]
    assert_rows(
        network_outputs.softmax_scores(spark, folder),
        [("causal", "val", 0, *row) for row in expected_scores],
    )
    batch1_loss = -log(sigmoid(1) * 0.5)
    batch2_loss = -log(sigmoid(2))
    expected_metrics = (
        2,
        0.75,
        (batch1_loss / 2 + batch2_loss) / 2,
        2 / 3,
        (batch1_loss + batch2_loss) / 3,
    )
    assert_rows(
        network_outputs.batch_mean_metrics(spark, folder),
        [("causal", 0, *expected_metrics)],
    )


def test_checkpoint_selection_and_hyperparameter_comparison(spark, tmp_path):
    def make_log(run_id, fold_id, lr, *results):
        header = {"fold_id": fold_id, "lr": lr, "n_batch": 8, "lm_coef": 0.5}
        records = [
            header,
            *[
                dict(zip(["n_updates", "va_acc", "va_cost"], result))
                for result in results
            ],
        ]
        return [
            (run_id, line_no, json.dumps(record))
            for line_no, record in enumerate(records)
        ]

    lines = make_log(
        1, 0, 1, (30, 80, NAN), (20, 80, 0.5), (10, None, 0.5)
    ) * 2 + make_log(2, 0, 1.0, (5, 80, 0.1))
    lines += (
        make_log(3, 0, 1, (6, 50, 0.2))
        + make_log(4, 1, 1, (7, 60, None))
        + make_log(5, 1, 1, (8, 0, 0.3))
    )
    folder = write_tables(
        tmp_path, run_logs=lines + make_log(6, 1, 1, (9, 99, 0.4))[1:]
    )
    best = [
        (1, 3, 80.0, 30, 0.5, 20),
        (2, 1, 80.0, 5, 0.1, 5),
        (3, 1, 50.0, 6, 0.2, 6),
        (4, 1, 60.0, 7, None, None),
    ]
    best += [(5, 1, None, None, 0.3, 8), (6, 1, 99.0, 9, 0.4, 9)]
    assert_rows(training_runs.best_checkpoints(spark, folder), best)
    assert_rows(
        training_runs.choose_fold_checkpoints(spark, folder),
        [(0, 3, 1, 30, 80.0), (1, 1, 4, 7, 60.0)],
    )
    assert_rows(
        training_runs.compare_run_settings(spark, folder),
        [(1.0, 8, 0.5, 4, 2, 65.0, 80.0, 1)],
    )


def test_log_line_classification(spark, tmp_path):
    cases = {
        '{"n_updates": 5, "va_acc": -Infinity, "note": "\\" +INF"}': ("evaluation", 5),
        '{"n_updates": 5, "va_acc": +INF}': ("corrupt", None),
        '{"n_updates": 5, "more": [-INF]}': ("corrupt", None),
        '{"n_updates": 5, "va_acc": +Infinity}': ("corrupt", None),
        '{"n_updates": 123456789012345678901234567890}': ("evaluation", None),
        '{"n_updates": "5"}': ("corrupt", None),
        '{"n_updates": 1e30}': ("corrupt", None),
    }
    folder = write_tables(
        tmp_path, run_logs=[(1, line_no, line) for line_no, line in enumerate(cases, 1)]
    )
    logs_df = training_runs.read_run_logs(spark, folder).select(
        "line_no", "kind", "n_updates"
    )
    assert_rows(
        logs_df,
        [(line_no, *expected) for line_no, expected in enumerate(cases.values(), 1)],
    )


def test_training_output_losses_and_metrics(spark, tmp_path):
    outputs = [
        *[(1, 1, 0, 1, [0.0, 0.0], [1.0, 3.0, NAN], [1.0, 1.0, 1.0, 0.0])] * 2,
        (1, 1, 1, 1, [-5.0, -1.0], [NAN], [1.0, 1.0]),
        (1, 1, 2, -1, [0.0, 9.0], [4.0], [0.0, 1.0]),
        (1, 2, 0, 0, [-2.0, -3.0], None, [1.0, 1.0]),
        (2, 1, 0, 1, [NAN, 0.0], [5.0], [1.0, 0.0]),
    ]
    folder = write_tables(tmp_path, train_outputs=outputs)
    example_losses = [
        (1, 1, 0, 2, 2.0),
        (1, 1, 1, 1, None),
        (1, 1, 2, 1, 4.0),
        (1, 2, 0, 1, None),
        (2, 1, 0, 0, None),
    ]
    assert_rows(training_runs.masked_sequence_loss(spark, folder), example_losses)
    loss1 = -log(0.5 * sigmoid(4))
    loss2 = -log(sigmoid(1))
    step_losses = [
        (1, 1, 3, 2, loss1, 6.0, loss1 + 3),
        (1, 2, 1, 1, loss2, 0.0, loss2),
        (2, 1, 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_rows(training_runs.combined_step_loss(spark, folder), step_losses)
    fbeta_df = training_runs.run_fbeta(spark, folder).selectExpr(
        "run_id", "n_examples", "round(fbeta, 6)"
    )
    assert_rows(fbeta_df, [(1, 3, round((5 / 6 + 1 + 0) / 3, 6)), (2, 0, None)])
    assert_rows(
        training_runs.run_accuracy(spark, folder),
        [(1, 3, 2 / 3, 1 / 3, 1), (2, 0, None, None, 0)],
    )

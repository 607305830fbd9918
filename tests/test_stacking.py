"""Tests for stacking meta-learners, voting and the end-to-end submission pipeline."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sentifold.models.learners import kernel_svm
from sentifold.models.stacking import LEARNERS, Stack, predict_class
from sentifold.plans import blending, end_to_end, ingestion, stacking, validation_sql
from sentifold.runtime import configured
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output
from tests.helpers import (
    assert_rows,
    read_csv_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    to_tuples,
    write_tables,
)

FEATURES = ["a", "b", "c"]
JOBS = {
    "logistic": stacking.stack_logistic,
    "forest": stacking.stack_random_forest,
    "bayes": stacking.stack_gaussian_bayes,
    "svm": stacking.stack_kernel_svm,
}


def load_feature_matrix(folder):
    rows = sorted(to_tuples(run_sql(folder, validation_sql.OOF_MATRIX)))
    matrix = np.array([row[2:] for row in rows]).reshape(-1, 5)
    return [row[0] for row in rows], matrix[:, 0], matrix[:, 1:4], matrix[:, 4]


def create_feature_df(spark, features, labels):
    rows = [
        (n, n % 5, int(label), *map(float, vector))
        for n, (vector, label) in enumerate(zip(features, labels))
    ]
    return spark.createDataFrame(
        rows, "review_id long, fold int, sentiment int, a double, b double, c double"
    )


def held_out(name, feature_df):
    learner = LEARNERS[name].fit(feature_df, FEATURES)
    scored_df = learner.score(feature_df, "score").orderBy("review_id")
    return collect_rows(scored_df.select("score", predict_class(learner, "score")))


def test_logistic_regression_converges_to_optimum(spark, data):
    ids, folds, features, labels = load_feature_matrix(data)
    inputs = np.column_stack([np.ones(len(ids)), features])
    penalty = np.diag([0, 1, 1, 1])
    expected = {}
    for fold in FOLDS:
        x, y, weights = inputs[folds != fold], labels[folds != fold], np.zeros(4)
        if len(set(y)) == 2:
            inv_hessian_bound = np.linalg.inv(x.T @ x / 4 + penalty)
            for _ in range(3000):
                weights -= inv_hessian_bound @ (
                    x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + penalty @ weights
                )
            expected |= {
                n: float(1 / (1 + np.exp(-inputs[n] @ weights)))
                for n in np.flatnonzero(folds == fold)
            }
    rows = [
        (i, int(folds[n]), int(labels[n]), expected.get(n)) for n, i in enumerate(ids)
    ]
    assert_rows(stacking.stack_logistic(spark, data), rows)


def solve_exact_svm(features, signed_labels):
    """Solve the exact SVM dual by sequential minimal optimization (SMO) and return the decision function."""
    gamma = 1 / (3 * features.var())

    def rbf_kernel(x):
        return np.exp(-gamma * ((x[:, None] - features) ** 2).sum(axis=2))

    gram = rbf_kernel(features)
    weights = np.zeros(len(signed_labels))
    lower = np.minimum(signed_labels, 0)
    upper = np.maximum(signed_labels, 0)
    while True:
        gradient = signed_labels - gram @ weights
        i = np.where(weights < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(weights > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return lambda x: rbf_kernel(x) @ weights + gradient[i]
        unclipped_step = (gradient[i] - gradient[j]) / (2 - 2 * gram[i, j] + 1e-12)
        step = min(unclipped_step, upper[i] - weights[i], weights[j] - lower[j])
        weights[[i, j]] += step, -step


def test_approximate_svm_is_close_to_exact_solution(spark, sample):
    _, folds, features, labels = load_feature_matrix(sample)
    margins = np.array(
        [
            row[3]
            for row in sorted(collect_rows(stacking.stack_kernel_svm(spark, sample)))
        ]
    )
    exact = np.zeros(len(margins))
    for fold in FOLDS:
        exact[folds == fold] = solve_exact_svm(
            features[folds != fold], 2 * labels[folds != fold] - 1
        )(features[folds == fold])
    assert np.abs(margins - exact).mean() < 0.05
    assert np.mean((margins > 0) == (exact > 0)) > 0.99


def test_svm_learns_nonlinear_decision_boundary(spark):
    features = 0.45 + 0.1 * np.random.default_rng(0).random((1500, 3))
    labels = np.linalg.norm(features - 0.5, axis=1) < 0.049
    assert (
        np.mean(
            [
                pred
                for _, pred in held_out(
                    "svm", create_feature_df(spark, features, labels)
                )
            ]
            == labels
        )
        > 0.93
    )


@pytest.mark.parametrize("name", LEARNERS)
def test_learners_are_independent_of_partitioning_and_held_out_labels(spark, name):
    rng = np.random.default_rng(1)
    features = rng.random((400, 3))
    feature_df = create_feature_df(
        spark, features, features.mean(axis=1) + rng.normal(0, 0.1, 400) > 0.5
    )
    flipped = when(col("fold") == 0, 1 - col("sentiment")).otherwise(col("sentiment"))
    baseline = held_out(name, feature_df)
    perturbed = held_out(
        name, feature_df.withColumn("sentiment", flipped).repartition(3)
    )
    np.testing.assert_allclose(baseline[::5], perturbed[::5], rtol=1e-9)


@pytest.mark.parametrize("label", [0, 1])
def test_learners_with_single_class_or_empty_training_set(spark, label):
    single_class_df = create_feature_df(
        spark, np.random.default_rng(2).random((10, 3)), [label] * 10
    )
    single_row_df = create_feature_df(spark, [[0.9, 0.9, 0.9]], [label])
    for name in ("forest", "svm"):
        assert {pred for _, pred in held_out(name, single_class_df)} == {label}
        assert held_out(name, single_row_df) == [(0.0, 0)]
    for name in ("logistic", "bayes"):
        assert {*held_out(name, single_class_df), *held_out(name, single_row_df)} == {
            (None, 0)
        }


def test_learners_with_constant_features(spark):
    feature_df = create_feature_df(
        spark, np.full((30, 3), 0.3), [n % 3 > 0 for n in range(30)]
    )
    assert set(held_out("bayes", feature_df)) == {(None, 0)}
    for name in ("logistic", "forest", "svm"):
        assert {pred for _, pred in held_out(name, feature_df)} == {1}


def test_cross_validation_matches_individual_learner_jobs(spark, data, tmp_path):
    ids, folds, features, labels = load_feature_matrix(data)
    predictions = {}
    for name, job in JOBS.items():
        rows = sorted(collect_rows(job(spark, data)))
        assert [row[:3] for row in rows] == list(zip(ids, folds, labels))
        predictions[name] = np.array([(row[-1] or 0) > 0.5 for row in rows], int)
    predictions["vote"] = sum(predictions.values()) >= 3

    cv_rows = collect_rows(stacking.stack_cv_accuracy(spark, data, str(tmp_path)))
    assert len({row[:2] for row in cv_rows}) == len(cv_rows) == 25
    for fold, name, n_train, n_val, train_accuracy, val_accuracy in cv_rows:
        val_mask = folds == fold
        assert (n_train, n_val, train_accuracy is None) == (
            (~val_mask).sum(),
            val_mask.sum(),
            val_mask.all(),
        )
        assert val_accuracy == (
            pytest.approx(np.mean(predictions[name][val_mask] == labels[val_mask]))
            if n_val
            else None
        )
    if len(ids) >= 500:
        baseline_accuracy = np.mean((features.mean(axis=1) > 0.5) == labels)
        assert all(
            np.mean(preds == labels) >= baseline_accuracy - 0.03
            for preds in predictions.values()
        )
    assert Output(spark, f"{tmp_path}/reports/mean_accuracies").read().count() == 11


def test_stacked_submission(spark, data, sample, tmp_path):
    output = Output(spark, str(tmp_path))
    rows = sorted(collect_rows(stacking.stacked_submission(spark, data, output.folder)))
    avg_rows = sorted(collect_rows(blending.average_submission(spark, data)))
    assert [row[:3] for row in rows] == [
        (*row[:2], row[3] is not None) for row in avg_rows
    ]
    for _, _, is_complete, positive_folds, category in rows:
        assert (
            category == int(positive_folds >= 3)
            if is_complete
            else (positive_folds, category) == (None, None)
        )
    assert read_csv_rows((output / "submission").latest()) == [
        (row[0], row[4]) for row in rows if row[2]
    ]
    for report in (
        "faulty_files",
        "model_metrics",
        "class_report",
        "learner_accuracies",
        "mean_accuracies",
    ):
        assert (output / "reports" / report).exists()
    if data == sample:
        assert (
            np.mean(
                [row[4] == avg_row[3] for row, avg_row in zip(rows, avg_rows) if row[2]]
            )
            >= 0.93
        )
        assert sorted(collect_rows(stacking.stacked_submission(spark, data))) == rows


@pytest.mark.parametrize(
    "job",
    [
        stacking.stack_random_forest,
        stacking.stack_kernel_svm,
        stacking.stacked_submission,
    ],
)
def test_results_are_independent_of_shuffle_partition_count(spark, sample, job):
    results = []
    for n_partitions in ("1", "4", "64"):
        with configured(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            results.append(sorted(collect_rows(job(spark, sample))))
    assert results[0] == results[1] == results[2]


def test_svm_trains_on_all_rows_despite_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(kernel_svm, "SAMPLE_ROWS", 60)
    features = np.random.default_rng(3).random((3000, 3))
    labels = np.linalg.norm(features - 0.5, axis=1) < 0.49
    assert (
        np.mean(
            [
                pred
                for _, pred in held_out(
                    "svm", create_feature_df(spark, features, labels)
                )
            ]
            == labels
        )
        > 0.97
    )


def test_files_to_submission_resumes_after_interruption(
    spark, sample, tmp_path, monkeypatch
):
    baseline = sorted(collect_rows(end_to_end.files_to_submission(spark, sample)))
    ingested = sorted(collect_rows(ingestion.ingest_review_tree(spark, sample)))
    assert [row[:4] for row in baseline] == [
        (s, i, pos if s == "test" else None, y) for s, i, pos, y, _ in ingested
    ]
    assert np.mean([row[3] == row[4] for row in baseline if row[0] == "train"]) >= 0.75

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Stack, "fit", interrupt)
        end_to_end.files_to_submission(spark, sample, str(tmp_path))
    for _ in range(2):
        assert (
            sorted(
                collect_rows(
                    end_to_end.files_to_submission(spark, sample, str(tmp_path))
                )
            )
            == baseline
        )
    assert not list(Path(tmp_path).rglob("v000002"))
    submission_dir = Output(spark, f"{tmp_path}/submission").latest()
    assert read_csv_rows(submission_dir) == [
        (row[2], row[4]) for row in baseline if row[0] == "test"
    ]


@pytest.mark.parametrize(
    "files", [slice(0), slice(-12, None), slice(-14, None), slice(None)]
)
def test_files_to_submission_classifies_all_reviews_for_edge_case_inputs(
    spark, odd, tmp_path, files
):
    folder = write_tables(
        tmp_path, review_files=read_table_rows(odd, "review_files")[files]
    )
    rows = collect_rows(end_to_end.files_to_submission(spark, folder))
    assert len(rows) == ingestion.ingest_review_tree(spark, folder).count()
    assert {row[4] for row in rows} <= {0, 1}

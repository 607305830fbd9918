"""Tests for ensembling arbitrary models from a shared prediction store."""

from collections import defaultdict

import numpy as np
import pytest

from sentifold.plans import blending, ensembling, stacking, validation, validation_sql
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
from tests.plain import reviews
from tests.test_text_models import expected_bayes_rows, expected_log_odds_rows

WEIGHTS = {
    "masked": 2,
    "recurrent": 3,
    "causal": 2,
    "text_multinomial_bayes": 1,
    "text_word_log_odds": 1,
}


def expected_model_probabilities(folder):
    """Return probabilities by (split, review_id) and model: out-of-fold for val, averaged over folds for test."""
    rows = [
        row[:5]
        for row in to_tuples(run_sql(folder, validation_sql.CURRENT_PREDICTIONS))
    ]
    for model, scores in zip(
        ensembling.WORD_MODELS,
        [expected_bayes_rows(folder), expected_log_odds_rows(folder)],
    ):
        rows += [
            (model, split, fold, i, (1 + np.tanh(logit / 2)) / 2)
            for fold, split, i, *_, logit, _ in scores
        ]
    fold_by_review = {
        ("val" if r.split == "train" else "test", r.review_id): r.fold
        for r in reviews(folder)
    }
    probabilities = {key: defaultdict(list) for key in fold_by_review}
    for model, split, fold, review_id, probability in rows:
        if fold_by_review.get((split, review_id), -1) in (fold, None):
            probabilities[split, review_id][model].append(probability)
    return {
        key: {model: np.mean(probs) for model, probs in by_model.items()}
        for key, by_model in probabilities.items()
    }


def test_blends_and_stacks_five_models(spark, data, sample, tmp_path):
    output = Output(spark, str(tmp_path))
    expected = []
    for review_key, probs in expected_model_probabilities(data).items():
        blend = float(sum(WEIGHTS[model] * prob for model, prob in probs.items()) / 9)
        expected.append(
            (
                *review_key,
                len(probs),
                *((blend, int(blend > 0.5)) if len(probs) == 5 else (None, None)),
            )
        )
    rows = sorted(
        collect_rows(ensembling.ensemble_listed_models(spark, data, output.folder))
    )
    assert_rows([row[:5] for row in rows], expected)
    assert all((row[6] is None) == (row[2] < 5) for row in rows)

    test_rows = [row for row in rows if row[0] == "test"]
    for method, label_index in {"blend": 4, "stack": 6}.items():
        submission_rows = read_csv_rows((output / method / "submission").latest())
        assert submission_rows == [
            (rank, row[label_index])
            for rank, row in enumerate(test_rows)
            if row[2] == 5
        ]
        assert (output / method / "incomplete").read().count() == len(test_rows) - len(
            submission_rows
        )
    if data == sample:
        for split in ("val", "test"):
            complete_rows = [row for row in rows if row[0] == split and row[2] == 5]
            assert (
                np.mean([row[4] == row[6] == (row[5] > 0.5) for row in complete_rows])
                >= 0.93
            )
        assert {
            row[0] for row in collect_rows((output / "reports/model_metrics").read())
        } == WEIGHTS.keys()
        assert (output / "reports/learner_accuracies").read().count() == 25


def test_weight_count_must_match_model_count(spark):
    with pytest.raises(ValueError, match="2 weights were given for the 5 models"):
        ensembling.ensemble_listed_models(spark, "unused", weights=[1, 1])


def test_separately_written_predictions_are_merged_evaluated_blended_and_stacked(
    spark, odd, tmp_path
):
    work_dir = write_tables(
        tmp_path,
        **{
            name: read_table_rows(odd, name)
            for name in ("train_reviews", "test_reviews")
        }
    )
    models = ensembling.WORD_MODELS
    for model in models:
        ensembling.deliver_text_scores(spark, work_dir, work_dir, [model])

    assert [
        row[-1]
        for row in collect_rows(
            validation.check_prediction_files(spark, work_dir, models)
        )
    ] == [True] * 20
    n_train = len(read_table_rows(odd, "train_reviews"))
    assert_rows(
        validation.oof_model_metrics(spark, work_dir, models).select(
            "model", "n_reviews"
        ),
        [(m, n_train) for m in models],
    )
    test_probs = {
        review_id: probs
        for (split, review_id), probs in expected_model_probabilities(odd).items()
        if split == "test"
    }
    blended_df = blending.weighted_submission(
        spark, work_dir, weights=[3, 1], strict=True, models=models
    )
    expected = [
        (review_id, (3 * probs[models[0]] + probs[models[1]]) / 4)
        for review_id, probs in test_probs.items()
    ]
    assert_rows(blended_df.select("review_id", "probability"), expected)
    assert stacking.stacked_submission(spark, work_dir, models=models).filter(
        "complete"
    ).count() == len(test_probs)


def test_refresh_submission_is_idempotent(spark, odd, tmp_path):
    output = Output(spark, str(tmp_path))
    first_run = collect_rows(ensembling.refresh_submission(spark, odd, output.folder))
    assert_rows(ensembling.refresh_submission(spark, odd, output.folder), first_run)
    assert read_csv_rows((output / "submission").latest()) == sorted(
        (row[0], row[5]) for row in first_run if row[5] is not None
    )
    assert {
        row[-1] for row in collect_rows((output / "reports/refreshed_metrics").read())
    } == {"before", "after"}
    assert (
        not (output / "unlinked_outputs").read().isEmpty()
        and (output / "reports/faulty_files").exists()
    )

"""Test the text classifiers against simple per-fold reference implementations."""

import collections
import json
import math
from pathlib import Path

import numpy as np
import pytest

from sentifold.models import tfidf
from sentifold.models.epoch_training import GradientSteps
from sentifold.plans import streams, text_models
from sentifold.runtime import configured
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output
from tests import plain
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    read_csv_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONFIG], ids=["broadcast", "shuffled"]
)


def train_reviews_by_class(folder, fold):
    return [
        [
            r
            for r in plain.reviews_in_split(folder, fold, "train")
            if r.sentiment == label
        ]
        for label in (0, 1)
    ]


def reviews_to_score(folder, fold):
    return [
        (split, review)
        for split in ("val", "test")
        for review in plain.reviews_in_split(folder, fold, split)
    ]


def expected_bayes_rows(folder):
    rows = []
    for fold in FOLDS:
        vocab, by_class = plain.vocabulary(folder, fold), train_reviews_by_class(
            folder, fold
        )
        counts = list(map(plain.count_words, by_class))
        totals = [sum(count[word] + 1 for word in vocab) for count in counts]
        weights = {
            w: math.log(
                (counts[1][w] + 1) / totals[1] / ((counts[0][w] + 1) / totals[0])
            )
            for w in vocab
        }
        for split, r in reviews_to_score(folder, fold):
            z = math.log((len(by_class[1]) + 1) / (len(by_class[0]) + 1)) + sum(
                weights.get(t, 0) for t in r.tokens
            )
            rows.append((fold, split, r.review_id, z, int(z > 0)))
    return rows


def val_accuracy(folder, rows):
    labels = {
        r.review_id: r.sentiment for r in plain.reviews(folder) if r.split == "train"
    }
    return np.mean([row[-1] == labels[row[2]] for row in rows if row[1] == "val"])


@PARAMETRIZE_JOIN_STRATEGIES
def test_naive_bayes(spark, data, settings):
    with configured(spark, settings):
        assert_rows(
            text_models.text_multinomial_bayes(spark, data), expected_bayes_rows(data)
        )


def test_streaming_scores_average_saved_model_probabilities(spark, data, tmp_path):
    score_sums = collections.Counter()
    for _, split, review_id, z, _ in expected_bayes_rows(data):
        if split == "test":
            score_sums[review_id] += 1 + math.tanh(z / 2)
    text_models.text_multinomial_bayes(spark, data, str(tmp_path))
    scores_df = streams.stream_score_reviews(
        spark, data, models=f"{tmp_path}/text_multinomial_bayes/models"
    )
    assert_rows(
        scores_df,
        [
            (review_id, total / 10, int(total > 5))
            for review_id, total in score_sums.items()
        ],
    )


def expected_log_odds_rows(folder):
    expected = []
    for fold in FOLDS:
        by_class = train_reviews_by_class(folder, fold)
        doc_freqs = [
            collections.Counter(word for r in reviews for word in set(r.tokens))
            for reviews in by_class
        ]
        log_probs = [
            {
                word: math.log((doc_freq[word] + 1) / (len(reviews) + 2))
                for word in plain.vocabulary(folder, fold)
            }
            for doc_freq, reviews in zip(doc_freqs, by_class)
        ]
        for split, r in reviews_to_score(folder, fold):
            weights = [
                log_probs[1][word] - log_probs[0][word]
                for word in set(r.tokens)
                if word in log_probs[0]
            ]
            score = sum(weights) / len(weights) if weights else 0.0
            expected.append(
                (fold, split, r.review_id, len(weights), score, int(score > 0))
            )
    return expected


@PARAMETRIZE_JOIN_STRATEGIES
def test_word_log_odds(spark, data, settings):
    with configured(spark, settings):
        assert_rows(
            text_models.text_word_log_odds(spark, data), expected_log_odds_rows(data)
        )


def style(review):
    tokens = review.tokens
    counts = (
        len("".join(tokens)),
        len(set(tokens)),
        tokens.count("!"),
        tokens.count("?"),
    )
    return np.array(
        [math.log1p(len(tokens)), *[count / max(len(tokens), 1) for count in counts]]
    )


def test_gaussian_bayes_on_style_features(spark, data):
    expected = []
    for fold in FOLDS:
        class_features = [
            np.array(list(map(style, reviews)))
            for reviews in train_reviews_by_class(data, fold)
        ]
        if not all(map(len, class_features)):
            expected += [
                (fold, split, r.review_id, None, 0)
                for split, r in reviews_to_score(data, fold)
            ]
            continue
        var_smoothing = 1e-9 * np.concatenate(class_features).var(axis=0).max()
        stats = [
            (len(x), x.mean(axis=0), x.var(axis=0) + var_smoothing)
            for x in class_features
        ]
        for split, r in reviews_to_score(data, fold):
            scores = [
                math.log(n) - ((style(r) - mean) ** 2 / var + np.log(var)).sum() / 2
                for n, mean, var in stats
            ]
            expected.append(
                (
                    fold,
                    split,
                    r.review_id,
                    scores[1] - scores[0],
                    int(scores[1] > scores[0]),
                )
            )
    assert_rows(text_models.text_gaussian_bayes(spark, data), expected)


def test_tfidf_scores_and_output_files(spark, data, sample, tmp_path):
    output = Output(spark, f"{tmp_path}/text_tfidf_logistic")
    rows = collect_rows(text_models.text_tfidf_logistic(spark, data, str(tmp_path)))
    scores = {row[:3]: row[3:] for row in rows}
    probability_by_text = {}
    assert len(rows) == len(scores) == len(expected_bayes_rows(data))
    for fold in FOLDS:
        for split, r in reviews_to_score(data, fold):
            probability, category = scores[fold, split, r.review_id]
            assert 0 <= probability <= 1 and category == (probability > 0.5)
            assert (
                probability_by_text.setdefault((fold, r.text), probability)
                == probability
            )
    for split in ("val", "test"):
        expected = [
            scores[1, split, r.review_id][1]
            for r in plain.reviews_in_split(data, 1, split)
        ]
        assert read_csv_rows(
            f"{(output / 'classes').latest()}/fold=1/split={split}"
        ) == list(enumerate(expected))
    if data == sample:
        assert (
            val_accuracy(data, rows)
            >= val_accuracy(data, expected_bayes_rows(data)) - 0.03
        )
        assert_rows(text_models.text_tfidf_logistic(spark, data, str(tmp_path)), rows)
        assert len((output / "models").versions()) == 1


def test_tfidf_accuracy_is_comparable_to_naive_bayes_when_most_words_are_rare(
    spark, large
):
    rows = collect_rows(text_models.text_tfidf_logistic(spark, large))
    assert (
        val_accuracy(large, rows)
        >= val_accuracy(large, expected_bayes_rows(large)) - 0.015
    )


def test_tfidf_has_no_validation_data_leakage(spark, odd, tmp_path):
    val_ids = {review.review_id for review in plain.reviews_in_split(odd, 0, "val")}
    modified_rows = [
        (
            (review_id, row_no, 1 - label, "good bad plot")
            if review_id in val_ids
            else (review_id, row_no, label, text)
        )
        for review_id, row_no, label, text in read_table_rows(odd, "train_reviews")
    ]
    folder = write_tables(
        tmp_path,
        train_reviews=modified_rows,
        test_reviews=read_table_rows(odd, "test_reviews"),
    )
    base_df, new_df = [
        text_models.text_tfidf_logistic(spark, f, n_features=512) for f in (odd, folder)
    ]
    assert_rows(
        base_df.filter("fold = 0 and split = 'test'"),
        collect_rows(new_df.filter("fold = 0 and split = 'test'")),
    )


def test_tfidf_raises_when_fit_does_not_converge(spark, sample, monkeypatch):
    monkeypatch.setattr(tfidf, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        text_models.text_tfidf_logistic(spark, sample, n_features=512)


def test_all_models_can_share_an_output_directory(spark, odd, tmp_path):
    output_dir = str(tmp_path)
    text_models.text_word_log_odds(spark, odd, output_dir)
    text_models.text_tfidf_logistic(spark, odd, output_dir, n_features=512)
    assert streams.stream_score_reviews(spark, odd, output_dir).count() == len(
        read_table_rows(odd, "test_reviews")
    )
    assert text_models.train_with_checkpoints(
        spark, odd, output_dir, epochs=1
    ).count() == len(FOLDS)
    assert_rows(
        text_models.text_multinomial_bayes(spark, odd, output_dir),
        expected_bayes_rows(odd),
    )
    with pytest.raises(
        ValueError, match="holds no models of the kind text_multinomial_bayes"
    ):
        streams.stream_score_reviews(
            spark, odd, models=f"{output_dir}/text_word_log_odds/models"
        )


def run_gradient_descent(folder, fold, epochs):
    """Yield the per-word weights and the train and validation loss and accuracy for each epoch."""
    vocab = list(plain.vocabulary(folder, fold))
    datasets = []
    for split in ("train", "val"):
        reviews = plain.reviews_in_split(folder, fold, split)
        multi_hot = np.array(
            [np.isin(vocab, list(set(r.tokens) & set(vocab))) for r in reviews]
        )
        multi_hot = multi_hot.reshape(len(reviews), len(vocab))
        features = multi_hot / np.sqrt(
            np.maximum(multi_hot.sum(axis=1, keepdims=True), 1)
        )
        datasets.append((features, np.array([r.sentiment for r in reviews])))
    weights, (x, y) = np.zeros(len(vocab)), datasets[0]
    for _ in range(epochs):
        weights = weights - 20 * x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / max(
            len(y), 1
        )
        losses = [
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            for features, labels in datasets
        ]
        correct = [(features @ weights > 0) == labels for features, labels in datasets]
        yield dict(zip(vocab, weights)), [
            float(values.mean()) if len(values) else None for values in losses + correct
        ]


def expected_training(folder, epochs):
    rows, models = [], []
    for fold in FOLDS:
        weights, metrics = zip(*run_gradient_descent(folder, fold, epochs))
        best = {}
        if metrics[0][1] is not None:
            best = {
                "accuracy": np.argmax([m[3] for m in metrics]),
                "loss": np.argmin([m[1] for m in metrics]),
            }
        for index, values in enumerate(metrics):
            rows.append(
                (
                    fold,
                    index + 1,
                    *values,
                    *[bool(best.get(m) == index) for m in ("accuracy", "loss")],
                )
            )
        models += [
            (fold, m, int(i) + 1, word, float(w))
            for m, i in best.items()
            for word, w in weights[i].items()
        ]
    return rows, models


def test_epoch_training(spark, data, sample, tmp_path):
    epochs = 12 if data == sample else 2
    expected_metrics, expected_models = expected_training(data, epochs)
    assert_rows(
        text_models.train_with_checkpoints(spark, data, str(tmp_path), epochs),
        expected_metrics,
    )
    assert_rows(
        Output(spark, f"{tmp_path}/train_with_checkpoints/models").read(),
        expected_models,
    )
    with pytest.raises(FileExistsError):
        text_models.train_with_checkpoints(spark, data, str(tmp_path), epochs)


def test_interrupted_training_resumes_from_last_checkpoint(
    spark, odd, tmp_path, monkeypatch
):
    original_step, calls = GradientSteps.step, []

    def fail_on_third_call(self, weights, margins):
        calls.append(weights)
        if len(calls) == 3:
            raise InterruptedError
        return original_step(self, weights, margins)

    monkeypatch.setattr(GradientSteps, "step", fail_on_third_call)
    with pytest.raises(InterruptedError):
        text_models.train_with_checkpoints(spark, odd, str(tmp_path), epochs=4)
    with configured(spark, CLUSTER_LIKE_CONFIG):
        resumed_df = text_models.train_with_checkpoints(
            spark, odd, str(tmp_path), epochs=4
        )
    assert_rows(resumed_df, expected_training(odd, 4)[0])
    assert len(calls) == 5

    log_path = Path(
        Output(spark, f"{tmp_path}/train_with_checkpoints/logs").latest(),
        "fold_3.jsonl",
    )
    header, *records = map(json.loads, log_path.read_text().splitlines())
    assert (header["fold"], header["learning_rate"]) == (3, 20)
    assert [record["epoch"] for record in records] == [1, 2, 3, 4]
    assert [record["time"] for record in records] == sorted(
        record["time"] for record in records
    )

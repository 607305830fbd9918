"""Test text cleaning, tokenization and word counts against the pure-Python reference implementation."""

import pytest

from sentifold.plans import texts
from sentifold.runtime import configured
from sentifold.settings import FOLDS
from tests import plain
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    deliver,
    collect_rows,
    write_tables,
)


def per_review(folder, get_values):
    return [
        (review.split, review.review_id, *get_values(review))
        for review in plain.reviews(folder)
    ]


def test_clean_reviews(spark, data):
    expected = per_review(
        data, lambda r: (-1 if r.split == "test" else r.sentiment, r.text)
    )
    assert_rows(texts.clean_reviews(spark, data), expected)


def test_clean_reviews_edge_cases(spark, tmp_path):
    # Synthetic web-scraping artifacts.
    cases = {
        "&#39;x&amp;y&quot;z": "&'x&&y&'z",
        "a<br />b\\nc": "a\nb\nc",
        '\\"x\\" \\ <unk>': '"x" \\ u_n',
        "1 @.@ 5 a @-@ b #36;#146;nbsp;": "1.5 a-b $' ",
        "a&#1;b&#11c&#xFFFF;": "a\x01b\x0bc\uffff",
        "   &lt;&copy &zzq;": " <© &zzq;",
        "&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;": "\N{REPLACEMENT CHARACTER}A",
    }
    folder = write_tables(
        tmp_path, train_reviews=[], test_reviews=list(enumerate(cases))
    )
    assert [
        row[3] for row in sorted(collect_rows(texts.clean_reviews(spark, folder)))
    ] == list(cases.values())


def test_repair_unicode(spark, data):
    expected = per_review(
        data, lambda r: (plain.repair(r.text), plain.repair(r.text) != r.text)
    )
    assert_rows(texts.repair_unicode(spark, data), expected)


def test_standardize_text(spark, data):
    assert_rows(
        texts.standardize_text(spark, data),
        per_review(data, lambda r: [plain.standardize(r.text)]),
    )


def test_split_sentences(spark, data):
    expected = [
        (r.split, r.review_id, *indexed_sentence)
        for r in plain.reviews(data)
        for indexed_sentence in enumerate(plain.split_sentences(r.text))
    ]
    assert_rows(texts.split_sentences(spark, data), expected)


@pytest.mark.parametrize(
    "line_feed, expected", [("", ["End.Next"]), (" ", ["End.", "Next"])]
)
def test_line_feed_replacement_controls_sentence_boundaries(
    spark, tmp_path, line_feed, expected
):
    folder = write_tables(
        tmp_path, train_reviews=[], test_reviews=[(1, "End.<br />Next")]
    )
    assert [
        row[3]
        for row in sorted(collect_rows(texts.split_sentences(spark, folder, line_feed)))
    ] == expected


def test_tokenize_words(spark, data):
    assert_rows(
        texts.tokenize_words(spark, data),
        per_review(data, lambda r: (r.tokens, len(r.tokens))),
    )


def test_build_fold_vocabulary(spark, data):
    expected = []
    for fold in FOLDS:
        counts = plain.count_words(plain.reviews_in_split(data, fold, "train"))
        expected += [
            (fold, word, word_id, counts[word])
            for word, word_id in plain.vocabulary(data, fold).items()
        ]
    assert_rows(texts.build_fold_vocabulary(spark, data), expected)
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert_rows(texts.build_fold_vocabulary(spark, data), expected)


def test_unknown_word_rates(spark, data):
    expected = []
    for fold in FOLDS:
        for split in ("train", "val", "test"):
            counts = plain.count_words(plain.reviews_in_split(data, fold, split))
            oov_counts = [
                n
                for word, n in counts.items()
                if word not in plain.vocabulary(data, fold)
            ]
            oov_rate = sum(oov_counts) / counts.total() if counts else None
            expected.append(
                (
                    fold,
                    split,
                    counts.total(),
                    sum(oov_counts),
                    len(oov_counts),
                    oov_rate,
                )
            )
    assert_rows(texts.unknown_word_rates(spark, data), expected)


def assert_size_estimates_close(estimates, folder):
    assert len(estimates) == 10
    for fold, split, n_tokens, distinct_words in estimates:
        counts = plain.count_words(plain.reviews_in_split(folder, fold, split))
        assert n_tokens == counts.total()
        assert abs(distinct_words - len(counts)) <= 0.05 * len(counts)


def test_approx_vocabulary_size(spark, data):
    assert_size_estimates_close(
        collect_rows(texts.approx_vocabulary_size(spark, data)), data
    )


def test_large_vocabulary_estimates_are_independent_of_partitioning(spark, tmp_path):
    documents = [
        " ".join(map(str, range(700 * row, 700 * row + 900))) for row in range(300)
    ]
    reviews = [(n, n, 0, text) for n, text in enumerate(documents)]
    baseline_dir = write_tables(
        tmp_path / "whole", test_reviews=[], train_reviews=reviews
    )
    for part in range(3):
        deliver(
            tmp_path,
            "train_reviews",
            [(-n, n, 0, text) for n, text in enumerate(documents)][part::3][::-1],
        )
    estimates = collect_rows(texts.approx_vocabulary_size(spark, baseline_dir))
    assert_size_estimates_close(estimates, baseline_dir)
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert_rows(texts.approx_vocabulary_size(spark, str(tmp_path)), estimates)


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_approx_frequent_words(spark, data, share):
    rows = collect_rows(texts.approx_frequent_words(spark, data, share))
    for label in (0, 1):
        counts = plain.count_words(
            r for r in plain.reviews(data) if r.sentiment == label
        )
        estimates = {
            word: (estimate, total)
            for sentiment, word, estimate, total in rows
            if sentiment == label
        }
        assert {
            word for word, n in counts.items() if n >= share * counts.total()
        } <= set(estimates)
        for word, (estimate, total) in estimates.items():
            assert total == counts.total()
            assert abs(estimate - counts[word]) <= share / 2 * total <= counts[word]

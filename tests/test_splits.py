"""Tests for random shuffling, batching and fold overlap validation."""

import itertools

import numpy as np
import pytest

from sentifold.guards import DataError
from sentifold.plans import (
    causal_inputs,
    corpora,
    masked_inputs,
    recurrent_inputs,
    splits,
)
from sentifold.runtime import configured
from sentifold.settings import FOLDS
from tests import odd_tables, plain
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)


def assert_orders_uncorrelated(*orders):
    """Assert that no two orderings of the same IDs have a significant rank correlation."""
    for left, right in itertools.combinations(orders, 2):
        if len(left) > 2:
            assert (
                abs(np.corrcoef(np.argsort(left), np.argsort(right))[0, 1])
                < 5 / len(left) ** 0.5
            )


def test_shuffle(spark, data):
    labels = {
        r.review_id: r.sentiment for r in plain.reviews(data) if r.split == "train"
    }
    rows = sorted(
        collect_rows(splits.shuffle_reviews(spark, data)), key=lambda row: row[2]
    )
    order = [row[0] for row in rows]
    fold_size = -(-len(labels) // 5)
    assert sorted(order) == sorted(labels)
    assert rows == [
        (review_id, labels[review_id], pos, pos // fold_size)
        for pos, review_id in enumerate(order)
    ]
    reseeded_order = [
        row[0]
        for row in collect_rows(
            splits.shuffle_reviews(spark, data, seed=1).orderBy("pos")
        )
    ]
    assert_orders_uncorrelated(order, reseeded_order, list(labels))
    assert_orders_uncorrelated(order, sorted(labels))


def test_shuffle_depends_only_on_review_ids(spark, odd, tmp_path):
    modified_rows = [
        (review_id, -row_no, label, "")
        for review_id, row_no, label, _ in read_table_rows(odd, "train_reviews")
    ]
    with configured(spark, CLUSTER_LIKE_CONFIG):
        rows = collect_rows(
            splits.shuffle_reviews(
                spark, write_tables(tmp_path, train_reviews=modified_rows[::-1])
            )
        )
    assert_rows(splits.shuffle_reviews(spark, odd), rows)


def test_epoch_batches(spark, data):
    rows = sorted(collect_rows(splits.epoch_batches(spark, data)))
    for fold in FOLDS:
        labels = {
            r.review_id: r.sentiment
            for r in plain.reviews_in_split(data, fold, "train")
        }
        n_batches, orders = len(labels) // 8, []
        for epoch in range(3):
            batches = [row[2:] for row in rows if row[:2] == (fold, epoch)]
            assert [batch[:2] for batch in batches] == [
                (n, epoch * n_batches + n + 1) for n in range(n_batches)
            ]
            assert all(
                len(ids) == 8 and batch_labels == [labels[i] for i in ids]
                for _, _, ids, batch_labels in batches
            )
            orders.append([review_id for batch in batches for review_id in batch[2]])
            assert len(set(orders[-1])) == 8 * n_batches
        common_ids = set(labels).intersection(*orders)
        assert_orders_uncorrelated(
            *[[i for i in order if i in common_ids] for order in [*orders, labels]]
        )
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert sorted(collect_rows(splits.epoch_batches(spark, data))) == rows


def test_scoring_batches_respects_drop_short_and_max_batches(spark, odd):
    all_batches = collect_rows(splits.scoring_batches(spark, odd, batch_size=4))
    assert {row[4] for row in all_batches} > {4}
    assert_rows(
        splits.scoring_batches(spark, odd, 4, drop_short=True),
        [row for row in all_batches if row[4] == 4],
    )
    assert_rows(
        splits.scoring_batches(spark, odd, 4, max_batches=2),
        [row for row in all_batches if row[2] < 2],
    )


@pytest.mark.parametrize(
    "job",
    [
        splits.kfold_membership,
        corpora.build_lm_corpus,
        masked_inputs.build_classifier_features,
        causal_inputs.encode_reviews_cached,
        recurrent_inputs.build_recurrent_lm_blocks,
        recurrent_inputs.build_recurrent_classifier_inputs,
    ],
)
def test_rejects_overlapping_folds(spark, tmp_path, job):
    rows_with_duplicate = [
        (review_id, row_no, 0, "text")
        for row_no, review_id in enumerate([1, 2, 3, 4, 1])
    ]
    with pytest.raises(DataError, match="share reviews"):
        job(
            spark,
            write_tables(
                tmp_path, **{**odd_tables.build(), "train_reviews": rows_with_duplicate}
            ),
        )

"""Tests that running aggregates are exact and that windows and joins spread skewed keys across tasks."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from sentifold.operators.lookup import WordLookup
from sentifold.operators.ordering import (
    BUCKET_COLUMN,
    Earlier,
    Ranking,
    bucket_by_value,
    with_preceding_aggregates,
)
from sentifold.runtime import configured
from tests.helpers import CLUSTER_LIKE_CONFIG, assert_rows, collect_rows

KEY_DISTRIBUTIONS = {
    "dense": lambda n: n,
    "far apart": lambda n: (n - 1500) * 10**15,
    "one outlier": lambda n: n or 2**63 - 1,
    "growing gaps": lambda n: n**5,
}


@pytest.mark.parametrize("key", KEY_DISTRIBUTIONS.values(), ids=KEY_DISTRIBUTIONS)
def test_running_aggregates_on_skewed_groups(spark, key):
    rng = random.Random(3)
    rows = sorted(
        (0 if n % 3 else n % 50, key(n), rng.choice([None, rng.randint(-9, 9)]))
        for n in range(3000)
    )
    bucketed_df = bucket_by_value(
        spark.createDataFrame(rows, "run int, step long, value int"), "step"
    )
    assert (
        max(
            size
            for *_, size in collect_rows(
                bucketed_df.groupBy("run", BUCKET_COLUMN).count()
            )
        )
        < len(rows) / 15
    )

    expected = []
    for _, group in itertools.groupby(rows, lambda row: row[0]):
        preceding = []
        for row in group:
            expected.append(
                (
                    *row,
                    sum(preceding),
                    max(preceding, default=None),
                    min(preceding, default=None),
                )
            )
            preceding += [] if row[2] is None else [row[2]]
    value_col = col("value")
    aggregates = {
        "total": Earlier.sum(value_col),
        "high": Earlier.max(value_col),
        "low": Earlier.min(value_col),
    }
    assert_rows(
        with_preceding_aggregates(bucketed_df, ["run"], ["step"], **aggregates),
        expected,
    )


@pytest.mark.parametrize("key", KEY_DISTRIBUTIONS.values(), ids=KEY_DISTRIBUTIONS)
def test_ranks_and_order_statistics(spark, key):
    values = sorted(map(key, range(3000)))
    df = spark.createDataFrame(
        [(value,) for value in values], "value long"
    ).repartition(7)
    ranking = Ranking.of(df, "value")
    assert_rows(
        ranking.number(df, "rank"), [(value, rank) for rank, value in enumerate(values)]
    )
    ranks = [0, *ranking.starts[5:7], 1234, 2999]
    assert ranking.values_at(df, ranks) == [values[rank] for rank in sorted(set(ranks))]


def test_large_vocabulary_join_handles_skewed_keys(spark):
    words = (
        ["the"] * 2000
        + ["unlisted"] * 2000
        + [None] * 500
        + [f"w{n}" for n in range(1500)]
    )
    occurrences_df = spark.createDataFrame(
        list(enumerate(words)), "place long, word string"
    )
    word_to_id = {"the": -1, **{f"w{n}": n for n in range(0, 3000, 2)}}
    vocabulary_df = spark.createDataFrame(
        list(word_to_id.items()), "word string, number long"
    )
    with configured(spark, CLUSTER_LIKE_CONFIG):
        lookup = WordLookup.plan(occurrences_df, vocabulary_df)
        assert sorted(collect_rows(lookup.frequent_words)) == [("the",), ("unlisted",)]
        assert_rows(
            lookup.join(vocabulary_df),
            [
                (word, position, word_to_id.get(word))
                for position, word in enumerate(words)
            ],
        )

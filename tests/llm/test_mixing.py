"""Tests for per-source budget allocation and document sampling."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from sentifold.llm import jobs
from sentifold.llm.mixing import apply_mix, plan_mix, allocate_source_budgets
from sentifold.runtime import configured
from tests.helpers import CLUSTER_LIKE_CONFIG, assert_rows, collect_rows
from tests.llm.corpora import documents, read_table_rows, split_on_whitespace


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, itertools.cycle([3, 1, 2]))), {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        allocations = {
            s: budget * weights[s] / sum(weights[t] for t in weights.keys() - capped)
            for s in weights.keys() - capped
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            }
        ):
            return capped | allocations
        capped |= newly_capped


def test_mix_sources_meets_targets_regardless_of_partitioning(spark, corpus):
    docs = [
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in read_table_rows(
            corpus, "documents", "doc_id", "text", "source"
        )
    ]
    sizes = {
        source: sum(size for _, size, doc_source in docs if doc_source == source)
        for source in {row[2] for row in docs}
    }
    targets = redistributed_targets(sizes)
    rows = collect_rows(jobs.mix_sources(spark, corpus))
    assert_rows(
        [row[:4] for row in rows],
        [
            (doc_id, size, sizes[source], targets[source])
            for doc_id, size, source in docs
        ],
    )
    for source, target in targets.items():
        source_rows = [
            (size, sampled_size, n_copies)
            for _, size, _, _, sampled_size, n_copies, doc_source in rows
            if doc_source == source and size
        ]
        assert (
            abs(sum(row[1] for row in source_rows) - target)
            <= max((row[0] for row in source_rows), default=0) / 2
        )
        assert all(
            sampled_size == size * n
            and 0 <= n - target // sizes[source] <= 1
            and n <= 2
            for size, sampled_size, n in source_rows
        )
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert_rows(jobs.mix_sources(spark, corpus), rows)


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    assert allocate_source_budgets([10, 40, 1000, 5], [1, 1, 1, 0], 210, 2) == [
        20,
        80,
        110,
        0,
    ]
    assert allocate_source_budgets([10, 0], [1, 5], 500, 2) == [20, 0]
    with pytest.raises(ValueError, match="negative"):
        allocate_source_budgets([1], [-1], 1, 1)


def test_sampling_is_weighted_by_quality(spark):
    docs_df = documents(spark, [(doc_id, "word") for doc_id in range(6000)])
    quality = expr("array(1.0D, 3.0D, 0.0D, double('NaN'), null, -1.0D)[doc_id % 6]")
    plan_df = plan_mix(docs_df, {"site": 1}, total_share=0.1, quality=quality)
    sample_counts = Counter(
        doc_id % 6
        for (doc_id,) in collect_rows(plan_df.filter("taken > 0").select("doc_id"))
    )
    assert sample_counts.keys() == {0, 1} and sample_counts.total() == 600
    # The probability of not being sampled decays exponentially with the weight.
    assert 1 - sample_counts[1] / 1000 == pytest.approx(
        (1 - sample_counts[0] / 1000) ** 3, abs=0.1
    )
    assert collect_rows(plan_df) != collect_rows(
        plan_mix(docs_df, {"site": 1}, total_share=0.1, quality=quality, seed=1)
    )


def test_handles_duplicates_nulls_and_column_conflicts(unruly):
    mixed_df = apply_mix(
        unruly, plan_mix(unruly, {"site": 1}, total_share=2, max_epochs=2)
    )
    assert mixed_df.columns == unruly.columns
    assert_rows(
        mixed_df.select("doc_id", "n_copies"),
        [(doc_id, "n_copies") for doc_id in (1, 2, 3)] * 2,
    )
    assert apply_mix(unruly, plan_mix(unruly, {"elsewhere": 1})).isEmpty()

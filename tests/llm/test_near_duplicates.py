"""Test near-duplicate detection against an all-pairs comparison, and test connected components."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from sentifold.llm import frames, jobs, jobs_sql
from sentifold.llm.components import connected_components
from sentifold.llm.minhash import Block, MinHashSimilarity
from sentifold.llm.near_duplicates import find_duplicate_groups, drop_near_duplicates
from sentifold.runtime import configured
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_matches_sql,
    assert_rows,
    collect_rows,
)
from tests.llm.corpora import (
    to_documents_table,
    documents,
    apply_random_edits,
    generate_text,
)


def test_duplicate_groups_match_all_pairs_sql(spark, corpus):
    assert_matches_sql(
        jobs.find_near_duplicates(spark, corpus), corpus, jobs_sql.NEAR_DUPLICATE_GROUPS
    )


def test_large_clusters_chains_and_threshold_pairs_with_small_blocks(
    spark, tmp_path, monkeypatch
):
    template = generate_text(1, 150)
    chain = [generate_text(2, 100)]
    words = generate_text(3, 103).split()
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    cluster = [apply_random_edits(template, seed, seed % 9) for seed in range(300)]
    at_threshold = [" ".join(words), " ".join(words[:83])]
    below_threshold = " ".join(words[-82:])
    texts = [*cluster, *chain, *at_threshold, below_threshold]
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    pq.write_table(to_documents_table(zip(ids, texts)), tmp_path / "documents.parquet")

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "MAX_HOT_KEYS", 20)
    with configured(spark, CLUSTER_LIKE_CONFIG):
        groups = find_duplicate_groups(
            jobs.read_corpus_table(spark, str(tmp_path)),
            MinHashSimilarity(4),
            block_size=10_000,
        )
        assert_matches_sql(groups, tmp_path, jobs_sql.NEAR_DUPLICATE_GROUPS)
    component_by_doc = dict(collect_rows(groups.select("doc_id", "component_id")))
    assert (
        component_by_doc[ids[-3]]
        == component_by_doc[ids[-2]]
        != component_by_doc[ids[-1]]
    )


def test_connected_components_on_long_chains_and_large_stars(spark):
    shuffled = random.Random(0).sample(range(1000, 2000), 1000)
    edges = [
        *zip(range(500), range(1, 501)),
        *zip(shuffled, shuffled[1:]),
        *[(9999, n) for n in range(3000, 3500)],
        (7777, 7777),
    ]
    with configured(spark, CLUSTER_LIKE_CONFIG):
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(5)
        )
    expected = {
        0: range(1, 501),
        1000: range(1001, 2000),
        3000: [*range(3001, 3500), 9999],
    }
    assert_rows(
        components_df,
        [(node, root) for root, nodes in expected.items() for node in nodes],
    )


@pytest.mark.parametrize(("percent", "expected"), [(80, 79), (100, 128), (1, 1)])
def test_match_threshold(percent, expected):
    assert MinHashSimilarity(percent=percent).min_matches == expected


def test_counts_collisions_beyond_shorter_prefix():
    def make_block(doc_id, signature, prefix_length):
        prefix = (signature[:prefix_length], np.array([0, prefix_length]))
        shingles = (np.arange(9), np.array([0, 9]))
        return Block(np.array([doc_id]), signature[np.newaxis], *prefix, *shingles)

    long_prefix = make_block(1, np.arange(128), 50)
    short_prefix = make_block(2, np.r_[0:85, 200:243], 7)
    assert list(MinHashSimilarity().links_between(long_prefix, short_prefix)) == [
        (1, 2)
    ]
    assert list(MinHashSimilarity().links_between(short_prefix, long_prefix)) == [
        (2, 1)
    ]
    assert not list(
        MinHashSimilarity().links_between(
            long_prefix, make_block(3, np.r_[0:78, 200:250], 1)
        )
    )


def test_uses_five_word_shingles_by_default(spark):
    assert collect_rows(
        find_duplicate_groups(documents(spark, [(1, "a b c d e f")]))
    ) == [(1, 2, 1, True)]


def test_handles_dirty_rows(unruly):
    deduplicated_df = drop_near_duplicates(unruly)
    assert deduplicated_df.columns == unruly.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(1, generate_text(1, 50), "kept"), (2, generate_text(2, 60), "kept")],
    )

"""Test approximate nearest neighbour search with the projection forest against brute force."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from sentifold.llm import jobs, neighbours
from sentifold.llm.neighbours import ForestIndex, nearest_neighbours
from sentifold.llm.projection_forest import Forest
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import read_table_rows


def brute_force_neighbours(rows, dim, query_stride=50):
    """Map each query ID to all other valid vectors as (vec_id, cosine similarity), nearest first."""
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in rows
        if vector
        and len(vector) == dim
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    }
    return {
        query: sorted(
            (
                (other, math.fsum(unit_vectors[query] * vector))
                for other, vector in unit_vectors.items()
                if other != query
            ),
            key=lambda match: (-match[1], match[0]),
        )
        for query in unit_vectors
        if query % query_stride == 0
    }


def recall(results_df, ground_truth):
    """Return recall@5, asserting that every query has five ranked results with exact scores."""
    by_query = {
        query: list(rows)
        for query, rows in itertools.groupby(
            sorted(collect_rows(results_df)), lambda row: row[0]
        )
    }
    assert by_query.keys() == ground_truth.keys()
    hits = []
    for query, rows in by_query.items():
        assert [row[1] for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in rows] == pytest.approx(
            [dict(ground_truth[query])[row[2]] for row in rows], abs=1e-14
        )
        hits += [row[2] in dict(ground_truth[query][:5]) for row in rows]
    return np.mean(hits) if hits else 1


def test_search_job_meets_recall_target(spark, corpus, awkward):
    ground_truth = brute_force_neighbours(
        read_table_rows(corpus, "embeddings", "vec_id", "embedding"),
        3 if corpus == awkward else 64,
    )
    assert recall(jobs.search_embeddings(spark, corpus), ground_truth) >= 0.95


def test_clustered_vectors_need_few_probes_and_skewed_leaves_are_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VECTORS_PER_TILE", 700)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 30)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(80, 24))[rng.integers(80, size=4000)] + 0.3 * rng.normal(
        size=(4000, 24)
    )
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(4000), "embedding": vectors.tolist()})
    )
    index = ForestIndex.build(df)
    queries = df.filter("vec_id % 20 = 0")
    n_probes = index.probes_for_recall(df.filter("vec_id % 20 = 1"), 5, 0.97)
    assert n_probes <= index.forest.thresholds.size / 20
    results_df = index.search(queries, 5, n_probes)
    assert (
        recall(results_df, brute_force_neighbours(enumerate(vectors.tolist()), 24, 20))
        >= 0.9
    )
    assert [
        row[2] for row in sorted(collect_rows(results_df.filter("query_id = 60")))
    ] == [0, 3, 6, 9, 12]


def test_probe_order_starts_with_query_leaves_and_visits_each_leaf_once():
    sample = np.random.default_rng(1).normal(size=(256, 8))
    forest = Forest.grow(sample, n_trees=3, depth=4, seed=0)
    probe_order = list(forest.leaves_by_promise(sample[0]))
    assert probe_order[:3] == forest.leaves(sample)[0].tolist() and sorted(
        probe_order
    ) == list(range(48))
    assert set(np.bincount(forest.leaves(sample).ravel())) == {16}


def test_handles_dirty_rows_and_fewer_than_k_candidates(spark, with_clashes):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        (7, [0.0, 2.0]),
        (8, [-3.0, 0.0]),
    ]
    df = with_clashes(
        spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    )
    assert_rows(
        nearest_neighbours(df, df.filter("vec_id = 0"), 5),
        [(0, 1, 7, 0.0), (0, 2, 8, -1.0)],
    )
    assert nearest_neighbours(df, df.filter("false"), 5).isEmpty()
    assert nearest_neighbours(
        df.filter("vec_id = 7"), df.filter("vec_id = 7"), 5
    ).isEmpty()

"""Tests for quality statistics, robust distances and filter decisions. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa

from sentifold.llm import jobs, jobs_sql
from sentifold.llm.quality import evaluate_quality
from sentifold.llm.robust_covariance import RobustCovariance
from sentifold.runtime import configured
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    collect_rows,
    run_sql,
    to_tuples,
)
from tests.llm.corpora import documents, generate_text, read_table_rows


def test_quality_job_counts_match_sql(spark, corpus):
    rows = collect_rows(jobs.judge_quality(spark, corpus))
    assert_rows(
        [row[:7] for row in rows], to_tuples(run_sql(corpus, jobs_sql.QUALITY_COUNTS))
    )
    assert all(
        kept is False if base_failed else distance >= 0
        for *_, base_failed, kept, distance in rows
    )


def test_filter_decisions_agree_with_quality_labels(spark, large):
    kept_by_doc = dict(
        collect_rows(
            jobs.judge_quality(spark, large)
            .filter("not base_failed")
            .select("doc_id", "kept")
        )
    )
    labels = [
        (kept_by_doc[i], quality)
        for i, quality in read_table_rows(large, "labels", "doc_id", "quality")
        if i in kept_by_doc
    ]
    assert np.mean([is_kept for is_kept, quality in labels if quality]) >= 0.99
    assert np.mean([is_kept for is_kept, quality in labels if not quality]) <= 0.05


def test_distances_are_robust_to_one_third_outliers_across_blocks(spark):
    rng = np.random.default_rng(0)
    mixing_matrix = np.array([[2, 0, 0], [1.5, 1, 0], [0, -1, 0.5]])
    samples = rng.normal(size=(12_000, 3))
    points = np.vstack(
        [
            samples @ mixing_matrix + 5,
            samples[:8000] @ mixing_matrix,
            rng.normal(20, 1, size=(4000, 3)),
        ]
    )
    rows = pa.table(
        {
            "cohort": np.repeat([1, 2], 12_000),
            "point_id": np.arange(24_000),
            "vector": points.tolist(),
        }
    )
    cohort_sizes = spark.createDataFrame(
        [(1, 12_000), (2, 12_000)], "cohort long, n_points long"
    )
    with configured(spark, CLUSTER_LIKE_CONFIG):
        distances_df = RobustCovariance((1e-6,) * 3).distances(
            spark.createDataFrame(rows), cohort_sizes
        )
        distances = np.array([row[2] for row in sorted(collect_rows(distances_df))])
    assert (
        np.abs(distances[:12_000] / np.linalg.norm(samples, axis=1) - 1).mean() < 0.06
    )
    assert distances[12_000:20_000].max() < 5 and distances[20_000:].min() > 10


def test_uses_per_source_baseline_with_language_fallback_for_small_sources(spark):
    rows = [(n, generate_text(n, 60), "en", "calm") for n in range(300)]
    rows += [(n, generate_text(n, 60).upper(), "en", None) for n in range(300, 360)]
    rows += [
        (400, generate_text(0, 60).upper(), "en", "calm"),
        (401, generate_text(0, 60), "en", None),
    ]
    rows += [
        (402, generate_text(0, 60).upper(), "en", "small"),
        (403, generate_text(0, 60), "en", "small"),
    ]
    rows += [
        (404, generate_text(0, 60).replace(" ", "### "), None, None),
        (405, generate_text(0, 60), None, None),
    ]
    rows += [
        (
            406,
            " ".join(word for word in generate_text(0, 15).split() for _ in range(4)),
            "en",
            "calm",
        )
    ]
    assert_rows(
        evaluate_quality(documents(spark, rows)).filter("not kept").select("doc_id"),
        [(400,), (401,), (402,), (404,), (406,)],
    )


def test_handles_dirty_rows(unruly):
    assert_rows(
        evaluate_quality(unruly).select("doc_id", "n_words", "kept"),
        [(1, 50, True), (2, 60, True), (3, 50, True)],
    )

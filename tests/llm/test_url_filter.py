"""Tests for URL rules, features and the boosted tree classifier. All URLs are synthetic."""

import random

import pytest

from sentifold.llm import jobs, jobs_sql, url_filter
from sentifold.llm.url_filter import ALLOW, BLOCK, Rule, UrlClassifier, classify_urls
from sentifold.runtime import configured
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    collect_rows,
    run_sql,
    to_tuples,
)
from tests.llm.corpora import generate_text

LABELS_SCHEMA = "url string, blocked boolean"


def generate_url(seed):
    """Return (url, blocked). Blocked URLs either look machine-generated or use one of a few normal-looking hosts."""
    rng = random.Random(seed)
    if seed % 4 == 0:
        return (
            f"http://{rng.getrandbits(48):x}.example/{rng.getrandbits(30)}?a=1&id={seed}",
            True,
        )
    site = rng.randrange(30)
    return (
        f"https://{generate_text(site, 1)}.example/{generate_text(seed, 2).replace(' ', '/')}",
        site % 5 == 0,
    )


def test_rules_take_precedence_over_classifier(spark, corpus):
    rows = collect_rows(jobs.filter_urls(spark, corpus))
    assert_rows(
        [row[:4] for row in rows], to_tuples(run_sql(corpus, jobs_sql.URL_RULE_MATCHES))
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in jobs.URL_RULES}
    assert all(
        verdict == verdict_by_rule.get(rule, BLOCK if score > 0.5 else ALLOW)
        for *_, rule, verdict, score in rows
    )


def test_lexical_features(spark):
    urls = url_filter.with_host_and_path(
        spark.createDataFrame([("x://A-1.a-1./p/q2/?u=1&v#?w",), ("",)], "url string")
    )
    features = url_filter.lexical_features()
    url_features, empty_url_features = [
        row.asDict() for row in urls.withColumns(features).select(*features).collect()
    ]
    assert 3 < url_features.pop("entropy") < 4.8
    assert url_features == {
        "length": 27,
        "host_length": 8,
        "query_length": 5,
        "host_depth": 2,
        "path_depth": 2,
        "digit_ratio": 4 / 27,
        "host_digit_ratio": 0.25,
        "n_host_hyphens": 2,
        "host_entropy": 2.0,
        "n_parameters": 2,
    }
    assert set(empty_url_features.values()) == {0}


def test_held_out_accuracy_is_independent_of_partitioning(spark):
    labels = [generate_url(seed) for seed in range(1500)]
    held_out = [generate_url(seed) for seed in range(1500, 2000)]
    pages = spark.createDataFrame(
        [(n, url) for n, (url, _) in enumerate(held_out)], "page_id long, url string"
    )

    def fit_and_classify():
        classifier = UrlClassifier.fit(
            spark.createDataFrame(labels, LABELS_SCHEMA),
            n_trees=4,
            max_training_urls=800,
        )
        return sorted(collect_rows(classify_urls(pages, [], classifier)))

    rows = fit_and_classify()
    assert (
        sum(
            (row[4] == BLOCK) == blocked
            for row, (_, blocked) in zip(rows, held_out, strict=True)
        )
        >= 490
    )
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert_rows(fit_and_classify(), rows)


def test_handles_dirty_rows_and_single_class_labels(spark, with_clashes):
    labels = spark.createDataFrame(
        [("a://b", True), ("a://b", False), (None, False), ("a://c", None)],
        LABELS_SCHEMA,
    )
    pages = spark.createDataFrame(
        [(1, "a://b.org/"), (1, "a://b.org/"), (None, None)], "page_id long, url string"
    )
    rules = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "org", "/")]
    classified_df = classify_urls(
        with_clashes(pages), rules, UrlClassifier.fit(with_clashes(labels))
    )
    assert_rows(
        classified_df,
        [
            *[(1, "b.org", "/", "org/", ALLOW, 1.0)] * 2,
            (None, "", "", None, BLOCK, 1.0),
        ],
    )
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "org", "/")

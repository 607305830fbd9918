"""Tests for detecting and removing boilerplate lines shared across many sites."""

from sentifold.llm import frames, jobs, jobs_sql
from sentifold.llm.boilerplate import (
    extract_line_occurrences,
    strip_boilerplate,
    find_boilerplate_lines,
    apply_boilerplate_removal,
)
from sentifold.runtime import configured
from tests.helpers import CLUSTER_LIKE_CONFIG, assert_matches_sql, assert_rows
from tests.llm.corpora import documents


def test_remove_boilerplate_matches_exact_count_sql(spark, corpus):
    assert_matches_sql(
        jobs.remove_boilerplate(spark, corpus),
        corpus,
        jobs_sql.TEXTS_WITHOUT_BOILERPLATE,
    )


def test_threshold_is_exact_with_low_precision_sketches(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "MAX_HOT_KEYS", 7)
    site_counts = [*range(280, 320), 5, 1000]

    def make_page_text(site, limit):
        return "\n".join(
            ["own line"] * 400 * (site == 0)
            + [f"on {n} sites" for n in site_counts if site < n < limit]
        )

    docs_df = documents(
        spark,
        [
            (site, make_page_text(site, 2000), "en", f"site{site}")
            for site in range(1000)
        ],
    )
    with configured(spark, CLUSTER_LIKE_CONFIG):
        boilerplate_df = find_boilerplate_lines(
            extract_line_occurrences(docs_df, "source"), min_sites=300, sketch_bits=6
        )
        assert_rows(
            boilerplate_df.select("n_occurrences", "is_exact"),
            [*[(n, True) for n in range(300, 320)], (1000, False)],
        )
        stripped_df = strip_boilerplate(docs_df, min_sites=300, sketch_bits=6)
        assert_rows(
            stripped_df.select("original.doc_id", "text"),
            [(site, make_page_text(site, 300)) for site in range(1000)],
        )


def test_preserves_syndicated_articles(spark):
    rows = [
        (1, "news\nmenu", "en", "a"),
        (2, "news\nmenu", "en", None),
        (3, "menu\n\nown\n menu\r", "en", "a"),
    ]
    cleaned_df = apply_boilerplate_removal(documents(spark, rows), min_sites=2)
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "news\nmenu"), (2, "news\nmenu"), (3, "\nown")],
    )


def test_handles_duplicates_nulls_and_column_conflicts(spark, with_clashes):
    rows = [
        (1, "menu\na", "en", "x"),
        (1, "menu\na", "en", "x"),
        (1, "b\nmenu", "en", "x"),
        (None, "c\nmenu", None, None),
    ]
    docs_df = with_clashes(documents(spark, [*rows, (None, None, None, None)]))
    cleaned_df = apply_boilerplate_removal(docs_df, min_sites=2)
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)]
    assert_rows(
        cleaned_df.select("doc_id", "text", "cut"), [(*row, "cut") for row in expected]
    )

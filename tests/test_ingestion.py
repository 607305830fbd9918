"""Tests for ingesting review files into tables."""

import numpy as np
import pytest

from sentifold.guards import DataError
from sentifold.operators.reviews import ExampleSource
from sentifold.plans import ingestion, ingestion_sql
from sentifold.runtime import configured
from sentifold.sources.outputs import Output
from sentifold.sources.tables import read_table
from tests import plain
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    to_tuples,
    write_tables,
)


def expected_deduplicated_files(folder):
    return to_tuples(run_sql(folder, ingestion_sql.DEDUPLICATED_FILES))


@pytest.fixture
def tree(odd, tmp_path):
    root = tmp_path / "a delivery+[1]"
    for relative_path, body, _ in read_table_rows(odd, "review_files"):
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        # Simulate an unreadable file with invalid UTF-8 bytes.
        (root / relative_path).write_bytes(
            b"\xff\xfe" if body is None else body.encode()
        )
    return str(root)


def test_ingestion_deduplicates_and_assigns_row_numbers(spark, data):
    rows = collect_rows(ingestion.ingest_review_tree(spark, data))
    assert_rows(
        [row[:2] + row[3:] for row in rows],
        [row[:4] for row in expected_deduplicated_files(data)],
    )
    test_row_nos, train_row_nos = [
        [row[2] for row in sorted(rows) if row[0] == split]
        for split in ("test", "train")
    ]
    assert test_row_nos == list(range(len(test_row_nos)))
    assert sorted(train_row_nos) == list(range(len(train_row_nos)))
    assert (
        not train_row_nos
        or abs(np.corrcoef(train_row_nos, range(len(train_row_nos)))[0, 1])
        < 5 / len(train_row_nos) ** 0.5
    )


def test_directory_source_matches_table_source(spark, odd, tree, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    assert_rows(
        ingestion.scan_review_files(spark, "unused", tree),
        collect_rows(ingestion.scan_review_files(spark, odd)),
    )
    with configured(spark, CLUSTER_LIKE_CONFIG):
        actual_df = ingestion.ingest_review_tree(spark, "unused", tree=tree)
    assert_rows(actual_df, collect_rows(ingestion.ingest_review_tree(spark, odd)))


def test_every_file_is_ingested_or_quarantined(spark, odd, tmp_path):
    ingestion.ingest_review_tree(spark, odd, str(tmp_path))
    reasons = dict(collect_rows(Output(spark, f"{tmp_path}/quarantine").read()))
    assert set(reasons) == {row[0] for row in read_table_rows(odd, "review_files")} - {
        row[4] for row in expected_deduplicated_files(odd)
    }
    assert reasons["README"] == "ignored"
    assert reasons["train/pos/5.txt"] == "bad_name"
    assert reasons["train/neg/22_1.txt"] == "unreadable"
    assert (
        reasons["test/7.txt"]
        == reasons["test/07.txt"]
        == reasons["train/pos/4_8.txt"]
        == "repeated_id"
    )
    assert reasons["train/pos/1_8.txt"] == "overridden"


def test_strict_ingestion_fails_on_duplicate_id_before_writing(spark, odd, tmp_path):
    with pytest.raises(DataError, match="repeated within a folder"):
        ingestion.ingest_review_tree(spark, odd, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_rerun_overwrites_train_and_test_tables(spark, odd, tmp_path):
    output_dir = str(tmp_path / "out")
    ingestion.ingest_review_tree(spark, odd, output_dir)
    subset_dir = write_tables(
        tmp_path, review_files=read_table_rows(odd, "review_files")[:1]
    )
    ingestion.ingest_review_tree(spark, subset_dir, output_dir, strict=True)
    assert [
        (Output(spark, output_dir) / table).read().count()
        for table in ("train_reviews", "test_reviews")
    ] == [1, 0]


def test_upsert(spark, data, tmp_path):
    existing = {row[0]: row for row in read_table_rows(data, "train_reviews")}
    incoming = {
        row[1]: row[2:4]
        for row in expected_deduplicated_files(data)
        if row[0] == "train"
    }
    merged = collect_rows(ingestion.upsert_train_reviews(spark, data, str(tmp_path)))
    assert sorted(row[0] for row in merged) == sorted(existing | incoming)
    assert len({row[1] for row in merged}) == len(merged)
    for review_id, row_no, sentiment, text, outcome in merged:
        assert (sentiment, text) == (incoming.get(review_id) or existing[review_id][2:])
        if review_id in existing:
            assert row_no == existing[review_id][1]
            assert outcome == (
                "kept" if (sentiment, text) == existing[review_id][2:] else "updated"
            )
        else:
            assert outcome == "inserted" and all(
                row_no > row[1] for row in existing.values()
            )
    assert_rows(ingestion.upsert_train_reviews(spark, data), merged)
    assert_rows(
        ingestion.upsert_train_reviews(spark, data, str(tmp_path)),
        [(*row[:4], "kept") for row in merged],
    )


@pytest.mark.parametrize("held_out", [0, 3])
def test_converts_documents_to_examples(spark, data, held_out):
    texts = dict(read_table_rows(data, "documents"))
    labels = {
        doc_id: label
        for doc_id, label in sorted(read_table_rows(data, "labels"))
        if doc_id in texts and label in (0, 1)
    }
    fold_size = -(-len(labels) // 5)
    splits = {
        doc_id: "val" if position // fold_size == held_out else "train"
        for position, doc_id in enumerate(labels)
    }
    expected = [
        (doc_id, splits.get(doc_id, "test"), plain.clean(text), labels.get(doc_id, -1))
        for doc_id, text in texts.items()
    ]
    assert_rows(ingestion.adapt_labeled_documents(spark, data, held_out), expected)


def test_reviews_have_the_same_interface_as_documents(spark, odd):
    source = ExampleSource.of_reviews(
        read_table(spark, odd, "train_reviews"), read_table(spark, odd, "test_reviews")
    )
    assert sorted(collect_rows(source.labels())) == [(0,), (1,)]
    for split, examples_df in {
        "train": source.train(1),
        "val": source.val(1),
        "test": source.test(),
    }.items():
        assert_rows(
            examples_df.select("guid", "text_a"),
            [(r.review_id, r.text) for r in plain.reviews_in_split(odd, 1, split)],
        )

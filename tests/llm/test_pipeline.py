"""End-to-end tests for the pipeline from raw documents to packed sequences."""

import pyarrow.parquet as pq

import corpus_pipeline
from sentifold import runtime
from sentifold.llm import frames
from sentifold.llm.frames import materialize_table
from tests.helpers import assert_rows, simulate_executor_loss, collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    to_documents_table,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_packing import reference_pieces


def test_pipeline_applies_every_stage_and_tolerates_executor_loss(
    spark, tmp_path, monkeypatch
):
    footer = generate_text(999, 60)
    clean_texts = {n: generate_text(n, 100) for n in range(60)}
    # Documents 100 and 101 are near duplicates of documents 0 and 1 only after the footer is removed.
    rows = [
        (n, f"{text}\n{footer}", "en", f"site{n % 12:02}")
        for n, text in clean_texts.items()
    ]
    rows += [
        (100, clean_texts[0]),
        (101, apply_random_edits(clean_texts[1], 0, 1)),
        (102, "12 34"),
        (103, None),
        (104, "漢字かな" * 9, None),
    ]
    pq.write_table(to_documents_table(rows), tmp_path / "documents.parquet")

    results = {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, apply_stage in corpus_pipeline.STAGES:
        docs = materialize_table(apply_stage(spark, docs, str(tmp_path)))
        results[name] = collect_rows(docs)
        assert name == "packing" or docs.toArrow().schema == DOCUMENTS_SCHEMA

    assert (
        {row[0] for row in results["language_id"]}
        == {row[0] for row in results["line_dedup"]}
        == {*clean_texts, 100, 101}
    )
    assert_rows(
        [(row[0], row[1], row[4]) for row in results["near_dedup"]],
        [(n, t, len(t)) for n, t in clean_texts.items()],
    )
    mixed_rows = results["source_mixing"]
    assert (
        set(mixed_rows) < set(results["near_dedup"]) and abs(len(mixed_rows) - 90) <= 6
    )
    assert_rows(
        [row[:5] for row in results["packing"]],
        reference_pieces(row[:2] for row in mixed_rows),
    )

    def stage_after_executor_loss(df):
        simulate_executor_loss(spark)
        return runtime.stage(df)

    monkeypatch.setattr(frames, "stage", stage_after_executor_loss)
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), results["packing"])


def test_handles_edge_case_and_empty_corpora(spark, awkward, nothing):
    assert corpus_pipeline.run(spark, awkward).count() > 0
    assert corpus_pipeline.run(spark, nothing).count() == 0


def test_handles_dirty_rows(spark, unruly):
    docs = unruly
    for name, apply_stage in corpus_pipeline.STAGES:
        docs = materialize_table(apply_stage(spark, docs, "unused"))
        assert name == "packing" or docs.columns == unruly.columns
    assert {row[0] for row in collect_rows(docs)} == {1, 2}

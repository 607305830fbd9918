"""Test that one job's output directory can be used as the input directory of a downstream job."""

import json
import shutil

import pytest

from sentifold.plans import (
    causal_inputs,
    ingestion,
    masked_inputs,
    network_outputs,
    validation,
)
from sentifold.sources.tables import read_table
from tests.helpers import assert_rows, collect_rows, read_table_rows


@pytest.fixture
def work(odd, tmp_path):
    """Return a directory containing only the tokenizer files, in the formats distributed with the models."""
    wordpieces = [
        token
        for token, _ in sorted(
            read_table_rows(odd, "wordpiece_vocab"), key=lambda row: row[1]
        )
    ]
    files = {
        "wordpiece_vocab.txt": "".join(token + "\r\n" for token in wordpieces),
        "bpe_vocab.json": json.dumps(dict(read_table_rows(odd, "bpe_vocab"))),
        "bpe_merges.txt": "\n".join(
            line for _, line in sorted(read_table_rows(odd, "bpe_merges"))
        ),
    }
    for filename, content in files.items():
        (tmp_path / filename).write_bytes(content.encode())
    return str(tmp_path)


@pytest.mark.parametrize(
    "job", [masked_inputs.wordpiece_tokenize, causal_inputs.decode_bpe_ids]
)
def test_tokenizer_files_and_tables_produce_same_results(spark, odd, work, job):
    for table_name in ("train_reviews", "test_reviews"):
        shutil.copy(f"{odd}/{table_name}.parquet", work)
    assert_rows(job(spark, work), collect_rows(job(spark, odd)))


def test_upserted_table_takes_precedence_over_original(spark, odd, tmp_path):
    data_dir = str(shutil.copytree(odd, tmp_path / "data"))
    merged_df = ingestion.upsert_train_reviews(spark, data_dir, data_dir)
    assert_rows(
        read_table(spark, data_dir, "train_reviews"),
        collect_rows(merged_df.drop("outcome")),
    )
    assert read_table_rows(data_dir, "train_reviews") == read_table_rows(
        odd, "train_reviews"
    )


def test_probability_files_and_logit_batches_produce_same_linked_rows(
    spark, tiny, tmp_path
):
    linked_rows = collect_rows(
        network_outputs.link_network_outputs(spark, tiny, str(tmp_path)).drop(
            "category"
        )
    )
    stored_df = validation.current_predictions(spark, str(tmp_path)).select(
        "model", "split", "fold", "review_id"
    )
    assert_rows(
        stored_df, [(*row[:3], row[4]) for row in linked_rows if row[-1] == "linked"]
    )

    exported_df = network_outputs.export_predictions(spark, tiny, str(tmp_path))
    csv_df = exported_df.selectExpr(
        "model", "split", "fold", "id as Id", "probability as Probability"
    )
    csv_df.write.partitionBy("model", "split", "fold").csv(
        f"{tmp_path}/csv", header=True
    )
    for folder in ("probabilities", "csv"):
        from_files_df = network_outputs.link_network_outputs(
            spark, tiny, files=f"{tmp_path}/{folder}"
        )
        assert_rows(from_files_df.drop("category"), linked_rows)

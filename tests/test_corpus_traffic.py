"""Tests that sampling from stored corpora avoids repeatedly shuffling or writing the text."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from sentifold.functions import packed_ids
from sentifold.operators import corpus
from sentifold.plans import corpora
from sentifold.runtime import configured
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output
from sentifold.sources.raw_files import read_lines
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    read_part_files,
    collect_rows,
    read_table_rows,
    write_tables,
)


def written_bytes(spark):
    """Return the total bytes the session has written to outputs, intermediate tables and checkpoints."""
    return sum(
        stats.getBytesWritten()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def shuffle_files(spark):
    files = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
        .mkString("\n")
    )
    return {path for path in files.split("\n") if path.endswith(".data")}


def test_fold_samples_have_bounded_shuffle_and_write_volume(spark, sample):
    corpus_bytes = 4 * sum(
        len(row[3] or "") for row in read_table_rows(sample, "train_reviews")
    )
    bytes_before = written_bytes(spark)
    files_before = shuffle_files(spark)
    with configured(spark, CLUSTER_LIKE_CONFIG):
        corpora.build_fold_lm_samples(spark, sample, length=64)
    shuffle_bytes = sum(
        spark._jvm.java.io.File(path).length()
        for path in shuffle_files(spark) - files_before
    )
    assert (
        corpus_bytes
        < shuffle_bytes + written_bytes(spark) - bytes_before
        < 4 * corpus_bytes
    )


def test_compressed_corpus_matches_uncompressed_corpus(spark, odd, tmp_path):
    corpora.build_lm_corpus(spark, odd, str(tmp_path))
    corpora.build_fold_lm_samples(spark, odd, str(tmp_path), length=16)
    uncompressed_dir, compressed_dir = Output(spark, f"{tmp_path}/corpus").versions()
    for fold in FOLDS:
        part_files = sorted(Path(f"{compressed_dir}/fold={fold}").glob("part-*"))
        content = b"".join(
            gzip.decompress(path.read_bytes()) for path in part_files
        ).decode()
        assert content and content == "".join(
            read_part_files(f"{uncompressed_dir}/fold={fold}")
        )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_documents_span_arrow_batches_and_input_splits(
    spark, odd, tmp_path, batch_rows
):
    texts = [
        *random.Random(3).choices(["", " ", "good", "the plot", "\u200b"], k=200),
        *["a good plot"] * 80,
    ]
    (tmp_path / "f").write_text("\n".join(texts), encoding="utf-8")
    lines = [("f", *line) for line in enumerate(texts)]
    table_dir = write_tables(
        tmp_path / "table",
        corpus_lines=lines,
        wordpiece_vocab=read_table_rows(odd, "wordpiece_vocab"),
    )
    small_batch_config = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    for job in (corpora.read_lm_corpus, corpora.sentence_pair_features):
        with configured(spark, small_batch_config):
            actual = collect_rows(job(spark, table_dir, str(tmp_path / "f")))
        assert_rows(actual, collect_rows(job(spark, table_dir)))


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    (tmp_path / "f").write_text("".join(f"{line_no}\n" for line_no in range(300)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows(lines_df, [("f", line_no, str(line_no)) for line_no in range(300)])


def test_locate_lines_rejects_filtered_input(spark, tmp_path):
    (tmp_path / "f").write_text("a\nb\nc\n")
    filtered_df = read_lines(spark, str(tmp_path), with_place=True).filter(
        "line != 'b'"
    )
    with pytest.raises(PySparkException, match="must stay as they were read"):
        corpus.locate_lines(corpus.trim_lines(filtered_df)).collect()


@pytest.mark.parametrize("size", [2**16, 2**16 + 1])
def test_packed_ids_round_trip(spark, size):
    rows = list(enumerate([[], [0, size - 1, 256], [], [7]]))
    ids_df = spark.createDataFrame(rows, "number int, ids array<int>")
    packed_col = when(col("number") != 2, packed_ids.pack_ids(col("ids"), size))
    assert_rows(
        ids_df.select("number", packed_ids.unpack(packed_col, size)),
        [*rows[:2], (2, None), rows[3]],
    )

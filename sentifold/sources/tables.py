"""Schemas and readers for the input tables, all stored under ``data_dir``.

A table name resolves to the first of these that exists:

1. the published output ``<name>``, so that one job's ``out`` can be the next job's ``data_dir``;
2. for tokenizer tables, the file that ships with the network (see :data:`TOKENIZER_FILES`);
3. the Parquet file or directory ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from sentifold.sources import filesystem, raw_files
from sentifold.sources.outputs import Output

SCHEMAS = {
    "review_files": "file_path string, body string, modified_at timestamp",
    "train_reviews": "review_id bigint, row_no bigint, sentiment int, text string",
    "test_reviews": "review_id bigint, text string",
    "corpus_lines": "file_name string, line_no bigint, line string",
    "wordpiece_vocab": "token string, line_no bigint",
    "bpe_vocab": "symbol string, code bigint",
    "bpe_merges": "line_no bigint, line string",
    "predictions": (
        "review_id bigint, model string, split string, fold int, probability float, written_at timestamp"
    ),
    "logit_batches": "batch_id bigint, model string, split string, fold int, logits array<array<float>>",
    "run_logs": "run_id bigint, line_no bigint, line string",
    "train_steps": (
        "run_id bigint, step bigint, epoch int, epoch_steps bigint, loss float, accuracy float, "
        "logged_at timestamp"
    ),
    "train_outputs": (
        "run_id bigint, step bigint, slot int, sentiment int, class_logits array<float>, "
        "token_losses array<float>, token_mask array<float>"
    ),
    "review_pairs": "pair_id bigint, split string, text_a string, text_b string, label int",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}

# Required file name in ``data_dir`` and reader function for each tokenizer table.
TOKENIZER_FILES = {
    "wordpiece_vocab": ("wordpiece_vocab.txt", raw_files.read_piece_file),
    "bpe_vocab": ("bpe_vocab.json", raw_files.read_json_vocabulary),
    "bpe_merges": ("bpe_merges.txt", raw_files.read_small_file),
}


def _tokenizer_file(data_dir: str, name: str) -> str | None:
    return f"{data_dir}/{TOKENIZER_FILES[name][0]}" if name in TOKENIZER_FILES else None


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table name to its path."""
    if versions := Output(spark, f"{data_dir}/{name}").versions():
        return versions[-1]
    tokenizer_path = _tokenizer_file(data_dir, name)
    return (
        tokenizer_path
        if tokenizer_path and filesystem.is_file(spark, tokenizer_path)
        else f"{data_dir}/{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(spark, data_dir, name)
    if path == _tokenizer_file(data_dir, name):
        return TOKENIZER_FILES[name][1](spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(filesystem.literal_path(path))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream of existing and newly added files."""
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        path = f"{filesystem.literal_path(str(data_dir))}/{{{name}}}.parquet"
    return reader.parquet(path)


def fingerprint(files_df: DataFrame) -> str:
    """Compute a fingerprint of a file listing (e.g. names, sizes and timestamps) that changes when any row does."""
    n_files, digest = files_df.agg(
        count("*"), bit_xor(xxhash64(*files_df.columns))
    ).first()
    return f"{n_files}:{digest}"


def tables_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Compute the tables' :func:`fingerprint` from file metadata only, to match a stored output to its inputs."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [filesystem.literal_path(table_path(spark, data_dir, name)) for name in names]
    )
    return fingerprint(files_df.select("path", "length", "modificationTime"))

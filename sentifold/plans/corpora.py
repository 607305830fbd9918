"""Jobs that write and read language-model corpora and generate training samples for the masked model.

A corpus file has one sentence per line, with blank lines between documents. Jobs read the ``corpus_lines``
table, or the file or directory ``files`` if given. Random sampling depends only on ``seed``, ``epoch`` and
the line, so reruns are deterministic and each epoch is sampled independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from sentifold.functions import text
from sentifold.functions.draws import random_bits
from sentifold.guards import require_empty
from sentifold.operators import corpus, features
from sentifold.operators.tokenizers import WordPieces
from sentifold.plans import inputs
from sentifold.runtime import (
    configured,
    run_in_parallel,
    pin_plan,
    self_cleaning,
    get_shuffle_partitions,
    repartition_if_small,
)
from sentifold.settings import TRAINING_SEED
from sentifold.sources import filesystem
from sentifold.sources.outputs import TOKEN_ARRAY_FORMAT, Output
from sentifold.sources.sinks import write_reports
from sentifold.sources.tables import tables_fingerprint

PAIR_LENGTH = 128
FOLD_PAIR_LENGTH = 512

# Target on-disk size of the corpus data that a single task pairs and sorts in memory.
CORPUS_BYTES_PER_TASK = 16 * 2**20

# Each review appears eight times in the samples, which justifies a higher compression level.
_HIGH_COMPRESSION_OPTIONS = {"orc.compression.zstd.level": "9"}


def _assign_documents(
    lines: DataFrame, tokenizer: WordPieces | None = None
) -> DataFrame:
    """Assign lines to documents. If ``tokenizer`` is given, sentences are encoded and packed before pairing."""
    return corpus.locate_lines(
        corpus.trim_lines(lines), tokenizer and tokenizer.encode_packed
    )


def _unpack_pairs(pairs: DataFrame, tokenizer: WordPieces) -> DataFrame:
    return pairs.withColumns(
        {
            col_name: tokenizer.unpack(col(col_name))
            for col_name in ("sentence_a", "sentence_b")
        }
    )


def _read_document_lines(
    spark: SparkSession,
    data_dir: str,
    files: str | None,
    tokenizer: WordPieces | None = None,
) -> DataFrame:
    return _assign_documents(inputs.corpus_lines(spark, data_dir, files), tokenizer)


def _file_statistics(lines: DataFrame) -> DataFrame:
    return corpus.compute_file_statistics(
        corpus.locate_lines(corpus.trim_lines(lines).withColumn("sentence", lit("")))
    )


def _write_corpus(
    data_dir: str, output: Output, compression: str = "none"
) -> tuple[DataFrame, str]:
    """Publish each fold's corpus and return the documents and the corpus path."""
    documents = corpus.build_review_documents(
        inputs.read_validated_reviews(output.spark, data_dir)
    )
    writer = (
        corpus.format_corpus_texts(documents)
        .write.partitionBy("fold")
        .option("compression", compression)
    )
    return documents, (output / "corpus").publish(writer.text)


def build_lm_corpus(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each fold's cleaned training reviews as a corpus for fine-tuning that fold's language model.

    Each review becomes a document; reviews with no sentences are dropped. The job fails if a held-out review
    would leak into its fold's corpus. Overwrites ``corpus``, which has one directory of UTF-8 text per fold.
    Reading the part files in name order yields the documents in row order. When the corpus is passed as
    ``files``, each fold is read as a single file.

    Returns (fold, review_id, doc_no, n_sentences, document).
    """
    documents, _ = _write_corpus(data_dir, Output.of_job(spark, out))
    return corpus.build_training_documents(documents)


def read_lm_corpus(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Number the documents and sentences in the corpus files, and flag sentences that have a next sentence.

    Lines are trimmed, and a document is a maximal run of non-blank lines, so leading, repeated and
    trailing blank lines do not create empty documents.

    Returns (file_name, line_no, doc_no, sentence_no, sentence, starts_sample).
    """
    sentences = _read_document_lines(spark, data_dir, files).filter(~col("blank"))
    starts_sample = isnotnull("second_line_no").alias("starts_sample")
    return sentences.select(
        "file_name", "line_no", "doc_no", "sentence_no", "sentence", starts_sample
    )


def lm_corpus_stats(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Count the lines, documents and usable samples in each corpus file to determine the epoch size.

    Every sentence except the last in its document starts a sample.

    Returns (file_name, n_lines, n_sentences, n_documents, n_samples, longest_document).
    """
    return _file_statistics(inputs.corpus_lines(spark, data_dir, files))


def sentence_pairs(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Pair each corpus sentence with the next sentence in the same document.

    Returns (file_name, line_no, doc_no, second_line_no, sentence_a, sentence_b).
    """
    return corpus.build_consecutive_pairs(_read_document_lines(spark, data_dir, files))


def next_sentence_samples(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    seed: int = TRAINING_SEED,
    epoch: int = 0,
) -> DataFrame:
    """Sample next-sentence prediction pairs: half true next sentences (``is_next`` 0), half random negatives (1).

    Negative sampling picks another document in the same file and then one of its sentences, which avoids a bias
    towards long documents. A file with only one document yields no negatives.

    Returns (file_name, line_no, doc_no, sentence_a, second_line_no, sentence_b, is_next).
    """
    pairs = corpus.build_next_sentence_pairs(
        _read_document_lines(spark, data_dir, files), seed, epoch
    )
    return pairs.drop("sentence_no", "second_doc_no", "second_sentence_no")


def mask_tokens(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    seed: int = TRAINING_SEED,
    epoch: int = 0,
) -> DataFrame:
    """Select 15% of each sentence's WordPiece tokens as prediction targets and mask most of them.

    A selected token is replaced with [MASK] (80%), replaced with a random token (10%) or left unchanged (10%),
    and its label is the original token. All other positions have the label -1.

    Returns (file_name, line_no, token_ids, masked_ids, label_ids).
    """
    tokenizer = inputs.load_wordpiece_tokenizer(spark, data_dir)
    sentences = inputs.corpus_lines(spark, data_dir, files).filter(
        text.trim(col("line")) != ""
    )
    encoded = repartition_if_small(sentences, "file_name", "line_no").withColumn(
        "token_ids", tokenizer.encode(col("line"))
    )
    unmasked = encoded.select(
        "file_name", "line_no", "token_ids", col("token_ids").alias("masked_ids")
    )
    random_key = random_bits(seed, epoch, "file_name", "line_no")
    return features.mask_column(
        unmasked, "masked_ids", "label_ids", random_key, tokenizer
    )


def sentence_pair_features(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    length: int = PAIR_LENGTH,
) -> DataFrame:
    """Format consecutive sentence pairs as [CLS] a [SEP] b [SEP] and pad them to ``length``.

    Pairs that are too long are truncated one token at a time from the end of the longer sentence, or of the
    second sentence on a tie.

    Returns (file_name, line_no, n_first, n_second, n_dropped, input_ids, input_mask, segment_ids).
    """
    tokenizer = inputs.load_wordpiece_tokenizer(spark, data_dir)
    pairs = _unpack_pairs(
        corpus.build_consecutive_pairs(
            _read_document_lines(spark, data_dir, files, tokenizer)
        ),
        tokenizer,
    )
    model_inputs = features.build_pair_inputs(
        features.truncate_pairs(pairs, length), tokenizer, length
    )
    return model_inputs.select(
        "file_name",
        "line_no",
        "n_first",
        "n_second",
        "n_dropped",
        *features.MASKED_INPUT_COLUMNS
    )


@self_cleaning
def build_masked_lm_samples(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    files: str | None = None,
    length: int = PAIR_LENGTH,
    seed: int = TRAINING_SEED,
    epoch: int = 0,
    cased: bool = False,
) -> DataFrame:
    """Build one epoch of masked-token and next-sentence prediction samples from the corpus files.

    Pairs from :func:`next_sentence_samples` are truncated, masked as in :func:`mask_tokens`, wrapped in special
    tokens and padded; special tokens and padding are never selected for masking. The job fails if a pair contains
    a blank line or an array has the wrong length. Overwrites this epoch in ``samples`` and preserves other epochs.
    Use :func:`~sentifold.operators.corpus.filter_samples_by_file` to read the rows for one corpus file.

    Returns (file_name, line_no, second_line_no, is_next, input_ids, input_mask, segment_ids, lm_label_ids).
    """
    output = Output.of_job(spark, out) / "samples"
    tokenizer = inputs.load_wordpiece_tokenizer(spark, data_dir, cased)
    pairs = corpus.build_next_sentence_pairs(
        _read_document_lines(spark, data_dir, files, tokenizer), seed, epoch
    )
    # Sort by output partition before padding increases the row size.
    sorted_pairs = pairs.withColumn(
        "bucket", corpus.file_bucket(col("file_name"))
    ).sortWithinPartitions("bucket", "file_name")
    masked = features.mask_pairs(
        _unpack_pairs(sorted_pairs, tokenizer), tokenizer, length, seed, epoch
    )
    samples = features.build_pretraining_inputs(masked, tokenizer, length)
    columns = [
        "file_name",
        "line_no",
        "second_line_no",
        "is_next",
        *features.SAMPLE_ARRAY_COLUMNS,
    ]
    epoch_samples = samples.select(*columns, lit(epoch).alias("epoch"), "bucket")
    return output.write(
        epoch_samples, ["bucket", "epoch"], TOKEN_ARRAY_FORMAT, [{"epoch": [epoch]}]
    ).select(columns)


@self_cleaning
def build_fold_lm_samples(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    length: int = FOLD_PAIR_LENGTH,
    seed: int = TRAINING_SEED,
    epoch: int = 0,
    compression: str = "gzip",
) -> DataFrame:
    """Write each fold's corpus from its training reviews, then generate the fold's samples from the written corpus.

    Samples are built as in :func:`build_masked_lm_samples`, independently for each fold. The job fails if a held-out
    review leaks into either sentence of a pair. Overwrites ``corpus``, this epoch in ``fold_samples`` (padded, with
    the input mask) and the ``fold_corpora`` report of document, sentence and sample counts per fold. Other epochs
    are preserved only if the training reviews are unchanged.

    Each review appears in four corpora, so the text files are written with ``compression``; pass 'none' to disable it.

    Returns (fold, review_id, sentence_no, doc_no, second_review_id, second_sentence_no, is_next, input_ids,
    segment_ids, lm_label_ids), without padding.
    """
    output = Output.of_job(spark, out)
    tokenizer = inputs.load_wordpiece_tokenizer(spark, data_dir)
    documents, corpus_path = _write_corpus(data_dir, output, compression)
    # Spark strips a byte order mark at the start of a file, even if it is the entire first sentence.
    line = when(
        (col("line_no") == 0) & (text.trim(col("line")) == ""), "\ufeff"
    ).otherwise(col("line"))
    lines = inputs.corpus_lines(spark, data_dir, corpus_path).withColumn("line", line)
    n_partitions = max(
        get_shuffle_partitions(spark),
        filesystem.total_bytes(spark, corpus_path) // CORPUS_BYTES_PER_TASK,
    )
    sentences = corpus.with_review_ids(
        _assign_documents(lines, tokenizer), documents, n_partitions
    )
    with corpus.copartitioned_document_joins(spark):
        sampled_pairs = corpus.build_next_sentence_pairs(
            sentences, seed, epoch, of_reviews=True
        )
        pairs = pin_plan(
            sampled_pairs.withColumns(
                {"fold": corpus.fold_from_file_name(), "epoch": lit(epoch)}
            )
        )
    sampled_review_ids = pairs.select(
        "fold", explode(array("review_id", "second_review_id")).alias("review_id")
    ).distinct()
    require_empty(
        sampled_review_ids.join(documents, ["fold", "review_id"], "left_semi"),
        "held-out reviews are in their fold's samples",
    )

    scalar_columns = [
        "int(sentence_no)",
        "doc_no",
        "second_review_id",
        "int(second_sentence_no)",
        "is_next",
    ]
    columns = ["fold", "review_id", *scalar_columns, *features.SAMPLE_ARRAY_COLUMNS]
    # Sort by output partition before padding increases the row size. Adjacent identical sentences compress better.
    sorted_pairs = pairs.sortWithinPartitions("fold", "epoch", "second_line_no")
    masked = features.mask_pairs(
        _unpack_pairs(sorted_pairs, tokenizer), tokenizer, length, seed, epoch
    )
    epoch_samples = features.build_pretraining_inputs(
        masked, tokenizer, length
    ).selectExpr(*columns, "epoch")
    samples_output = output / "fold_samples"
    fingerprint = tables_fingerprint(spark, data_dir, "train_reviews")
    overwrite_scope = (
        {"epoch": [epoch]} if samples_output.exists(origin=fingerprint) else {}
    )
    fold_stats = _file_statistics(lines).select(
        corpus.fold_from_file_name().alias("fold"),
        "n_documents",
        "n_sentences",
        "n_samples",
    )
    with configured(spark, _HIGH_COMPRESSION_OPTIONS):
        written_samples, _ = run_in_parallel(
            spark,
            [
                lambda: samples_output.write(
                    epoch_samples,
                    ["fold", "epoch"],
                    TOKEN_ARRAY_FORMAT,
                    [overwrite_scope],
                    origin=fingerprint,
                ),
                lambda: write_reports({"fold_corpora": fold_stats}, output),
            ],
        )
    return features.strip_padding(written_samples).drop("input_mask", "epoch")

"""Build, parse and pair corpora with one sentence per line and blank lines between documents.

Data may be heavily skewed toward one file or document. No step requires either to fit in a single task.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from sentifold.functions import text
from sentifold.functions.draws import random_int, random_bits, random_uniform
from sentifold.functions.literals import lookup_by_index
from sentifold.operators.folds import build_fold_splits, explode_training_folds
from sentifold.operators.ordering import (
    BUCKET_COLUMN,
    with_global_row_number,
    bucket_by_value,
)
from sentifold.operators.reviews import cleaned
from sentifold.runtime import (
    configured,
    materialize,
    pin_plan,
    repartition_if_small,
    stage,
)
from sentifold.settings import FOLDS

TRUE_NEXT_PROBABILITY = 0.5
DRAWS_PER_COPY = 1000
FILE_BUCKETS = 8
# Reviews are shuffled into corpus order later anyway, so only very small tables are repartitioned up front.
REPARTITION_BYTES_PER_CORE = 2 * 2**20

_SLICE_KEY = ["file_name", BUCKET_COLUMN]
_DOCUMENT_KEY = ["file_name", "doc_no"]


def build_review_documents(reviews: DataFrame) -> DataFrame:
    """Stage (review_id, row_no, fold, n_sentences, document) for labelled reviews with at least one sentence."""
    cleaned_reviews = cleaned(reviews, bytes_per_core=REPARTITION_BYTES_PER_CORE)
    segmented = cleaned_reviews.select(
        "review_id", "row_no", "fold", text.sentences(col("text")).alias("parts")
    )
    documents = segmented.withColumns(
        {"n_sentences": size("parts"), "document": array_join("parts", "\n")}
    )
    with configured(
        reviews.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return stage(documents.drop("parts")).filter("n_sentences > 0")


def build_training_documents(documents: DataFrame) -> DataFrame:
    """Replicate :func:`build_review_documents` rows for each training fold, numbered by ``doc_no`` per fold."""
    val_counts = dict(documents.groupBy("fold").count().collect())
    splits = build_fold_splits(
        with_global_row_number(documents, "row_no", "pos"),
        [val_counts.get(fold, 0) for fold in FOLDS],
    )
    return splits.filter(col("split") == "train").select(
        "fold", "review_id", col("split_pos").alias("doc_no"), "n_sentences", "document"
    )


def format_corpus_texts(documents: DataFrame) -> DataFrame:
    """Format each fold's training documents from :func:`build_review_documents` as (fold, value) in write order.

    Every document except a fold's first is prefixed with a blank line. The text is shuffled once, by range,
    and is replicated across folds only within the write task.
    """
    first_row_by_fold = dict(
        explode_training_folds(documents).groupBy("fold").min("row_no").collect()
    )
    is_first = col("row_no") == lookup_by_index(
        [first_row_by_fold.get(fold) for fold in FOLDS], "fold", "bigint"
    )
    ordered = explode_training_folds(
        documents.repartitionByRange("row_no")
    ).sortWithinPartitions("fold", "row_no")
    return ordered.select(
        "fold", concat(when(is_first, "").otherwise("\n"), "document").alias("value")
    )


def trim_lines(lines: DataFrame) -> DataFrame:
    """Derive ``sentence``, ``blank`` and a slice id from (file_name, line_no, line) for :func:`locate_lines`.

    If lines have a ``place`` (their position within a file block), that block is used as their slice.
    """
    if "place" in lines.columns:
        sliced = lines.withColumn(BUCKET_COLUMN, col("line_no") - col("place"))
    else:
        sliced = bucket_by_value(lines, "line_no")
    trimmed = sliced.withColumn("sentence", text.trim(col("line")))
    return trimmed.withColumn("blank", col("sentence") == "").drop("line")


def _annotate_within_slices(lines: DataFrame) -> DataFrame:
    """Annotate lines within each slice. Whether a slice's first line starts a document is resolved later."""
    slice_window = Window.partitionBy(*_SLICE_KEY).orderBy("line_no")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Pack the sentence into a struct that both consumers of this DataFrame need, so they reuse one shuffle.
    packed = lines.select(
        *_SLICE_KEY,
        "line_no",
        "blank",
        struct("line_no", "blank", "sentence").alias("content"),
    )
    annotated = packed.withColumns(
        {
            "place": row_number().over(slice_window),
            "opens": ~col("blank") & lag("blank", 1, False).over(slice_window),
            "next_line": lead("content").over(slice_window),
        }
    )
    return annotated.withColumns(
        {
            "opened": count_if("opens").over(running_window),
            "last_blank": F.max(when(col("blank"), col("place"))).over(running_window),
        }
    )


def _annotate_block_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``opened``, ``last_blank`` and ``next_line``. Each batch's last line is buffered until the next batch."""
    pending = []
    final_batches = []
    carried_opened = 0
    carried_last_blank = 0
    for batch in filter(len, batches):
        lines = pa.Table.from_batches([*pending, batch]).combine_chunks()
        position = lines["place"].to_numpy()
        is_blank = lines["blank"].to_numpy()
        row_index = np.arange(len(lines))
        same_block = position[1:] > 1
        if (np.diff(position)[same_block] != 1).any() or not (
            pending or position[0] == 1
        ):
            raise ValueError("lines with a place must stay as they were read")
        block_start = np.maximum(row_index - position + 1, 0)
        cumulative_starts = np.cumsum(
            np.r_[False, same_block & is_blank[:-1] & ~is_blank[1:]]
        )
        n_opened = (
            cumulative_starts
            - cumulative_starts[block_start]
            + np.where(block_start == 0, carried_opened, 0)
        )
        blank_index = np.maximum.accumulate(np.where(is_blank, row_index, -1))
        last_blank = np.where(
            blank_index >= block_start,
            position[blank_index],
            np.where(block_start == 0, carried_last_blank, 0),
        )
        annotated = (
            lines.append_column("opened", pa.array(n_opened))
            .append_column("last_blank", pa.array(last_blank, mask=last_blank == 0))
            .append_column(
                "next_line",
                lines["content"].take(
                    pa.array(row_index + 1, mask=~np.r_[same_block, False])
                ),
            )
        )
        yield from annotated[:-1].to_batches()
        pending = lines[-1:].to_batches()
        final_batches = annotated[-1:].to_batches()
        carried_opened = n_opened[-1]
        carried_last_blank = last_blank[-1]
    yield from final_batches


def _annotate_within_blocks(lines: DataFrame) -> DataFrame:
    """Like :func:`_annotate_within_slices`, but for file blocks, which are already ordered and need no shuffle."""
    packed = lines.select(
        *_SLICE_KEY,
        "place",
        "blank",
        struct("line_no", "blank", "sentence").alias("content"),
    )
    dtypes = dict(packed.dtypes)
    dtypes |= {
        "opened": "bigint",
        "last_blank": "bigint",
        "next_line": dtypes["content"],
    }
    annotated = packed.mapInArrow(
        _annotate_block_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items()),
    )
    return annotated.withColumn("line_no", col("content.line_no"))


def _compute_slice_context(annotated: DataFrame) -> DataFrame:
    """Compute each slice's offsets, next line and file totals from the first and last line of every slice."""
    boundary_lines = annotated.filter("place = 1 or next_line is null")
    summaries = boundary_lines.groupBy(*_SLICE_KEY).agg(
        F.max("place").alias("size"),
        F.max("opened").alias("opened"),
        F.max("last_blank").alias("last_blank"),
        min_by("content", "place").alias("head"),
    )
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy(BUCKET_COLUMN)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    follows_blank = lag(col("last_blank").eqNullSafe(col("size")), 1, True).over(
        ordered_window
    )
    with_offsets = summaries.withColumns(
        {
            "lines_before": zeroifnull(F.sum("size").over(preceding_window)),
            "documents": col("opened")
            + (follows_blank & ~col("head.blank")).cast("int"),
        }
    )
    previous_blank = zeroifnull(
        F.max(col("lines_before") + col("last_blank")).over(preceding_window)
    )
    return with_offsets.select(
        *_SLICE_KEY,
        (F.sum("documents").over(ordered_window) - col("opened")).alias(
            "opened_at_head"
        ),
        (col("lines_before") - previous_blank).alias("sentences_before"),
        lead("head").over(ordered_window).alias("next_head"),
        F.sum("documents").over(file_window).alias("file_documents"),
        F.sum("size").over(file_window).alias("file_lines"),
    )


def locate_lines(
    lines: DataFrame, encode: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Assign each line from :func:`trim_lines` to its document, a maximal run of non-blank lines.

    Adds ``doc_no`` and ``sentence_no`` (null for blank lines), ``second_line_no`` and ``second_sentence``
    (null where no sentence follows) and per-file totals. With ``encode``, each sentence is encoded once,
    before pairing, and blank lines get a null sentence.
    """
    sentence = (
        when(~col("blank"), encode(col("sentence"))) if encode else col("sentence")
    )
    if "place" in lines.columns:
        annotated = _annotate_within_blocks(lines.withColumn("sentence", sentence))
        context = _compute_slice_context(_annotate_within_blocks(lines))
        if encode:
            encoded_head = encode(coalesce("next_head.sentence", lit("")))
            context = context.withColumn(
                "next_head", col("next_head").withField("sentence", encoded_head)
            )
        # One row per block. Materialize it first, as scanning the files may exceed the broadcast timeout.
        context = broadcast(materialize(context))
    else:
        repartitioned = (
            repartition_if_small(lines, "file_name", "line_no") if encode else lines
        )
        annotated = _annotate_within_slices(
            repartitioned.withColumn("sentence", sentence)
        )
        context = _compute_slice_context(annotated)
    is_sentence = ~col("blank")
    next_line = coalesce("next_line", "next_head")
    next_sentence = when(is_sentence & ~next_line["blank"], next_line)
    document_start = coalesce("last_blank", -col("sentences_before"))
    return annotated.join(context, _SLICE_KEY).select(
        "file_name",
        "line_no",
        "blank",
        "content.sentence",
        when(is_sentence, col("opened_at_head") + col("opened") - 1).alias("doc_no"),
        when(is_sentence, col("place") - document_start - 1).alias("sentence_no"),
        next_sentence["line_no"].alias("second_line_no"),
        next_sentence["sentence"].alias("second_sentence"),
        "file_documents",
        "file_lines",
    )


def compute_file_statistics(located_lines: DataFrame) -> DataFrame:
    """Return line, sentence, document and sample counts and the maximum document length for each file."""
    n_documents = count_if(col("sentence_no") == 0)
    return located_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count("sentence_no").alias("n_sentences"),
        n_documents.alias("n_documents"),
        (count("sentence_no") - n_documents).alias("n_samples"),
        zeroifnull(F.max("sentence_no") + 1).alias("longest_document"),
    )


def build_consecutive_pairs(located_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Pair each sentence (``sentence_a``) with the next sentence in its document (``sentence_b``)."""
    return located_lines.filter(col("second_line_no").isNotNull()).select(
        "file_name",
        "line_no",
        "doc_no",
        "second_line_no",
        col("sentence").alias("sentence_a"),
        col("second_sentence").alias("sentence_b"),
        *extra_columns,
    )


def _join_sampled_targets(
    samples: DataFrame,
    targets: DataFrame,
    key: list[str],
    random_key: Column,
    expected_draws: Column,
) -> DataFrame:
    """Join samples to their randomly drawn targets, salting the join key by each target's expected draw count.

    In a file with one huge and one tiny document, all draws hit the same row. Such a hot key is replicated
    once per :data:`DRAWS_PER_COPY` draws, and each sample picks one replica. Both sides can compute
    ``expected_draws`` from their own columns, so detecting skew takes no extra pass.
    """
    n_copies = ceil(expected_draws / DRAWS_PER_COPY)
    target_columns = [name for name in targets.columns if name not in samples.columns]
    replicated = targets.select(
        *key, *target_columns, explode(sequence(lit(0), n_copies - 1)).alias("copy")
    )
    salted = samples.withColumn("copy", random_int(n_copies, random_key, lit("copy")))
    return salted.join(replicated, [*key, "copy"]).drop("copy")


def build_next_sentence_pairs(
    located_lines: DataFrame, seed: int, epoch: int, of_reviews: bool = False
) -> DataFrame:
    """Run :func:`build_consecutive_pairs` and give about half the pairs a random second sentence and ``is_next`` 1.

    A negative is sampled by picking another document in the same file, then one of its sentences.
    Single-document files produce no negatives.

    Set ``of_reviews`` for input from :func:`with_review_ids` to add ``review_id`` and ``second_review_id``.
    That input is read from its existing shuffle output; any other input is materialized first.
    """
    sentences = (
        located_lines
        if of_reviews
        else materialize(located_lines.filter(~col("blank")))
    )
    id_renames = {"review_id": "second_review_id"} if of_reviews else {}
    file_totals = ["file_documents", "file_lines"]
    pairs = build_consecutive_pairs(sentences, "sentence_no", *id_renames, *file_totals)
    # Random bits do not compress, so recompute them where needed instead of shuffling them.
    random_key = random_bits(seed, epoch, "file_name", "line_no")
    use_true_next = (col("file_documents") == 1) | (
        random_uniform(random_key, lit("keep")) < TRUE_NEXT_PROBABILITY
    )

    n_other_docs = greatest(col("file_documents") - 1, lit(1))
    other_doc_index = random_int(n_other_docs, random_key, lit("document"))
    samples = pairs.filter(~use_true_next).drop("second_line_no", "sentence_b")
    samples = samples.withColumn(
        "second_doc_no",
        other_doc_index + (other_doc_index >= col("doc_no")).cast("int"),
    )

    candidates = sentences.filter("file_documents > 1").withColumnsRenamed(
        {"doc_no": "second_doc_no", "sentence_no": "second_sentence_no", **id_renames}
    )
    doc_lengths = candidates.filter(col("second_line_no").isNull()).select(
        "file_name",
        "second_doc_no",
        (col("second_sentence_no") + 1).alias("drawn_length"),
        *file_totals,
    )
    draws_per_doc = col("file_lines") / n_other_docs
    samples = _join_sampled_targets(
        samples, doc_lengths, ["file_name", "second_doc_no"], random_key, draws_per_doc
    )
    samples = samples.withColumn(
        "second_sentence_no",
        random_int(col("drawn_length"), random_key, lit("sentence")),
    )

    # Sentence k belongs to a document with more than k sentences, which bounds its share of that document's draws.
    key = ["file_name", "second_doc_no", "second_sentence_no"]
    second_sentences = candidates.selectExpr(
        *key,
        "line_no as second_line_no",
        "sentence as sentence_b",
        *id_renames.values(),
        *file_totals,
    )
    negative_pairs = _join_sampled_targets(
        samples,
        second_sentences,
        key,
        random_key,
        draws_per_doc / (col("second_sentence_no") + 1),
    )

    positive_pairs = pairs.filter(use_true_next).withColumns(
        {"second_doc_no": col("doc_no"), "second_sentence_no": col("sentence_no") + 1}
        | {target: col(source) for source, target in id_renames.items()}
    )
    first_columns = [
        "file_name",
        "line_no",
        "doc_no",
        "sentence_no",
        "sentence_a",
        *id_renames,
    ]
    columns = [
        *first_columns,
        "second_line_no",
        "second_doc_no",
        "second_sentence_no",
        "sentence_b",
        *id_renames.values(),
    ]
    return positive_pairs.selectExpr(*columns, "0 as is_next").union(
        negative_pairs.selectExpr(*columns, "1")
    )


def file_bucket(file_name: Column) -> Column:
    """Hash a corpus file name to a bucket for its samples. The bucket count is independent of the file count."""
    return random_int(FILE_BUCKETS, file_name).cast("int")


def filter_samples_by_file(samples: DataFrame, file_name: str) -> DataFrame:
    """Return the stored samples for one corpus file. Reads only that file's bucket, which is sorted by file."""
    return samples.filter(
        (col("bucket") == file_bucket(lit(file_name))) & (col("file_name") == file_name)
    )


def fold_from_file_name() -> Column:
    """Parse the fold number from the ``file_name`` of a written fold corpus."""
    return substring_index("file_name", "=", -1).cast("int")


def with_review_ids(
    located_lines: DataFrame, documents: DataFrame, n_partitions: int
) -> DataFrame:
    """Add ``review_id`` to the located sentences of fold corpora built from :func:`build_review_documents`.

    Sentences are repartitioned by document into ``n_partitions``, which :func:`copartitioned_document_joins` reuses.
    """
    reviews = build_training_documents(
        documents.withColumn("document", lit(""))
    ).selectExpr("concat('fold=', fold) as file_name", "doc_no", "review_id")
    # Columns that can be recomputed from neighbouring sentences are dropped before the shuffle.
    document_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("line_no")
    derived_columns = {
        "sentence_no": row_number().over(document_window).cast("bigint") - 1,
        "second_line_no": lead("line_no").over(document_window),
        "second_sentence": lead("sentence").over(document_window),
    }
    repartitioned = pin_plan(
        located_lines.filter(~col("blank")).drop("blank", *derived_columns)
    ).repartition(n_partitions, *_DOCUMENT_KEY)
    sentences = repartitioned.withColumns(derived_columns).join(
        pin_plan(reviews).hint("shuffle_hash"), _DOCUMENT_KEY
    )
    # ``inline`` blocks predicate pushdown and column pruning, so all consumers reuse one shuffle.
    return sentences.select(
        *_DOCUMENT_KEY, inline(array(struct(*sentences.drop(*_DOCUMENT_KEY).columns)))
    )


def copartitioned_document_joins(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which joins reuse the :func:`with_review_ids` partitioning and shuffle only the samples.

    This causes no skew: each document is one review, and is sampled fewer times than the mean lines per review.
    """
    return configured(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})

"""Jobs that preprocess reviews into fold-specific word ids for the recurrent network.

When run with the same ``out``, both jobs share the ``vocabulary`` table, so the classifier uses the same
word ids as its pretrained encoder. Both fail if a fold's train and val sets overlap.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from sentifold.functions.sequences import count_occurrences
from sentifold.operators.folds import explode_all_folds
from sentifold.operators.reviews import materialize_tokens
from sentifold.operators.token_streams import assign_stream_offsets, build_stream_blocks
from sentifold.operators.vocabulary import (
    UNKNOWN_WORD_ID,
    build_fold_vocabularies,
    with_word_ids,
)
from sentifold.plans import inputs
from sentifold.runtime import self_cleaning
from sentifold.sources.outputs import TOKEN_ARRAY_FORMAT, Output
from sentifold.sources.tables import tables_fingerprint

FOLD_SPLIT_KEY = ("fold", "split")


def _load_or_build_vocabularies(
    data_dir: str, output: Output, reviews: DataFrame
) -> DataFrame:
    """Load or build each fold's vocabulary. Rebuild if the train reviews changed, to avoid leaking held-out text."""
    origin = tables_fingerprint(output.spark, data_dir, "train_reviews")
    return (output / "vocabulary").read_or_write(
        lambda: build_fold_vocabularies(reviews), ["fold"], origin=origin
    )


@self_cleaning
def build_recurrent_lm_blocks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    block_length: int = 70,
    lanes: int = 128,
) -> DataFrame:
    """Split each fold's train and validation text, as one token stream each, into blocks with next-word targets.

    Blocks span review boundaries, and only a stream's last block may be short. Consecutive blocks share a
    ``lane`` (index within the batch), so the network's hidden state carries over from one batch to the next.

    Writes ``vocabulary`` and overwrites ``blocks``, which is partitioned by fold and split.

    Returns (fold, split, block_no, lane, batch_no, input_ids, target_ids).
    """
    output = Output.of_job(spark, out)
    folds = inputs.folds(spark, data_dir).checked()
    reviews = materialize_tokens(folds.labelled)
    vocabularies = _load_or_build_vocabularies(data_dir, output, reviews)
    reviews_with_offsets = assign_stream_offsets(
        reviews,
        folds.ranking.slices,
        lambda df: with_word_ids(df, ["review_id"], vocabularies),
    )
    return (output / "blocks").write(
        build_stream_blocks(reviews_with_offsets, block_length, lanes),
        FOLD_SPLIT_KEY,
        TOKEN_ARRAY_FORMAT,
    )


@self_cleaning
def build_recurrent_classifier_inputs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Encode all reviews as word ids for each fold, reusing the stored ``vocabulary`` or building a new one.

    Out-of-vocabulary words get the id 0. No truncation, padding or special tokens are applied.

    Overwrites ``sets``, which is partitioned by fold and split and stores its row order in ``row_no``.

    Returns (fold, split, review_id, sentiment, word_ids, n_unknown), with split 'train', 'val' or 'test'.
    """
    output = Output.of_job(spark, out)
    reviews = materialize_tokens(
        inputs.union_test_reviews(
            inputs.read_validated_reviews(spark, data_dir), data_dir
        )
    )
    encoded = with_word_ids(
        reviews,
        ["split", "review_id"],
        _load_or_build_vocabularies(data_dir, output, reviews),
    )
    word_ids = get("ids_by_fold", "fold").alias("word_ids")
    fold_splits = explode_all_folds(encoded).select(
        *FOLD_SPLIT_KEY, "row_no", "review_id", "sentiment", word_ids
    )
    classifier_inputs = fold_splits.withColumn(
        "n_unknown", count_occurrences(col("word_ids"), UNKNOWN_WORD_ID)
    )
    return (
        (output / "sets")
        .write(classifier_inputs, FOLD_SPLIT_KEY, TOKEN_ARRAY_FORMAT)
        .drop("row_no")
    )

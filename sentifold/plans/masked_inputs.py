"""Jobs that preprocess reviews into WordPiece inputs for the masked network's classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sentifold.operators import profiles
from sentifold.operators.features import (
    MASKED_INPUT_COLUMNS,
    classifier_features,
    encode_pairs,
    pair_classifier_features,
)
from sentifold.operators.reviews import ExampleSource
from sentifold.plans import inputs
from sentifold.runtime import materialize, get_shuffle_partitions
from sentifold.sources.outputs import TOKEN_ARRAY_FORMAT, Output
from sentifold.sources.tables import read_table

SEQUENCE_LENGTH = 512


def _encoded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_wordpiece_tokenizer(spark, data_dir).encode_reviews(
        inputs.read_all_reviews(spark, data_dir)
    )


def wordpiece_tokenize(
    spark: SparkSession, data_dir: str, cased: bool = False
) -> DataFrame:
    """Tokenize the cleaned reviews with ``wordpiece_vocab`` and look up the token ids.

    Text is lowercased and stripped of accents unless the vocabulary is ``cased``. Words are split left to right by
    greedy longest match; a word that cannot be fully matched, or has over 100 characters, becomes a single [UNK].

    Returns (split, review_id, tokens, token_ids).
    """
    tokenizer = inputs.load_wordpiece_tokenizer(spark, data_dir, cased)
    encoded = tokenizer.encode_reviews(inputs.read_all_reviews(spark, data_dir))
    return encoded.select(
        "split",
        "review_id",
        tokenizer.spell(col("token_ids")).alias("tokens"),
        "token_ids",
    )


def sequence_length_report(
    spark: SparkSession, data_dir: str, max_lengths: Sequence[int] = (64, 128, 256, 512)
) -> DataFrame:
    """Report WordPiece truncation and padding counts for each candidate sequence length, to help choose one.

    Returns (split, max_length, n_reviews, n_truncated, tokens_kept, tokens_lost, padding).
    """
    return profiles.compute_truncation_and_padding(
        _encoded_reviews(spark, data_dir), max_lengths
    )


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Compute WordPiece token count percentiles without sorting the reviews, to help choose a sequence length.

    Returns (split, pct, n_reviews, n_tokens): the shortest length that covers ``pct`` percent of the reviews.
    """
    return profiles.compute_length_quantiles(
        _encoded_reviews(spark, data_dir), percents
    )


def build_classifier_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    length: int = SEQUENCE_LENGTH,
    cased: bool = False,
) -> DataFrame:
    """Encode each review as [CLS] ... [SEP], pad it to ``length``, and write the features partitioned by fold.

    Overwrites ``features``. Each review is stored once, in its assigned fold's partition, with its row order in
    ``row_no``; :func:`~sentifold.operators.folds.filter_fold_split` selects any fold's train, val or test set using
    partition pruning. The job fails if a fold's train and val sets overlap, or if an array has the wrong length.

    Returns (split, review_id, fold, input_ids, input_mask, segment_ids, label_id).
    """
    output = Output.of_job(spark, out) / "features"
    tokenizer = inputs.load_wordpiece_tokenizer(spark, data_dir, cased)
    reviews = inputs.union_test_reviews(
        inputs.read_validated_reviews(spark, data_dir), data_dir
    )
    # Sort by the partition columns before padding increases the row size.
    encoded = tokenizer.encode_reviews(reviews).sortWithinPartitions("split", "fold")
    features = output.write(
        classifier_features(encoded, tokenizer, length),
        ["split", "fold"],
        TOKEN_ARRAY_FORMAT,
    )
    return features.select(
        "split", "review_id", "fold", *MASKED_INPUT_COLUMNS, "label_id"
    )


def build_pair_classifier_features(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    length: int = SEQUENCE_LENGTH,
    cased: bool = False,
) -> DataFrame:
    """Encode the labelled ``review_pairs`` as [CLS] a [SEP] b [SEP], pad them to ``length``, and write them per split.

    Long pairs are truncated one token at a time from the end of the longer text, or of the second text on a tie.
    An example whose second text is missing or has no tokens is encoded as a single review. Test and unlabelled
    examples get the label -1. Overwrites ``pair_features``, where each split's files are sorted by ``pair_id``.

    Returns (pair_id, split, n_first, n_second, n_dropped, input_ids, input_mask, segment_ids, label_id).
    """
    output = Output.of_job(spark, out) / "pair_features"
    tokenizer = inputs.load_wordpiece_tokenizer(spark, data_dir, cased)
    examples = ExampleSource.of_pairs(
        read_table(spark, data_dir, "review_pairs")
    ).examples()
    # Shuffle between cleaning and encoding so that each task needs only one Python worker.
    partitioned = materialize(examples).repartitionByRange(
        get_shuffle_partitions(spark), "guid"
    )
    encoded = encode_pairs(partitioned.sortWithinPartitions("split", "guid"), tokenizer)
    features = pair_classifier_features(encoded, tokenizer, length)
    return output.write(features, ["split"], TOKEN_ARRAY_FORMAT)

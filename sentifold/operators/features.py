"""Build fixed-length inputs for the masked and causal models from token ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    expr,
    ifnull,
    isnotnull,
    least,
    lit,
    nullif,
    nvl2,
    sequence,
    size,
    when,
    zeroifnull,
)

from sentifold.functions import sequences
from sentifold.functions.draws import random_bits
from sentifold.guards import require_length, require_values
from sentifold.operators.tokenizers import WordPieces
from sentifold.settings import NO_LABEL

MASKED_INPUT_COLUMNS = ("input_ids", "input_mask", "segment_ids")
SAMPLE_ARRAY_COLUMNS = (*MASKED_INPUT_COLUMNS, "lm_label_ids")
N_PAIR_SPECIAL_TOKENS = 3


def classifier_features(
    encoded: DataFrame, tokenizer: WordPieces, length: int
) -> DataFrame:
    """Replace ``token_ids`` and ``sentiment`` with the masked classifier's three input arrays and ``label_id``."""
    unpadded_ids = sequences.add_special_tokens(
        col("token_ids"), tokenizer.id_of("[CLS]"), tokenizer.id_of("[SEP]"), length
    )
    features = encoded.withColumn("framed", unpadded_ids).withColumns(
        {
            "input_ids": sequences.pad(col("framed"), length),
            "input_mask": sequences.range_mask(lit(0), size("framed"), length),
            "segment_ids": array_repeat(lit(0), length),
            "label_id": coalesce("sentiment", lit(NO_LABEL)).cast("float"),
        }
    )
    return require_length(
        features.drop("token_ids", "framed", "sentiment"), MASKED_INPUT_COLUMNS, length
    )


def causal_inputs(encoded: DataFrame, vocabulary_size: int, length: int) -> DataFrame:
    """Replace ``token_ids`` with ``input_ids``, ``position_ids`` and ``input_mask``.

    The model uses a single embedding table: the vocabulary, the start and classify tokens, then the positions.
    """
    start_id, classify_id, position_offset = range(vocabulary_size, vocabulary_size + 3)
    with_special_tokens = encoded.withColumn(
        "framed",
        sequences.add_special_tokens(col("token_ids"), start_id, classify_id, length),
    )
    inputs = {
        "input_ids": sequences.pad(col("framed"), length),
        "position_ids": sequence(
            lit(position_offset), lit(position_offset + length - 1)
        ),
        "input_mask": sequences.range_mask(lit(0), size("framed"), length, "float"),
    }
    return with_special_tokens.withColumns(inputs).drop("token_ids", "framed")


def with_next_token_targets(inputs: DataFrame) -> DataFrame:
    """Add next-token targets for the language-model head to the output of :func:`causal_inputs`."""
    targets = {
        "target_ids": sequences.shift_left(col("input_ids")),
        "target_mask": sequences.shift_left(col("input_mask")),
    }
    return inputs.withColumns(targets).withColumn(
        "n_targets", sequences.count_ones(col("target_mask"))
    )


def truncate_pairs(pairs: DataFrame, length: int) -> DataFrame:
    """Truncate ``sentence_a`` and ``sentence_b`` to fit ``length``, and add n_first, n_second and n_dropped.

    A null ``sentence_b`` needs no trailing [SEP], which leaves one more position for ``sentence_a``.
    """
    if length < N_PAIR_SPECIAL_TOKENS:
        raise ValueError(
            f"a sentence pair needs {N_PAIR_SPECIAL_TOKENS} positions for its marks"
        )
    length_a = size("sentence_a")
    length_b = zeroifnull(array_size("sentence_b"))
    n_first_if_paired, n_second = sequences.truncated_pair_lengths(
        length_a, length_b, length - N_PAIR_SPECIAL_TOKENS
    )
    n_first = nvl2(
        "sentence_b",
        n_first_if_paired,
        least(length_a, lit(length - N_PAIR_SPECIAL_TOKENS + 1)),
    )
    return pairs.withColumns({"n_first": n_first, "n_second": n_second}).withColumns(
        {
            "n_dropped": length_a + length_b - col("n_first") - col("n_second"),
            "sentence_a": F.slice("sentence_a", 1, col("n_first")),
            "sentence_b": F.slice("sentence_b", 1, col("n_second")),
        }
    )


def build_pair_inputs(
    truncated: DataFrame, tokenizer: WordPieces, length: Column | int
) -> DataFrame:
    """Add the three ``[CLS] a [SEP] b [SEP]`` input arrays to :func:`truncate_pairs` rows, padded to ``length``.

    A null ``sentence_b`` produces the single-sequence format, ``[CLS] a [SEP]``.
    """
    cls_id = tokenizer.id_of("[CLS]")
    sep_id = tokenizer.id_of("[SEP]")
    segment_b = ifnull(sequences.concat_ids(col("sentence_b"), sep_id), array())
    inputs = {
        "input_ids": sequences.pad(col("framed"), length),
        "input_mask": sequences.range_mask(lit(0), size("framed"), length),
        "segment_ids": sequences.range_mask(col("n_first") + 2, size("framed"), length),
    }
    unpadded_ids = sequences.concat_ids(cls_id, col("sentence_a"), sep_id, segment_b)
    return (
        truncated.withColumn("framed", unpadded_ids).withColumns(inputs).drop("framed")
    )


def encode_pairs(examples: DataFrame, tokenizer: WordPieces) -> DataFrame:
    """Replace ``text_a`` and ``text_b`` with token ids ``sentence_a`` and ``sentence_b`` (null for empty ``text_b``)."""
    encoded = examples.withColumn(
        "both", tokenizer.encode_pair(col("text_a"), col("text_b"))
    )
    token_columns = {
        "sentence_a": col("both.first"),
        "sentence_b": when(col("text_b") != "", col("both.second")),
    }
    return encoded.withColumns(token_columns).drop("text_a", "text_b", "both")


def pair_classifier_features(
    encoded: DataFrame, tokenizer: WordPieces, length: int
) -> DataFrame:
    """Truncate the examples from :func:`encode_pairs`, add special tokens and pad to ``length``."""
    truncated = truncate_pairs(encoded, length).withColumn(
        "sentence_b", expr("if(n_second > 0, sentence_b, null)")
    )
    features = build_pair_inputs(truncated, tokenizer, length).selectExpr(
        "guid as pair_id",
        "split",
        "n_first",
        "n_second",
        "n_dropped",
        *MASKED_INPUT_COLUMNS,
        "float(label) as label_id",
    )
    return require_length(features, MASKED_INPUT_COLUMNS, length)


def mask_column(
    df: DataFrame,
    ids_column: str,
    labels_column: str,
    random_key: Column,
    tokenizer: WordPieces,
) -> DataFrame:
    """Apply MLM masking to ``ids_column``, seeded by each row's ``random_key``, and add ``labels_column``."""
    row_key = col("mask_key")
    with_labels = df.withColumn("mask_key", random_key).withColumn(
        labels_column, sequences.sample_mlm_labels(col(ids_column), row_key)
    )
    masked_ids = sequences.apply_mlm_mask(
        col(ids_column),
        col(labels_column),
        row_key,
        tokenizer.id_of("[MASK]"),
        len(tokenizer.tokens),
    )
    return with_labels.withColumn(ids_column, masked_ids).drop("mask_key")


def mask_pairs(
    pairs: DataFrame, tokenizer: WordPieces, length: int, seed: int, epoch: int
) -> DataFrame:
    """Truncate and mask tokenized sentence pairs. Null ids indicate a blank line, which is not allowed in a pair."""
    samples = truncate_pairs(
        require_values(pairs, ["sentence_a", "sentence_b"], isnotnull, "is empty"),
        length,
    )
    for segment in ("a", "b"):
        random_key = random_bits(seed, epoch, "file_name", "line_no", lit(segment))
        samples = mask_column(
            samples, f"sentence_{segment}", f"labels_{segment}", random_key, tokenizer
        )
    return samples


def build_pretraining_inputs(
    masked_pairs: DataFrame, tokenizer: WordPieces, length: int | None
) -> DataFrame:
    """Add the :data:`SAMPLE_ARRAY_COLUMNS` to the output of :func:`mask_pairs`, padded if ``length`` is given.

    ``lm_label_ids`` holds the original token ids at the positions selected for masking.
    """
    sequence_length = length or col("n_first") + col("n_second") + N_PAIR_SPECIAL_TOKENS
    labels = sequences.concat_ids(NO_LABEL, col("labels_a"), NO_LABEL, col("labels_b"))
    samples = build_pair_inputs(masked_pairs, tokenizer, sequence_length).withColumn(
        "lm_label_ids", sequences.pad(labels, sequence_length, NO_LABEL)
    )
    return require_length(samples, SAMPLE_ARRAY_COLUMNS, length) if length else samples


def strip_padding(samples: DataFrame) -> DataFrame:
    """Truncate the :data:`SAMPLE_ARRAY_COLUMNS` from :func:`build_pretraining_inputs` after the last [SEP]."""
    first_padding = nullif(array_position("input_mask", 0), lit(0))
    with_width = samples.withColumn(
        "width", coalesce(first_padding - 1, size("input_mask")).cast("int")
    )
    return with_width.withColumns(
        {name: F.slice(name, 1, col("width")) for name in SAMPLE_ARRAY_COLUMNS}
    ).drop("width")

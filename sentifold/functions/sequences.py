"""Truncation, special tokens, padding, shifting and masking for arrays of token ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    concat,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)

from sentifold.functions.draws import random_int, random_uniform
from sentifold.settings import NO_LABEL

# Masked language modeling (MLM): the fraction of tokens selected for prediction, and how those are replaced.
MLM_PROBABILITY = 0.15
MASK_TOKEN_PROBABILITY = 0.8
RANDOM_TOKEN_PROBABILITY = 0.1


def concat_ids(*parts: Column | int) -> Column:
    """Concatenate arrays and individual ids into one array, in order."""
    return concat(
        *[array(lit(part)) if isinstance(part, int) else part for part in parts]
    )


def add_special_tokens(
    ids: Column, start_id: int, end_id: int, max_length: int
) -> Column:
    """Add start and end tokens, truncating ``ids`` on the right so the result fits in ``max_length``."""
    if max_length < 2:
        raise ValueError("a sequence needs two positions for its marks")
    return concat_ids(start_id, F.slice(ids, 1, max_length - 2), end_id)


def pad(ids: Column, length: int, pad_value: int = 0) -> Column:
    """Right-pad an array to ``length`` elements."""
    return concat(ids, array_repeat(lit(pad_value), length - size(ids)))


def range_mask(
    start: Column, end: Column, length: int, element_type: str = "int"
) -> Column:
    """Build a mask of ``length`` elements that is 1 in ``[start, end)`` and 0 elsewhere."""
    zero = lit(0).cast(element_type)
    one = lit(1).cast(element_type)
    return concat(
        array_repeat(zero, start),
        array_repeat(one, end - start),
        array_repeat(zero, length - end),
    )


def shift_left(values: Column) -> Column:
    """Shift an array left by one position, dropping its first element."""
    return F.slice(values, 2, size(values))


def count_occurrences(values: Column, value: Column | int) -> Column:
    """Count the array elements equal to ``value``."""
    return size(values) - size(array_remove(values, value))


def count_ones(mask: Column) -> Column:
    """Count the ones in a float mask."""
    return count_occurrences(mask, lit(1.0).cast("float"))


def truncated_pair_lengths(
    first_length: Column, second_length: Column, max_length: int
) -> tuple[Column, Column]:
    """Return both lengths after longest-first truncation to ``max_length`` in total. Ties truncate the second."""
    new_first_length = least(
        first_length, greatest(max_length - second_length, lit((max_length + 1) // 2))
    )
    return new_first_length, least(second_length, max_length - new_first_length)


def sample_mlm_labels(ids: Column, key: Column) -> Column:
    """Sample positions independently, seeded by ``key``. Label them with their ids and the rest with ``NO_LABEL``."""
    return transform(
        ids,
        lambda token, index: when(
            random_uniform(key, index) < MLM_PROBABILITY, token
        ).otherwise(NO_LABEL),
    )


def apply_mlm_mask(
    ids: Column, labels: Column, key: Column, mask_id: int, vocabulary_size: int
) -> Column:
    """Replace each labeled token with the mask token or a random token, or leave it unchanged."""

    def mask_token(token: Column, index: Column) -> Column:
        random_value = random_uniform(key, index, lit("outcome"))
        random_token = random_int(vocabulary_size, key, index, lit("token")).cast("int")
        return (
            when(get(labels, index) == NO_LABEL, token)
            .when(random_value < MASK_TOKEN_PROBABILITY, mask_id)
            .when(
                random_value < MASK_TOKEN_PROBABILITY + RANDOM_TOKEN_PROBABILITY,
                random_token,
            )
            .otherwise(token)
        )

    return transform(ids, mask_token)

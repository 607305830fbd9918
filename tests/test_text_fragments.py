"""Fuzz tests for text processing on random combinations of edge-case fragments, including cascading replacements."""

import random

import pytest

from sentifold.functions.text import (
    MARKUP_REPLACEMENTS,
    TYPOGRAPHIC_REPLACEMENTS,
    WHITE_SPACE,
)
from sentifold.plans import causal_inputs, masked_inputs, texts
from tests import odd_tables, plain
from tests.helpers import assert_rows, read_table_rows, write_tables

# Synthetic fragments of markup and corrupted text.
SEARCH_STRINGS = [old for old, _ in MARKUP_REPLACEMENTS + TYPOGRAPHIC_REPLACEMENTS]
FRAGMENTS = [
    *SEARCH_STRINGS,
    *[old.replace(" ", "nbsp;") for old in SEARCH_STRINGS],
    *[part for old in SEARCH_STRINGS for part in (old[:2], old[2:])],
    *WHITE_SPACE,
    *" " * 15,
    *"& &# &#x &lt; &gt &#10; &#32; &lt;br /&gt; 1 65 a b aa good The Σ Α İ ß é Ã © Â â € œ ð Ÿ ˜ 山 😀".split(),
    *"-~!\";?+,)(/*[]}{|_.:'^`#=",
    *"\x00\x07\x7f\xad\u0301\u0327\u200b\ufeff\ufffd\ue000",
]


@pytest.fixture(scope="module")
def mixed(tmp_path_factory):
    rng = random.Random(11)
    reviews = [
        (review_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))))
        for review_id in range(20_000)
    ]
    tables = odd_tables.build() | {"train_reviews": [], "test_reviews": reviews}
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


def assert_matches_reference(result_df, column, folder, reference_fn):
    assert_rows(
        result_df.select("review_id", column),
        [(r.review_id, reference_fn(r.text)) for r in plain.reviews(folder)],
    )


@pytest.mark.parametrize(
    "job, column, rule",
    [
        (texts.clean_reviews, "text", str),
        (texts.repair_unicode, "text", plain.repair),
        (texts.standardize_text, "text", plain.standardize),
        (texts.tokenize_words, "tokens", plain.words),
    ],
)
def test_text_transforms_match_reference(spark, mixed, job, column, rule):
    assert_matches_reference(job(spark, mixed), column, mixed, rule)


def test_sentence_splitting_matches_reference(spark, mixed):
    expected = [
        (r.review_id, *indexed_sentence)
        for r in plain.reviews(mixed)
        for indexed_sentence in enumerate(plain.split_sentences(r.text))
    ]
    assert_rows(texts.split_sentences(spark, mixed).drop("split"), expected)


def test_wordpiece_tokenization_matches_reference(spark, mixed):
    vocabulary = dict(read_table_rows(mixed, "wordpiece_vocab"))
    result_df = masked_inputs.wordpiece_tokenize(spark, mixed)
    assert_matches_reference(
        result_df, "tokens", mixed, lambda text: plain.pieces(text, vocabulary)
    )


def test_byte_pair_encoding_matches_reference(spark, mixed):
    encoded_df = causal_inputs.encode_reviews_cached(spark, mixed).select(
        "review_id", "token_ids"
    )
    assert_rows(
        encoded_df, [(review.review_id, ids) for review, ids in plain.encoded(mixed)]
    )

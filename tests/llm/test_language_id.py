"""Tests for language identification: code lengths against a reference PPM coder, and prediction accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sentifold.llm import jobs
from sentifold.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_known_languages,
)
from sentifold.llm.texts import Texts
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import documents, generate_text, read_table_rows

TRAINING_TEXTS = {
    "aa": ["abracadabra", "alakazam é", generate_text(0, 50)],
    "bb": ["mississippi", "😀 hocus pocus"],
}


def reference_bits(training_texts, text, order):
    def get_context_byte_pairs(text):
        padded = b"\xff" * order + text.encode()
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in (
            counts_by_context[context[start:]] for start in range(order + 1)
        ):
            if total := sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ):
                bits -= math.log2(counts.get(byte, len(counts)) / (total + len(counts)))
            excluded |= counts.keys()
            if byte in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit_language_model(spark, **options):
    rows = [
        (len(text), text, lang)
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    return LanguageModel.fit(documents(spark, rows), **options)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    texts = ["abracadabra", "", "missabra 😀", "漢字", generate_text(1, 30)]
    actual = fit_language_model(spark, order=order).code_lengths(
        Texts.of(pa.array(texts))
    )
    np.testing.assert_allclose(
        actual,
        [
            [
                reference_bits(lang_texts, text, order)
                for lang_texts in TRAINING_TEXTS.values()
            ]
            for text in texts
        ],
    )


@pytest.mark.parametrize("max_grams", [40, 10_000])
def test_byte_probabilities_sum_to_one(spark, max_grams):
    for tree in fit_language_model(spark, max_grams=max_grams).trees:
        for context in (b"abr", b"ssi", b"\xff\xff\xff", b"xya", b"xyz"):
            assert np.exp2(
                -tree.bits((int.from_bytes(context) << 8) + np.arange(256))
            ).sum() == pytest.approx(1)


def test_identify_languages_output_and_held_out_accuracy(spark, corpus, sample):
    docs = sorted(read_table_rows(corpus, "documents", "doc_id", "text", "lang"))
    held_out_correct = []
    for (doc_id, text, lang), row in zip(
        docs, sorted(collect_rows(jobs.identify_languages(spark, corpus))), strict=True
    ):
        assert (
            row[:2] == (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= row[3] <= 1
        )
        assert (row[2] == "und") == (
            not any(character.isalpha() for character in text or "")
        )
        held_out_correct += [row[2] == lang] * row[1]
    assert corpus != sample or np.mean(held_out_correct) >= 0.98


def test_rejects_ties_unknown_scripts_and_texts_without_letters(spark):
    tied_model = LanguageModel.fit(
        documents(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert collect_rows(
        identify_languages(documents(spark, [(1, "same")]), tied_model).drop(
            "bits_per_byte"
        )
    ) == [(1, "a", 0.5, False)]
    docs_df = documents(spark, enumerate(["mississippi", "漢字かな", "123", None]))
    assert collect_rows(
        filter_known_languages(docs_df, fit_language_model(spark)).select("text")
    ) == [("mississippi",)]
    assert_rows(
        filter_known_languages(docs_df, LanguageModel.fit(docs_df.limit(0))).select(
            "doc_id"
        ),
        [(0,), (1,)],
    )


def test_handles_duplicates_nulls_and_column_conflicts(unruly):
    filtered_df = filter_known_languages(unruly, LanguageModel.fit(unruly))
    assert_rows(filtered_df, collect_rows(unruly.filter("text is not null")))

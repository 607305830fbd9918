"""Test the array utilities shared by the operators against plain Python."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sentifold.llm import arrays, parcels
from sentifold.llm.texts import Texts, iter_text_batches
from sentifold.llm.word_codes import END, NO_WORD, START, Tokens
from tests.llm.corpora import lower_case_words

texts = st.lists(
    st.none() | st.text("aAbÉ😀\x00\u00a0 \t\n\x0b\r", max_size=40), max_size=8
)
numbers = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=50)
property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(texts)
def test_word_splitting_and_hashing(column):
    batch = Texts.of(pa.array(["before", *column], pa.string())[1:]).lowered()
    spans = batch.words()
    words = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert [words[start:end] for start, end in pairwise(spans.offsets)] == list(
        map(lower_case_words, column)
    )
    hashes = batch.hashes(spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@property_test_settings
@given(texts)
def test_batching_does_not_split_texts(column):
    batches = [
        batch
        for batch, _ in iter_text_batches(
            [pa.record_batch({"text": pa.array(column, pa.string())})], 30
        )
    ]
    assert [text for batch in batches for text in batch["text"].to_pylist()] == column


@property_test_settings
@given(numbers)
def test_distinct_matches_numpy(values):
    values = np.array(values, np.uint64)
    for actual, expected in zip(
        arrays.distinct(values),
        np.unique(values, return_index=True, return_inverse=True)[1:],
    ):
        assert actual.tolist() == expected.tolist()


@property_test_settings
@given(numbers)
def test_record_compression_round_trips(values):
    records = np.array([values, values[::-1]], np.uint64)
    assert (
        parcels.unpack(pa.scalar(parcels.compress_records(records))).tolist()
        == records.tolist()
    )


def test_byte_width_boundaries_round_trip_in_any_memory_layout():
    boundaries = np.array(
        [[256**width - 1, 256**width, 2**64 - 1 - width] for width in range(8)],
        np.uint64,
    )
    for records in (boundaries, boundaries.T, boundaries[::2, 1:]):
        assert (
            parcels.unpack(pa.scalar(parcels.compress_records(records))).tolist()
            == records.tolist()
        )


def test_blockwise_mix64_matches_rowwise_result():
    values = np.arange(60_000, dtype=np.uint64).reshape(300, 200).T
    assert arrays.mix64(values).tolist() == [
        arrays.mix64(row).tolist() for row in values
    ]
    assert arrays.mix64(np.array([arrays.GOLDEN_GAMMA])).tolist() == [
        0xE220A8397B1DCDAF
    ]


@property_test_settings
@given(
    st.lists(
        st.lists(st.integers(3, 6) | st.integers(2**63, 2**63 + 2), max_size=9),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 4),
)
def test_indexes_ngrams_ending_at_each_token(encoded, order):
    sequences = [[START, *codes, END] for codes in encoded]
    ngrams, indexes = Tokens(np.array(sum(sequences, []), np.uint64)).grams(order)
    histories = [codes[end::-1] for codes in sequences for end in range(len(codes))]
    for length, index in enumerate(indexes, start=1):
        padding = [NO_WORD] * (order - length)
        expected = [
            history[:length] + padding if len(history) >= length else None
            for history in histories
        ]
        assert [
            ngrams[:, ngram_id].tolist() if ngram_id >= 0 else None
            for ngram_id in index
        ] == expected
    assert (
        len(set(map(tuple, ngrams.T)))
        == ngrams.shape[1]
        == len(set(np.concatenate(indexes)) - {-1})
    )

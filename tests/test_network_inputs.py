"""Tests for WordPiece, BPE and word-level encoding and the resulting model input arrays."""

import collections
import itertools
import shutil
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from sentifold.functions.subwords import merged_symbols
from sentifold.guards import DataError
from sentifold.operators.folds import filter_fold_split
from sentifold.plans import causal_inputs, masked_inputs, recurrent_inputs
from sentifold.runtime import configured
from sentifold.settings import FOLDS
from sentifold.sources.outputs import DONE_MARKER, Output
from tests import plain
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tests.plain import padded


def with_piece_ids(folder):
    vocabulary = dict(read_table_rows(folder, "wordpiece_vocab"))
    return [
        (review, plain.piece_ids(review.text, vocabulary))
        for review in plain.reviews(folder)
    ]


def with_position_in_split(df, *group_cols):
    """Replace ``row_no`` with its zero-based rank within the group, placed right after ``group_cols``."""
    position = row_number().over(Window.partitionBy(*group_cols).orderBy("row_no")) - 1
    return df.select(
        *group_cols,
        position,
        *[name for name in df.columns if name not in (*group_cols, "row_no")],
    )


def piece_lengths(folder):
    lengths = collections.defaultdict(list)
    for review, ids in with_piece_ids(folder):
        lengths[review.split].append(len(ids))
    return {split: sorted(values) for split, values in lengths.items()}


def test_wordpiece_tokenize(spark, data):
    id_to_token = {
        token_id: token for token, token_id in read_table_rows(data, "wordpiece_vocab")
    }
    expected = [
        (r.split, r.review_id, [id_to_token[i] for i in ids], ids)
        for r, ids in with_piece_ids(data)
    ]
    assert_rows(masked_inputs.wordpiece_tokenize(spark, data), expected)


@pytest.mark.parametrize(
    "cased, expected", [(False, ["caf", "##e", "!"]), (True, ["Caf", "##é", "!"])]
)
def test_only_cased_tokenization_preserves_case_and_accents(
    spark, tmp_path, cased, expected
):
    vocab_rows = [
        (token, token_id)
        for token_id, token in enumerate(["[UNK]", "caf", "Caf", "##e", "##é", "!"])
    ]
    folder = write_tables(
        tmp_path,
        wordpiece_vocab=vocab_rows,
        train_reviews=[],
        test_reviews=[(1, "Café!")],
    )
    assert (
        masked_inputs.wordpiece_tokenize(spark, folder, cased).first().tokens
        == expected
    )


def test_rejects_vocabulary_with_non_contiguous_ids(spark, tmp_path):
    with pytest.raises(DataError, match="without gaps"):
        masked_inputs.wordpiece_tokenize(
            spark, write_tables(tmp_path, wordpiece_vocab=[("[UNK]", 0), ("a", 2)])
        )


def test_sequence_length_report(spark, data):
    expected = []
    for (split, lengths), max_length in itertools.product(
        piece_lengths(data).items(), (64, 128, 256, 512)
    ):
        retained_tokens = sum(min(n, max_length - 2) for n in lengths)
        n_truncated = sum(n > max_length - 2 for n in lengths)
        padding = len(lengths) * (max_length - 2) - retained_tokens
        expected.append(
            (
                split,
                max_length,
                len(lengths),
                n_truncated,
                retained_tokens,
                sum(lengths) - retained_tokens,
                padding,
            )
        )
    assert_rows(masked_inputs.sequence_length_report(spark, data), expected)


def test_length_quantiles(spark, data):
    lengths = piece_lengths(data)
    rows = collect_rows(masked_inputs.approx_length_quantiles(spark, data))
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(lengths, (50, 75, 90, 95, 99))
    )
    for split, pct, n_reviews, n_tokens in rows:
        assert n_reviews == len(lengths[split])
        ranks = [
            rank
            for rank, length in enumerate(lengths[split], start=1)
            if length == n_tokens
        ]
        assert (
            min(abs(rank - n_reviews * pct / 100) for rank in ranks)
            <= 0.001 * n_reviews + 1
        )


@pytest.mark.parametrize("length", [512, 9])
def test_classifier_features(spark, data, tmp_path, length):
    vocabulary = dict(read_table_rows(data, "wordpiece_vocab"))
    features = {}
    for r, ids in with_piece_ids(data):
        input_ids = [vocabulary["[CLS]"], *ids[: length - 2], vocabulary["[SEP]"]]
        label = -1.0 if r.split == "test" else float(r.sentiment)
        features[r[:2]] = (
            padded(input_ids, length),
            padded([1] * len(input_ids), length),
            [0] * length,
            label,
        )
    result_df = masked_inputs.build_classifier_features(
        spark, data, str(tmp_path), length
    )
    assert_rows(
        result_df,
        [(r.split, r.review_id, r.fold, *features[r[:2]]) for r in plain.reviews(data)],
    )

    stored_df = Output(spark, f"{tmp_path}/features").read()
    for split in ("train", "val", "test"):
        expected = [
            (position, r.review_id, *features[r[:2]])
            for position, r in enumerate(plain.reviews_in_split(data, 1, split))
        ]
        assert_rows(
            with_position_in_split(
                filter_fold_split(stored_df, 1, split).drop("split", "fold")
            ),
            expected,
        )


@pytest.mark.parametrize("length", [512, 8])
def test_pair_classifier_features(spark, data, tmp_path, length):
    vocabulary = dict(read_table_rows(data, "wordpiece_vocab"))
    expected = []
    for pair_id, split, text_a, text_b, label in read_table_rows(data, "review_pairs"):
        ids_a, ids_b = (
            plain.piece_ids(plain.clean(text), vocabulary) for text in (text_a, text_b)
        )
        n_ids = len(ids_a) + len(ids_b)
        while len(ids_a) + len(ids_b) > length - (3 if plain.clean(text_b) else 2):
            (ids_a if len(ids_a) > len(ids_b) else ids_b).pop()
        segment_a, segment_b = [
            vocabulary["[CLS]"],
            *ids_a,
            vocabulary["[SEP]"],
        ], ids_b and [*ids_b, vocabulary["[SEP]"]]
        arrays = [
            padded(values, length)
            for values in (
                segment_a + segment_b,
                [1] * len(segment_a + segment_b),
                [0] * len(segment_a) + [1] * len(segment_b),
            )
        ]
        label_id = -1.0 if label is None or split == "test" else float(label)
        expected.append(
            (
                pair_id,
                split,
                len(ids_a),
                len(ids_b),
                n_ids - len(ids_a + ids_b),
                *arrays,
                label_id,
            )
        )
    assert_rows(
        masked_inputs.build_pair_classifier_features(
            spark, data, str(tmp_path), length
        ),
        expected,
    )

    part_files = sorted(tmp_path.glob("pair_features/*/split=train/part-*"))
    stored_order = [
        i
        for path in part_files
        for i in orc.read_table(path, ["pair_id"])["pair_id"].to_pylist()
    ]
    assert stored_order == sorted(row[0] for row in expected if row[1] == "train")


SYMBOLS = st.text("ab", min_size=1, max_size=3)


@given(
    st.text("ab", min_size=1, max_size=30),
    st.lists(st.tuples(SYMBOLS, SYMBOLS | SYMBOLS.map("{}</w>".format))),
)
def test_bpe_merges_match_reference_for_any_rule_order(word, rules):
    ranks = {pair: rank for rank, pair in enumerate(rules)}
    assert merged_symbols(word, ranks) == plain.symbols(word, ranks)


def test_symbol_pair_counts(spark, data):
    word_counts_by_pair = collections.defaultdict(list)
    for word, count in plain.count_words(plain.reviews(data)).items():
        for pair in set(itertools.pairwise(plain.symbols(word, {}))):
            word_counts_by_pair[pair].append(count)
    expected = [
        (*pair, len(counts), sum(counts), plain.merge_ranks(data).get(pair))
        for pair, counts in word_counts_by_pair.items()
    ]
    assert_rows(causal_inputs.symbol_pair_counts(spark, data), expected)


def test_bpe_segmentation(spark, data):
    symbol_to_id = dict(read_table_rows(data, "bpe_vocab"))
    expected = []
    for word, count in plain.count_words(plain.reviews(data)).items():
        symbols = plain.symbols(word, plain.merge_ranks(data))
        expected.append(
            (word, count, symbols, [symbol_to_id.get(symbol, 0) for symbol in symbols])
        )
    assert_rows(causal_inputs.bpe_segment_words(spark, data), expected)


def expected_encoded_rows(folder):
    return [
        (r.split, r.review_id, r.fold, r.sentiment, ids, len(ids))
        for r, ids in plain.encoded(folder)
    ]


def test_bpe_encoding(spark, data):
    assert_rows(
        causal_inputs.encode_reviews_cached(spark, data), expected_encoded_rows(data)
    )


def test_cache_is_reused_unless_incomplete_or_stale(spark, odd, tmp_path):
    data_dir = str(shutil.copytree(odd, tmp_path / "data"))
    output_dir = str(tmp_path / "out")
    cache = Output(spark, output_dir) / "encoded"
    for _ in range(2):
        assert_rows(
            causal_inputs.encode_reviews_cached(spark, data_dir, output_dir),
            expected_encoded_rows(odd),
        )
    uncached_rows = collect_rows(causal_inputs.build_causal_inputs(spark, data_dir))
    assert_rows(
        causal_inputs.build_causal_inputs(spark, data_dir, output_dir), uncached_rows
    )
    assert [Path(version).name for version in cache.versions()] == ["v000001"]

    Path(cache.latest(), DONE_MARKER).unlink()
    assert_rows(
        causal_inputs.encode_reviews_cached(spark, data_dir, output_dir),
        expected_encoded_rows(odd),
    )
    assert Path(cache.latest()).name == "v000002"

    write_tables(data_dir, test_reviews=[])
    assert (
        causal_inputs.encode_reviews_cached(spark, data_dir, output_dir)
        .filter("split = 'test'")
        .isEmpty()
    )


def test_cache_returns_splits_in_row_order(spark, odd):
    cache = causal_inputs.EncodedReviews.open(spark, odd, None)
    for split in ("train", "val", "test"):
        expected = list(
            enumerate(
                review.review_id for review in plain.reviews_in_split(odd, 2, split)
            )
        )
        assert [row[:2] for row in collect_rows(cache.in_order(2, split))] == expected


def test_bpe_decoding(spark, data):
    id_to_text = {
        token_id: symbol.replace("</w>", " ")
        for symbol, token_id in read_table_rows(data, "bpe_vocab")
    }
    expected = []
    for r, ids in plain.encoded(data):
        decoded = "".join(id_to_text[token_id] for token_id in ids).removesuffix(" ")
        assert 0 in ids or decoded == " ".join(
            plain.words(plain.standardize(plain.repair(r.text)))
        )
        expected.append((r.split, r.review_id, decoded, ids.count(0)))
    assert_rows(causal_inputs.decode_bpe_ids(spark, data), expected)


@pytest.mark.parametrize("length", [512, 2])
def test_causal_inputs_and_targets(spark, data, length):
    vocab_size = len(read_table_rows(data, "bpe_vocab"))
    inputs = []
    targets = []
    for r, ids in plain.encoded(data):
        input_ids = [vocab_size, *ids[: length - 2], vocab_size + 1]
        padded_ids = padded(input_ids, length)
        mask = padded([1.0] * len(input_ids), length, 0.0)
        position_ids = list(range(vocab_size + 2, vocab_size + 2 + length))
        inputs.append(
            (r.split, r.review_id, r.fold, r.sentiment, padded_ids, position_ids, mask)
        )
        if r.split == "train":
            targets.append((r.review_id, padded_ids[1:], mask[1:], len(input_ids) - 1))
    assert_rows(causal_inputs.build_causal_inputs(spark, data, length=length), inputs)
    assert_rows(causal_inputs.next_token_targets(spark, data, length=length), targets)


def word_ids(folder, fold, review):
    return [plain.vocabulary(folder, fold).get(token, 0) for token in review.tokens]


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONFIG], ids=["broadcast", "shuffled"]
)
def test_recurrent_classifier_inputs(spark, data, tmp_path, settings):
    expected = [
        (
            fold,
            split,
            position,
            r.review_id,
            r.sentiment,
            word_ids(data, fold, r),
            word_ids(data, fold, r).count(0),
        )
        for fold, split in itertools.product(FOLDS, ("train", "val", "test"))
        for position, r in enumerate(plain.reviews_in_split(data, fold, split))
    ]
    with configured(spark, settings):
        result_df = recurrent_inputs.build_recurrent_classifier_inputs(
            spark, data, str(tmp_path)
        )
        assert_rows(result_df, [row[:2] + row[3:] for row in expected])
    assert_rows(
        with_position_in_split(
            Output(spark, f"{tmp_path}/sets").read(), "fold", "split"
        ),
        expected,
    )


@pytest.mark.parametrize("length, lanes", [(70, 128), (3, 4)])
def test_recurrent_lm_blocks(spark, data, length, lanes):
    expected = []
    for fold, split in itertools.product(FOLDS, ("train", "val")):
        token_stream = [
            word_id
            for r in plain.reviews_in_split(data, fold, split)
            for word_id in word_ids(data, fold, r)
        ]
        inputs, targets = token_stream[:-1], token_stream[1:]
        offsets = range(0, len(inputs), length)
        blocks_per_lane = -(-len(offsets) // lanes)
        expected += [
            (
                fold,
                split,
                block,
                *divmod(block, blocks_per_lane),
                inputs[offset : offset + length],
                targets[offset : offset + length],
            )
            for block, offset in enumerate(offsets)
        ]
    assert_rows(
        recurrent_inputs.build_recurrent_lm_blocks(spark, data, None, length, lanes),
        expected,
    )


def test_classifier_reuses_language_model_vocabulary(spark, odd, tmp_path):
    recurrent_inputs.build_recurrent_lm_blocks(spark, odd, str(tmp_path))
    result_df = recurrent_inputs.build_recurrent_classifier_inputs(
        spark, odd, str(tmp_path)
    )
    assert len(Output(spark, f"{tmp_path}/vocabulary").versions()) == 1
    assert_rows(
        result_df,
        collect_rows(recurrent_inputs.build_recurrent_classifier_inputs(spark, odd)),
    )

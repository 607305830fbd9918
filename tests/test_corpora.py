"""Tests for corpus files and the training samples generated from them."""

import collections
import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from sentifold.functions.sequences import truncated_pair_lengths
from sentifold.operators import corpus, features
from sentifold.plans import corpora, corpora_sql, inputs
from sentifold.runtime import configured
from sentifold.settings import FOLDS
from sentifold.sources.outputs import Output
from tests import plain
from tests.helpers import (
    CLUSTER_LIKE_CONFIG,
    assert_rows,
    read_part_files,
    collect_rows,
    run_sql,
    read_table_rows,
    to_tuples,
    within_five_sigma,
    write_tables,
)
from tests.plain import padded


def read_sentences(folder):
    return {
        row[:2]: row for row in to_tuples(run_sql(folder, corpora_sql.READ_LM_CORPUS))
    }


def read_sentence_token_ids(folder):
    vocabulary = dict(read_table_rows(folder, "wordpiece_vocab"))
    return vocabulary, {
        key: plain.piece_ids(row[4], vocabulary)
        for key, row in read_sentences(folder).items()
    }


def truncate_token_pair(len_a, len_b, max_tokens):
    while len_a + len_b > max_tokens:
        len_a, len_b = (len_a - 1, len_b) if len_a > len_b else (len_a, len_b - 1)
    return len_a, len_b


def pair_arrays(ids_a, ids_b, vocabulary, length):
    len_a, len_b = truncate_token_pair(len(ids_a), len(ids_b), length - 3)
    ids = [
        vocabulary["[CLS]"],
        *ids_a[:len_a],
        vocabulary["[SEP]"],
        *ids_b[:len_b],
        vocabulary["[SEP]"],
    ]
    arrays = (
        padded(ids, length),
        padded([1] * len(ids), length),
        padded([0] * (len_a + 2) + [1] * (len_b + 1), length),
    )
    return len_a, len_b, len(ids_a) + len(ids_b) - len_a - len_b, *arrays


def test_build_lm_corpus_writes_training_documents_per_fold(spark, data, tmp_path):
    with configured(spark, CLUSTER_LIKE_CONFIG):
        result = collect_rows(corpora.build_lm_corpus(spark, data, str(tmp_path)))
    expected = []
    for fold in FOLDS:
        documents = [
            (r.review_id, s)
            for r in plain.reviews_in_split(data, fold, "train")
            if (s := plain.split_sentences(r.text))
        ]
        expected += [
            (fold, i, doc_no, len(s), "\n".join(s))
            for doc_no, (i, s) in enumerate(documents)
        ]
        written_text = "".join(
            read_part_files(
                f"{Output(spark, f'{tmp_path}/corpus').latest()}/fold={fold}"
            )
        )
        assert written_text == "\n".join(
            "\n".join(sentences) + "\n" for _, sentences in documents
        )
    assert_rows(result, expected)


def test_part_files_are_read_as_one_file_per_fold(spark, odd, tmp_path):
    corpus_path, results = f"{tmp_path}/corpus", []
    for n_partitions in (1, 6):
        with configured(
            spark,
            CLUSTER_LIKE_CONFIG | {"spark.sql.shuffle.partitions": str(n_partitions)},
        ):
            documents = collect_rows(corpora.build_lm_corpus(spark, odd, str(tmp_path)))
        results.append(
            [
                collect_rows(job(spark, odd, files=corpus_path))
                for job in (corpora.lm_corpus_stats, corpora.next_sentence_samples)
            ]
        )
    for single_part_rows, multi_part_rows in zip(*results):
        assert_rows(multi_part_rows, single_part_rows)

    expected = [
        (f"fold={row[0]}", row[2], *line)
        for row in documents
        for line in enumerate(row[4].split("\n"))
    ]
    columns = ["file_name", "doc_no", "sentence_no", "sentence"]
    assert_rows(
        corpora.read_lm_corpus(spark, odd, corpus_path).select(columns), expected
    )
    partition_path = Output(spark, corpus_path).partition_folder(fold=2)
    assert len(read_part_files(partition_path)) > 3
    assert_rows(
        corpora.read_lm_corpus(spark, odd, partition_path).select(columns),
        [row for row in expected if row[0] == "fold=2"],
    )


def test_file_source_matches_table_source(spark, odd, tmp_path):
    lines = []
    for file_name, rows in itertools.groupby(
        sorted(read_table_rows(odd, "corpus_lines")), lambda row: row[0]
    ):
        texts = [row[2] for row in rows]
        path = tmp_path / "the files" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(text + "\n" for text in texts).encode())
        lines += [(file_name, line_no, text) for line_no, text in enumerate(texts)]
    table_dir = write_tables(
        tmp_path / "table",
        corpus_lines=lines,
        wordpiece_vocab=read_table_rows(odd, "wordpiece_vocab"),
    )
    for job in (
        corpora.read_lm_corpus,
        corpora.lm_corpus_stats,
        corpora.build_masked_lm_samples,
    ):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            actual_df = job(spark, odd, files=str(tmp_path / "the files"))
        assert_rows(actual_df, collect_rows(job(spark, table_dir)))


def test_next_sentence_sampling(spark, data):
    sentences = read_sentences(data)
    doc_lengths = collections.defaultdict(collections.Counter)
    for file_name, _, doc_no, *_ in sentences.values():
        doc_lengths[file_name][doc_no] += 1
    pairs = {
        row[:2]: row for row in to_tuples(run_sql(data, corpora_sql.SENTENCE_PAIRS))
    }
    samples = collect_rows(corpora.next_sentence_samples(spark, data))
    assert sorted(row[:2] for row in samples) == sorted(pairs)

    n_single_sentence, single_sentence_probs = 0, []
    for (
        file_name,
        line_no,
        doc_no,
        sentence_a,
        second_line_no,
        sentence_b,
        is_next,
    ) in samples:
        assert (doc_no, sentence_a) == (
            pairs[file_name, line_no][2],
            pairs[file_name, line_no][4],
        )
        _, _, second_doc_no, _, text, _ = sentences[file_name, second_line_no]
        assert sentence_b == text
        assert (
            second_doc_no != doc_no
            if is_next
            else second_line_no == pairs[file_name, line_no][3]
        )
        other_lengths = [
            length
            for other_doc_no, length in doc_lengths[file_name].items()
            if other_doc_no != doc_no
        ]
        single_sentence_probs += (
            [0.5 * other_lengths.count(1) / len(other_lengths)] if other_lengths else []
        )
        n_single_sentence += is_next and doc_lengths[file_name][second_doc_no] == 1
    assert within_five_sigma(
        sum(row[-1] for row in samples), [0.5] * len(single_sentence_probs)
    )
    assert within_five_sigma(n_single_sentence, single_sentence_probs)


def test_negative_samples_are_uniform_within_a_document(spark, tmp_path):
    lines = ["long"] * 6001 + ["", "a", "b", "c"]
    folder = write_tables(
        tmp_path,
        corpus_lines=[("f", line_no, line) for line_no, line in enumerate(lines)],
    )
    negative_counts = collections.Counter(
        row[5]
        for row in collect_rows(corpora.next_sentence_samples(spark, folder))
        if row[6]
    )
    assert all(
        within_five_sigma(negative_counts[sentence], [1 / 6] * 6000)
        for sentence in "abc"
    )


@pytest.mark.parametrize(
    "job",
    [
        corpora.next_sentence_samples,
        corpora.mask_tokens,
        corpora.build_masked_lm_samples,
    ],
)
def test_sampling_depends_only_on_seed_and_epoch(spark, odd, monkeypatch, job):
    baseline = sorted(collect_rows(job(spark, odd)))
    assert sorted(collect_rows(job(spark, odd, epoch=1))) != baseline
    assert sorted(collect_rows(job(spark, odd, seed=1))) != baseline
    monkeypatch.setattr(corpus, "DRAWS_PER_COPY", 3)
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert sorted(collect_rows(job(spark, odd))) == baseline


def assert_masking_rates(candidates, vocabulary):
    """Check masking rates, given an (original ID, input ID, label) tuple for every maskable token."""
    assert all(
        label == original_id or (label == -1 and input_id == original_id)
        for original_id, input_id, label in candidates
    )
    selected = [
        (original_id, input_id)
        for original_id, input_id, label in candidates
        if label != -1
    ]
    random_match_prob = 0.1 / len(vocabulary)
    assert within_five_sigma(len(selected), [0.15] * len(candidates))
    assert within_five_sigma(
        sum(input_id == vocabulary["[MASK]"] for _, input_id in selected),
        [0.8 + random_match_prob] * len(selected),
    )
    assert within_five_sigma(
        sum(input_id == original_id for original_id, input_id in selected),
        [0.1 + random_match_prob] * len(selected),
    )
    assert all(0 <= input_id < len(vocabulary) for _, input_id in selected)


def test_masking(spark, data):
    vocabulary, ids = read_sentence_token_ids(data)
    rows = collect_rows(corpora.mask_tokens(spark, data))
    assert len(rows) == len(ids) and {row[:2]: row[2] for row in rows} == ids
    assert_masking_rates(
        [token for row in rows for token in zip(*row[2:], strict=True)], vocabulary
    )


def test_truncated_pair_lengths_match_iterative_truncation(spark):
    grid_df = spark.range(144).selectExpr("int(id div 12) as a", "int(id % 12) as b")
    length_cols = [
        array(*truncated_pair_lengths(F.col("a"), F.col("b"), max_tokens))
        for max_tokens in range(14)
    ]
    for len_a, len_b, *actual in collect_rows(
        grid_df.select(
            "a", "b", *[col.alias(f"k{n}") for n, col in enumerate(length_cols)]
        )
    ):
        assert actual == [
            list(truncate_token_pair(len_a, len_b, max_tokens))
            for max_tokens in range(14)
        ]


def test_sentence_pair_features(spark, data):
    vocabulary, ids = read_sentence_token_ids(data)
    expected = [
        (
            file_name,
            line_no,
            *pair_arrays(
                ids[file_name, line_no], ids[file_name, second_line_no], vocabulary, 128
            ),
        )
        for file_name, line_no, _, second_line_no, *_ in to_tuples(
            run_sql(data, corpora_sql.SENTENCE_PAIRS)
        )
    ]
    assert_rows(corpora.sentence_pair_features(spark, data), expected)


@pytest.mark.parametrize("length", [128, 12])
def test_masked_lm_samples_match_sampled_sentence_pairs(spark, data, length):
    vocabulary, ids = read_sentence_token_ids(data)
    samples = collect_rows(corpora.build_masked_lm_samples(spark, data, length=length))
    pairs_df = corpora.next_sentence_samples(spark, data).select(
        "file_name", "line_no", "second_line_no", "is_next"
    )
    assert_rows(pairs_df, [row[:4] for row in samples])
    candidates = []
    for (
        file_name,
        line_no,
        second_line_no,
        _,
        input_ids,
        input_mask,
        segment_ids,
        labels,
    ) in samples:
        len_a, len_b, _, original_ids, *expected_arrays = pair_arrays(
            ids[file_name, line_no], ids[file_name, second_line_no], vocabulary, length
        )
        assert [input_mask, segment_ids] == expected_arrays
        for position, token in enumerate(
            zip(original_ids, input_ids, labels, strict=True)
        ):
            if position in (0, len_a + 1) or position >= len_a + len_b + 2:
                assert token == (original_ids[position], original_ids[position], -1)
            else:
                candidates.append(token)
    assert_masking_rates(candidates, vocabulary)


def test_rerun_fully_overwrites_only_the_target_epoch(spark, odd, tmp_path):
    output_dir = str(tmp_path / "out")
    lines = read_table_rows(odd, "corpus_lines")
    file_names = [
        row[0]
        for row in collect_rows(
            corpora.build_masked_lm_samples(spark, odd, output_dir).select("file_name")
        )
    ]
    corpora.build_masked_lm_samples(spark, odd, output_dir, epoch=1)
    remaining_lines = [line for line in lines if line[0] != file_names[0]]
    subset_dir = write_tables(
        tmp_path,
        corpus_lines=remaining_lines,
        wordpiece_vocab=read_table_rows(odd, "wordpiece_vocab"),
    )
    corpora.build_masked_lm_samples(spark, subset_dir, output_dir)

    stored_df = Output(spark, f"{output_dir}/samples").read()
    n_removed = file_names.count(file_names[0])
    assert_rows(
        stored_df.groupBy("epoch").count(),
        [(0, len(file_names) - n_removed), (1, len(file_names))],
    )
    assert_rows(
        corpus.filter_samples_by_file(stored_df, file_names[0])
        .groupBy("epoch")
        .count(),
        [(1, n_removed)],
    )


def test_fold_samples_match_sentences_from_training_split(spark, data, tmp_path):
    vocabulary = dict(read_table_rows(data, "wordpiece_vocab"))
    output = Output(spark, str(tmp_path))
    train = [review for review in plain.reviews(data) if review.split == "train"]
    ids = {
        r.review_id: [
            plain.piece_ids(sentence, vocabulary)
            for sentence in plain.split_sentences(r.text)
        ]
        for r in train
    }
    review_ids_by_fold = {
        fold: [r.review_id for r in train if r.fold != fold and ids[r.review_id]]
        for fold in FOLDS
    }
    doc_nos = {
        (fold, i): doc_no
        for fold, review_ids in review_ids_by_fold.items()
        for doc_no, i in enumerate(review_ids)
    }

    samples = collect_rows(
        corpora.build_fold_lm_samples(spark, data, output.folder, length=40)
    )
    expected_keys = [
        (*key, sentence_no, doc_no)
        for key, doc_no in doc_nos.items()
        for sentence_no in range(len(ids[key[1]]) - 1)
    ]
    assert_rows([row[:4] for row in samples], expected_keys)
    assert within_five_sigma(
        sum(row[6] for row in samples),
        [0.5 * (len(review_ids_by_fold[row[0]]) > 1) for row in samples],
    )
    candidates = []
    for (
        fold,
        review_id,
        sentence_no,
        _,
        second_id,
        second_sentence_no,
        is_next,
        input_ids,
        segment_ids,
        labels,
    ) in samples:
        assert (fold, second_id) in doc_nos
        assert (
            second_id != review_id
            if is_next
            else (second_id, second_sentence_no) == (review_id, sentence_no + 1)
        )
        len_a, len_b, _, original_ids, _, expected_segments = pair_arrays(
            ids[review_id][sentence_no],
            ids[second_id][second_sentence_no],
            vocabulary,
            40,
        )
        assert (
            segment_ids == expected_segments[: len_a + len_b + 3]
            and labels[0] == labels[len_a + 1] == labels[-1] == -1
        )
        tokens = list(
            zip(original_ids[: len_a + len_b + 3], input_ids, labels, strict=True)
        )
        candidates += tokens[1 : len_a + 1] + tokens[len_a + 2 : -1]
    assert_masking_rates(candidates, vocabulary)

    assert (output / "fold_samples").read().filter(
        "size(input_mask) = 40"
    ).count() == len(samples)
    sizes = {
        fold: (len(review_ids), sum(len(ids[i]) for i in review_ids))
        for fold, review_ids in review_ids_by_fold.items()
        if review_ids
    }
    assert_rows(
        (output / "reports/fold_corpora").read(),
        [(fold, d, s, s - d) for fold, (d, s) in sizes.items()],
    )


def test_fold_samples_are_partition_independent_and_drop_deleted_reviews(
    spark, odd, tmp_path
):
    output_dir = str(tmp_path / "out")
    subset_rows = [
        (-1, -(2**63), 0, "\ufeff"),
        *read_table_rows(odd, "train_reviews")[-20:],
    ]
    subset_dir = write_tables(
        tmp_path,
        train_reviews=subset_rows,
        wordpiece_vocab=read_table_rows(odd, "wordpiece_vocab"),
    )
    corpora.build_fold_lm_samples(spark, odd, output_dir, epoch=1)
    samples = collect_rows(corpora.build_fold_lm_samples(spark, subset_dir, output_dir))
    with configured(spark, CLUSTER_LIKE_CONFIG):
        assert_rows(
            corpora.build_fold_lm_samples(spark, subset_dir, output_dir), samples
        )
    counts_df = (
        Output(spark, f"{output_dir}/fold_samples").read().groupBy("review_id").count()
    )
    expected_counts = [
        (row[0], 4 * (len(plain.split_sentences(plain.clean(row[3]))) - 1))
        for row in subset_rows
    ]
    assert_rows(counts_df, [row for row in expected_counts if row[1] > 0])


def test_mask_pairs_raises_on_empty_sentence(spark, odd):
    schema = "file_name string, line_no long, second_line_no long, is_next int"
    schema += ", sentence_a array<int>, sentence_b array<int>"
    pairs_df = spark.createDataFrame([("f", 1, 2, 0, [5], None)], schema)
    with pytest.raises(PySparkException, match="sentence_b is empty"):
        features.mask_pairs(
            pairs_df, inputs.load_wordpiece_tokenizer(spark, odd), 16, 0, 0
        ).collect()

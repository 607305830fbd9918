"""Tests comparing the Katz backoff model with a recursive reference implementation."""

import functools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentifold.llm import jobs, katz, parcels, word_codes
from sentifold.llm.katz import KatzModel, good_turing_discounts
from sentifold.runtime import configured
from sentifold.sources.outputs import Output
from tests.helpers import CLUSTER_LIKE_CONFIG, assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    lower_case_words,
    generate_text,
    read_table_rows,
)

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.followers = defaultdict(dict)
        counts_of_counts = np.zeros((order + 1, 8), int)
        for ngram, count in self.counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), min(count, 7)] += 1
        self.discounts = list(map(good_turing_discounts, counts_of_counts))
        self.totals = Counter(
            {
                context: sum(counts.values())
                for context, counts in self.followers.items()
            }
        )
        self.backoff = functools.cache(self.backoff)

    def grams(self, text):
        tokens = (START, *lower_case_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        if count := self.counts[ngram]:
            return (count - self.discounts[len(ngram)][min(count, 6)]) / self.totals[
                ngram[:-1]
            ]
        return self.backoff(ngram[:-1]) * (self.chance(ngram[1:]) if ngram[1:] else 1)

    def backoff(self, context):
        seen_ngrams = [(*context, word) for word in self.followers[context]]
        lower_order_mass = (
            math.fsum(self.chance(ngram[1:]) for ngram in seen_ngrams) if context else 0
        )
        return (1 - math.fsum(map(self.chance, seen_ngrams))) / (1 - lower_order_mass)

    def scores(self, text):
        ngrams = self.grams(text)
        n_tokens = self.totals[()]
        unigram_counts = [self.counts[ngram[-1:]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + len(self.followers[()]) + 1))
            for count in unigram_counts
        )
        return (
            len(ngrams),
            sum(map(bool, unigram_counts)),
            base_score,
            float(sum(math.log10(self.chance(ngram)) for ngram in ngrams)),
        )


def test_score_documents_matches_reference(spark, corpus):
    docs = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text")
    ]
    reference = ReferenceKatz([text for _, held_out, text in docs if not held_out], 2)
    scores_df = jobs.score_documents(spark, corpus)
    assert_rows(
        scores_df.select(
            "doc_id",
            "held_out",
            "train_tokens",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
        ),
        [
            (doc_id, held_out, reference.totals[()], *reference.scores(text))
            for doc_id, held_out, text in docs
        ],
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_reloaded_model_matches_reference_with_many_shards_and_multistage_shuffle(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(katz, "BATCH_BYTES", 500)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(word_codes, "MAX_SHORT_CODES", 5)
    rows = [
        (seed, generate_text(seed, seed % 40, 12 + seed // 4)) for seed in range(400)
    ]
    reference = ReferenceKatz([text for _, text in rows[:60]], order)
    output = Output(spark, str(tmp_path))
    with configured(spark, CLUSTER_LIKE_CONFIG):
        KatzModel.fit(documents(spark, rows[:60]), output, order)
        assert_rows(
            KatzModel.load(output).score(documents(spark, rows)),
            [(doc_id, *reference.scores(text)) for doc_id, text in rows],
        )


def test_probabilities_sum_to_one_for_any_context():
    reference = ReferenceKatz(
        [generate_text(seed, 60, 40) for seed in range(40)] + ["always the same"] * 9, 3
    )
    vocabulary = [*reference.followers[()], UNKNOWN]
    for context in [
        *list(reference.followers)[:200],
        ("always", "the"),
        (UNKNOWN, "always"),
        (UNKNOWN, UNKNOWN),
    ]:
        probabilities = [reference.chance((*context, word)) for word in vocabulary]
        assert min(probabilities) > 0 and math.fsum(probabilities) == pytest.approx(
            1, abs=1e-12
        )


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = np.array([0, 10_000, 3000, 1400, 800, 520, 360, 0])
    discounts = good_turing_discounts(counts_of_counts)
    assert discounts[:6] @ counts_of_counts[:6] == pytest.approx(10_000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.216) / (1 - 0.216))
    assert (
        good_turing_discounts(np.array([0, 0, 5, 0, 0, 0, 0, 0]))[2]
        == katz.FALLBACK_DISCOUNT
    )


def test_handles_duplicates_nulls_and_column_conflicts(spark, unruly, tmp_path):
    rows = collect_rows(unruly.select("doc_id", "text"))
    reference = ReferenceKatz([text for _, text in rows], 2)
    model = KatzModel.fit(unruly, Output(spark, str(tmp_path)))
    assert_rows(
        model.score(unruly),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )

"""Encode texts as integer sequences for n-gram models: a start token, one code per word, and an end token.

A word's code is its hash, unless the codebook assigns it a short code. Short codes make shuffles and tables three
times smaller. Counts do not depend on which words have one, so the codebook is built from a sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from sentifold.functions.draws import random_uniform
from sentifold.llm import arrays
from sentifold.llm.texts import Texts, iter_text_batches

NO_WORD, START, END, FIRST_SHORT_CODE = range(4)
MAX_SHORT_CODES = 1_000_000
CODEBOOK_SAMPLE_BYTES = 64 * 2**20
BATCH_BYTES = 6 * 2**20

_FIRST_HASHED_CODE = 2**63

# Sorted word hashes and their corresponding short codes.
Codebook = tuple[np.ndarray, np.ndarray]


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of the lowercased words, the inverse indices, and per-text offsets."""
    lowercased = texts.lowered()
    words = lowercased.words()
    hashes = lowercased.hashes(words)
    first_indices, inverse = arrays.distinct(hashes)
    return hashes[first_indices], inverse, words.offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_batches(batches, BATCH_BYTES):
        hashes, inverse, _ = _hash_words(texts)
        yield pa.record_batch(
            {"word_hash": hashes.view(np.int64), "n": np.bincount(inverse)}
        )


def frequent_words(docs: DataFrame, total_bytes: int) -> DataFrame:
    """Return (word_hash, n) for the most frequent words in a sample of (doc_id, text), which get short codes.

    ``total_bytes`` is the size of the full corpus.
    """
    sample = docs.filter(
        random_uniform("doc_id") * total_bytes < CODEBOOK_SAMPLE_BYTES
    ).select("text")
    counts = (
        sample.mapInArrow(_count_words, "word_hash long, n long")
        .groupBy("word_hash")
        .agg(F.sum("n").alias("n"))
    )
    return counts.orderBy(desc("n"), "word_hash").limit(MAX_SHORT_CODES)


def build_codebook(words: DataFrame) -> Codebook:
    """Assign short codes to the output of :func:`frequent_words` in descending order of frequency."""
    ranked = words.toArrow().sort_by([("n", "descending"), ("word_hash", "ascending")])
    hashes = ranked["word_hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], (order + FIRST_SHORT_CODE).astype(np.uint32)


@dataclass(frozen=True)
class Tokens:
    """The concatenated token codes of a batch of texts."""

    codes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, codebook: Codebook) -> "Tokens":
        """Encode full texts after lowercasing ASCII letters."""
        hashes, inverse, offsets = _hash_words(texts)
        short_codes = arrays.take_or_zero(
            codebook[1], arrays.find_sorted_indices(codebook[0], hashes)
        )
        codes = np.where(short_codes, short_codes, hashes | _FIRST_HASHED_CODE)[inverse]
        return cls(
            np.insert(
                codes,
                np.repeat(offsets, 2)[1:-1],
                np.tile([START, END], len(offsets) - 1),
            )
        )

    @property
    def offsets(self) -> np.ndarray:
        """The position of each text's start token, followed by the total length."""
        return np.append(np.flatnonzero(self.codes == START), len(self.codes))

    def grams(self, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the distinct n-grams up to ``order`` and, per length, the index of the n-gram ending at each token.

        Each n-gram is stored as a column in reverse order, padded with :data:`NO_WORD`. The index is -1 where
        there are too few preceding tokens in the text.
        """
        ngrams_by_length, indices_by_length = [], []
        for length in range(1, order + 1):
            if length == 1:
                words, word_indices = self._vocabulary()
                ngrams, inverse = _deduplicate_ngrams([words], order)
                indices, ends = inverse.astype(np.int32).take(
                    word_indices
                ), np.flatnonzero(self.codes != START)
            else:
                columns = [self.codes.take(ends - lag) for lag in range(length)]
                ngrams, inverse = _deduplicate_ngrams(columns, order)
                indices = np.full(len(self.codes), -1, np.int32)
                indices[ends] = inverse + sum(
                    lower_order.shape[1] for lower_order in ngrams_by_length
                )
                ends = ends[columns[-1] != START]
            ngrams_by_length.append(ngrams)
            indices_by_length.append(indices)
        return np.hstack(ngrams_by_length), indices_by_length

    def _vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct codes and each token's index into them. Only the few hashed codes need sorting."""
        hashed_positions = np.flatnonzero(self.codes >= _FIRST_HASHED_CODE)
        hashed_codes, hashed_inverse = np.unique(
            self.codes[hashed_positions], return_inverse=True
        )
        slots = self.codes.astype(np.int64)
        n_short = slots.max(initial=0) + 1
        slots[hashed_positions] = n_short + hashed_inverse
        is_used = np.zeros(n_short + len(hashed_codes), bool)
        is_used[slots] = True
        short_codes = np.flatnonzero(is_used[:n_short]).view(np.uint64)
        return np.concatenate([short_codes, hashed_codes]), (
            np.cumsum(is_used) - 1
        ).take(slots)


def _deduplicate_ngrams(
    columns: list[np.ndarray], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of one length, padded to ``order`` and sorted by hash, and the inverse indices."""
    first_indices, inverse = arrays.distinct(
        arrays.hash_tuples([*columns, *[NO_WORD] * (order - len(columns))])
    )
    ngrams = np.full((order, len(first_indices)), NO_WORD, np.uint64)
    for position, codes in enumerate(columns):
        ngrams[position] = codes.take(first_indices)
    return ngrams, inverse

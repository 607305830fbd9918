"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest known context;
if it was never seen in that context, an escape is encoded and the model backs off to the next shorter one.
Escapes follow method C with exclusions, so the probabilities of all 256 bytes sum to one. The counts are not
updated during scoring, and the prediction is the language that encodes the whole text in the fewest bits.

An n-gram (*gram*) is a context plus the next byte, packed into an integer with the last byte least significant.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from sentifold.functions.draws import random_uniform
from sentifold.guards import collect_bounded
from sentifold.llm import arrays
from sentifold.llm.frames import rebalance_texts
from sentifold.llm.texts import Texts, iter_text_batches
from sentifold.runtime import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
MAX_ORDER = 6
N_BYTES = 256

# Pads the context before the start of a text; UTF-8 never uses this byte.
_START_PAD_BYTE = 0xFF


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & (N_BYTES**n_bytes - 1)


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram of ``order`` + 1 bytes that ends at each byte."""
    grams = texts.data.astype(np.int64)
    shifted_bytes = texts.data
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    for lag in range(1, order + 1):
        shifted_bytes = np.roll(shifted_bytes, 1)
        shifted_bytes[starts] = _START_PAD_BYTE
        grams |= shifted_bytes.astype(np.int64) << 8 * lag
    return grams


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        language_ids = np.repeat(
            batch["language_no"].to_numpy(), np.diff(texts.offsets)
        )
        grams = pa.table(
            {"language_no": language_ids, "gram": _extract_ngrams(texts, order)}
        )
        counts = grams.group_by(grams.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.to_batches()


@dataclass(frozen=True)
class Level:
    """N-gram statistics for one context length in a language's context tree."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: total count, number of distinct next bytes, and those bytes' count in the next shorter context.
    totals: np.ndarray

    @classmethod
    def of(
        cls, grams: np.ndarray, counts: np.ndarray, backoff_counts: np.ndarray
    ) -> "Level":
        """Build a level from ascending n-grams, their counts, and their counts with the first byte dropped."""
        offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(grams >> 8)), len(grams)
        )
        totals = [
            arrays.segment_sums(counts, offsets),
            np.diff(offsets),
            arrays.segment_sums(backoff_counts, offsets),
        ]
        return cls(grams, counts, grams[offsets[:-1]] >> 8, np.array(totals))

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Return the training count of each n-gram, or 0 if it is unknown."""
        return arrays.take_or_zero(
            self.counts, arrays.find_sorted_indices(self.grams, grams)
        )


@dataclass(frozen=True)
class ContextTree:
    """N-gram statistics for one language, ordered from the empty context to the longest."""

    levels: tuple[Level, ...]

    @classmethod
    def of(cls, gram_counts: pa.Table, order: int) -> "ContextTree":
        """Build a tree from (depth, gram, n) rows, where ``depth`` is the context length."""
        levels: list[Level] = []
        for depth in range(order + 1):
            rows = gram_counts.filter(pc.field("depth") == depth).sort_by("gram")
            grams = rows["gram"].to_numpy()
            counts = rows["n"].to_numpy()
            backoff_counts = (
                levels[-1].count(_last_bytes(grams, depth))
                if levels
                else np.ones_like(counts)
            )
            levels.append(Level.of(grams, counts, backoff_counts))
        return cls(tuple(levels))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], depth + 1)
            count = level.count(suffixes)
            total, n_distinct, backoff_total = arrays.take_or_zero(
                level.totals, arrays.find_sorted_indices(level.contexts, suffixes >> 8)
            )
            # Skip contexts that are unknown or whose bytes are all excluded, without an escape cost.
            has_symbols = total > excluded
            hit_or_escape_count = np.where(count, count, n_distinct)
            probs[pending[has_symbols]] *= (
                hit_or_escape_count[has_symbols]
                / (total - excluded + n_distinct)[has_symbols]
            )
            pending = pending[count == 0]
            excluded = backoff_total[count == 0]
        probs[pending] /= N_BYTES - excluded
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM classifier with one :class:`ContextTree` per language. ``languages`` is sorted by code point."""

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        docs_per_language: int = 50_000,
        max_grams: int = 2_000_000,
    ) -> "LanguageModel":
        """Train on (doc_id, text, lang) rows, with contexts of up to ``order`` bytes.

        Rows without a text or a language are ignored. A language with more than ``docs_per_language`` documents
        is downsampled to about that many whole documents. If the trees have more than ``max_grams`` nodes in
        total, the rarest n-grams are pruned, which bounds the size of the model held by each task.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        labelled = docs.select("doc_id", "text", "lang").filter(
            "lang is not null and text != ''"
        )
        language_counts = collect_bounded(
            labelled.groupBy("lang").count(), MAX_LANGUAGES, "the list of languages"
        )
        languages, doc_counts = language_counts.sort_by("lang").to_pydict().values()
        sample_rates = [
            (lang, index, docs_per_language / doc_counts[index])
            for index, lang in enumerate(languages)
        ]
        language_lookup = broadcast(
            create_local_dataframe(
                docs.sparkSession,
                sample_rates,
                "lang string, language_no int, share double",
            )
        )
        sample = (
            rebalance_texts(labelled)
            .join(language_lookup, "lang")
            .filter(random_uniform("doc_id") < col("share"))
        )

        partial_counts = sample.select("language_no", "text").mapInArrow(
            partial(_count_ngrams, order), "language_no int, gram long, count_all long"
        )
        gram_counts = (
            partial_counts.groupBy("language_no", "gram")
            .agg(F.sum("count_all").alias("n"))
            .withColumn("depth", explode(sequence(lit(0), lit(order))))
            .groupBy(
                "language_no",
                "depth",
                expr("gram % shiftleft(256L, 8 * depth)").alias("gram"),
            )
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "depth", "language_no", "gram")
            .limit(max_grams)
            .toArrow()
        )
        grams_by_language = (
            gram_counts.filter(pc.field("language_no") == index)
            for index in range(len(languages))
        )
        return cls(
            order,
            tuple(languages),
            tuple(ContextTree.of(grams, order) for grams in grams_by_language),
        )

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return bits per text (rows) and language (columns), scoring each distinct n-gram in the batch once."""
        encoded = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        return np.column_stack(
            [
                arrays.segment_sums(tree.bits(grams)[indices], texts.offsets)
                for tree in self.trees
            ]
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang``, ``score`` and ``bits_per_byte`` for the full, untruncated text.

        The score is the language's posterior probability under a uniform prior; ties go to the first language.
        Returns 'und' with score 0 if the text is null or has no letters, or if the model has no languages.
        """

        @arrow_udf("lang string, score double, bits_per_byte double")
        def predict_language(column: pa.Array) -> pa.Array:
            is_scorable = column.is_valid().to_numpy(zero_copy_only=False) & bool(
                self.languages
            )
            bits = np.zeros((len(column), 1))
            if is_scorable.any():
                text_batches = iter_text_batches([pa.record_batch({"text": column})])
                bits = np.vstack(
                    [self.code_lengths(texts) for _, texts in text_batches]
                )
            min_bits = bits.min(axis=1)
            n_bytes = np.diff(Texts.of(column).offsets)
            fields = {
                "lang": pa.array([UNDETERMINED, *self.languages]).take(
                    (bits.argmin(axis=1) + 1) * is_scorable
                ),
                "score": is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(n_bytes, 1), mask=~is_scorable
                ),
            }
            return pa.record_batch(fields).to_struct_array()

        return predict_language(when(has_letter(text), text))


def is_accepted(
    prediction: Column, min_score: float = 0.5, max_bits_per_byte: float = 8.0
) -> Column:
    """Check that a prediction scores above ``min_score`` and compresses the text below ``max_bits_per_byte``."""
    return (prediction["score"] > min_score) & (
        prediction["bits_per_byte"] < max_bits_per_byte
    )


def has_letter(text: Column) -> Column:
    """Check whether a text contains a Unicode letter."""
    return text.rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict (doc_id, lang_pred, score, bits_per_byte, accepted) from each row's text, without deduplicating."""
    predictions = rebalance_texts(docs.select("doc_id", "text")).select(
        "doc_id", model.predict(col("text")).alias("best")
    )
    return predictions.select(
        "doc_id",
        col("best.lang").alias("lang_pred"),
        "best.score",
        "best.bits_per_byte",
        is_accepted(col("best")).alias("accepted"),
    )


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows the model accepts, unchanged. A model with no languages rejects only texts without letters."""
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    return rebalance_texts(docs).filter(is_accepted(model.predict(col("text"))))

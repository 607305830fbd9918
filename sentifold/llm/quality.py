"""Filter documents by quality: two fixed thresholds, then outlier detection per language and source.

Typical values vary by language and source, so outlier detection sets no threshold on any individual statistic.
A document's statistics are transformed to be roughly normal, and it is rejected if the resulting feature vector is
too far from the robust centre of its cohort (see :mod:`~sentifold.llm.robust_covariance`).
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from sentifold.llm import arrays
from sentifold.llm.frames import deduplicate_by_key, rebalance_texts, materialize_table
from sentifold.llm.robust_covariance import RobustCovariance, chi_square_quantile
from sentifold.llm.texts import Spans, Texts, hash_ngrams, iter_text_batches

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_COHORT_SIZE = 50

SYMBOLS = "#*$%&|<>"
COUNTED_CHARACTERS = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_marks": "".join(char for char in string.punctuation if char not in SYMBOLS),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    *COUNTED_CHARACTERS,
)
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Feature expressions and their minimum standard deviations. The arcsine square root transform stabilizes the variance
# of proportions. Digits and repeated lines or phrases are bursty even in good prose, so they get a wider tolerance.
FEATURE_MIN_STDDEVS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_marks / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_echoes / n_words))": 0.1,
}


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.lines()
    is_duplicate = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    first_idx, _ = arrays.distinct(
        arrays.hash_tuples(
            [
                arrays.offsets_to_segment_ids(lines.offsets).view(np.uint64),
                texts.hashes(lines),
            ]
        )
    )
    is_duplicate[first_idx] = False
    return arrays.segment_sums(is_duplicate, lines.offsets)


def _count_repeated_words(hashes: np.ndarray, words: Spans) -> np.ndarray:
    ngram_hashes, is_complete = hash_ngrams(hashes, words.offsets, REPEAT_WINDOW)
    _, inverse = arrays.distinct(
        arrays.hash_tuples(
            [arrays.offsets_to_segment_ids(words.offsets).view(np.uint64), ngram_hashes]
        )
    )
    is_repeated = np.zeros(len(inverse), bool)
    starts = np.flatnonzero(is_complete & (np.bincount(inverse)[inverse] > 1))
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return arrays.segment_sums(is_repeated, words.offsets)


def _count_consecutive_repeats(hashes: np.ndarray, words: Spans) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    return arrays.segment_sums(
        ~arrays.run_start_mask(hashes) & (arrays.places(words.offsets) > 0),
        words.offsets,
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(COUNTED_CHARACTERS.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    for batch, texts in iter_text_batches(batches):
        words, byte_classes = texts.words(), class_lookup[texts.data]
        hashes = texts.hashes(words)
        is_continuation_byte = texts.data >> 6 == 0b10
        word_bytes = arrays.segment_sums(words.ends - words.starts, words.offsets)
        counts = [
            np.diff(words.offsets),
            word_bytes - arrays.segment_sums(is_continuation_byte, texts.offsets),
            arrays.segment_sums(texts.data == ord("\n"), texts.offsets) + 1,
            _count_duplicate_lines(texts, words),
            _count_repeated_words(hashes, words),
            _count_consecutive_repeats(hashes, words),
            *[
                arrays.segment_sums(byte_classes == i + 1, texts.offsets)
                for i in range(len(COUNTED_CHARACTERS))
            ],
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["cohorts"], *counts],
            ["doc_id", "cohorts", *STATISTICS],
        )


def _cohort_keys() -> Column:
    """Return a document's cohort keys, most specific first: language and source, language, and the whole corpus."""
    language_key = xxhash64(isnull("lang"), "lang")
    return array(
        xxhash64(language_key, isnull("source"), "source"), language_key, lit(0)
    )


def evaluate_quality(
    docs: DataFrame, quantile: float = 1 - 1e-6, min_cohort_size: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Compute quality statistics for (doc_id, text, lang, source) and flag the documents to keep.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in :data:`SYMBOLS`, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words covered by a repeated 5-gram. ``base_failed``
    flags texts with fewer than ten words (including nulls) or more than 20% repeated words. Any other document is
    kept unless its ``distance`` exceeds the given ``quantile`` for a normally distributed cohort. If its language
    and source have fewer than ``min_cohort_size`` such documents, the cohort falls back to its language, and then to
    the whole corpus. A null language or source is treated as a distinct value. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance).
    """
    texts = rebalance_texts(
        docs.select(col("doc_id").cast("long"), "text", _cohort_keys().alias("cohorts"))
    )
    schema = ", ".join(
        ["doc_id long", "cohorts array<long>", *(f"{name} long" for name in STATISTICS)]
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    stats = deduplicate_by_key(
        materialize_table(texts.mapInArrow(_count, schema)), "doc_id"
    ).withColumn("base_failed", base_failed)

    points = stats.filter("not base_failed").select(
        explode("cohorts").alias("cohort"),
        col("doc_id").alias("point_id"),
        array(*map(expr, FEATURE_MIN_STDDEVS)).alias("vector"),
    )
    sizes = points.groupBy("cohort").agg(count("*").alias("n_points"))
    estimator = RobustCovariance(tuple(FEATURE_MIN_STDDEVS.values()))
    distances = estimator.distances(
        points,
        materialize_table(sizes.filter(f"n_points >= {min_cohort_size} or cohort = 0")),
    )
    doc_distances = distances.groupBy(col("point_id").alias("doc_id")).agg(
        map_from_entries(collect_list(struct("cohort", "distance"))).alias("distances")
    )
    candidate_distances = transform(
        "cohorts", lambda cohort: try_element_at("distances", cohort)
    )
    is_inlier = col("distance") ** 2 <= chi_square_quantile(quantile, estimator.width)
    return (
        stats.join(doc_distances, "doc_id", "left")
        .withColumn("distance", get(array_compact(candidate_distances), 0))
        .withColumn("kept", ~col("base_failed") & is_inlier)
        .select("doc_id", *REPORTED_STATISTICS, "base_failed", "kept", "distance")
    )

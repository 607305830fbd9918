"""An n-gram language model with Katz backoff, for scoring documents.

    P(word | context) = discounted count(context, word) / count(context)    if that n-gram was seen
                      = backoff(context) * P(word | shorter context)        otherwise

Small counts use Good-Turing discounting, and each backoff weight redistributes exactly the leftover probability
mass to words never seen after its context. The leftover unigram mass is the out-of-vocabulary probability. No
n-gram is pruned and the vocabulary is unbounded: the model is a partitioned table (see :mod:`~sentifold.llm.cells`)
that maps each n-gram to its count and backoff weight, and is never collected on a single node.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from sentifold.llm import arrays, cells
from sentifold.llm.frames import low_disk_usage, rebalance_texts, materialize_table
from sentifold.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Route,
    compress_records,
    unpack,
    decompress_records,
)
from sentifold.llm.texts import iter_text_batches
from sentifold.llm.word_codes import (
    BATCH_BYTES,
    NO_WORD,
    START,
    Tokens,
    build_codebook,
    frequent_words,
)
from sentifold.runtime import releasing, staged
from sentifold.sources.outputs import Output

MAX_DISCOUNTED_COUNT = 5
FALLBACK_DISCOUNT = 0.5
# Larger counts are considered reliable, but get a tiny discount so that no word has zero probability in any context.
TRUSTED_DISCOUNT = 1e-3

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def good_turing_discounts(n_with_count: np.ndarray) -> np.ndarray:
    """Return the discount to subtract from each count from 0 to :data:`MAX_DISCOUNTED_COUNT` + 1.

    The last entry also applies to all larger counts. Katz's formula is used up to the largest cutoff that yields
    valid discounts. If the corpus is too small or repetitive for any cutoff, all small counts use
    :data:`FALLBACK_DISCOUNT`.
    """
    discounts = np.array([0, *[TRUSTED_DISCOUNT] * (MAX_DISCOUNTED_COUNT + 1)])
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        count, n = np.arange(1, cutoff + 1), n_with_count
        if (
            n[1 : cutoff + 2].all()
            and (correction := (cutoff + 1) * n[cutoff + 1] / n[1]) < 1
        ):
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            if ((ratio > 0) & (ratio < 1)).all():
                discounts[count] = count * (1 - ratio)
                return discounts
    discounts[1:-1] = FALLBACK_DISCOUNT
    return discounts


def _ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams != NO_WORD).sum(axis=0)


def _drop_last_word(ngrams: np.ndarray) -> np.ndarray:
    return np.pad(ngrams[1:], [(0, 1), (0, 0)], constant_values=NO_WORD)


def _drop_first_word(ngrams: np.ndarray) -> np.ndarray:
    return ngrams * (_drop_last_word(ngrams) != NO_WORD)


def _count_ngrams(order: int, encoded: pa.Table) -> np.ndarray:
    ngrams, indices = Tokens(decompress_records(encoded)[0]).grams(order)
    return np.vstack(
        [ngrams, np.bincount(np.concatenate(indices) + 1)[1:].view(np.uint64)]
    )


def _compute_count_of_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the number of n-grams and the sum of their counts for each (length, capped count) bin."""
    n_bins = MAX_DISCOUNTED_COUNT + 3
    for batch in batches:
        for records in map(unpack, batch["records"]):
            is_target = records[0] != START
            counts = records[-1][is_target].view(np.int64)
            lengths = _ngram_lengths(records[:-1])[is_target]
            bins = lengths * n_bins + np.minimum(counts, n_bins - 1)
            n_count = np.bincount(bins)
            n_sum = np.bincount(bins, counts).astype(np.int64)
            length, count = np.divmod(np.arange(len(n_count)), n_bins)
            yield pa.record_batch(
                {"length": length, "count": count, "n_count": n_count, "n_sum": n_sum}
            )


def _encode_documents(docs: DataFrame, codebook: Broadcast) -> DataFrame:
    """Return (doc_ids, records, address) for each document batch. Addresses are stable only once materialized."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, BATCH_BYTES):
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            codes = Tokens.of(texts, codebook.value).codes
            yield pa.record_batch(
                {"doc_ids": doc_ids, "records": [compress_records(codes[np.newaxis])]}
            )

    rebalanced = rebalance_texts(docs.select(col("doc_id").cast("long"), "text"))
    encoded = rebalanced.mapInArrow(encode, "doc_ids array<long>, records binary")
    return encoded.withColumn("address", monotonically_increasing_id())


@dataclass(frozen=True)
class Statistics:
    """Global model statistics shipped to every task, with the executor-side computations that use them."""

    order: int
    n_cells: int
    n_tokens: int
    n_distinct: int
    unknown_share: float
    # Output of good_turing_discounts, indexed by n-gram length starting at 0.
    discounts: list[list[float]]

    @classmethod
    def of(cls, counts: DataFrame, layout: cells.TableLayout) -> "Statistics":
        """Compute the statistics from a table of n-gram counts."""
        count_of_counts = counts.mapInArrow(
            _compute_count_of_counts,
            "length long, count long, n_count long, n_sum long",
        )
        totals = np.zeros((2, layout.key_width + 1, MAX_DISCOUNTED_COUNT + 3), np.int64)
        for length, count, *sums in (
            count_of_counts.groupBy("length", "count").sum("n_count", "n_sum").collect()
        ):
            totals[:, length, count] = sums
        n_distinct, n_tokens = totals[:, 1].sum(axis=1).tolist()
        discounts = [
            good_turing_discounts(n_with_count).tolist() for n_with_count in totals[0]
        ]
        unknown_share = (
            float(totals[0, 1] @ [*discounts[1], TRUSTED_DISCOUNT]) / n_tokens
            if n_tokens
            else 1.0
        )
        return cls(
            layout.key_width,
            layout.n_cells,
            n_tokens,
            n_distinct,
            unknown_share,
            discounts,
        )

    @property
    def layout(self) -> cells.TableLayout:
        """The partitioning scheme of the n-gram table."""
        return cells.TableLayout(self.order, self.n_cells)

    def discount(self, length: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
        """Return the discounts to subtract from ``counts`` for n-grams of the given ``length``."""
        return np.array(self.discounts)[
            length, np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
        ]

    def context_masses(
        self, route: Route, cell: pa.Table
    ) -> tuple[np.ndarray, Callable]:
        """Return the lookup keys and a callback that emits per-context partial sums for a cell's n-grams.

        The sums are the total discount and the total lower-order probability of the words seen after the context.
        """
        records = decompress_records(cell)
        records = records.compress(_ngram_lengths(records[:-1]) > 1, axis=1)
        ngrams = records[:-1]
        lengths = _ngram_lengths(records[:-1])
        lower_order = _drop_first_word(ngrams)
        has_context = lengths > 2
        # Always request the empty n-gram so that a cell containing only unigrams still gets a response.
        lookup_keys = np.pad(
            np.hstack([lower_order, _drop_last_word(lower_order[:, has_context])]),
            [(0, 0), (0, 1)],
        )
        first_indices, inverse = arrays.distinct(self.layout.hashes(lookup_keys))

        def emit_masses(values: np.ndarray) -> pa.RecordBatch:
            counts, context_counts = np.split(values[0, inverse[:-1]], [len(lengths)])
            totals = np.full(len(lengths), self.n_tokens, np.uint64)
            totals[has_context] = context_counts
            masses = [
                self.discount(lengths, records[-1]),
                (counts - self.discount(lengths - 1, counts)) / totals,
            ]
            contexts = _drop_last_word(ngrams)
            context_indices, context_inverse = arrays.distinct(
                self.layout.hashes(contexts)
            )
            sums = [
                np.bincount(context_inverse, mass).view(np.uint64) for mass in masses
            ]
            mass_records = np.vstack([contexts[:, context_indices], *sums])
            return route.post(
                cell["address"][0].as_py(),
                self.layout.cells_of(mass_records),
                mass_records,
            )

        return lookup_keys.take(first_indices, axis=1), emit_masses

    def with_backoff(self, cell: pa.Table, masses: pa.Table) -> pa.Table:
        """Append the log10 backoff weight to each n-gram in a cell, or 0 if it never occurs as a context."""
        records = decompress_records(cell)
        log_backoff = np.zeros(records.shape[1])
        if masses.num_rows:
            mass_records = decompress_records(masses)
            hashes = self.layout.hashes(mass_records)
            first_indices, inverse = arrays.distinct(hashes)
            total_discount, lower_order_mass = (
                np.bincount(inverse, mass.view(np.float64))
                for mass in mass_records[-2:]
            )
            context_indices = arrays.find_sorted_indices(
                self.layout.hashes(records), hashes[first_indices]
            )
            log_backoff[context_indices] = np.log10(
                total_discount / records[-1, context_indices] / (1 - lower_order_mass)
            )
        return cells.make_cell_row(
            cell["address"][0], np.vstack([records, log_backoff.view(np.uint64)])
        )

    def text_scores(self, encoded: pa.Table) -> tuple[np.ndarray, Callable]:
        """Return a batch's n-grams and a callback that scores its texts from the n-gram counts and backoff weights."""
        tokens = Tokens(decompress_records(encoded)[0])
        ngrams, indices = tokens.grams(self.order)

        def compute_scores(values: np.ndarray) -> pa.RecordBatch:
            counts = values[0].view(np.int64)
            log_backoffs = values[1].view(np.float64)
            unigram_counts = counts[: indices[0].max() + 1]
            add_one_log_probs = np.log10(
                (unigram_counts + 1) / (self.n_tokens + self.n_distinct + 1)
            )
            is_target = tokens.codes != START
            offsets = tokens.offsets
            per_token = {
                "n_tokens": is_target,
                "n_known": is_target & (unigram_counts > 0).take(indices[0]),
                "base_score": add_one_log_probs.take(indices[0]) * is_target,
                "score": self._log_probabilities(indices, counts, log_backoffs)
                * is_target,
            }
            sums = {
                name: arrays.segment_sums(terms, offsets)
                for name, terms in per_token.items()
            }
            return pa.record_batch({"doc_id": encoded["doc_ids"][0].values, **sums})

        return ngrams, compute_scores

    def _log_probabilities(
        self, indices: list[np.ndarray], counts: np.ndarray, log_backoffs: np.ndarray
    ) -> np.ndarray:
        """Compute log10 P(token | preceding tokens) from the n-grams of each order that end at each token.

        A token's context is the (n-1)-gram that ends at the previous token.
        """
        *lower_orders, highest_order = indices
        if not lower_orders:
            ngram_counts = counts[: highest_order.max() + 1]
            oov_log_probs = np.full(len(ngram_counts), math.log10(self.unknown_share))
            return self._where_seen(1, ngram_counts, self.n_tokens, oov_log_probs).take(
                highest_order
            )
        context_indices = np.roll(lower_orders[-1], 1)
        backoff_log_probs = self._log_probabilities(lower_orders, counts, log_backoffs)
        backoff_log_probs += arrays.take_or_zero(log_backoffs, context_indices)
        ngram_counts = arrays.take_or_zero(counts, highest_order)
        totals = arrays.take_or_zero(counts, context_indices)
        return self._where_seen(len(indices), ngram_counts, totals, backoff_log_probs)

    def _where_seen(
        self,
        length: int,
        counts: np.ndarray,
        totals: np.ndarray | int,
        fallback: np.ndarray,
    ) -> np.ndarray:
        """Overwrite ``fallback`` in place with the discounted log10 probabilities of seen n-grams, and return it."""
        return np.log10(
            (counts - self.discount(length, counts)) / np.maximum(totals, 1),
            out=fallback,
            where=counts > 0,
        )


@dataclass(frozen=True)
class KatzModel:
    """A persisted model: ``ngrams`` with their counts and backoff weights, and the ``codebook`` that encodes words."""

    statistics: Statistics
    ngrams: DataFrame
    codebook: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame, output: Output, order: int = 2) -> "KatzModel":
        """Count all n-grams of up to ``order`` tokens in (doc_id, text), and save the model to ``output``.

        Each text is tokenized into ASCII-lowercased words plus an end token; a null text yields only the end token.
        Every row is counted, including duplicates. A model fitted on no documents gives every token probability 1.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        texts = docs.select("doc_id", "text")
        n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
        layout = cells.TableLayout(
            order,
            max(
                math.ceil(n_bytes / BATCH_BYTES), spark.sparkContext.defaultParallelism
            ),
        )
        with low_disk_usage(spark), releasing(spark):
            words = (output / "codebook").write(
                frequent_words(rebalance_texts(texts), n_bytes)
            )
            codebook = spark.sparkContext.broadcast(build_codebook(words))
            with staged(_encode_documents(texts, codebook)) as encoded:
                counts = materialize_table(
                    layout.summed(layout.send(encoded, partial(_count_ngrams, order)))
                )

            statistics = Statistics.of(counts, layout)
            route = Route.between(layout.n_cells, layout.n_cells)
            masses = route.deliver(
                layout.look_up(
                    counts,
                    counts,
                    partial(statistics.context_masses, route),
                    SHUFFLE_BLOCK_SCHEMA,
                )
            )
            by_cell = counts.groupBy("address").cogroup(masses.groupBy("address"))
            ngrams = (output / "ngrams").write(
                by_cell.applyInArrow(
                    lambda cell, cell_masses: statistics.with_backoff(
                        cell, cell_masses
                    ),
                    cells.CELL_SCHEMA,
                ),
                statistics=vars(statistics),
                codebook=(output / "codebook").latest().rpartition("/")[2],
            )
        return cls(statistics, ngrams, codebook)

    @classmethod
    def load(cls, output: Output) -> "KatzModel":
        """Load the latest fully written model from ``output``."""
        metadata = (output / "ngrams").details()
        words = output.spark.read.parquet(
            (output / "codebook" / metadata["codebook"]).folder
        )
        codebook = output.spark.sparkContext.broadcast(build_codebook(words))
        return cls(
            Statistics(**metadata["statistics"]), (output / "ngrams").read(), codebook
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every (doc_id, text) row, regardless of its id. A null text is treated as empty.

        ``score`` is the text's log10 probability. ``base_score`` is the same under a baseline unigram model with
        add-one smoothing, and ``n_known`` is the number of in-vocabulary tokens.

        Returns (doc_id, n_tokens, n_known, base_score, score).
        """
        encoded = materialize_table(_encode_documents(docs, self.codebook))
        return self.statistics.layout.look_up(
            self.ngrams, encoded, self.statistics.text_scores, _SCORE_SCHEMA
        )

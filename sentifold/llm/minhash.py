"""Executor-side MinHash signatures and block comparison for :mod:`~sentifold.llm.near_duplicates`."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from sentifold.llm import arrays
from sentifold.llm.texts import Texts, hash_ngrams, iter_text_batches

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, signature array<long>"
)
SHINGLE_SCHEMA = "doc_id long, shingles array<long>"

# Small enough that a batch's shingles stay in the CPU cache while they are scanned once per coordinate.
_SIGNATURE_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class MinHashSimilarity:
    """A Jaccard threshold for near duplicates, and the MinHash signatures used to find candidate pairs.

    A document is represented by its set of shingles: n-grams of ``shingle_words`` words, with ASCII letters
    lowercased. Two documents match if their Jaccard similarity is at least ``percent`` percent. ``miss_chance``
    bounds the probability that a pair exactly at the threshold has too few matching coordinates to be a candidate.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 128
    miss_chance: float = 1e-6

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates, from the binomial CDF at the Jaccard threshold."""
        n = self.n_coordinates
        threshold = self.percent / 100
        cdf = accumulate(
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n)
        )
        return max(1, sum(prob <= self.miss_chance for prob in cdf))

    def is_reached(self, n_common, n_left, n_right):
        """Check whether the Jaccard similarity meets the threshold. Takes integer counts as arrays or columns."""
        return 100 * n_common >= self.percent * (n_left + n_right - n_common)

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, with offsets. A text with too few words is one shingle."""
        lowercased = texts.lowered()
        words = lowercased.words()
        hashes, is_complete = hash_ngrams(
            lowercased.hashes(words), words.offsets, self.shingle_words
        )
        is_shingle = is_complete | (arrays.places(words.offsets) == 0)
        hashes = hashes[is_shingle]
        offsets = arrays.lengths_to_offsets(
            arrays.segment_sums(is_shingle, words.offsets)
        )
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = arrays.run_start_mask(hashes) | (arrays.places(offsets) == 0)
        return hashes[is_first], arrays.lengths_to_offsets(
            arrays.segment_sums(is_first, offsets)
        )

    def shingle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (doc_id, text) batches to :data:`SHINGLE_SCHEMA`."""
        for batch, texts in iter_text_batches(batches):
            hashes, offsets = self.shingle_sets(texts)
            shingles = arrays.to_list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map (doc_id, text) batches to :data:`SIGNATURE_SCHEMA`. Each entry hashes a (coordinate, value) pair."""
        multipliers = (
            arrays.hash_tuples([np.arange(self.n_coordinates, dtype=np.uint64)]) | 1
        )
        for batch, texts in iter_text_batches(batches, _SIGNATURE_BATCH_BYTES):
            hashes, offsets = self.shingle_sets(texts)
            n_shingles = np.diff(offsets)
            starts = offsets[:-1][n_shingles > 0]
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(hashes * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            entries = arrays.mix64(min_hashes + multipliers).view(np.int64).ravel()
            checksums = np.column_stack(
                [
                    arrays.segment_sums(values, offsets)
                    for values in (hashes, arrays.mix64(hashes))
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": n_shingles,
                    "fingerprint": pa.array(
                        [row.tobytes() for row in checksums], pa.binary()
                    ),
                    "signature": arrays.to_list_array(
                        entries,
                        arrays.lengths_to_offsets(
                            self.n_coordinates * (n_shingles > 0)
                        ),
                    ),
                }
            )

    def link_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield enough edges to connect all near duplicates between each (left, right) pair of blocks."""
        for batch in batches:
            pairs = zip(batch["left"], batch["right"])
            edges = [
                edge
                for left, right in pairs
                for edge in self.links_between(Block.of(left), Block.of(right))
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
            )

    def links_between(self, left: "Block", right: "Block") -> Iterator[tuple[int, int]]:
        """Yield pairs of groups that contain near duplicates, using an inverted index of the right block.

        For each left document, only the posting lists of its prefix are merged. The long lists are skipped, and
        probed only for candidates that the prefix found and that are not yet connected to the document.
        """
        sort_order = np.argsort(right.signatures, axis=None)
        entries = right.signatures.ravel()[sort_order]
        postings = sort_order // self.n_coordinates
        vocabulary, right_shingle_ids = np.unique(right.shingles, return_inverse=True)
        right_sizes = np.diff(right.shingle_offsets)
        groups = np.concatenate([left.groups, right.groups])
        right_groups = groups[len(left.groups) :]

        for index, signature in enumerate(left.signatures):
            prefix = left.prefixes[slice(*left.prefix_offsets[index : index + 2])]
            shingles = left.shingles[slice(*left.shingle_offsets[index : index + 2])]
            starts = np.searchsorted(entries, prefix)
            ends = np.searchsorted(entries, prefix, "right")
            collisions = np.bincount(
                postings[arrays.concat_ranges(starts, ends - starts)],
                minlength=len(right_sizes),
            )
            passes_size_filter = self.is_reached(
                np.minimum(len(shingles), right_sizes), len(shingles), right_sizes
            )
            candidates = np.flatnonzero(
                (collisions > 0) & passes_size_filter & (right_groups != groups[index])
            )
            if not len(candidates):
                continue

            outside_prefix = ~np.isin(signature, prefix)
            remaining_matches = (
                (right.signatures[candidates] == signature) & outside_prefix
            ).sum(axis=1)
            candidates = candidates[
                collisions[candidates] + remaining_matches >= self.min_matches
            ]

            in_left_doc = np.zeros(len(vocabulary) + 1, bool)
            in_left_doc[arrays.find_sorted_indices(vocabulary, shingles)] = True
            sizes = right_sizes[candidates]
            is_common = in_left_doc[
                right_shingle_ids[
                    arrays.concat_ranges(right.shingle_offsets[candidates], sizes)
                ]
            ]
            n_common = arrays.segment_sums(is_common, arrays.lengths_to_offsets(sizes))
            matched_groups = np.unique(
                right_groups[
                    candidates[self.is_reached(n_common, len(shingles), sizes)]
                ]
            )
            yield from ((groups[index], group) for group in matched_groups)
            groups[np.isin(groups, matched_groups)] = groups[index]


@dataclass(frozen=True)
class Block:
    """A bounded set of documents. Each document is connected to the one whose id is its entry in ``groups``."""

    groups: np.ndarray
    signatures: np.ndarray
    prefixes: np.ndarray
    prefix_offsets: np.ndarray
    shingles: np.ndarray
    shingle_offsets: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> "Block":
        """Build a block from a list of (group_id, signature, prefix, shingles) structs."""
        groups, signatures, prefixes, shingles = members.values.flatten()
        matrix = signatures.flatten().to_numpy().reshape(len(groups), -1)
        return cls(
            groups.to_numpy(),
            matrix,
            *arrays.as_segments(prefixes),
            *arrays.as_segments(shingles)
        )

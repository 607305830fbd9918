"""Vectorized word and line splitting for batches of UTF-8 texts.

A word is a run of characters other than the six ASCII whitespace characters. Words, lines and n-grams are compared
by 64-bit hashes of their bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sentifold.llm.arrays import (
    GOLDEN_GAMMA,
    hash_tuples,
    lengths_to_offsets,
    places,
    run_start_mask,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 2**20

_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in :class:`Texts`. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts, stored as a contiguous byte buffer and the offset of each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty texts."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = filled.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            filled.offset : filled.offset + len(filled) + 1
        ]
        return cls(
            np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == ord(" ")) | self.between("\t", "\r")

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data + self.between("A", "Z") * np.uint8(ord("a") - ord("A")),
            self.offsets,
        )

    def words(self) -> Spans:
        """Return the word spans of each text."""
        return self._runs(~self.is_space())

    def lines(self) -> Spans:
        """Return the spans of the non-empty lines in each text. Only a line feed ends a line."""
        return self._runs(self.data != ord("\n"))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Hash each span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            n_remaining = ends - starts
            chunks = uint64_windows[starts] & _BYTE_MASKS[np.minimum(n_remaining, 8)]
            return mix64(chunks + n_remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(spans.starts, spans.ends)
        long_idx = np.flatnonzero(spans.ends - spans.starts > 8)
        n_tail_chunks = (spans.ends[long_idx] - spans.starts[long_idx] - 1) // 8
        offsets = lengths_to_offsets(n_tail_chunks)
        span_idx = np.repeat(long_idx, n_tail_chunks)
        tail_hashes = hash_chunks(
            spans.starts[span_idx] + 8 * (places(offsets) + 1), spans.ends[span_idx]
        )
        hashes[long_idx] += np.add.reduceat(tail_hashes, offsets[:-1])
        return hashes

    def _runs(self, mask: np.ndarray) -> Spans:
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of those with all ``n_words`` in the text."""
    n_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
    shifted_hashes = (
        np.roll(word_hashes, -shift) * (n_remaining > shift) for shift in range(n_words)
    )
    return hash_tuples(shifted_hashes), n_remaining >= n_words


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into slices with about ``max_bytes`` of ``text`` each, to bound a task's working memory.

    Individual texts are never split, so a batch is at least as large as its longest text.
    """
    for batch in batches:
        starts = Texts.of(batch["text"]).offsets[:-1]
        for start_row, end_row in pairwise(
            [*np.flatnonzero(run_start_mask(starts // max_bytes)), batch.num_rows]
        ):
            sub_batch = batch.slice(start_row, end_row - start_row)
            yield sub_batch, Texts.of(sub_batch["text"])

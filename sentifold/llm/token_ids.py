"""Encode texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. A byte-level tokenizer never merges across the space before a word, so texts
are split there, each distinct chunk is encoded once per worker, and the cached ids are concatenated with NumPy.
The result is identical to encoding the full text. Other tokenizer types fall back to encoding full texts.
"""

import json
import os
from itertools import chain, pairwise

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from sentifold.llm import arrays
from sentifold.llm.texts import Spans, Texts

MAX_REMEMBERED_IDS = 12_000_000
CHUNKS_PER_CALL = 200

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _supports_chunked_encoding(definition: dict) -> bool:
    """Return whether the tokenizer covers every byte and yields the same ids for a text as for its chunks."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        and not (
            definition["model"].get("end_of_word_suffix")
            or definition["model"].get("continuing_subword_prefix")
        )
        and all(
            symbol in definition["model"]["vocab"]
            for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
    )


def _spaces_before_words(texts: Texts) -> np.ndarray:
    """Return a mask of the spaces that are followed by non-whitespace within the same text."""
    space_indices = np.flatnonzero(texts.data[:-1] == ord(" "))
    next_bytes = texts.data[space_indices + 1]
    mask = np.zeros(len(texts.data) + 1, bool)
    mask[
        space_indices[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _WHITE_SPACE_LEAD_BYTES)
        ]
    ] = True
    mask[texts.offsets - 1] = False
    return mask


class CachedEncoder:
    """A tokenizer with a bounded cache of encoded chunks."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_chunks = _supports_chunked_encoding(json.loads(definition))
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self.token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int32)
        self.id_type = np.min_scalar_type(max(byte_lengths))
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts without adding special tokens. Return the token ids and per-text offsets."""
        if not self.by_chunks:
            return self._encode_whole(texts)
        if len(self.ids) > MAX_REMEMBERED_IDS:
            self._forget()
        is_split = _spaces_before_words(texts)
        is_boundary = is_split.copy()
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.offsets)
        )
        hashes = texts.hashes(chunks)
        first_indices, inverse = arrays.distinct(hashes)

        cache_indices = arrays.find_sorted_indices(self.hashes, hashes[first_indices])
        slots = arrays.take_or_zero(self.numbers, cache_indices)
        misses = first_indices[cache_indices < 0]
        slots[cache_indices < 0] = len(self.hashes) + np.arange(len(misses))
        self._remember(
            hashes[misses],
            *self._encode_chunks(
                texts, boundaries[misses], boundaries[misses + 1], is_split
            ),
        )

        starts = self.offsets[slots][inverse]
        lengths = (self.offsets[slots + 1] - self.offsets[slots])[inverse]
        return (
            self.ids[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths)[chunks.offsets],
        )

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = (
            texts.data[start:end].tobytes().decode()
            for start, end in pairwise(texts.offsets)
        )
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        return np.fromiter(
            chain.from_iterable(ids), self.id_type
        ), arrays.lengths_to_offsets([len(seq) for seq in ids])

    def _encode_chunks(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray, is_split: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks in batches and return their token ids and offsets.

        A chunk that starts at a split point can safely follow any other, so many chunks are concatenated into one
        tokenizer call and separated afterwards by byte length.
        """
        byte_offsets = arrays.lengths_to_offsets(ends - starts)
        is_batch_start = np.append(~is_split[starts], True)
        is_batch_start[::CHUNKS_PER_CALL] = True
        ids, _ = self._encode_whole(
            Texts(
                texts.data[arrays.concat_ranges(starts, ends - starts)],
                byte_offsets[is_batch_start],
            )
        )
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self.token_bytes[ids]), byte_offsets
        )

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Cache new chunks, keeping ``self.hashes`` sorted. Token ids are appended and looked up by slot number."""
        insert_indices = np.searchsorted(self.hashes, hashes)
        self.numbers = np.insert(
            self.numbers, insert_indices, len(self.hashes) + np.arange(len(hashes))
        )
        self.hashes = np.insert(self.hashes, insert_indices, hashes)
        self.offsets = np.concatenate(
            [self.offsets, offsets[1:] + len(self.ids)], dtype=np.int32
        )
        self.ids = np.concatenate([self.ids, ids])

    def _forget(self) -> None:
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.offsets = np.empty(0, self.id_type), np.zeros(1, np.int32)

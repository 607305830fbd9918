"""WordPiece and byte-pair encoding (BPE) tokenization.

A small set of words makes up most text, so each chunk of an Arrow batch is dictionary-encoded: Python tokenizes
each distinct word once and Arrow copies the result to every occurrence. No shuffle is needed.
"""

import heapq
import string
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    concat,
    lit,
    regexp_extract_all,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from sentifold.functions.portions import iter_chunk_slices

END_OF_WORD_SUFFIX = "</w>"
SUBWORD_PREFIX = "##"
MAX_WORD_LENGTH = 100
# Each cache entry takes about 300 bytes, and a task holds up to two caches.
WORD_CACHE_SIZE = 2**16
MAX_CACHED_WORD_LENGTH = 24

WordTokenizer = Callable[[str], list]


def _with_cache(cut: WordTokenizer) -> WordTokenizer:
    """Wrap the tokenizer ``cut`` in a bounded LRU cache. Long words rarely repeat, so they are not cached."""
    cached_tokenizer = lru_cache(WORD_CACHE_SIZE)(cut)
    return lambda word: (
        cached_tokenizer(word) if len(word) <= MAX_CACHED_WORD_LENGTH else cut(word)
    )


def _tokenize_texts(
    texts: pa.Array, cut: WordTokenizer, list_type: pa.DataType
) -> pa.Array:
    words = pc.split_pattern(texts, " ")
    encoded_words = words.flatten().dictionary_encode()
    distinct_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    tokens = pa.array(
        [cut(word) if word else [] for word in distinct_words], list_type
    ).take(encoded_words.indices)
    return pa.ListArray.from_arrays(tokens.offsets.take(words.offsets), tokens.values)


def tokenize_words(
    text: Column, make_tokenizer: Callable[[], WordTokenizer], token_type: DataType
) -> Column:
    """Split non-null text on ASCII spaces and return the subword tokens of all words, in order.

    Each task calls ``make_tokenizer`` once to create the function that tokenizes a non-empty word.
    """
    list_type = pa.list_(to_arrow_type(token_type))

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _with_cache(make_tokenizer())
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                yield _tokenize_texts(texts[chunk_slice], tokenizer, list_type)

    return arrow_udf(tokenize_batches, ArrayType(token_type))(text)


def tokenize_text_pair(
    first: Column,
    second: Column,
    make_tokenizer: Callable[[], WordTokenizer],
    token_type: DataType,
) -> Column:
    """Apply :func:`tokenize_words` to two texts, sharing one worker and cache. Returns a (first, second) struct."""
    list_type = pa.list_(to_arrow_type(token_type))
    pair_schema = (
        StructType()
        .add("first", ArrayType(token_type))
        .add("second", ArrayType(token_type))
    )

    def tokenize_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = _with_cache(make_tokenizer())
        for pair in batches:
            for chunk_slice in iter_chunk_slices(*pair):
                token_arrays = [
                    _tokenize_texts(texts[chunk_slice], tokenizer, list_type)
                    for texts in pair
                ]
                yield pa.StructArray.from_arrays(token_arrays, pair_schema.names)

    return arrow_udf(tokenize_batches, pair_schema)(first, second)


def _is_visible(character: str) -> bool:
    return character in "\t\n\r" or not unicodedata.category(character).startswith("C")


class _WordBoundaryTable(dict):
    """A ``str.translate`` table that pads punctuation and CJK ideographs with spaces and optionally strips accents."""

    def __init__(self, keep_accents: bool) -> None:
        self.keep_accents = keep_accents

    def __missing__(self, code_point: int) -> str:
        replacement = character = chr(code_point)
        category = unicodedata.category(character)
        if (
            category.startswith("P")
            or character in string.punctuation
            or "\u4e00" <= character <= "\u9fff"
        ):
            replacement = f" {character} "
        elif category == "Mn" and not self.keep_accents:
            replacement = ""
        self[code_point] = replacement
        return replacement


_CASED_BORDERS = _WordBoundaryTable(keep_accents=True)
_UNCASED_BORDERS = _WordBoundaryTable(keep_accents=False)


def basic_tokenize(text: str, cased: bool) -> list[str]:
    """Split text into words, punctuation marks and CJK ideographs, dropping control characters.

    Lowercases the text and strips accents unless ``cased`` is true.
    """
    if not text.isprintable():
        text = "".join(filter(_is_visible, text))
    text = text.replace("\N{REPLACEMENT CHARACTER}", "")
    if cased:
        return text.translate(_CASED_BORDERS).split()
    return (
        unicodedata.normalize("NFD", text.lower()).translate(_UNCASED_BORDERS).split()
    )


def make_wordpiece_tokenizer(
    vocab: Mapping[str, int], unknown_id: int, cased: bool
) -> WordTokenizer:
    """Build a tokenizer that applies greedy longest-match-first WordPiece to the output of :func:`basic_tokenize`.

    The tokenizer returns token ids, with a single ``unknown_id`` for any word that is too long or cannot be matched.
    """
    suffix_vocab = {
        piece[len(SUBWORD_PREFIX) :]: piece_id
        for piece, piece_id in vocab.items()
        if piece.startswith(SUBWORD_PREFIX)
    }

    @_with_cache
    def encode_word(word: str) -> list[int]:
        if len(word) > MAX_WORD_LENGTH:
            return [unknown_id]
        piece_ids, current_vocab = [], vocab
        while word:
            piece = word
            while piece and piece not in current_vocab:
                piece = piece[:-1]
            if not piece:
                return [unknown_id]
            piece_ids.append(current_vocab[piece])
            word = word[len(piece) :]
            current_vocab = suffix_vocab
        return piece_ids

    return lambda text: [
        piece_id
        for word in basic_tokenize(text, cased)
        for piece_id in encode_word(word)
    ]


def merged_symbols(word: str, ranks: Mapping[tuple[str, str], int]) -> list[str]:
    """Return a word's BPE symbols, merging all occurrences of the best-ranked pair until no ranked pair remains.

    Symbols are stored in a linked list and candidate pairs in a heap, so the cost is O(n log n) in the word
    length. Pairs created by a merge are queued only after the current rule has been applied everywhere.
    """
    symbols = [None, *word[:-1], word[-1] + END_OF_WORD_SUFFIX, None]
    prev_index = list(range(-1, len(word) + 1))
    next_index = list(range(1, len(word) + 3))
    heap, changed_indices = [], range(1, len(word))
    while True:
        for left in changed_indices:
            rank = ranks.get((symbols[left], symbols[next_index[left]]))
            if rank is not None:
                heapq.heappush(heap, (rank, left))
        if not heap:
            return [symbol for symbol in symbols if symbol is not None]
        best_rank, changed_indices = heap[0][0], []
        while heap and heap[0][0] == best_rank:
            left = heapq.heappop(heap)[1]
            right = next_index[left]
            if ranks.get((symbols[left], symbols[right])) == best_rank:
                symbols[left], symbols[right] = symbols[left] + symbols[right], None
                next_index[left] = next_index[right]
                prev_index[next_index[right]] = left
                changed_indices += (prev_index[left], left)


def initial_symbols(word: Column) -> Column:
    """Split a word into code points, appending :data:`END_OF_WORD_SUFFIX` to the last one."""
    return regexp_extract_all(
        concat(word, lit(END_OF_WORD_SUFFIX)),
        lit(rf"(?s).(?:{END_OF_WORD_SUFFIX}\z)?"),
        0,
    )


def adjacent_pairs(symbols: Column) -> Column:
    """Return the distinct adjacent (left_symbol, right_symbol) pairs in a non-empty array."""
    n_pairs = size(symbols) - 1
    pairs = arrays_zip(
        F.slice(symbols, 1, n_pairs).alias("left_symbol"),
        F.slice(symbols, 2, n_pairs).alias("right_symbol"),
    )
    return array_distinct(pairs)

"""Subword tokenizers for the masked and causal language models.

Their vocabularies and merge rules ship with the models and do not grow with the review data. They are
checked against :data:`MAX_VOCABULARY_SIZE` and broadcast, so encoding requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, StringType

from sentifold.functions import packed_ids, subwords, text
from sentifold.functions.literals import lookup_by_index
from sentifold.guards import DataError, collect_bounded
from sentifold.operators.ordering import Ranking
from sentifold.operators.reviews import cleaned

MAX_VOCABULARY_SIZE = 1_000_000
UNKNOWN_CODE = 0

# Special tokens appended to the causal model's vocabulary, in token ID order.
ADDED_SPECIAL_TOKENS = ("_start_", "_classify_")


def collect_vocabulary_entries(
    vocabulary: DataFrame, token_col: str, id_col: str
) -> list[str]:
    """Collect a vocabulary's tokens in ID order. IDs must be consecutive and start at 0."""
    table = collect_bounded(
        vocabulary.select(token_col, id_col), MAX_VOCABULARY_SIZE, "the vocabulary"
    ).sort_by(id_col)
    if table[id_col].to_pylist() != list(range(table.num_rows)):
        raise DataError(
            "the ids of a vocabulary must run from 0 without gaps or repeats"
        )
    return table[token_col].to_pylist()


def with_special_tokens(vocabulary: DataFrame) -> DataFrame:
    """Append the start and classify tokens to a BPE vocabulary, returning (code, symbol, added)."""
    special_tokens = vocabulary.agg(count("*").alias("size")).select(
        "size", posexplode(lit(list(ADDED_SPECIAL_TOKENS))).alias("place", "symbol")
    )
    return vocabulary.select("code", "symbol", lit(False).alias("added")).union(
        special_tokens.select(col("size") + col("place"), "symbol", lit(True))
    )


def parse_merge_rules(lines: DataFrame) -> DataFrame:
    """Parse two-field lines into (left_symbol, right_symbol, merge_rank), skipping the file's first and last line."""
    ranking = Ranking.of(lines, "line_no")
    rule_lines = ranking.number(lines, "place").filter(
        col("place").between(1, ranking.n_rows - 2)
    )
    pair = text.fields(col("line"))
    return (
        rule_lines.select(when(size(pair) == 2, pair).alias("pair"), "place")
        .groupBy(
            col("pair")[0].alias("left_symbol"), col("pair")[1].alias("right_symbol")
        )
        .agg((F.max("place") - 1).cast("int").alias("merge_rank"))
        .filter(col("left_symbol").isNotNull())
    )


def count_symbol_pairs(word_counts: DataFrame, merge_rules: DataFrame) -> DataFrame:
    """Count adjacent symbol pairs in (word, n_occurrences) rows and look up each pair's merge rank."""
    word_symbols = word_counts.select(
        "n_occurrences", subwords.initial_symbols(col("word")).alias("symbols")
    )
    pairs = word_symbols.select(
        "n_occurrences", inline(subwords.adjacent_pairs(col("symbols")))
    )
    counts = pairs.groupBy("left_symbol", "right_symbol").agg(
        count("*").alias("n_words"), F.sum("n_occurrences").alias("n_occurrences")
    )
    return counts.join(merge_rules, ["left_symbol", "right_symbol"], "left")


@dataclass(frozen=True)
class WordPieces:
    """WordPiece tokenizer for the masked model. Lowercases and strips accents unless ``cased`` is set."""

    tokens: list[str]
    ids: Broadcast
    cased: bool

    @classmethod
    def load(cls, vocabulary: DataFrame, cased: bool = False) -> "WordPieces":
        """Load the tokenizer from (token, line_no) rows, using the line number as the token ID."""
        tokens = collect_vocabulary_entries(vocabulary, "token", "line_no")
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        return cls(
            tokens, vocabulary.sparkSession.sparkContext.broadcast(token_to_id), cased
        )

    def id_of(self, token: str) -> int:
        """Return the ID of a special token such as ``[CLS]``."""
        return self.tokens.index(token)

    def encode(self, text_col: Column) -> Column:
        """Encode non-null text as WordPiece IDs, without truncation."""
        ids = self.ids
        unknown_id = self.id_of("[UNK]")
        cased = self.cased
        return subwords.tokenize_words(
            text_col,
            lambda: subwords.make_wordpiece_tokenizer(ids.value, unknown_id, cased),
            IntegerType(),
        )

    def encode_pair(self, first: Column, second: Column) -> Column:
        """Apply :meth:`encode` to two texts at once, returning a struct with fields ``first`` and ``second``."""
        ids = self.ids
        unknown_id = self.id_of("[UNK]")
        cased = self.cased
        return subwords.tokenize_text_pair(
            first,
            second,
            lambda: subwords.make_wordpiece_tokenizer(ids.value, unknown_id, cased),
            IntegerType(),
        )

    def encode_packed(self, text_col: Column) -> Column:
        """Apply :meth:`encode` and pack the IDs into bytes to reduce shuffle size."""
        return packed_ids.pack_ids(self.encode(text_col), len(self.tokens))

    def unpack(self, packed: Column) -> Column:
        """Unpack the output of :meth:`encode_packed` into token IDs."""
        return packed_ids.unpack(packed, len(self.tokens))

    def encode_reviews(self, reviews: DataFrame) -> DataFrame:
        """Clean and encode a scan of reviews, replacing the raw ``text`` with ``token_ids``."""
        return (
            cleaned(reviews)
            .withColumn("token_ids", self.encode(col("text")))
            .drop("text")
        )

    def spell(self, token_ids: Column) -> Column:
        """Convert an array of token IDs to tokens."""
        return transform(
            token_ids, lambda token_id: lookup_by_index(self.tokens, token_id, "string")
        )


@dataclass(frozen=True)
class BytePairs:
    """Byte-pair encoding (BPE) tokenizer for the causal model."""

    symbols: list[str]
    codes: Broadcast
    ranks: Broadcast

    @classmethod
    def load(cls, vocabulary: DataFrame, merge_lines: DataFrame) -> "BytePairs":
        """Load from (symbol, code) rows and the merge file's (line_no, line), parsed as in :func:`parse_merge_rules`."""
        symbols = collect_vocabulary_entries(vocabulary, "symbol", "code")
        split_lines = merge_lines.select(
            "line_no", text.fields(col("line")).alias("fields")
        )
        rule_lines = (
            collect_bounded(split_lines, MAX_VOCABULARY_SIZE, "the merge file")
            .sort_by("line_no")["fields"]
            .to_pylist()[1:-1]
        )
        ranks = {
            tuple(fields): rank
            for rank, fields in enumerate(rule_lines)
            if len(fields) == 2
        }
        broadcast = vocabulary.sparkSession.sparkContext.broadcast
        return cls(
            symbols,
            broadcast({symbol: token_id for token_id, symbol in enumerate(symbols)}),
            broadcast(ranks),
        )

    def segment(self, words: Column) -> Column:
        """Split space-separated words into BPE symbols."""
        ranks = self.ranks
        return subwords.tokenize_words(
            words,
            lambda: partial(subwords.merged_symbols, ranks=ranks.value),
            StringType(),
        )

    def codes_of(self, symbols: Column) -> Column:
        """Convert an array of symbols to token IDs, using :data:`UNKNOWN_CODE` for out-of-vocabulary symbols."""
        codes = self.codes

        def encode_symbol(symbol: str) -> list[int]:
            return [codes.value.get(symbol, UNKNOWN_CODE)]

        return subwords.tokenize_words(
            array_join(symbols, " "), lambda: encode_symbol, IntegerType()
        )

    def encode(self, words: Column) -> Column:
        """Encode words as token IDs, combining :meth:`segment` and :meth:`codes_of` in one step."""
        codes, ranks = self.codes, self.ranks

        def encode_word(word: str) -> list[int]:
            symbol_to_id = codes.value
            return [
                symbol_to_id.get(symbol, UNKNOWN_CODE)
                for symbol in subwords.merged_symbols(word, ranks.value)
            ]

        return subwords.tokenize_words(words, lambda: encode_word, IntegerType())

    def encode_reviews(self, reviews: DataFrame) -> DataFrame:
        """Clean, repair, standardize and encode a scan of reviews, replacing the raw ``text`` with ``token_ids``."""
        repaired = cleaned(reviews).withColumn(
            "text", text.repair_characters(col("text"))
        )
        words = array_join(text.standardized_tokens(col("text")), " ")
        return repaired.withColumn("token_ids", self.encode(words)).drop("text")

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token IDs into text, with single spaces between words."""
        suffix = subwords.END_OF_WORD_SUFFIX
        decoded_symbols = [
            symbol.removesuffix(suffix) + " " if symbol.endswith(suffix) else symbol
            for symbol in self.symbols
        ]
        decoded_text = array_join(
            transform(
                token_ids,
                lambda token_id: lookup_by_index(decoded_symbols, token_id, "string"),
            ),
            "",
        )
        return regexp_replace(decoded_text, r" \z", "")

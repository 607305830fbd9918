"""Jobs that prepare reviews for the causal language model, which uses byte-pair encoding (BPE).

Two tables define the tokenizer: ``bpe_merges`` ranks the symbol pairs to merge, and ``bpe_vocab`` maps each
symbol to a token ID (``code``). ``</w>`` marks the end of a word, and ID 0 represents an unknown symbol.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from sentifold.functions.sequences import count_occurrences
from sentifold.operators import features, tokenizers
from sentifold.operators.folds import filter_fold_split
from sentifold.operators.ordering import with_global_row_number
from sentifold.operators.reviews import tokenize
from sentifold.operators.vocabulary import count_words
from sentifold.plans import inputs
from sentifold.sources.outputs import TOKEN_ARRAY_FORMAT, Output
from sentifold.sources.raw_files import read_json_vocabulary, read_small_file
from sentifold.sources.tables import read_table, tables_fingerprint

CONTEXT_LENGTH = 512


@dataclass(frozen=True)
class EncodedReviews:
    """Cache of all BPE-encoded reviews, stored in ``encoded`` and shared by all folds and splits."""

    rows: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, out: str | None
    ) -> "EncodedReviews":
        """Reuse the cache in ``out`` if it is complete and matches the current input tables; otherwise build it."""
        cache = Output.of_job(spark, out) / "encoded"
        fingerprint = tables_fingerprint(
            spark, data_dir, "train_reviews", "test_reviews", "bpe_vocab", "bpe_merges"
        )
        if cache.exists(origin=fingerprint):
            return cls(cache.read())
        reviews = inputs.union_test_reviews(
            inputs.read_validated_reviews(spark, data_dir), data_dir
        )
        encoded = inputs.load_bpe_tokenizer(spark, data_dir).encode_reviews(reviews)
        return cls(
            cache.write(encoded, ["split"], TOKEN_ARRAY_FORMAT, origin=fingerprint)
        )

    def in_order(self, fold: int, split: str) -> DataFrame:
        """Return a fold's 'train', 'val' or 'test' split, sorted by its row number ``split_pos``."""
        cached_reviews = self.rows.filter(
            col("split") == ("test" if split == "test" else "train")
        )
        numbered = with_global_row_number(
            filter_fold_split(cached_reviews, fold, split), "row_no", "split_pos"
        )
        return numbered.select(
            "split_pos", "review_id", "sentiment", "token_ids"
        ).orderBy("split_pos")


def _build_causal_inputs(
    spark: SparkSession, data_dir: str, out: str | None, length: int, *splits: str
) -> DataFrame:
    """Build the model inputs, using the cache if ``out`` is set and otherwise encoding without persisting."""
    split_filter = col("split").isin(*splits)
    if out:
        encoded = EncodedReviews.open(spark, data_dir, out).rows.filter(split_filter)
        return features.causal_inputs(
            encoded, read_table(spark, data_dir, "bpe_vocab").count(), length
        )
    tokenizer = inputs.load_bpe_tokenizer(spark, data_dir)
    reviews = inputs.union_test_reviews(
        inputs.read_labelled_reviews(spark, data_dir), data_dir
    ).filter(split_filter)
    return features.causal_inputs(
        tokenizer.encode_reviews(reviews), len(tokenizer.symbols), length
    )


def read_bpe_vocabulary(
    spark: SparkSession, data_dir: str, file: str | None = None
) -> DataFrame:
    """Load the vocabulary from ``file`` (a single JSON object) or ``bpe_vocab``, and append two special tokens.

    '_start_' and '_classify_' get the next two token IDs. The result also serves as an ID-to-symbol lookup table.

    Returns (code, symbol, added).
    """
    vocabulary = (
        read_json_vocabulary(spark, file)
        if file
        else read_table(spark, data_dir, "bpe_vocab")
    )
    return tokenizers.with_special_tokens(vocabulary)


def read_merge_rules(
    spark: SparkSession, data_dir: str, file: str | None = None
) -> DataFrame:
    """Parse a raw merge ``file`` or the ``bpe_merges`` table into ranked symbol pairs.

    The first and last lines are skipped. A line without exactly two fields is dropped but still consumes a
    rank, and a duplicate pair gets the rank of its last occurrence.

    Returns (left_symbol, right_symbol, merge_rank).
    """
    return tokenizers.parse_merge_rules(
        read_small_file(spark, file)
        if file
        else read_table(spark, data_dir, "bpe_merges")
    )


def symbol_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adjacent symbol pairs in the words of all reviews and look up their merge ranks.

    A frequent pair without a rank suggests that the tokenizer is a poor fit for the text. Each pair is counted
    once per word.

    Returns (left_symbol, right_symbol, n_words, n_occurrences, merge_rank).
    """
    word_counts = count_words(tokenize(inputs.read_all_reviews(spark, data_dir)))
    return tokenizers.count_symbol_pairs(word_counts, read_merge_rules(spark, data_dir))


def bpe_segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each distinct word in the reviews into BPE symbols and look up their token IDs.

    Each word is split into characters, then the best-ranked adjacent pair is merged until no merge rule applies.

    Returns (word, n_occurrences, symbols, codes).
    """
    tokenizer = inputs.load_bpe_tokenizer(spark, data_dir)
    word_counts = count_words(tokenize(inputs.read_all_reviews(spark, data_dir)))
    return word_counts.withColumn("symbols", tokenizer.segment(col("word"))).withColumn(
        "codes", tokenizer.codes_of(col("symbols"))
    )


def encode_reviews_cached(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Encode all reviews as BPE token IDs and cache the result for later runs with the same ``out``.

    The full text is cleaned, repaired, standardized, split into words and encoded. The cache is rebuilt if it
    is incomplete or its input tables have changed. Use :class:`EncodedReviews` to read any fold's splits
    from it in row order.

    Returns (split, review_id, fold, sentiment, token_ids, n_ids).
    """
    encoded = EncodedReviews.open(spark, data_dir, out).rows
    return encoded.select(
        "split",
        "review_id",
        "fold",
        "sentiment",
        "token_ids",
        size("token_ids").alias("n_ids"),
    )


def decode_bpe_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the encoded reviews back to text, to inspect the model input and what tokenization lost.

    Returns (split, review_id, decoded, n_unknown). If there are no unknown symbols, ``decoded`` is the review's
    words joined by single spaces.
    """
    tokenizer = inputs.load_bpe_tokenizer(spark, data_dir)
    token_ids = col("token_ids")
    n_unknown = count_occurrences(token_ids, tokenizers.UNKNOWN_CODE)
    return tokenizer.encode_reviews(inputs.read_all_reviews(spark, data_dir)).select(
        "split",
        "review_id",
        tokenizer.decode(token_ids).alias("decoded"),
        n_unknown.alias("n_unknown"),
    )


def build_causal_inputs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Wrap the encoded reviews in the start and classify tokens, pad them to ``length`` and add position IDs.

    If ``out`` is set, the job reads the :func:`encode_reviews_cached` cache there, building it if needed.

    Returns (split, review_id, fold, sentiment, input_ids, position_ids, input_mask).
    """
    model_inputs = _build_causal_inputs(spark, data_dir, out, length, "train", "test")
    return model_inputs.select(
        "split",
        "review_id",
        "fold",
        "sentiment",
        "input_ids",
        "position_ids",
        "input_mask",
    )


def next_token_targets(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Build targets for the language-model head by shifting the labelled reviews' inputs by one position.

    Element i is the token to predict after position i. The classify token is a target; padding is masked out.

    Returns (review_id, target_ids, target_mask, n_targets).
    """
    targets = features.with_next_token_targets(
        _build_causal_inputs(spark, data_dir, out, length, "train")
    )
    return targets.select("review_id", "target_ids", "target_mask", "n_targets")

"""Jobs that run this package's operators with production settings on the tables in a data directory.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url) and ``embeddings``
(vec_id, embedding). See each operator's docstring for how it handles edge cases.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, lit, zeroifnull

from sentifold.llm import (
    boilerplate,
    language_id,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    url_filter,
)
from sentifold.llm.katz import KatzModel
from sentifold.llm.minhash import MinHashSimilarity
from sentifold.llm.shards import ShardSet, with_slots
from sentifold.llm.url_filter import ALLOW, BLOCK, Rule
from sentifold.sources.filesystem import literal_path
from sentifold.sources.outputs import Output
from sentifold.sources.tables import table_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TRAINING_MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(literal_path(table_path(spark, data_dir, name)))


def _is_held_out(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets == 2


def filter_urls(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to a tree model trained on rule-labelled pages.

    ``labels`` is an optional path to a Parquet table (url, blocked) of additional training examples.

    Returns (page_id, host, path, rule, verdict, block_score).
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = url_filter.label_by_rules(pages, URL_RULES)
    if labels:
        labelled = labelled.union(
            spark.read.parquet(labels).select("url", col("blocked").cast("boolean"))
        )
    return url_filter.classify_urls(
        pages, URL_RULES, url_filter.UrlClassifier.fit(labelled)
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents into connected components and mark the smallest id in each as kept.

    Returns (doc_id, n_shingles, component_id, kept).
    """
    return near_duplicates.find_duplicate_groups(
        read_corpus_table(spark, data_dir), MinHashSimilarity(shingle_words, percent)
    )


def score_documents(
    spark: SparkSession, data_dir: str, out: str | None = None, order: int = 2
) -> DataFrame:
    """Score all documents with a Katz backoff model, holding out one seventh of them from training.

    Saves the model as ``language_model``.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity).
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(7)
    model = KatzModel.fit(
        docs.filter(~held_out), Output.of_job(spark, out) / "language_model", order
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.statistics.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query vector by cosine similarity, excluding self-matches.

    The queries are the vectors whose id is divisible by ``query_step``.

    Returns (query_id, rank, vec_id, score).
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_step == 0), k
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Write the documents to ``shards``, partitioned by a hash of their text.

    Returns (shard, n_documents, n_bytes).
    """
    shards = ShardSet(Output.of_job(spark, out) / "shards")
    shards.create(read_corpus_table(spark, data_dir), n_shards)
    return (
        shards.read()
        .groupBy("shard")
        .agg(count("*").alias("n_documents"), F.sum("size").alias("n_bytes"))
    )


def balance_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Rebalance ``shards`` in ``data_dir`` into ``n_shards`` of similar byte size and list each document's location.

    ``law`` names the balancing metric. A document's shard depends on its previous assignment, so ``grown_shard``
    (its assignment if one more shard were added) cannot be computed in advance and is null.

    Returns (doc_id, size, text_crc32, law, shard, slot, grown_shard).
    """
    shards = ShardSet(Output.of_job(spark, data_dir) / "shards")
    shards.reshard(shards.equal_capacities(n_shards))
    checksum = zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32")
    return with_slots(
        shards.read().select("doc_id", "size", checksum, "shard", "block")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out a quarter of the documents from training.

    Returns (doc_id, held_out, lang_pred, score, bits_per_byte, accepted).
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4)
    predictions = language_id.identify_languages(
        docs, language_id.LanguageModel.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance).
    """
    return quality.evaluate_quality(read_corpus_table(spark, data_dir))


def remove_boilerplate(
    spark: SparkSession, data_dir: str, min_sites: int = boilerplate.MIN_SITES
) -> DataFrame:
    """Remove lines shared by at least ``min_sites`` sources from all documents.

    Returns (doc_id, text, n_lines, n_removed).
    """
    stripped = boilerplate.strip_boilerplate(
        read_corpus_table(spark, data_dir), "source", min_sites
    )
    return stripped.select("original.doc_id", "text", "n_lines", "n_removed")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the :data:`TRAINING_MIX`.

    Returns (doc_id, size, source_size, target, taken, n_copies, source).
    """
    return mixing.plan_mix(read_corpus_table(spark, data_dir), **TRAINING_MIX)


def build_packed_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, out: str | None = None
) -> DataFrame:
    """Pack documents into sequences of :data:`SEQUENCE_LENGTH` tokens, and list each piece with a checksum.

    ``tokenizer_dir`` contains :data:`TOKENIZER_FILE` and defaults to the ``TOKENIZER_DIR`` environment variable.
    If ``out`` is set, the token ids are written there as ``sequences``.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packed = packing.pack_documents(docs, tokenizer_file, SEQUENCE_LENGTH, END_ID)
    if out:
        (Output.of_job(docs.sparkSession, out) / "sequences").write(packed.sequences())
    checksummed = packed.pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return checksummed.join(packed.places, "piece_key").drop("piece_key")


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Tokenize and pack all documents into as few training sequences as possible; see :func:`build_packed_pieces`."""
    return build_packed_pieces(read_corpus_table(spark, data_dir), tokenizer_dir, out)

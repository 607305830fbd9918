"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each remaining document is indexed by the (coordinate, value) entries of its signature. With entries sorted
   by ascending frequency, two signatures with enough matches must overlap within a short prefix. This prefix
   filtering avoids merging the long posting lists caused by boilerplate.
3. Each document is compared with one leader: the document in its prefix posting lists with the highest total
   entry frequency. Documents that match the same leader need not be compared with each other, so a cluster of
   near duplicates costs one comparison per document, regardless of its size.
4. All other documents that share a prefix entry are compared in blocks of bounded size. Their signature
   collisions are counted, and pairs that reach the match threshold are verified on their full shingle sets.

Candidates are never capped, and every reported edge is verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from sentifold.functions.draws import random_int
from sentifold.llm.components import connected_components
from sentifold.llm.frames import (
    broadcast_if_small,
    skew_aware_join,
    broadcast_or_salted_join,
    deduplicate_by_key,
    salted_join,
    rebalance_texts,
    materialize_table,
)
from sentifold.llm.minhash import SHINGLE_SCHEMA, SIGNATURE_SCHEMA, MinHashSimilarity
from sentifold.runtime import materialize, releasing

VALUES_PER_BLOCK = 150_000


def _find_canonical_docs(signatures: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, original_id), using the smallest id per shingle set. Empty sets never match."""
    fingerprints = signatures.drop("signature")
    canonical_id = when(count("*") > 1, F.min("doc_id")).alias("first_id")
    canonical_ids = (
        fingerprints.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(canonical_id)
        .filter("first_id is not null")
    )
    joined = broadcast_or_salted_join(
        fingerprints,
        canonical_ids,
        "fingerprint",
        by="doc_id",
        most_rows=fingerprints.count() // 2,
        how="left",
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("first_id", "doc_id").alias("original_id")
    )


def _build_prefix_index(
    signatures: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return (doc_id, prefix, typicality) for documents with enough shared entries to be match candidates."""
    postings = signatures.select("doc_id", explode("signature").alias("entry"))
    shared_entries = materialize_table(
        postings.groupBy("entry")
        .agg(count("*").alias("n_posted"))
        .filter("n_posted > 1")
    )
    sorted_entries = (
        skew_aware_join(postings, shared_entries, "entry", "n_posted")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("n_posted", "entry")))["entry"].alias(
                "entries"
            ),
            F.sum("n_posted").alias("typicality"),
        )
    )
    prefix_length = size("entries") - similarity.min_matches + 1
    return sorted_entries.filter(prefix_length > 0).select(
        "doc_id", F.slice("entries", 1, prefix_length).alias("prefix"), "typicality"
    )


def _assign_clusters(candidates: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Add a ``cluster`` struct with each candidate's ``leader_id`` and whether it matches that leader (``linked``)."""
    priority = struct("typicality", col("doc_id").alias("leader_id")).alias("standing")
    postings = candidates.select("doc_id", priority, explode("prefix").alias("entry"))
    entry_leaders = postings.groupBy("entry").agg(F.max("standing").alias("standing"))
    leader_candidates = broadcast_or_salted_join(
        postings.drop("standing"),
        entry_leaders,
        "entry",
        by="doc_id",
        most_rows=postings.count(),
    )
    assignments = leader_candidates.groupBy("doc_id").agg(
        F.max("standing")["leader_id"].alias("leader_id")
    )

    features = struct("n_shingles", "signature", "shingles")
    leaders = candidates.select(
        col("doc_id").alias("leader_id"), features.alias("leader")
    )
    pairs = salted_join(assignments, leaders, ["leader_id"], by="doc_id").join(
        candidates, "doc_id"
    )
    signatures_match = (
        size(array_intersect("signature", "leader.signature")) >= similarity.min_matches
    )
    n_common = size(array_intersect("shingles", "leader.shingles")).cast("long")
    is_duplicate = signatures_match & similarity.is_reached(
        n_common, col("n_shingles"), col("leader.n_shingles")
    )
    return pairs.select(
        *candidates.columns,
        struct("leader_id", is_duplicate.alias("linked")).alias("cluster"),
    )


def _build_block_pairs(
    clusters: DataFrame, similarity: MinHashSimilarity, block_size: int
) -> DataFrame:
    """Return (left, right) blocks of clusters that share a prefix entry, excluding pairs within a linked cluster."""
    n_hashes = F.sum(col("n_shingles") + similarity.n_coordinates)
    block_counts = clusters.groupBy("cluster").agg(
        ceil(n_hashes / block_size).alias("n_blocks")
    )
    members = broadcast_or_salted_join(
        clusters, block_counts, "cluster", by="doc_id", most_rows=clusters.count()
    )

    group_id = when(col("cluster.linked"), col("cluster.leader_id")).otherwise(
        col("doc_id")
    )
    blocks = members.groupBy(
        "cluster", random_int(col("n_blocks"), "doc_id").alias("block")
    ).agg(
        collect_list(
            struct(group_id.alias("group_id"), "signature", "prefix", "shingles")
        ).alias("left")
    )

    postings = members.select(
        explode("prefix").alias("entry"), "cluster", "n_blocks"
    ).distinct()
    cluster_pairs = (
        postings.join(postings.toDF("entry", "other", "n_other_blocks"), "entry")
        .filter("cluster < other or (cluster = other and not cluster.linked)")
        .drop("entry")
        .distinct()
        .selectExpr("*", "explode(sequence(0, n_blocks - 1)) as block")
    )
    other_block = "explode(sequence(if(cluster = other, block, 0), n_other_blocks - 1)) as other_block"
    left_blocks = cluster_pairs.join(blocks, ["cluster", "block"]).selectExpr(
        "left", "other", other_block
    )
    return left_blocks.join(
        blocks.toDF("other", "other_block", "right"), ["other", "other_block"]
    ).select("left", "right")


def _find_duplicate_edges(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: MinHashSimilarity,
    block_size: int,
) -> DataFrame:
    """Return id pairs that connect all near duplicates among the documents in ``signatures``."""
    prefixes = materialize_table(_build_prefix_index(signatures, similarity))
    candidate_ids = broadcast_if_small(prefixes.select("doc_id"))
    shingles = texts.join(candidate_ids, "doc_id", "left_semi").mapInArrow(
        similarity.shingle, SHINGLE_SCHEMA
    )
    candidate_signatures = signatures.drop("fingerprint").join(
        candidate_ids, "doc_id", "left_semi"
    )
    candidates = materialize_table(
        prefixes.join(candidate_signatures, "doc_id").join(shingles, "doc_id")
    )

    clusters = materialize_table(_assign_clusters(candidates, similarity))
    leader_edges = clusters.filter("cluster.linked").select(
        "doc_id", "cluster.leader_id"
    )
    block_pairs = _build_block_pairs(clusters, similarity, block_size)
    return leader_edges.union(
        block_pairs.mapInArrow(similarity.link_blocks, "doc_id long, other_id long")
    )


def _build_duplicate_groups(
    unique_docs: DataFrame,
    similarity: MinHashSimilarity,
    block_size: int = VALUES_PER_BLOCK,
) -> DataFrame:
    texts = rebalance_texts(unique_docs.select(col("doc_id").cast("long"), "text"))
    with releasing(unique_docs.sparkSession):
        signatures = materialize_table(
            texts.mapInArrow(similarity.sign, SIGNATURE_SCHEMA)
        )
        canonical_ids = materialize_table(_find_canonical_docs(signatures))
        duplicate_ids = broadcast_if_small(
            canonical_ids.filter("doc_id != original_id").select("doc_id")
        )
        edges = _find_duplicate_edges(
            texts,
            signatures.join(duplicate_ids, "doc_id", "left_anti"),
            similarity,
            block_size,
        )

        components = connected_components(edges).withColumnRenamed(
            "node", "original_id"
        )
        joined = broadcast_or_salted_join(
            canonical_ids,
            components,
            "original_id",
            by="doc_id",
            most_rows=components.count(),
            how="left",
        )
        groups = joined.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, original_id) as component_id",
        )
        return materialize(groups).withColumn(
            "kept", col("doc_id") == col("component_id")
        )


def find_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_size: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Group (doc_id, text) rows into connected components of near duplicates, marking the first of each as kept.

    Texts that are null or have no words never match. Texts are not truncated. Rows with a null id are dropped,
    the rest are deduplicated by id, and other columns are ignored. ``block_size`` is the number of hashes per
    block, and affects only how the work is partitioned.

    Returns (doc_id, n_shingles, component_id, kept); ``component_id`` is the smallest id in the group.
    """
    return _build_duplicate_groups(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id"),
        similarity,
        block_size,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep one row of ``docs`` per group from :func:`find_duplicate_groups`, preserving all columns."""
    unique_docs = deduplicate_by_key(docs, "doc_id")
    duplicate_ids = (
        _build_duplicate_groups(unique_docs, similarity)
        .filter("not kept")
        .select("doc_id")
    )
    return unique_docs.join(
        broadcast_if_small(duplicate_ids),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )

"""Approximate nearest neighbour search by cosine similarity, using a forest of random-projection trees.

The forest is fitted on a sample, and every vector is then assigned to one leaf per tree. Each query probes the
top leaves from the forest's priority queue and is routed only to the tasks that hold them, where the leaves'
vectors are reranked exactly. The number of probes is calibrated on a sample of the queries to reach the target
recall against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    sequence,
    size,
)

from sentifold.functions.draws import random_int
from sentifold.llm import arrays
from sentifold.llm.frames import deduplicate_by_key, materialize_table
from sentifold.llm.projection_forest import Forest
from sentifold.operators.sampling import bounded_sample
from sentifold.settings import TRAINING_SEED

SAMPLES_PER_LEAF = 8
LEAVES_PER_REGION = 16
VECTORS_PER_TILE = 16_384
QUERIES_PER_TILE = 4_096
MAX_SCORES_PER_BATCH = 2**22

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding), dropping vectors that are null, zero, or have a null or non-finite component.

    Rows with a null id are also dropped, and rows are deduplicated by id.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return deduplicate_by_key(
        df.select(col("vec_id").cast("long"), "embedding"), "vec_id"
    ).filter(is_valid)


def _normalize_vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    vectors = arrays.as_matrix(rows["embedding"], dim)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` matches for each query by exact cosine similarity. Expects unit vectors."""
    sort_order = np.argsort(ids)
    ids = ids[sort_order]
    vectors = vectors[sort_order]
    matches = []
    for chunk in np.array_split(
        np.arange(len(queries)), 1 + len(queries) * len(ids) // MAX_SCORES_PER_BATCH
    ):
        # Unlike a matrix product, this sums every pair in the same order, so equal vectors tie exactly.
        scores = np.einsum("qd,vd->qv", queries[chunk], vectors)
        scores[query_ids[chunk, None] == ids] = -np.inf
        for _ in range(k):
            best_indices = np.arange(len(chunk)), scores.argmax(axis=1)
            matches.append(
                (query_ids[chunk], ids[best_indices[1]], scores[best_indices])
            )
            scores[best_indices] = -np.inf
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(columns, ["query_id", "vec_id", "score"]).filter(
        columns[2] > -np.inf
    )


def _search_tile(dim: int, k: int, probes: pa.Table, candidates: pa.Table) -> pa.Table:
    """Rerank each leaf of a tile for the queries that probe it, and return the tile's top ``k`` matches per query."""
    query_ids = probes["vec_id"].to_numpy()
    queries = _normalize_vectors(probes, dim)
    ids = candidates["vec_id"].to_numpy()
    vectors = _normalize_vectors(candidates, dim)
    leaves = candidates["leaf"].to_numpy()
    probed_leaves, offsets = arrays.as_segments(probes["leaves"].combine_chunks())
    probe_to_query = arrays.offsets_to_segment_ids(offsets)
    matches = [pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})]
    for leaf in np.intersect1d(probed_leaves, leaves):
        query_indices = probe_to_query[probed_leaves == leaf]
        in_leaf = leaves == leaf
        matches.append(
            _rerank(
                query_ids[query_indices],
                queries[query_indices],
                ids[in_leaf],
                vectors[in_leaf],
                k,
            )
        )
    distinct = (
        pa.concat_tables(matches)
        .group_by(matches[0].column_names, use_threads=False)
        .aggregate([])
    )
    ranked = distinct.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    sorted_query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(sorted_query_ids))
        - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < k
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _group_by_tile(
    vectors: DataFrame, grids: DataFrame, partition_axis: str, replication_axis: str
) -> GroupedData:
    """Partition vectors along one axis of their region's tile grid, replicate along the other, and group by tile."""
    tiled = vectors.join(grids, "region").select(
        *vectors.columns,
        random_int(col(f"n_{partition_axis}s"), "vec_id").alias(partition_axis),
        explode(sequence(lit(0), col(f"n_{replication_axis}s") - 1)).alias(
            replication_axis
        ),
    )
    return tiled.groupBy("region", "row", "column")


@dataclass(frozen=True)
class ForestIndex:
    """A forest, the indexed rows (vec_id, embedding, leaves), and the number of vectors in each leaf."""

    forest: Forest
    rows: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_trees: int = 12,
        max_sample_values: int = 2**23,
        seed: int = TRAINING_SEED,
    ) -> "ForestIndex":
        """Index the vectors from :func:`filter_valid_vectors` that have the most common dimension.

        Other vectors are dropped because cosine similarity is undefined across dimensions. The hyperplanes are
        fitted on a sample of at most ``max_sample_values`` components. Each tree has about sqrt(n_vectors) leaves,
        or fewer if the sample is too small.
        """
        vectors = filter_valid_vectors(embeddings)
        dim_counts = vectors.groupBy(size("embedding").alias("width")).count()
        dim, n_vectors = dim_counts.orderBy(desc("count"), "width").first() or (1, 1)
        vectors = vectors.filter(size("embedding") == dim)
        sampled_rows = bounded_sample(
            vectors, max_sample_values // dim, seed, "vec_id", n_rows=n_vectors
        )
        sample = _normalize_vectors(sampled_rows.toArrow(), dim)
        n_leaves = max(1, min(math.sqrt(n_vectors), len(sample) / SAMPLES_PER_LEAF))
        forest = Forest.grow(sample, n_trees, round(math.log2(n_leaves)), seed)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaves",
                    arrays.matrix_to_list_array(
                        forest.leaves(_normalize_vectors(batch, dim))
                    ),
                )

        rows = materialize_table(
            vectors.mapInArrow(
                assign_leaves,
                f"{vectors.schema.toNullable().toDDL()}, leaves array<int>",
            )
        )
        counts = (
            rows.select(explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        leaf_sizes = np.zeros(forest.thresholds.size, np.int64)
        leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return cls(forest, rows, leaf_sizes)

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.forest.normals.shape[2]

    def probes_for_recall(
        self, queries: DataFrame, k: int, recall: float, n_trials: int = 256
    ) -> int:
        """Return the minimum number of leaves to probe to reach ``recall`` on a sample of ``n_trials`` queries."""
        dim = self.width
        sample = bounded_sample(self._comparable(queries), n_trials, "vec_id").toArrow()
        sample_ids = sample["vec_id"].to_numpy()
        sample_vectors = _normalize_vectors(sample, dim)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                vectors = _normalize_vectors(batch, dim)
                yield from _rerank(
                    sample_ids, sample_vectors, ids, vectors, k
                ).to_batches()

        ground_truth = broadcast(
            _select_top_k(
                self.rows.drop("leaves").mapInArrow(search_brute_force, _MATCH_SCHEMA),
                k,
            )
        )
        true_leaves = dict(
            self.rows.join(ground_truth, "vec_id")
            .groupBy("query_id")
            .agg(collect_list("leaves"))
            .collect()
        )
        required_probes = []
        for query_id, query in zip(sample_ids, sample_vectors):
            missing = true_leaves.get(query_id, [])
            for n_probes, leaf in enumerate(
                _iter_nonempty_leaves(self.forest, self.leaf_sizes, query), 1
            ):
                required_probes += [n_probes for leaves in missing if leaf in leaves]
                if not (
                    missing := [leaves for leaves in missing if leaf not in leaves]
                ):
                    break
        return (
            int(np.quantile(required_probes, recall, method="higher"))
            if required_probes
            else 1
        )

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in ``n_probes`` leaves, or more if those have too few vectors.

        Queries that are invalid or have the wrong dimension return no rows, and matches with the query's own id are
        excluded. Ties go to the smaller id. Skewed leaves, such as those with many duplicates of a vector, are
        searched in tiles of bounded size.

        Returns (query_id, rank, vec_id, score), with ranks starting at 1.
        """
        valid_queries = self._comparable(queries)
        schema = f"{valid_queries.schema.toNullable().toDDL()}, region int, leaves array<int>"
        probes = materialize_table(
            valid_queries.mapInArrow(
                partial(_assign_probes, self.forest, self.leaf_sizes, k, n_probes),
                schema,
            )
        )
        candidates = self.rows.select(
            "vec_id", "embedding", explode("leaves").alias("leaf")
        )
        candidates = candidates.withColumn(
            "region", expr(f"int(leaf div {LEAVES_PER_REGION})")
        )

        grid_rows = probes.groupBy("region").agg(
            ceil(count("*") / QUERIES_PER_TILE).alias("n_rows")
        )
        grid_columns = candidates.groupBy("region").agg(
            ceil(count("*") / VECTORS_PER_TILE).alias("n_columns")
        )
        grids = broadcast(materialize_table(grid_rows.join(grid_columns, "region")))
        tiles = _group_by_tile(probes, grids, "row", "column").cogroup(
            _group_by_tile(candidates, grids, "column", "row")
        )
        dim = self.width
        return _select_top_k(
            tiles.applyInArrow(
                lambda left, right: _search_tile(dim, k, left, right), _MATCH_SCHEMA
            ),
            k,
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(queries).filter(size("embedding") == self.width)


def _iter_nonempty_leaves(
    forest: Forest, leaf_sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in forest.leaves_by_promise(query) if leaf_sizes[leaf])


def _assign_probes(
    forest: Forest,
    leaf_sizes: np.ndarray,
    k: int,
    n_probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed region (a group of adjacent leaves), listing the leaves to probe there."""
    for batch in batches:
        for index, query in enumerate(
            _normalize_vectors(batch, forest.normals.shape[2])
        ):
            selected_leaves = []
            candidates_per_tree = [0] * len(forest.normals)
            for leaf in _iter_nonempty_leaves(forest, leaf_sizes, query):
                selected_leaves.append(leaf)
                candidates_per_tree[leaf // forest.leaves_per_tree] += leaf_sizes[leaf]
                if len(selected_leaves) >= n_probes and max(candidates_per_tree) > k:
                    break
            leaves = np.sort(np.array(selected_leaves, np.int32))
            regions, starts = np.unique(leaves // LEAVES_PER_REGION, return_index=True)
            replicated = batch.take(np.full(len(regions), index)).append_column(
                "region", pa.array(regions)
            )
            yield replicated.append_column(
                "leaves", arrays.to_list_array(leaves, np.append(starts, len(leaves)))
            )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Index (vec_id, embedding) rows and run :meth:`~ForestIndex.search` with enough probes to reach ``recall``."""
    index = ForestIndex.build(embeddings)
    return index.search(queries, k, index.probes_for_recall(queries, k, recall))

"""Continuous token streams for the recurrent language model, split into blocks with next-token targets.

A full stream is never materialized. Each review gets a start offset in every stream, and its ids are shuffled
to the chunks it overlaps. Each chunk spans a few hundred blocks and is split independently.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    greatest,
    sort_array,
    struct,
    when,
)

from sentifold.functions.literals import lookup_by_index
from sentifold.operators.folds import build_fold_splits
from sentifold.operators.ordering import Earlier, Slices, with_preceding_aggregates
from sentifold.runtime import stage
from sentifold.settings import FOLDS

BLOCKS_PER_CHUNK = 256


def assign_stream_offsets(
    reviews_df: DataFrame, buckets: Slices, encode_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return (fold, split, ids, start, stream_length) per fold for each non-empty review in a materialized table.

    ``buckets`` are ranges of ``row_no``. Offsets are joined in before ``encode_fn`` adds ``ids_by_fold``,
    so the join shuffles one copy of each review's tokens rather than five.
    """
    sizes_df = reviews_df.filter("n_tokens > 0").select(
        "review_id", "row_no", "fold", "n_tokens"
    )
    tokens_by_fold = dict(sizes_df.groupBy("fold").sum("n_tokens").collect())
    val_lengths = [tokens_by_fold.get(fold, 0) for fold in FOLDS]

    fold_offsets_df = with_preceding_aggregates(
        buckets.assign(sizes_df), ["fold"], ["row_no"], pos=Earlier.sum(col("n_tokens"))
    )
    fold_start = lookup_by_index(
        [sum(val_lengths[:fold]) for fold in FOLDS], "fold", "bigint"
    )
    offsets_df = fold_offsets_df.select(
        "review_id", (col("pos") + fold_start).alias("pos")
    )

    val_length = lookup_by_index(val_lengths, "fold", "bigint")
    stream_length = when(col("split") == "val", val_length).otherwise(
        sum(val_lengths) - val_length
    )
    return build_fold_splits(
        encode_fn(reviews_df.join(stage(offsets_df), "review_id")), val_lengths
    ).select(
        "fold",
        "split",
        get("ids_by_fold", "fold").alias("ids"),
        col("split_pos").alias("start"),
        stream_length.alias("stream_length"),
    )


def _chunk_streams(offsets_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each stream into consecutive chunks of ``chunk_size`` ids: (fold, split, stream_length, stretch_no, ids).

    Each chunk also includes the first id of the next chunk, as its final target.
    """
    chunk_indices = expr(
        f"sequence(greatest(start - 1, 0) div {chunk_size:d}, (start + size(ids) - 1) div {chunk_size:d})"
    )
    chunk_start = col("stretch_no") * chunk_size
    segment_start = greatest("start", chunk_start)
    segment = F.slice(
        "ids",
        (segment_start - col("start") + 1).cast("int"),
        (chunk_start + chunk_size + 1 - segment_start).cast("int"),
    )
    sorted_segments = sort_array(collect_list(struct("start", "piece")))
    key_cols = ["stretch_no", "fold", "split", "stream_length"]
    return (
        offsets_df.withColumn("stretch_no", explode(chunk_indices))
        .select(*key_cols, "start", segment.alias("piece"))
        .groupBy(*key_cols)
        .agg(flatten(sorted_segments["piece"]).alias("ids"))
    )


def build_stream_blocks(
    offsets_df: DataFrame, block_length: int, batch_size: int
) -> DataFrame:
    """Build the blocks of each fold's train and val streams from the output of :func:`assign_stream_offsets`.

    Each ``lane`` (position within a batch) gets consecutive blocks, so its sequence continues in the next batch.
    """
    if min(block_length, batch_size) < 1:
        raise ValueError("the block length and the number of lanes must be positive")
    chunks_df = _chunk_streams(offsets_df, block_length * BLOCKS_PER_CHUNK)
    block_offsets = expr(
        f"if(size(ids) < 2, array(), sequence(0, size(ids) - 2, {block_length:d}))"
    )
    blocks_df = chunks_df.withColumn("offset", explode(block_offsets)).selectExpr(
        "*",
        f"stretch_no * {BLOCKS_PER_CHUNK} + offset div {block_length:d} as block_no",
        f"least({block_length:d}, size(ids) - 1 - offset) as n_inputs",
        f"(stream_length - 2) div {block_length * batch_size:d} + 1 as per_lane",
    )
    return blocks_df.selectExpr(
        "fold",
        "split",
        "block_no",
        "int(block_no div per_lane) as lane",
        "block_no % per_lane as batch_no",
        "slice(ids, offset + 1, n_inputs) as input_ids",
        "slice(ids, offset + 2, n_inputs) as target_ids",
    )

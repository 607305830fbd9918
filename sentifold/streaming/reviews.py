"""Streaming ingestion of review files and streaming classification of reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.types import StructType

from sentifold.functions.scores import binarize
from sentifold.models.word_models import NaiveBayes
from sentifold.operators import ingest
from sentifold.operators.reviews import tokenize
from sentifold.runtime import cached, run_in_parallel
from sentifold.sources.outputs import Output
from sentifold.streaming.live_table import (
    TOMBSTONE_COLUMN,
    LiveTable,
    build_id_range_filter,
    run_streams,
)

REVIEW_KEY = ["split", "review_id"]
REVIEW_COLUMNS = [*REVIEW_KEY, "sentiment", "text", "file_path"]


def _union_prior_files(incoming_df: DataFrame, prior_files_df: DataFrame) -> DataFrame:
    """Union a batch with prior files that share its keys. Prior files are flagged ``seen``; their text is not read."""
    keys_df = ingest.accepted(incoming_df).select(REVIEW_KEY).distinct()
    matched_df = (
        prior_files_df.drop("text")
        .join(keys_df, REVIEW_KEY, "left_semi")
        .withColumn("seen", lit(True))
    )
    return incoming_df.withColumn("seen", lit(False)).unionByName(
        matched_df, allowMissingColumns=True
    )


def _build_changeset(upserts_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Combine rows to upsert and tombstones for deleted keys into one live table changeset."""
    active_df = upserts_df.withColumn(TOMBSTONE_COLUMN, lit(False))
    return active_df.unionByName(
        deletes_df.withColumn(TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )


def ingest_file_stream(
    files_df: DataFrame, output: Output, trigger_interval: str | None = None
) -> DataFrame:
    """Ingest a stream of review files into ``reviews`` and ``quarantine`` and return the reviews.

    A later file can delete a stored review or restore a previously overridden file, so every well-formed
    file is retained in ``claims``. Each batch resolves duplicates again for its own ids and scans only the
    ranges of ``claims`` that contain them.
    """
    classified_df = ingest.classify_files(files_df)
    file_history = LiveTable(
        output / "claims", classified_df.schema, sorted_by="review_id"
    )
    reviews = LiveTable(
        output / "reviews", classified_df.select(REVIEW_COLUMNS).schema, REVIEW_KEY
    )
    quarantine = LiveTable(
        output / "quarantine",
        ingest.get_rejected_files(classified_df).schema,
        ["file_path"],
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            prior_files_df = file_history.read(before=batch_id).filter(
                build_id_range_filter(ingest.accepted(incoming_df), "review_id")
            )
            with cached(
                ingest.resolve_duplicate_ids(
                    _union_prior_files(incoming_df, prior_files_df)
                )
            ) as resolved_df:
                write_changes(incoming_df, prior_files_df, resolved_df, batch_id)

    def write_changes(
        incoming_df: DataFrame,
        prior_files_df: DataFrame,
        resolved_df: DataFrame,
        batch_id: int,
    ) -> None:
        accepted_df = ingest.accepted(resolved_df)
        deletes_df = (
            resolved_df.filter("seen")
            .select(REVIEW_KEY)
            .distinct()
            .join(accepted_df, REVIEW_KEY, "left_anti")
        )
        # Only a positive file can be restored after being overridden. This is the only case that needs prior text.
        restored_df = accepted_df.filter("seen and sentiment = 1").select("file_path")
        upserts_df = accepted_df.filter("not seen").select(REVIEW_COLUMNS)
        if not restored_df.isEmpty():
            upserts_df = upserts_df.union(
                prior_files_df.join(restored_df, "file_path", "left_semi").select(
                    REVIEW_COLUMNS
                )
            )
        run_in_parallel(
            output.spark,
            [
                lambda: file_history.record(ingest.accepted(incoming_df), batch_id),
                lambda: reviews.record(
                    _build_changeset(upserts_df, deletes_df), batch_id
                ),
                lambda: quarantine.record(
                    _build_changeset(
                        ingest.get_rejected_files(resolved_df), restored_df
                    ),
                    batch_id,
                ),
            ],
        )

    run_streams({"reviews": (classified_df, merge_batch)}, output, trigger_interval)
    return reviews.read()


def score_review_stream(
    reviews_df: DataFrame,
    models: NaiveBayes,
    output: Output,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Score each streamed review with the mean probability of the fold models and append it to ``scores``."""
    table = LiveTable(
        output / "scores",
        StructType.fromDDL("review_id bigint, probability double, category int"),
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(tokenize(batch_df)) as tokens_df:
            fold_scores_df = models.score(
                tokens_df.withColumn("fold", lit(None).cast("int"))
            )
            mean_scores_df = fold_scores_df.groupBy("review_id").agg(
                avg(models.probability()).alias("probability")
            )
            table.record(
                mean_scores_df.withColumn(
                    "category", binarize(col("probability"), 0.5)
                ),
                batch_id,
            )

    run_streams({"scores": (reviews_df, score_batch)}, output, trigger_interval)
    return table.read()

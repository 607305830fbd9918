"""Ingest review files: parse metadata from paths, resolve duplicate ids and upsert reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    substring_index,
    when,
)

from sentifold.functions.text import normalize_line_endings
from sentifold.operators.folds import shuffled
from sentifold.runtime import materialize

# Files are numbered per class, so positive review ids are offset to avoid collisions.
POSITIVE_ID_OFFSET = 12500

STATUS_ACCEPTED = "ok"
STATUS_DUPLICATE_ID = "repeated_id"
STATUS_OVERRIDDEN = "overridden"

_REVIEW_PATH_PATTERN = r"^(?:train/pos|train/neg|test)/[^/]*\.txt\z"
_VALID_PATH_PATTERN = r"^(?:train/(?:pos|neg)/[0-9]{1,18}_|test/)[0-9]{1,18}\.txt\z"


def classify_files(files: DataFrame) -> DataFrame:
    """Assign a ``status`` to each (file_path, body) row and parse the review fields if it is 'ok'.

    Other statuses are 'ignored' (not a text file in a review folder), 'bad_name' and 'unreadable'.
    """
    path = col("file_path")
    status = (
        when(~path.rlike(_REVIEW_PATH_PATTERN), "ignored")
        .when(~path.rlike(_VALID_PATH_PATTERN), "bad_name")
        .when(col("body").isNull(), "unreadable")
        .otherwise(STATUS_ACCEPTED)
    )
    is_positive = path.startswith("train/pos/").cast("int")
    review_columns = {
        "split": substring_index(path, "/", 1),
        "review_id": regexp_extract(path, "/([0-9]+)", 1).try_cast("bigint")
        + POSITIVE_ID_OFFSET * is_positive,
        "sentiment": when(path.startswith("train/"), is_positive),
        "score": regexp_extract(path, "_([0-9]+)", 1).try_cast("bigint"),
        "text": normalize_line_endings(col("body")),
    }
    return files.withColumn("status", status).select(
        "file_path",
        "status",
        *[
            when(col("status") == STATUS_ACCEPTED, value).alias(name)
            for name, value in review_columns.items()
        ],
    )


def accepted(classified_files: DataFrame) -> DataFrame:
    """Return the files accepted as valid reviews."""
    return classified_files.filter(col("status") == STATUS_ACCEPTED)


def get_rejected_files(classified_files: DataFrame) -> DataFrame:
    """Return (file_path, reason) for each rejected file."""
    return classified_files.filter(col("status") != STATUS_ACCEPTED).select(
        "file_path", col("status").alias("reason")
    )


def find_duplicate_ids(classified_files: DataFrame) -> DataFrame:
    """Return the ids shared by multiple files, with their file paths and the type of conflict.

    Files are counted first, so paths are collected only for duplicate ids.
    """
    accepted_files = accepted(classified_files)
    review_key = ["split", "review_id"]
    n_positive = count_if(col("sentiment") == 1)
    n_other = count("*") - n_positive
    file_counts = accepted_files.groupBy(review_key).agg(
        count("*").alias("n_files"),
        (greatest(n_positive, n_other) > 1).alias("same_folder"),
        (least(n_positive, n_other) > 0).alias("across_classes"),
    )
    duplicate_groups = accepted_files.join(
        file_counts.filter("n_files > 1"), review_key
    ).groupBy(file_counts.columns)
    duplicates = duplicate_groups.agg(
        sort_array(collect_list("file_path")).alias("file_paths")
    )
    return duplicates.select(
        *review_key, "n_files", "file_paths", "same_folder", "across_classes"
    )


def resolve_duplicate_ids(classified_files: DataFrame) -> DataFrame:
    """Keep at most one accepted file per id, and update the ``status`` of the others.

    Files that share an id within a folder are all marked 'repeated_id'. If a negative and a positive file
    remain, the positive one is marked 'overridden'. Counts are partially aggregated before the shuffle and
    statuses are joined back on the unique path, so a heavily duplicated id causes no skew.
    """
    by_folder_and_id = accepted(classified_files).groupBy(
        "split", "review_id", "sentiment"
    )
    file_counts = by_folder_and_id.agg(
        count("*").alias("n_files"), F.min("file_path").alias("file_path")
    )
    precedence = row_number().over(
        Window.partitionBy("split", "review_id").orderBy("sentiment")
    )
    resolved_statuses = file_counts.filter("n_files = 1").select(
        "file_path",
        when(precedence == 1, STATUS_ACCEPTED)
        .otherwise(STATUS_OVERRIDDEN)
        .alias("verdict"),
    )
    status = when(
        col("status") == STATUS_ACCEPTED, coalesce("verdict", lit(STATUS_DUPLICATE_ID))
    )
    joined = classified_files.join(resolved_statuses, "file_path", "left")
    return joined.withColumn("status", status.otherwise(col("status"))).drop("verdict")


def upsert_reviews(existing: DataFrame, incoming: DataFrame, seed: int) -> DataFrame:
    """Upsert incoming reviews into the existing ones and record each row's ``outcome``.

    Existing reviews keep their ``row_no``. New ones are appended in random order, so the last folds do not
    end up with a single class.
    """
    updates = incoming.select(
        "review_id", struct("sentiment", "text").alias("delivered")
    )
    old_values = struct("sentiment", "text")
    new_values = coalesce("delivered", old_values)
    merged = existing.join(updates, "review_id", "left").select(
        "review_id",
        "row_no",
        new_values["sentiment"].alias("sentiment"),
        new_values["text"].alias("text"),
        when(new_values.eqNullSafe(old_values), "kept")
        .otherwise("updated")
        .alias("outcome"),
    )

    last_row_no = existing.agg(coalesce(F.max("row_no"), lit(-1))).first()[0]
    new_ids = materialize(
        incoming.select("review_id").join(existing, "review_id", "left_anti")
    )
    inserted = (
        shuffled(new_ids, seed)
        .join(incoming, "review_id")
        .select(
            "review_id",
            (col("pos") + 1 + last_row_no).alias("row_no"),
            "sentiment",
            "text",
            lit("inserted").alias("outcome"),
        )
    )
    return merged.unionByName(inserted)

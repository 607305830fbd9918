"""Jobs that ingest raw review files into review tables.

The input is a directory tree with one review per file: ``train/pos/<number>_<rating>.txt``,
``train/neg/<number>_<rating>.txt`` and ``test/<number>.txt``. Each job reads it from the
``review_files`` table, or directly from the ``tree`` directory if one is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sentifold.functions.scores import rating_to_soft_labels
from sentifold.guards import require_empty
from sentifold.operators import ingest
from sentifold.operators.folds import shuffled
from sentifold.operators.ordering import with_global_row_number
from sentifold.operators.reviews import ExampleSource, union_splits
from sentifold.runtime import run_in_parallel, materialize, self_cleaning, stage
from sentifold.settings import SHUFFLE_SEED
from sentifold.sources.outputs import Output
from sentifold.sources.tables import read_table
from sentifold.sources.trees import read_tree

RATING_CLASSES = 6


def scan_review_files(
    spark: SparkSession, data_dir: str, tree: str | None = None
) -> DataFrame:
    """Validate each input file and parse its class, id and rating from its path.

    ``status`` is 'ignored' for anything but a text file directly in a review directory, 'bad_name' if the name
    matches no pattern, 'unreadable' if the file is not UTF-8, and 'ok' otherwise. The remaining columns are
    populated only for 'ok' files. Both classes number their files from 0, so positive ids are offset by 12500.

    Returns (file_path, status, split, review_id, sentiment, score, text).
    """
    # Opening millions of small files is slow, so stage the directory contents to read them only once.
    files = (
        stage(read_tree(spark, tree, ".txt"))
        if tree
        else read_table(spark, data_dir, "review_files")
    )
    return ingest.classify_files(files)


def duplicate_review_ids(
    spark: SparkSession, data_dir: str, tree: str | None = None
) -> DataFrame:
    """Find review ids shared by multiple files, which could otherwise cause silent data loss.

    Ids are compared numerically, so 7 and 07 collide, as do positive 7 and negative 12507.

    Returns (split, review_id, n_files, file_paths, same_folder, across_classes).
    """
    return ingest.find_duplicate_ids(scan_review_files(spark, data_dir, tree))


def soft_rating_labels(
    spark: SparkSession, data_dir: str, tree: str | None = None
) -> DataFrame:
    """Encode each labelled file's rating, halved to a 0-5 scale, as soft labels over six ordinal classes.

    The weight is split between the two classes adjacent to the rating, so a classifier can learn a graded score.

    Returns (file_path, rating, weights).
    """
    labelled_files = ingest.accepted(scan_review_files(spark, data_dir, tree)).filter(
        col("split") == "train"
    )
    ratings = labelled_files.select("file_path", (col("score") / 2).alias("rating"))
    return ratings.withColumn(
        "weights", rating_to_soft_labels(col("rating"), RATING_CLASSES)
    )


@self_cleaning
def ingest_review_tree(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tree: str | None = None,
    seed: int = SHUFFLE_SEED,
    strict: bool = False,
) -> DataFrame:
    """Ingest the review files into a shuffled train table and a test table ordered by id.

    Files that share an id within a directory are all rejected, or fail the job if ``strict`` is set. If a negative
    and a positive file share an id, the negative one is kept. The shuffled order depends only on ``seed`` and the ids.

    Overwrites ``train_reviews`` and ``test_reviews``, which store their order in ``row_no`` and let other jobs
    use ``out`` as their ``data_dir``, and ``quarantine``, which records why each excluded file was rejected.

    Returns (split, review_id, pos, sentiment, text).
    """
    output = Output.of_job(spark, out)
    scanned_files = scan_review_files(spark, data_dir, tree)
    # Deduplicate and sort without the text column so that it is shuffled only once.
    resolved_files = materialize(
        ingest.resolve_duplicate_ids(scanned_files.drop("text"))
    )
    rejected_files = ingest.get_rejected_files(resolved_files)
    if strict:
        require_empty(
            rejected_files.filter(col("reason") == ingest.STATUS_DUPLICATE_ID),
            "an id is repeated within a folder",
        )

    def get_accepted_files(split: str) -> DataFrame:
        return ingest.accepted(resolved_files).filter(col("split") == split)

    def write_split(split: str, ordered_files: DataFrame, *columns: str) -> DataFrame:
        texts = scanned_files.filter(col("file_path").startswith(f"{split}/")).select(
            "file_path", "text"
        )
        reviews = ordered_files.join(texts, "file_path").selectExpr(
            "review_id", "pos as row_no", *columns, "text"
        )
        return (output / f"{split}_reviews").write(reviews)

    train, test, _ = run_in_parallel(
        spark,
        [
            lambda: write_split(
                "train", shuffled(get_accepted_files("train"), seed), "sentiment"
            ),
            lambda: write_split(
                "test",
                with_global_row_number(get_accepted_files("test"), "review_id", "pos"),
            ),
            lambda: (output / "quarantine").write(rejected_files),
        ],
    )
    return union_splits(train, test).selectExpr(
        "split", "review_id", "row_no as pos", "sentiment", "text"
    )


@self_cleaning
def upsert_train_reviews(
    spark: SparkSession, data_dir: str, out: str | None = None, tree: str | None = None
) -> DataFrame:
    """Upsert the labelled input files into the train table; incoming rows take precedence and nothing is deleted.

    Existing reviews keep their ``row_no`` and new ones are appended in shuffled order. ``outcome`` is 'inserted',
    'updated' or 'kept'. The upsert is idempotent: rerunning it on the same files marks every row 'kept'.

    Writes ``train_reviews``. The first upsert into ``out`` starts from the input table and later ones from
    the merged table, which stays readable until the new version is fully written.

    Returns (review_id, row_no, sentiment, text, outcome).
    """
    output = Output.of_job(spark, out)
    target = output / "train_reviews"
    existing_reviews = read_table(
        spark, output.folder if target.exists() else data_dir, "train_reviews"
    )
    labelled_files = scan_review_files(spark, data_dir, tree).filter(
        col("file_path").startswith("train/")
    )
    incoming_reviews = stage(
        ingest.accepted(ingest.resolve_duplicate_ids(labelled_files)).select(
            "review_id", "sentiment", "text"
        )
    )
    return target.write(
        ingest.upsert_reviews(existing_reviews, incoming_reviews, SHUFFLE_SEED)
    )


def adapt_labeled_documents(
    spark: SparkSession, data_dir: str, held_out: int = 0
) -> DataFrame:
    """Convert the ``documents`` dataset and its quality ``labels`` to the example format used for reviews.

    Labelled documents are split into five folds by ``doc_id``: the ``held_out`` fold is 'val' and the others
    are 'train'. Unlabelled documents are 'test' and get the label -1. Text is cleaned the same way as for reviews.

    Returns (guid, split, text_a, label).
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return ExampleSource.of_documents(documents, labels, "quality").examples(held_out)

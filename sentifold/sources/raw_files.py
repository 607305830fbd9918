"""Readers that map raw files to the input table schemas, so jobs can use either source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    count,
    explode,
    from_json,
    ifnull,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    shiftrightunsigned,
    split,
    substr,
    url_decode,
    xxhash64,
    zeroifnull,
)

from sentifold.guards import DataError
from sentifold.runtime import materialize, pin_plan
from sentifold.settings import PREDICTION_FILE_KEY
from sentifold.sources import filesystem
from sentifold.sources.outputs import Output

MAX_WHOLE_FILE_BYTES = 64 * 2**20

_PART_FILE_PATTERN = r"/part-([0-9]{5,9})-[-0-9a-f]{36}[^/]*\z"


def _relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Return a file's path relative to ``root``, or its name if ``root`` is the file itself."""
    _, root_path = filesystem.split_uri(spark, root)
    path = regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
    relative_path = substr(decoded_path, lit(len(root_path.rstrip("/")) + 2))
    return ifnull(nullif(relative_path, lit("")), lit(root_path.rpartition("/")[2]))


def read_lines(spark: SparkSession, root: str, with_place: bool = False) -> DataFrame:
    """Read a UTF-8 file or directory tree as (file_name, line_no, line), with 0-based line numbers.

    Spark part files in a directory are treated as one file named after that directory. For a published output,
    only the latest version is read. Large files are read in parallel blocks; lines are numbered within each block
    and then offset, which avoids shuffling them. The offsets are broadcast, one per block that Spark lists.

    ``with_place`` adds ``place``, the 1-based position within a block. One task holds a block's lines in that order.
    """
    root = (Output(spark, root).versions() or [root])[-1]
    raw_df = spark.read.text(
        filesystem.literal_path(root), lineSep="\n", recursiveFileLookup=True
    )
    # Block boundaries depend on the number of cores, which may change between counting the lines and reading them.
    lines_df = pin_plan(
        raw_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
            col("value").cast("binary"),
        )
    )
    block_key = ["file_path", "file_block_start"]
    uri = regexp_replace("file_path", _PART_FILE_PATTERN, "")
    part_no = zeroifnull(
        regexp_extract("file_path", _PART_FILE_PATTERN, 1).try_cast("int")
    )
    preceding_window = (
        Window.partitionBy(uri)
        .orderBy(part_no, *block_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats_df = lines_df.groupBy(*block_key).agg(
        count("*").alias("size"), F.min("read_order").alias("first_read")
    )
    offsets_df = block_stats_df.withColumns(
        {
            "file_name": _relative_path(spark, root, uri),
            "lines_before": zeroifnull(F.sum("size").over(preceding_window)),
        }
    )
    numbered_df = lines_df.join(
        broadcast(materialize(offsets_df)), block_key
    ).selectExpr(
        "file_name",
        "read_order - first_read + lines_before as line_no",
        "string(value) as line",
        "read_order - first_read + 1 as place",
    )
    return numbered_df if with_place else numbered_df.drop("place")


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a directory with one JSON-lines log per run as (run_id, line_no, line).

    The run id is parsed from file names like ``<id>.jsonl`` or ``run_<id>.jsonl``. Any other file gets a
    negative id derived from a hash of its path.
    """
    parsed_id = regexp_extract(
        "file_name", r"^(?:run[_-]?)?([0-9]{1,18})\.\w+\z", 1
    ).try_cast("bigint")
    fallback_id = -1 - shiftrightunsigned(xxhash64("file_name"), 1)
    return read_lines(spark, root).select(
        coalesce(parsed_id, fallback_id).alias("run_id"), "line_no", "line"
    )


def read_probability_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all prediction files under ``root`` as one table of (model, split, fold, id, probability).

    ``root`` is either a job's published ``probabilities`` output, or contains CSV files with the header
    ``Id,Probability`` partitioned as ``model=<name>/split=<val or test>/fold=<number>``.
    """
    output = Output(spark, root)
    if output.exists():
        df = output.read()
    else:
        schema = "Id bigint, Probability double, model string, split string, fold int"
        df = spark.read.csv(
            filesystem.literal_path(root),
            schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
    return df.selectExpr(*PREDICTION_FILE_KEY, "Id as id", "Probability as probability")


def _read_whole_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a tokenizer file as one row, failing if too large for a task. Its size is independent of review count."""
    if filesystem.total_bytes(spark, path) > MAX_WHOLE_FILE_BYTES:
        raise DataError(f"{path} has more than {MAX_WHOLE_FILE_BYTES} bytes")
    return spark.read.text(filesystem.literal_path(path), wholetext=True)


def read_small_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole tokenizer file as (line_no, line). A trailing newline produces an empty last line."""
    content_df = _read_whole_file(spark, path)
    lines_df = content_df.select(
        posexplode(split("value", "\n")).alias("line_no", "line")
    )
    return lines_df.withColumn("line_no", col("line_no").cast("bigint"))


def read_piece_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a WordPiece vocabulary file with one token per line as (token, line_no)."""
    lines_df = read_small_file(spark, path).withColumn(
        "token", btrim("line", lit("\r"))
    )
    return lines_df.filter(col("token") != "").select("token", "line_no")


def read_json_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a file containing a single symbol-to-code JSON object as (symbol, code)."""
    content_df = _read_whole_file(spark, path)
    entries = from_json("value", "map<string, bigint>", {"mode": "FAILFAST"})
    return content_df.select(explode(entries).alias("symbol", "code"))

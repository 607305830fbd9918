"""Distributed listing and reading of directory trees with very many small files.

Spark's built-in file sources collect every path on the driver and skip empty files. These readers use PyArrow
file systems on the executors instead, so the tree must be accessible from there: on a shared mount, HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from sentifold.runtime import get_shuffle_partitions, create_local_dataframe, stage
from sentifold.sources import filesystem

FILES_PER_BATCH = 1000

_ENTRY_SCHEMA = "file_path string, is_folder boolean, length long, modified long"


def _open_filesystem(root: tuple[str, str]) -> fs.FileSystem:
    """Open a file system rooted at the (URI, path) pair returned by :func:`filesystem.split_uri`."""
    fs_uri, root_path = root
    file_system, bucket = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", fs_uri))
    return fs.SubTreeFileSystem(bucket.rstrip("/") + root_path, file_system)


def _list_folders(
    root: tuple[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = _open_filesystem(root)
    for directory in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        entries = iter(file_system.get_file_info(fs.FileSelector(directory)))
        while chunk := list(islice(entries, FILES_PER_BATCH)):
            rows = [
                (
                    info.path,
                    info.type == fs.FileType.Directory,
                    info.size or 0,
                    info.mtime_ns or 0,
                )
                for info in chunk
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))),
                ["file_path", "is_folder", "length", "modified"],
            )


def _read_files(
    root: tuple[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system = _open_filesystem(root)

    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()

    for batch in batches:
        for chunk in pa.table(batch).to_batches(FILES_PER_BATCH):
            yield chunk.append_column(
                "content",
                pa.array(map(read_bytes, chunk["file_path"].to_pylist()), pa.binary()),
            )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` breadth-first and return a staged manifest of (file_path, length, modified)."""
    list_folders = partial(_list_folders, filesystem.split_uri(spark, root))
    dirs_df = create_local_dataframe(spark, [("",)], "file_path string")
    level_dfs = []
    while not dirs_df.isEmpty():
        level_dfs.append(
            stage(
                dirs_df.repartition(
                    get_shuffle_partitions(spark), "file_path"
                ).mapInArrow(list_folders, _ENTRY_SCHEMA)
            )
        )
        dirs_df = level_dfs[-1].filter("is_folder").select("file_path")
    return reduce(DataFrame.union, level_dfs).filter("not is_folder").drop("is_folder")


def read_tree(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Read all files under ``root`` as (file_path, body). Only valid UTF-8 files ending in ``suffix`` have a body."""
    paths_df = list_tree(spark, root).select("file_path")
    has_suffix = col("file_path").endswith(suffix)
    repartitioned_df = paths_df.filter(has_suffix).repartition(
        get_shuffle_partitions(spark), "file_path"
    )
    files_df = repartitioned_df.mapInArrow(
        partial(_read_files, filesystem.split_uri(spark, root)),
        "file_path string, content binary",
    )
    decoded_df = files_df.select(
        "file_path", try_validate_utf8(col("content").cast("string")).alias("body")
    )
    return decoded_df.unionByName(
        paths_df.filter(~has_suffix), allowMissingColumns=True
    )

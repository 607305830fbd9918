"""Spark session utilities for all jobs: shared storage, lineage truncation and parallel actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sentifold.sources import filesystem

SMALL_BYTES_PER_CORE = 64 * 2**20

# Thread-local Spark property, inherited by actions submitted through :func:`run_in_parallel`.
_RELEASED_FOLDER = "sentifold.releasedFolder"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with SparkContext._lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="sentifold-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under :func:`shared_folder`."""
    return f"{shared_folder(spark)}/sentifold/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss.

    This is the faster way to truncate lineage when the data is read back in full; otherwise use :func:`stage`.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def pin_plan(rows: DataFrame) -> DataFrame:
    """Plan ``rows`` once without persisting, so all consumers share the same input splits and shuffle files.

    Work after the last shuffle is recomputed for each consumer. Data lost with an executor is also recomputed.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so later counts and rankings can prune the text columns."""
    staging_dir = rows.sparkSession.sparkContext.getLocalProperty(_RELEASED_FOLDER)
    return _write_and_read(
        rows,
        (
            f"{staging_dir}/{uuid.uuid4().hex}"
            if staging_dir
            else new_shared_path(rows.sparkSession)
        ),
    )


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`stage` to a new staging directory that is deleted on exit."""
    staging_dir = new_shared_path(spark)
    previous_dir = spark.sparkContext.getLocalProperty(_RELEASED_FOLDER)
    spark.sparkContext.setLocalProperty(_RELEASED_FOLDER, staging_dir)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_RELEASED_FOLDER, previous_dir)
        filesystem.remove(spark, staging_dir)


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run inside :func:`releasing`. Its result must not depend on any table it staged."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with releasing(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage one table as in :func:`stage` and delete it on exit, leaving other staged tables intact."""
    path = new_shared_path(rows.sparkSession)
    try:
        yield _write_and_read(rows, path)
    finally:
        filesystem.remove(rows.sparkSession, path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.literal_path(path)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(
    rows: DataFrame, *key: str, bytes_per_core: int | None = None
) -> DataFrame:
    """Repartition a small table across all cores by a unique key, before expensive per-row work.

    A small table often has a single row group and is therefore read by a single task. A table with a larger
    size estimate already has enough parallelism and is returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    is_small = estimated_bytes < n_cores * (bytes_per_core or SMALL_BYTES_PER_CORE)
    return rows.repartition(n_cores, *key) if is_small else rows


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    tasks = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from sequences or mappings as a local relation, so Spark knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    columns = {name: [row[name] for row in records] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)

"""Versioned outputs that are replaced without deleting data or exposing partial writes.

Each write goes to a new directory ``v000001``, ``v000002``, ... and is committed once its ``_DONE`` marker exists.
If a job fails midway, the previous version remains current and the next run simply writes the next
version. A version replaces either the entire output or only the partitions it specifies.
"""

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from sentifold.runtime import new_shared_path
from sentifold.sources import filesystem

DONE_MARKER = "_DONE"
DETAILS_FILE = "_details.json"
VERSION_PATTERN = "v" + "[0-9]" * 6

# Writing dominates the cost of token array tables, and Spark writes them twice as fast in ORC format.
TOKEN_ARRAY_FORMAT = "orc"

# A partition filter: matches the partitions where each named column has one of the listed values.
Scope = Mapping[str, list[Any]]
ALL_SCOPES: Sequence[Scope] = ({},)


@dataclass(frozen=True)
class Output:
    """A versioned output directory. ``output / "name"`` is an output nested inside it."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_job(cls, spark: SparkSession, folder: str | None) -> "Output":
        """Return the output at ``folder``, defaulting to a new path in the session's shared directory."""
        return cls(spark, str(folder or new_shared_path(spark)).rstrip("/"))

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.folder}/{name}")

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        markers = filesystem.find(
            self.spark, self.folder, f"{VERSION_PATTERN}/{DONE_MARKER}"
        )
        return [f"{self.folder}/{marker.split('/')[0]}" for marker in markers]

    def exists(self, **expected: Any) -> bool:
        """Return whether a committed version exists and the latest one has the ``expected`` metadata."""
        return bool(self.versions()) and (
            not expected or expected.items() <= self.details().items()
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no finished result in {self.folder}")
        return versions[-1]

    def details(self, version: str | None = None) -> dict[str, Any]:
        """Return the metadata published with a version (the latest by default)."""
        return json.loads(
            filesystem.read_text(
                self.spark, f"{version or self.latest()}/{DETAILS_FILE}"
            )
        )

    def publish(
        self,
        write_fn: Callable[[str], Any],
        replaces: Sequence[Scope] = ALL_SCOPES,
        **metadata: Any,
    ) -> str:
        """Write a new version using ``write_fn``, commit it and return its path.

        The version supersedes every partition matching a scope in ``replaces``, even those for which it has
        no data. All other partitions from earlier versions remain current.
        """
        version_dirs = filesystem.find(self.spark, self.folder, VERSION_PATTERN)
        path = (
            f"{self.folder}/v{int(version_dirs[-1][1:]) + 1 if version_dirs else 1:06d}"
        )
        write_fn(path)
        filesystem.create_text(
            self.spark,
            f"{path}/{DETAILS_FILE}",
            json.dumps({**metadata, "replaces": replaces}),
        )
        filesystem.create_text(self.spark, f"{path}/{DONE_MARKER}", "")
        return path

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        replaces: Sequence[Scope] = ALL_SCOPES,
        **metadata: Any,
    ) -> DataFrame:
        """Write ``df`` as a table via :meth:`publish` and return a DataFrame backed by the written files."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        table_metadata = {"schema": df.schema.jsonValue(), "format": file_format}
        return self._scan(
            table_metadata,
            self.publish(
                writer.format(file_format).save, replaces, **table_metadata, **metadata
            ),
        )

    def read(self) -> DataFrame:
        """Read the current snapshot: the latest version plus any earlier partitions not yet superseded."""
        version_dfs, replaced_scopes = [], []
        for version in reversed(self.versions() or [self.latest()]):
            metadata = self.details(version)
            scopes = metadata.get("replaces", ALL_SCOPES)
            if not version_dfs or not all(
                _is_covered(scope, replaced_scopes) for scope in scopes
            ):
                df = self._scan(metadata, version)
                version_dfs.append(
                    df.filter(~in_scopes(replaced_scopes)) if replaced_scopes else df
                )
                replaced_scopes += scopes
            if _is_covered({}, replaced_scopes):
                break
        return reduce(DataFrame.unionByName, version_dfs)

    def read_or_write(
        self,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        **origin: Any,
    ) -> DataFrame:
        """Read the committed table if its metadata matches ``origin``; otherwise build and publish it."""
        return (
            self.read()
            if self.exists(**origin)
            else self.write(build_fn(), partition_by, **origin)
        )

    def partition_folder(self, **partition: Any) -> str:
        """Return the current directory of a partition, for consumers that read the files directly."""
        partition_scope = {column: [value] for column, value in partition.items()}
        for version in reversed(self.versions()):
            if _is_covered(
                partition_scope, self.details(version).get("replaces", ALL_SCOPES)
            ):
                return "/".join(
                    [
                        version,
                        *(f"{column}={value}" for column, value in partition.items()),
                    ]
                )
        raise FileNotFoundError(f"no finished result for {partition} in {self.folder}")

    def _scan(self, metadata: Mapping[str, Any], version: str) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        path = filesystem.literal_path(version)
        quoted_columns = ["`" + name.replace("`", "``") + "`" for name in schema.names]
        return self.spark.read.load(
            path, metadata["format"], schema, basePath=version
        ).select(quoted_columns)


def _is_covered(scope: Scope, other_scopes: Sequence[Scope]) -> bool:
    """Return whether ``scope`` is fully contained in one of ``other_scopes``."""
    return any(
        all(
            column in scope and set(scope[column]) <= set(values)
            for column, values in other.items()
        )
        for other in other_scopes
    )


def in_scopes(scopes: Sequence[Scope]) -> Column:
    """Build a predicate that matches rows in any of the scopes."""
    scope_conditions = (
        [col(column).isin(values) for column, values in scope.items()]
        for scope in scopes
    )
    return reduce(
        operator.or_,
        (
            reduce(operator.and_, conditions, lit(True))
            for conditions in scope_conditions
        ),
        lit(False),
    )

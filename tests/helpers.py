"""Helpers for writing small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sentifold.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}


def to_arrow_table(name, rows):
    schema = pa.schema(
        [
            (field.split()[0], ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(", ")
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def deliver(folder, name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def read_table_rows(folder, name):
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return to_tuples(pq.read_table(f"{folder}/{name}.parquet", columns=columns))


def collect_rows(df):
    return to_tuples(df.toArrow())


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{files}'")
        return pa.table(connection.sql(sql))


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    return left == right


def _sort_key(row):
    exact_reprs = [
        repr(value)
        for value in row
        if isinstance(value, (int, str)) or hasattr(value, "hour")
    ]
    return [text.split(", tzinfo")[0] for text in exact_reprs], [
        value for value in row if isinstance(value, float)
    ]


def assert_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = list(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def assert_matches_sql(df, folder, sql):
    expected = run_sql(folder, sql)
    assert df.columns == expected.column_names
    assert_rows(df, to_tuples(expected))


def read_part_files(folder):
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]


def read_csv_rows(folder):
    """Return the (Id, Category) rows from the CSV part files in write order."""
    rows = []
    for part in read_part_files(folder):
        header, *lines = part.splitlines()
        assert header == "Id,Category"
        rows += [
            tuple(int(value) if value else None for value in line.split(","))
            for line in lines
        ]
    return rows


def within_five_sigma(count, probabilities):
    """Return whether ``count`` is within five standard deviations of the mean for independent Bernoulli trials."""
    probabilities = list(probabilities)
    return (
        abs(count - sum(probabilities))
        <= 5 * math.sqrt(sum(p * (1 - p) for p in probabilities)) + 1e-9
    )


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as if every executor had been replaced."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.sc().env().blockManager()
    java_context.sc().env().mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in list(java_context.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)


# Mimic a cluster: many tasks, no automatic broadcast joins, and vocabularies that are too large to broadcast.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sentifold.broadcastBytes": "1500",
}

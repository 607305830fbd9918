"""Partitioned key-value tables for datasets too large to store as one Spark row per record.

A table is hash-partitioned by key into cells, each stored as one compressed row of bounded size. Records are sent
to cells in shuffle blocks (see :mod:`~sentifold.llm.parcels`); a record's leading fields are its key. Each sender
emits a key at most once, so even a hot key adds no more than one record per sender to its cell.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from sentifold.functions.draws import random_int
from sentifold.llm import arrays
from sentifold.llm.frames import materialize_table
from sentifold.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Mail,
    Route,
    compress_records,
    decompress_records,
)

CELL_SCHEMA = "address long, records binary"


def make_cell_row(address: pa.Scalar, records: np.ndarray) -> pa.Table:
    """Compress ``records`` into a single row matching :data:`CELL_SCHEMA`."""
    return pa.table({"address": [address], "records": [compress_records(records)]})


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning scheme: the number of key fields and the number of cells."""

    key_width: int
    n_cells: int

    def hashes(self, records: np.ndarray) -> np.ndarray:
        """Hash each record's key. Each cell holds a range of hashes, sorted in ascending order."""
        return arrays.hash_tuples(records[: self.key_width])

    def cells_of(self, records: np.ndarray) -> np.ndarray:
        """Return the cell address for each record."""
        return ((self.hashes(records) >> 32) * self.n_cells >> 32).view(np.int64)

    def send(
        self, senders: DataFrame, extract_records: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Extract the records from each row of ``senders`` and route them to their cells as shuffle blocks.

        ``senders`` must be materialized and have a unique ``address`` per row.
        """
        route = Route.between(senders.count(), self.n_cells)

        def build_shuffle_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, address in enumerate(batch["address"].to_pylist()):
                    records = extract_records(pa.table(batch.slice(index, 1)))
                    yield route.post(address, self.cells_of(records), records)

        return route.deliver(
            senders.mapInArrow(build_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA)
        )

    def summed(self, blocks: DataFrame) -> DataFrame:
        """Sum shuffle blocks of (key, count) records by key, returning a table matching :data:`CELL_SCHEMA`."""

        def sum_counts(cell_blocks: pa.Table) -> pa.Table:
            records = decompress_records(cell_blocks)
            first_indices, inverse = arrays.distinct(self.hashes(records))
            totals = records.take(first_indices, axis=1)
            totals[-1] = np.bincount(inverse, records[-1])
            return make_cell_row(cell_blocks["address"][0], totals)

        empty_records = lit(
            compress_records(np.empty((self.key_width + 1, 0), np.uint64))
        )
        empty_cells = blocks.sparkSession.range(self.n_cells).select(
            "id", empty_records
        )
        return (
            blocks.select("address", "records")
            .union(empty_cells)
            .groupBy("address")
            .applyInArrow(sum_counts, CELL_SCHEMA)
        )

    def look_up(
        self,
        table: DataFrame,
        requesters: DataFrame,
        prepare_lookup: Callable[
            [pa.Table], tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]
        ],
        schema: str,
    ) -> DataFrame:
        """Run a batched key lookup against ``table`` for each row of ``requesters``.

        ``requesters`` must be materialized and have a unique ``address`` per row. ``prepare_lookup`` takes one row
        and returns one or more distinct keys, plus a callback that maps their values to rows of ``schema``. It is
        called twice: once to send the keys and once when the values arrive. Values for missing keys default to 0.
        If requesters outnumber cells, the cells may be replicated to limit the number of keys per task.
        """
        n_requesters = requesters.count()
        n_replicas = max(1, math.ceil(n_requesters / self.n_cells / 2))
        response_route = Route.between(self.n_cells * n_replicas, n_requesters)

        def serve_requests(blocks: pa.Table, cell: pa.Table) -> pa.Table:
            if not blocks.num_rows:
                return blocks.drop_columns("copy")
            requests = Mail.opened(blocks)
            records = decompress_records(cell)
            match_indices = arrays.find_sorted_indices(
                self.hashes(records), self.hashes(requests.records)
            )
            origin = cell["address"][0].as_py() * n_replicas + cell["copy"][0].as_py()
            values = arrays.take_or_zero(records[self.key_width :], match_indices)
            return pa.table(response_route.post(origin, requests.origins, values))

        def process_responses(requester: pa.Table, blocks: pa.Table) -> pa.Table:
            (keys, callback), responses = prepare_lookup(requester), Mail.opened(blocks)
            response_indices = np.empty(keys.shape[1], np.int64)
            response_indices[np.argsort(self.cells_of(keys), kind="stable")] = (
                np.argsort(responses.origins, kind="stable")
            )
            return pa.table(callback(responses.records.take(response_indices, axis=1)))

        replicas = table.select(
            "address",
            "records",
            explode(sequence(lit(0), lit(n_replicas - 1))).alias("copy"),
        )
        replica_id = random_int(n_replicas, "sender").cast("int")
        request_blocks = self.send(
            requesters, lambda requester: prepare_lookup(requester)[0]
        ).withColumn("copy", replica_id)
        by_cell = request_blocks.groupBy("address", "copy").cogroup(
            replicas.groupBy("address", "copy")
        )
        response_blocks = response_route.deliver(
            materialize_table(
                by_cell.applyInArrow(serve_requests, SHUFFLE_BLOCK_SCHEMA)
            )
        )
        return (
            requesters.groupBy("address")
            .cogroup(response_blocks.groupBy("address"))
            .applyInArrow(process_responses, schema)
        )

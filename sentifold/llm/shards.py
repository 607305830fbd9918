"""Store a corpus in shards and reshard it with minimal data movement.

Documents are grouped into blocks by text hash, so duplicates are co-located. Each file holds whole blocks from
one shard. Resharding reads only the block sizes, uses :mod:`~sentifold.llm.transfers` to plan how many bytes move
between shards, selects blocks for those transfers, and rewrites the files that contain them. All other files are
left untouched. The new files are committed atomically once they are complete.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from sentifold.functions.draws import random_int
from sentifold.guards import collect_bounded
from sentifold.llm.frames import low_disk_usage
from sentifold.llm.transfers import plan_transfers
from sentifold.operators.ordering import BUCKET_COLUMN, with_group_row_number
from sentifold.runtime import create_local_dataframe, staged
from sentifold.sources.outputs import ALL_SCOPES, Output, Scope, in_scopes

ID_BYTES = 8
FILE_BYTES = 256 * 2**20
BLOCKS_PER_SHARD = 256
MAX_BLOCKS = 2_000_000


class Block(NamedTuple):
    """The location and size of a group of documents that is moved as a unit."""

    shard: int
    file_no: int
    block: int
    size: int


def _collect_blocks(df: DataFrame) -> list[Block]:
    block_sizes = df.groupBy("shard", "file_no", "block").agg(
        F.sum("size").alias("size")
    )
    collected = collect_bounded(block_sizes, MAX_BLOCKS, "the list of blocks")
    return sorted(map(Block, *collected.to_pydict().values()))


def plan_block_moves(
    blocks: Iterable[Block], transfers: Mapping[tuple[int, int], int]
) -> dict[int, int]:
    """Return the target shard of each block to move, matching each transfer to within half a block.

    Blocks are selected file by file to limit rewrites, and largest first within each file.
    """
    blocks_by_shard = defaultdict(list)
    for block in sorted(
        blocks, key=lambda block: (block.file_no, -block.size, block.block)
    ):
        blocks_by_shard[block.shard].append(block)
    moves, carryover = {}, Counter()
    for (source, target), n_bytes in sorted(
        transfers.items(), key=lambda transfer: (-transfer[1], transfer[0])
    ):
        remaining_bytes = n_bytes + carryover[source]
        retained = []
        tolerance = (
            min((block.size for block in blocks_by_shard[source]), default=0) / 2
        )
        for block in blocks_by_shard[source]:
            if block.size <= remaining_bytes + tolerance:
                moves[block.block], remaining_bytes = (
                    target,
                    remaining_bytes - block.size,
                )
            else:
                retained.append(block)
        if (
            retained
            and (smallest := min(retained, key=lambda block: block.size)).size
            < 2 * remaining_bytes
        ):
            moves[smallest.block], remaining_bytes = (
                target,
                remaining_bytes - smallest.size,
            )
            retained.remove(smallest)
        blocks_by_shard[source], carryover[source] = retained, remaining_bytes
    return moves


@dataclass(frozen=True)
class ShardSet:
    """A sharded corpus directory. Rows have their original columns plus (size, block, shard, file_no)."""

    output: Output
    file_bytes: int = FILE_BYTES

    def create(self, docs: DataFrame, n_shards: int) -> None:
        """Write (doc_id, text, ...) to hash-partitioned shards, which are only approximately balanced.

        A document's size is the UTF-8 byte length of its text (zero if null) plus the size of its id. Duplicates of
        a text that would fill more than a quarter of a shard are salted by id across several blocks. Every row is
        stored, including duplicates and rows with a null id. The added columns overwrite any of the same name.
        """
        size = (zeroifnull(octet_length("text")) + ID_BYTES).cast("long")
        hashed = docs.drop("shard", "file_no").withColumns(
            {"size": size, "block": xxhash64("text")}
        )
        with low_disk_usage(docs.sparkSession), staged(
            hashed.select("doc_id", "size", "block")
        ) as sizes:
            total_bytes = sizes.agg(zeroifnull(F.sum("size"))).first()[0]
            n_blocks = max(
                n_shards * BLOCKS_PER_SHARD, math.ceil(total_bytes / self.file_bytes)
            )
            size_by_hash = sizes.groupBy("block").agg(F.sum("size").alias("size"))
            hot_keys = [
                row.block
                for row in size_by_hash.filter(
                    col("size") > total_bytes / n_shards / 4
                ).collect()
            ]
            block = random_int(
                n_blocks, "block", when(col("block").isin(hot_keys), col("doc_id"))
            )
            assigned = sizes.withColumn("block", block).withColumns(
                {"shard": col("block") % n_shards, "file_no": lit(0)}
            )
            self._write(
                hashed.withColumn("block", block),
                _collect_blocks(assigned),
                0,
                ALL_SCOPES,
            )

    def read(self) -> DataFrame:
        """Read all documents. Filtering on ``shard`` prunes the files of other shards."""
        return self.output.read()

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Return the smallest equal capacities that fit the corpus into ``n_shards`` shards."""
        return [
            -(-self.read().agg(zeroifnull(F.sum("size"))).first()[0] // n_shards)
        ] * n_shards

    def reshard(
        self, capacities: Sequence[int], zones: Mapping[int, Hashable] | None = None
    ) -> int:
        """Rebalance the corpus into shards 0, 1, ... with the given byte capacities, as closely as whole blocks allow.

        Shards beyond the end of ``capacities`` are drained. Moves within the same zone are preferred.
        Returns the number of bytes moved between shards.
        """
        df, shard_sizes = self.read(), Counter()
        blocks = _collect_blocks(df)
        for block in blocks:
            shard_sizes[block.shard] += block.size
        moves = plan_block_moves(blocks, plan_transfers(shard_sizes, capacities, zones))
        if affected_files := {
            block.file_no for block in blocks if block.block in moves
        }:
            rewritten = [
                b._replace(shard=moves.get(b.block, b.shard))
                for b in blocks
                if b.file_no in affected_files
            ]
            scope = {"file_no": sorted(affected_files)}
            next_file_no = max(block.file_no for block in blocks) + 1
            self._write(
                df.filter(in_scopes([scope])).drop("shard", "file_no"),
                rewritten,
                next_file_no,
                [scope],
            )
        return sum(block.size for block in blocks if block.block in moves)

    def _write(
        self,
        df: DataFrame,
        blocks: Iterable[Block],
        first_file_no: int,
        replaces: Sequence[Scope],
    ) -> None:
        """Write the rows of the given blocks to new files in their assigned shards."""
        files = {}
        shard_sizes = Counter()
        assignments = []
        for block in sorted(blocks):
            file_no = files.setdefault(
                (block.shard, shard_sizes[block.shard] // self.file_bytes),
                first_file_no + len(files),
            )
            shard_sizes[block.shard] += block.size
            assignments.append((block.block, block.shard, file_no))
        spark = df.sparkSession
        assigned = df.join(
            broadcast(
                create_local_dataframe(
                    spark, assignments, "block long, shard int, file_no int"
                )
            ),
            "block",
        )
        partitioned = assigned.repartitionById(
            max(len(files), 1), col("file_no") - first_file_no
        )
        ordered = partitioned.sortWithinPartitions(
            "shard", "file_no", "block", "doc_id"
        )
        with low_disk_usage(spark):
            scopes = [*replaces, {"file_no": list(files.values())}]
            self.output.write(ordered, ["shard", "file_no"], replaces=scopes)


def with_slots(df: DataFrame) -> DataFrame:
    """Add ``slot``, a zero-based row number within each shard of a :class:`ShardSet`, ordered by block and id."""
    return with_group_row_number(
        df.withColumn(BUCKET_COLUMN, col("block")), ["shard"], ["doc_id"], "slot"
    )

"""Shuffle integer records that are too numerous for one Spark row each, such as the n-grams of a corpus.

Within a task, records are the columns of a uint64 matrix. Tasks exchange them as compressed shuffle blocks, which
are ordinary rows that Spark groups by ``address``. If every sender wrote to every destination, blocks would shrink
to single records as the corpus grows. Each sender therefore writes at most :data:`FAN_OUT` blocks. When there are
more destinations, additional shuffle stages merge the blocks and repartition them more finely.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sentifold.functions.draws import random_int
from sentifold.llm import arrays

FAN_OUT = 256
SHUFFLE_BLOCK_SCHEMA = "address long, sender long, runs binary, records binary"

_LOW_BYTES = 3
_MIN_BLOCK_BYTES = 128


def _view_as_bytes(values: np.ndarray) -> np.ndarray:
    """Return a view of 64-bit integers with a trailing byte axis, least significant byte first."""
    return values[..., np.newaxis].view(np.uint8)


def compress_records(records: np.ndarray) -> bytes:
    """Compress a matrix of mostly small integers.

    Each of a row's three low byte planes is a zstd block with its own entropy statistics. These are followed by
    a bitmap of the values that need more bytes, and then the high bytes of those values.
    """
    is_wide = records >= 256**_LOW_BYTES
    parts = [
        row[:, byte_idx]
        for row in _view_as_bytes(records)
        for byte_idx in range(_LOW_BYTES)
    ]
    parts += [
        np.packbits(is_wide),
        _view_as_bytes(records.take(np.flatnonzero(is_wide)))[:, _LOW_BYTES:].T,
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(part.size for part in parts)
    )
    chunks = [np.array(records.shape, "<u4").tobytes()]
    for part in parts:
        chunks.append(compressor.compress(part.flatten()))
        if part.size >= _MIN_BLOCK_BYTES:
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress a matrix serialized by :func:`compress_records`."""
    data = packed.as_buffer()
    n_rows, n_records = np.frombuffer(data, "<u4", 2).tolist()
    records = np.zeros((n_rows, n_records), np.uint64)
    raw = np.frombuffer(zstandard.decompress(data[8:]), np.uint8)
    bitmap_start = _LOW_BYTES * records.size
    bitmap_end = bitmap_start + math.ceil(records.size / 8)
    for byte_idx, values in enumerate(
        raw[:bitmap_start].reshape(n_rows, _LOW_BYTES, n_records).swapaxes(0, 1)
    ):
        _view_as_bytes(records)[..., byte_idx] = values
    wide_idx = np.flatnonzero(np.unpackbits(raw[bitmap_start:bitmap_end]).view(bool))
    _view_as_bytes(records.ravel())[wide_idx, _LOW_BYTES:] = (
        raw[bitmap_end:].reshape(8 - _LOW_BYTES, len(wide_idx)).T
    )
    return records


def decompress_records(table: pa.Table, column: str = "records") -> np.ndarray:
    """Decompress and concatenate the records of one or more rows."""
    return np.hstack([unpack(packed) for packed in table[column]])


@dataclass(frozen=True)
class Mail:
    """Records tagged with a destination and an origin. Records that share both stay contiguous and in order."""

    destinations: np.ndarray
    origins: np.ndarray
    records: np.ndarray

    @classmethod
    def opened(cls, blocks: pa.Table) -> "Mail":
        """Decode one or more shuffle blocks (see :data:`SHUFFLE_BLOCK_SCHEMA`)."""
        destinations, origins, lengths = decompress_records(blocks, "runs").view(
            np.int64
        )
        return cls(
            np.repeat(destinations, lengths),
            np.repeat(origins, lengths),
            decompress_records(blocks),
        )

    def parcels(self, sender: int, n_buckets: int | None) -> pa.RecordBatch:
        """Encode one shuffle block per destination, or per hash bucket of destinations if ``n_buckets`` is set."""
        addresses = self.destinations
        if n_buckets:
            addresses = (arrays.mix64(addresses.view(np.uint64)) % n_buckets).view(
                np.int64
            )
        starts = np.flatnonzero(
            arrays.run_start_mask(self.destinations)
            | arrays.run_start_mask(self.origins)
        )
        lengths = np.diff(starts, append=len(addresses))
        order = np.lexsort(
            [self.origins[starts], self.destinations[starts], addresses[starts]]
        )
        starts, lengths = starts[order], lengths[order]
        runs = np.array(
            [self.destinations[starts], self.origins[starts], lengths]
        ).view(np.uint64)
        records = self.records.take(arrays.concat_ranges(starts, lengths), axis=1)
        offsets = arrays.lengths_to_offsets(lengths)

        block_starts = np.flatnonzero(arrays.run_start_mask(addresses[starts]))
        spans = list(pairwise([*block_starts, len(starts)]))
        return pa.record_batch(
            {
                "address": addresses[starts[block_starts]],
                "sender": np.full(len(block_starts), sender),
                "runs": pa.array(
                    [compress_records(runs[:, lo:hi]) for lo, hi in spans], pa.binary()
                ),
                "records": pa.array(
                    [
                        compress_records(records[:, offsets[lo] : offsets[hi]])
                        for lo, hi in spans
                    ],
                    pa.binary(),
                ),
            }
        )


@dataclass(frozen=True)
class Route:
    """A multi-stage shuffle plan for ``n_senders``. ``relays`` holds the bucket count of each intermediate stage."""

    n_senders: int
    relays: tuple[int, ...]

    @classmethod
    def between(cls, n_senders: int, n_destinations: int) -> "Route":
        """Build the plan with the fewest shuffle stages."""
        n_shuffles = max(1, math.ceil(math.log(max(n_destinations, 1), FAN_OUT)))
        fan_out = math.ceil(n_destinations ** (1 / n_shuffles))
        return cls(n_senders, tuple(fan_out**stage for stage in range(1, n_shuffles)))

    def post(
        self, origin: int, destinations: np.ndarray, records: np.ndarray
    ) -> pa.RecordBatch:
        """Encode a sender's records as blocks for the first shuffle stage."""
        outgoing = Mail(destinations, np.full(len(destinations), origin), records)
        return outgoing.parcels(origin, self.relays[0] if self.relays else None)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Reshuffle blocks until keyed by destination. Each intermediate group is about one sender's output in size."""
        for n_buckets, n_next_buckets in pairwise([*self.relays, None]):
            sender_group = random_int(self.n_senders // n_buckets + 1, "sender")
            blocks = _reshuffle_blocks(
                blocks.withColumn("sender", sender_group), n_next_buckets
            )
        return blocks


def _reshuffle_blocks(blocks: DataFrame, n_buckets: int | None) -> DataFrame:
    def repartition_group(group: pa.Table) -> pa.Table:
        return pa.table(
            Mail.opened(group).parcels(group["sender"][0].as_py(), n_buckets)
        )

    return blocks.groupBy("address", "sender").applyInArrow(
        repartition_group, SHUFFLE_BLOCK_SCHEMA
    )

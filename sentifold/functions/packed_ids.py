"""Binary encoding of token ids to reduce shuffle size. An ``array<short>`` takes more than twice the space."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType


def _get_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


def pack_ids(ids: Column, vocabulary_size: int) -> Column:
    """Encode a non-null id array as binary, using two bytes per id, or four if the vocabulary requires it."""
    id_dtype = _get_id_dtype(vocabulary_size)

    def pack_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets = batch.offsets.to_numpy() * id_dtype.itemsize
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(batch.values.to_numpy().astype(id_dtype)),
            ]
            yield pa.Array.from_buffers(pa.binary(), len(batch), buffers)

    return arrow_udf(pack_batches, BinaryType())(ids)


def unpack(packed: Column, vocabulary_size: int) -> Column:
    """Decode the output of :func:`pack_ids` back into an id array, preserving nulls."""
    id_dtype = _get_id_dtype(vocabulary_size)

    def unpack_batch(batch: pa.Array) -> pa.Array:
        batch = batch.cast(pa.binary())
        _, offsets_buffer, data_buffer = batch.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int32, len(batch) + 1, 4 * batch.offset)
            // id_dtype.itemsize
        )
        ids = np.frombuffer(data_buffer or b"", id_dtype, offsets[-1]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids, mask=batch.is_null())

    return arrow_udf(unpack_batch, ArrayType(IntegerType()))(packed)

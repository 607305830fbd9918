"""Chunking of Arrow text batches to bound memory usage.

Spark puts up to 64 MB of text in a batch, which takes many times more memory as tokens or Python strings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_BYTES = 2**18


def iter_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices with at most :data:`MAX_CHUNK_BYTES` of text. A larger row gets its own slice."""
    row_sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for texts in columns
    )
    offsets, start = np.r_[0, np.cumsum(row_sizes)], 0
    while start < len(row_sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + MAX_CHUNK_BYTES, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end
    # Arrow's allocator would otherwise retain the buffers of earlier batches.
    pa.default_memory_pool().release_unused()

"""NumPy helpers for processing batches of rows within a task.

Ragged data is stored as a flat array with ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the state increment and the two multipliers of the finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Elements per block, small enough to stay in the CPU cache across several passes.
_CACHE_BLOCK_SIZE = 2**14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to uint64 values."""
    mixed = values.flatten()
    for start in range(0, len(mixed), _CACHE_BLOCK_SIZE):
        block = mixed[start : start + _CACHE_BLOCK_SIZE]
        block ^= block >> 30
        block *= _MULTIPLIERS[0]
        block ^= block >> 27
        block *= _MULTIPLIERS[1]
        block ^= block >> 31
    return mixed.reshape(values.shape)


def hash_tuples(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine uint64 columns into one 64-bit hash per row."""
    hashes = GOLDEN_GAMMA
    for column in columns:
        hashes = mix64(column + hashes)
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. For boolean input, count the true values."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in ascending hash order, and the inverse indices.

    Sorting values is three times as fast as argsort, so each index is packed into the low bits of its hash.
    In the rare case that the overwritten bits affect the order, a second sort corrects it.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    is_first = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order.compress(is_first), inverse


def find_sorted_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis using indices from :func:`find_sorted_indices`, returning 0 for missing keys."""
    return np.take(np.insert(values, values.shape[-1], 0, axis=-1), indices, axis=-1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert flat values and segment offsets to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def as_segments(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to flat values and segment offsets."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )

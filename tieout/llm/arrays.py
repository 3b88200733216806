"""NumPy and Arrow helpers for vectorized processing inside Spark tasks.

Ragged arrays are stored as one flat `values` array plus `offsets`: list `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed 64-bit hashes."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the integer values in each range. Sums of uint64 hashes wrap around on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[ends] - prefix_sums[starts]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the indices in any range. Ranges may overlap."""
    endpoints = np.append(starts, ends)
    order = np.argsort(endpoints, kind="stable")
    is_covered = np.append(False, np.cumsum(np.where(order < len(starts), 1, -1)) > 0)
    return np.repeat(is_covered, np.diff(endpoints[order], prepend=0, append=size))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def unique_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each distinct key, in ascending order."""
    order = np.argsort(keys)
    return np.sort(order[run_offsets(keys[order])[:-1]])


def find(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each key in `value_set`, or -1 if it is missing."""
    return pc.index_in(keys, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


class KeyIndex:
    """A hash index over distinct 64-bit keys, built once for repeated `find` lookups."""

    def __init__(self, keys: np.ndarray):
        # Multiplying by an odd constant spreads keys that differ in few bits, without collisions.
        self._index = pd.Index(keys.view(np.uint64) * GOLDEN_RATIO_64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(keys.view(np.uint64) * GOLDEN_RATIO_64)


def to_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which Spark can move without per-element overhead."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. Nulls become empty lists."""
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

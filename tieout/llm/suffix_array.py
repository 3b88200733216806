"""Depth-limited suffix array construction by two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (smaller than the next suffix) are sorted directly. Each L-type suffix is its
first byte followed by a smaller suffix, so their order is induced in one scan over the buckets.
"""

import numpy as np

from tieout.llm.arrays import sizes_to_offsets, parent_indices, run_offsets
from tieout.llm.texts import sliding_uint64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions, sorted by at least `depth` bytes of the zero-padded `data`."""
    data = np.append(data, np.uint8(0))
    run_bounds = run_offsets(data)
    run_values = data[run_bounds[:-1]]
    is_l_type = np.repeat(
        np.append(run_values[:-1] > run_values[1:], False), np.diff(run_bounds)
    )
    s_suffixes = _sort_suffixes_directly(data, np.flatnonzero(~is_l_type), depth)

    # Each bucket holds the suffixes with the same first byte, L-type before S-type.
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    cumulative_l_counts = np.cumsum(np.bincount(data[is_l_type], minlength=256))
    order = np.empty(len(data), np.int64)
    order[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )
    write_pos = bucket_offsets[:-1].copy()

    def induce_from(suffixes: np.ndarray) -> None:
        # For position 0, the index wraps around to the sentinel byte, which is never L-type.
        induced = suffixes[is_l_type[suffixes - 1]] - 1
        induced = induced[np.argsort(data[induced], kind="stable")]
        counts = np.bincount(data[induced], minlength=256)
        order[
            np.arange(len(induced))
            + np.repeat(write_pos - sizes_to_offsets(counts)[:-1], counts)
        ] = induced
        write_pos[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        read_pos = bucket_offsets[byte]
        while read_pos < write_pos[byte]:
            pending = order[read_pos : write_pos[byte]]
            read_pos = write_pos[byte]
            induce_from(pending)
        induce_from(order[read_pos : bucket_offsets[byte + 1]])
    return order[order != len(data) - 1]


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, up to `depth`."""
    windows = sliding_uint64(data, depth)
    lengths = np.zeros(len(order), np.int64)
    matching = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        diff_bits = (
            windows[order[matching] + offset] ^ windows[order[matching - 1] + offset]
        )
        lengths[matching] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        matching = matching[diff_bits == 0]
    return np.minimum(lengths, depth)


def _sort_suffixes_directly(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their leading bytes, then iteratively break ties using the next bytes."""
    windows = sliding_uint64(data, depth)
    tied = np.arange(len(positions))
    group_ids = np.zeros(len(positions), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        n_bytes = (64 - int(group_ids[-1]).bit_length()) // 8
        suffixes = positions[tied]
        keys = (
            group_ids << 8 * n_bytes
            | windows[suffixes + offset].byteswap() >> 64 - 8 * n_bytes
        )
        order = np.argsort(keys)
        positions[tied] = suffixes[order]
        sizes = np.diff(run_offsets(keys[order]))
        tied = tied[np.repeat(sizes > 1, sizes)]
        group_ids = parent_indices(sizes[sizes > 1]).astype(np.uint64)
        offset = offset + n_bytes
    return positions

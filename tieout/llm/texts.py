"""Vectorised word splitting, line splitting and hashing for texts stored in one byte buffer.

Words and word n-grams are compared by 64-bit hashes. The collision probability for any two
distinct values is about one in 10^19.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    range_coverage_mask,
    from_binary_array,
    mix64,
    parent_indices,
    range_sums,
    ranges,
    run_offsets,
    to_binaries,
    to_list_array,
)

# Small enough that the arrays for one slice fit in the CPU cache.
SLICE_BYTES = 2**19
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Spans:
    """Half-open ranges in a buffer. Text `i` has the spans at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return parent_indices(self.counts)

    def remaining(self) -> np.ndarray:
        """Return, for each span, the number of spans left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def covered_by(self, intervals: pa.Table) -> np.ndarray:
        """Return a mask of the spans whose index within a `row` falls in a [`start`, `end`) interval."""
        row_offsets = self.bounds[intervals["row"].to_numpy()]
        starts, ends = (
            row_offsets + intervals[name].to_numpy() for name in ("start", "end")
        )
        return range_coverage_mask(starts, ends, len(self.starts))

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of spans selected by `mask` within each text, as span indices."""
        return mask_to_spans(mask, self.bounds)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        return cls(*from_binary_array(column, np.uint8))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_binaries(self) -> pa.Array:
        return to_binaries(self.data, self.bounds)

    def to_strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        return [
            text.decode(errors="replace") for text in self.to_binaries().to_pylist()
        ]

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield `(row slice, texts)` batches of about `size` bytes, without splitting any text."""
        splits = run_offsets(self.bounds[:-1] // size) if len(self) else [0, 0]
        for start, stop in zip(splits[:-1], splits[1:]):
            bounds = self.bounds[start : stop + 1]
            yield slice(start, stop), Texts(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - ord("A") < 26
        return Texts(self.data + is_upper.view(np.uint8) * 32, self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def code_points(self, spans: Spans) -> np.ndarray:
        """Return the length of each span in code points."""
        return range_sums(self.data & 0xC0 != 0x80, spans.starts, spans.ends)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask` within each text."""
        return mask_to_spans(mask, self.bounds)

    def words(self) -> Spans:
        """Return the word spans, split on ASCII whitespace (space, and tab to carriage return)."""
        return self.runs((self.data != ord(" ")) & (self.data - ord("\t") > 4))

    def lines(self) -> Spans:
        """Return the spans of the non-empty lines."""
        return self.runs(self.data != ord("\n"))

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_ranges(self.data, spans.starts, spans.ends)

    def digests(self) -> np.ndarray:
        """Return a signed 64-bit hash of each text."""
        return hash_ranges(self.data, self.bounds[:-1], self.bounds[1:]).view(np.int64)

    def cut_out(self, starts: np.ndarray, ends: np.ndarray) -> tuple["Texts", pa.Array]:
        """Remove possibly overlapping ranges; return the remaining texts and their removed spans."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_span_start = np.ones(len(starts) + 1, bool)
        is_span_start[1:-1] = starts[1:] > max_ends[:-1]
        is_span_start[np.searchsorted(starts, self.bounds)] = True
        starts = starts[is_span_start[:-1]]
        ends = max_ends[is_span_start[1:]]
        removed = Spans(starts, ends, np.searchsorted(starts, self.bounds))

        row_offsets = self.bounds[removed.rows()]
        spans = pa.StructArray.from_arrays(
            [starts - row_offsets, ends - row_offsets], ["start", "end"]
        )
        run_lengths = np.diff(
            np.stack([starts, ends], 1).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        retained = Texts(
            self.data[keep_mask],
            self.bounds - sizes_to_offsets(ends - starts)[removed.bounds],
        )
        return retained, to_list_array(spans, removed.bounds)


def mask_to_spans(mask: np.ndarray, bounds: np.ndarray) -> Spans:
    """Return the maximal runs of true values in `mask`, split at `bounds`."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[bounds] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, bounds))


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, up to `padding` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, processing it in 8-byte chunks."""
    windows = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    multi_chunk_idx = np.flatnonzero(sizes > 8)
    n_chunks = (sizes[multi_chunk_idx] - 1) // 8
    range_idx = np.repeat(multi_chunk_idx, n_chunks)
    offset = 8 * ranges(1, n_chunks)
    chunks = (
        windows[starts[range_idx] + offset]
        & LOW_BYTE_MASKS[np.minimum(sizes[range_idx] - offset, 8)]
    )
    positional_hashes = mix64(mix64(chunks) + offset.astype(np.uint64))
    bounds = sizes_to_offsets(n_chunks)
    hashes[multi_chunk_idx] += range_sums(positional_hashes, bounds[:-1], bounds[1:])
    return mix64(hashes)


def shingle_hashes(hashes: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle of `width` words starting at each word, truncated at the end of its text."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    near_end = np.flatnonzero(remaining < width)
    rolling_hashes = hashes.copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + len(hashes)]
        overrun = near_end[remaining[near_end] <= offset]
        rolling_hashes[overrun] -= padded[overrun + offset]
    return mix64(rolling_hashes)

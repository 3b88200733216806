"""Detect and collapse periodic runs: word sequences that repeat with a fixed period.

Every word in a run occurs at least as many times as the period repeats. A word that is less
frequent than that in its segment cannot be part of a run, so the segment is split there. Splitting
lowers the counts of other words, so it is applied recursively until a fixed point. This prunes
almost all ordinary prose. The remaining segments are compared with themselves at every lag.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tieout.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    parent_indices,
    ranges,
    run_offsets,
    to_binaries,
    to_list_array,
)
from tieout.llm.documents import select_id_and_text, limit_arrow_batch_size
from tieout.llm.texts import SPANS_TYPE, Spans, Texts

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Run thresholds: at least `min_words` words and `min_repeats` repetitions of the period."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("A run must have its period at least three times")


class _Runs(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def collapse_periodic_runs(
    docs: DataFrame, rules: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `runs`, and `text` with every run collapsed to its first period.

    Each run is maximal and has a `start` and `length` in words and its smallest `period`. Runs may
    overlap or nest, and are sorted by start, then period. Words are compared exactly.
    `removed_spans` lists the byte ranges removed from the original text; whitespace outside them
    is preserved.

    A null or empty text yields an empty text and no runs. Duplicate rows and rows with a null id
    are processed normally, other columns are ignored, and empty input yields no rows. Long texts
    are not chunked and need about 40 times their size in memory. No shuffle is required.
    """

    @arrow_udf(f"text string, runs {RUNS_TYPE}, removed_spans {SPANS_TYPE}")
    def collapse_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_collapse_runs(batch, rules) for _, batch in Texts.of(texts).slices()]
        )

    input_df = limit_arrow_batch_size(select_id_and_text(docs))
    return input_df.select("doc_id", collapse_runs("text").alias("found")).select(
        "doc_id", "found.*"
    )


def find_candidate_segments(
    word_ids: np.ndarray, bounds: np.ndarray, rules: PeriodicRunConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of segments that are long enough for a run and have no rare word.

    `word_ids` must be less than `len(word_ids)`, and `bounds` holds the text boundaries. All
    segments at the same recursion depth are split in one vectorised pass.
    """
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    converged = []
    while len(starts) or not converged:
        is_long = sizes >= max(rules.min_words, rules.min_repeats)
        starts, sizes = starts[is_long], sizes[is_long]
        positions = ranges(starts, sizes)
        segment_ids = parent_indices(sizes)
        group_ids = pc.dictionary_encode(
            segment_ids * len(word_ids) + word_ids[positions]
        ).indices.to_numpy()
        is_rare = np.bincount(group_ids)[group_ids] < rules.min_repeats
        is_split = np.bincount(segment_ids[is_rare], minlength=len(sizes)) > 0
        converged.append(np.stack([starts[~is_split], sizes[~is_split]]))

        is_active = ~is_rare & is_split[segment_ids]
        positions = positions[is_active]
        segment_ids = segment_ids[is_active]
        offsets = run_offsets(positions - np.arange(len(positions)), segment_ids)
        starts = positions[offsets[:-1]]
        sizes = np.diff(offsets)
    return tuple(np.concatenate(converged, axis=1))


class _LagScanner:
    """Find periodic runs in segments that are concatenated in `word_ids`.

    Comparing every word at every lag would be quadratic for a long run. However, with probes spaced
    `min_repeats - 2` periods apart, a run of period q contains a square (q words occurring twice in
    a row) at one of them. Probes are therefore tested by rolling hash, and only the words around
    matching probes are compared. Lags are scanned in power-of-two ranges, and a probe inside a run
    from an earlier range is skipped because it could only find the same run again.
    """

    def __init__(
        self, word_ids: np.ndarray, sizes: np.ndarray, rules: PeriodicRunConfig
    ):
        self._words = word_ids
        self._sizes = sizes
        self._rules = rules
        self._bounds = sizes_to_offsets(sizes)
        self._powers = np.cumprod(
            np.append(np.uint64(1), np.full(len(word_ids), GOLDEN_RATIO_64))
        )
        self._prefixes = np.append(
            np.uint64(0), np.cumsum(mix64(word_ids) * self._powers[:-1])
        )
        # For each word, the maximum end of the runs found so far that start at or before it.
        self._reach = np.zeros(len(word_ids), np.int64)

    def runs(self) -> _Runs:
        results = [np.zeros((3, 0), np.int64)]
        max_lag = int(self._sizes.max(initial=0)) // self._rules.min_repeats
        for exponent in range(max_lag.bit_length()):
            results.append(
                runs := self._runs_with_lags(2**exponent, 2 ** (exponent + 1))
            )
            np.maximum.at(self._reach, runs.starts, runs.ends)
            np.maximum.accumulate(self._reach, out=self._reach)
        return _Runs(*np.concatenate(results, axis=1))

    def _runs_with_lags(self, lag_start: int, lag_stop: int) -> _Runs:
        min_repeats = self._rules.min_repeats
        n_lags = (
            np.clip(self._sizes // min_repeats + 1, lag_start, lag_stop) - lag_start
        )
        segment_ids = parent_indices(n_lags)
        lags = ranges(lag_start, n_lags)
        strides = (min_repeats - 2) * lags
        limits = self._bounds[segment_ids + 1] - lags

        n_probes = -((self._bounds[segment_ids] - limits) // strides)
        scan_ids = parent_indices(n_probes)
        probes = (
            self._bounds[segment_ids[scan_ids]]
            + ranges(0, n_probes) * strides[scan_ids]
        )
        is_square = np.pad(
            self._opens_new_square(probes, lags[scan_ids], limits[scan_ids]), 1
        )
        is_near_square = is_square[:-2] | is_square[1:-1] | is_square[2:]
        probes = probes[is_near_square]
        scan_ids = scan_ids[is_near_square]

        n_words = np.minimum(strides[scan_ids], limits[scan_ids] - probes)
        positions = ranges(probes, n_words)
        scan_ids = np.repeat(scan_ids, n_words)
        is_match = self._words[positions] == self._words[positions + lags[scan_ids]]
        positions = positions[is_match]
        scan_ids = scan_ids[is_match]
        offsets = run_offsets(positions - np.arange(len(positions)), scan_ids)
        starts = positions[offsets[:-1]]
        periods = lags[scan_ids[offsets[:-1]]]
        ends = starts + np.diff(offsets) + periods
        is_long = ends - starts >= np.maximum(
            self._rules.min_words, min_repeats * periods
        )
        is_run = is_long & (self._reach[starts] < ends)
        return _Runs(starts[is_run], ends[is_run], periods[is_run])

    def _opens_new_square(
        self, probes: np.ndarray, lags: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        mask = (probes + lags <= limits) & (self._reach[probes] < probes + 2 * lags)
        idx = np.flatnonzero(mask)
        start_hash, mid_hash, end_hash = (
            self._prefixes[probes[idx] + n * lags[idx]] for n in range(3)
        )
        mask[idx] = (mid_hash - start_hash) * self._powers[
            lags[idx]
        ] == end_hash - mid_hash
        return mask


def _collapse_runs(texts: Texts, rules: PeriodicRunConfig) -> pa.StructArray:
    spans = texts.words()
    word_ids = _dictionary_encode_words(texts, spans)
    starts, sizes = find_candidate_segments(word_ids, spans.bounds, rules)
    positions = ranges(starts, sizes)
    runs = _LagScanner(word_ids[positions], sizes, rules).runs()
    order = np.lexsort([runs.periods, positions[runs.starts]])
    starts = positions[runs.starts[order]]
    lengths = (runs.ends - runs.starts)[order]
    periods = runs.periods[order]
    bounds = np.searchsorted(starts, spans.bounds)

    last_kept_word = starts + periods - 1
    last_word = starts + lengths - 1
    collapsed, removed_spans = texts.cut_out(
        spans.ends[last_kept_word], spans.ends[last_word]
    )
    relative_starts = starts - np.repeat(spans.bounds[:-1], np.diff(bounds))
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    return pa.StructArray.from_arrays(
        [
            collapsed.to_binaries().view(pa.string()),
            to_list_array(run_structs, bounds),
            removed_spans,
        ],
        ["text", "runs", "removed_spans"],
    )


def _dictionary_encode_words(texts: Texts, words: Spans) -> np.ndarray:
    """Return an integer id for each word. Only byte-identical words share an id."""
    offsets = np.append(np.stack([words.starts, words.ends], axis=1), len(texts.data))
    words_and_gaps = to_binaries(texts.data, offsets)
    word_bytes = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    return pc.dictionary_encode(word_bytes).indices.to_numpy()

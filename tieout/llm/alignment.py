"""Seed-and-extend alignment that finds the passages two texts share, given their word hashes.

A seed, a short run of matching words, is only a candidate. It is extended in both directions into a
chain of matching runs, across substitutions, insertions and deletions, and each span of that chain
is then verified as a whole.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import GOLDEN_RATIO_64, range_sums

SEED_WORDS = 8
# A run of matching words: (start in a, start in b, length).
Run = tuple[int, int, int]
# A shared passage: (start in a, end in a, start in b, end in b).
Passage = tuple[int, int, int, int]


class PassageMatchConfig(NamedTuple):
    """The criteria for an aligned span to count as a shared passage.

    A span needs at least `passage_words` words, and either a Jaccard similarity of at least
    `threshold` between its aligned shingles or at most `max_edits` word edits per `passage_words`.
    A gap of `min_words` mismatched words ends it.
    """

    threshold: Fraction
    shingle_words: int
    min_words: int
    passage_words: int
    max_edits: int

    @property
    def window_shingles(self) -> int:
        return self.passage_words - self.shingle_words + 1

    @property
    def min_shared_shingles(self) -> int:
        """The minimum shared shingles for `passage_words` words to match by either criterion."""
        after_edits = self.window_shingles - self.max_edits * self.shingle_words
        return max(
            1, min(math.ceil(self.window_shingles * self.threshold), after_edits)
        )

    @property
    def seed_words(self) -> int:
        """The seed length, short enough that `max_edits` edits leave at least one seed intact."""
        return max(1, min(SEED_WORDS, self.passage_words // (self.max_edits + 1)))

    @property
    def min_seeds(self) -> int:
        """The minimum seeds that two copies of a passage share within `passage_words` words."""
        window_seeds = self.passage_words - self.seed_words + 1
        seeds_per_shingle = max(
            1, (self.seed_words - 1) / max(1, self.shingle_words - 1)
        )
        max_mismatched = math.ceil(
            window_seeds * (1 - self.threshold) * seeds_per_shingle
        )
        return max(
            1, window_seeds - max(max_mismatched, self.max_edits * self.seed_words)
        )

    def crowded(self, positions: np.ndarray) -> np.ndarray:
        """Filter sorted seed positions to those in a window dense enough to be a passage."""
        width = self.passage_words - self.seed_words + 1
        indices = np.arange(len(positions))
        is_dense_start = (
            np.searchsorted(positions, positions + width) - indices >= self.min_seeds
        )
        return positions[
            range_sums(
                is_dense_start,
                np.searchsorted(positions, positions - width + 1),
                indices + 1,
            )
            > 0
        ]


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of every `width` consecutive words in a single text."""
    if len(words) < width:
        return words[:0]
    return np.convolve(
        words, GOLDEN_RATIO_64 ** np.arange(width, dtype=np.uint64), "valid"
    )


def find_common_passages(
    a: np.ndarray, b: np.ndarray, config: PassageMatchConfig
) -> Iterator[Passage]:
    """Yield the passages of `a` that also occur in `b`."""
    seeds_a = ngram_hashes(a, config.seed_words)
    seeds_b = ngram_hashes(b, config.seed_words)
    order = np.argsort(seeds_b, kind="stable")
    lows, highs = (
        np.searchsorted(seeds_b[order], seeds_a, side) for side in ("left", "right")
    )
    # A repeated word produces a run of identical seeds. Two such runs align best at either end.
    boundaries_a = _seed_boundary_mask(seeds_a)
    boundaries_b = _seed_boundary_mask(seeds_b)
    # Runs that have already been part of a chain, keyed by diagonal (their offset from a to b).
    visited, covered_end = defaultdict(list), 0
    for x in config.crowded(np.flatnonzero(highs > lows)).tolist():
        if x + config.seed_words <= covered_end:
            continue
        is_start = boundaries_a[x] or x + config.seed_words == covered_end + 1
        is_end = boundaries_a[x + 1]
        if not (is_start or is_end):
            continue
        ys = order[lows[x] : highs[x]]
        for y in ys[
            is_start & boundaries_b[ys] | is_end & boundaries_b[ys + 1]
        ].tolist():
            if any(x in run for run in visited[y - x]):
                continue
            chain = _chain_matching_runs(a, b, x, y, config)
            for i, j, size in chain:
                visited[j - i].append(range(i, i + size))
            for passage in _verified(a, b, chain, config):
                yield passage
                if passage[0] <= max(x, covered_end):
                    covered_end = max(covered_end, passage[1])
            if x + config.seed_words <= covered_end:
                break


def _seed_boundary_mask(seeds: np.ndarray) -> np.ndarray:
    """Flag each seed that differs from the previous one, with a trailing sentinel for the end."""
    return np.concatenate([[True], seeds[1:] != seeds[:-1], [True]])


def _chain_matching_runs(
    a: np.ndarray, b: np.ndarray, x: int, y: int, config: PassageMatchConfig
) -> list[Run]:
    """Extend the match at `a[x]` and `b[y]` in both directions into an ordered chain of runs."""
    (_, _, left_len), *before = _iter_matching_runs(a[:x][::-1], b[:y][::-1], config)
    (_, _, right_len), *after = _iter_matching_runs(a[x:], b[y:], config)
    return [
        *((x - i - size, y - j - size, size) for i, j, size in reversed(before)),
        (x - left_len, y - left_len, left_len + right_len),
        *((x + i, y + j, size) for i, j, size in after),
    ]


def _iter_matching_runs(
    a: np.ndarray, b: np.ndarray, config: PassageMatchConfig
) -> Iterator[Run]:
    """Yield matching runs from the start of both texts until they differ for `min_words` words."""
    x = 0
    y = 0
    lookahead = config.min_words + config.shingle_words - 1
    while True:
        size = _common_prefix_length(a[x:], b[y:])
        yield x, y, size
        x, y = x + size, y + size
        matches = a[x : x + lookahead, None] == b[y : y + lookahead]
        for _ in range(config.shingle_words - 1):
            matches = matches[:-1, :-1] & matches[1:, 1:]
        i, j = np.nonzero(matches)
        if not len(i):
            return
        nearest = np.argmin(i + j)
        x, y = x + int(i[nearest]), y + int(j[nearest])


def _verified(
    a: np.ndarray, b: np.ndarray, chain: list[Run], config: PassageMatchConfig
) -> Iterator[Passage]:
    """Yield the maximal passages in the chain, i.e. those not contained in another."""
    xs, ys, sizes = np.array(chain).T
    overlap, (numerator, denominator) = (
        config.shingle_words - 1,
        config.threshold.as_integer_ratio(),
    )
    gaps = [
        (a[x + n : i], b[y + n : j]) for (x, y, n), (i, j, _) in zip(chain, chain[1:])
    ]
    cumulative_edits = np.cumsum([0, *(_edit_distance(*gap) for gap in gaps)])
    last_covered = -1
    for first, (x, y, _) in enumerate(chain):
        len_a = (xs + sizes)[first:] - x
        len_b = (ys + sizes)[first:] - y
        shared = np.cumsum(np.maximum(sizes[first:] - overlap, 0))
        max_len = np.maximum(len_a, len_b)
        edits = cumulative_edits[first:] - cumulative_edits[first]
        edit_budget = (
            config.max_edits
            * np.maximum(max_len, config.passage_words)
            // config.passage_words
        )
        is_similar = (
            shared * denominator >= (len_a + len_b - 2 * overlap - shared) * numerator
        )
        for last in np.flatnonzero(is_similar | (edits <= edit_budget))[::-1]:
            if first + last <= last_covered:
                break
            span = x, x + int(len_a[last]), y, y + int(len_b[last])
            if _meets_min_length(
                a, b, span, max(0, config.max_edits - edits[last]), config
            ):
                last_covered = first + last
                yield _extend_passage(a, b, span, config.max_edits)
        if last_covered == len(chain) - 1:
            return


def _meets_min_length(
    a: np.ndarray,
    b: np.ndarray,
    span: Passage,
    n_edits: int,
    config: PassageMatchConfig,
) -> bool:
    """Check whether the span reaches `passage_words`, allowing `n_edits` more edits at its ends."""
    x, x_end, y, y_end = span
    if max(x_end - x, y_end - y) >= config.passage_words:
        return True
    extensions = product(
        _iter_extensions(a[:x][::-1], b[:y][::-1], n_edits),
        _iter_extensions(a[x_end:], b[y_end:], n_edits),
    )
    return any(
        max(i + x_end - x + k, j + y_end - y + m) >= config.passage_words
        for (_, edits_before, i, j), (_, edits_after, k, m) in extensions
        if edits_before + edits_after <= n_edits
    )


def _extend_passage(
    a: np.ndarray, b: np.ndarray, span: Passage, n_edits: int
) -> Passage:
    """Extend the span past edits at either end when that adds more matching words than edits."""
    x, x_end, y, y_end = span
    (_, _, i, j), (_, _, k, m) = (
        max(
            _iter_extensions(*flanks, n_edits),
            key=lambda ext: (ext[0] - ext[1], -ext[1]),
        )
        for flanks in ((a[:x][::-1], b[:y][::-1]), (a[x_end:], b[y_end:]))
    )
    return x - i, x_end + k, y - j, y_end + m


def _iter_extensions(
    a: np.ndarray, b: np.ndarray, n_edits: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each prefix alignment, within `n_edits`, of two texts that start with a mismatch.

    Each is a tuple of (matching words, edits, words consumed from `a`, words consumed from `b`).
    """
    yield 0, 0, 0, 0
    for i, j in ((1, 1), (1, 0), (0, 1)) if n_edits and len(a) and len(b) else ():
        size = _common_prefix_length(a[i:], b[j:])
        for matches, edits, x, y in _iter_extensions(
            a[i + size :], b[j + size :], n_edits - 1
        ):
            yield size + matches, 1 + edits, i + size + x, j + size + y


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the common prefix, in time linear in that length."""
    start, limit = 0, min(len(a), len(b))
    while start < limit and a[start] == b[start]:
        end = min(4 * start + 64, limit)
        mismatches = a[start:end] != b[start:end]
        start = start + int(mismatches.argmax()) if mismatches.any() else end
    return start


def _edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    row, words_b = list(range(len(b) + 1)), b.tolist()
    for word_a in a.tolist():
        prev_row, row = row, [row[0] + 1]
        for j, word_b in enumerate(words_b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]

"""Remove exact and near-duplicate paragraphs across documents using MinHash LSH banding.

Every line counts as a paragraph regardless of length, as does each run of consecutive short lines.
Paragraphs that share a MinHash band are verified by exact Jaccard similarity. Each connected
component of verified matches is kept in its first document and removed from the others.

Duplicate passages can also appear mid-line or with different line wrapping, so the remaining text
goes through a second banding pass over windows of words; see `tieout.llm.passages`.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.llm.alignment import PassageMatchConfig
from tieout.llm.arrays import (
    sizes_to_offsets,
    mix64,
    unique_indices,
    parent_indices,
    ranges,
    to_binaries,
    to_list_array,
)
from tieout.llm.banding import Banding
from tieout.llm.blocks import BLOCK_BYTES, Blocks
from tieout.llm.documents import select_id_and_text
from tieout.llm.linkage import (
    SETS_PER_TILE,
    threshold_to_fraction,
    to_fingerprint_array,
    fingerprints,
    find_cluster_representatives,
)
from tieout.llm.passages import find_shared_passages
from tieout.llm.tally import KeyCounter, aggregate_counts
from tieout.llm.texts import SPANS_TYPE, Spans, Texts, shingle_hashes
from tieout.operators.skew import SkewedSide, salted_join
from tieout.storage.scratch import materialize, materialize_result


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Paragraph deduplication settings. `block_bytes` and `tile_sets` only affect partitioning.

    `recall` is the probability of detecting a pair exactly at the threshold. It is higher for more
    similar pairs, and exact duplicates are always found. A passage matches if it has at least
    `passage_words` words and reaches the threshold or has at most `max_edits` edits in that many words.

    An isolated duplicate shorter than `min_removed_words`, such as a heading or a closing brace
    within otherwise unique text, is reported but kept. Set it to 1 to remove every duplicate line.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    passage_words: int = 50
    recall: float = 0.99
    max_hashes: int = 64
    max_edits: int = 2
    min_removed_words: int = 20
    block_bytes: int = BLOCK_BYTES
    tile_sets: int = SETS_PER_TILE

    def __post_init__(self):
        if self.long_line_words < self.shingle_words:
            raise ValueError("A passage must be at least two shingles long")

    @property
    def long_line_words(self) -> int:
        """Word count below which a line is also compared as part of a run of short lines."""
        return math.ceil((self.passage_words + 1) / 2)

    @cached_property
    def banding(self) -> Banding:
        return Banding.tuned(self.threshold, self.recall, self.max_hashes)

    @property
    def passage_rules(self) -> PassageMatchConfig:
        lengths = self.shingle_words, self.long_line_words, self.passage_words
        return PassageMatchConfig(
            threshold_to_fraction(self.threshold), *lengths, self.max_edits
        )


class _Paragraphs(NamedTuple):
    """Paragraph `i` spans words `starts[i]:ends[i]` of its row and has `sizes[i]` shingles."""

    shingles: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray
    prints: np.ndarray
    bands: np.ndarray

    @classmethod
    def of(cls, texts: Texts, dedup: ParagraphDedupConfig) -> "_Paragraphs":
        parts = [
            cls._of_slice(part, rows.start, dedup) for rows, part in texts.slices()
        ]
        return cls(*map(np.concatenate, zip(*parts)))

    @classmethod
    def _of_slice(
        cls, texts: Texts, first_row: int, dedup: ParagraphDedupConfig
    ) -> "_Paragraphs":
        words = texts.words()
        starts, ends = _paragraph_bounds(words, texts.lines(), dedup.long_line_words)
        word_indices = ranges(starts, ends - starts)
        lengths = ends - starts
        remaining = np.repeat(ends, lengths) - word_indices
        shingles = shingle_hashes(
            texts.lowered().hashes(words)[word_indices], remaining, dedup.shingle_words
        )
        # A paragraph shorter than the shingle size yields a single shingle.
        widths = np.minimum(lengths, dedup.shingle_words)
        shingles = shingles[remaining >= np.repeat(widths, lengths)]
        sizes = lengths - widths + 1
        shingle_starts = sizes_to_offsets(sizes)[:-1]
        shingle_ends = sizes_to_offsets(sizes)[1:]
        bands = dedup.banding.keys(
            shingles, lambda values: np.minimum.reduceat(values, shingle_starts)
        )
        hashes = fingerprints(shingles, shingle_starts, shingle_ends), np.stack(
            list(bands), axis=1
        )
        rows = words.rows()[starts]
        row_offsets = words.bounds[rows]
        return cls(
            shingles,
            first_row + rows,
            starts - row_offsets,
            ends - row_offsets,
            sizes,
            *hashes,
        )


def remove_repeated_paragraphs(
    docs: DataFrame, dedup: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id` and deduplicated `text`, with details of what was removed.

    Adjacent duplicate paragraphs and passages merge into one span. `n_shared` counts the spans that
    match another row, and `n_removed` those that match an earlier row. `removed_spans` holds the
    byte ranges removed from the original text, and `short_repeats` those too short to remove.
    Words are ASCII-lowercased for comparison. Duplicates within a single document are kept.

    Null text becomes an empty string, and empty input yields no rows. Null ids sort last, and ties
    between rows with the same id are broken by text hash. Other columns are ignored.
    Long texts are not split, and need about 40 times their size in memory.
    """
    blocks = Blocks.of(select_id_and_text(docs), dedup.block_bytes)
    span_cols = ["block", "row", "start", "end"]

    def find_duplicate_paragraphs() -> DataFrame:
        candidates = materialize(_find_candidate_paragraphs(blocks, dedup))
        representatives = materialize(
            find_cluster_representatives(
                candidates, threshold_to_fraction(dedup.threshold), dedup.tile_sets
            )
        )
        skewed_side = SkewedSide(
            candidates.select(*span_cols, "fingerprint"), span_cols
        )
        is_later = (col("first.block") != col("block")) | (
            col("first.row") != col("row")
        )
        matched = salted_join([skewed_side, representatives], ["fingerprint"])
        return matched.select(*span_cols, is_later.alias("is_later"))

    paragraphs = materialize_result(docs.sparkSession, find_duplicate_paragraphs)
    removed = paragraphs.filter("is_later").select(span_cols)
    passages = find_shared_passages(blocks, dedup.passage_rules, dedup.banding, removed)
    return blocks.apply(
        partial(_remove_duplicate_spans, dedup),
        "doc_id long, text string, n_shared long, n_removed long,"
        f" removed_spans {SPANS_TYPE}, short_repeats {SPANS_TYPE}",
        repeats=paragraphs.unionByName(passages),
    ).drop("block")


def _find_candidate_paragraphs(
    blocks: Blocks, dedup: ParagraphDedupConfig
) -> DataFrame:
    """Return paragraphs that have an exact duplicate or share a band with a different paragraph."""
    band_counter = KeyCounter(blocks.count)
    fingerprint_counter = KeyCounter(blocks.count, exact=True)

    def request_counts(documents: pa.Table) -> pa.Table:
        paragraphs = _Paragraphs.of(Texts.of(documents["text"]), dedup)
        unique_per_row = unique_indices(
            paragraphs.prints[:, 0] + mix64(paragraphs.rows)
        )
        band_keys = paragraphs.bands[unique_per_row].ravel()
        fingerprint_keys = paragraphs.prints[unique_per_row, 0]
        return pa.concat_tables(
            [band_counter.ask(band_keys), fingerprint_counter.ask(fingerprint_keys)]
        )

    def select_candidates(documents: pa.Table, totals: pa.Table) -> pa.Table:
        texts = Texts.of(documents["text"])
        paragraphs = _Paragraphs.of(texts, dedup)
        n_copies = fingerprint_counter.counts(paragraphs.prints[:, 0], totals)
        bucket_sizes = band_counter.counts(paragraphs.bands.ravel(), totals).reshape(
            paragraphs.bands.shape
        )
        has_collision = bucket_sizes > n_copies[:, None]
        n_buckets = has_collision.sum(axis=1)
        is_candidate = (n_copies > 1) | (n_buckets > 0)

        shingles = paragraphs.shingles[np.repeat(n_buckets > 0, paragraphs.sizes)]
        rows = paragraphs.rows[is_candidate]
        set_ids = parent_indices((paragraphs.sizes * (n_buckets > 0))[is_candidate])
        distinct_indices = unique_indices(shingles + mix64(set_ids))
        set_bounds = sizes_to_offsets(
            np.bincount(set_ids[distinct_indices], minlength=len(rows))
        )
        buckets = paragraphs.bands[has_collision].view(np.int64)
        return pa.table(
            {
                "row": rows,
                "start": paragraphs.starts[is_candidate],
                "end": paragraphs.ends[is_candidate],
                "doc_id": documents["doc_id"].take(rows),
                "text_hash": texts.digests()[rows],
                "fingerprint": to_fingerprint_array(paragraphs.prints[is_candidate]),
                "shingles": to_binaries(shingles[distinct_indices], set_bounds),
                "buckets": to_list_array(
                    buckets, sizes_to_offsets(n_buckets[is_candidate])
                ),
            }
        )

    schema = """
        row long, start long, end long, doc_id long, text_hash long,
        fingerprint binary, shingles binary, buckets array<long>
    """
    return blocks.apply(
        select_candidates, schema, totals=aggregate_counts(blocks, request_counts)
    )


def _remove_duplicate_spans(
    dedup: ParagraphDedupConfig, documents: pa.Table, repeats: pa.Table
) -> pa.Table:
    texts = Texts.of(documents["text"])
    words = texts.words()
    shared_spans = words.runs(words.covered_by(repeats))
    later_spans = words.runs(words.covered_by(repeats.filter(repeats["is_later"])))

    def meets_min_length(spans: Spans) -> np.ndarray:
        min_words = np.minimum(dedup.min_removed_words, words.counts[spans.rows()])
        return spans.ends - spans.starts >= min_words

    def remove_spans(mask: np.ndarray) -> tuple[Texts, pa.Array]:
        return texts.cut_out(
            words.starts[later_spans.starts[mask]],
            words.ends[later_spans.ends[mask] - 1],
        )

    cleaned_texts, removed_spans = remove_spans(meets_min_length(later_spans))
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": cleaned_texts.to_binaries().view(pa.string()),
            "n_shared": np.bincount(
                shared_spans.rows()[meets_min_length(shared_spans)],
                minlength=len(texts),
            ),
            "n_removed": np.bincount(
                later_spans.rows()[meets_min_length(later_spans)], minlength=len(texts)
            ),
            "removed_spans": removed_spans,
            "short_repeats": remove_spans(~meets_min_length(later_spans))[1],
        }
    )


def _paragraph_bounds(
    words: Spans, lines: Spans, long_line_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word index of each line and each run of short lines."""
    starts, ends = np.searchsorted(words.starts, [lines.starts, lines.ends])
    rows, starts, ends = (
        array[starts < ends] for array in (lines.rows(), starts, ends)
    )
    is_long = ends - starts >= long_line_words
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = is_long[1:] | is_long[:-1] | (rows[1:] != rows[:-1])
    first_lines = np.flatnonzero(is_boundary[:-1])
    last_lines = np.flatnonzero(is_boundary[1:])
    first_lines, last_lines = (
        first_lines[first_lines < last_lines],
        last_lines[first_lines < last_lines],
    )
    return np.append(starts, starts[first_lines]), np.append(ends, ends[last_lines])

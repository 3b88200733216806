"""Exact substring deduplication across documents using suffix arrays.

A suffix array over the whole corpus would not fit in memory, so the fixed-length substrings are
partitioned by content. A substring's anchor is its minimizer: the smallest hash among its windows
of about half its length. Identical substrings have the same anchor, as do most adjacent ones, which
are shuffled together as one segment.

1. Count documents per anchor. An anchor found in only one document cannot belong to a duplicate.
2. Shuffle the remaining segments into buckets by anchor, once per block that contains them. To
   avoid skew, the substrings of a hot anchor are bucketed individually by their own hash.
3. Build a suffix array over each bucket's segments. Adjacent suffixes with a long enough common
   prefix are the same substring, and the smallest document id among them is its first occurrence.
4. Send the first occurrences back to each block, which removes the occurrences in later documents.

Exact duplicates of a whole text add no new substrings, so the first copy represents them throughout.
"""

import hashlib
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from tieout.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    find,
    from_binary_array,
    mix64,
    unique_indices,
    parent_indices,
    ranges,
    run_offsets,
    sliding_min,
    to_binaries,
)
from tieout.llm.blocks import BLOCK_BYTES, Blocks
from tieout.llm.documents import select_id_and_text
from tieout.llm.suffix_array import build_lcp_array, build_suffix_array
from tieout.llm.tally import KeyCounter, aggregate_counts
from tieout.llm.texts import SPANS_TYPE, Texts, sliding_uint64, hash_ranges
from tieout.operators.skew import SkewedSide, salted_join
from tieout.storage.scratch import materialize

NULL_ID_SENTINEL = np.iinfo(np.int64).max
# When all text is duplicated, the segments total four to five times the input size.
BUCKETS_PER_BLOCK = 4


@dataclass(frozen=True)
class SuffixDedupConfig:
    """`min_bytes` is the substring length to compare. The other settings only affect partitioning."""

    min_bytes: int = 50
    hot_anchor_documents: int = 5000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.min_bytes < 8:
            raise ValueError("The strings must be at least 8 bytes long")

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.min_bytes // 16 * 8)


class _Segments(NamedTuple):
    """Runs of `sizes` consecutive substrings, beginning at offsets `starts` in the block's buffer."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Segments":
        return _Segments(*(field[indexer] for field in self))


def remove_repeated_strings(
    docs: DataFrame, dedup: SuffixDedupConfig = SuffixDedupConfig()
) -> DataFrame:
    """Remove duplicate substrings and return `doc_id`, `n_bytes`, `removed_spans` and `kept`.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs in
    a document with a smaller id. Substrings are matched against the original input and never cross
    document boundaries. A removal can split a multi-byte character, so the remaining text, `kept`,
    is binary. The spans are the maximal removed ranges, as byte offsets.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last.
    """
    blocks = Blocks.of(select_id_and_text(docs), dedup.block_bytes)
    counter = KeyCounter(blocks.count)
    copies = materialize(_find_exact_duplicates(blocks, dedup))
    totals = aggregate_counts(
        blocks, partial(_request_anchor_counts, dedup, counter), copies=copies
    )
    segments = blocks.apply(
        partial(_emit_shared_segments, dedup, counter),
        "anchor long, segment binary, first_id long, last_id long",
        copies=copies,
        totals=totals,
    )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _find_first_occurrences(bucket, dedup.min_bytes)

    bucket_id = pmod("anchor", lit(max(1, BUCKETS_PER_BLOCK * blocks.count)))
    first_occurrences = (
        segments.withColumn("bucket", bucket_id)
        .drop("anchor")
        .groupBy("bucket")
        .applyInArrow(search_bucket, "block long, segment_hash long, first_ids binary")
    )
    return blocks.apply(
        partial(_remove_duplicate_spans, dedup, counter),
        f"doc_id long, n_bytes long, removed_spans {SPANS_TYPE}, kept binary",
        copies=copies,
        totals=totals,
        holders=first_occurrences,
    ).drop("block")


def _find_exact_duplicates(blocks: Blocks, dedup: SuffixDedupConfig) -> DataFrame:
    """Return `block` and `row` for texts of `min_bytes` or more that also occur with a smaller id."""

    def compute_digests(documents: pa.Table) -> pa.Table:
        texts = Texts.of(documents["text"])
        rows = np.flatnonzero(texts.sizes >= dedup.min_bytes)
        contents = texts.to_binaries().take(rows).to_pylist()
        digests = pa.array(
            [hashlib.sha256(text).digest() for text in contents], pa.binary()
        )
        return pa.table(
            {"row": rows, "id": _get_doc_ids(documents)[rows], "digest": digests}
        )

    digests = materialize(
        blocks.apply(compute_digests, "row long, id long, digest binary")
    )
    duplicate_groups = materialize(
        digests.groupBy("digest")
        .agg(F.min("id").alias("first_id"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    joined = salted_join(
        [SkewedSide(digests, ["block", "row"]), duplicate_groups], ["digest"]
    )
    return joined.filter(col("id") > col("first_id")).select("block", "row")


def _request_anchor_counts(
    dedup: SuffixDedupConfig, counter: KeyCounter, documents: pa.Table, copies: pa.Table
) -> pa.Table:
    segments = _build_segments(Texts.of(documents["text"]), copies, dedup)
    return counter.ask(
        segments.anchors[unique_indices(segments.anchors + mix64(segments.rows))]
    )


def _emit_shared_segments(
    dedup: SuffixDedupConfig,
    counter: KeyCounter,
    documents: pa.Table,
    copies: pa.Table,
    totals: pa.Table,
) -> pa.Table:
    """Return the block's distinct shared segments, each with its min and max document id."""
    texts = Texts.of(documents["text"])
    segments, hashes = _find_shared_segments(texts, copies, totals, dedup, counter)
    order = np.argsort(hashes)
    group_starts = run_offsets(hashes[order])[:-1]
    doc_ids = _get_doc_ids(documents)[segments.rows[order]]
    distinct = segments.take(order[group_starts])
    lengths = distinct.sizes + dedup.min_bytes - 1
    content = texts.data[ranges(distinct.starts, lengths)]
    return pa.table(
        {
            "anchor": distinct.anchors.view(np.int64),
            "segment": to_binaries(content, sizes_to_offsets(lengths)),
            "first_id": np.minimum.reduceat(doc_ids, group_starts),
            "last_id": np.maximum.reduceat(doc_ids, group_starts),
        }
    )


def _find_first_occurrences(bucket: pa.Table, min_bytes: int) -> pa.Table:
    """Return each substring's smallest document id, for segments with duplicates to remove."""
    encoded = pc.dictionary_encode(bucket["segment"].combine_chunks())
    distinct = Texts.of(encoded.dictionary)
    segment_idx = encoded.indices.to_numpy()
    first_ids = np.full(len(distinct), NULL_ID_SENTINEL)
    np.minimum.at(first_ids, segment_idx, bucket["first_id"].to_numpy())

    sizes = distinct.sizes - min_bytes + 1
    pos_to_substring = np.full(len(distinct.data), -1, np.int32)
    pos_to_substring[ranges(distinct.bounds[:-1], sizes)] = np.arange(sizes.sum())
    order = build_suffix_array(distinct.data, min_bytes)
    order = order[pos_to_substring[order] >= 0]
    is_group_start = build_lcp_array(distinct.data, order, min_bytes) < min_bytes

    min_ids = np.repeat(first_ids, sizes)
    substring_idx = pos_to_substring[order]
    group_min_ids = np.minimum.reduceat(
        min_ids[substring_idx], np.flatnonzero(is_group_start)
    )
    min_ids[substring_idx] = group_min_ids[np.cumsum(is_group_start) - 1]

    bounds = sizes_to_offsets(sizes)
    has_duplicates = (
        np.minimum.reduceat(min_ids, bounds[:-1])[segment_idx]
        < bucket["last_id"].to_numpy()
    )
    hashes = hash_ranges(distinct.data, distinct.bounds[:-1], distinct.bounds[1:])
    return pa.table(
        {
            "block": bucket["block"].filter(has_duplicates),
            "segment_hash": hashes[segment_idx[has_duplicates]].view(np.int64),
            "first_ids": to_binaries(min_ids, bounds).take(segment_idx[has_duplicates]),
        }
    )


def _remove_duplicate_spans(
    dedup: SuffixDedupConfig,
    counter: KeyCounter,
    documents: pa.Table,
    copies: pa.Table,
    totals: pa.Table,
    holders: pa.Table,
) -> pa.Table:
    texts = Texts.of(documents["text"])
    segments, hashes = _find_shared_segments(texts, copies, totals, dedup, counter)
    match_idx = find(hashes.view(np.int64), holders["segment_hash"].to_numpy())
    segments = segments.take(match_idx >= 0)
    match_idx = match_idx[match_idx >= 0]
    first_ids, bounds = from_binary_array(holders["first_ids"], np.int64)
    doc_ids = np.repeat(_get_doc_ids(documents)[segments.rows], segments.sizes)
    is_duplicate = first_ids[ranges(bounds[match_idx], segments.sizes)] < doc_ids
    starts = ranges(segments.starts, segments.sizes)[is_duplicate]
    duplicate_rows = copies["row"].to_numpy()
    deduplicated, removed_spans = texts.cut_out(
        np.concatenate([starts, texts.bounds[duplicate_rows]]),
        np.concatenate([starts + dedup.min_bytes, texts.bounds[duplicate_rows + 1]]),
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": texts.sizes,
            "removed_spans": removed_spans,
            "kept": deduplicated.to_binaries(),
        }
    )


def _get_doc_ids(documents: pa.Table) -> np.ndarray:
    return documents["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()


def _find_shared_segments(
    texts: Texts,
    copies: pa.Table,
    totals: pa.Table,
    dedup: SuffixDedupConfig,
    counter: KeyCounter,
) -> tuple[_Segments, np.ndarray]:
    """Return the segments whose anchor occurs in another document, and their content hashes."""
    segments = _build_segments(texts, copies, dedup)
    doc_counts = counter.counts(segments.anchors, totals)
    is_hot = doc_counts > dedup.hot_anchor_documents
    # Only periodic text keeps the same anchor for more than `min_bytes` positions.
    step = np.where(is_hot, 1, dedup.min_bytes)
    n_chunks = -(-segments.sizes // step) * (doc_counts > 1)
    parent_idx = parent_indices(n_chunks)
    rows, starts, sizes, anchors = segments.take(parent_idx)
    offsets = ranges(0, n_chunks) * step[parent_idx]
    starts = starts + offsets
    sizes = np.minimum(sizes - offsets, step[parent_idx])
    hashes = hash_ranges(texts.data, starts, starts + sizes + dedup.min_bytes - 1)
    return (
        _Segments(rows, starts, sizes, np.where(is_hot[parent_idx], hashes, anchors)),
        hashes,
    )


def _build_segments(
    texts: Texts, copies: pa.Table, dedup: SuffixDedupConfig
) -> _Segments:
    """Group consecutive substrings with the same anchor into segments, skipping duplicate texts."""
    n_substrings = np.maximum(texts.sizes - dedup.min_bytes + 1, 0)
    n_substrings[copies["row"].to_numpy()] = 0
    segment_batches = []
    for rows, batch in texts.slices(2**16):
        minimizers = _compute_minimizers(batch.data, dedup)
        limits = batch.bounds[:-1] + n_substrings[rows]
        splits = np.sort(
            np.concatenate([run_offsets(minimizers), batch.bounds, limits])
        )
        starts = splits[:-1][splits[1:] > splits[:-1]]
        sizes = np.diff(splits)[splits[1:] > splits[:-1]]
        row_idx = np.searchsorted(batch.bounds, starts, side="right") - 1
        segments = _Segments(
            row_idx + rows.start,
            starts + texts.bounds[rows.start],
            sizes,
            mix64(minimizers[starts]),
        )
        segment_batches.append(segments.take(starts < limits[row_idx]))
    return _Segments(*map(np.concatenate, zip(*segment_batches)))


def _compute_minimizers(data: np.ndarray, dedup: SuffixDedupConfig) -> np.ndarray:
    """Return the smallest hash of any `anchor_bytes` window in the substring at each position."""
    n_candidates = dedup.min_bytes - dedup.anchor_bytes + 1
    windows = sliding_uint64(data, dedup.min_bytes).copy()
    hashes = np.zeros(len(data) + n_candidates - 1, np.uint64)
    for offset in range(0, dedup.anchor_bytes, 8):
        hashes ^= hashes >> 29
        hashes += windows[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return sliding_min(hashes, n_candidates)

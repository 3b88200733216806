"""Detect passages shared between documents, regardless of their offset or line wrapping.

Every passage-length sliding window is treated as a paragraph:

1. A shingle unique to one document is in no intersection, so a window with too many unique shingles
   cannot match. The remaining windows are extracted into *pieces*, chunks of bounded length.
2. Each window gets MinHash band keys over its shared shingles, plus one exact-match key.
3. Windows with the same key form a bucket, whose representative is its earliest piece.
4. Each piece is verified by aligning it with the representative that most of its windows point to.
   If at least a shingle's worth of words remains unmatched, it is also verified against the other
   representatives for those words. Exact duplicates of an earlier window skip verification.

A piece is compared with at most one representative per key, so the cost is linear in the number of
documents that contain a given sentence.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tieout.llm.alignment import PassageMatchConfig, find_common_passages
from tieout.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    find,
    from_binary_array,
    parent_indices,
    range_sums,
    ranges,
    run_offsets,
    sliding_min,
    to_binaries,
)
from tieout.llm.banding import Banding
from tieout.llm.blocks import Blocks
from tieout.llm.tally import MinRankAggregator, KeyCounter, aggregate_counts
from tieout.llm.texts import Spans, Texts, mask_to_spans, shingle_hashes
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize, materialize_result

# Piece length and overlap with the next piece, in multiples of the passage length.
PIECE_LENGTH, PIECE_OVERLAP = 10, 2
PIECE_BLOCK_BYTES = 2**21
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}
PASSAGE_FIELDS = ["rank", "earlier", "start", "end", "earlier_start", "earlier_end"]
CANDIDATE_SCHEMA = "rank long, earlier long, start long, end long, turn long"
EXACT = -1


def find_shared_passages(
    blocks: Blocks, rules: PassageMatchConfig, banding: Banding, removed: DataFrame
) -> DataFrame:
    """Return each shared passage's `block`, `row`, `start` and `end` word offsets, and `is_later`.

    `removed` uses the same first four columns to list text already marked for removal. That text is
    only examined where it could be part of a passage that extends beyond it.
    """
    spark = blocks.table.sparkSession

    def compute() -> DataFrame:
        build_pieces = partial(_build_pieces, blocks, rules, removed)
        pieces = _rank_pieces(
            materialize_result(spark, build_pieces, SMALL_ROW_GROUP_OPTIONS), blocks
        )
        candidates = materialize(find_representatives(pieces, rules, banding))
        matches = materialize(
            _verified(pieces, candidates.filter(col("turn") == 0), rules)
        )
        fallbacks = candidates.filter(col("turn") > 0)
        prune = partial(_remaining_candidates, rules)
        pending = materialize(
            pieces.apply(prune, CANDIDATE_SCHEMA, others=fallbacks, found=matches)
        )
        if not pending.isEmpty():
            matches = matches.union(materialize(_verified(pieces, pending, rules)))

        span_cols = ["rank", "start", "end"]
        exact_matches = candidates.filter(col("turn") == EXACT).select(span_cols)
        later = (
            matches.select(span_cols)
            .union(exact_matches)
            .withColumn("is_later", lit(True))
        )
        earlier = matches.select("earlier", "earlier_start", "earlier_end", lit(False))
        locations = _select_piece_columns(
            pieces, "rank long, home long, row long, offset long"
        )
        doc_offsets = [
            (col("offset") + col(name)).alias(name) for name in ("start", "end")
        ]
        passages = later.union(earlier).distinct().join(locations, "rank")
        return passages.select(
            col("home").alias("block"), "row", *doc_offsets, "is_later"
        )

    return materialize_result(spark, compute)


def find_representatives(
    pieces: Blocks, rules: PassageMatchConfig, banding: Banding
) -> DataFrame:
    """Pair each piece's `rank` with the `earlier` rows' pieces that represent its windows' buckets.

    `start` and `end` bound those windows. The candidate with the most votes has `turn` 0.
    Rows with `turn` set to `EXACT` and a null `earlier` give the word spans of exact duplicates.
    """
    min_rank = MinRankAggregator(pieces.count)

    def emit_keys(stored: pa.Table) -> pa.Table:
        hits = _Hits.of(stored, rules, banding)
        return min_rank.ask(hits.keys, stored["rank"].to_numpy()[hits.pieces])

    def select_candidates(stored: pa.Table, answers: pa.Table) -> pa.Table:
        hits = _Hits.of(stored, rules, banding)
        ranks = stored["rank"].to_numpy()
        min_ranks = min_rank.ranks(hits.keys, ranks[hits.pieces], answers)
        row_start_ranks = ranks - stored["piece_no"].to_numpy()
        matched_idx = np.flatnonzero(min_ranks < row_start_ranks[hits.pieces])
        pairs = {"rank": ranks[hits.pieces], "earlier": min_ranks, "votes": hits.votes}
        pairs = pa.table(pairs | {"start": hits.starts, "end": hits.ends}).take(
            matched_idx
        )
        aggregations = [("start", "min"), ("end", "max"), ("votes", "sum")]
        pairs = pairs.group_by(["rank", "earlier"], use_threads=False).aggregate(
            aggregations
        )
        votes = pairs["votes_sum"].to_numpy()
        pairs = pairs.take(np.lexsort([pairs["earlier"], -votes, pairs["rank"]]))
        priorities = ranges(0, np.diff(run_offsets(pairs["rank"].to_numpy())))
        columns = [
            *pairs.select(["rank", "earlier", "start_min", "end_max"]).columns,
            priorities,
        ]
        names = ["rank", "earlier", "start", "end", "turn"]

        _, bounds = from_binary_array(stored["is_open"], bool)
        exact_idx = matched_idx[hits.is_exact[matched_idx]]
        starts, ends = (
            bounds[hits.pieces[exact_idx]] + pos[exact_idx]
            for pos in (hits.starts, hits.ends)
        )
        runs = mask_to_spans(range_coverage_mask(starts, ends, bounds[-1]), bounds)
        piece_idx = runs.rows()
        spans = runs.starts - bounds[piece_idx], runs.ends - bounds[piece_idx]
        null_ranks = pa.nulls(len(piece_idx), pa.int64())
        priorities = np.full(len(piece_idx), EXACT)
        exact_matches = pa.table(
            [ranks[piece_idx], null_ranks, *spans, priorities], names
        )
        return pa.concat_tables([pa.table(columns, names), exact_matches])

    return pieces.apply(
        select_candidates, CANDIDATE_SCHEMA, answers=min_rank.answers(pieces, emit_keys)
    )


class _Shingles(NamedTuple):
    """A block's words, with the positions (`at`) and hashes of the shingles near a kept word."""

    words: Spans
    hashes: np.ndarray
    is_kept: np.ndarray
    at: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, removed: pa.Table, rules: PassageMatchConfig
    ) -> "_Shingles":
        def hash_batch(batch: Texts, offset: int) -> tuple[np.ndarray, ...]:
            words = batch.words()
            hashes = batch.lowered().hashes(words)
            remaining = words.remaining()
            keys = shingle_hashes(hashes, remaining, rules.shingle_words)
            is_complete = remaining >= rules.shingle_words
            return (
                offset + words.starts,
                offset + words.ends,
                words.counts,
                hashes,
                keys,
                is_complete,
            )

        batches = (
            hash_batch(batch, texts.bounds[rows.start])
            for rows, batch in texts.slices()
        )
        starts, ends, counts, hashes, keys, is_complete = map(
            np.concatenate, zip(*batches)
        )
        words = Spans(starts, ends, sizes_to_offsets(counts))
        is_kept = ~words.covered_by(removed)
        positions = np.flatnonzero(
            _dilate_mask(is_kept, words, rules.passage_words) & is_complete
        )
        return cls(words, hashes, is_kept, positions, keys[positions])


def _build_pieces(
    blocks: Blocks, rules: PassageMatchConfig, removed: DataFrame
) -> DataFrame:
    """Return one row per piece, with its word hashes in `text` and two flags per word.

    `starts_shared` marks words that start a shingle also present in another row. `is_open` marks
    words that are not yet removed and lie in a region dense in shared shingles.
    """
    counter = KeyCounter(blocks.count)

    def emit_keys(documents: pa.Table, removed: pa.Table) -> pa.Table:
        words, _, _, positions, keys = _Shingles.of(
            Texts.of(documents["text"]), removed, rules
        )
        bounds = np.searchsorted(positions, words.bounds)
        for start, end in pairwise(bounds.tolist()):
            keys[start:end].sort()
        return counter.ask(
            keys[run_offsets(keys, parent_indices(np.diff(bounds)))[:-1]]
        )

    def extract_pieces(
        documents: pa.Table, removed: pa.Table, totals: pa.Table
    ) -> pa.Table:
        texts = Texts.of(documents["text"])
        words, hashes, is_kept, positions, keys = _Shingles.of(texts, removed, rules)
        shared_idx = positions[counter.counts(keys, totals) > 1]
        starts_shared = np.zeros(len(hashes), bool)
        starts_shared[shared_idx] = True
        is_candidate = _candidate_passage_mask(shared_idx, words, rules)
        is_open = is_candidate & is_kept

        starts, sizes = _split_with_overlap(
            words.runs(_dilate_mask(is_candidate, words, rules.min_words)), rules
        )
        has_open_words = range_sums(is_open, starts, starts + sizes) > 0
        starts = starts[has_open_words]
        sizes = sizes[has_open_words]
        rows = words.rows()[starts]
        word_idx = ranges(starts, sizes)
        bounds = sizes_to_offsets(sizes)
        return pa.table(
            {
                "row": rows,
                "doc_id": documents["doc_id"].take(rows),
                "text_hash": texts.digests()[rows],
                "piece_no": ranges(0, np.diff(run_offsets(rows))),
                "offset": starts - words.bounds[rows],
                "text": to_binaries(hashes[word_idx], bounds),
                "starts_shared": to_binaries(starts_shared[word_idx], bounds),
                "is_open": to_binaries(is_open[word_idx], bounds),
            }
        )

    schema = """
        row long, doc_id long, text_hash long, piece_no long, offset long,
        text binary, starts_shared binary, is_open binary
    """
    totals = materialize(
        aggregate_counts(blocks, emit_keys, removed=removed),
        options=SMALL_ROW_GROUP_OPTIONS,
    )
    return blocks.apply(extract_pieces, schema, removed=removed, totals=totals)


def _candidate_passage_mask(
    shared_idx: np.ndarray, words: Spans, rules: PassageMatchConfig
) -> np.ndarray:
    """Mark the words of shared shingles in windows that have enough of them to match another."""
    window_ends = np.minimum(
        shared_idx + rules.window_shingles, words.bounds[words.rows()[shared_idx] + 1]
    )
    lo = np.arange(len(shared_idx))
    hi = np.searchsorted(shared_idx, window_ends)
    meets_threshold = hi - lo >= rules.min_shared_shingles
    dense_idx = shared_idx[
        range_coverage_mask(lo[meets_threshold], hi[meets_threshold], len(shared_idx))
    ]
    return range_coverage_mask(
        dense_idx, dense_idx + rules.shingle_words, len(words.starts)
    )


def _dilate_mask(mask: np.ndarray, words: Spans, margin: int) -> np.ndarray:
    """Extend `mask` by `margin` words in both directions, without crossing text boundaries."""
    runs = words.runs(mask)
    starts = np.maximum(runs.starts - margin, words.bounds[runs.rows()])
    ends = np.minimum(runs.ends + margin, words.bounds[runs.rows() + 1])
    return range_coverage_mask(starts, ends, len(mask))


def _split_with_overlap(
    spans: Spans, rules: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of pieces that overlap so every window lies well inside one."""
    length = PIECE_LENGTH * rules.passage_words
    overlap = PIECE_OVERLAP * rules.passage_words
    stride = length - overlap
    counts = np.maximum(1, -((spans.starts + overlap - spans.ends) // stride))
    starts = np.repeat(spans.starts, counts) + stride * ranges(0, counts)
    return starts, np.minimum(length, np.repeat(spans.ends, counts) - starts)


def _rank_pieces(pieces: DataFrame, blocks: Blocks) -> Blocks:
    """Repartition pieces into new blocks. `rank` increases by row and is consecutive within one."""
    n_tasks = max(
        blocks.n_tasks, min(blocks.count, get_shuffle_partitions(pieces.sparkSession))
    )
    sort_keys = col("doc_id").asc_nulls_last(), "text_hash", "home", "row"
    partitioned_df = pieces.withColumnRenamed("block", "home").repartitionByRange(
        n_tasks, *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys, "piece_no")
    ranked_df = sorted_df.withColumn("rank", monotonically_increasing_id())
    return Blocks.of(ranked_df, PIECE_BLOCK_BYTES)


class _Hits(NamedTuple):
    """Runs of consecutive windows with the same key, and the word span of each run."""

    pieces: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    votes: np.ndarray
    is_exact: np.ndarray

    @classmethod
    def of(
        cls, stored: pa.Table, rules: PassageMatchConfig, banding: Banding
    ) -> "_Hits":
        words, bounds = from_binary_array(stored["text"], np.uint64)
        starts_shared, _ = from_binary_array(stored["starts_shared"], bool)
        piece_idx = parent_indices(np.diff(bounds))
        remaining = bounds[piece_idx + 1] - np.arange(len(words))

        def find_windows(n_words: int, min_shared: int) -> np.ndarray:
            positions = np.flatnonzero(remaining >= n_words)
            n_shared = range_sums(
                starts_shared, positions, positions + n_words - rules.shingle_words + 1
            )
            return positions[n_shared >= min_shared]

        def merge_windows(
            positions: np.ndarray, keys: np.ndarray, n_words: int, is_exact: bool
        ) -> _Hits:
            offsets = run_offsets(keys, positions - np.arange(len(positions)))
            run_starts = positions[offsets[:-1]]
            sizes = np.diff(offsets)
            pieces = piece_idx[positions[offsets[:-1]]]
            starts = run_starts - bounds[pieces]
            ends = starts + sizes + n_words - 1
            votes = sizes * (2 * banding.n_bands if is_exact else 1)
            return cls(
                pieces,
                keys[offsets[:-1]],
                starts,
                ends,
                votes,
                np.full(len(sizes), is_exact),
            )

        # Use a shorter window, since a near-duplicate with deleted words is shorter than the passage.
        n_words = max(rules.shingle_words, rules.passage_words - rules.max_edits)
        fuzzy_windows = find_windows(
            n_words, max(1, rules.min_shared_shingles - rules.max_edits)
        )
        unshared_mask = np.where(starts_shared, 0, 2**32 - 1).astype(np.uint32)

        def window_minima(values: np.ndarray) -> np.ndarray:
            return sliding_min(
                values | unshared_mask, n_words - rules.shingle_words + 1
            )[fuzzy_windows]

        bands = banding.keys(
            shingle_hashes(words, remaining, rules.shingle_words), window_minima
        )
        hits = [merge_windows(fuzzy_windows, keys, n_words, False) for keys in bands]
        exact_windows = find_windows(rules.passage_words, rules.window_shingles)
        keys = shingle_hashes(words, remaining, rules.passage_words)[exact_windows]
        hits.append(merge_windows(exact_windows, keys, rules.passage_words, True))
        return cls(*map(np.concatenate, zip(*hits)))


def _verified(
    pieces: Blocks, candidates: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Return the passages pieces share with their candidates. Each is sent to a block only once."""

    def align(stored: pa.Table, pairs: pa.Table, originals: pa.Table) -> pa.Table:
        words, bounds = from_binary_array(stored["text"], np.uint64)
        ref_words, ref_bounds = from_binary_array(originals["text"], np.uint64)
        is_open = from_binary_array(stored["is_open"], bool)[0].copy()
        matches = []
        pairs = pairs.sort_by("turn")
        piece_indices = find(pairs["rank"].to_numpy(), stored["rank"].to_numpy())
        ref_indices = find(pairs["earlier"].to_numpy(), originals["rank"].to_numpy())
        for pair, piece_idx, ref_idx in zip(
            pairs.to_pylist(), piece_indices, ref_indices
        ):
            piece = slice(*bounds[piece_idx : piece_idx + 2])
            ref = slice(*ref_bounds[ref_idx : ref_idx + 2])
            if not is_open[piece][pair["start"] : pair["end"]].any():
                continue
            context_start = max(0, pair["start"] - rules.passage_words)
            context = words[piece][context_start : pair["end"] + rules.passage_words]
            for start, end, *ref_span in find_common_passages(
                context, ref_words[ref], rules
            ):
                start = context_start + start
                end = context_start + end
                is_open[piece][start:end] = False
                matches.append((pair["rank"], pair["earlier"], start, end, *ref_span))
        columns = np.array(matches, np.int64).reshape(-1, len(PASSAGE_FIELDS)).T
        return pa.table(dict(zip(PASSAGE_FIELDS, columns)))

    lookup_keys = candidates.select("block", col("earlier").alias("rank")).distinct()
    originals = lookup_keys.join(
        _select_piece_columns(pieces, "rank long, text binary"), "rank"
    )
    schema = ", ".join(f"{name} long" for name in PASSAGE_FIELDS)
    return pieces.apply(align, schema, pairs=candidates, originals=originals)


def _remaining_candidates(
    rules: PassageMatchConfig, stored: pa.Table, others: pa.Table, found: pa.Table
) -> pa.Table:
    """Narrow a block's fallback candidates to the `is_open` words that no match covers yet."""
    is_open, bounds = from_binary_array(stored["is_open"], bool)

    def to_block_spans(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        piece_offsets = bounds[find(rows["rank"].to_numpy(), stored["rank"].to_numpy())]
        return (
            piece_offsets + rows["start"].to_numpy(),
            piece_offsets + rows["end"].to_numpy(),
        )

    unmatched_idx = np.flatnonzero(
        is_open & ~range_coverage_mask(*to_block_spans(found), len(is_open))
    )
    lo, hi = np.searchsorted(unmatched_idx, to_block_spans(others))
    needs_check = hi - lo >= rules.shingle_words
    piece_offsets = (to_block_spans(others)[0] - others["start"].to_numpy())[
        needs_check
    ]
    starts, inclusive_ends = (
        unmatched_idx[idx[needs_check]] - piece_offsets for idx in (lo, hi - 1)
    )
    rank, earlier, _, _, priority = others.filter(needs_check).columns
    return pa.table(
        [rank, earlier, starts, inclusive_ends + 1, priority], others.column_names
    )


def _select_piece_columns(pieces: Blocks, schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]
    return pieces.apply(lambda stored: stored.select(names), schema).drop("block")

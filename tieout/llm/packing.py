"""Pack tokenised documents into training windows by differencing (Karmarkar and Karp, 1982).

Each document fills as many full windows as possible. The remainders (for most documents, the whole
document) are hash-partitioned into pools of about a thousand pieces, and each pool is packed
independently into windows of near-equal size.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tieout.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    mix64,
    parent_indices,
    ranges,
    run_offsets,
    to_binaries,
)
from tieout.llm.documents import select_id_and_text, limit_arrow_batch_size
from tieout.llm.texts import Texts
from tieout.llm.tokens import Encoder, default_tokenizer_file

TYPICAL_BYTES_PER_TOKEN = 3
ENCODE_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings, including the window size and the end-of-document token id.

    Pieces stay intact while a pool's window count exceeds the minimum by at most the fraction
    `max_padding`. Beyond that, some are split in two, preferring documents that are already split.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.02
    pool_pieces: int = 1000


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its position in a window.

    `doc_id` and `doc_tokens` describe the document, and `start` and `length` the piece.
    `sequence_id` identifies the window, in which pieces are contiguous from `offset` 0. `ids` holds
    the token ids as little-endian uint32. Sequence ids are unique but not consecutive.

    Null or empty text yields only the end token. Duplicate rows and rows with null ids are packed too.
    """
    spark = docs.sparkSession
    docs = limit_arrow_batch_size(select_id_and_text(docs))
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file or default_tokenizer_file()).read_text(encoding="utf-8")
    )
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    n_pieces = n_docs + (n_bytes or 0) / (TYPICAL_BYTES_PER_TOKEN * config.capacity)
    n_pools = max(1, round(n_pieces / config.pool_pieces))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        key_counts = Counter()
        for batch in batches:
            for rows, texts in Texts.of(batch["text"]).slices(ENCODE_BATCH_BYTES):
                keys = _salt_duplicate_keys(batch["key"][rows].to_numpy(), key_counts)
                yield _build_piece_batch(
                    batch["doc_id"][rows], keys, *encoder.encode(texts), config, n_pools
                )

    def sort_and_pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("key"), config)

    source_schema = "doc_id long, doc_tokens long, start long"
    return (
        docs.withColumn("key", xxhash64("doc_id", "text"))
        .mapInArrow(
            encode_and_split, f"pool long, key long, {source_schema}, ids binary"
        )
        .groupBy("pool")
        .applyInArrow(
            sort_and_pack,
            f"{source_schema}, length long, sequence_id long, offset long, ids binary",
        )
    )


def assemble_windows(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with `sequence_id`, `n_tokens`, piece `offsets` and padded `ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


def partition_by_differencing(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """Partition items into `n_windows` of near-equal load and return each item's window index.

    Each item starts as its own partition. The two partitions with the largest spread are merged,
    pairing the fullest window of one with the emptiest of the other, until one remains. A partition
    stores only its non-empty windows, sorted by ascending load and labelled by one of their items.
    """
    parents = np.arange(len(sizes))
    heap = [
        (-size, item, sizes[item : item + 1], np.array([item]))
        for item, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_break, loads, labels = heapq.heappop(heap)
        _, _, other_loads, other_labels = heapq.heappop(heap)
        n_merged = max(0, len(loads) + len(other_loads) - n_windows)
        loads = np.concatenate([loads, other_loads[n_merged:]])
        labels = np.concatenate([labels, other_labels[n_merged:]])
        if n_merged:
            loads[:n_merged] += other_loads[n_merged - 1 :: -1]
            parents[other_labels[n_merged - 1 :: -1]] = labels[:n_merged]
        order = loads.argsort(kind="stable")
        loads, labels = loads[order], labels[order]
        spread = int(loads[-1] - loads[0] if len(loads) == n_windows else loads[-1])
        heapq.heappush(heap, (-spread, tie_break, loads, labels))

    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return np.unique(parents, return_inverse=True)[1]


def fit_windows(
    sizes: np.ndarray, is_fragment: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece sizes after any splits, in input order, and each piece's window index.

    The window count starts at the minimum and increases whenever a window exceeds the capacity.
    """
    n_windows = math.ceil(sizes.sum() / config.capacity)
    max_windows = math.ceil(n_windows * (1 + config.max_padding))
    while True:
        windows = partition_by_differencing(sizes, n_windows)
        max_load = np.bincount(windows, sizes).max(initial=0)
        if max_load <= config.capacity:
            return sizes, windows
        if n_windows < max_windows:
            n_windows = min(
                math.ceil(n_windows * max_load / config.capacity), max_windows
            )
        else:
            sizes, is_fragment = _split_pieces(sizes, is_fragment)


def _split_pieces(
    sizes: np.ndarray, is_fragment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the largest eighth of the pieces at pseudo-random points, weighting fragments 4x."""
    selected = np.argsort(-(sizes - 1) * (1 + 3 * is_fragment), kind="stable")[
        : len(sizes) // 8 + 1
    ]
    selected = selected[sizes[selected] > 1]
    bounds = sizes_to_offsets(sizes)
    split_points = (
        bounds[selected]
        + 1
        + (mix64(bounds[selected]) >> 1).view(np.int64) % (sizes[selected] - 1)
    )
    is_fragment = is_fragment.copy()
    is_fragment[selected] = True
    return np.diff(np.insert(bounds, selected + 1, split_points)), np.insert(
        is_fragment, selected, True
    )


def _salt_duplicate_keys(keys: np.ndarray, key_counts: Counter) -> np.ndarray:
    """Salt keys by occurrence number to spread duplicate rows across pools, in any read order."""
    occurrences = np.empty(len(keys), np.uint64)
    for row, key in enumerate(keys.tolist()):
        occurrences[row] = key_counts[key] = key_counts[key] + 1
    return mix64(mix64(keys) + occurrences)


def _build_piece_batch(
    doc_ids: pa.Array,
    keys: np.ndarray,
    token_ids: np.ndarray,
    bounds: np.ndarray,
    config: PackingConfig,
    n_pools: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, bounds[1:], config.end_id)
    doc_tokens = np.diff(bounds) + 1
    n_pieces = -(-doc_tokens // config.capacity)
    doc_indices = parent_indices(n_pieces)
    starts = ranges(0, n_pieces) * config.capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, config.capacity)
    keys = mix64(keys[doc_indices] + starts.view(np.uint64)).view(np.int64)
    return pa.record_batch(
        {
            "pool": keys % n_pools,
            "key": keys,
            "doc_id": doc_ids.take(doc_indices),
            "doc_tokens": doc_tokens[doc_indices],
            "start": starts,
            "ids": to_binaries(token_ids, sizes_to_offsets(lengths)),
        }
    )


def _pack_pool(pool: pa.Table, config: PackingConfig) -> pa.Table:
    is_full = (
        pool["doc_tokens"].to_numpy() - pool["start"].to_numpy() >= config.capacity
    )
    pool = pool.take(np.argsort(~is_full, kind="stable"))
    n_full = is_full.sum()
    (token_ids, bounds), starts = (
        from_binary_array(pool["ids"], np.uint32),
        pool["start"].to_numpy(),
    )
    lengths, windows = fit_windows(
        np.diff(bounds)[n_full:], starts[n_full:] > 0, config
    )
    lengths = np.concatenate([np.full(n_full, config.capacity), lengths])
    windows = np.concatenate([np.arange(n_full), n_full + windows])

    order = np.argsort(windows, kind="stable")
    tokens_before = sizes_to_offsets(lengths[order])[:-1]
    runs = run_offsets(windows[order])
    offsets = np.empty(len(order), np.int64)
    offsets[order] = tokens_before - np.repeat(tokens_before[runs[:-1]], np.diff(runs))

    piece_bounds = sizes_to_offsets(lengths)
    source_rows = np.searchsorted(bounds, piece_bounds[:-1], side="right") - 1
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(source_rows),
            "doc_tokens": pool["doc_tokens"].take(source_rows),
            "start": starts[source_rows] + piece_bounds[:-1] - bounds[source_rows],
            "length": lengths,
            "sequence_id": (pool["pool"][0].as_py() << 32) + windows,
            "offset": offsets,
            "ids": to_binaries(token_ids, piece_bounds),
        }
    )

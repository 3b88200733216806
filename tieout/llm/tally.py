"""Corpus-wide counts or first occurrences for the keys of each block.

Keys are 64-bit hashes, about one per word, and nearly all are unique. One row per key would make
the shuffle several times the size of the text. Instead, each block pre-aggregates its keys,
range-partitions them into as many shards as there are blocks, and sends one packed row (a packet)
to each shard. A shard aggregates its packets and responds only for keys that occur more than once.
A key reaches its shard at most once per block, so there are no hot keys. With a very large number
of blocks, packets are routed through `relays`.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tieout.llm.arrays import (
    find,
    from_binary_array,
    parent_indices,
    range_sums,
    run_offsets,
    to_binaries,
)
from tieout.llm.blocks import Blocks
from tieout.llm.relays import RelayRouter, fan_out, needs_relay, key_range_index

PACKET_SCHEMA = "exact boolean, shard long, keys binary, counts binary"
RANK_SCHEMA = "shard long, keys binary, ranks binary"


@dataclass(frozen=True)
class KeyCounter:
    """Encodes count requests and decodes the responses for one kind of key.

    Unless the counter is `exact` or uses relays, keys are truncated to their shard plus 32 bits.
    Collisions then inflate about one count in a few thousand, but counts are never too low and are
    consistent across blocks.
    """

    n_shards: int
    exact: bool = False

    def ask(self, keys: np.ndarray) -> pa.Table:
        """Build the request packets containing a block's distinct keys and their local counts."""
        distinct, counts = np.unique(self._shortened(keys), return_counts=True)
        shards = self._shard_of(distinct) if self._is_whole else distinct >> 32
        bounds = run_offsets(shards)
        return pa.table(
            {
                "exact": np.full(len(bounds) - 1, self.exact),
                "shard": shards[bounds[:-1]].astype(np.int64),
                "keys": to_binaries(
                    distinct.astype(_key_dtype(self._is_whole)), bounds
                ),
                "counts": to_binaries(counts.astype(np.uint32), bounds),
            }
        )

    def counts(self, keys: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Look up each key's global count in the block's rows from `aggregate_counts`."""
        totals = totals.filter(pc.equal(totals["exact"], self.exact))
        repeated_keys, bounds = from_binary_array(
            totals["keys"], _key_dtype(self._is_whole)
        )
        if not self._is_whole:
            shards = np.repeat(
                totals["shard"].to_numpy().astype(np.uint64), np.diff(bounds)
            )
            repeated_keys = shards << 32 | repeated_keys
        counts, _ = from_binary_array(totals["counts"], np.int64)
        return np.append(counts, 1)[find(self._shortened(keys), repeated_keys)]

    @property
    def _is_whole(self) -> bool:
        return self.exact or needs_relay(self.n_shards)

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return key_range_index(keys, fan_out(self.n_shards))

    def _shortened(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys if self._is_whole else self._shard_of(keys) << 32 | keys & 0xFFFFFFFF
        )


@dataclass(frozen=True)
class MinRankAggregator:
    """Like an exact `KeyCounter`, but computes the minimum rank per key across all blocks."""

    n_shards: int

    def ask(self, keys: np.ndarray, ranks: np.ndarray) -> pa.Table:
        """Build the request packets containing a block's distinct keys and their minimum ranks."""
        distinct, min_ranks, _ = _min_rank_by_key(keys, ranks)
        shards = key_range_index(distinct, fan_out(self.n_shards))
        bounds = run_offsets(shards)
        return pa.table(
            {
                "shard": shards[bounds[:-1]].astype(np.int64),
                "keys": to_binaries(distinct, bounds),
                "ranks": to_binaries(min_ranks, bounds),
            }
        )

    def answers(
        self, blocks: Blocks, request_fn: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Return, for each block, the keys that have a smaller rank in another block."""
        packets = blocks.apply(request_fn, RANK_SCHEMA)
        if needs_relay(self.n_shards):
            return RelayRouter(
                self.n_shards, "ranks", np.int64, np.minimum, np.less
            ).answers(packets)
        return packets.groupBy("shard").applyInArrow(
            _aggregate_shard_min_ranks, f"block long, {RANK_SCHEMA}"
        )

    def ranks(
        self, keys: np.ndarray, local_ranks: np.ndarray, responses: pa.Table
    ) -> np.ndarray:
        """Return each key's global minimum rank, given the block's rows from `answers`."""
        remote_keys, _ = from_binary_array(responses["keys"], np.uint64)
        remote_ranks, _ = from_binary_array(responses["ranks"], np.int64)
        _, min_ranks, inverse = _min_rank_by_key(
            np.append(keys, remote_keys), np.append(local_ranks, remote_ranks)
        )
        return min_ranks[inverse[: len(keys)]]


def aggregate_counts(
    blocks: Blocks, request_fn: Callable[..., pa.Table], **side_inputs: DataFrame
) -> DataFrame:
    """Sum the counts in the packets that `request_fn` builds, and return the totals by block.

    The packets must come from `KeyCounter` instances with as many shards as there are blocks.
    """
    packets = blocks.apply(request_fn, PACKET_SCHEMA, **side_inputs)
    if needs_relay(blocks.count):
        router = RelayRouter(
            blocks.count, "counts", np.uint32, np.add, lambda total, _: total > 1
        )
        return router.answers(packets)
    return packets.groupBy("exact", "shard").applyInArrow(
        _aggregate_shard_counts, f"block long, {PACKET_SCHEMA}"
    )


def _aggregate_shard_counts(packets: pa.Table) -> pa.Table:
    keys, bounds = from_binary_array(
        packets["keys"], _key_dtype(packets["exact"][0].as_py())
    )
    counts, _ = from_binary_array(packets["counts"], np.uint32)
    order = np.argsort(keys)
    run_bounds = run_offsets(keys[order])
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(
        range_sums(counts[order], run_bounds[:-1], run_bounds[1:]), np.diff(run_bounds)
    )

    is_repeated = totals > 1
    packet_idx = parent_indices(np.diff(bounds))[is_repeated]
    response_bounds = run_offsets(packet_idx)
    return (
        packets.select(["block", "exact", "shard"])
        .take(packet_idx[response_bounds[:-1]])
        .append_column("keys", to_binaries(keys[is_repeated], response_bounds))
        .append_column("counts", to_binaries(totals[is_repeated], response_bounds))
    )


def _aggregate_shard_min_ranks(packets: pa.Table) -> pa.Table:
    keys, bounds = from_binary_array(packets["keys"], np.uint64)
    ranks, _ = from_binary_array(packets["ranks"], np.int64)
    _, min_ranks, inverse = _min_rank_by_key(keys, ranks)
    is_above_min = min_ranks[inverse] < ranks
    packet_idx = parent_indices(np.diff(bounds))[is_above_min]
    response_bounds = run_offsets(packet_idx)
    return (
        packets.select(["block", "shard"])
        .take(packet_idx[response_bounds[:-1]])
        .append_column("keys", to_binaries(keys[is_above_min], response_bounds))
        .append_column(
            "ranks", to_binaries(min_ranks[inverse[is_above_min]], response_bounds)
        )
    )


def _min_rank_by_key(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their minimum ranks, and the inverse indices of `keys`."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    min_ranks = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, inverse, ranks)
    return distinct, min_ranks, inverse


def _key_dtype(exact: bool) -> type:
    return np.uint64 if exact else np.uint32

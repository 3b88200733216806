"""Two-stage shuffle of packed keys between large numbers of blocks and shards.

In a direct shuffle, each block writes one packet per shard, i.e. as many packets as the corpus has
blocks. At a terabyte that is nearly one row per key. Above `MAX_DIRECT_SHARDS`, blocks are
therefore grouped by `team` and shards by key range, each group being about the square root of the
total in size::

    block --one packet per key range--> team's relay --one packet per shard--> shard

A relay pre-aggregates its team's values by key and later routes the shard responses back to the
blocks. Blocks, relays and shards each hold about one block's worth of keys. At 100 TB, each sends
about 5,000 packets instead of 25 million.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tieout.llm.arrays import (
    from_binary_array,
    parent_indices,
    run_offsets,
    to_binaries,
)
from tieout.storage.scratch import materialize

MAX_DIRECT_SHARDS = 4096


def needs_relay(n_shards: int) -> bool:
    """Return whether there are too many shards for a direct shuffle."""
    return n_shards > MAX_DIRECT_SHARDS


def fan_out(n_shards: int) -> int:
    """Return the number of ranges a block partitions its keys into."""
    return math.isqrt(n_shards - 1) + 1 if needs_relay(n_shards) else n_shards


def key_range_index(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each 64-bit key to one of `n_ranges` equal-width ranges."""
    return (keys >> 32) * n_ranges >> 32


@dataclass(frozen=True)
class RelayRouter:
    """Two-stage router for packets of full `keys`, with their values packed into `column`.

    `combine` aggregates the values for a key. A block receives the aggregate, as a 64-bit integer,
    only where `is_news(aggregate, block_value)` is true.
    """

    n_shards: int
    column: str
    sent_type: type
    combine: np.ufunc
    is_news: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def answers(self, packets: DataFrame) -> DataFrame:
        """Return the responses to `packets`, with the same columns.

        `shard` must be the index of one of the `fan_out` key ranges. Columns other than `block`,
        `shard`, `keys` and the value column are extra grouping columns that separate key spaces.
        """
        group_cols = packets.drop("block", "keys", self.column).columns
        team = pmod(xxhash64("block"), lit(fan_out(self.n_shards)))
        requests_df = materialize(packets.withColumn("team", team))
        relay_schema = requests_df.drop("block").withColumn("part", col("shard")).schema
        relay_groups = requests_df.groupBy(*group_cols, "team")
        updates_df = (
            relay_groups.applyInArrow(
                lambda requests: self._forward(requests), relay_schema
            )
            .groupBy(*group_cols, "part")
            .applyInArrow(lambda partials: self._settle(partials), relay_schema)
        )
        return (
            relay_groups.cogroup(updates_df.groupBy(*group_cols, "team"))
            .applyInArrow(
                lambda requests, updates: self._hand_back(requests, updates),
                requests_df.schema,
            )
            .drop("team")
        )

    def _forward(self, packets: pa.Table) -> pa.Table:
        """Pre-aggregate a team's keys for one range and emit one packet per sub-range (`part`)."""
        keys, values, _ = self._unpack(packets, self.sent_type)
        unique_keys, aggregates, _ = self._merge(keys, values)
        part_ids = key_range_index(unique_keys, fan_out(self.n_shards) ** 2).astype(
            np.int64
        )
        offsets = run_offsets(part_ids)
        labels = (
            self._labels(packets)
            .drop_columns("block")
            .take(np.zeros(len(offsets) - 1, int))
        )
        return self._pack(
            labels.append_column("part", [part_ids[offsets[:-1]]]),
            unique_keys,
            aggregates,
            offsets,
        )

    def _settle(self, packets: pa.Table) -> pa.Table:
        """Aggregate across teams and return to each relay the keys whose value changed."""
        keys, values, packet_indices = self._unpack(packets, np.int64)
        _, aggregates, inverse = self._merge(keys, values)
        is_changed = aggregates[inverse] != values
        return self._reply(
            packets,
            packet_indices[is_changed],
            keys[is_changed],
            aggregates[inverse[is_changed]],
        )

    def _hand_back(self, packets: pa.Table, shard_updates: pa.Table) -> pa.Table:
        """Apply the shard updates to a team's aggregates and build the response for each block."""
        keys, values, packet_indices = self._unpack(packets, self.sent_type)
        unique_keys, aggregates, inverse = self._merge(keys, values)
        updated_keys, global_values, _ = self._unpack(shard_updates, np.int64)
        aggregates[np.searchsorted(unique_keys, updated_keys)] = global_values
        should_send = self.is_news(aggregates[inverse], values)
        return self._reply(
            packets,
            packet_indices[should_send],
            keys[should_send],
            aggregates[inverse[should_send]],
        )

    def _merge(self, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the sorted unique keys, their aggregated values and the inverse indices."""
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = parent_indices(np.diff(offsets))
        return (
            keys[order[offsets[:-1]]],
            self.combine.reduceat(values[order], offsets[:-1]),
            inverse,
        )

    def _unpack(self, packets: pa.Table, value_type: type) -> tuple[np.ndarray, ...]:
        """Return the flattened keys and values, and the source packet index of each."""
        keys, offsets = from_binary_array(packets["keys"], np.uint64)
        values, _ = from_binary_array(packets[self.column], value_type)
        return keys, values.astype(np.int64), parent_indices(np.diff(offsets))

    def _reply(
        self,
        packets: pa.Table,
        packet_indices: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
    ) -> pa.Table:
        offsets = run_offsets(packet_indices)
        return self._pack(
            self._labels(packets).take(packet_indices[offsets[:-1]]),
            keys,
            values,
            offsets,
        )

    def _labels(self, packets: pa.Table) -> pa.Table:
        return packets.drop_columns(["keys", self.column])

    def _pack(
        self,
        labels: pa.Table,
        keys: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Table:
        with_keys = labels.append_column("keys", to_binaries(keys, offsets))
        return with_keys.append_column(self.column, to_binaries(values, offsets))

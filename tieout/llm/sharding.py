"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Every document gets a pseudo-random key. Each pass builds an exact byte histogram over about a
thousand probes in every key range that still contains an unresolved boundary, then narrows the
range, until all splitters are within tolerance. The passes read only keys and sizes; the documents
are shuffled once, at the end. Only built-in expressions run on the executors (no UDFs).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tieout.functions.literals import typed_literal
from tieout.llm.documents import passthrough_column_names, with_passthrough_columns
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

# A key is the text hash followed by the id hash. Early passes therefore split only between
# distinct texts, and later passes split groups of duplicates that are too large to keep together.
HASH_BITS = 30
PROBE_BITS = 10

# Slots are numbered per cell (a hash bucket within a shard), with several cells per task.
# MAX_CELLS caps the size of the broadcast table of cell offsets.
CELLS_PER_PARTITION = 16
MAX_CELLS = 2**20

ADDED_COLUMNS = ("size", "shard", "slot")


def assign_shards(docs: DataFrame, n_shards: int, tolerance: float = 0.01) -> DataFrame:
    """Add a `size`, a zero-based `shard` and a contiguous `slot` index within the shard to `docs`.

    The size is the text's UTF-8 byte length plus one, so a null text has size 1. Every shard
    boundary is off by at most `tolerance` of a shard or half the largest document, whichever is
    greater. Identical texts share a shard unless that would violate this bound, and slots follow a
    pseudo-random order that depends only on the data.

    Rows with the same id and text, including nulls, always share a shard and count as one large
    document. Input columns with the same names as the three new columns are replaced.
    """
    if not 1 <= n_shards <= MAX_CELLS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_CELLS}")
    keyed_docs = with_passthrough_columns(docs).withColumns(
        {
            "key": shiftleft(_hash_column("text"), HASH_BITS) + _hash_column("doc_id"),
            "size": coalesce(octet_length("text"), lit(0)).cast("long") + 1,
        }
    )
    keys = materialize(keyed_docs.select("key", "size"))
    n_cells = min(
        CELLS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession), MAX_CELLS
    )
    partition_cols = {
        "shard": _shard_of(
            col("key"), find_shard_boundaries(keys, n_shards, tolerance)
        ),
        "cell": pmod(xxhash64("key"), lit(max(1, n_cells // n_shards))),
    }

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    offsets = (
        keys.withColumns(partition_cols)
        .groupBy(*partition_cols)
        .count()
        .select(*partition_cols, (running_count - col("count")).alias("offset"))
    )
    cell_window = Window.partitionBy(*partition_cols).orderBy(
        xxhash64("key"), "doc_id", "size"
    )
    original_names = {
        alias: name
        for alias, name in zip(passthrough_column_names(docs), docs.columns)
        if name.lower() not in ADDED_COLUMNS
    }
    return (
        keyed_docs.withColumns(partition_cols)
        .join(broadcast(offsets), list(partition_cols))
        .withColumn("slot", col("offset") + row_number().over(cell_window) - 1)
        .select(*original_names, *ADDED_COLUMNS)
        .toDF(*original_names.values(), *ADDED_COLUMNS)
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.01
) -> None:
    """Write `docs` to a new Parquet directory partitioned by shard, each file sorted by slot."""
    sharded = assign_shards(docs, n_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_shard_boundaries(
    keys: DataFrame, n_shards: int, tolerance: float
) -> list[int]:
    """Return the lower key bound of each shard after the first, given `key` and `size` columns."""
    total_bytes, max_size = keys.agg(F.sum("size"), F.max("size")).first()
    if total_bytes is None:
        return []
    max_error = max(tolerance * total_bytes / n_shards, max_size / 2)
    splitters, shift = {}, 2 * HASH_BITS
    unresolved = {0: 0} if n_shards > 1 else {}
    while unresolved:
        shift -= PROBE_BITS
        probes = _find_boundary_probes(keys, unresolved, shift, n_shards, total_bytes)
        unresolved = {}
        for probe, offset, size, first_shard, last_shard in probes.collect():
            for shard in range(first_shard, last_shard + 1):
                if shard in splitters:
                    continue
                target = total_bytes * shard / n_shards
                error, nearest = min(
                    (target - offset, probe), (offset + size - target, probe + 1)
                )
                if error <= max_error or shift == 0:
                    splitters[shard] = nearest << shift
                else:
                    unresolved[probe] = offset
    return sorted(splitters.values())


def _find_boundary_probes(
    keys: DataFrame,
    prefix_offsets: dict[int, int],
    shift: int,
    n_shards: int,
    total_bytes: int,
) -> DataFrame:
    """Sum the bytes per probe within the key ranges given by `prefix_offsets`.

    `prefix_offsets` maps a key prefix to the number of bytes before it. Only probes that contain
    the start of a shard are returned, so there are fewer rows than shards. Each row has the bytes
    `below` the probe, its `size`, and the `first` and `last` shard that start in it.
    """
    prefix_rows = [
        {"prefix": prefix, "start": start} for prefix, start in prefix_offsets.items()
    ]
    prefixes_df = keys.sparkSession.range(1, numPartitions=1).select(
        inline(typed_literal(prefix_rows, "array<struct<prefix: long, start: long>>"))
    )
    end_offset = col("start") + F.sum("size").over(
        Window.partitionBy("prefix").orderBy("probe")
    )

    def shard_at(offset_expr: str) -> Column:
        shard = expr(
            f"CAST({offset_expr} AS decimal(20)) * {n_shards} div {total_bytes}"
        )
        return least(shard, lit(n_shards - 1))

    return (
        keys.withColumn("prefix", shiftright("key", shift + PROBE_BITS))
        .join(broadcast(prefixes_df), "prefix")
        .groupBy("prefix", "start", shiftright("key", shift).alias("probe"))
        .agg(F.sum("size").alias("size"))
        .withColumn("below", end_offset - col("size"))
        .withColumns({"first": shard_at("below") + 1, "last": shard_at("below + size")})
        .filter(col("first") <= col("last"))
        .select("probe", "below", "size", "first", "last")
    )


def _hash_column(column: str) -> Column:
    return shiftrightunsigned(xxhash64(column), 64 - HASH_BITS)


def _shard_of(key: Column, splitters: Sequence[int]) -> Column:
    """Find the key's shard by binary search over the splitters.

    The splitters are a single array literal, so the query plan is the same for any shard count.
    """
    splitter_array = typed_literal(list(splitters), "array<long>")
    strides = [2**power for power in reversed(range(len(splitters).bit_length()))]

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(splitter_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    # Keep the result non-nullable, or a join on it would repeat the search in a null filter.
    return coalesce(
        aggregate(typed_literal(strides, "array<int>"), lit(0), search_step), lit(0)
    )

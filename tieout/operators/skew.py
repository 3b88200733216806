"""Skew-resistant equi-joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only in some plan shapes, never on the nullable
side of an outer join, and it cannot detect that two modest inputs multiply into a huge output. Hot
keys are therefore detected from a sample and salted: their rows are split into salt buckets, and
the matching rows of the other sides are replicated once per bucket. Buckets are assigned to
partitions round-robin, since there are too few for hashing to balance them. The sample only
affects load balancing; the result always equals that of the unsalted join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tieout import settings
from tieout.session import get_shuffle_partitions
from tieout.storage.folders import estimate_input_bytes

SAMPLED_ROWS_PER_SALT_BUCKET = 10
MAX_FILTER_VALUES = 100
MAX_FETCHED_ROW_BYTES = 1024

# Spark's minimum file split is 4 MiB, which in Parquet can be half a million rows.
MIN_SPLIT_BYTES = 4 * 2**20
MIN_REPARTITION_BYTES = 2**20


@dataclass(frozen=True)
class SkewedSide:
    """A join side that may hold any number of rows per key.

    `spread_by` names columns that distinguish the rows of one key and are hashed into the salt.
    `counted_on` optionally replaces `rows` for hot key detection: it has the same key values and
    is cheaper to read.
    """

    rows: DataFrame
    spread_by: Sequence[str]
    counted_on: DataFrame | None = None


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that would overload a task, if any, with each side's salt bucket count.

    `slices` also holds each key's `_first_task`, the first of the consecutive partitions assigned
    to its buckets. Detection triggers a Spark job, which can run while the sides are being built.
    """

    keys: list[str]
    slices: DataFrame | None

    @classmethod
    def find(cls, probe_dfs: Sequence[DataFrame], keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys. `probe_dfs` holds the key values of each `SkewedSide`, in join order."""
        return cls(
            list(keys),
            _compute_salt_buckets(probe_dfs, list(keys)) if probe_dfs else None,
        )

    @classmethod
    def find_among(
        cls, df: DataFrame, side_filters: Sequence[Column], keys: Sequence[str]
    ) -> "HotKeys":
        """Like `find`, but in a single scan, where each side is defined by a filter on `df`."""
        return cls(list(keys), _compute_salt_buckets([df], list(keys), side_filters))

    def join(
        self, sides: Sequence[DataFrame | SkewedSide], how: str = "inner"
    ) -> DataFrame:
        """Join the first side with each of the others, salting the hot keys of any `SkewedSide`."""
        keys, hot_keys_df = self.keys, self.slices
        dfs = [side.rows if isinstance(side, SkewedSide) else side for side in sides]
        if hot_keys_df is None:
            return reduce(lambda left, right: left.join(right, keys, how), dfs)

        skewed_sides = {
            position: side
            for position, side in enumerate(sides)
            if isinstance(side, SkewedSide)
        }
        salted_keys = [
            "_task",
            *keys,
            *(f"_salt_{index}" for index in range(len(skewed_sides))),
        ]
        annotated_dfs = (df.join(hot_keys_df, keys, "left") for df in dfs)
        dfs = [
            _salt_join_side(df, keys, position, skewed_sides)
            for position, df in enumerate(annotated_dfs)
        ]
        joined_df = reduce(lambda left, right: left.join(right, salted_keys, how), dfs)
        for index in range(len(skewed_sides)):
            # A hot key always has matches, so an empty salt bucket must not yield an unmatched row.
            salt, is_hot, is_matched = (
                f"_{name}_{index}" for name in ("salt", "hot", "matched")
            )
            joined_df = joined_df.filter(~col(is_hot) | col(is_matched)).drop(
                salt, is_hot, is_matched
            )
        return joined_df.drop("_task")


def salted_join(
    sides: Sequence[DataFrame | SkewedSide], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the first side with the others on `keys`, salting the hot keys of any `SkewedSide`.

    `how` is `inner` or `left`; `left_semi` and `left_anti` work if only the first side is a
    `SkewedSide`.
    """
    if not any(
        isinstance(side, SkewedSide) or _may_be_shuffled(side) for side in sides[1:]
    ):
        return HotKeys(list(keys), None).join(sides, how)
    skewed_sides = [side for side in sides if isinstance(side, SkewedSide)]
    probe_dfs = [
        side.rows if side.counted_on is None else side.counted_on
        for side in skewed_sides
    ]
    return HotKeys.find(probe_dfs, keys).join(sides, how)


def join_summary(
    skewed_side: SkewedSide, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a per-key summary that is usually, but not always, small.

    The summary is computed first and broadcast if it is small. This avoids the shuffle of
    `skewed_side` that Spark would start before knowing the summary's size. For an inner join, the
    values of a low-cardinality string key or the range of an integer key are also pushed down as a
    filter, so the scan can skip row groups.
    """
    summary_table = collect_if_small(summary)
    if summary_table is None:
        return salted_join([skewed_side, summary], keys, how)
    df = skewed_side.rows
    for key in keys if how == "inner" else []:
        values = summary_table[key].unique()
        if pa.types.is_string(values.type) and len(values) <= MAX_FILTER_VALUES:
            df = df.filter(col(key).isin(values.to_pylist()))
        elif pa.types.is_integer(values.type):
            df = df.filter(
                col(key).between(pc.min(values).as_py(), pc.max(values).as_py())
            )
    return df.join(_broadcast(summary_table, like=summary), list(keys), how)


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Compute `df` and add a broadcast hint, or return None if it exceeds the broadcast limits."""
    cached_df = cache_if_small(df)
    return None if cached_df is None else broadcast(cached_df)


def cache_if_small(df: DataFrame) -> DataFrame | None:
    """Compute `df` and hold it in memory, or return None if it exceeds the broadcast limits."""
    table = collect_if_small(df)
    return None if table is None else df.sparkSession.createDataFrame(table, df.schema)


def repartition_if_few_splits(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition an input that has too few file splits to keep half the cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    threshold_bytes = cores * MIN_SPLIT_BYTES // 2
    has_few_splits = (
        MIN_REPARTITION_BYTES
        < estimate_input_bytes(df, threshold_bytes)
        < threshold_bytes
    )
    return df.repartition(cores, *partition_cols) if has_few_splits else df


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it exceeds the broadcast limits.

    Oversized rows are nulled out on the executors, so their values never reach the driver.
    """
    max_rows = settings.BROADCAST_ROWS.of(df.sparkSession)
    max_bytes = settings.BROADCAST_BYTES.of(df.sparkSession)
    row_fits = octet_length(to_json(struct("*"))) <= MAX_FETCHED_ROW_BYTES
    masked_cols = [
        when(row_fits, df[index]).alias(name) for index, name in enumerate(df.columns)
    ]
    table = df.select(row_fits, *masked_cols).limit(max_rows + 1).toArrow()
    all_rows_fit = pc.all(table[0], min_count=0).as_py()
    table = table.remove_column(0)
    return (
        table
        if all_rows_fit and table.num_rows <= max_rows and table.nbytes <= max_bytes
        else None
    )


def _may_be_shuffled(side: DataFrame) -> bool:
    """Return whether `side` may be too large to broadcast.

    Spark broadcasts small lookup tables, in which case a hot key's rows stay distributed.
    """
    threshold_bytes = settings.SKEW_CHECK_BYTES.of(side.sparkSession) // 2
    return estimate_input_bytes(side, threshold_bytes) >= threshold_bytes


def _broadcast(table: pa.Table, like: DataFrame) -> DataFrame:
    return broadcast(like.sparkSession.createDataFrame(table, like.schema))


def _compute_salt_buckets(
    probe_dfs: Sequence[DataFrame], keys: list[str], side_filters: Sequence[Column] = ()
) -> DataFrame | None:
    """Return the hot keys with each side's bucket count in `_slices_<index>`, or None if none exist.

    The number of hot keys is capped at the shuffle partition count, which bounds the broadcast. Any
    key beyond the cap produces fewer rows than an average partition and is joined unsalted.
    """
    first_df = probe_dfs[0]
    spark = probe_dfs[0].sparkSession
    side_filters = side_filters or [
        col("_side") == index for index in range(len(probe_dfs))
    ]
    # Input size bounds output size only with a single skewed side, where rows cannot multiply.
    threshold_bytes = settings.SKEW_CHECK_BYTES.of(spark)
    if (
        len(side_filters) == 1
        and estimate_input_bytes(first_df, threshold_bytes) < threshold_bytes
    ):
        return None

    partitions = get_shuffle_partitions(spark)
    rows_per_task = settings.ROWS_PER_TASK.of(spark)
    rows_per_bucket = rows_per_task ** (1 / len(side_filters))
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
    side_flags = [
        condition.alias(f"_in_{index}") for index, condition in enumerate(side_filters)
    ]
    samples = [
        df.withColumn("_side", lit(index))
        .select(*keys, *side_flags)
        .sample(fraction, seed=index)
        for index, df in enumerate(probe_dfs)
    ]
    # Count at least one row: a side may contain a key even if none of its rows were sampled.
    estimated_sizes = {
        index: greatest(count_if(f"_in_{index}"), lit(1)) / fraction
        for index in range(len(side_filters))
    }
    bucket_counts = [
        least(ceil(size / rows_per_bucket), lit(partitions)).alias(f"_slices_{index}")
        for index, size in estimated_sizes.items()
    ]
    hot_keys_df = (
        reduce(DataFrame.union, samples)
        .groupBy(keys)
        .agg(math.prod(estimated_sizes.values()).alias("_output"), *bucket_counts)
        .filter(col("_output") > rows_per_task)
        .orderBy(desc("_output"))
        .limit(partitions)
        .drop("_output")
    )
    hot_keys_table = hot_keys_df.toArrow()
    if not hot_keys_table.num_rows:
        return None
    n_tasks = reduce(pc.multiply, hot_keys_table.drop_columns(keys).columns)
    hot_keys_table = hot_keys_table.append_column(
        "_first_task", pc.subtract(pc.cumulative_sum(n_tasks), n_tasks)
    )
    return _broadcast(
        hot_keys_table, like=hot_keys_df.withColumn("_first_task", lit(0).cast("long"))
    )


def _salt_join_side(
    df: DataFrame,
    keys: list[str],
    side_position: int,
    skewed_sides: dict[int, SkewedSide],
) -> DataFrame:
    """Salt one side's hot keys and replicate their rows across the other sides' salt buckets.

    Bucket combinations are assigned to partitions round-robin; all other keys are hash-partitioned.
    """
    bucket_offset = lit(0)
    for index, (position, side) in enumerate(skewed_sides.items()):
        n_buckets = coalesce(f"_slices_{index}", lit(1))
        if position == side_position:
            salt = pmod(xxhash64(lit(index), *side.spread_by), n_buckets)
            df = df.withColumns(
                {f"_salt_{index}": salt, f"_matched_{index}": lit(True)}
            )
        else:
            df = df.withColumn(
                f"_salt_{index}", explode(sequence(lit(0), n_buckets - 1))
            )
        if side_position == 0:
            df = df.withColumn(f"_hot_{index}", n_buckets > 1)
        bucket_offset = bucket_offset * n_buckets + col(f"_salt_{index}")

    # Cast to long: integers of different widths can be equal in a join but hash differently.
    narrow_int_cols = [
        name for name, dtype in df.dtypes if dtype in ("tinyint", "smallint", "int")
    ]
    key_hash = F.hash(
        *(col(key).cast("long") if key in narrow_int_cols else key for key in keys)
    )
    partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = pmod(
        coalesce(col("_first_task") + bucket_offset, key_hash), lit(partitions)
    )
    return (
        df.withColumn("_task", partition_id.cast("int"))
        .drop(
            "_first_task", *(f"_slices_{index}" for index in range(len(skewed_sides)))
        )
        .repartitionById(partitions, "_task")
    )

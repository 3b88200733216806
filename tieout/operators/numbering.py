"""Row numbers and running totals within groups of any size.

A window would sort each group in a single task, and one organisation can hold a third of all rows.
Instead the rows are range-partitioned, sorted and numbered locally, and each partition's segment
of a group is offset by the total of the preceding segments. `order` must be unique within a group,
and `group_cols` must not contain nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    spark_partition_id,
)

from tieout.operators.skew import broadcast_if_small
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import checkpoint


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    partitions: int | None = None,
    for_each: str | None = None,
) -> DataFrame:
    """Add `output_col`, a 1-based row number within each group in the given order.

    The result is sorted by `group_cols` and the row number, across `partitions` partitions or as
    many as its size requires.

    `for_each` names an array column to explode, and each of its values is numbered separately.
    Rows are exploded after the shuffle and sorted within each partition.
    """
    sorted_df = in_order(rows, [*group_cols, *order], partitions, for_each)
    group_cols = [for_each, *group_cols] if for_each else group_cols
    segment_keys = ["_part", *group_cols]
    offsets = (
        sorted_df.groupBy(segment_keys)
        .agg(count("*").alias("_total"), F.max("_place").alias("_last_place"))
        .select(
            *segment_keys,
            (_running_total(group_cols) - col("_last_place")).alias("_shift")
        )
    )
    select_cols = [*rows.columns, (col("_place") + col("_shift")).alias(output_col)]

    broadcast_offsets = broadcast_if_small(offsets)
    if broadcast_offsets is None:
        return (
            sorted_df.join(offsets, segment_keys)
            .select(select_cols)
            .orderBy(*group_cols, output_col)
        )
    return sorted_df.join(broadcast_offsets, segment_keys).select(select_cols)


def with_preceding_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the preceding rows of the group."""
    sorted_df = in_order(rows, [*group_cols, *order])
    segment_keys = ["_part", *group_cols]
    offsets = (
        sorted_df.groupBy(segment_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *segment_keys, (_running_total(group_cols) - col("_total")).alias("_shift")
        )
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(segment_keys).orderBy("_place")
    ) - col(value_col)
    return sorted_df.join(offsets, segment_keys).select(
        *rows.columns, (local_sum + col("_shift")).alias(output_col)
    )


def in_order(
    rows: DataFrame,
    order: list[Column | str],
    partitions: int | None = None,
    for_each: str | None = None,
) -> DataFrame:
    """Sort and checkpoint the rows, adding the partition ID `_part` and a position `_place`.

    `_place` is consecutive within each partition.
    """
    if for_each:
        num_partitions = partitions or get_shuffle_partitions(rows.sparkSession)
        exploded_df = rows.repartitionByRange(num_partitions, *order).withColumn(
            for_each, explode(for_each)
        )
        sorted_df = exploded_df.sortWithinPartitions(for_each, *order)
    elif partitions is None:
        sorted_df = rows.orderBy(order)
    else:
        sorted_df = rows.repartitionByRange(partitions, *order).sortWithinPartitions(
            order
        )
    position_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _running_total(group_cols: Sequence[str]) -> Column:
    return F.sum("_total").over(Window.partitionBy(*group_cols).orderBy("_part"))

"""Co-partition several tables by shared key ranges.

Joining on that key then needs no further shuffle, and neither does numbering the result in key
order. Spark's own range partitioning samples each table separately, so their boundaries would not
align. The sample only affects load balancing: a greater key never maps to an earlier range.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, row_number, struct, substring, when

from tieout import settings
from tieout.functions.literals import typed_literal
from tieout.operators.skew import broadcast_if_small
from tieout.session import get_shuffle_partitions
from tieout.storage.scratch import materialize

RANGE_ID_COLUMN = "_range"
SAMPLED_ROWS_PER_RANGE = 100
MAX_BOUND_LENGTH = 128
MAX_RANGES_PER_PARTITION = 4
# To keep all cores busy, a range may be as small as this fraction of the target rows per task.
MIN_RANGE_FRACTION = 0.05


@dataclass(frozen=True)
class Ranges:
    """A range partitioner that splits the `keys` columns into `count` ranges.

    `bounds` is an array of the lower bounds of all ranges but the first.
    """

    keys: list[str]
    count: int
    bounds: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Ranges":
        """Compute ranges of roughly equal size. `df` is read twice and should be materialized."""
        spark, n_rows = df.sparkSession, df.count()
        cores = spark.sparkContext.defaultParallelism
        estimated_tasks = n_rows / settings.ROWS_PER_TASK.of(spark)
        n_ranges = min(
            cores * math.ceil(estimated_tasks / cores),
            math.ceil(estimated_tasks / MIN_RANGE_FRACTION),
            MAX_RANGES_PER_PARTITION * get_shuffle_partitions(spark),
        )
        dtypes, bounds = dict(df.dtypes), []
        truncated_keys = {
            key: substring(key, 1, MAX_BOUND_LENGTH)
            for key in keys
            if dtypes[key] == "string"
        }
        keys_df = df.select(*keys).withColumns(truncated_keys)
        if n_ranges > 1:
            fraction = min(1.0, SAMPLED_ROWS_PER_RANGE * n_ranges / n_rows)
            sample = keys_df.sample(fraction, seed=0).collect()
            sample.sort(key=lambda row: [(value is not None, value) for value in row])
            bounds = [
                sample[len(sample) * i // n_ranges].asDict() for i in range(1, n_ranges)
            ]
        bounds_literal = typed_literal(
            bounds, f"array<{keys_df.schema.simpleString()}>"
        )
        return cls(list(keys), len(bounds) + 1, bounds_literal)

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign `RANGE_ID_COLUMN` by binary search and repartition to one partition per range."""
        key = struct(*self.keys)
        range_id = col(RANGE_ID_COLUMN)
        df = df.withColumn(RANGE_ID_COLUMN, lit(0))
        for power in reversed(range((self.count - 1).bit_length())):
            reaches_bound = get(self.bounds, range_id + (2**power - 1)) <= key
            df = df.withColumn(
                RANGE_ID_COLUMN, range_id + when(reaches_bound, 2**power).otherwise(0)
            )
        return df.repartitionById(self.count, RANGE_ID_COLUMN)


def with_range_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `_place`, a 1-based row number per group and range, to the output of `Ranges.deal`."""
    window = Window.partitionBy(*group_cols, RANGE_ID_COLUMN).orderBy(*order_cols)
    return df.withColumn("_place", row_number().over(window))


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], section_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, a 1-based row number per group, ordered by section, range and `_place`.

    `df` is a materialized result of `with_range_row_number` grouped by `group_cols` and
    `section_col`, which must not contain nulls.
    """
    segment_keys = [*group_cols, section_col, RANGE_ID_COLUMN]
    segment_size = col("count")
    preceding_rows = (
        F.sum(segment_size).over(
            Window.partitionBy(*group_cols).orderBy(section_col, RANGE_ID_COLUMN)
        )
        - segment_size
    )
    offsets = (
        df.groupBy(segment_keys)
        .count()
        .select(*segment_keys, preceding_rows.alias("_shift"))
    )
    broadcast_offsets = broadcast_if_small(offsets)
    joined_df = df.join(
        materialize(offsets) if broadcast_offsets is None else broadcast_offsets,
        segment_keys,
    )
    numbered_df = joined_df.withColumn(output_col, col("_shift") + col("_place"))
    return numbered_df.drop("_shift", "_place", RANGE_ID_COLUMN)

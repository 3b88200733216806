"""Groups of sales organisations that are reconciled and reported together."""

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from tieout.errors import InputError
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.skew import (
    MAX_FILTER_VALUES,
    SkewedSide,
    salted_join,
    collect_if_small,
)
from tieout.session import get_shuffle_partitions

# An organisation's folder and its position within a group, ordered by ascending `group_pos`.
MEMBER_SCHEMA = pa.schema(
    {"group_name": pa.string(), "group_pos": pa.int32(), "folder": pa.string()}
)


class OrgGroups:
    """A mapping of folders to groups, in which each folder is unique.

    The mapping is joined as a dimension table, so the plan is the same for any number of folders.
    It is held in memory if it is small enough to broadcast. Otherwise it stays in storage and uses
    a salted join, since a single folder can hold a third of all rows.
    """

    def __init__(self, members: pa.Table | DataFrame):
        self._members = members
        self._is_small = isinstance(members, pa.Table)
        self._by_session = WeakKeyDictionary()
        if self._is_small:
            has_duplicates = len(members["folder"].unique()) < members.num_rows
        else:
            has_duplicates = (
                not members.groupBy("folder").count().filter("count > 1").isEmpty()
            )
        if has_duplicates:
            raise InputError("A folder may belong to only one group")

    @classmethod
    def of(cls, folders_by_group: Mapping[str, Sequence[str]]) -> "OrgGroups":
        members = [
            {"group_name": name, "group_pos": position, "folder": folder}
            for name, folders in folders_by_group.items()
            for position, folder in enumerate(folders, start=1)
        ]
        return cls(pa.Table.from_pylist(members, MEMBER_SCHEMA))

    @classmethod
    def from_table(cls, org_groups: DataFrame) -> "OrgGroups":
        members = org_groups.select(MEMBER_SCHEMA.names)
        collected = collect_if_small(members)
        return cls(members if collected is None else collected)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per folder, with `group_name`, `group_pos` and `folder`."""
        if not self._is_small:
            return self._members
        if spark not in self._by_session:
            self._by_session[spark] = spark.createDataFrame(self._members)
        return self._by_session[spark]

    def folders_by_group(self, spark: SparkSession) -> dict[str, list[str]]:
        """Collect each group's ordered folders to the driver, with groups sorted by name."""
        groups: dict[str, list[str]] = {}
        for name, _, folder in sorted(self.table(spark).collect()):
            groups.setdefault(name, []).append(folder)
        return groups

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep rows whose folder belongs to a group, pruning the partitions of other folders.

        A short folder list is pushed down as a scan filter. A longer one uses a semi join and
        relies on dynamic partition pruning.
        """
        if self._has_few_folders:
            return df.filter(col("folder").isin(self._members["folder"].to_pylist()))
        return self._join(df, "left_semi").select(df.columns)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `group_name` and `group_pos`, dropping rows whose folder is not in a group."""
        base_df = df.drop("group_name", "group_pos")
        filtered_df = self.restrict(base_df) if self._has_few_folders else base_df
        return self._join(filtered_df, "inner").select(
            *base_df.columns, "group_name", "group_pos"
        )

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add `group_name` to every row, with null for folders that are not in a group."""
        return self._join(df, "left").select(*df.columns, "group_name")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per folder, adding `group_name`, `group_pos` and `folder`."""
        num_buckets = 1 if self._is_small else get_shuffle_partitions(df.sparkSession)
        folder_bucket = pmod(F.hash("folder"), lit(num_buckets))
        bucketed = self._dimension(df.sparkSession).withColumn("_slice", folder_bucket)
        all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
        return (
            df.withColumn("_slice", all_buckets).join(bucketed, "_slice").drop("_slice")
        )

    @property
    def _has_few_folders(self) -> bool:
        return self._is_small and self._members.num_rows <= MAX_FILTER_VALUES

    def _dimension(self, spark: SparkSession) -> DataFrame:
        # Dynamic partition pruning only applies if the plan retains a filter on the dimension side.
        members = with_columns_evaluated_once(self.table(spark), folder=col("folder"))
        members = members.filter(col("folder") >= "")
        return broadcast(members) if self._is_small else members

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        members = self._dimension(df.sparkSession)
        if self._is_small:
            return df.join(members, "folder", how)
        skewed_side = SkewedSide(df, df.drop("file_bytes").columns)
        return salted_join([skewed_side, members], ["folder"], how)


# Organisation pairs of the regular run, used when the input does not define its own groups.
DEFAULT_GROUPS = OrgGroups.of(
    {
        "3801_3803": ["3801", "3803"],
        "3802_3804": ["3802", "3804"],
        "3805_3806": ["3805", "3806"],
    }
)

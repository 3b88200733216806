"""Run modes that determine which organisations are checked together, given the available masters.

Grouping affects results, because partners are looked up across all folders in a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from tieout.groups import OrgGroups

CUSTOM_GROUP_PREFIX = "custom_"


class Mode(StrEnum):
    PAIRS = "pairs"
    ONE_PAIR = "one_pair"
    SINGLE = "single"
    CUSTOM_GROUP = "custom_group"


@dataclass(frozen=True)
class RunRequest:
    """The run mode and folder or group selection requested by the user.

    - `pairs`: the configured groups containing any of `folders`, or all groups if none match.
    - `one_pair`: the configured `group`, provided at least one of its folders has a master.
    - `single`: each of `folders` that has a master, as its own group.
    - `custom_group`: all of `folders` that have a master, in the given order, as one group.

    If `folders` is empty, the last two modes default to all configured folders.
    """

    mode: Mode = Mode.PAIRS
    folders: tuple[str, ...] = ()
    group: str | None = None

    def __str__(self) -> str:
        return " ".join(filter(None, [self.mode, self.group, ",".join(self.folders)]))

    def wanted_groups(
        self, spark: SparkSession, configured_groups: OrgGroups
    ) -> OrgGroups:
        """Return the groups that would run if every folder had a master."""
        members_df, selected_folders = configured_groups.table(spark), list(
            dict.fromkeys(self.folders)
        )
        group_name = col("group_name")
        match self.mode:
            case Mode.PAIRS:
                matched_rows = (
                    members_df.filter(col("folder").isin(selected_folders)).collect()
                    if selected_folders
                    else []
                )
                matched_groups_df = members_df.filter(
                    group_name.isin([row.group_name for row in matched_rows])
                )
                return (
                    OrgGroups.from_table(matched_groups_df)
                    if matched_rows
                    else configured_groups
                )
            case Mode.ONE_PAIR:
                return OrgGroups.from_table(members_df.filter(group_name == self.group))
            case Mode.SINGLE if selected_folders:
                return OrgGroups.of({folder: [folder] for folder in selected_folders})
            case Mode.SINGLE:
                return OrgGroups.from_table(
                    members_df.withColumn("group_name", col("folder"))
                )
            case Mode.CUSTOM_GROUP:
                selected_folders = selected_folders or list(
                    chain(*configured_groups.folders_by_group(spark).values())
                )
                return OrgGroups.of({CUSTOM_GROUP_PREFIX: selected_folders})
        raise ValueError(f"Unknown mode {self.mode!r}")

    def decide(self, inventory_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each run's requested folders to jobs, based on their `has_master` flag.

        Adds `job_name`, which is null for skipped folders, and a 1-based `job_pos`.
        """
        group_window = Window.partitionBy(*by, "group_name")
        has_master = col("has_master")
        job_name = col("group_name")
        should_run = bool_or(has_master).over(group_window)
        if self.mode == Mode.PAIRS:
            should_run = lit(True)
        elif self.mode == Mode.CUSTOM_GROUP:
            available_folders = collect_list(
                when(has_master, struct("group_pos", "folder"))
            )
            name_suffix = array_join(
                sort_array(available_folders.over(group_window))["folder"], "_"
            )
            job_name = concat(lit(CUSTOM_GROUP_PREFIX), name_suffix)
            should_run = has_master
        job_pos = (
            count("job_name")
            .over(group_window.orderBy("group_pos", "folder"))
            .cast("int")
        )
        return inventory_df.withColumn(
            "job_name", when(should_run, job_name)
        ).withColumn("job_pos", job_pos)


def get_job_folders(assignments_df: DataFrame) -> DataFrame:
    """Return the folders that `RunRequest.decide` assigned to a job, using the job as the group."""
    return (
        assignments_df.filter(col("job_name").isNotNull())
        .drop("group_name", "group_pos", "has_master")
        .withColumnsRenamed({"job_name": "group_name", "job_pos": "group_pos"})
    )

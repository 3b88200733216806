"""Inventory the input directories and select the files that a run reads.

`files` has one row per file: `file_id`, `delivery_id`, `folder`, `file_name`, `modified_at` and
either its bytes or, for a directory listing, its size. A delivery is one input directory, processed
by one run. Selection uses only file names and modification times, so no listed file is opened.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)

from tieout.functions.files import (
    WORKBOOK_SUFFIX,
    extract_kinds,
    newest_first_sort_key,
    is_extract_name,
)
from tieout.functions.literals import string_array_literal
from tieout.groups import OrgGroups
from tieout.operators.numbering import number_rows
from tieout.operators.skew import SkewedSide, salted_join
from tieout.rules import EXCEPTION_KIND, MASTER_KIND
from tieout.sources.directory import with_size

FOLDER_KEY = ["delivery_id", "folder"]
FILE_COLUMNS = ("file_id", *FOLDER_KEY, "file_name")

# Values of the `decision` column. A run reads only files whose decision is in READ_DECISIONS.
READ_DECISIONS = ("exceptions", "master", "links")
SUPERSEDED, IGNORED = "superseded", "ignored"


def select_extract_files(
    files: DataFrame, groups: OrgGroups, suffix: str = WORKBOOK_SUFFIX
) -> DataFrame:
    """Select the master and link files directly in organisation folders, and add their `kinds`."""
    matching_files = groups.restrict(files).filter(is_extract_name("file_name", suffix))
    return matching_files.withColumn("kinds", extract_kinds("file_name")).filter(
        size("kinds") > 0
    )


def filter_exception_files(
    files: DataFrame, suffix: str = WORKBOOK_SUFFIX
) -> DataFrame:
    """Select the exception files at any directory depth, and add their `kinds`."""
    matching_files = files.filter(col("file_name") == EXCEPTION_KIND + suffix)
    return matching_files.withColumn("kinds", string_array_literal([EXCEPTION_KIND]))


def select_files_to_read(
    files: DataFrame, groups: OrgGroups, suffix: str = WORKBOOK_SUFFIX
) -> DataFrame:
    """Select the extract files that a run reads: each folder's latest master and all link files."""
    extracts = select_extract_files(files, groups, suffix)
    recency_key = newest_first_sort_key("modified_at", "file_name", "file_id")
    latest_masters = (
        extracts.filter(array_contains("kinds", MASTER_KIND))
        .groupBy(FOLDER_KEY)
        .agg(min_by("file_id", recency_key).alias("file_id"))
        .select("file_id", lit(True).alias("is_newest"))
    )
    kinds = when(col("is_newest"), col("kinds")).otherwise(
        array_remove("kinds", MASTER_KIND)
    )
    return (
        extracts.join(latest_masters, "file_id", "left")
        .withColumn("kinds", kinds)
        .filter(size("kinds") > 0)
        .drop("is_newest")
    )


def with_read_decisions(files: DataFrame, groups: OrgGroups) -> DataFrame:
    """Add a `decision` column that records why each file is read or skipped."""
    exceptions_decision, master_decision, links_decision = READ_DECISIONS
    files_to_read = select_files_to_read(files, groups).unionByName(
        filter_exception_files(files)
    )
    extract_flags = select_extract_files(files, groups).select(
        "file_id", lit(True).alias("is_extract")
    )
    decision = (
        when(array_contains("kinds", EXCEPTION_KIND), exceptions_decision)
        .when(array_contains("kinds", MASTER_KIND), master_decision)
        .when(col("kinds").isNotNull(), links_decision)
        .when(col("is_extract"), SUPERSEDED)
        .otherwise(IGNORED)
    )
    classified = extract_flags.join(
        files_to_read.select("file_id", "kinds"), "file_id", "full"
    )
    return files.join(classified, "file_id", "left").select(
        *files.columns, decision.alias("decision")
    )


def build_manifest(files: DataFrame, groups: OrgGroups) -> DataFrame:
    """Return one row per extract file and kind, with its `recency` rank and `to_read` flag."""
    extracts = with_size(select_extract_files(files, groups)).select(
        "file_id",
        explode("kinds").alias("kind"),
        *FOLDER_KEY,
        "file_name",
        "modified_at",
        "size_bytes",
    )
    newest_first = [desc("modified_at"), "file_name", "file_id"]
    recency = col("recency")
    return number_rows(
        extracts, [*FOLDER_KEY, "kind"], newest_first, "recency"
    ).withColumns(
        {
            "recency": recency.cast("int"),
            "to_read": (col("kind") != MASTER_KIND) | (recency == 1),
        }
    )


def find_master_folders(files: DataFrame, groups: OrgGroups) -> DataFrame:
    """Return each delivery's organisation folders that contain a master file, readable or not."""
    masters = select_extract_files(files, groups).filter(
        array_contains("kinds", MASTER_KIND)
    )
    return masters.select(FOLDER_KEY).distinct()


def build_folder_inventory(
    files: DataFrame, groups: OrgGroups, master_folders: DataFrame
) -> DataFrame:
    """List each delivery's expected folders, setting `has_master` for those in `master_folders`."""
    expected = groups.repeat(files.select("delivery_id").distinct())
    master_flags = master_folders.withColumn("has_master", lit(True))
    return expected.join(master_flags, FOLDER_KEY, "left").fillna(False, ["has_master"])


def readiness(files: DataFrame, groups: OrgGroups) -> DataFrame:
    """Report whether all, some or none of a group's folders have a master, per delivery."""
    has_master = col("has_master")
    folder_entry = struct("group_pos", "folder")
    present = array_sort(collect_list(when(has_master, folder_entry)))["folder"]
    missing = array_sort(collect_list(when(~has_master, folder_entry)))["folder"]
    state = (
        when(size(missing) == 0, "ready")
        .when(size(present) == 0, "no_data")
        .otherwise("partial")
    )
    return (
        build_folder_inventory(files, groups, find_master_folders(files, groups))
        .groupBy("delivery_id", "group_name")
        .agg(
            state.alias("readiness"),
            array_join(present, ",").alias("present_folders"),
            array_join(missing, ",").alias("missing_folders"),
        )
    )


def changed_files(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find files whose size or modification time in any snapshot differs from when they were read.

    `snapshots` has `file_id`, `seen_at`, `size_bytes` and `modified_at`; the last two are null if
    the file was missing. A reverted change still counts, since the file may have been read while
    it was modified.
    """
    read_metadata = with_size(files).select(
        *FILE_COLUMNS,
        col("size_bytes").alias("read_size"),
        col("modified_at").alias("read_time"),
    )
    size_changed = col("size_bytes") != col("read_size")
    mtime_changed = col("modified_at") != col("read_time")
    change_type = (
        when(size_changed.isNull() | mtime_changed.isNull(), "gone")
        .when(size_changed & mtime_changed, "size_and_time")
        .when(size_changed, "size")
        .when(mtime_changed, "time")
    )
    return (
        salted_join(
            [SkewedSide(snapshots.distinct(), ["seen_at"], snapshots), read_metadata],
            ["file_id"],
        )
        .withColumn("difference", change_type)
        .filter(col("difference").isNotNull())
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.min("seen_at").alias("first_noticed_at"),
            min_by("difference", "seen_at").alias("difference"),
            count("*").alias("differing_looks"),
        )
    )

"""Track customer changes across master extracts. Each extract is a full snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lag,
    lead,
    struct,
    when,
)

from tieout.functions.identifiers import repaired
from tieout.functions.text import code
from tieout.operators.master import (
    conform_files,
    summarize_master_files,
    filter_with_customer_number,
    deduplicate_master,
)
from tieout.rules import MASTER_VALUES


def snapshots(
    master_rows: DataFrame,
    files: DataFrame,
    file_columns: Sequence[str],
    value_columns: Sequence[str] = MASTER_VALUES,
) -> DataFrame:
    """Return one deduplicated record per customer number for each file in `files`.

    `files` holds the selected rows of `summarize_master_files`. `file_columns` names the columns of
    `files` to include in the output; they must uniquely identify a file within its folder.
    """
    return deduplicate_master(
        filter_with_customer_number(conform_files(master_rows, files, file_columns)),
        file_columns,
        value_columns,
    )


def master_changes(master_rows: DataFrame) -> DataFrame:
    """Return the customers added, removed or changed between each folder's two latest masters."""
    latest_two_files = (
        summarize_master_files(master_rows)
        .withColumn("files", count("*").over(Window.partitionBy("folder")))
        .filter((col("files") >= 2) & (col("recency") <= 2))
    )

    def select_record(recency: int) -> Column:
        return any_value(when(col("recency") == recency, struct(*MASTER_VALUES)), True)

    newer, older = col("newer"), col("older")
    change_type = (
        when(older.isNull(), "added")
        .when(newer.isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = (
        when(newer[field] != older[field], field) for field in MASTER_VALUES
    )
    return (
        snapshots(master_rows, latest_two_files, ["recency"])
        .groupBy("customer", "folder")
        .agg(select_record(1).alias("newer"), select_record(2).alias("older"))
        .filter(~newer.eqNullSafe(older))
        .select(
            "folder",
            "customer",
            change_type.alias("change_type"),
            concat_ws(",", *changed_fields).alias("changed_fields"),
        )
    )


def master_history(master_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tax ID and order blocks.

    A version spans the consecutive files in which the customer's state is unchanged. Each window
    partition holds at most one row per file of a folder, regardless of duplicates within a file.
    """
    replaced_at = lag("modified_at").over(
        Window.partitionBy("folder").orderBy("recency")
    )
    files = summarize_master_files(master_rows).withColumn("replaced_at", replaced_at)
    file_columns = ["recency", "modified_at", "replaced_at"]
    state = struct(
        repaired("tax_id").alias("tax_repaired"),
        code("block1").alias("block1_code"),
        code("block2").alias("block2_code"),
    )
    history_window = Window.partitionBy("customer", "folder").orderBy(desc("recency"))

    def is_same_version(adjacent: Column, offset: int) -> Column:
        return adjacent.eqNullSafe(
            struct((col("recency") + offset).alias("recency"), "state")
        )

    snapshot_state = struct("recency", "state")
    is_version_start = col("starts")
    is_version_end = col("ends")
    return (
        snapshots(master_rows, files, file_columns, ["tax_id", "block1", "block2"])
        .select("folder", "customer", *file_columns, state.alias("state"))
        .withColumns(
            {
                "starts": ~is_same_version(
                    lag(snapshot_state).over(history_window), +1
                ),
                "ends": ~is_same_version(lead(snapshot_state).over(history_window), -1),
            }
        )
        .withColumns(
            {
                "version_no": count_if(is_version_start)
                .over(history_window)
                .cast("int"),
                "valid_from": F.max(when(is_version_start, col("modified_at"))).over(
                    history_window
                ),
            }
        )
        .filter(is_version_end)
        .select(
            "folder",
            "customer",
            "version_no",
            "state.*",
            "valid_from",
            col("replaced_at").alias("valid_to"),
        )
    )

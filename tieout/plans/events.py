"""Event log for a workbook run, recording what was repaired, dropped or unreadable.

Each event has a `subject`, which is either a file ID or a group name.

- `bad_file`, `exception_unreadable`: `detail` is the file's actual format.
- `blocks_exchanged`, `blocks_kept`: bill-to marker counts for a master's two block columns.
- `no_key_columns`, `links_dropped`: the `dropped_rows` count of a link file, regardless of role.
- `group_failed`, `group_partial`: `detail` lists the failed folders.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    every,
    lit,
    some,
    sort_array,
    struct,
    when,
)

from tieout.operators.links import has_both_keys
from tieout.operators.manifest import FOLDER_KEY
from tieout.operators.sheets import block_votes
from tieout.plans.deliveries import DELIVERY_KEY, FAILED, Deliveries, is_invalid_extract
from tieout.rules import EXCEPTION_KIND, MASTER_KIND, ROLES


def build_run_events(deliveries: Deliveries, folders_df: DataFrame) -> DataFrame:
    """Return all run events. `folders_df` has the reported folders with group and load status."""
    event_dfs = [
        _unusable_file_events(deliveries),
        _loaded_file_events(deliveries),
        _groups(folders_df),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    ).distinct()


def _unusable_file_events(deliveries: Deliveries) -> DataFrame:
    is_exception_list = col("kind") == EXCEPTION_KIND
    event = when(
        is_invalid_extract() & (col("load_status") == FAILED), "bad_file"
    ).when(is_exception_list & (col("problem") == "unreadable"), "exception_unreadable")
    problem_sheets_df = deliveries.decoded.sheets.filter(col("problem").isNotNull())
    with_status_df = problem_sheets_df.join(deliveries.status, FOLDER_KEY, "left")
    return _build_file_events(with_status_df, event, col("file_format").alias("detail"))


def _loaded_file_events(deliveries: Deliveries) -> DataFrame:
    sheets_df = deliveries.loaded_sheets
    votes_df = block_votes(deliveries.decoded.rows(MASTER_KIND), sheets_df)
    invalid_links_df = deliveries.link_rows.filter(~has_both_keys())
    dropped_counts_df = invalid_links_df.groupBy(
        "sheet_id", col("link_role").alias("kind")
    ).count()
    metrics_df = votes_df.withColumn("kind", lit(MASTER_KIND)).unionByName(
        dropped_counts_df, True
    )

    is_missing_keys = col("kind").isin(*ROLES) & (col("problem") == "no_key_columns")
    event = (
        when(col("swapped"), "blocks_exchanged")
        .when(~col("swapped"), "blocks_kept")
        .when(is_missing_keys & (col("data_rows") > 0), "no_key_columns")
        .when(col("count") > 0, "links_dropped")
    )
    dropped_rows = when(is_missing_keys, col("data_rows")).otherwise(col("count"))
    with_metrics_df = sheets_df.join(metrics_df, ["sheet_id", "kind"], "left")
    return _build_file_events(
        with_metrics_df,
        event,
        "m_first",
        "m_second",
        dropped_rows.alias("dropped_rows"),
    )


def _build_file_events(
    sheets_df: DataFrame, event: Column, *extra_cols: Column | str
) -> DataFrame:
    subject = col("file_id").cast("string").alias("subject")
    events_df = sheets_df.select(
        *FOLDER_KEY, event.alias("event"), subject, "file_name", *extra_cols
    )
    return events_df.filter(col("event").isNotNull())


def _groups(folders_df: DataFrame) -> DataFrame:
    has_failed = col("load_status") == FAILED
    failed_folders = sort_array(
        collect_list(when(has_failed, struct("group_pos", "folder")))
    )
    event = when(every(has_failed), "group_failed").when(
        some(has_failed), "group_partial"
    )
    return (
        folders_df.groupBy(*DELIVERY_KEY, col("group_name").alias("subject"))
        .agg(
            event.alias("event"),
            array_join(failed_folders["folder"], ",").alias("detail"),
        )
        .filter(col("event").isNotNull())
    )

"""Recover deliveries whose extracts arrived as legacy, markup or corrupt files.

::

    <output>/repairs/<commit>/workbooks.parquet      the repaired copy of all files
    <output>/repairs/<commit>/rewritten              the files that were rewritten as workbooks
    <output>/repairs/<commit>/to_export_again        the files that are still unreadable

A file is rewritten only if its first sheet is fully recovered, so no report is based on a partial
file. The originals are never modified.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tieout.functions.files import file_format, is_extract_name
from tieout.groups import OrgGroups
from tieout.jobs.workbooks import DeliveryCheckResult, WorkbookRun
from tieout.operators.manifest import FILE_COLUMNS, FOLDER_KEY, select_files_to_read
from tieout.plans.deliveries import FAILED
from tieout.session import run_concurrently, register_pickle_by_value
from tieout.sinks import xlsx
from tieout.sources.directory import repartition_files, with_content
from tieout.sources.salvage import WHOLE, Salvage
from tieout.sources.workbooks import ROWS_PER_BATCH, decode_files, is_readable
from tieout.storage.commits import INCREMENTAL_COMMIT, CommitLog
from tieout.storage.scratch import materialize, scratch_space, write_table

register_pickle_by_value(xlsx)


class RepairResult(NamedTuple):
    """The repaired copy of all files, with lists of the rewritten and still unreadable ones.

    `recovery` is null if the original was readable.
    """

    files: DataFrame
    rewritten: DataFrame
    to_export_again: DataFrame


def repair_files(files: DataFrame, output_dir: str) -> RepairResult:
    """Save a copy of `files` with each fully recoverable file rewritten as a valid workbook."""
    spark = files.sparkSession
    with scratch_space(spark), CommitLog(spark, f"{output_dir}/repairs").write(
        INCREMENTAL_COMMIT
    ) as path:
        repaired_files = write_table(_repaired(files), f"{path}/workbooks.parquet")
        manifest = repaired_files.select(*FILE_COLUMNS, "original_format", "recovery")
        file_lists = run_concurrently(
            spark,
            partial(write_table, manifest.filter(_is_rewritten()), f"{path}/rewritten"),
            partial(
                write_table,
                manifest.filter(~_is_rewritten()),
                f"{path}/to_export_again",
            ),
        )
    return RepairResult(repaired_files, *file_lists)


def repair_and_check(
    files: DataFrame, groups: OrgGroups, output_dir: str, run_date: date
) -> tuple[DataFrame, DeliveryCheckResult]:
    """Repair the files, reconcile the copy, and report the impact per delivery and folder.

    The previous status is inferred to avoid decoding the originals again: a rewritten file would
    have failed its folder, and a folder with no rewritten files loads as it did before.
    """
    repaired_files = repair_files(files, output_dir).files
    check_result = WorkbookRun(repaired_files, groups, run_date).save(output_dir)
    count_conditions = {
        "repaired_files": _is_rewritten(),
        "unreadable_files": ~_is_rewritten(),
    }
    folder_counts = (
        select_files_to_read(repaired_files, groups)
        .groupBy(FOLDER_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    status = col("load_status")
    had_failed = (col("repaired_files") > 0) & (status != "no_master")
    repair_impact = (
        check_result.reports.summary.join(folder_counts, FOLDER_KEY, "left")
        .fillna(0, list(count_conditions))
        .select(
            *FOLDER_KEY,
            "group_name",
            when(had_failed, FAILED).otherwise(status).alias("status_before"),
            status.alias("status_after"),
            *count_conditions,
            "findings",
            "candidates",
        )
    )
    return repair_impact, check_result


def _is_rewritten() -> Column:
    """Return whether an unreadable file was fully recovered, or null for any other file."""
    return col("recovery") == WHOLE


def _repaired(files: DataFrame) -> DataFrame:
    """Return all files with their `recovery` status, replacing the bytes of fully recovered ones."""
    originals = materialize(with_content(repartition_files(files)))
    extracts = originals.filter(is_extract_name("file_name")).select(
        "file_id", "file_bytes"
    )
    unreadable = decode_files(extracts, with_data=lit(False)).filter(~is_readable())
    salvage = Salvage.of(extracts.join(materialize(unreadable), "file_id", "left_semi"))
    recovered_rows = salvage.rows.join(
        salvage.outcomes.filter(_is_rewritten()), "file_id", "left_semi"
    )
    attempts = salvage.outcomes.join(
        _encode_workbooks(recovered_rows), "file_id", "left"
    )
    return originals.join(attempts, "file_id", "left").select(
        *FILE_COLUMNS,
        "modified_at",
        coalesce("workbook", "file_bytes").alias("file_bytes"),
        "changed",
        file_format("file_bytes").alias("original_format"),
        "recovery",
    )


def _encode_workbooks(rows: DataFrame) -> DataFrame:
    """Encode each file's rows as a `workbook`. XLSX limits a sheet to about a million rows."""

    def encode_sheet(sheet: pa.Table) -> pa.Table:
        batches = (
            sheet.select(["row_ord", "cells"])
            .sort_by("row_ord")
            .to_batches(ROWS_PER_BATCH)
        )
        numbered_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        workbook = xlsx.build_plain_workbook(numbered_rows)
        return pa.table({"file_id": sheet["file_id"][:1], "workbook": [workbook]})

    schema = f"file_id {dict(rows.dtypes)['file_id']}, workbook binary"
    return repartition_files(rows).groupBy("file_id").applyInArrow(encode_sheet, schema)

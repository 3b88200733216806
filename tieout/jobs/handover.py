"""Publish workbooks and delimited text files for analysts, and read them back.

In addition to the reports, each delivery's merged exception list is published separately::

    <output>/exception_lists/commit=<commit>/
        table=xlsx/delivery_id=<id>/Exception <id>.xlsx
        table=exceptions/delivery_id=<id>/part=000001/*.csv
        table=notes/delivery_id=<id>/part-*.txt
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number

from tieout.notices import notices_beside
from tieout.operators.exceptions import EXCEPTION_COLUMNS
from tieout.operators.manifest import filter_exception_files
from tieout.operators.numbering import number_rows
from tieout.operators.reports import (
    EXCEPTION_REPORT,
    LINE_KEY,
    REPORTS,
    build_line_summary,
)
from tieout.plans.deliveries import DELIVERY_KEY, DecodedFiles
from tieout.session import run_concurrently, get_shuffle_partitions
from tieout.sinks.reports import ReportSet
from tieout.sinks.text import (
    export_text,
    read_text_lines,
    get_text_export_log,
    write_text,
)
from tieout.sinks.workbooks import (
    cells_to_columns,
    export_workbooks,
    read_sheet_lines,
    get_workbook_export_log,
    write_workbooks,
)
from tieout.storage.commits import PartitionedCommitLog, table_path
from tieout.storage.scratch import materialize, scratch_space

EXPORTERS = {"text": export_text, "xlsx": export_workbooks}
NO_EXCEPTIONS_NOTE = "This delivery has no exceptions."


def publish_reports(
    reports: ReportSet,
    output_dir: str,
    run_date: date,
    formats: Sequence[str] = tuple(EXPORTERS),
) -> dict[str, str]:
    """Overwrite the exports for the groups in `reports`, and return each format's new directory."""
    spark = reports.summary.sparkSession
    export_tasks = {
        fmt: partial(EXPORTERS[fmt], reports, output_dir, run_date) for fmt in formats
    }
    with scratch_space(spark), notices_beside(output_dir):
        return dict(zip(export_tasks, run_concurrently(spark, *export_tasks.values())))


def read_published_lines(
    summary: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Read report lines from each group's current files in both formats, to verify an export.

    Sheet titles may be truncated, so the current reports' `summary` maps sheets to folders.
    """
    spark = summary.sparkSession
    workbooks = get_workbook_export_log(spark, output_dir, run_date).saved()
    lines = materialize(read_sheet_lines(spark, workbooks, ["group_name"]))
    window = Window.partitionBy("group_name")
    position = row_number().over(window.orderBy("group_pos"))
    num_folders = count("*").over(window)
    sheet_dfs = [
        summary.select(
            "group_name",
            "folder",
            (report_idx * num_folders + position).alias("sheet_no"),
        )
        .join(lines, ["group_name", "sheet_no"])
        .select(*LINE_KEY, *cells_to_columns(report))
        for report_idx, report in enumerate(REPORTS)
    ]
    text_exports = get_text_export_log(spark, output_dir, run_date).saved()
    text_dfs = [
        read_text_lines(spark, text_exports, report, LINE_KEY[:2]) for report in REPORTS
    ]
    return _union_by_format(
        xlsx=build_line_summary(*sheet_dfs), text=build_line_summary(*text_dfs)
    )


def publish_exceptions(files: DataFrame, output_dir: str) -> None:
    """Overwrite the exception list of each delivery in `files`, or write a note if it has none.

    Lines follow the read order of the source rows that were kept during deduplication.
    """
    spark = files.sparkSession
    key_cols = list(DELIVERY_KEY)
    with scratch_space(spark), notices_beside(output_dir):
        decoded = DecodedFiles.of(filter_exception_files(files))
        lines = number_rows(
            decoded.ordered_exceptions(), key_cols, ["reading_order"], "line_no"
        )
        with_exceptions = lines.filter(col("line_no") == 1).select(key_cols)
        without_exceptions = (
            files.select(key_cols)
            .distinct()
            .join(with_exceptions, key_cols, "left_anti")
        )
        repartitioned = without_exceptions.repartition(
            get_shuffle_partitions(spark), *key_cols
        )
        notes = repartitioned.withColumn("note", lit(NO_EXCEPTIONS_NOTE))
        sheets = [(EXCEPTION_REPORT, lines)]
        with _exception_list_log(spark, output_dir).write(files) as path:
            run_concurrently(
                spark,
                decoded.announce_problems,
                partial(
                    write_workbooks,
                    sheets,
                    with_exceptions,
                    key_cols,
                    path,
                    "Exception {}",
                ),
                partial(write_text, lines, EXCEPTION_REPORT, path, key_cols),
                partial(
                    notes.write.partitionBy(key_cols).text, table_path(path, "notes")
                ),
            )


def read_published_exceptions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exception lines from each delivery's current files, tagged with `file_form`.

    A no-exceptions note is returned as a blank row with `line_no` 0.
    """
    key_cols = list(DELIVERY_KEY)
    committed = _exception_list_log(spark, output_dir).saved()
    sheets = read_sheet_lines(spark, committed, key_cols)
    notes = committed.table("notes").scan(
        spark.read.format("csv"), "note string, delivery_id bigint"
    )
    blank_cols = {"line_no": lit(0), **dict.fromkeys(EXCEPTION_COLUMNS, lit(""))}
    lines = _union_by_format(
        xlsx=sheets.select(*key_cols, "line_no", *cells_to_columns(EXCEPTION_REPORT)),
        text=read_text_lines(spark, committed, EXCEPTION_REPORT, key_cols),
        note=notes.select(key_cols).withColumns(blank_cols),
    )
    return lines.select(*key_cols, "file_form", "line_no", *EXCEPTION_COLUMNS)


def _exception_list_log(spark: SparkSession, output_dir: str) -> PartitionedCommitLog:
    return PartitionedCommitLog(spark, f"{output_dir}/exception_lists", DELIVERY_KEY)


def _union_by_format(**dfs_by_format: DataFrame) -> DataFrame:
    tagged_dfs = [
        df.select(lit(fmt).alias("file_form"), "*") for fmt, df in dfs_by_format.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)

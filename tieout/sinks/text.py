"""Export reports as delimited UTF-8 text with business headers.

::

    <output>/text/by_group/run_date=<date>/commit=<commit>/
        table=mismatch/group_name=<group>/folder=<folder>/part=000001/*.csv
        table=bill_to/group_name=<group>/folder=<folder>/part=000001/*.csv
        table=exceptions/group_name=<group>/part=000001/*.csv

A run over workbooks writes under `by_delivery`, with a `delivery_id=<id>` partition above each
group. An export overwrites only the groups it contains; all other groups stay current.

The line number determines the part, so each part is sorted and written by one task and no global
sort is needed. Every value is quoted to preserve leading zeros, quotes, line breaks and surrounding
whitespace on a round trip.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tieout import settings
from tieout.operators.reports import EXCEPTION_REPORT, REPORTS, ReportSpec
from tieout.session import run_concurrently, get_shuffle_partitions
from tieout.sinks.reports import ReportSet, get_export_log
from tieout.storage.commits import Saved, PartitionedCommitLog, table_path

CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_text_export_log(
    spark: SparkSession, output_dir: str, run_date: date, by: Sequence[str] = ()
) -> PartitionedCommitLog:
    """Return the commit log of text exports for a run date."""
    return get_export_log(spark, f"{output_dir}/text", run_date, by)


def export_text(reports: ReportSet, output_dir: str, run_date: date) -> str:
    """Write both reports and the exception list for each group, and return the output path.

    In a run over extract rows, an empty report produces a header-only file, which distinguishes
    "nothing found" from "not checked".
    """
    spark = reports.summary.sparkSession
    group_keys = [*reports.by, "group_name"]
    expected = None if reports.by else reports.summary

    def write(report: ReportSpec, path: str) -> None:
        if report is EXCEPTION_REPORT:
            write_text(
                reports.numbered_exceptions(), report, path, group_keys, expected
            )
        else:
            write_text(
                getattr(reports, report.name),
                report,
                path,
                [*group_keys, "folder"],
                expected,
            )

    with get_text_export_log(spark, output_dir, run_date, reports.by).write(
        reports.summary
    ) as path:
        run_concurrently(
            spark,
            *(partial(write, spec, path) for spec in (*REPORTS, EXCEPTION_REPORT)),
        )
    return path


def write_text(
    lines: DataFrame,
    report: ReportSpec,
    path: str,
    sheet: Sequence[str],
    expected: DataFrame | None = None,
) -> None:
    """Write a report's numbered lines as CSV with headers, partitioned by the `sheet` columns.

    Sheets listed in `expected` get a header row even if they have no lines.
    """
    writer = partition_text_lines(lines, report, sheet, expected).write.partitionBy(
        *sheet, "part"
    )
    writer.options(**CSV_DIALECT, quoteAll=True).csv(table_path(path, report.name))


def partition_text_lines(
    lines: DataFrame,
    report: ReportSpec,
    sheet: Sequence[str],
    expected: DataFrame | None = None,
) -> DataFrame:
    """Repartition lines by sheet and `part`, and sort each part with its header row first.

    The partition count is explicit because Spark would otherwise coalesce all small files into a
    single task.
    """
    part_size = settings.LINES_PER_PART.of(lines.sparkSession)
    line_index = col("line_no") - 1
    part = format_string("%06d", floor(line_index / part_size) + 1).alias("part")
    first_lines = lines.filter(line_index % part_size == 0).select(*sheet, "line_no")
    if expected is not None:
        first_lines = first_lines.union(expected.select(*sheet, lit(1))).distinct()
    headers = first_lines.select(
        *sheet, part, lit(0), *map(lit, report.headers.values())
    )
    return (
        lines.select(*sheet, part, "line_no", *report.headers)
        .union(headers)
        .repartition(get_shuffle_partitions(lines.sparkSession), *sheet, "part")
        .sortWithinPartitions(*sheet, "part", "line_no")
        .drop("line_no")
    )


def read_text(
    spark: SparkSession,
    source: Saved | str,
    report: ReportSpec,
    sheet: Sequence[str] = (),
    **extra_columns: Column,
) -> DataFrame:
    """Read an exported report with business headers as column names. Fail on a header mismatch.

    Partition columns named in `sheet` are appended after the report columns.
    """
    types = {"delivery_id": LongType(), "part": LongType()}
    names = [*report.headers.values(), *sheet]
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )
    reader = spark.read.format("csv").options(
        **CSV_DIALECT, header=True, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return (
        Saved.at(source)
        .table(report.name)
        .scan(reader, schema, **extra_columns)
        .fillna("")
    )


def read_text_lines(
    spark: SparkSession, source: Saved | str, report: ReportSpec, sheet: Sequence[str]
) -> DataFrame:
    """Read an exported report with internal column names, deriving `line_no` from file order."""
    part_keys = [*sheet, "part"]
    part_size = settings.LINES_PER_PART.of(spark)
    lines = read_text(
        spark, source, report, part_keys, position=monotonically_increasing_id()
    )
    row_in_part = row_number().over(Window.partitionBy(part_keys).orderBy("position"))
    line_no = ((col("part") - 1) * part_size + row_in_part).alias("line_no")
    return lines.toDF(*report.headers, *part_keys, "position").select(
        *report.headers, *sheet, line_no
    )


def compute_control_totals(exported_df: DataFrame) -> DataFrame:
    """Count the non-empty cells and total characters in each column of an exported report."""
    lengths = [F.length(exported_df[header]) for header in exported_df.columns]
    totals = [
        struct(
            lit(column_no).alias("column_no"),
            lit(header).alias("header_text"),
            count_if(length > 0).alias("filled_cells"),
            coalesce(F.sum(length), lit(0)).alias("total_chars"),
        )
        for column_no, (header, length) in enumerate(
            zip(exported_df.columns, lengths), start=1
        )
    ]
    return exported_df.agg(array(*totals).alias("totals")).select(inline("totals"))

"""Export reports as xlsx workbooks, one per delivery and group, written on the executors.

::

    <output>/workbooks/by_group/run_date=<date>/commit=<commit>/
        table=xlsx/group_name=<group>/<name>.xlsx

A run over workbooks writes under `by_delivery`, with a `delivery_id=<id>` partition above each
group. An export overwrites only the groups it contains; all other groups stay current.

A workbook has a mismatch sheet per folder, then a bill-to sheet per folder, then the exceptions.
Lines beyond the xlsx limit of about a million rows per sheet overflow into additional volumes. Each
volume is a separate file that can be written by its own task, so a large group is neither truncated
nor limited to a single task. Every split is reported in a notice.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    row_number,
)

from tieout.notices import announce
from tieout.operators.reports import (
    BILL_TO_REPORT,
    EXCEPTION_REPORT,
    MISMATCH_REPORT,
    ReportSpec,
    report_date,
)
from tieout.session import register_pickle_by_value, get_shuffle_partitions
from tieout.sinks import xlsx
from tieout.sinks.reports import ReportSet, get_export_log
from tieout.sources.workbooks import decode_all_sheets, sheet_sizes
from tieout.storage import folders
from tieout.storage.commits import Saved, PartitionedCommitLog, table_path
from tieout.storage.scratch import materialize

register_pickle_by_value(xlsx, folders)

WORKBOOK_TABLE = "xlsx"
SECTIONS = (MISMATCH_REPORT, BILL_TO_REPORT, EXCEPTION_REPORT)
LINES_PER_VOLUME = xlsx.MAX_SHEET_ROWS - 1
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Fill colour by column name prefix, which identifies the column's subject.
FILL_BY_SUBJECT = {
    "customer": "green",
    "cust": "green",
    "check": "green",
    "bp": "blue",
    "py": "orange",
    "zy": "violet",
}
OUTCOME_COLUMNS = ("verdict_label", "bp_status")
WIDE_COLUMN_SUFFIXES = ("name", "verdict_label", "comment_om")


def get_workbook_export_log(
    spark: SparkSession, output_dir: str, run_date: date, by: Sequence[str] = ()
) -> PartitionedCommitLog:
    """Return the commit log of workbook exports for a run date."""
    return get_export_log(spark, f"{output_dir}/workbooks", run_date, by)


def export_workbooks(
    reports: ReportSet,
    output_dir: str,
    run_date: date,
    lines_per_volume: int = LINES_PER_VOLUME,
) -> str:
    """Write a workbook for every group in the summary, and return the output path."""
    spark = reports.summary.sparkSession
    workbook_keys = [*reports.by, "group_name"]
    sections = zip(
        SECTIONS, [reports.mismatch, reports.bill_to, reports.numbered_exceptions()]
    )
    name = f"Partner check {{}} {report_date(run_date)}"
    with get_workbook_export_log(spark, output_dir, run_date, reports.by).write(
        reports.summary
    ) as path:
        write_workbooks(
            list(sections), reports.summary, workbook_keys, path, name, lines_per_volume
        )
    return path


def write_workbooks(
    sections: Sequence[tuple[ReportSpec, DataFrame]],
    listed: DataFrame,
    workbook_keys: list[str],
    path: str,
    name: str,
    lines_per_volume: int = LINES_PER_VOLUME,
) -> None:
    """Write each section's numbered lines to one workbook per `workbook_keys` value in `listed`.

    For reports with one sheet per folder, `listed` must also contain `folder` and `group_pos`.
    `name` is a file name template whose `{}` placeholder is filled with the last key's value.
    """
    lines = _union_sheet_lines(sections, workbook_keys, lines_per_volume)
    text_bytes = octet_length(concat_ws("", "cells")).cast("bigint")
    max_bytes = xlsx.ESCAPED_BYTES * text_bytes + xlsx.CELL_OVERHEAD_BYTES * F.size(
        "cells"
    )
    volumes = materialize(
        lines.groupBy(*workbook_keys, "volume").agg(F.sum(max_bytes).alias("size"))
    )
    multi_volume = (
        volumes.groupBy(workbook_keys)
        .agg(F.max("volume").alias("volumes"))
        .where("volumes > 1")
    )
    announce(multi_volume, "Workbooks that go on in further volumes")

    sorted_lines = (
        _build_sheet_placeholders(
            [report for report, _ in sections], listed, volumes, workbook_keys
        )
        .unionByName(lines, allowMissingColumns=True)
        .repartition(
            get_shuffle_partitions(listed.sparkSession), *workbook_keys, "volume"
        )
        .sortWithinPartitions(*workbook_keys, "volume", "section", "folder", "line_no")
    )
    target = folders.Folder(listed.sparkSession, table_path(path, WORKBOOK_TABLE))
    target.create()
    write_partition = _make_volume_writer(target.arrow_uri, workbook_keys, name)
    sorted_lines.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_sheet_sizes(
    spark: SparkSession, source: Saved | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the title and data row count of each exported sheet, summed across volumes."""
    workbook_keys = [*by, "group_name"]
    return (
        _read_exported_files(spark, source, workbook_keys)
        .select(
            *workbook_keys,
            posexplode(sheet_sizes(col("content"))).alias("place", "sheet"),
        )
        .groupBy(*workbook_keys, (col("place") + 1).alias("sheet_no"), "sheet.title")
        .agg(F.sum(col("sheet.rows") - 1).alias("data_rows"))
    )


def read_sheet_lines(
    spark: SparkSession,
    source: Saved | str,
    workbook_keys: Sequence[str],
    lines_per_volume: int = LINES_PER_VOLUME,
) -> DataFrame:
    """Read each exported line's `cells` and `sheet_no`, deriving `line_no` from row order."""
    volume_no = regexp_extract("path", r" \((\d+)\)\.xlsx\z", 1).try_cast("bigint")
    offset = ((coalesce(volume_no, lit(1)) - 1) * lines_per_volume).alias("earlier")
    files = _read_exported_files(spark, source, workbook_keys).select(
        *workbook_keys, offset, "content"
    )
    line_no = (col("earlier") + col("row_ord") - 1).alias("line_no")
    rows = decode_all_sheets(files, "content").where(col("row_ord") > 1)
    return rows.select(*workbook_keys, "sheet_no", line_no, "cells")


def cells_to_columns(report: ReportSpec) -> list[Column]:
    """Return expressions that expand the `cells` array into the report's named columns."""
    indexed_names = enumerate(report.headers)
    return [
        coalesce(get("cells", index), lit("")).alias(name)
        for index, name in indexed_names
    ]


def _read_exported_files(
    spark: SparkSession, source: Saved | str, workbook_keys: Sequence[str]
) -> DataFrame:
    key_fields = [
        f"{key} {'string' if key == 'group_name' else 'bigint'}"
        for key in workbook_keys
    ]
    schema = ", ".join([BINARY_FILE_SCHEMA, *key_fields])
    workbooks = Saved.at(source).table(WORKBOOK_TABLE)
    if not any(folders.Folder(spark, path).names() for path in workbooks.paths):
        return spark.createDataFrame([], schema)
    return workbooks.scan(spark.read.format("binaryFile"), schema)


def _union_sheet_lines(
    sections: Sequence[tuple[ReportSpec, DataFrame]],
    workbook_keys: list[str],
    lines_per_volume: int,
) -> DataFrame:
    """Union the lines of all sheets as cell arrays, and assign each line to a volume."""
    tables = [
        table.select(
            *workbook_keys,
            ceil(col("line_no") / lines_per_volume).alias("volume"),
            lit(SECTIONS.index(report)).alias("section"),
            (lit("") if report is EXCEPTION_REPORT else col("folder")).alias("folder"),
            "line_no",
            array(*report.headers).alias("cells"),
        )
        for report, table in sections
    ]
    return reduce(DataFrame.unionByName, tables)


def _build_sheet_placeholders(
    reports: Sequence[ReportSpec],
    listed: DataFrame,
    volumes: DataFrame,
    workbook_keys: list[str],
) -> DataFrame:
    """Build a placeholder row (line 0) per sheet and volume so that empty sheets are written."""

    def list_sheets(report: ReportSpec) -> DataFrame:
        if report is EXCEPTION_REPORT:
            constants = {
                "folder": lit(""),
                "group_pos": lit(0),
                "label": lit(report.topic),
            }
            sheets = listed.select(workbook_keys).distinct().withColumns(constants)
        else:
            label = report.sheet_label().alias("label")
            sheets = listed.select(*workbook_keys, "folder", "group_pos", label)
        return sheets.withColumn("section", lit(SECTIONS.index(report)))

    sheet_window = Window.partitionBy(workbook_keys).orderBy("section", "group_pos")
    return (
        reduce(DataFrame.unionByName, map(list_sheets, reports))
        .withColumns({"sheet_no": row_number().over(sheet_window), "line_no": lit(0)})
        .join(volumes, workbook_keys, "left")
        .fillna({"volume": 1, "size": 0})
        .drop("group_pos")
    )


def _build_sheet_columns(report: ReportSpec) -> list[xlsx.SheetColumn]:
    return [
        xlsx.SheetColumn(
            header,
            width=(
                45 if name.endswith(WIDE_COLUMN_SUFFIXES) else max(len(header) + 2, 12)
            ),
            fill=(
                "yellow"
                if name in OUTCOME_COLUMNS
                else FILL_BY_SUBJECT.get(name.split("_")[0])
            ),
        )
        for name, header in report.headers.items()
    ]


def _make_volume_writer(uri: str, workbook_keys: list[str], name: str) -> Callable:
    """Return a `mapInArrow` function that writes a sorted partition as xlsx files under `uri`."""
    layouts = [_build_sheet_columns(report) for report in SECTIONS]
    path_part = folders.path_part

    def iter_sheets(lines: Iterator[dict]) -> Iterator[xlsx.Sheet]:
        for (section, _), rows in groupby(lines, itemgetter("section", "folder")):
            placeholder = next(rows)
            cells = (row["cells"] for row in rows)
            sheet_no, label, size = itemgetter("sheet_no", "label", "size")(placeholder)
            yield xlsx.Sheet(sheet_no, label, layouts[section], cells, size)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        frames = (batch.to_pandas(integer_object_nulls=True) for batch in batches)
        all_lines = (line for frame in frames for line in frame.to_dict("records"))
        for (*key_values, volume), lines in groupby(
            all_lines, itemgetter(*workbook_keys, "volume")
        ):
            parts = [path_part(str(value)) for value in key_values]
            folder = "/".join(
                [root, *(f"{key}={part}" for key, part in zip(workbook_keys, parts))]
            )
            volume_suffix = f" ({volume})" if volume > 1 else ""
            path = f"{folder}/{name.format(parts[-1])}{volume_suffix}.xlsx"
            # Use a temp file so a failed or duplicate task leaves no partial file at the final path.
            temp_path = f"{folder}/.{uuid4().hex}"
            file_system.create_dir(folder)
            with file_system.open_output_stream(temp_path) as stream:
                xlsx.write_workbook(stream, iter_sheets(lines))
            file_system.move(temp_path, path)
            yield pa.record_batch({"path": [path]})

    return write_partition

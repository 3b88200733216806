"""Load a directory of delimited text extracts into the extract tables used for reconciliation.

::

    <directory>/Exception.csv
    <directory>/3801/3801 Base 27.03.2025.csv
    <directory>/3801/3801 BP 27.03.2025.csv/part-00000.csv

As with workbooks, files are selected by name and modification time. An extract is either a single
file or a folder of part files, ordered by name, each with its own header. Hive-style partition
paths are also supported: `folder=3801/file_name=3801 Base.csv`.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from tieout.errors import InputError
from tieout.groups import OrgGroups
from tieout.notices import announce
from tieout.operators.layouts import SHEET_OK, detect_sheet_layouts
from tieout.operators.manifest import filter_exception_files, select_files_to_read
from tieout.operators.sheets import raw_exception_rows, raw_link_rows, raw_master_rows
from tieout.plans.deliveries import is_invalid_extract
from tieout.rules import EXCEPTION_KIND, MASTER_KIND, ROLES
from tieout.session import run_concurrently
from tieout.sources.delimited import Dialect, read_delimited
from tieout.sources.tables import ExtractTables
from tieout.storage.folders import Folder, decode_partition_value
from tieout.storage.scratch import materialize

EXTRACT_SUFFIX = ".csv"
EXTRACT_PATH_PATTERN = re.compile(
    r"(?s)(?:(?P<folder>.*?)/)??(?P<file_name>[^/]*\.csv)(?:/(?P<part>.+))?"
)
HIDDEN_NAME_PATTERN = r"(?:\A|/)[_.]"
LISTING_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["path", "file_id", "folder", "file_name", "part"], pa.string()
        ),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("ms", "UTC"),
    }
)


def read_text_extracts(
    spark: SparkSession, directory: str, groups: OrgGroups, dialect: Dialect = Dialect()
) -> ExtractTables:
    """Read each grouped folder's latest master and its link files, plus all exception files.

    A folder yields no rows and is listed in `failed_folders` if one of its files is malformed,
    changes during the read, or is a master without usable columns. The same applies if a file name
    starts with `_`, which Spark would silently skip. Problems in exception files are reported but
    do not fail the folder.
    """
    root = Folder(spark, directory)
    if not root.is_folder():
        raise InputError(f"{root.path} is not a directory")
    parts_table = (
        _select_parts_to_read(_list_extract_files(root), groups)
        .toArrow()
        .sort_by("path")
    )
    n_readable = parts_table.num_rows - parts_table["path"].null_count
    headers_df, rows_df = read_delimited(
        spark, parts_table["path"][:n_readable].to_pylist(), dialect
    )
    indexed_table = parts_table.append_column(
        "sheet_id", pa.array(range(parts_table.num_rows), pa.int64())
    )
    sheets_df = materialize(
        _build_sheet_layouts(
            spark.createDataFrame(indexed_table), headers_df, _list_extract_files(root)
        )
    )

    valid_sheets_df = sheets_df.filter(isnull("problem") & ~col("has_failed"))
    file_cols = ["folder", "file_name", "modified_at", "lines_before"]

    def materialize_rows(parse_fn: Callable[..., DataFrame], *kinds: str) -> DataFrame:
        # Use a filter rather than a join so it is pushed down before rows are split into cells.
        sheet_ids = [
            i
            for i, part_kinds in enumerate(parts_table["kinds"].to_pylist())
            if set(part_kinds) & set(kinds)
        ]
        parsed_df = parse_fn(
            rows_df.filter(col("sheet_id").isin(sheet_ids)), valid_sheets_df, file_cols
        )
        row_ord = col("lines_before") + col("row_ord")
        return materialize(
            parsed_df.withColumn("row_ord", row_ord).drop("sheet_id", "lines_before")
        )

    problem_sheets_df = sheets_df.filter(isnotnull("problem"))
    problems_df = problem_sheets_df.select(
        "file_id", "part", "kind", "problem", "error"
    )
    tables = ExtractTables(spark, root.path)
    tables.master_rows, link_rows_df, exception_rows_df, failed_folder_rows, _ = (
        run_concurrently(
            spark,
            partial(materialize_rows, raw_master_rows, MASTER_KIND),
            partial(materialize_rows, raw_link_rows, *ROLES),
            partial(materialize_rows, raw_exception_rows, EXCEPTION_KIND),
            sheets_df.filter("has_failed").select("folder").distinct().collect,
            partial(announce, problems_df, "Files with problems"),
        )
    )
    tables.link_rows = link_rows_df.drop("row_ord")
    tables.exception_rows = exception_rows_df.withColumnRenamed(
        "folder", "source_folder"
    )
    tables.groups, tables.failed_folders = groups, sorted(
        row.folder for row in failed_folder_rows
    )
    return tables


def _list_extract_files(root: Folder) -> DataFrame:
    """List all extract files. The listing is held on the driver, as in Spark's own file source."""

    def parse_path_segment(segment: str, prefix: str) -> str:
        return (
            decode_partition_value(segment.removeprefix(prefix))
            if segment.startswith(prefix)
            else segment
        )

    def iter_file_metadata() -> Iterator[dict]:
        for file in root.files():
            if match := EXTRACT_PATH_PATTERN.fullmatch(file.name):
                yield {
                    "path": file.path,
                    "file_id": file.name[: match.end("file_name")],
                    "folder": match["folder"]
                    and parse_path_segment(match["folder"], "folder="),
                    "file_name": parse_path_segment(match["file_name"], "file_name="),
                    "part": match["part"] or "",
                    "size_bytes": file.size_bytes,
                    "modified_at": file.modified_millis,
                }

    return root.spark.createDataFrame(
        pa.Table.from_pylist(list(iter_file_metadata()), LISTING_SCHEMA)
    )


def _select_parts_to_read(listing_df: DataFrame, groups: OrgGroups) -> DataFrame:
    """Return the selected extracts' part files with `listed` metadata and, if readable, `path`."""
    extracts_df = listing_df.groupBy("file_id", "folder", "file_name").agg(
        F.max("modified_at").alias("modified_at"), lit(0).alias("delivery_id")
    )
    selected_df = select_files_to_read(extracts_df, groups, EXTRACT_SUFFIX).unionByName(
        filter_exception_files(extracts_df, EXTRACT_SUFFIX)
    )
    is_hidden = substring_index("path", "/", -1).rlike(HIDDEN_NAME_PATTERN)
    parts_df = listing_df.filter(~col("part").rlike(HIDDEN_NAME_PATTERN)).select(
        "file_id",
        "part",
        when(~is_hidden, col("path")).alias("path"),
        struct("size_bytes", "modified_at").alias("listed"),
    )
    return selected_df.join(parts_df, "file_id", "left")


def _build_sheet_layouts(
    parts_df: DataFrame, headers_df: DataFrame, latest_listing_df: DataFrame
) -> DataFrame:
    """Return one row per part and kind with its layout, `problem` and folder-level `has_failed`."""
    extract_window = Window.partitionBy("file_id")
    folder_window = Window.partitionBy("folder")
    preceding_parts_window = extract_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_metadata_df = latest_listing_df.select(
        "path", struct("size_bytes", "modified_at").alias("now")
    )
    enriched_df = parts_df.join(headers_df, "sheet_id", "left").join(
        latest_metadata_df, "path", "left"
    )
    enriched_df = enriched_df.withColumns(
        {
            "lines_before": coalesce(
                F.sum("n_lines").over(preceding_parts_window), lit(0)
            ),
            "is_spare": isnull("header_cells")
            & (count("header_cells").over(extract_window) > 0),
            "header_cells": coalesce("header_cells", array()),
        }
    )
    problem = (
        when(isnotnull("part") & isnull("path"), "hidden_name")
        .when(~col("listed").eqNullSafe(col("now")), "changed_while_read")
        .when(isnotnull("error"), "unreadable")
        .when((col("sheet_status") != SHEET_OK) & ~col("is_spare"), col("sheet_status"))
    )
    kind = col("kind")
    has_master = count_if(kind == MASTER_KIND).over(folder_window) > 0
    has_invalid_file = count_if(is_invalid_extract()).over(folder_window) > 0
    return (
        detect_sheet_layouts(enriched_df.withColumn("kind", explode("kinds")))
        .withColumn("problem", problem)
        .withColumn(
            "has_failed", has_master & has_invalid_file & (kind != EXCEPTION_KIND)
        )
    )

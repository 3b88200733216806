"""Validate that extract files are workbooks, without parsing any cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    split,
    transform,
    when,
)

from tieout.functions.files import (
    HTML_OR_XML,
    XLS_OLE,
    XLSX_ZIP,
    file_format,
    file_size,
)
from tieout.functions.literals import string_array_literal
from tieout.groups import OrgGroups
from tieout.operators.manifest import FOLDER_KEY, select_extract_files
from tieout.rules import EXTRACT_KINDS
from tieout.sources.directory import with_content
from tieout.sources.workbooks import zip_entry_names

AUDIT_OK = "ok"
MIN_WORKBOOK_BYTES = 100


def with_audit_result(files: DataFrame) -> DataFrame:
    """Add each file's `size_bytes` and `audit_result` (`ok`, or the first failed check)."""
    size = file_size("file_bytes")
    detected_format = file_format("file_bytes")
    entries = zip_entry_names(when(detected_format == XLSX_ZIP, col("file_bytes")))
    result = (
        when(size < MIN_WORKBOOK_BYTES, "too_small")
        .when(detected_format == XLS_OLE, "legacy_xls")
        .when(detected_format == HTML_OR_XML, "html_or_xml")
        .when(detected_format != XLSX_ZIP, "unknown_format")
        .when(col("entries").isNull(), "corrupt_zip")
        .when(~exists("entries", lambda name: name.startswith("xl/")), "not_workbook")
        .otherwise(AUDIT_OK)
    )
    files_with_entries = files.withColumn("entries", entries)
    return files_with_entries.withColumns(
        {"size_bytes": size, "audit_result": result}
    ).drop("entries")


def audit_extracts(files: DataFrame, groups: OrgGroups) -> DataFrame:
    """Return one audit row per extract file and kind, including superseded masters."""
    return with_audit_result(with_content(select_extract_files(files, groups))).select(
        "file_id",
        explode("kinds").alias("kind"),
        *FOLDER_KEY,
        "file_name",
        "size_bytes",
        "audit_result",
    )


def summarize_audit(
    files: DataFrame, audit_results: DataFrame, groups: OrgGroups
) -> DataFrame:
    """Return total and invalid file counts and `audit_state` per delivery, organisation and kind."""
    path_parts = split("folder", "/")
    ancestors = transform(
        path_parts, lambda _, i: array_join(F.slice(path_parts, 1, i + 1), "/")
    )
    existing_folders = files.select(
        "delivery_id", explode(ancestors).alias("folder")
    ).distinct()
    expected = (
        groups.repeat(files.select("delivery_id").distinct())
        .join(existing_folders.withColumn("is_there", lit(True)), FOLDER_KEY, "left")
        .withColumn("kind", explode(string_array_literal(EXTRACT_KINDS)))
    )
    counts = audit_results.groupBy(*FOLDER_KEY, "kind").agg(
        count("*").alias("file_count"),
        count_if(col("audit_result") != AUDIT_OK).alias("bad_files"),
    )
    state = (
        when(col("is_there").isNull(), "no_folder")
        .when(col("file_count") == 0, "not_found")
        .when(col("bad_files") > 0, "bad")
        .otherwise(AUDIT_OK)
    )
    return (
        expected.join(counts, [*FOLDER_KEY, "kind"], "left")
        .fillna(0, ["file_count", "bad_files"])
        .select(
            *FOLDER_KEY, "kind", "file_count", "bad_files", state.alias("audit_state")
        )
    )

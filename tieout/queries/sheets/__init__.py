"""Queries on decoded sheets, whose headers vary from sheet to sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from tieout.notices import announce
from tieout.operators import sheets
from tieout.operators.exceptions import EXCEPTION_COLUMNS, has_customer_key
from tieout.operators.layouts import SHEET_OK, detect_sheet_layouts, with_header_labels
from tieout.operators.links import LINK_COLUMNS, has_both_keys
from tieout.rules import MASTER_KIND
from tieout.sources.tables import read_table
from tieout.storage.scratch import materialize

ROW_KEY = ("sheet_id", "row_ord")


def header_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a label for every column of every sheet, handling blank and duplicate headers."""
    labelled = with_header_labels(read_table(spark, data_dir, "sheet_headers"))
    columns_df = labelled.select(
        "sheet_id", posexplode("labels").alias("place", "label")
    )
    return columns_df.select("sheet_id", (col("place") + 1).alias("column_no"), "label")


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each field expected for a sheet's kind to its column number in that sheet."""
    fields = explode("columns").alias("field_name", "column_no")
    return _read_layouts(spark, data_dir).select("sheet_id", fields)


def block_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the two order-block columns in each master sheet."""
    master_layouts = _read_layouts(spark, data_dir).filter(col("kind") == MASTER_KIND)
    return master_layouts.select("sheet_id", "layout", "first_column", "second_column")


def master_sheet_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the rows of all master sheets to the standard schema, and report rejected sheets."""
    master_layouts = materialize(
        _read_layouts(spark, data_dir).filter(col("kind") == MASTER_KIND)
    )
    rejected = master_layouts.filter(col("sheet_status") != SHEET_OK)
    announce(
        rejected.select("sheet_id", "folder", "sheet_status"), "Rejected master sheets"
    )
    return sheets.parse_master_rows(
        read_table(spark, data_dir, "sheet_rows"), master_layouts
    )


def link_sheet_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all link sheets and return the rows that have both keys."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    parsed_df = sheets.parse_link_rows(
        sheet_rows, _read_layouts(spark, data_dir), keep=["folder"]
    )
    return parsed_df.filter(has_both_keys()).select(*ROW_KEY, *LINK_COLUMNS)


def exception_sheet_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all exception sheets and return the rows that have an organisation and a customer."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    parsed_df = sheets.parse_exception_rows(sheet_rows, _read_layouts(spark, data_dir))
    return parsed_df.filter(has_customer_key()).select(*ROW_KEY, *EXCEPTION_COLUMNS)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's validation status and its counts of rows read, kept and dropped."""
    layouts = materialize(_read_layouts(spark, data_dir))
    row_counts = sheets.with_row_counts(
        read_table(spark, data_dir, "sheet_rows"), layouts
    )
    return row_counts.select(
        "sheet_id",
        "folder",
        "kind",
        "sheet_status",
        "rows_read",
        "rows_kept",
        "rows_dropped",
    )


def _read_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_sheet_layouts(read_table(spark, data_dir, "sheet_headers"))

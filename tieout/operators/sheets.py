"""Conform rows from sheets with differing headers to the fixed schemas.

`rows` has the columns `sheet_id`, `row_ord` and `cells`; `layouts` comes from
`detect_sheet_layouts`. `keep` lists the layout columns to pass through to every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, get, when

from tieout.functions.headers import EXCEPTION_ALIASES, LINK_ALIASES, MASTER_ALIASES
from tieout.functions.identifiers import customer_key
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.exceptions import clean_exception_rows, has_customer_key
from tieout.operators.layouts import SHEET_OK
from tieout.operators.links import has_both_keys
from tieout.operators.master import (
    RAW_COLUMNS,
    conformed_columns,
    detect_swapped_blocks,
)
from tieout.operators.skew import SkewedSide, salted_join
from tieout.rules import EXCEPTION_KIND, MASTER_COLUMNS, MASTER_KIND, ROLES


def parse_master_rows(
    rows: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse usable master sheets into the master schema, correcting swapped block columns."""
    sheets = _filter_usable_sheets(layouts, MASTER_KIND)
    swap_flags = block_votes(rows, layouts)
    flagged_sheets = sheets.join(
        swap_flags.filter("swapped").select("sheet_id", "swapped"), "sheet_id", "left"
    )

    cells = _extract_cells(
        rows,
        flagged_sheets,
        _field_column_indexes(MASTER_ALIASES) | _block_column_indexes(),
        [*keep, "swapped"],
    )
    fields = conformed_columns({field: field for field in MASTER_COLUMNS})
    return cells.select(*keep, "sheet_id", "row_ord", *fields)


def block_votes(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Run `detect_swapped_blocks` on each usable master sheet that has both block columns."""
    sheets = _filter_usable_sheets(layouts, MASTER_KIND).filter(col("layout") == "pair")
    return detect_swapped_blocks(
        _extract_cells(rows, sheets, _block_column_indexes()),
        ["sheet_id"],
        *_block_column_indexes(),
    )


def parse_link_rows(
    rows: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse usable link sheets into rows with a `link_role` and keys, which may be blank."""
    sheets = _filter_usable_sheets(layouts, *ROLES).withColumnRenamed(
        "kind", "link_role"
    )
    cells = _extract_cells(
        rows, sheets, _field_column_indexes(LINK_ALIASES), [*keep, "link_role"]
    )
    return with_columns_evaluated_once(
        cells, customer=customer_key("customer"), partner=customer_key("partner")
    )


def parse_exception_rows(
    rows: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse usable exception sheets into rows with normalized keys, which may be blank."""
    sheets = _filter_usable_sheets(layouts, EXCEPTION_KIND)
    return clean_exception_rows(
        _extract_cells(rows, sheets, _field_column_indexes(EXCEPTION_ALIASES), keep)
    )


def raw_master_rows(
    rows: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw cells of usable master sheets, using the `master_rows` column names."""
    field_indexes = _field_column_indexes(MASTER_ALIASES) | _block_column_indexes()
    column_numbers = {
        RAW_COLUMNS[field]: number for field, number in field_indexes.items()
    }
    return _extract_cells(
        rows, _filter_usable_sheets(layouts, MASTER_KIND), column_numbers, keep
    )


def raw_link_rows(
    rows: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw cells of usable link sheets, using the `partner_links` column names."""
    sheets = _filter_usable_sheets(layouts, *ROLES).withColumnRenamed(
        "kind", "link_role"
    )
    cells = _extract_cells(
        rows, sheets, _field_column_indexes(LINK_ALIASES), [*keep, "link_role"]
    )
    return cells.withColumnsRenamed({"customer": "kunnr", "partner": "ktonr"})


def raw_exception_rows(
    rows: DataFrame, layouts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw cells of usable exception sheets, using the `exception_rows` column names."""
    cells = _extract_cells(
        rows,
        _filter_usable_sheets(layouts, EXCEPTION_KIND),
        _field_column_indexes(EXCEPTION_ALIASES),
        keep,
    )
    return cells.withColumnRenamed("customer", "kunnr")


def with_row_counts(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add each sheet's `rows_read`, `rows_kept` and `rows_dropped` counts to its layout."""
    valid_links = parse_link_rows(rows, layouts).filter(has_both_keys())
    valid_exceptions = parse_exception_rows(rows, layouts).filter(has_customer_key())
    valid_df = valid_links.select("sheet_id").unionByName(
        valid_exceptions.select("sheet_id")
    )
    counts_df = (
        layouts.join(_count(rows, "rows_read"), "sheet_id", "left")
        .join(_count(valid_df, "rows_kept"), "sheet_id", "left")
        .fillna(0, ["rows_read", "rows_kept"])
    )
    is_usable_master = (col("kind") == MASTER_KIND) & (col("sheet_status") == SHEET_OK)
    rows_kept = when(is_usable_master, col("rows_read")).otherwise(col("rows_kept"))
    return counts_df.withColumns(
        {"rows_kept": rows_kept, "rows_dropped": col("rows_read") - rows_kept}
    )


def _filter_usable_sheets(layouts: DataFrame, *kinds: str) -> DataFrame:
    return layouts.filter(col("kind").isin(*kinds) & (col("sheet_status") == SHEET_OK))


def _block_column_indexes() -> dict[str, Column]:
    return {"block1": col("first_column"), "block2": col("second_column")}


def _field_column_indexes(fields: Sequence[str]) -> dict[str, Column]:
    return {field: col("columns")[field] for field in fields}


def _extract_cells(
    rows: DataFrame,
    sheets: DataFrame,
    column_numbers: dict[str, Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract each field's raw cell, or null if the column is missing or the row is too short."""
    indexes = [(number - 1).alias(field) for field, number in column_numbers.items()]
    sheet_indexes = sheets.select("sheet_id", *keep, *indexes)
    return salted_join(
        [SkewedSide(rows, ["row_ord"]), sheet_indexes], ["sheet_id"]
    ).select(
        "sheet_id",
        "row_ord",
        *keep,
        *(get("cells", field).alias(field) for field in column_numbers),
    )


def _count(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.groupBy("sheet_id").agg(count("*").alias(output_col))

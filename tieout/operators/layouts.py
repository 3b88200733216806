"""Resolve each sheet's column positions from its header row.

Each sheet is resolved independently, using array functions on its header to avoid a shuffle. The
result is one small layout row per sheet, which can be joined to the sheet's data rows.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, transform_values, when

from tieout.functions.headers import (
    EXCEPTION_ALIASES,
    LINK_ALIASES,
    MASTER_ALIASES,
    base_labels,
    case_folded,
    resolve_column_position,
    number_repeats,
    last_column_position,
)
from tieout.functions.literals import typed_literal
from tieout.operators.computed import with_columns_evaluated_once
from tieout.rules import EXCEPTION_KIND, MASTER_KIND, ROLES

SHEET_OK = "ok"
ALIASES_BY_KIND = {
    MASTER_KIND: MASTER_ALIASES,
    **dict.fromkeys(ROLES, LINK_ALIASES),
    EXCEPTION_KIND: EXCEPTION_ALIASES,
}


def with_header_labels(headers: DataFrame) -> DataFrame:
    """Add `labels`, a normalized column name for each element of `header_cells`."""
    with_base_labels = headers.withColumn("labels", base_labels("header_cells"))
    return with_columns_evaluated_once(
        with_base_labels, labels=number_repeats("labels")
    )


def detect_sheet_layouts(headers: DataFrame) -> DataFrame:
    """Detect each sheet's layout from its `kind` and `header_cells`.

    - `columns` maps each field of that kind to its column position, or null if it is missing.
    - `layout`, `first_column` and `second_column` locate a master's order-block columns.
    - `sheet_status` is `ok`, or the reason the sheet is rejected.
    """
    labelled = with_header_labels(headers).withColumn("folded", case_folded("labels"))
    with_positions = with_columns_evaluated_once(
        labelled, columns=_field_column_positions(), **_block_header_positions()
    )
    layouts = with_positions.withColumns(_block_layout()).drop(
        "folded", *_block_header_positions()
    )
    return layouts.withColumn("sheet_status", _sheet_status())


@cache
def _field_column_positions() -> Column:
    alias_lookup = {
        kind: {
            field: {
                "folded": [*map(str.casefold, aliases.any_case)],
                "exact": aliases.exact,
            }
            for field, aliases in fields.items()
        }
        for kind, fields in ALIASES_BY_KIND.items()
    }
    field_map_type = "map<string, struct<folded: array<string>, exact: array<string>>>"

    def resolve_field(_field: Column, aliases: Column) -> Column:
        case_insensitive_position = resolve_column_position("folded", aliases["folded"])
        return coalesce(
            case_insensitive_position,
            resolve_column_position("labels", aliases["exact"]),
        )

    return transform_values(
        typed_literal(alias_lookup, f"map<string, {field_map_type}>")[col("kind")],
        resolve_field,
    )


@cache
def _block_header_positions() -> dict[str, Column]:
    """Return the column position of each order-block header variant."""
    return {
        "_plain": last_column_position("labels", "OrBlk"),
        "_repeated": last_column_position("labels", "OrBlk.1"),
        "_one": greatest(
            last_column_position("labels", "OrBlk1"),
            last_column_position("labels", "OrBlk 1"),
        ),
        "_two": greatest(
            last_column_position("labels", "OrBlk2"),
            last_column_position("labels", "OrBlk 2"),
        ),
    }


@cache
def _block_layout() -> dict[str, Column]:
    """Resolve the block columns. `OrBlk1` is the second block if `OrBlk` exists, else the first."""
    orblk = col("_plain")
    orblk1 = col("_one")
    orblk2 = col("_two")
    explicit_second = coalesce(orblk2, "_repeated")
    is_ambiguous = orblk.isNotNull() & orblk1.isNotNull() & explicit_second.isNotNull()
    first = coalesce(orblk, orblk1)
    second = when(orblk.isNotNull(), coalesce(explicit_second, orblk1)).otherwise(
        orblk2
    )
    layout = (
        when(is_ambiguous, "ambiguous")
        .when(first.isNotNull() & second.isNotNull(), "pair")
        .when(first.isNotNull() | second.isNotNull(), "single")
        .otherwise("absent")
    )
    return {
        "layout": layout,
        "first_column": when(~is_ambiguous, first),
        "second_column": when(~is_ambiguous, second),
    }


@cache
def _sheet_status() -> Column:
    kind, columns = col("kind"), col("columns")
    is_missing_key_column = (
        columns["customer"].isNull()
        | (kind.isin(*ROLES) & columns["partner"].isNull())
        | ((kind == EXCEPTION_KIND) & columns["so"].isNull())
    )
    return (
        when(columns.isNull(), "unknown_kind")
        .when(is_missing_key_column, "no_key_columns")
        .when(
            (kind == MASTER_KIND) & (col("layout") == "ambiguous"), "ambiguous_blocks"
        )
        .otherwise(SHEET_OK)
    )

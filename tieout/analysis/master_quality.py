"""Data quality checks for master data issues that cleaning would otherwise mask."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tieout.functions.blocks import has_bill_to_code
from tieout.functions.identifiers import customer_key, padded, repaired, repaired_cell
from tieout.functions.text import code, column_function, is_missing, stripped
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.master import FILE_KEY, RAW_COLUMNS, filter_with_customer_number

CELL_STATES = ("null_cells", "mark_cells", "blank_cells", "padded_cells", "plain_cells")


def normalize_identifiers(master_rows: DataFrame) -> DataFrame:
    """Return the normalized customer number, organisation and tax ID of every raw row."""
    return master_rows.withColumn("customer", customer_key("kunnr")).select(
        "row_ord",
        "customer",
        padded("customer").alias("customer_padded"),
        repaired_cell("so").alias("so_repaired"),
        repaired_cell("tax_number1").alias("tax_repaired"),
    )


@column_function
def cell_state(cell: Column) -> Column:
    """Return the index of the first state in `CELL_STATES` that matches a raw cell."""
    return (
        when(cell.isNull(), 0)
        .when(is_missing(cell), 1)
        .when(stripped(cell) == "", 2)
        .when(stripped(cell) != cell, 3)
        .otherwise(4)
    )


def missing_value_profile(master_rows: DataFrame) -> DataFrame:
    """Count null, missing-value marker, blank, padded and plain cells per master file and column.

    Rows are pre-aggregated by their combination of cell states. There are few distinct
    combinations, which keeps the unpivot and shuffle small.
    """
    columns = list(RAW_COLUMNS.values())
    state_counts = [
        F.sum(when(col("state") == index, col("count")).otherwise(0)).alias(name)
        for index, name in enumerate(CELL_STATES)
    ]
    return (
        master_rows.groupBy(
            *FILE_KEY, *(cell_state(column).alias(column) for column in columns)
        )
        .count()
        .unpivot([*FILE_KEY, "count"], columns, "column_name", "state")
        .groupBy(*FILE_KEY, "column_name")
        .agg(*state_counts)
    )


def duplicate_conflicts(master: DataFrame) -> DataFrame:
    """Find customers in a conformed master whose duplicate rows differ in tax ID or order blocks.

    `lost_tax_id` and `lost_bill_to` flag values that a later duplicate has but that are missing
    from the first row, which is the one deduplication keeps.
    """

    def is_lost_in_dedup(has_value: Column) -> Column:
        return coalesce(
            F.min(when(has_value, col("row_ord"))) > F.min("row_ord"), lit(False)
        )

    return (
        with_columns_evaluated_once(
            filter_with_customer_number(master), tax=repaired("tax_id")
        )
        .groupBy("folder", "customer")
        .agg(
            count("*").alias("source_rows"),
            count_distinct("tax").alias("tax_variants"),
            count_distinct(code("block1"), code("block2")).alias("block_variants"),
            is_lost_in_dedup(col("tax") != "").alias("lost_tax_id"),
            is_lost_in_dedup(has_bill_to_code("block1")).alias("lost_bill_to"),
        )
        .filter(greatest("tax_variants", "block_variants") > 1)
    )


def cross_org_conflicts(accounts: DataFrame) -> DataFrame:
    """Find customer numbers whose records differ between the folders of a group.

    The partner lookup keeps only the first folder's record, which is misleading for the others.
    """
    compared_columns = {
        "name_differs": col("name"),
        "tax_differs": stripped("tax_id"),
        "type_differs": has_bill_to_code("block1"),
    }
    values = [value.alias(flag) for flag, value in compared_columns.items()]
    record = struct("group_pos", "folder", *values)
    records = col("records")
    # A customer number has at most one record per folder, so the group size bounds each list.
    return (
        filter_with_customer_number(accounts)
        .groupBy("customer", "group_name")
        .agg(sort_array(collect_list(record)).alias("records"))
        .filter(size(records) > 1)
        .select(
            "group_name",
            "customer",
            array_join(records["folder"], ",").alias("folders"),
            *(
                (size(array_distinct(records[flag])) > 1).alias(flag)
                for flag in compared_columns
            ),
        )
        .filter(greatest(*compared_columns))
    )

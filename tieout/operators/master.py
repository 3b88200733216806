"""Conform and deduplicate raw customer-master rows to one record per organisation and customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from tieout.functions.blocks import has_bill_to_code
from tieout.functions.identifiers import customer_key
from tieout.functions.text import cell_text, has_russian_letter, stripped
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.numbering import number_rows
from tieout.operators.skew import SkewedSide, join_summary, repartition_if_few_splits
from tieout.rules import MASTER_COLUMNS, MASTER_VALUES

FILE_KEY = ("folder", "file_name", "modified_at")

# Maps each master field to its source column in the raw extract.
RAW_COLUMNS = {
    "so": "so",
    "customer": "kunnr",
    "name": "name1",
    "tax_id": "tax_number1",
    "cgrp": "cgrp",
    "grp4": "grp4",
    "search_term2": "search_term2",
    "sdst": "sdst",
    "a7": "a7",
    "block1": "orblk_a",
    "block2": "orblk_b",
}


def detect_swapped_blocks(
    df: DataFrame, file_key: Sequence[str], first_block: str, second_block: str
) -> DataFrame:
    """Flag each file whose two order-block columns were swapped in the export.

    The bill-to code belongs in the first block and is repeated in the second only for active
    accounts, so a file is `swapped` when the second column contains it strictly more often.
    """
    code_counts = df.groupBy(*file_key).agg(
        count("*").alias("file_rows"),
        count_if(has_bill_to_code(first_block)).alias("m_first"),
        count_if(has_bill_to_code(second_block)).alias("m_second"),
    )
    return _with_swapped_flag(code_counts)


def summarize_master_files(master_rows: DataFrame) -> DataFrame:
    """Return one row per master file, with its counts, `swapped` flag and `recency` (1 = latest)."""
    block_columns = RAW_COLUMNS["block1"], RAW_COLUMNS["block2"]
    return _with_recency_rank(
        detect_swapped_blocks(master_rows, FILE_KEY, *block_columns)
    )


def merge_master_files(files: DataFrame) -> DataFrame:
    """Merge partial `summarize_master_files` results into one summary per file."""
    totals = [
        F.sum(column).alias(column) for column in ("file_rows", "m_first", "m_second")
    ]
    return _with_recency_rank(_with_swapped_flag(files.groupBy(*FILE_KEY).agg(*totals)))


def _with_swapped_flag(code_counts: DataFrame) -> DataFrame:
    return code_counts.withColumn("swapped", col("m_second") > col("m_first"))


def _with_recency_rank(files: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("folder").orderBy(
        desc("modified_at"), "file_name"
    )
    return files.withColumn("recency", row_number().over(recency_window))


def unswap_block_columns(
    first_block: Column, second_block: Column
) -> dict[str, Column]:
    """Map the exported columns to `block1` and `block2`, reversing them where `swapped` is true."""
    swapped = col("swapped")
    return {
        "block1": when(swapped, second_block).otherwise(first_block),
        "block2": when(swapped, first_block).otherwise(second_block),
    }


def conformed_columns(raw_columns: dict[str, str]) -> list[Column]:
    """Return expressions that map raw columns to the master schema. Requires a `swapped` column.

    Missing cells become blank and the customer number is normalized to a key. Other values are not
    trimmed or normalized, because the reports show them as they were entered.
    """
    fields = {field: cell_text(raw_columns[field]) for field in MASTER_VALUES}
    fields |= unswap_block_columns(fields["block1"], fields["block2"])
    fields["customer"] = customer_key(raw_columns["customer"])
    return [fields[field].alias(field) for field in MASTER_COLUMNS]


def conform_files(
    master_rows: DataFrame, files: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform the rows of the selected master files to the master schema.

    `files` is a subset of `summarize_master_files`. Its `extra_columns` are added to the output.
    """
    selected_files = files.select(
        *dict.fromkeys([*FILE_KEY, "swapped", *extra_columns])
    )
    joined = join_summary(
        SkewedSide(master_rows, ["row_ord"]), selected_files, FILE_KEY
    )
    columns = ["row_ord", "folder", *conformed_columns(RAW_COLUMNS), *extra_columns]
    return repartition_if_few_splits(joined, ["row_ord"]).select(columns)


def get_current_master(master_rows: DataFrame) -> DataFrame:
    """Return the rows of each folder's latest file, conformed to the master schema."""
    return conform_files(
        master_rows, summarize_master_files(master_rows).filter(col("recency") == 1)
    )


def get_first_row_positions(master_rows: DataFrame) -> DataFrame:
    """Return each customer's first row number in its folder's current master, as `source_row`."""
    current_master = get_current_master(master_rows).select(
        "folder", "row_ord", "customer"
    )
    numbered = number_rows(current_master, ["folder"], ["row_ord"], "place")
    return numbered.groupBy("folder", "customer").agg(
        F.min("place").alias("source_row")
    )


def filter_with_customer_number(master: DataFrame) -> DataFrame:
    """Filter conformed or deduplicated records to those with a non-blank customer number."""
    return with_columns_evaluated_once(master, customer=col("customer")).filter(
        col("customer") != ""
    )


def preferred_name_agg(name_column: str) -> Column:
    """Aggregate to the lexicographically first Russian name, else the first non-blank name."""
    trimmed_name = stripped(name_column)
    priority = (
        when(has_russian_letter(name_column), 0)
        .when(trimmed_name != "", 1)
        .otherwise(2)
    )
    return F.min(struct(priority.alias("preference"), trimmed_name.alias("text")))[
        "text"
    ]


def deduplicate_master(
    master: DataFrame, by: Sequence[str] = (), values: Sequence[str] = MASTER_VALUES
) -> DataFrame:
    """Deduplicate a conformed master by folder and customer, keeping the `values` columns.

    Every value except the name comes from the row with the lowest `row_ord`, even if it is blank.
    `source_rows` counts the rows that were merged.
    """
    return merge_deduplicated_records(
        master.withColumn("source_rows", lit(1)), by, values
    )


def merge_deduplicated_records(
    records: DataFrame, by: Sequence[str] = (), values: Sequence[str] = MASTER_VALUES
) -> DataFrame:
    """Merge partial `deduplicate_master` results. The output is independent of merge order."""
    record_struct = struct(
        "row_ord", *(column for column in values if column != "name")
    )
    return (
        records.groupBy("customer", "folder", *by)
        .agg(
            F.min(record_struct).alias("topmost"),
            preferred_name_agg("name").alias("name"),
            F.sum("source_rows").alias("source_rows"),
        )
        .select("*", "topmost.*")
        .select(*by, "folder", "customer", "row_ord", *values, "source_rows")
    )

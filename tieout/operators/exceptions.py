"""Build and apply the exception list: customers that analysts have exempted from the check."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, nullif, struct

from tieout.functions.identifiers import customer_key, repaired, repaired_cell
from tieout.functions.text import cell_text, or_blank
from tieout.operators.computed import with_columns_evaluated_once

EXCEPTION_COLUMNS = ("so", "customer", "comment_om")


def clean_exception_rows(df: DataFrame) -> DataFrame:
    """Normalize the raw `so`, `customer` and `comment_om` cells. Resulting keys may be blank."""
    normalized = with_columns_evaluated_once(
        df, so=repaired_cell("so"), customer=customer_key("customer")
    )
    return normalized.withColumn("comment_om", cell_text("comment_om"))


def has_customer_key() -> Column:
    """Return whether a cleaned exception row has both an organisation and a customer."""
    return (col("so") != "") & (col("customer") != "")


def get_latest_exceptions(
    cleaned_rows: DataFrame,
    by: Sequence[str] = (),
    row_order: Sequence[str] = ("row_ord",),
) -> DataFrame:
    """Deduplicate exceptions by organisation and customer, keeping the last row's comment.

    Files are ordered by `source_folder`. The top-level file has a null folder and sorts last, so it
    overrides the per-organisation lists, even with a blank comment. The `reading_order` struct is
    a sort key that restores the read order of the retained rows.
    """
    folder = col("source_folder")
    reading_order = struct(folder.isNull().alias("is_top_level"), folder, *row_order)
    return (
        cleaned_rows.filter(has_customer_key())
        .groupBy("customer", "so", *by)
        .agg(
            max_by("comment_om", reading_order).alias("comment_om"),
            F.max(reading_order).alias("reading_order"),
        )
        .select(*by, *EXCEPTION_COLUMNS, "reading_order")
    )


def merge_exceptions(exception_rows: DataFrame) -> DataFrame:
    """Clean and deduplicate the raw rows of all exception files into a single list."""
    cleaned_rows = clean_exception_rows(
        exception_rows.withColumnRenamed("kunnr", "customer")
    )
    return get_latest_exceptions(cleaned_rows).drop("reading_order")


def with_effective_so(customers: DataFrame) -> DataFrame:
    """Add `effective_so`, the organisation for exception lookups: `so`, or `folder` if blank."""
    normalized_so = nullif(repaired("so"), lit(""))
    return with_columns_evaluated_once(
        customers, effective_so=coalesce(normalized_so, "folder")
    )


def drop_excepted_customers(
    customers: DataFrame, exceptions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the customers not on the exception list, with their `effective_so`."""
    return _join_exceptions(customers, exceptions, by, "left_anti")


def keep_excepted_customers(
    customers: DataFrame, exceptions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the customers on the exception list, with their `effective_so`."""
    return _join_exceptions(customers, exceptions, by, "left_semi")


def with_excepted_flag(
    customers: DataFrame, exceptions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `effective_so` and an `is_excepted` flag. `exceptions` must already be deduplicated."""
    exception_keys = _exception_join_keys(exceptions, by)
    flags = exception_keys.withColumn("is_excepted", lit(True))
    joined = with_effective_so(customers).join(flags, exception_keys.columns, "left")
    return joined.fillna(False, ["is_excepted"])


def with_exception_comments(
    df: DataFrame, exceptions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `comment_om` by joining on the customer and the row's own `so` (no folder fallback)."""
    comments = exceptions.withColumnRenamed("so", "written_so")
    return (
        df.withColumn("written_so", repaired("so"))
        .join(comments, ["customer", "written_so", *by], "left")
        .withColumn("comment_om", or_blank("comment_om"))
        .drop("written_so")
    )


def _join_exceptions(
    customers: DataFrame, exceptions: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    exception_keys = _exception_join_keys(exceptions, by)
    return with_effective_so(customers).join(
        exception_keys, exception_keys.columns, how
    )


def _exception_join_keys(exceptions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the join keys. An exception list without the `by` columns applies to every run."""
    run_keys = [name for name in by if name in exceptions.columns]
    return exceptions.select("customer", col("so").alias("effective_so"), *run_keys)

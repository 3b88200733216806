"""Queries that build and apply the exception list and review the findings it suppresses."""

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis import exceptions as review
from tieout.operators.exceptions import merge_exceptions, drop_excepted_customers
from tieout.operators.master import get_current_master, deduplicate_master
from tieout.plans.reconciliation import Reconciliation
from tieout.sinks.reports import save_exceptions
from tieout.sources.tables import ExtractTables, read_table
from tieout.storage.scratch import new_output_folder


def exception_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all exception files into one list and save it, overwriting the previous list."""
    merged = merge_exceptions(read_table(spark, data_dir, "exception_rows"))
    return save_exceptions(merged, output_dir or new_output_folder(spark, "exceptions"))


def exception_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in all folders that are not on the exception list."""
    tables = ExtractTables(spark, data_dir)
    records = deduplicate_master(get_current_master(tables.master_rows), values=["so"])
    filtered_df = drop_excepted_customers(
        records, merge_exceptions(tables.exception_rows)
    )
    return filtered_df.select("folder", "customer", "row_ord", "effective_so")


def excepted_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings suppressed by the exception list, with each exception's comment."""
    return review.excepted_findings(Reconciliation.read(spark, data_dir))


def exception_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each exception still suppresses a finding or can be removed."""
    return review.exception_usage(Reconciliation.read(spark, data_dir))

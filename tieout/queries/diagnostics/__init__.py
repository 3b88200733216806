"""Diagnostic queries that check a run's inputs for consistency."""

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis import diagnostics
from tieout.plans.reconciliation import Reconciliation
from tieout.sources.tables import ExtractTables


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer rows that match a partner, per folder and role."""
    tables = ExtractTables(spark, data_dir)
    return diagnostics.join_coverage(
        Reconciliation.for_one_pass(tables, ["so"]), tables.folders
    )


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 customer rows with no matching partner, per folder and role."""
    tables = ExtractTables(spark, data_dir)
    return diagnostics.unmatched_samples(Reconciliation.for_one_pass(tables, ["so"]))


def orphan_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace where checked customers with no partners appear in the link files."""
    return diagnostics.orphan_trace(Reconciliation.read(spark, data_dir))


def block_code_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag folders whose findings suggest that the order-block columns are still swapped."""
    tables = ExtractTables(spark, data_dir)
    return diagnostics.block_code_health(Reconciliation.of(tables), tables.folders)


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's row count after every stage and its maximum fan-out per customer."""
    tables = ExtractTables(spark, data_dir)
    return diagnostics.stage_funnel(Reconciliation.of(tables), tables.folders)


def check_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each folder's checked rows into bill-tos, ship-tos and self-billed accounts."""
    return diagnostics.check_value_counts(Reconciliation.read(spark, data_dir))

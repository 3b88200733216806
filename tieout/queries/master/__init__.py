"""Queries that clean the customer master and report its data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis import master_quality
from tieout.operators.master import (
    get_current_master,
    summarize_master_files,
    deduplicate_master,
)
from tieout.operators.partners import PARTNER_VALUES, build_partner_lookup
from tieout.operators.scope import EXCLUSION_FLAGS, with_scope_flags
from tieout.plans.reconciliation import RULE_VALUES, build_grouped_accounts
from tieout.sources.tables import ExtractTables, read_table


def identifier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the customer number, organisation and tax ID of each raw row for comparison."""
    return master_quality.normalize_identifiers(
        read_table(spark, data_dir, "master_rows")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, missing-marker, blank and padded values per master file and column."""
    return master_quality.missing_value_profile(
        read_table(spark, data_dir, "master_rows")
    )


def block_swap_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the master files by recency and flag those with swapped order-block columns."""
    return summarize_master_files(read_table(spark, data_dir, "master_rows"))


def master_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's latest master in the standard schema.

    Keys are normalized and swapped order-block columns are corrected.
    """
    return get_current_master(read_table(spark, data_dir, "master_rows"))


def master_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the master to one record per folder and customer."""
    return deduplicate_master(master_conform(spark, data_dir))


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each customer is in scope, with a flag for each exclusion reason."""
    records = deduplicate_master(master_conform(spark, data_dir), values=RULE_VALUES)
    return with_scope_flags(records).select(
        "folder", "customer", *EXCLUSION_FLAGS, "in_scope"
    )


def group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partner lookup table, with one record per group and customer number."""
    tables = ExtractTables(spark, data_dir)
    return build_partner_lookup(
        build_grouped_accounts(tables.master_rows, tables.groups, PARTNER_VALUES)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting duplicate rows, and what is lost by keeping the first row."""
    return master_quality.duplicate_conflicts(master_conform(spark, data_dir))


def cross_org_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer numbers whose master data differs between folders in the same group."""
    tables = ExtractTables(spark, data_dir)
    accounts = build_grouped_accounts(
        tables.master_rows, tables.groups, ["name", "tax_id", "block1"]
    )
    return master_quality.cross_org_conflicts(accounts)

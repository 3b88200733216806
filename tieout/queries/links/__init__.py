"""Queries that clean partner links and find data quality issues the verdicts do not isolate."""

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis import link_quality
from tieout.notices import announce
from tieout.operators import links
from tieout.operators.master import get_current_master, deduplicate_master
from tieout.plans.reconciliation import Reconciliation, build_grouped_links
from tieout.sources.tables import ExtractTables, read_table
from tieout.storage.scratch import materialize, materialize_concurrently


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customer-to-partner links on their normalized keys, and report dropped rows."""
    keyed_df = links.keyed_links(read_table(spark, data_dir, "partner_links"))
    distinct_df, dropped_df = links.split_counted_links(
        materialize(links.count_links(keyed_df))
    )
    announce(dropped_df, "Link lists with rows that lack a key")
    return distinct_df


def link_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the link rows read and those dropped for a missing key, per folder and role."""
    return links.link_rejects(
        links.keyed_links(read_table(spark, data_dir, "partner_links"))
    )


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links whose owner or partner has no master record, and where else the partner exists."""
    tables = ExtractTables(spark, data_dir)
    records, grouped_links = materialize_concurrently(
        deduplicate_master(get_current_master(tables.master_rows), values=[]),
        build_grouped_links(tables.link_rows, tables.groups),
    )
    return link_quality.dangling_links(records, grouped_links, tables.groups)


def role_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's full partner sets to distinguish real conflicts from join fan-out."""
    return link_quality.role_set_check(
        Reconciliation.for_one_pass(ExtractTables(spark, data_dir))
    )


def partner_tax_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links with mismatched tax IDs across all three roles, with the reason."""
    return link_quality.partner_tax_review(Reconciliation.read(spark, data_dir))


def out_of_scope_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocked, test and fake accounts that checked customers still use as partners."""
    return link_quality.out_of_scope_partners(Reconciliation.read(spark, data_dir))

"""Graph queries that traverse partner links over any number of hops."""

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis import networks
from tieout.operators.links import distinct_links, keyed_links
from tieout.plans.reconciliation import build_grouped_accounts, build_grouped_links
from tieout.sources.tables import ExtractTables, read_table


def bill_to_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's chain of bill-to parties to its terminal account."""
    tables = ExtractTables(spark, data_dir)
    accounts = build_grouped_accounts(
        tables.master_rows, tables.groups, values=["block1"]
    )
    return networks.bill_to_chain_ends(
        accounts, build_grouped_links(tables.link_rows, tables.groups)
    )


def billing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of accounts whose bill-to links form a cycle."""
    link_rows = read_table(spark, data_dir, "partner_links")
    return networks.billing_rings(distinct_links(keyed_links(link_rows)))


def customer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of linked accounts and count the tax IDs in each."""
    tables = ExtractTables(spark, data_dir)
    accounts = build_grouped_accounts(
        tables.master_rows, tables.groups, values=["tax_id"]
    )
    return networks.customer_networks(
        accounts, build_grouped_links(tables.link_rows, tables.groups)
    )

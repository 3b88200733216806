"""Approximate statistics for quickly profiling the inputs before a run."""

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis import estimates
from tieout.operators.links import keyed_links
from tieout.operators.master import get_current_master, deduplicate_master
from tieout.sources.tables import read_table


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers, tax IDs and names in each master file."""
    return estimates.profile_extracts(read_table(spark, data_dir, "master_rows"))


def approx_heavy_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: partners that account for a large share of each role's link rows."""
    return estimates.find_heavy_hitter_partners(
        keyed_links(read_table(spark, data_dir, "partner_links"))
    )


def approx_company_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of accounts per tax ID for each organisation."""
    master = get_current_master(read_table(spark, data_dir, "master_rows"))
    return estimates.company_size_quantiles(
        deduplicate_master(master, values=["tax_id"])
    )


def approx_org_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customer numbers each pair of organisations shares."""
    return estimates.estimate_org_overlap(
        get_current_master(read_table(spark, data_dir, "master_rows"))
    )

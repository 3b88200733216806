"""Queries for each stage of the partner check and its two output reports."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.links import LINK_COLUMNS
from tieout.operators.partners import (
    PARTNER_VALUES,
    enrich_links,
    build_partner_lookup,
    role_columns,
)
from tieout.operators.verdicts import CHECK_KEY, CHECK_RESULTS
from tieout.plans.reconciliation import Reconciliation, materialize_clean_extracts
from tieout.rules import MASTER_VALUES, ROLES
from tieout.sinks.reports import save_report
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import new_output_folder


def partner_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each link with its partner's name, tax ID and order blocks from the group lookup."""
    accounts, links = materialize_clean_extracts(
        ExtractTables(spark, data_dir), values=PARTNER_VALUES
    )
    partner_columns = [f"partner_{field}" for field in ("found", *PARTNER_VALUES)]
    enriched = enrich_links(links, build_partner_lookup(accounts))
    return enriched.select("group_name", *LINK_COLUMNS, *partner_columns)


def partner_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer not on the exception list to every combination of its partners."""
    reconciliation = Reconciliation.read(spark, data_dir)
    partner_columns = [column for role in ROLES for column in role_columns(role)]
    return reconciliation.attach(reconciliation.unexcepted).select(
        "group_name", "folder", "customer", *partner_columns
    )


def partner_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each checked customer and partner combination."""
    checks = Reconciliation.read(spark, data_dir).checks
    return checks.select("group_name", *CHECK_KEY, *CHECK_RESULTS)


def mismatch_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main report: customers with mismatched partners or tax IDs, and the reason."""
    report_df = Reconciliation.read(spark, data_dir, MASTER_VALUES).mismatch_report()
    return save_report(report_df, output_dir or new_output_folder(spark, "mismatch"))


def bill_to_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report matching self-billed ship-tos to bill-tos by organisation and tax ID."""
    reconciliation = Reconciliation.for_ship_tos(
        ExtractTables(spark, data_dir), MASTER_VALUES
    )
    return save_report(
        reconciliation.bill_to_report(),
        output_dir or new_output_folder(spark, "bill-to"),
    )

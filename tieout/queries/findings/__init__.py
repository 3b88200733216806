"""Queries for triaging findings and bill-to candidates, and for what-if analysis."""

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis import candidates, corrections, what_if, worklists
from tieout.plans.reconciliation import RULE_VALUES, Reconciliation
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import new_output_folder


def collapsed_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the worklist to one finding per folder, tax ID, bill-to party and verdict."""
    return worklists.collapsed_findings(Reconciliation.read(spark, data_dir))


def org_sheet_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route findings to sheets. A folder with no findings falls back to those that reference it."""
    tables = ExtractTables(spark, data_dir)
    return worklists.route_to_sheets(Reconciliation.of(tables), tables.groups)


def verdict_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the share of customers with findings by district, organisation, group and overall."""
    return worklists.verdict_scorecard(
        Reconciliation.read(spark, data_dir, [*RULE_VALUES, "sdst"])
    )


def top_problem_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top 100 bill-to parties by how many customers a fix would resolve."""
    return worklists.top_problem_partners(Reconciliation.read(spark, data_dir))


def tax_id_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tax IDs that inflate the bill-to report and those with no candidates."""
    return candidates.tax_id_hotspots(
        Reconciliation.for_ship_tos(ExtractTables(spark, data_dir))
    )


def bill_to_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose one active bill-to for each self-billed ship-to, searching its entire group."""
    return candidates.propose_bill_tos(
        Reconciliation.for_ship_tos(ExtractTables(spark, data_dir))
    )


def grouping_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts that change when an organisation is checked alone, not in its group."""
    return what_if.grouping_effect(Reconciliation.read(spark, data_dir))


def swap_repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the verdicts change when swapped order-block columns are corrected."""
    tables = ExtractTables(spark, data_dir)
    swapped = what_if.swapped_folders(tables.master_rows, tables.groups)
    return what_if.swap_repair_effect(Reconciliation.of(tables), swapped)


def link_correction_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the link additions and removals that resolve findings, plus cases for manual review."""
    plan = corrections.plan_corrections(Reconciliation.read(spark, data_dir))
    return corrections.save_corrections(
        plan, output_dir or new_output_folder(spark, "plan")
    )

"""Worklists that deduplicate, route, rank and summarize findings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    lit,
    row_number,
    struct,
    when,
)

from tieout.functions.text import code, or_blank, stripped
from tieout.groups import OrgGroups
from tieout.operators.skew import SkewedSide, join_summary
from tieout.operators.verdicts import (
    CHECK_KEY,
    FINDING_LABELS,
    combinations,
    is_finding,
)
from tieout.plans.reconciliation import Reconciliation
from tieout.storage.scratch import materialize

TOP_PARTNER_COUNT = 100


def collapsed_findings(reconciliation: Reconciliation) -> DataFrame:
    """Deduplicate findings by folder, tax ID, bill-to party and verdict, with a count for each."""
    return (
        reconciliation.tally(reconciliation.customers, smallest=True)
        .filter(is_finding("verdict"))
        .groupBy("bp", stripped("tax_id").alias("tax_id"), "folder", "verdict")
        .agg(
            F.min(struct("so", "customer", "py", "zy")).alias("example"),
            combinations().alias("findings"),
        )
        .select("folder", "tax_id", "bp", "verdict", "example.*", "findings")
    )


def route_to_sheets(reconciliation: Reconciliation, groups: OrgGroups) -> DataFrame:
    """Route each finding to the folder whose sheet should list it.

    As a fallback, a folder with no findings of its own also lists findings from other folders in
    its group whose rows name it as their organisation. The saved reports have no such fallback:
    they route by folder only.
    """
    required_cols = ["group_name", "effective_so", *CHECK_KEY, "verdict"]
    findings = materialize(reconciliation.findings.select(required_cols))
    empty_sheets = (
        groups.table(findings.sparkSession)
        .join(findings.select("folder").distinct(), "folder", "left_anti")
        .select("group_name", col("folder").alias("effective_so"))
    )
    fallback_findings = join_summary(
        SkewedSide(findings, ["customer"]), empty_sheets, empty_sheets.columns
    )

    def assign_sheet(df: DataFrame, sheet_col: str, by_fallback: bool) -> DataFrame:
        fallback_flag = lit(by_fallback).alias("by_fallback")
        return df.select(
            col(sheet_col).alias("sheet_folder"), *CHECK_KEY, "verdict", fallback_flag
        )

    return assign_sheet(findings, "folder", False).unionByName(
        assign_sheet(fallback_findings, "effective_so", True)
    )


def verdict_scorecard(reconciliation: Reconciliation) -> DataFrame:
    """Roll up the share of customers with findings by district, folder, group and grand total.

    The accounts must include the `sdst` column.
    """
    levels = ["group_name", "folder", "sdst"]
    summary_level = (
        when(grouping("group_name") == 1, "total")
        .when(grouping("folder") == 1, "group")
        .when(grouping("sdst") == 1, "folder")
        .otherwise("district")
    )
    district_counts = (
        reconciliation.tallied.groupBy(
            "customer", "folder", "group_name", code("sdst").alias("sdst")
        )
        .agg(*_finding_counts())
        .groupBy(levels)
        .agg(
            count("*").alias("customers"),
            count_if(col("findings") > 0).alias("flagged_customers"),
            *_sum_columns("findings", *FINDING_LABELS),
        )
    )
    metric_cols = ["customers", "flagged_customers", "findings"]
    return (
        district_counts.rollup(levels)
        .agg(
            summary_level.alias("summary_level"),
            *_sum_columns(*metric_cols, *FINDING_LABELS),
        )
        .select(
            "summary_level",
            *(or_blank(level).alias(level) for level in levels),
            *metric_cols,
            (col("flagged_customers") / col("customers")).alias("flagged_share"),
            _top_verdict(),
        )
    )


def top_problem_partners(
    reconciliation: Reconciliation, top_n: int = TOP_PARTNER_COUNT
) -> DataFrame:
    """Return each group's top bill-to parties, ranked by number of customers with findings."""
    partner_cols = ["bp", "group_name", "bp_found", "bp_name"]
    rank_window = Window.partitionBy("group_name").orderBy(
        desc("customers"), desc("findings"), "bp"
    )
    return (
        reconciliation.tallied.filter(is_finding("verdict") & (col("bp") != ""))
        .groupBy("customer", "folder", *partner_cols)
        .agg(*_finding_counts())
        .groupBy(partner_cols)
        .agg(count("*").alias("customers"), *_sum_columns("findings", *FINDING_LABELS))
        .select(
            "group_name",
            row_number().over(rank_window).alias("rank_no"),
            "bp",
            col("bp_found").alias("partner_found"),
            "bp_name",
            "customers",
            "findings",
            _top_verdict(),
        )
        .filter(col("rank_no") <= top_n)
    )


def _finding_counts() -> list[Column]:
    """Build aggregates for tallied rows: total `findings` and one count named for each verdict."""
    verdict_counts = [
        combinations(col("verdict") == verdict).alias(verdict)
        for verdict in FINDING_LABELS
    ]
    return [combinations(is_finding("verdict")).alias("findings"), *verdict_counts]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _top_verdict() -> Column:
    """Return the most frequent verdict in `_finding_counts`, or blank if there are no findings.

    Ties are broken alphabetically.
    """
    max_count = greatest(*FINDING_LABELS)
    top_verdict = when(max_count == 0, "")
    for verdict in sorted(FINDING_LABELS):
        top_verdict = top_verdict.when(col(verdict) == max_count, verdict)
    return top_verdict.alias("top_verdict")

"""What-if analyses of verdicts: a different grouping, no swap repair, or older master data."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tieout.groups import OrgGroups
from tieout.operators.master import (
    conform_files,
    summarize_master_files,
    deduplicate_master,
)
from tieout.operators.partners import with_partner_values
from tieout.operators.skew import SkewedSide, salted_join
from tieout.operators.verdicts import CHECK_KEY, CLEAN, combinations, with_verdicts
from tieout.plans.reconciliation import RULE_VALUES, Reconciliation
from tieout.storage.scratch import materialize


def grouping_effect(reconciliation: Reconciliation) -> DataFrame:
    """Return the checked rows whose verdict changes when their folder is reconciled on its own.

    Only rows whose bill-to party was looked up in another folder can change, so only those rows
    are re-evaluated, against their own folder's master.
    """
    cross_folder_rows = reconciliation.checks.filter(
        col("bp_folder") != col("folder")
    ).select(
        *CHECK_KEY,
        "tax_id",
        "block1",
        col("verdict").alias("verdict_grouped"),
        col("bp_folder").alias("lookup_folder"),
    )
    skewed_side = SkewedSide(materialize(cross_folder_rows), ["customer", "py", "zy"])
    ungrouped = with_verdicts(
        with_partner_values(skewed_side, "bp", reconciliation.accounts, ["folder"])
    )
    return ungrouped.filter(col("verdict") != col("verdict_grouped")).select(
        *CHECK_KEY,
        "verdict_grouped",
        col("verdict").alias("verdict_alone"),
        "lookup_folder",
    )


def swapped_folders(master_rows: DataFrame, groups: OrgGroups) -> DataFrame:
    """Return each grouped `folder` whose latest master file has swapped block columns."""
    files = summarize_master_files(groups.restrict(master_rows))
    return materialize(
        files.filter((col("recency") == 1) & col("swapped")).select("folder")
    )


def swap_repair_effect(
    reconciliation: Reconciliation, swapped_folders: DataFrame
) -> DataFrame:
    """Count rows per folder by their verdict before and after repairing swapped block columns."""

    def undo_swap_repair(df: DataFrame, prefix: str) -> DataFrame:
        folder_col, block1_col, block2_col = (
            f"{prefix}{name}" for name in ("folder", "block1", "block2")
        )
        flags = swapped_folders.select(
            col("folder").alias(folder_col), lit(True).alias("swapped")
        )
        # Null join keys are not salted, so fill them. An unmatched partner is blank in any folder.
        filled = df.withColumn(folder_col, coalesce(folder_col, "folder"))
        flagged = salted_join(
            [SkewedSide(filled, ["customer", "bp"]), flags], [folder_col], "left"
        )
        original_block1 = when(col("swapped"), col(block2_col)).otherwise(
            col(block1_col)
        )
        return flagged.withColumn(block1_col, original_block1).drop("swapped")

    repaired = reconciliation.tallied.withColumnRenamed("verdict", "verdict_repaired")
    unrepaired = undo_swap_repair(undo_swap_repair(repaired, ""), "bp_")
    return (
        with_verdicts(unrepaired)
        .groupBy(
            "folder", col("verdict").alias("verdict_unrepaired"), "verdict_repaired"
        )
        .agg(combinations().alias("checked_rows"))
    )


def previous_accounts(master_rows: DataFrame, groups: OrgGroups) -> DataFrame:
    """Return the grouped accounts from each folder's second-latest master file, or its only one."""
    master_rows = groups.restrict(master_rows)
    latest_two_files = summarize_master_files(master_rows).filter(col("recency") <= 2)
    is_older = col("recency") == F.max("recency").over(Window.partitionBy("folder"))
    master = conform_files(
        master_rows, latest_two_files.withColumn("older", is_older).filter("older")
    )
    return groups.assign(deduplicate_master(master, values=RULE_VALUES))


def findings_delta(
    reconciliation: Reconciliation, baseline_accounts: DataFrame
) -> DataFrame:
    """Classify findings as new, resolved, changed or still open relative to earlier master data."""

    def select_verdicts(version: Reconciliation, verdict_col: str) -> DataFrame:
        return version.checks.select(*CHECK_KEY, col("verdict").alias(verdict_col))

    baseline = select_verdicts(
        replace(reconciliation, accounts=baseline_accounts), "verdict_before"
    )
    current = select_verdicts(reconciliation, "verdict_now")
    had_finding = coalesce("verdict_before", lit(CLEAN)) != CLEAN
    has_finding = coalesce("verdict_now", lit(CLEAN)) != CLEAN
    delta = (
        when(~had_finding, "new")
        .when(~has_finding, "resolved")
        .when(col("verdict_before") == col("verdict_now"), "open")
        .otherwise("changed")
    )
    return (
        baseline.join(current, ["customer", "folder", "bp", "py", "zy"], "full")
        .filter(had_finding | has_finding)
        .select(*CHECK_KEY, "verdict_before", "verdict_now", delta.alias("delta"))
    )

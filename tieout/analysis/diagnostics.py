"""Diagnostic metrics for validating a run before its findings are reviewed.

`folders` lists the folders to report on, including the reconciliation's `by` columns, so that empty
folders get zero counts. Partner combinations are counted by multiplying link counts or summing
`tally` weights, without materializing the combinations.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tieout.functions.blocks import has_bill_to_code
from tieout.functions.literals import string_array_literal
from tieout.functions.text import true_or_false
from tieout.operators.links import count_per_role
from tieout.operators.numbering import number_rows
from tieout.operators.partners import PARTNER_KEYS
from tieout.operators.reports import (
    count_rows_per_folder,
    with_counts,
    with_sheet_labels,
)
from tieout.operators.scope import with_scope_flags
from tieout.operators.skew import SkewedSide, join_summary
from tieout.operators.verdicts import (
    FINDING_LABELS,
    SHIP_TO_LINKED_TO_SHIP_TO,
    combinations,
    is_finding,
)
from tieout.plans.reconciliation import Reconciliation
from tieout.rules import BILL_TO, ROLES

UNMATCHED_SAMPLE_SIZE = 15
MAX_LOGGED_ORPHANS = 20
SHIP_TO_ALERT_THRESHOLD = 1000


def run_summary(check: Reconciliation, folders: DataFrame, run_date: date) -> DataFrame:
    """Return each folder's `has_master` flag and the row count and sheet label of both reports."""
    counts = with_counts(
        folders,
        count_rows_per_folder(check.accounts, "has_master", check.by),
        check.findings_per_folder(),
        check.candidates_per_folder(),
        by=check.by,
    )
    return with_sheet_labels(
        counts.withColumn("has_master", col("has_master") > 0), run_date
    )


def join_coverage(check: Reconciliation, folders: DataFrame) -> DataFrame:
    """Count total and matched rows per folder and role after joining that role's links.

    Few matches despite many `link_rows` mean that the link file belongs to another master.
    """
    keys = [*check.folder_key, "link_role"]
    partner_count = col("partners")
    # Links whose owner is unknown or on the exception list only count toward `link_rows`.
    rows_before_join = when(col("row_ord").isNotNull(), col("earlier_rows"))
    coverage = (
        _role_join_counts(check, "full")
        .groupBy(keys)
        .agg(
            F.sum(rows_before_join * _at_least_one(partner_count)).alias("total_rows"),
            F.sum(rows_before_join * partner_count).alias("matched_rows"),
            F.sum(partner_count).alias("link_rows"),
        )
    )
    folder_roles = folders.select(
        *check.folder_key, explode(string_array_literal(ROLES)).alias("link_role")
    )
    return folder_roles.join(coverage, keys, "left").fillna(0)


def unmatched_samples(
    check: Reconciliation, size: int = UNMATCHED_SAMPLE_SIZE
) -> DataFrame:
    """Return the first `size` rows per folder and role that `join_coverage` counts as unmatched."""
    keys = [*check.folder_key, "link_role"]
    sample_no = row_number().over(Window.partitionBy(keys).orderBy("row_ord"))
    copy_index = explode(sequence(lit(1), least("earlier_rows", lit(size))))
    # Spark applies the window group limit within each task, before the shuffle.
    return (
        _role_join_counts(check, "left")
        .filter(col("partners") == 0)
        .withColumn("sample_no", sample_no)
        .filter(col("sample_no") <= size)
        .withColumn("copy", copy_index)
        .select(*keys, sample_no.alias("sample_no"), "customer")
        .filter(col("sample_no") <= size)
    )


def orphan_trace(
    check: Reconciliation, max_logged: int = MAX_LOGGED_ORPHANS
) -> DataFrame:
    """Count how often each orphan customer appears in each role's links.

    An orphan is a checked customer that owns no links. If it appears as a partner, the link file's
    columns may be swapped. The counts are null for a role that has no links in the folder.
    """
    folder_key = check.folder_key
    account_key = check.account_key
    unlinked = check.customers.join(check.link_counts, account_key, "left_anti")
    orphans = number_rows(
        unlinked.select(*account_key, "row_ord"), folder_key, ["row_ord"], "orphan_no"
    )
    as_partner_counts = check.links.groupBy(
        col("partner").alias("customer"), *folder_key
    ).agg(*count_per_role("as_partner"))
    role_link_counts = check.links.groupBy(folder_key).agg(*count_per_role("links"))
    totals = count_rows_per_folder(orphans, "folder_orphans", check.by).join(
        role_link_counts, folder_key, "left"
    )

    def build_role_counts(role: str) -> Column:
        prefix = role.lower()
        zero = lit(0).cast("bigint")
        has_links = col(f"{prefix}_links") > 0
        return struct(
            lit(role).alias("link_role"),
            when(has_links, zero).alias("as_owner"),
            when(has_links, coalesce(f"{prefix}_as_partner", zero)).alias("as_partner"),
        )

    return (
        join_summary(SkewedSide(orphans, ["customer"]), totals, folder_key)
        .join(as_partner_counts, account_key, "left")
        .select(
            *folder_key,
            "customer",
            inline(array(*map(build_role_counts, ROLES))),
            "orphan_no",
            "folder_orphans",
            (col("orphan_no") <= max_logged).alias("in_log"),
        )
    )


def block_code_health(
    check: Reconciliation,
    folders: DataFrame,
    alert_above: int = SHIP_TO_ALERT_THRESHOLD,
) -> DataFrame:
    """Return bill-to code counts per folder, with an `alert` flag for excessive ship-to findings.

    If the block columns are swapped, almost no partner is classified as a bill-to and nearly every
    ship-to is reported.
    """
    checked_counts = check.tallied.groupBy(check.folder_key).agg(
        combinations(col("bp_type") == BILL_TO).alias("m_bp_rows"),
        combinations(is_finding("verdict")).alias("findings"),
        combinations(col("verdict") == SHIP_TO_LINKED_TO_SHIP_TO).alias(
            "ship_to_findings"
        ),
    )
    return with_counts(
        folders.select(check.folder_key),
        count_rows_per_folder(
            check.accounts.filter(has_bill_to_code("block1")), "m_customers", check.by
        ),
        checked_counts,
        check.candidates_per_folder(),
        by=check.by,
    ).withColumn("alert", col("ship_to_findings") > alert_above)


def folders_over_alert_threshold(
    mismatch_lines: DataFrame,
    by: Sequence[str] = (),
    alert_above: int = SHIP_TO_ALERT_THRESHOLD,
) -> DataFrame:
    """Return the folders that `block_code_health` would flag, using a finished mismatch report."""
    is_ship_to_finding = (
        col("verdict_label") == FINDING_LABELS[SHIP_TO_LINKED_TO_SHIP_TO]
    )
    counts = count_rows_per_folder(
        mismatch_lines.filter(is_ship_to_finding), "ship_to_findings", by
    )
    return counts.filter(col("ship_to_findings") > alert_above)


def stage_funnel(check: Reconciliation, folders: DataFrame) -> DataFrame:
    """Return each folder's row count after every stage and its maximum fan-out per customer."""
    master_counts = check.accounts.groupBy(check.folder_key).agg(
        F.sum("source_rows").alias("raw_rows"), count("*").alias("after_dedup")
    )
    in_scope = col("in_scope")
    stage_counts = (
        check.tally(with_scope_flags(check.unexcepted, check.rules))
        .groupBy(check.account_key)
        .agg(
            combinations().alias("attached"),
            combinations(in_scope).alias("checked"),
            combinations(in_scope & is_finding("verdict")).alias("findings"),
        )
        .groupBy(check.folder_key)
        .agg(
            count("*").alias("after_exceptions"),
            F.sum("attached").alias("after_joins"),
            F.sum("checked").alias("after_scope"),
            F.sum("findings").alias("findings"),
            F.max("checked").alias("worst_fan_out"),
        )
    )
    return with_counts(
        folders.select(check.folder_key), master_counts, stage_counts, by=check.by
    )


def check_value_counts(check: Reconciliation) -> DataFrame:
    """Count each folder's checked rows by account type and by self-billed flag."""
    check_columns = ["cust_type", "bp_type", "self_billed"]
    return (
        check.tallied.groupBy(*check.folder_key, *check_columns)
        .agg(combinations().alias("count"))
        .withColumn("self_billed", true_or_false("self_billed"))
        .unpivot(
            [*check.folder_key, "count"], check_columns, "check_name", "check_value"
        )
        .groupBy(*check.folder_key, "check_name", "check_value")
        .agg(F.sum("count").alias("checked_rows"))
    )


def _role_join_counts(check: Reconciliation, how: str) -> DataFrame:
    """Return the partner count and pre-join row count for each non-excepted account and role."""
    role_structs = []
    cumulative_rows = lit(1).cast("bigint")
    for role, prefix in zip(ROLES, PARTNER_KEYS):
        partner_count = coalesce(f"{prefix}_count", lit(0))
        role_structs.append(
            struct(
                lit(role).alias("link_role"),
                cumulative_rows.alias("earlier_rows"),
                partner_count.alias("partners"),
            )
        )
        cumulative_rows = cumulative_rows * _at_least_one(partner_count)
    joined = check.unexcepted.join(check.link_counts, check.account_key, how)
    return joined.select(*check.account_key, "row_ord", inline(array(*role_structs)))


def _at_least_one(partner_count: Column) -> Column:
    return greatest(partner_count, lit(1))

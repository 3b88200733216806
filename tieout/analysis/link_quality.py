"""Data quality checks for link issues that the verdicts miss or do not report separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tieout.functions.identifiers import as_key, repaired
from tieout.functions.text import stripped
from tieout.groups import OrgGroups
from tieout.operators.computed import with_columns_evaluated_once
from tieout.operators.links import LINK_COLUMNS, count_per_role
from tieout.operators.partners import PARTNER_KEYS, build_partner_lookup
from tieout.operators.scope import EXCLUSION_FLAGS, with_scope_flags
from tieout.operators.skew import SkewedSide, salted_join
from tieout.plans.reconciliation import Reconciliation
from tieout.rules import ROLES

CUSTOMER_KEY = ["customer", "folder"]


def dangling_links(
    records: DataFrame, links: DataFrame, groups: OrgGroups
) -> DataFrame:
    """Return links whose owner is missing from the folder's master or partner from the group's.

    `records` holds the deduplicated master records of all folders, including ungrouped ones, so
    that a missing partner can be located elsewhere. `links` covers only the grouped folders.
    """
    # A customer number has at most one record per folder, so the group count bounds each set.
    partner_locations = (
        groups.annotate(records.select("folder", col("customer").alias("partner")))
        .groupBy("partner")
        .agg(
            collect_set("group_name").alias("known_in"),
            F.min("folder").alias("first_folder"),
        )
    )
    owners = records.select(*CUSTOMER_KEY, lit(True).alias("owner_found"))
    with_partners = salted_join(
        [SkewedSide(links, ["customer"]), partner_locations], ["partner"], "left"
    )
    joined = salted_join(
        [SkewedSide(with_partners, ["partner"], links), owners], CUSTOMER_KEY, "left"
    )

    partner_missing = ~coalesce(
        array_contains("known_in", col("group_name")), lit(False)
    )
    return joined.select(
        *LINK_COLUMNS,
        col("owner_found").isNull().alias("owner_missing"),
        partner_missing.alias("partner_missing"),
        when(partner_missing, col("first_folder")).alias("partner_elsewhere"),
    ).filter(col("owner_missing") | col("partner_missing"))


def role_set_check(check: Reconciliation) -> DataFrame:
    """Compare each checked customer's partner sets across the three roles.

    A customer with the same two partners in every role is consistent, even though six of its eight
    partner combinations are mismatches.
    """
    count_columns = [f"{prefix}_count" for prefix in PARTNER_KEYS]
    set_sizes = (
        check.links.groupBy(*CUSTOMER_KEY, "partner")
        .agg(*count_per_role("count"), count("*").alias("roles"))
        .groupBy(CUSTOMER_KEY)
        .agg(
            *(F.sum(column).alias(column) for column in count_columns),
            count_if(col("roles") == len(ROLES)).alias("common"),
        )
    )
    max_size = greatest(*count_columns)
    intersection_size = col("common")
    set_state = (
        when(max_size == 0, "no_links")
        .when(least(*count_columns) == 0, "role_missing")
        .when(max_size > intersection_size, "different")
        .when(intersection_size == 1, "same_single")
        .otherwise("same_multiple")
    )
    bp_rows, py_rows, zy_rows = (greatest(column, lit(1)) for column in count_columns)
    checked_rows = bp_rows * py_rows * zy_rows
    matching_rows = when(max_size == 0, 1).otherwise(intersection_size)
    return (
        check.customers.select(CUSTOMER_KEY)
        .join(set_sizes, CUSTOMER_KEY, "left")
        .fillna(0)
        .select(
            "folder",
            "customer",
            *count_columns,
            set_state.alias("set_state"),
            checked_rows.alias("checked_rows"),
            (checked_rows - matching_rows).alias("disagreeing_rows"),
        )
    )


def partner_tax_review(check: Reconciliation) -> DataFrame:
    """Return checked customers' links in any role with mismatched tax IDs, and the `cause`."""

    def with_normalized_forms(df: DataFrame, tax_column: str) -> DataFrame:
        normalized_columns = {
            f"{tax_column}_repaired": repaired(tax_column),
            f"{tax_column}_key": as_key(tax_column),
        }
        return with_columns_evaluated_once(df, **normalized_columns)

    customers = check.customers.select(
        *CUSTOMER_KEY, stripped("tax_id").alias("tax_id")
    )
    links = SkewedSide(check.enriched_links, ["partner"], check.links)
    mismatches = salted_join(
        [links, with_normalized_forms(customers, "tax_id")], CUSTOMER_KEY
    ).filter(col("tax_id") != col("partner_tax_id"))
    customer_tax_id = col("tax_id_repaired")
    partner_tax_id = col("partner_tax_id_repaired")
    cause = (
        when(~col("partner_found"), "partner_unknown")
        .when(customer_tax_id == partner_tax_id, "spelling")
        .when((customer_tax_id == "") | (partner_tax_id == ""), "one_blank")
        .when(col("tax_id_key") == col("partner_tax_id_key"), "leading_zeros")
        .otherwise("different")
    )
    return with_normalized_forms(mismatches, "partner_tax_id").select(
        *LINK_COLUMNS, "tax_id", "partner_tax_id", cause.alias("cause")
    )


def out_of_scope_partners(check: Reconciliation) -> DataFrame:
    """Return the blocked, test and fake accounts that are still partners of checked customers."""
    join_keys = ["partner", "group_name"]
    flagged_accounts = with_scope_flags(check.accounts, check.rules)
    excluded_partners = (
        build_partner_lookup(flagged_accounts, values=[*EXCLUSION_FLAGS, "in_scope"])
        .filter(~col("in_scope"))
        .select(col("customer").alias("partner"), "group_name", *EXCLUSION_FLAGS)
    )
    links_to_excluded = salted_join(
        [SkewedSide(check.links, ["customer"]), excluded_partners], join_keys
    )
    checked_links = salted_join(
        [
            SkewedSide(links_to_excluded, ["partner"], check.links),
            check.customers.select(CUSTOMER_KEY),
        ],
        CUSTOMER_KEY,
    )
    return checked_links.groupBy("group_name", "partner", *EXCLUSION_FLAGS).agg(
        *count_per_role("links"), count_distinct(*CUSTOMER_KEY).alias("customers")
    )

"""Bill-to report analyses: the tax IDs that inflate it, and the best candidate per ship-to."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    row_number,
    struct,
    transform,
    try_divide,
    when,
)

from tieout.operators.bill_to import ACTIVE, with_normalized_tax_id
from tieout.operators.skew import SkewedSide, salted_join, join_summary
from tieout.plans.reconciliation import Reconciliation
from tieout.storage.scratch import materialize


def tax_id_hotspots(check: Reconciliation) -> DataFrame:
    """Return the bill-to report row count and share per folder and self-billed ship-to tax ID."""
    counts = materialize(check.tax_id_counts)
    totals = counts.groupBy("folder").agg(F.sum("report_rows").alias("folder_rows"))
    share = coalesce(try_divide("report_rows", "folder_rows"), lit(0.0))
    return (
        join_summary(SkewedSide(counts, ["tax_repaired"]), totals, ["folder"])
        .withColumn("report_share", share)
        .drop("folder_rows")
    )


def propose_bill_tos(check: Reconciliation) -> DataFrame:
    """Propose one active bill-to with the same tax ID and group for each self-billed ship-to.

    Candidates in the ship-to's own folder rank first, then by folder order and customer number. The
    ship-to's own number is excluded even if it is a bill-to in another folder. The best candidate
    is always among each folder's two lowest numbers, so only those are joined to the ship-tos.
    """
    company_key = ["tax_repaired", "group_name"]
    candidates = check.pool.filter(
        (col("status") == ACTIVE)
        & (col("customer") != "")
        & (col("tax_repaired") != "")
    )
    rank_window = Window.partitionBy(*company_key, "folder").orderBy("customer")
    top_candidates = (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .groupBy(company_key)
        .agg(collect_list(struct("group_pos", "customer", "folder")).alias("shortlist"))
        .join(
            candidates.groupBy(company_key).agg(count("*").alias("accounts")),
            company_key,
        )
    )
    self_match_counts = candidates.groupBy("customer", *company_key).agg(
        count("*").alias("own_accounts")
    )

    def build_sort_key(candidate: Column) -> Column:
        in_other_folder = candidate["folder"] != col("folder")
        sort_key = struct(in_other_folder.alias("elsewhere"), candidate.alias("option"))
        return when(candidate["customer"] != col("customer"), sort_key)

    best_candidate = array_min(transform("shortlist", build_sort_key))["option"]
    normalized_ship_tos = with_normalized_tax_id(check.ship_tos)
    ship_tos = materialize(
        normalized_ship_tos.select("customer", "folder", *company_key)
    )
    return (
        salted_join(
            [SkewedSide(ship_tos, ["customer"]), top_candidates], company_key, "left"
        )
        .join(self_match_counts, ["customer", *company_key], "left")
        .fillna(0, ["accounts", "own_accounts"])
        .select(
            "group_name",
            "folder",
            "customer",
            (col("accounts") - col("own_accounts")).alias("options"),
            best_candidate["customer"].alias("proposed_bp"),
            best_candidate["folder"].alias("proposed_folder"),
        )
    )

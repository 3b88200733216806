"""Plan the link changes that resolve findings when the correction is unambiguous."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, some, when

from tieout.functions.literals import string_array_literal
from tieout.operators.links import LINK_COLUMNS
from tieout.operators.skew import SkewedSide, salted_join
from tieout.operators.verdicts import is_finding, with_verdicts
from tieout.plans.reconciliation import Reconciliation
from tieout.rules import ROLES
from tieout.session import run_concurrently
from tieout.storage.commits import CommitLog
from tieout.storage.scratch import materialize, write_table

CUSTOMER_KEY = ["customer", "folder", "group_name"]
PLAN_COLUMNS = [
    "group_name",
    "folder",
    "customer",
    "link_role",
    "partner",
    "plan_action",
]


def plan_corrections(check: Reconciliation) -> DataFrame:
    """Return the links to `add` and `remove` for each customer with a finding.

    A BP partner is valid (`sound`) if the customer would have no findings with only that partner in
    every role. If exactly one is valid, the plan makes it the only partner. Otherwise an analyst
    must decide, and the customer gets one row with the reason and a blank role and partner.
    """
    bp_in_all_roles = check.tallied.withColumns(
        {"has_finding": is_finding("verdict"), "py": col("bp"), "zy": col("bp")}
    )
    valid_partner = when(~is_finding("verdict") & (col("bp") != ""), col("bp"))
    flagged = materialize(
        with_verdicts(bp_in_all_roles)
        .groupBy(CUSTOMER_KEY)
        .agg(
            some("has_finding").alias("has_finding"),
            F.min(valid_partner).alias("sound"),
            (F.min(valid_partner) == F.max(valid_partner)).alias("is_decided"),
        )
        .filter("has_finding")
    )
    decided = flagged.filter("is_decided").select(*CUSTOMER_KEY, "sound")
    existing_links = salted_join(
        [SkewedSide(check.links, ["partner"]), decided], CUSTOMER_KEY
    )
    exploded_roles = explode(string_array_literal(ROLES)).alias("link_role")
    target_links = decided.select(
        *CUSTOMER_KEY, exploded_roles, col("sound").alias("partner")
    )
    is_valid = col("partner") == col("sound")
    missing_links = target_links.join(
        existing_links.filter(is_valid), list(LINK_COLUMNS), "left_anti"
    )

    undecided_reason = when(col("sound").isNull(), "no_sound_partner").otherwise(
        "several_sound_partners"
    )
    undecided = flagged.filter(~col("is_decided").eqNullSafe(True)).withColumns(
        {"link_role": lit(""), "partner": lit(""), "plan_action": undecided_reason}
    )
    return (
        undecided.select(PLAN_COLUMNS)
        .union(
            existing_links.filter(~is_valid).select(*PLAN_COLUMNS[:-1], lit("remove"))
        )
        .union(missing_links.select(*PLAN_COLUMNS[:-1], lit("add")))
    )


def save_corrections(plan: DataFrame, output_dir: str) -> DataFrame:
    """Write `changes`, partitioned by folder and role, and `undecided`, and return their union."""
    spark, plan = plan.sparkSession, materialize(plan)
    is_change = col("link_role") != ""
    with CommitLog(spark, f"{output_dir}/corrections").write() as path:
        changes = plan.filter(is_change).hint("rebalance", "folder", "link_role")
        undecided, _ = run_concurrently(
            spark,
            partial(write_table, plan.filter(~is_change), f"{path}/undecided"),
            partial(
                changes.write.partitionBy("folder", "link_role").parquet,
                f"{path}/changes",
            ),
        )
    saved_changes = (
        spark.read.schema(plan.schema).parquet(f"{path}/changes").fillna("", ["folder"])
    )
    return undecided.unionByName(saved_changes)

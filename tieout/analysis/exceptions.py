"""Audit the exception list for suppressed findings and obsolete entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from tieout.operators.exceptions import keep_excepted_customers, with_exception_comments
from tieout.operators.scope import filter_in_scope, with_scope_flags
from tieout.operators.verdicts import CHECK_KEY, combinations, is_finding
from tieout.plans.reconciliation import Reconciliation
from tieout.storage.scratch import materialize


def excepted_findings(check: Reconciliation) -> DataFrame:
    """Return the findings suppressed by the exception list, each with its exception's comment."""
    excepted = filter_in_scope(
        keep_excepted_customers(check.accounts, check.exceptions), check.rules
    )
    with_comments = materialize(with_exception_comments(excepted, check.exceptions))
    return (
        check.with_links_of(with_comments)
        .check(with_comments)
        .filter(is_finding("verdict"))
        .select("group_name", *CHECK_KEY, "verdict", "comment_om")
    )


def exception_usage(check: Reconciliation) -> DataFrame:
    """Count each exception's matched accounts and suppressed findings, and classify its usage."""
    excepted = materialize(
        with_scope_flags(
            keep_excepted_customers(check.accounts, check.exceptions), check.rules
        )
    )
    usage_stats = (
        check.with_links_of(excepted)
        .tally(excepted)
        .groupBy("customer", "folder", "effective_so", "in_scope")
        .agg(combinations(col("in_scope") & is_finding("verdict")).alias("findings"))
        .groupBy("customer", col("effective_so").alias("so"))
        .agg(
            count("*").alias("matched_customers"),
            bool_or("in_scope").alias("any_in_scope"),
            F.sum("findings").alias("hidden_findings"),
        )
    )
    count_columns = ["matched_customers", "hidden_findings"]
    usage_state = (
        when(col("matched_customers") == 0, "unknown_customer")
        .when(~col("any_in_scope"), "out_of_scope")
        .when(col("hidden_findings") == 0, "not_needed")
        .otherwise("needed")
    )
    return (
        check.exceptions.join(usage_stats, ["customer", "so"], "left")
        .fillna(0, count_columns)
        .select("so", "customer", *count_columns, usage_state.alias("usage_state"))
    )

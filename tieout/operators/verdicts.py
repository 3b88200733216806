"""Consistency rules that assign a verdict to each customer and partner combination."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tieout.functions.blocks import account_type
from tieout.functions.literals import typed_literal
from tieout.functions.text import column_function, stripped
from tieout.operators.computed import with_columns_evaluated_once
from tieout.rules import BILL_TO, SHIP_TO

CLEAN = "clean"
ROLE_MISMATCH = "role_mismatch"
ROLE_AND_TAX_MISMATCH = "role_and_tax_mismatch"
TAX_MISMATCH = "tax_mismatch"
BP_DELETED = "bp_deleted"
BILL_TO_LINKED_ELSEWHERE = "bill_to_linked_elsewhere"
SHIP_TO_LINKED_TO_SHIP_TO = "ship_to_linked_to_ship_to"

# Maps each finding to the label shown to analysts in the report.
FINDING_LABELS = {
    ROLE_MISMATCH: "Несоответствие BP-PY-ZY",
    ROLE_AND_TAX_MISMATCH: "Несоответствие BP-PY-ZY; несоответствие ИНН Cust и BP",
    TAX_MISMATCH: "Несоответствие ИНН Cust и BP",
    BP_DELETED: "BP помечен на удаление",
    BILL_TO_LINKED_ELSEWHERE: "Bill-to прикреплён к другому Bill-to",
    SHIP_TO_LINKED_TO_SHIP_TO: "Ship-to прикреплён к BP без OB M",
}

# The key columns of a checked row, and the result columns added by `with_verdicts`.
CHECK_KEY = ("folder", "customer", "bp", "py", "zy")
CHECK_RESULTS = (
    "cust_type",
    "bp_type",
    "roles_agree",
    "tax_agrees",
    "self_billed",
    "verdict",
)


def with_verdicts(with_partners_df: DataFrame) -> DataFrame:
    """Add or replace the `CHECK_RESULTS` columns on the output of `attach_partners`.

    Blank values compare equal, so a customer with no links passes the role check. It is flagged by
    the tax ID check instead or, failing that, because its bill-to party has no name.
    """
    return with_columns_evaluated_once(
        with_partners_df, **_check_expressions()
    ).withColumn("verdict", _verdict_expression())


@cache
def _check_expressions() -> dict[str, Column]:
    bp = col("bp")
    return {
        "cust_type": account_type("block1"),
        "bp_type": account_type("bp_block1"),
        "roles_agree": (bp == col("py")) & (bp == col("zy")),
        "tax_agrees": stripped("tax_id") == col("bp_tax_id"),
        "self_billed": col("customer") == bp,
    }


@cache
def _verdict_expression() -> Column:
    roles_differ = ~col("roles_agree")
    tax_ids_match = col("tax_agrees")
    return (
        when(roles_differ & tax_ids_match, ROLE_MISMATCH)
        .when(roles_differ, ROLE_AND_TAX_MISMATCH)
        .when(~tax_ids_match, TAX_MISMATCH)
        .when(col("bp_name") == "", BP_DELETED)
        .when(col("self_billed"), CLEAN)
        .when(col("cust_type") == BILL_TO, BILL_TO_LINKED_ELSEWHERE)
        .when(col("bp_type") == SHIP_TO, SHIP_TO_LINKED_TO_SHIP_TO)
        .otherwise(CLEAN)
    )


@column_function
def is_finding(verdict: Column) -> Column:
    """Return whether the verdict requires a correction."""
    return verdict != CLEAN


def combinations(condition: Column | None = None) -> Column:
    """Return an aggregate that sums the `combinations` weights of rows matching `condition`."""
    weight = col("combinations")
    return F.sum(weight if condition is None else when(condition, weight).otherwise(0))


@column_function
def finding_label(verdict: Column) -> Column:
    """Return the report label for a finding."""
    return typed_literal(FINDING_LABELS, "map<string, string>")[verdict]

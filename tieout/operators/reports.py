"""Build the mismatch and bill-to reports with fixed columns, business headers and line numbers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    concat,
    count,
    date_format,
    lit,
    when,
)

from tieout.functions.identifiers import repairs_to_blank
from tieout.functions.literals import string_array_literal
from tieout.functions.text import report_text, stripped, true_or_false
from tieout.operators.computed import apply_column_transforms
from tieout.operators.numbering import number_rows
from tieout.operators.partners import PARTNER_KEYS, PARTNER_VALUES
from tieout.operators.ranges import with_group_row_number, with_range_row_number
from tieout.operators.verdicts import FINDING_LABELS, finding_label
from tieout.rules import SHIP_TO
from tieout.session import get_shuffle_partitions

LINE_KEY = ("group_name", "folder", "line_no")
# One task writes at most this many consecutive lines of a bill-to sheet.
LINES_PER_CHUNK = 2**20


@dataclass(frozen=True)
class ReportSpec:
    """A report definition: its name, the topic used in sheet titles, and its column headers."""

    name: str
    topic: str
    headers: dict[str, str]

    def sheet_label(self) -> Column:
        """Return this report's sheet label for the row's folder."""
        return concat("folder", lit(f" {self.topic}"))


# Business headers for the report columns, in display order.
_CUSTOMER_HEADERS = {
    "so": "SO",
    "customer": "Customer",
    "name": "Name",
    "tax_id": "Tax Number 1",
    "cgrp": "CGrp",
    "grp4": "Grp4",
    "search_term2": "Search Term 2",
    "sdst": "SDst",
    "a7": "A7",
    "block1": "OrBlk1",
    "block2": "OrBlk2",
    "cust_type": "Cust OrBlk Bill-to",
}
MISMATCH_REPORT = ReportSpec(
    "mismatch",
    "Несоответствия",
    {
        **_CUSTOMER_HEADERS,
        "bp": "BP",
        "bp_name": "BP Name",
        "bp_tax_id": "BP Tax Number 1",
        "bp_block1": "BP OrBlk1",
        "bp_block2": "BP OrBlk2",
        "bp_type": "BP OrBlk Bill-to",
        "py": "PY",
        "py_name": "PY Name",
        "py_tax_id": "PY Tax Number 1",
        "py_block1": "PY OrBlk1",
        "py_block2": "PY OrBlk2",
        "zy": "ZY",
        "zy_name": "ZY Name",
        "zy_tax_id": "ZY Tax Number 1",
        "zy_block1": "ZY OrBlk1",
        "zy_block2": "ZY OrBlk2",
        "check_roles": "Check BP-PY-ZY",
        "check_tax": "Check Tax Number Cust&BP",
        "check_self": "Check Cust&BP",
        "verdict_label": "Comment MD Analyst",
        "comment_om": "Комментарий OM",
    },
)
BILL_TO_REPORT = ReportSpec(
    "bill_to",
    "Привязка Bill-to по ИНН",
    {
        **_CUSTOMER_HEADERS,
        "bp_now": "BP now",
        "check_self": "Check Cust&BP",
        "bp_so": "BP SO",
        "bp_customer": "BP Customer",
        "bp_name": "BP Name",
        "bp_tax_id": "BP Tax Number 1",
        "bp_cgrp": "BP CGrp",
        "bp_block1": "BP OrBlk1",
        "bp_block2": "BP OrBlk2",
        "bp_status": "BP status",
    },
)
REPORTS = (MISMATCH_REPORT, BILL_TO_REPORT)
EXCEPTION_REPORT = ReportSpec(
    "exceptions",
    "Exception",
    {"so": "SO", "customer": "Customer", "comment_om": "Comment OM"},
)


def build_mismatch_lines(
    findings: DataFrame, by: Sequence[str] = (), for_each: str | None = None
) -> DataFrame:
    """Build the mismatch report from findings enriched with all three partners.

    Each folder's lines are ordered by finding label, then by customer and partners. The comment
    column is left blank for the analysts: customers with a comment are excluded from the checks.

    `for_each` may name one of the `by` columns, which then holds an array of all runs that have
    the finding.
    """
    # Lines are written as partitioned here, and many runs produce many files, however small.
    partitions = get_shuffle_partitions(findings.sparkSession) if by else None
    sheet_keys = [name for name in (*by, "group_name", "folder") if name != for_each]
    order_cols = ["rank", "customer", *PARTNER_KEYS]
    numbered_df = number_rows(
        _with_verdict_rank(findings),
        sheet_keys,
        order_cols,
        "line_no",
        partitions,
        for_each,
    )
    return _format_mismatch_lines(numbered_df, by)


def sort_checks_within_ranges(checks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number checked rows in report order within each of their customer range partitions."""
    section_keys = [*by, "rank", "group_name", "folder"]
    return with_range_row_number(
        _with_verdict_rank(checks), section_keys, ["customer", *PARTNER_KEYS]
    )


def build_mismatch_lines_from_sorted(
    findings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like `build_mismatch_lines`, for findings materialized from `sort_checks_within_ranges`."""
    numbered_df = with_group_row_number(
        findings, [*by, "group_name", "folder"], "rank", "line_no"
    )
    return _format_mismatch_lines(numbered_df, by)


def _with_verdict_rank(checks: DataFrame) -> DataFrame:
    verdicts_by_label = string_array_literal(
        sorted(FINDING_LABELS, key=FINDING_LABELS.get)
    )
    return checks.withColumn("rank", array_position(verdicts_by_label, col("verdict")))


def _format_mismatch_lines(numbered_df: DataFrame, by: Sequence[str]) -> DataFrame:
    derived_cols = {
        "cust_type": col("cust_type"),
        "bp_type": col("bp_type"),
        "check_roles": true_or_false("roles_agree"),
        "check_tax": true_or_false("tax_agrees"),
        "check_self": true_or_false("self_billed"),
        "verdict_label": finding_label("verdict"),
        "comment_om": lit(""),
    }
    source_cols = [name for name in MISMATCH_REPORT.headers if name not in derived_cols]
    so = when(repairs_to_blank("so"), col("folder")).otherwise(col("so"))
    # Partner values were already stripped during the lookup.
    partner_cols = {
        f"{key}_{value}" for key in PARTNER_KEYS for value in PARTNER_VALUES
    }
    cols_to_strip = [name for name in source_cols if name not in partner_cols]
    return (
        apply_column_transforms(
            apply_column_transforms(
                numbered_df.withColumn("so", so), cols_to_strip, stripped
            ),
            source_cols,
            report_text,
        )
        .withColumns(derived_cols)
        .select(*by, *LINE_KEY, *MISMATCH_REPORT.headers)
    )


def build_bill_to_lines(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the bill-to report from `Candidates.match` rows, partitioned into chunks for writing.

    Chunks are derived from the line numbers, because a sort would compute the pairs a second time
    to sample them.
    """
    chunk_id = ceil(col("line_no") / LINES_PER_CHUNK)
    repartition_args = (
        [get_shuffle_partitions(matches.sparkSession), *by, "group_name"]
        if by
        else ["folder"]
    )
    ship_to_cols = {
        "so": col("folder"),
        "cust_type": lit(SHIP_TO),
        "bp_now": col("customer"),
        "check_self": true_or_false(lit(True)),
    }
    return (
        matches.withColumns(ship_to_cols)
        .select(*by, *LINE_KEY, *BILL_TO_REPORT.headers)
        .repartition(*repartition_args, chunk_id)
    )


def with_counts(
    folders: DataFrame, *counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join per-folder counts onto `folders`, filling missing counts with 0."""
    join_keys = ["folder", *by]
    for count_df in counts:
        count_cols = [name for name in count_df.columns if name not in join_keys]
        folders = folders.join(count_df, join_keys, "left").fillna(0, count_cols)
    return folders


def count_rows_per_folder(
    rows: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count of each folder in the column `name`."""
    return rows.groupBy("folder", *by).agg(count("*").alias(name))


def with_sheet_labels(folders: DataFrame, run_date: date | Column) -> DataFrame:
    """Add the `report_date` and the labels of each folder's two sheets."""
    labels = {f"{report.name}_sheet": report.sheet_label() for report in REPORTS}
    formatted_date = date_format(lit(run_date), "dd.MM.yyyy")
    return folders.withColumns({"report_date": formatted_date, **labels})


def report_date(run_date: date) -> str:
    """Format the run date for reports and their file names."""
    return f"{run_date:%d.%m.%Y}"


def build_line_summary(
    mismatch: DataFrame,
    bill_to: DataFrame,
    by: Sequence[str] = (),
    more: Sequence[str] = (),
) -> DataFrame:
    """Union both reports into a narrow table of customer, partner, outcome and any `more` columns."""

    def select_summary(
        lines: DataFrame, report: ReportSpec, partner_col: str, outcome_col: str
    ) -> DataFrame:
        return lines.select(
            *by,
            "group_name",
            "folder",
            lit(report.name).alias("sheet"),
            "line_no",
            "customer",
            col(partner_col).alias("partner"),
            col(outcome_col).alias("outcome"),
            *more,
        )

    return select_summary(mismatch, MISMATCH_REPORT, "bp", "verdict_label").unionByName(
        select_summary(bill_to, BILL_TO_REPORT, "bp_customer", "bp_status")
    )

"""Reconciliation tests on the golden group, whose expected results were computed by hand."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.support import golden
from tests.support.tables import row_multiset
from tieout.analysis import candidates, diagnostics, exceptions, what_if
from tieout.groups import OrgGroups
from tieout.operators.reports import build_line_summary
from tieout.plans.reconciliation import Reconciliation
from tieout.rules import MASTER_VALUES, Rules


@pytest.fixture(scope="module")
def folders(spark):
    return OrgGroups.of({golden.GROUP: ["3801", "3803"]}).table(spark)


@pytest.fixture(scope="module")
def check(spark, golden_dir):
    return Reconciliation.read(spark, golden_dir, MASTER_VALUES)


def test_both_reports_have_expected_lines_in_order(check):
    assert row_multiset(
        build_line_summary(*check.reports()).drop("group_name")
    ) == row_multiset(golden.REPORT_LINES)


def test_partner_details_use_first_row_and_russian_name(check):
    line = check.mismatch_report().filter("customer = '104'").first()
    assert (line.bp_name, line.bp_tax_id, line.bp_type) == (
        "Альфа",
        "7700000001",
        "Bill-to",
    )
    assert (line.py, line.py_name, line.check_roles) == ("104", "Shop 104", "FALSE")


def test_stage_funnel_counts_every_stage(check, folders):
    assert row_multiset(diagnostics.stage_funnel(check, folders)) == row_multiset(
        [("3801", 20, 19, 18, 21, 17, 10, 4), ("3803", 3, 3, 3, 3, 3, 2, 1)]
    )


def test_orphan_trace_counts_partner_references(check):
    trace_df = diagnostics.orphan_trace(check).filter("link_role = 'BP'")
    assert row_multiset(
        trace_df.select("folder", "customer", "as_owner", "as_partner")
    ) == row_multiset([("3801", "114", 0, 1), ("3803", "113", 0, 0)])


def test_alert_fires_only_when_findings_exceed_threshold(check, folders):
    mismatch_df = check.mismatch_report()
    for threshold, expected_folders in [(0, [("3801",)]), (1, [])]:
        health_df = diagnostics.block_code_health(check, folders, alert_above=threshold)
        assert row_multiset(health_df.filter("alert").select("folder")) == row_multiset(
            expected_folders
        )
        over_threshold_df = diagnostics.folders_over_alert_threshold(
            mismatch_df, alert_above=threshold
        )
        assert row_multiset(over_threshold_df.select("folder")) == row_multiset(
            expected_folders
        )


def test_first_folder_in_group_can_cause_finding_in_second(check):
    assert row_multiset(what_if.grouping_effect(check)) == row_multiset(
        [("3803", "200", "200", "200", "200", "tax_mismatch", "clean", "3801")]
    )


def test_customer_excepted_via_folder_has_empty_comment(check):
    excepted_df = exceptions.excepted_findings(check).select(
        "folder", "customer", "comment_om"
    )
    assert row_multiset(excepted_df) == row_multiset([("3801", "113", "")])


def test_proposed_bill_to_can_come_from_another_folder(check):
    assert row_multiset(
        candidates.propose_bill_tos(check).drop("group_name", "folder")
    ) == row_multiset(
        [("101", 1, "100", "3801"), ("116", 0, None, None), ("200", 1, "201", "3803")]
    )


def test_blank_tax_id_matching_can_be_disabled(check):
    bill_to_df = replace(check, rules=Rules(match_blank_tax_ids=False)).bill_to_report()
    assert row_multiset(bill_to_df.select("line_no", "customer")) == row_multiset(
        [(1, "101"), (2, "101"), (3, "101")]
    )


def test_rules_determine_customer_scope(check):
    rules = Rules(("OFFICE",), excluded_customer_groups=(), blocking_codes=("ts",))
    customers_df = replace(check, rules=rules).customers.filter(col("folder") == "3801")
    in_scope = {row.customer for row in customers_df.collect()}
    assert {"110", "111"} <= in_scope
    assert not {"107", "112", "114"} & in_scope

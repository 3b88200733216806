"""Test incremental runs that reconcile only changed groups. All data changes are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support.tables import row_multiset
from tieout.cli import main
from tieout.groups import OrgGroups
from tieout.jobs.reconcile import reconcile_tables
from tieout.jobs.refresh import refresh
from tieout.operators.exceptions import merge_exceptions, with_effective_so
from tieout.plans.fingerprints import decide, compute_group_fingerprints
from tieout.rules import DEFAULT_RULES, Rules
from tieout.sinks.reports import GroupReports
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import materialize

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)
# One name looks like a number, one needs escaping in a path, and one group has no rows.
GROUPS = {"01": ["3801"], "b/c": ["3803"], "idle": ["3809"]}


def extracts(spark, data_dir, groups=GROUPS, **transforms):
    tables = ExtractTables(spark, data_dir)
    tables.groups = OrgGroups.of(groups)
    for name, transform in transforms.items():
        setattr(tables, name, transform(getattr(tables, name)))
    return tables


def set_values_where(condition, **values):
    return lambda rows: rows.withColumns(
        {
            name: expr(f"if({condition}, {value}, {name})")
            for name, value in values.items()
        }
    )


def with_older_master(rows):
    backdate = set_values_where(
        "true", modified_at="modified_at - INTERVAL 1 DAY", name1="'Old'"
    )
    return rows.union(backdate(rows))


def fingerprints(tables, rules=DEFAULT_RULES):
    folders = tables.folders.withColumn("load_status", lit("ok"))
    return compute_group_fingerprints(
        tables, folders, merge_exceptions(tables.exception_rows), rules
    )


def decision_actions(result):
    result.outcome.raise_if_failed()
    assert sorted(result.outcome.saved) == sorted(result.decisions)
    return [decision.action for _, decision in sorted(result.decisions.items())]


def contents(reports):
    return [row_multiset(table) for table in reports.read()]


@pytest.fixture(scope="module")
def recorded(spark, golden_dir):
    baseline_fingerprints = fingerprints(extracts(spark, golden_dir)).withColumn(
        "run_date", lit(MONDAY)
    )
    return materialize(baseline_fingerprints)


@pytest.fixture(scope="module")
def full_run(spark, golden_dir, tmp_path_factory):
    reports = GroupReports(spark, tmp_path_factory.mktemp("full"), TUESDAY)
    reconcile_tables(extracts(spark, golden_dir), reports)
    return reports


@pytest.mark.parametrize(
    ("edits", "to_check"),
    [
        (
            {
                "link_rows": lambda rows: rows.repartition(5),
                "master_rows": with_older_master,
            },
            {},
        ),
        (
            {"master_rows": set_values_where("kunnr = '201'", a7="'x'")},
            {"b/c": "master"},
        ),
        (
            {"master_rows": set_values_where("row_ord < 2", row_ord="1 - row_ord")},
            {"01": "master"},
        ),
        (
            {
                "link_rows": set_values_where(
                    "kunnr = '900'", kunnr="ktonr", ktonr="kunnr"
                )
            },
            {"01": "links"},
        ),
        ({"exception_rows": set_values_where("true", comment_om="'reworded'")}, {}),
        (
            {"exception_rows": set_values_where("kunnr = '105'", so="'3803'")},
            {"b/c": "exceptions"},
        ),
        ({"groups": GROUPS | {"01": ["3801", "3808"]}}, {"01": "members"}),
    ],
    ids=["same", "cell", "row order", "link", "comment", "exception", "member"],
)
def test_only_groups_with_relevant_changes_are_invalidated(
    spark, golden_dir, recorded, edits, to_check
):
    decisions = decide(
        fingerprints(extracts(spark, golden_dir, **edits)), recorded, MONDAY
    )
    stale_groups = decisions.filter("action = 'check'").select(
        "group_name", col("changed")[0]
    )
    assert dict(stale_groups.collect()) == to_check


def test_fingerprint_repairs_each_distinct_sales_org_value_once(
    spark, golden_dir, monkeypatch
):
    captured_rows = []

    def spy_with_effective_so(rows):
        captured_rows.extend(rows.select("folder", "so").collect())
        return with_effective_so(rows)

    monkeypatch.setattr(
        "tieout.plans.fingerprints.with_effective_so", spy_with_effective_so
    )
    set_so_variants = set_values_where("true", so="if(kunnr = '105', '3801.0', folder)")
    fingerprints(extracts(spark, golden_dir, master_rows=set_so_variants))
    assert row_multiset(captured_rows) == row_multiset(
        [("3801", "3801"), ("3801", "3801.0"), ("3803", "3803")]
    )


def test_rule_change_invalidates_all_groups(large_spark, golden_dir, recorded):
    current = fingerprints(
        extracts(large_spark, golden_dir), Rules(match_blank_tax_ids=False)
    )
    decisions = decide(current, recorded, MONDAY).collect()
    assert [(row.action, row.changed) for row in decisions] == [
        ("check", ["rules"])
    ] * 3


def test_exception_invalidates_group_whose_rows_reference_its_sales_org(
    spark, golden_dir
):
    other_org_transforms = {
        "master_rows": set_values_where("kunnr = '105'", so="'3807.0'")
    }
    previous = fingerprints(extracts(spark, golden_dir, **other_org_transforms))
    set_exception_org = set_values_where("kunnr = '105'", so="'3807'")
    current = fingerprints(
        extracts(
            spark, golden_dir, **other_org_transforms, exception_rows=set_exception_org
        )
    )
    decisions = decide(current, previous.withColumn("run_date", lit(MONDAY)), MONDAY)
    assert [
        row.group_name for row in decisions.filter("action = 'check'").collect()
    ] == ["01"]


def test_incremental_refresh_matches_full_run(spark, golden_dir, tmp_path, full_run):
    previous_tables = extracts(
        spark,
        golden_dir,
        link_rows=set_values_where("kunnr = '201'", ktonr="'200'"),
        exception_rows=set_values_where("true", comment_om="'draft'"),
    )
    assert (
        decision_actions(
            refresh(previous_tables, GroupReports(spark, tmp_path, MONDAY))
        )
        == ["check"] * 3
    )

    tables = extracts(spark, golden_dir)
    reports = GroupReports(spark, tmp_path, TUESDAY)
    result = refresh(tables, reports)
    assert decision_actions(result) == ["carry_over", "check", "carry_over"]
    assert result.decisions["b/c"] == ("check", MONDAY, ["links", "exception_list"])
    assert result.outcome.stage_totals["raw_rows"] == 3
    assert contents(reports) == contents(full_run)

    written_paths = sorted(tmp_path.glob("groups/*/*/*"))
    assert decision_actions(refresh(tables, reports)) == ["keep"] * 3
    assert sorted(tmp_path.glob("groups/*/*/*")) == written_paths
    assert (
        decision_actions(
            refresh(previous_tables, GroupReports(spark, tmp_path, MONDAY))
        )
        == ["keep"] * 3
    )


def test_restart_reprocesses_only_incomplete_and_corrupt_groups(
    spark, golden_dir, tmp_path, full_run
):
    class SimulatedCrash(BaseException):
        """Simulate process termination by bypassing `except Exception` handlers."""

    class CrashingGroupReports(GroupReports):
        def save(self, group_name, reports, **extra_tables):
            if group_name != "idle":
                return super().save(group_name, reports, **extra_tables)
            with self.log_of(group_name).write() as path:
                extra_tables["fingerprint"].write.parquet(f"{path}/table=fingerprint")
                raise SimulatedCrash

    tables = extracts(spark, golden_dir)
    reports = GroupReports(spark, tmp_path, TUESDAY)
    with pytest.raises(SimulatedCrash):
        refresh(
            tables, CrashingGroupReports(spark, tmp_path, TUESDAY), groups_at_once=1
        )
    part_file = next(
        Path(reports.log_of("01").path).glob("*/table=mismatch/*/*.parquet")
    )
    pq.write_table(
        pq.ParquetFile(part_file).read(), part_file.with_name("stray-copy.parquet")
    )

    result = refresh(tables, reports)
    assert decision_actions(result) == ["check", "keep", "check"]
    assert result.decisions["01"].changed == ["saved_report"]
    assert contents(reports) == contents(full_run)


def test_report_saved_without_fingerprint_is_recomputed(
    spark, golden_dir, tmp_path, caplog
):
    argv = ["reconcile", "--input", golden_dir, "--output", str(tmp_path)]
    argv += ["--run-date", str(MONDAY), "--groups", "a=3803", "--only-changed"]
    assert main(argv) == 0
    reports = GroupReports(spark, tmp_path, MONDAY)
    reports.save("a", reports.read())
    assert main(argv) == 0
    assert caplog.text.count("Group a: check") == 2

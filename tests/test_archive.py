"""Tests for backfilling reports and reading the archive across run dates and reruns."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.support import golden
from tests.support.brute_force import run_reference_query
from tests.support.sessions import explain_plan
from tests.support.tables import row_multiset, day, write_tables
from tieout.analysis.lifetimes import backlog, finding_lifetimes
from tieout.cli import ExitStatus, main
from tieout.jobs.backfill import backfill
from tieout.jobs.workbooks import WorkbookRun
from tieout.plans.reconciliation import Reconciliation
from tieout.sinks.reports import DeliveryReports, GroupReports, read_archive
from tieout.sources.tables import ExtractTables, read_groups, read_table
from tieout.storage.commits import INCREMENTAL_COMMIT, CommitLog

DATES = [date(2025, 3, day_of_month) for day_of_month in (19, 20, 21, 22)]


def count_plan_lines(df):
    return len(explain_plan(df).splitlines())


@pytest.fixture(scope="module")
def archive_dir(spark, tmp_path_factory):
    """Backfill an archive with no data on the first date; customer 105's tax ID is correct only on the third."""
    tables = golden.tables()
    base_dir = tmp_path_factory.mktemp("archive")
    original_rows = [row for row in tables["master_rows"] if row["folder"] == "3801"]
    corrected_rows = [
        row | {"tax_number1": "7700000001"} if row["kunnr"] == "105" else row
        for row in original_rows
    ]
    tables["master_rows"] += [
        row | {"modified_at": day(21.999)} for row in corrected_rows
    ]
    tables["master_rows"] += [row | {"modified_at": day(22)} for row in original_rows]
    data_dir = write_tables(base_dir / "in", **tables)

    backfill(ExtractTables(spark, data_dir), base_dir, DATES[:0:-1])
    commits_before = (
        GroupReports(spark, base_dir, DATES[3]).log_of(golden.GROUP).commits()
    )
    rerun_command = f"backfill --input {data_dir} --output {base_dir} --run-dates {DATES[1]} {DATES[0]}"
    assert main(f"{rerun_command} --at-once 1".split()) == ExitStatus.OK
    assert (
        GroupReports(spark, base_dir, DATES[3]).log_of(golden.GROUP).commits()
        == commits_before
    )
    return base_dir


def test_backfill_produces_point_in_time_reports(spark, archive_dir):
    empty_reports, first_reports = (
        GroupReports(spark, archive_dir, run_date).read() for run_date in DATES[:2]
    )
    assert row_multiset(first_reports.lines().drop("group_name")) == row_multiset(
        golden.REPORT_LINES
    )
    assert row_multiset(first_reports.exceptions) == row_multiset(
        [(golden.GROUP, "3801", "113", "agreed")]
    )
    status_df = empty_reports.summary.select(
        "folder", "load_status", "findings", "report_date"
    )
    assert row_multiset(status_df) == row_multiset(
        (folder, "no_master", 0, "19.03.2025") for folder in ("3801", "3803")
    )


def test_reopened_finding_has_two_lifetimes(spark, archive_dir):
    archive = read_archive(spark, archive_dir)
    lifetimes_df = finding_lifetimes(archive).filter("customer IN ('105', '115')")
    assert row_multiset(
        lifetimes_df.drop("group_name", "folder", "verdict_label")
    ) == row_multiset(
        [
            ("105", *DATES[1:3], 1, 1),
            ("105", DATES[3], None, 1, 1),
            ("115", DATES[1], None, 3, 3),
        ]
    )
    counts = backlog(archive).filter("folder = '3801'").orderBy("run_date").collect()
    assert [row[3:] for row in counts] == [(0, 0, 0), (8, 0, 8), (0, 1, 7), (1, 0, 8)]


def test_backfill_reconciles_once_for_dates_with_same_masters_and_new_links(
    spark, tmp_path, monkeypatch
):
    tables = golden.tables()
    account_counts = []
    original_attach = Reconciliation.attach
    timestamps = [day(day_of_month) for day_of_month in (20, 21, 20, 20, 22, 20, 21)]
    links = [
        row | {"modified_at": timestamps[i % 7]}
        for i, row in enumerate(tables["partner_links"])
    ]

    def write_tables_as_of(day_of_month):
        visible_links = [
            row for row in links if row["modified_at"] <= day(day_of_month)
        ]
        return write_tables(
            tmp_path / str(day_of_month), **tables | {"partner_links": visible_links}
        )

    def spy_attach(reconciliation, customers, described):
        account_counts.append(reconciliation.accounts.count())
        return original_attach(reconciliation, customers, described)

    monkeypatch.setattr(Reconciliation, "attach", spy_attach)
    backfill(
        ExtractTables(spark, write_tables_as_of(23)), tmp_path / "rebuilt", DATES[1:]
    )
    for run_date in DATES[1:]:
        backfilled = GroupReports(spark, tmp_path / "rebuilt", run_date).read()
        data_dir = write_tables_as_of(run_date.day)
        for name in ("mismatch", "bill_to"):
            actual_df, expected = getattr(backfilled, name), run_reference_query(
                f"{name}_report", data_dir
            )
            assert row_multiset(actual_df) == row_multiset(
                [row[column] for column in actual_df.columns] for row in expected
            )
    assert account_counts == [22]


def test_read_plan_size_is_constant_across_groups_and_reruns(
    spark, archive_dir, tmp_path
):
    (commit,) = (
        GroupReports(spark, archive_dir, DATES[1]).log_of(golden.GROUP).commits()
    )
    reports = GroupReports(spark, tmp_path, DATES[1])
    plan_sizes = []
    for i in range(101):
        with reports.log_of(f"g{i % 50}").write() as path:
            shutil.copytree(commit.path, path)
        if i in (0, 100):
            plan_sizes.append(count_plan_lines(reports.read().lines()))
    assert plan_sizes[0] == plan_sizes[1]
    assert reports.read().lines().distinct().count() == 50 * len(golden.REPORT_LINES)


def test_read_plan_size_is_constant_across_delivery_reruns(spark, golden_dir, tmp_path):
    files_df = read_table(spark, golden_dir, "workbooks")
    groups = read_groups(spark, golden_dir)
    WorkbookRun(files_df, groups, DATES[1]).save(tmp_path)
    reports = DeliveryReports(spark, tmp_path, DATES[1])
    initial_plan_size = count_plan_lines(reports.read().lines())

    (first_commit_dir,) = Path(tmp_path).glob("deliveries/*/commit=*")
    for _ in range(100):
        with CommitLog(spark, first_commit_dir.parent).write(
            INCREMENTAL_COMMIT
        ) as path:
            shutil.copytree(first_commit_dir, path)
    lines_df = reports.read().lines()
    assert count_plan_lines(lines_df) == initial_plan_size
    assert row_multiset(lines_df) == row_multiset(
        (1, golden.GROUP, *line) for line in golden.REPORT_LINES
    )

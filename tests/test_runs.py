"""Tests for the reconciliation job on extract rows: modes, validation, failures, crashes and reruns."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import golden
from tests.support.sessions import count_spark_jobs
from tests.support.tables import row_multiset, group_rows, write_tables
from tieout.analysis.diagnostics import stage_funnel
from tieout.errors import InputError, EmptyRequestError
from tieout.groups import OrgGroups
from tieout.jobs.reconcile import plan_groups, reconcile, reconcile_tables
from tieout.plans.modes import Mode, RunRequest
from tieout.plans.reconciliation import Reconciliation
from tieout.plans.totals import StageMetrics
from tieout.rules import MASTER_VALUES
from tieout.sinks.reports import GroupReports, read_saved_exceptions, write_lines
from tieout.sources.tables import ExtractTables, read_table

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)
SINGLE_MODE_REQUEST = RunRequest(Mode.SINGLE)
# In single mode, folder 3803 resolves customer 200 to its own record instead of the one in 3801.
SINGLE_MODE_LINES = [line for line in golden.REPORT_LINES if line[3] != "200"]


def read_saved_lines(spark, output_dir, run_date=MONDAY):
    return row_multiset(
        GroupReports(spark, output_dir, run_date).read().lines().drop("group_name")
    )


class SimulatedCrash(BaseException):
    """Simulates process termination, which bypasses normal error handling."""


class CrashingReports(GroupReports):
    """Report sink that crashes partway through saving group 3803."""

    def save(self, group_name, reports):
        if group_name != "3803":
            return super().save(group_name, reports)
        with self.log_of(group_name).write() as path:
            write_lines(reports.mismatch, f"{path}/mismatch", ["folder"])
            raise SimulatedCrash


@pytest.mark.parametrize(
    ("request_", "jobs", "without_master"),
    [
        (
            RunRequest(),
            {"a": ["3803", "3809", "3801"], "b": ["3808"]},
            ["3809", "3808"],
        ),
        (RunRequest(Mode.PAIRS, ("3808",)), {"b": ["3808"]}, ["3808"]),
        (
            RunRequest(Mode.ONE_PAIR, group="a"),
            {"a": ["3803", "3809", "3801"]},
            ["3809"],
        ),
        (SINGLE_MODE_REQUEST, {"3801": ["3801"], "3803": ["3803"]}, ["3808", "3809"]),
        (RunRequest(Mode.SINGLE, ("3803", "9")), {"3803": ["3803"]}, ["9"]),
        (
            RunRequest(Mode.CUSTOM_GROUP, ("3803", "9", "3801", "3803")),
            {"custom_3803_3801": ["3803", "3801"]},
            ["9"],
        ),
    ],
    ids=str,
)
def test_plan_groups_uses_available_masters(
    spark, golden_dir, request_, jobs, without_master
):
    tables = ExtractTables(spark, golden_dir)
    tables.groups = OrgGroups.of({"a": ["3803", "3809", "3801"], "b": ["3808"]})
    assert plan_groups(tables, request_) == (jobs, without_master)


@pytest.mark.parametrize(
    "request_",
    [RunRequest(Mode.ONE_PAIR, group="x"), RunRequest(Mode.CUSTOM_GROUP, ("9",))],
    ids=str,
)
def test_rejected_request_writes_no_report(spark, golden_dir, tmp_path, request_):
    with pytest.raises(EmptyRequestError):
        reconcile(spark, golden_dir, tmp_path, MONDAY, request_)
    assert not (tmp_path / "groups").exists()


def test_rerun_overwrites_only_its_run_date(spark, golden_dir, tmp_path):
    output_dir = tmp_path / "output"
    for run_date in (MONDAY, TUESDAY):
        assert reconcile(spark, golden_dir, output_dir, run_date).saved == [
            golden.GROUP
        ]
    first_run = GroupReports(spark, output_dir, MONDAY).read()
    assert row_multiset(first_run.exceptions) == row_multiset(
        [(golden.GROUP, "3801", "113", "agreed")]
    )

    changed_tables = golden.tables() | {"exception_rows": []}
    changed_tables["master_rows"] = [
        row for row in changed_tables["master_rows"] if row["kunnr"] == "201"
    ]
    reconcile(
        spark, write_tables(tmp_path / "changed", **changed_tables), output_dir, MONDAY
    )

    second_run = GroupReports(spark, output_dir, MONDAY).read()
    assert row_multiset(
        second_run.summary.select("folder", "load_status", "findings", "candidates")
    ) == row_multiset([("3801", "no_master", 0, 0), ("3803", "ok", 0, 0)])
    assert not read_saved_lines(spark, output_dir)
    assert read_saved_exceptions(spark, output_dir).isEmpty()
    assert read_saved_lines(spark, output_dir, TUESDAY) == row_multiset(
        golden.REPORT_LINES
    )


def test_extra_groups_add_only_write_jobs_and_repairs_are_logged(spark, tmp_path):
    tables = golden.tables()
    tables["partner_links"] += [tables["partner_links"][0] | {"ktonr": "nan"}] * 2
    data_dir = write_tables(tmp_path / "input", **tables)
    sc = spark.sparkContext
    reports = GroupReports(spark, tmp_path, MONDAY)

    def count_jobs(n_groups: int) -> int:
        extracts = ExtractTables(spark, data_dir)
        extracts.groups = OrgGroups.of(
            {f"g{n}": [str(3801 + 2 * n)] for n in range(n_groups)}
        )
        sc.setJobGroup(f"{n_groups} groups", "")
        assert len(reconcile_tables(extracts, reports).saved) == n_groups
        sc.setJobGroup("", "")
        return len(sc.statusTracker().getJobIdsForGroup(f"{n_groups} groups"))

    assert count_jobs(8) - count_jobs(2) <= 6 * 5
    votes = reports.read_last_log("block_votes").select(
        "folder", "m_first", "m_second", "swapped"
    )
    assert row_multiset(votes) == row_multiset(
        [("3801", 4, 2, False), ("3803", 1, 1, False)]
    )
    assert row_multiset(reports.read_last_log("dropped_links")) == row_multiset(
        [("3801", "BP", 2, "g0")]
    )


def test_run_avoids_redundant_shuffles_of_links_and_findings(
    spark, golden_dir, tmp_path, monkeypatch
):
    for target in ("partners._enriched_pairs", "reports.number_rows"):
        monkeypatch.setattr(
            f"tieout.operators.{target}", lambda *_: pytest.fail("Shuffled again")
        )
    outcome = reconcile(spark, golden_dir, tmp_path, MONDAY)
    assert read_saved_lines(spark, tmp_path) == row_multiset(golden.REPORT_LINES)

    tables = ExtractTables(spark, golden_dir)
    stage_totals = outcome.stage_totals
    funnel = stage_funnel(Reconciliation.of(tables), tables.folders)
    assert [*stage_totals] == [
        "raw_rows",
        "after_dedup",
        "after_exceptions",
        "after_scope",
        "findings",
    ]
    assert tuple(stage_totals.values()) == funnel.groupBy().sum(*stage_totals).first()


def test_stage_metrics_match_funnel_without_triggering_jobs(spark, golden_dir, caplog):
    tables = ExtractTables(spark, golden_dir)
    metrics = StageMetrics()
    reconciliation = Reconciliation.of(tables, MASTER_VALUES)
    reconciliation.reports(totals=metrics)
    with caplog.at_level("INFO", "tieout"):
        assert count_spark_jobs(spark, metrics.report) == 0
    funnel = stage_funnel(reconciliation, tables.folders)
    stage_totals = metrics.report()
    assert tuple(stage_totals.values()) == funnel.groupBy().sum(*stage_totals).first()
    assert (
        "raw_rows=23, after_dedup=22, after_exceptions=21, after_scope=20"
        in caplog.text
    )


def test_failed_group_is_isolated_and_can_be_rerun(spark, golden_dir, tmp_path):
    partitioned_dir = tmp_path / "by folder"
    link_rows = read_table(spark, golden_dir, "partner_links")
    link_rows.write.partitionBy("folder").parquet(
        f"{partitioned_dir}/partner_links.parquet"
    )
    # Corrupt one partition with a synthetic file that is not valid Parquet.
    (partitioned_dir / "partner_links.parquet/folder=3803/part-9.parquet").write_text(
        "cut off"
    )
    tables = ExtractTables(spark, golden_dir)
    tables.link_rows = read_table(spark, partitioned_dir, "partner_links")

    reports = GroupReports(spark, tmp_path, MONDAY)
    outcome = reconcile_tables(tables, reports, SINGLE_MODE_REQUEST)
    assert (outcome.saved, list(outcome.failed)) == (["3801"], ["3803"])
    with pytest.raises(ExceptionGroup, match="3803"):
        outcome.raise_if_failed()

    commits_before = reports.log_of("3801").commits()
    reconcile(spark, golden_dir, tmp_path, MONDAY, RunRequest(Mode.SINGLE, ("3803",)))
    assert reports.log_of("3801").commits() == commits_before
    assert read_saved_lines(spark, tmp_path) == row_multiset(SINGLE_MODE_LINES)


def test_crash_keeps_committed_groups_and_restart_adds_no_duplicates(
    spark, golden_dir, tmp_path, caplog
):
    reports = CrashingReports(spark, tmp_path, MONDAY)
    with pytest.raises(SimulatedCrash):
        reconcile_tables(
            ExtractTables(spark, golden_dir),
            reports,
            SINGLE_MODE_REQUEST,
            groups_at_once=1,
        )
    (uncommitted_path,) = reports.log_of("3803").unfinished()
    assert list(Path(uncommitted_path).rglob("*.parquet"))
    assert read_saved_lines(spark, tmp_path) == row_multiset(
        line for line in SINGLE_MODE_LINES if line[0] == "3801"
    )

    reconcile(spark, golden_dir, tmp_path, MONDAY, SINGLE_MODE_REQUEST)
    assert read_saved_lines(spark, tmp_path) == row_multiset(SINGLE_MODE_LINES)
    assert uncommitted_path in caplog.text


def test_malformed_input_is_rejected_before_any_write(spark, golden_dir, tmp_path):
    for name in ("master_rows", "exception_rows"):
        read_table(spark, golden_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(InputError, match="partner_links.parquet does not exist"):
        reconcile(spark, tmp_path, tmp_path / "output", MONDAY)

    links = read_table(spark, golden_dir, "partner_links")
    malformed = links.withColumn("kunnr", links.kunnr.cast("double")).drop("ktonr")
    malformed.write.parquet(f"{tmp_path}/partner_links.parquet")
    with pytest.raises(
        InputError, match="kunnr should be string but is double; ktonr .* absent"
    ):
        reconcile(spark, tmp_path, tmp_path / "output", MONDAY)
    assert not (tmp_path / "output").exists()


def test_partitioned_input_preserves_folder_names(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "master_rows").filter("folder IN ('0381', '3801')")
    df.write.partitionBy("folder").parquet(f"{tmp_path}/master_rows.parquet")
    assert row_multiset(read_table(spark, tmp_path, "master_rows")) == row_multiset(df)


def test_folder_in_multiple_groups_is_rejected(spark, tmp_path):
    data_dir = write_tables(tmp_path, org_groups=group_rows(a=["3801"], b=["3801"]))
    with pytest.raises(InputError, match="only one group"):
        reconcile(spark, data_dir, tmp_path / "output", MONDAY)

"""Tests for CLI commands and exit codes. The corrupt files are synthetic."""

from datetime import date

import pytest

from tests.support import golden
from tests.support.tables import row_multiset, run_sql
from tests.support.workbooks import write_directory, xlsx_bytes
from tieout.cli import ExitStatus, main
from tieout.jobs.handover import read_published_lines
from tieout.jobs.stores import LinkStore
from tieout.queries.statements import build_statement
from tieout.sinks.reports import DeliveryReports, GroupReports
from tieout.streaming.links import LinkIngest

pytestmark = pytest.mark.usefixtures("spark")

RUN_DATE = date(2025, 3, 31)


def run(command: str) -> int:
    return main(command.split())


def test_reconcile_saves_and_exports(spark, golden_dir, tmp_path, capsys):
    options = f"--input {golden_dir} --output {tmp_path} --run-date {RUN_DATE} --export text xlsx"
    assert run(f"reconcile {options} --groups both=3801,3803") == ExitStatus.OK
    lines_df = GroupReports(spark, tmp_path, RUN_DATE).read().lines()
    assert row_multiset(lines_df) == row_multiset(
        ("both", *line) for line in golden.REPORT_LINES
    )
    assert [len(list(tmp_path.rglob(pattern))) for pattern in ("*.csv", "*.xlsx")] == [
        5,
        1,
    ]
    assert "31.03.2025" in capsys.readouterr().out


def test_rerunning_one_group_preserves_exports_of_other_groups(
    spark, golden_dir, tmp_path
):
    options = f"--input {golden_dir} --output {tmp_path} --run-date {RUN_DATE} --export text xlsx"
    for mode in ("", "--mode one_pair --group b"):
        assert (
            run(f"reconcile {options} --groups a=3801 b=3803 {mode}") == ExitStatus.OK
        )
    reports = GroupReports(spark, tmp_path, RUN_DATE).read()
    expected = [
        (fmt, *line) for fmt in ("xlsx", "text") for line in reports.lines().collect()
    ]
    assert {line[1] for line in expected} == {"a", "b"}
    assert row_multiset(
        read_published_lines(reports.summary, tmp_path, RUN_DATE)
    ) == row_multiset(expected)


def test_reconcile_fails_if_group_cannot_be_saved(golden_dir, tmp_path):
    (tmp_path / "groups").write_text("a file where the folder should be")
    assert (
        run(f"reconcile --input {golden_dir} --output {tmp_path}") == ExitStatus.FAILED
    )


def test_invalid_requests_are_refused(golden_dir, tmp_path):
    output = f"--output {tmp_path}/output"
    assert run(f"reconcile --input {tmp_path} {output}") == ExitStatus.REFUSED
    unknown_group = "--mode one_pair --group x"
    assert (
        run(f"reconcile --input {golden_dir} {output} {unknown_group}")
        == ExitStatus.REFUSED
    )
    assert run(f"audit --directory {tmp_path}/nowhere") == ExitStatus.REFUSED
    assert (
        run(f"audit --input {golden_dir} --groups a=3801 b=3801") == ExitStatus.REFUSED
    )
    assert (
        run(f"stream links --input {tmp_path} --state {tmp_path}/state")
        == ExitStatus.REFUSED
    )


def test_reconcile_workbooks_writes_partial_reports_and_fails_on_bad_folder(
    spark, tmp_path
):
    directory = write_directory(
        tmp_path / "in", golden.files() | {"3802/Base.xlsx": b"<html>"}
    )
    options = f"--output {tmp_path}/out --run-date {RUN_DATE} --delivery-id 5 --export xlsx text"
    assert (
        run(f"reconcile-workbooks --directory {directory} {options}")
        == ExitStatus.FAILED
    )
    lines_df = DeliveryReports(spark, f"{tmp_path}/out", RUN_DATE).read().lines()
    assert row_multiset(lines_df) == row_multiset(
        (5, golden.GROUP, *line) for line in golden.REPORT_LINES
    )
    assert len(list((tmp_path / "out").rglob("*.xlsx"))) == 3


def test_diagnose_prints_stage_funnel_for_extract_tables(golden_dir, tmp_path, capsys):
    assert run(f"diagnose --input {golden_dir} --output {tmp_path}") == ExitStatus.OK
    assert "|3801|20|19|18|21|17|10|4|" in capsys.readouterr().out.replace(" ", "")


def test_diagnose_applies_shared_exceptions_to_each_delivery(spark, tmp_path):
    for delivery_id in (1, 2):
        write_directory(tmp_path / f"in/delivery_id={delivery_id}", golden.files())
    write_directory(
        tmp_path, {"list.xlsx": xlsx_bytes([("SO", "KUNNR"), ("3803", "113")])}
    )
    options = f"--directory {tmp_path}/in --exception-file {tmp_path}/list.xlsx"
    assert (
        run(f"diagnose {options} --groups g=3801,3803 --output {tmp_path}/out")
        == ExitStatus.OK
    )

    def read_output(table_name):
        (path,) = (tmp_path / "out").rglob(table_name)
        return spark.read.parquet(str(path)).drop("delivery_id")

    expected_funnel = [
        ("3801", 20, 19, 18, 21, 17, 10, 4),
        ("3803", 3, 3, 2, 2, 2, 1, 1),
    ]
    assert row_multiset(read_output("stage_funnel")) == row_multiset(
        expected_funnel * 2
    )
    assert row_multiset(
        read_output("orphan_trace").select("customer", "orphan_no")
    ) == row_multiset([("114", 1)] * 6)


def test_audit_counts_bad_files_but_not_missing_files(tmp_path, capsys, caplog):
    assert (
        run(f"audit --directory {write_directory(tmp_path, golden.files())}")
        == ExitStatus.OK
    )
    assert "folder='3802', kind='Base', audit_state='no_folder'" in caplog.text

    write_directory(tmp_path, {"3801/BP_PY.xlsx": b"", "3801/~$Base.xlsx": b""})
    assert run(f"audit --directory {tmp_path}") == ExitStatus.FAILED
    assert capsys.readouterr().out.splitlines() == ["Bad files: 0", "Bad files: 1"]


def test_guard_fails_and_records_changed_files(spark, golden_dir, odd_dir, tmp_path):
    assert run(f"guard --input {golden_dir}") == ExitStatus.OK
    assert run(f"guard --input {odd_dir} --output {tmp_path}") == ExitStatus.FAILED
    (notice_path,) = tmp_path.glob("notices/files-that-changed-*")
    expected = run_sql(build_statement("changed_input_guard"), odd_dir)
    assert row_multiset(spark.read.parquet(str(notice_path))) == row_multiset(expected)


def test_merge_and_stream_persist_state_between_runs(spark, golden_dir, tmp_path):
    for command in ("merge", "stream links") * 2:
        assert (
            run(f"{command} --input {golden_dir} --state {tmp_path}") == ExitStatus.OK
        )
    streamed_df = LinkIngest(spark, tmp_path / "stream_links").result()
    assert row_multiset(streamed_df.select("occurrences")) == row_multiset(
        [(1,)] * len(golden.LINKS)
    )
    assert LinkStore(spark, tmp_path / "links").links().count() == len(golden.LINKS)


def test_query_writes_result_to_parquet(spark, golden_dir, tmp_path):
    assert (
        run(f"query group_readiness --input {golden_dir} --output {tmp_path}/out")
        == ExitStatus.OK
    )
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert row_multiset(result_df) == row_multiset(
        [(1, golden.GROUP, "ready", "3801,3803", "")]
    )

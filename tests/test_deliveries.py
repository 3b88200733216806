"""Tests for reconciling workbook deliveries. The corrupt files are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import count

from tests.support import golden
from tests.support.tables import arrow_table, row_multiset
from tests.support.workbooks import write_directory, xlsx_bytes
from tieout.cli import ExitStatus, main
from tieout.groups import OrgGroups
from tieout.jobs.handover import (
    publish_exceptions,
    publish_reports,
    read_published_exceptions,
)
from tieout.jobs.snapshots import Snapshots
from tieout.jobs.staging import Staging
from tieout.jobs.trace import read_trace
from tieout.jobs.workbooks import WorkbookRun
from tieout.operators.manifest import filter_exception_files
from tieout.operators.reports import MISMATCH_REPORT
from tieout.plans.deliveries import DecodedFiles, Deliveries
from tieout.plans.modes import Mode, RunRequest
from tieout.sinks.reports import DeliveryReports
from tieout.sinks.text import read_text, get_text_export_log
from tieout.sinks.workbooks import read_sheet_sizes, get_workbook_export_log
from tieout.sources.directory import (
    list_directory,
    with_content,
    with_shared_exceptions,
)

GROUPS = OrgGroups.of({golden.GROUP: ["3801", "3803"]})
RUN_DATE = date(2025, 3, 31)
CSV_NAMED_AS_XLSX = {"3803/BP 100%.xlsx": b"KUNNR;KTONR\n200;200\n201;201\n"}


def files(spark, **files_by_delivery):
    rows = [
        row
        for name, contents_by_path in files_by_delivery.items()
        for row in golden.workbook_rows(contents_by_path, int(name.removeprefix("d")))
    ]
    return spark.createDataFrame(arrow_table("workbooks", rows))


def listing_with_unreadable_files(spark, directory):
    """List the golden files and four extras, then replace the extras with directories so opening them fails."""
    extra_paths = [
        "3801/Base old.xlsx",
        "3801/archive.zip",
        "3801/~$BP.xlsx",
        "3807/Base.xlsx",
    ]
    write_directory(directory, golden.files() | dict.fromkeys(extra_paths, b"stray"))
    os.utime(directory / extra_paths[0], (0, 0))
    listing_df = list_directory(spark, directory)
    for path in extra_paths:
        (directory / path).unlink()
        (directory / path).mkdir()
    return listing_df


def folder_statuses(reports):
    return row_multiset(
        reports.summary.select(
            "delivery_id", "folder", "load_status", "group_is_partial"
        )
    )


def test_corrupt_file_fails_only_its_folder_until_rerun_with_salvage(
    spark, tmp_path, caplog
):
    reports = DeliveryReports(spark, tmp_path, RUN_DATE)
    corrupt_delivery = golden.files() | CSV_NAMED_AS_XLSX
    files_df = files(spark, d1=golden.files(), d2=corrupt_delivery)
    outcome = WorkbookRun(files_df, GROUPS, RUN_DATE).save(tmp_path)

    assert (outcome.failed_folders, outcome.succeeded) == (1, False)
    assert (
        "'3803', file_name='BP 100%.xlsx', kind='BP', file_format='unknown'"
        in caplog.text
    )
    unaffected_statuses = [(1, "3801", "ok", False), (1, "3803", "ok", False)]
    assert folder_statuses(reports.read()) == row_multiset(
        [*unaffected_statuses, (2, "3801", "ok", True), (2, "3803", "failed", True)]
    )
    all_lines = [
        (n, golden.GROUP, *line) for n in (1, 2) for line in golden.REPORT_LINES
    ]
    partial_lines = [line for line in all_lines if (line[0], line[2]) != (2, "3803")]
    assert row_multiset(reports.read().lines()) == row_multiset(partial_lines)
    publish_reports(outcome.reports, tmp_path, RUN_DATE)

    rerun = WorkbookRun(
        files(spark, d2=corrupt_delivery), GROUPS, RUN_DATE, salvage=True
    )
    assert rerun.save(tmp_path).succeeded
    publish_reports(reports.read_last_run(), tmp_path, RUN_DATE)
    assert folder_statuses(reports.read()) == row_multiset(
        [*unaffected_statuses, (2, "3801", "ok", True), (2, "3803", "salvaged", True)]
    )
    assert row_multiset(reports.read().lines()) == row_multiset(all_lines)

    assert row_multiset(reports.read_exceptions()) == row_multiset(
        (n, "3801", "113", "agreed") for n in (1, 2)
    )
    log_args = (spark, tmp_path, RUN_DATE, ["delivery_id"])
    key_columns = DeliveryReports.UNIT
    sheet_sizes_df = read_sheet_sizes(
        spark, get_workbook_export_log(*log_args).saved(), ["delivery_id"]
    )
    assert row_multiset(
        sheet_sizes_df.groupBy("delivery_id").sum("data_rows")
    ) == row_multiset([(1, 17), (2, 17)])
    text_df = read_text(
        spark,
        get_text_export_log(*log_args).saved(),
        MISMATCH_REPORT,
        [*key_columns, "folder"],
    )
    assert row_multiset(text_df.groupBy("delivery_id").count()) == row_multiset(
        [(1, 12), (2, 12)]
    )


def test_republishing_exceptions_overwrites_only_that_delivery(spark, tmp_path):
    deduplicated_rows = [("1", "1", ""), ("0381", "2", ' "a"\r\n')]
    sheet_rows = [("SO", "KUNNR", "Comment"), ("0381", "2", "old"), *deduplicated_rows]
    exception_files = {"_old/Exception.xlsx": xlsx_bytes(sheet_rows)}
    publish_exceptions(files(spark, d1=exception_files, d2=exception_files), tmp_path)
    publish_exceptions(files(spark, d2={"Exception.xlsx": b"cut off"}), tmp_path)
    expected = [
        (1, fmt, n, *row)
        for fmt in ("xlsx", "text")
        for n, row in enumerate(deduplicated_rows, 1)
    ]
    assert row_multiset(read_published_exceptions(spark, tmp_path)) == row_multiset(
        [*expected, (2, "note", 0, "", "", "")]
    )


def test_custom_group_name_uses_folders_present_in_each_delivery(spark):
    without_3803 = {
        path: data for path, data in golden.files().items() if "3803" not in path
    }
    files_df = files(
        spark, d1=golden.files(), d2=without_3803, d3={"notes.txt": b"late"}
    )
    request = RunRequest(Mode.CUSTOM_GROUP, ("3803", "3801"))
    outcome = WorkbookRun(files_df, GROUPS, RUN_DATE, request).check()

    assert outcome.refused_deliveries == 1
    assert row_multiset(
        outcome.reports.exceptions.select("delivery_id", "group_name")
    ) == row_multiset([(1, "custom_3803_3801"), (2, "custom_3801")])
    # Customer 200 exists in both folders. With 3803 first, the tax ID mismatch moves to 3801.
    duplicate_customer_df = outcome.reports.mismatch.filter("customer = '200'")
    assert row_multiset(
        duplicate_customer_df.select("delivery_id", "folder")
    ) == row_multiset([(1, "3801")])


def test_staging_reports_leftover_directories_and_cleans_up_on_failure(spark, tmp_path):
    deliveries = Deliveries.load(files(spark, d1=golden.files()), GROUPS)
    leftover = Staging(spark, tmp_path).fill(deliveries)
    with pytest.raises(InterruptedError), Staging(spark, tmp_path) as staging:
        assert staging.leftovers == [leftover.path]
        assert staging.fill(deliveries).master.count() == len(golden.CUSTOMERS)
        assert spark.read.parquet(f"{staging.path}/master/folder=3803").count() == 3
        raise InterruptedError
    assert list(tmp_path.iterdir()) == [Path(leftover.path)]


def test_directory_listing_includes_empty_files_and_delivery_partitions(
    spark, tmp_path
):
    contents_by_path = {
        "Exception.xlsx": b"a",
        "3801/old [1]/Выгрузка 50%+.xlsx": b"b",
        "3801/empty #1%20.xlsx": b"",
        "delivery_id=12/3802/Base.xlsx": b"c",
    }
    directory = write_directory(tmp_path / "вход 1", contents_by_path)
    files_df = with_content(list_directory(spark, directory, 7)).filter("NOT changed")
    assert row_multiset(
        files_df.select("delivery_id", "folder", "file_name", "file_bytes")
    ) == row_multiset(
        [
            (7, None, "Exception.xlsx", b"a"),
            (7, "3801/old [1]", "Выгрузка 50%+.xlsx", b"b"),
            (7, "3801", "empty #1%20.xlsx", b""),
            (12, "3802", "Base.xlsx", b"c"),
        ]
    )


def test_underscore_prefixed_paths_are_not_skipped(spark, tmp_path):
    contents_by_path = golden.files()
    contents_by_path["_old/Exception.xlsx"] = contents_by_path.pop("Exception.xlsx")
    contents_by_path["3801/_BP.xlsx"] = contents_by_path.pop("3801/BP 100%.xlsx")
    contents_by_path["3801/_Base new.xlsx"] = contents_by_path.pop(
        "3801/Выгрузка Base.xlsx"
    )
    contents_by_path["3801/Base old.xlsx"] = contents_by_path["3803/Выгрузка Base.xlsx"]
    directory = write_directory(tmp_path, contents_by_path)
    os.utime(tmp_path / "3801/Base old.xlsx", (0, 0))
    lines_df = (
        WorkbookRun(list_directory(spark, directory), GROUPS, RUN_DATE)
        .check()
        .reports.lines()
    )
    assert row_multiset(lines_df) == row_multiset(
        (1, golden.GROUP, *line) for line in golden.REPORT_LINES
    )


def test_shared_exceptions_override_root_exception_file(spark, tmp_path):
    shared_workbook = xlsx_bytes(
        [("SO", "KUNNR", "Comment"), ("3801", "113", "from head office")]
    )
    write_directory(tmp_path, {"list.xlsx": shared_workbook})
    listing_df = list_directory(spark, write_directory(tmp_path / "in", golden.files()))
    exception_files_df = filter_exception_files(
        with_shared_exceptions(listing_df, tmp_path / "list.xlsx")
    )
    assert row_multiset(
        DecodedFiles.of(exception_files_df).exceptions()
    ) == row_multiset([(1, "3801", "113", "from head office")])


def test_empty_latest_master_does_not_fall_back_to_older_file(spark, tmp_path):
    directory = write_directory(tmp_path, golden.files() | {"3803/new Base.xlsx": b""})
    os.utime(tmp_path / "3803/Выгрузка Base.xlsx", (0, 0))
    status_df = Deliveries.load(list_directory(spark, directory), GROUPS).status
    assert row_multiset(status_df.select("folder", "load_status")) == row_multiset(
        [("3801", "ok"), ("3803", "failed")]
    )


def test_file_changed_after_listing_fails_its_folder(spark, tmp_path):
    listing_df = list_directory(spark, write_directory(tmp_path, golden.files()))
    assert with_content(listing_df).filter("changed").isEmpty()

    os.utime(tmp_path / "3803/PY 100%.xlsx", (0, 0))
    (tmp_path / "3803/ZY 100%.xlsx").unlink()
    changed_df = with_content(listing_df).filter("changed").select("file_id")
    assert row_multiset(changed_df) == row_multiset(
        [("3803/PY 100%.xlsx",), ("3803/ZY 100%.xlsx",)]
    )
    status_df = Deliveries.load(listing_df, GROUPS).status
    assert row_multiset(status_df.select("folder", "load_status")) == row_multiset(
        [("3801", "ok"), ("3803", "failed")]
    )


def test_superseded_master_and_ignored_files_are_never_opened(spark, tmp_path):
    listing_df = listing_with_unreadable_files(spark, tmp_path)
    with pytest.raises(PythonException, match="directory"):
        with_content(listing_df).collect()
    outcome = WorkbookRun(listing_df, GROUPS, RUN_DATE).check()
    expected = [(1, golden.GROUP, *line) for line in golden.REPORT_LINES]
    assert outcome.succeeded and row_multiset(outcome.reports.lines()) == row_multiset(
        expected
    )
    assert list(outcome.stage_totals.values()) == [23, 22, 21, 20, 12]


def test_snapshot_copies_only_required_files_and_reproduces_report(spark, tmp_path):
    listing_df = listing_with_unreadable_files(spark, tmp_path / "in")
    originals = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    snapshots = Snapshots(spark, tmp_path / "out")
    assert snapshots.take(listing_df, GROUPS) == 0
    decision_counts_df = (
        snapshots.contents().groupBy("decision").agg(count("*"), count("sha256"))
    )
    copied_counts = [("exceptions", 1, 1), ("master", 2, 2), ("links", 6, 6)]
    assert row_multiset(decision_counts_df) == row_multiset(
        [*copied_counts, ("superseded", 1, 0), ("ignored", 3, 0)]
    )
    assert {path: path.read_bytes() for path in originals} == originals

    command = f"reconcile-workbooks --snapshot {tmp_path}/out --output {tmp_path}/out"
    assert main(f"{command} --run-date {RUN_DATE}".split()) == ExitStatus.OK
    lines_df = DeliveryReports(spark, tmp_path / "out", RUN_DATE).read().lines()
    assert row_multiset(lines_df) == row_multiset(
        (1, golden.GROUP, *line) for line in golden.REPORT_LINES
    )


def test_snapshot_refreshes_only_changed_deliveries_with_stable_files(spark, tmp_path):
    def write_deliveries(content, *delivery_ids):
        contents_by_path = {
            f"delivery_id={delivery_id}/3801/Base.xlsx": content
            for delivery_id in delivery_ids
        }
        return list_directory(spark, write_directory(tmp_path / "in", contents_by_path))

    snapshots = Snapshots(spark, tmp_path / "out")
    snapshots.take(write_deliveries(b"first", 1, 2, 3), GROUPS)
    paths_before = sorted((tmp_path / "out").rglob("*"))
    rerun_command = (
        f"snapshot --directory {tmp_path}/in --output {tmp_path}/out --groups g=3801"
    )
    assert main(rerun_command.split()) == ExitStatus.OK
    assert sorted((tmp_path / "out").rglob("*")) == paths_before

    listing_df = write_deliveries(b"second", 2, 3)
    write_deliveries(b"still growing", 3)
    assert snapshots.take(listing_df, GROUPS) == 1
    snapshot_df = snapshots.files().select("delivery_id", "file_bytes")
    assert row_multiset(snapshot_df) == row_multiset(
        [(1, b"first"), (2, b"second"), (3, b"first")]
    )


def test_trace_maps_finding_to_source_rows(spark, tmp_path):
    directory = write_directory(tmp_path / "in", golden.files())
    assert (
        main(f"trace --directory {directory} --output {tmp_path}/out".split())
        == ExitStatus.OK
    )
    trace_df = read_trace(spark, tmp_path / "out", "string")
    duplicate_customer_df = trace_df.filter("folder = '3803' AND customer = '200'")
    assert row_multiset(
        duplicate_customer_df.select("evidence", "file_id", "row_ord", "partner")
    ) == row_multiset(
        [
            ("master", "3803/Выгрузка Base.xlsx", 2, ""),
            *(
                (role, f"3803/{role} 100%.xlsx", 2, "200")
                for role in ("BP", "PY", "ZY")
            ),
            ("partner_master", "3801/Выгрузка Base.xlsx", 21, "200"),
        ]
    )


def test_output_file_count_is_bounded_for_many_small_deliveries(spark, tmp_path):
    delivery_ids = range(1, 21)
    files_df = files(
        spark, **{f"d{delivery_id}": golden.files() for delivery_id in delivery_ids}
    )
    reports = WorkbookRun(files_df, GROUPS, RUN_DATE).save(tmp_path).reports
    assert row_multiset(reports.lines()) == row_multiset(
        (delivery_id, golden.GROUP, *line)
        for delivery_id in delivery_ids
        for line in golden.REPORT_LINES
    )
    assert row_multiset(reports.exceptions) == row_multiset(
        (delivery_id, golden.GROUP, "3801", "113", "agreed")
        for delivery_id in delivery_ids
    )
    for table in ("mismatch", "bill_to", "exceptions"):
        parquet_files = list(
            tmp_path.glob(f"deliveries/*/*/table={table}/**/*.parquet")
        )
        assert (
            0
            < len(parquet_files)
            <= int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

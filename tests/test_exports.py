"""Test that CSV and XLSX report exports preserve all values and the line order."""

import csv
import io
import zipfile
from datetime import date
from pathlib import Path
from xml.dom import minidom

import pytest

from tests.support.brute_force import read_sheets
from tests.support.sessions import large_scale_session, explain_plan
from tests.support.tables import row_multiset
from tieout import settings
from tieout.jobs.reconcile import reconcile
from tieout.operators.reports import BILL_TO_REPORT, EXCEPTION_REPORT, LINE_KEY, REPORTS
from tieout.plans.modes import Mode, RunRequest
from tieout.sinks.reports import GroupReports, save_report
from tieout.sinks.text import (
    export_text,
    read_text,
    read_text_lines,
    partition_text_lines,
    write_text,
)
from tieout.sinks.workbooks import export_workbooks, read_sheet_lines, read_sheet_sizes
from tieout.sinks.xlsx import (
    Sheet,
    SheetColumn,
    make_unique_sheet_title,
    write_workbook,
)

RUN_DATE = date(2025, 3, 31)
FOLDERS = ["3801", "3803", "0381"]
# Synthetic values that text formats tend to corrupt.
EDGE_CASE_VALUES = ["007", "", " ", '"', '""', 'a"b', "\\", '\\"', "a,b", "#1", "\t=1 "]
EDGE_CASE_VALUES += ["\r", "\n", "a\r\nb"]


@pytest.fixture(scope="module")
def reports(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    reconcile(
        spark,
        odd_dir,
        output_dir,
        RUN_DATE,
        RunRequest(Mode.ONE_PAIR, group="3801_3803"),
    )
    return GroupReports(spark, output_dir, RUN_DATE).read()


def collect_ordered_lines(reports, report, folder):
    lines = (
        getattr(reports, report.name).filter(f"folder = '{folder}'").orderBy("line_no")
    )
    return [list(line) for line in lines.select(*report.headers).collect()]


def read_csv_parts(path, report, group, folder):
    parts = []
    partition_dir = Path(
        path, f"table={report.name}", f"group_name={group}", f"folder={folder}"
    )
    for part_file in sorted(partition_dir.glob("part=*/*.csv")):
        with part_file.open(encoding="utf-8", newline="") as stream:
            parts.append(list(csv.reader(stream)))
    return parts


def test_csv_parts_have_headers_and_preserve_line_order_per_folder(
    spark, reports, tmp_path
):
    empty_folder_summary = reports.summary.filter("folder = '3801'").replace(
        "3801", "quiet", "folder"
    )
    path = export_text(
        reports._replace(summary=reports.summary.union(empty_folder_summary)),
        tmp_path,
        RUN_DATE,
    )
    exceptions = reports.exceptions.drop("group_name")
    assert row_multiset(read_text(spark, path, EXCEPTION_REPORT)) == row_multiset(
        exceptions
    )
    for report in REPORTS:
        for folder in [*FOLDERS, "quiet"]:
            parts = read_csv_parts(path, report, "3801_3803", folder)
            assert {tuple(part[0]) for part in parts} == {
                tuple(report.headers.values())
            }
            lines = [line for part in parts for line in part[1:]]
            assert lines == collect_ordered_lines(reports, report, folder)


def test_edge_case_values_round_trip_through_multipart_text_export(spark, tmp_path):
    large_spark = large_scale_session(spark)
    large_spark.conf.set(settings.LINES_PER_PART.key, "3")
    report = BILL_TO_REPORT
    path = str(tmp_path)
    partition_cols = LINE_KEY[:2]
    rows = [
        ("g", "f", n, *[value] * len(report.headers))
        for n, value in enumerate(EDGE_CASE_VALUES, 1)
    ]
    lines = large_spark.createDataFrame(rows, [*LINE_KEY, *report.headers])
    write_text(lines, report, path, partition_cols)
    assert row_multiset(
        read_text_lines(large_spark, path, report, partition_cols).select(lines.columns)
    ) == row_multiset(rows)
    parts = read_csv_parts(path, BILL_TO_REPORT, "g", "f")
    expected = [[value] * len(BILL_TO_REPORT.headers) for value in EDGE_CASE_VALUES]
    assert len(parts) > 1
    assert [line for part in parts for line in part[1:]] == expected
    assert row_multiset(read_text(large_spark, path, BILL_TO_REPORT)) == row_multiset(
        expected
    )


def test_text_export_avoids_global_sort(reports):
    sections = [
        (getattr(reports, report.name), report, LINE_KEY[:2]) for report in REPORTS
    ]
    sections.append((reports.numbered_exceptions(), EXCEPTION_REPORT, LINE_KEY[:1]))
    for section in sections:
        plan = explain_plan(partition_text_lines(*section, reports.summary))
        assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def test_many_small_deliveries_are_distributed_across_partitions(spark):
    column_exprs = [f"'' AS {name}" for name in EXCEPTION_REPORT.headers]
    lines = spark.range(400).selectExpr(
        "id AS delivery_id", "1L AS line_no", *column_exprs
    )
    partitioned_df = partition_text_lines(lines, EXCEPTION_REPORT, ["delivery_id"])
    partition_ids = [
        pid for (pid,) in partitioned_df.selectExpr("spark_partition_id()").collect()
    ]
    assert (
        len(partition_ids) == 800
        and max(map(partition_ids.count, set(partition_ids))) < 200
    )


def test_folder_partition_values_round_trip_as_strings(spark, tmp_path):
    rows = [("1e3", folder, 1) for folder in ["0381", "", "a/b=c", "2025-03-31", "50%"]]
    lines = spark.createDataFrame(
        rows, "group_name string, folder string, line_no bigint"
    )
    assert row_multiset(save_report(lines, tmp_path)) == row_multiset(rows)


def test_workbook_has_two_sheets_per_folder_and_an_exception_sheet(reports, tmp_path):
    (file,) = Path(export_workbooks(reports, tmp_path / "отчёты 1", RUN_DATE)).rglob(
        "*.xlsx"
    )
    sheets = read_sheets(file.read_bytes())

    assert file.name == "Partner check 3801_3803 31.03.2025.xlsx"
    expected_sheets = {
        f"{folder} {report.topic}": (report, folder)
        for report in REPORTS
        for folder in FOLDERS
    }
    assert list(sheets) == [*expected_sheets, "Exception"]
    for title, (report, folder) in expected_sheets.items():
        width = len(report.headers)
        header, *lines = [
            cells + [""] * (width - len(cells)) for cells in sheets[title].values()
        ]
        assert header == list(report.headers.values())
        assert lines == collect_ordered_lines(reports, report, folder)
    assert sheets["Exception"][1] == ["SO", "Customer", "Comment OM"]
    assert len(sheets["Exception"]) == 1 + reports.exceptions.count()


def test_export_splits_into_volumes_when_sheet_row_limit_is_exceeded(
    spark, reports, tmp_path, caplog
):
    unsplit_path = export_workbooks(reports, tmp_path, RUN_DATE)
    split_path = export_workbooks(reports, tmp_path, RUN_DATE, lines_per_volume=10)
    volumes = [
        read_sheets(file.read_bytes()) for file in Path(split_path).rglob("*.xlsx")
    ]
    assert len(volumes) > 2
    assert max(len(rows) for sheets in volumes for rows in sheets.values()) == 1 + 10
    assert row_multiset(read_sheet_sizes(spark, split_path)) == row_multiset(
        read_sheet_sizes(spark, unsplit_path)
    )
    unsplit_lines = read_sheet_lines(spark, unsplit_path, ["group_name"])
    assert row_multiset(
        read_sheet_lines(spark, split_path, ["group_name"], 10)
    ) == row_multiset(unsplit_lines)
    assert f"group_name='3801_3803', volumes={len(volumes)}" in caplog.text


def test_workbook_xml_is_well_formed_with_special_characters():
    cells = ["<a> & {0}", "a\r\nb", "bell\x07"]
    columns = [SheetColumn("Cust&BP", 10, "green")] * len(cells)
    stream = io.BytesIO()
    write_workbook(stream, [Sheet(1, 'R&D "1"', columns, [cells], bytes_at_most=2**32)])

    with zipfile.ZipFile(stream) as archive:
        for name in archive.namelist():
            minidom.parseString(archive.read(name))
    assert read_sheets(stream.getvalue()) == {
        'R&D "1"': {1: ["Cust&BP"] * 3, 2: ["<a> & {0}", "a\r\nb", "bell_x0007_"]}
    }


def test_blank_cells_keep_position_and_style_but_store_no_text():
    columns = [SheetColumn("BP", 10, "blue")] * 4
    stream = io.BytesIO()
    write_workbook(
        stream, [Sheet(1, "lines", columns, [["", "a", "", " "]], bytes_at_most=1000)]
    )
    with zipfile.ZipFile(stream) as archive:
        sheet = minidom.parseString(archive.read("xl/worksheets/sheet1.xml"))
    cells = sheet.getElementsByTagName("row")[1].childNodes
    assert [cell.hasChildNodes() for cell in cells] == [False, True, False, True]
    assert {cell.getAttribute("s") for cell in cells} == {"3"}
    assert read_sheets(stream.getvalue())["lines"][2] == ["", "a", "", " "]


def test_sheet_titles_are_valid_and_unique():
    long_title = "x" * 40
    assert make_unique_sheet_title("[a/b]: c?", []) == "a b   c"
    assert make_unique_sheet_title("a", ["a", "a 2"]) == "a 3"
    assert make_unique_sheet_title(long_title, []) == long_title[:31]
    assert (
        make_unique_sheet_title(long_title, [long_title[:31]]) == long_title[:29] + " 2"
    )

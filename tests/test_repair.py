"""Tests for workbook repair. The corruption applied to the golden files is synthetic."""

from datetime import date
from xml.sax.saxutils import escape

from tests.support import golden
from tests.support.brute_force import WorkbookModel
from tests.support.tables import row_multiset, read_rows, write_tables
from tests.support.workbooks import salvaged, write_directory
from tieout.cli import ExitStatus, main
from tieout.jobs.repair import repair_files
from tieout.queries.workbooks import delivery_repair
from tieout.sinks.reports import DeliveryReports
from tieout.sources import salvage as salvaging
from tieout.sources.tables import read_table
from tieout.sources.xlsx import iter_first_sheet_rows


def workbook_to_html(workbook: bytes) -> bytes:
    rows = (
        "".join(f"<td>{escape(cell)}</td>" for cell in row)
        for _, row in iter_first_sheet_rows(workbook)
    )
    return f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>".encode()


def test_repair_recovers_complete_files_and_fails_folders_with_partial_files(
    spark, tmp_path
):
    files = golden.files()
    files["3801/_new Base.xlsx"] = workbook_to_html(
        files.pop("3801/Выгрузка Base.xlsx")
    )
    files["3803/BP 100%.xlsx"] = files["3803/BP 100%.xlsx"][:-30]
    files["3802/Base.xlsx"] = files["3801/_new Base.xlsx"][:-30]
    input_dir = write_directory(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    command = (
        f"repair --directory {input_dir} --output {output_dir} --run-date 2025-03-31"
    )
    assert main(command.split()) == ExitStatus.FAILED

    def read_file_list(name):
        (path,) = output_dir.rglob(name)
        return row_multiset(
            spark.read.parquet(str(path)).select("file_id", "original_format")
        )

    lines = DeliveryReports(spark, output_dir, date(2025, 3, 31)).read().lines()
    assert row_multiset(lines) == row_multiset(
        (1, golden.GROUP, *line) for line in golden.REPORT_LINES
    )
    assert read_file_list("rewritten") == row_multiset(
        [("3801/_new Base.xlsx", "html_or_xml"), ("3803/BP 100%.xlsx", "xlsx_zip")]
    )
    assert read_file_list("to_export_again") == row_multiset(
        [("3802/Base.xlsx", "html_or_xml")]
    )
    assert all(
        (tmp_path / "in" / path).read_bytes() == data for path, data in files.items()
    )


def test_only_sparse_markup_rows_are_shuffled_per_cell(spark, monkeypatch):
    shuffled_texts = []
    original_from_cells = salvaging._from_cells

    def spy_from_cells(cells):
        shuffled_texts.extend(row.text for row in cells.collect())
        return original_from_cells(cells)

    monkeypatch.setattr(salvaging, "_from_cells", spy_from_cells)
    rows = [
        "<Cell>a &amp; b</Cell><Cell/><Cell><b>c</b></Cell><Cell/>",
        "<Cell/>",
        '<Cell>d</Cell><Cell ss:Index="3">e</Cell>',
    ]
    document = f"<Table>{''.join(f'<Row>{row}</Row>' for row in rows)}</Table>"
    (recovered,) = salvaged(spark, [document.encode()])
    assert recovered.rows == [(1, ["a & b", "", "c"]), (3, ["d", "", "e"])]
    assert sorted(shuffled_texts) == ["d", "e"]


def test_sample_repair_matches_reference_model_before_and_after(
    spark, sample_dir, tmp_path
):
    repair_summary = delivery_repair(spark, sample_dir, str(tmp_path / "out")).collect()
    repaired_dir = next((tmp_path / "out").rglob("workbooks.parquet")).parent
    original = read_rows(sample_dir, "mixed_workbooks")
    repaired = read_rows(repaired_dir, "workbooks")
    groups = read_rows(sample_dir, "org_groups")
    before, after = (
        WorkbookModel(write_tables(tmp_path / name, workbooks=files, org_groups=groups))
        for name, files in (("before", original), ("after", repaired))
    )
    assert row_multiset(row[:4] for row in repair_summary) == row_multiset(
        row[:4] for row in before.workbook_load_status
    )
    assert row_multiset(
        (*row[:2], row.status_after, *row[7:]) for row in repair_summary
    ) == row_multiset(
        (row[0], row[2], row[4], *row[6:8]) for row in after.delivery_summary
    )
    for row in repair_summary:
        assert row.unreadable_files == after.unreadable_files(*row[:2])
        assert row.repaired_files + row.unreadable_files == before.unreadable_files(
            *row[:2]
        )

    original_bytes = {file["file_id"]: file["file_bytes"] for file in original}
    rewritten = [
        file
        for file in repaired
        if file["file_bytes"] != original_bytes[file["file_id"]]
    ]
    assert len(rewritten) > len(repaired) / 2
    recovered = salvaged(spark, [original_bytes[file["file_id"]] for file in rewritten])
    for file, salvage in zip(rewritten, recovered):
        assert list(iter_first_sheet_rows(file["file_bytes"])) == salvage.rows
    second_repair = repair_files(
        read_table(spark, repaired_dir, "workbooks"), tmp_path / "again"
    )
    assert second_repair.rewritten.isEmpty()

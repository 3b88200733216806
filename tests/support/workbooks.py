"""Build test workbook files that match the formats written by real spreadsheet applications."""

import io
import struct
import zipfile
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import SparkSession

from tieout.sources.salvage import Salvage

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
FIRST_SHEET_PATH = "xl/worksheets/sheet2.xml"
OLE_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")


class NumericCell(str):
    """The raw text value of a numeric cell."""


class SalvageResult(NamedTuple):
    rows: list[tuple[int, list[str]]]
    recovery: str
    loss: str | None


def salvaged(spark: SparkSession, contents: Sequence[bytes]) -> list[SalvageResult]:
    """Salvage each file and return the results in input order."""
    files = pa.table({"file_id": range(len(contents)), "file_bytes": contents})
    salvage = Salvage.of(spark.createDataFrame(files))
    results = [
        SalvageResult([], row.recovery, row.loss)
        for row in sorted(salvage.outcomes.collect())
    ]
    for file_id, row_number, cells in sorted(salvage.rows.collect()):
        results[file_id].rows.append((row_number, cells))
    return results


def zip_bytes(parts: dict[str, str], compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w", compression) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return stream.getvalue()


def workbook_parts(
    sheet_data: str, shared_strings: Sequence[str] = ()
) -> dict[str, str]:
    """Build the XML parts of a workbook, deliberately storing the first sheet as `sheet2.xml`."""
    relationships = {
        "worksheets/sheet2.xml": "worksheet",
        "/xl/worksheets/sheet1.xml": "worksheet",
    }
    if shared_strings:
        relationships["sharedStrings.xml"] = "sharedStrings"
    rels_xml = "".join(
        f'<Relationship Id="r{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (target, rel_type) in enumerate(relationships.items())
    )
    sheet_template = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>%s</sheetData></worksheet>'
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets><sheet name="Data" r:id="r0"/>'
            '<sheet name="Draft" r:id="r1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        "xl/worksheets/sheet1.xml": sheet_template % "<row><c><v>1</v></c></row>",
        FIRST_SHEET_PATH: sheet_template % sheet_data,
    }
    if shared_strings:
        items_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{items_xml}</sst>'
        )
    return parts


def sheet_parts(
    rows: Sequence[Sequence[str | None]], string_mode: str = "shared"
) -> dict[str, str]:
    """Build workbook parts with `shared`, `inline` or `formatted` strings, omitting None cells."""
    shared_strings: list[str] = []

    def render_cell(address: str, text: str) -> str:
        if isinstance(text, NumericCell):
            return f'<c r="{address}"><v>{text}</v></c>'
        segments = [
            escape(segment, {"\r": "&#13;"}) for segment in (text[:2], text[2:])
        ]
        if string_mode == "inline":
            return f'<c r="{address}" t="inlineStr"><is><t>{"".join(segments)}</t></is></c>'
        runs = "".join(
            f"<r><rPr><b/></rPr><t>{segment}</t></r>" for segment in segments
        )
        shared_strings.append(
            runs if string_mode == "formatted" else f"<t>{''.join(segments)}</t>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence[str | None]) -> str:
        non_null = [
            (column, text) for column, text in enumerate(values) if text is not None
        ]
        cells = "".join(
            render_cell(f"{_column_letters(column)}{row_number}", text)
            for column, text in non_null
        )
        return f'<row r="{row_number}">{cells}</row>' if cells else ""

    return workbook_parts(
        "".join(render_row(*item) for item in enumerate(rows, start=1)), shared_strings
    )


def xlsx_bytes(
    rows: Sequence[Sequence[str | None]], string_mode: str = "shared"
) -> bytes:
    return zip_bytes(sheet_parts(rows, string_mode))


def truncated_sheet_bytes(rows: Sequence[Sequence[str]], intact_rows: int) -> bytes:
    """Build a valid ZIP archive whose first sheet is truncated mid-row."""
    parts = sheet_parts(rows, "inline")
    end_offset = parts[FIRST_SHEET_PATH].index(f'<row r="{intact_rows + 1}">') + 20
    return zip_bytes(parts | {FIRST_SHEET_PATH: parts[FIRST_SHEET_PATH][:end_offset]})


def write_directory(directory: Path, contents_by_path: dict[str, bytes]) -> str:
    for path, content in contents_by_path.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def biff_record(record_type: int, payload: bytes) -> bytes:
    return struct.pack("<HH", record_type, len(payload)) + payload


def xls_bytes(shared_records: bytes, cell_records: bytes) -> bytes:
    """Build a legacy XLS file from BIFF records. Small workbooks are stored in the mini stream."""
    bof = biff_record(0x0809, bytes(16))
    eof = biff_record(0x000A, b"")
    sheet_offset = len(bof) + 4 + 9 + len(shared_records) + len(eof)
    sheet_record = biff_record(
        0x0085, struct.pack("<IHBB", sheet_offset, 0, 1, 0) + b"S"
    )
    stream = bof + sheet_record + shared_records + eof + bof + cell_records + eof

    def build_sector_chain(
        first_sector: int, length: int, sector_size: int
    ) -> list[int]:
        return [*range(first_sector + 1, first_sector + -(-length // sector_size)), -2]

    def pack_sector(sector_ids: list[int], size: int = 512) -> bytes:
        return struct.pack(f"<{len(sector_ids)}i", *sector_ids).ljust(size, b"\xff")

    def pack_dir_entry(name: str, start_sector: int, length: int) -> bytes:
        return struct.pack(
            "<64s52xII4x", name.encode("utf-16-le"), start_sector, length
        )

    # Sector 0 is the FAT, 1 the directory and 2 the mini FAT; data starts at sector 3.
    padded = stream.ljust(-(-len(stream) // 512) * 512, b"\0")
    start_sector = 0 if len(stream) < 4096 else 3
    directory = pack_dir_entry("Root Entry", 3, len(padded)) + pack_dir_entry(
        "Workbook", start_sector, len(stream)
    )
    header = OLE_SIGNATURE + struct.pack(
        "<22xHH10x8i", 9, 6, 1, 1, 0, 4096, 2, 1, -2, 0
    )
    return (
        header
        + pack_sector([0], 436)
        + pack_sector([-3, -2, -2, *build_sector_chain(3, len(stream), 512)])
        + directory.ljust(512, b"\0")
        + pack_sector(build_sector_chain(0, min(len(stream), 4096), 64))
        + padded
    )


def _column_letters(column: int) -> str:
    return (_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )

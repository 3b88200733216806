"""Tests for decoding valid workbooks and salvaging corrupt ones. The corruption is synthetic."""

import re
import struct
import subprocess
import sys
import zipfile
from pathlib import Path
from random import Random

import pytest

from tests.support import workbooks
from tests.support.golden import workbook_rows
from tests.support.tables import arrow_table, row_multiset
from tests.support.workbooks import (
    NumericCell,
    biff_record,
    salvaged,
    xlsx_bytes,
    zip_bytes,
)
from tieout.jobs.scan import recover_workbooks, scan_workbooks
from tieout.queries.workbooks import damaged_workbook_recovery, workbook_scan
from tieout.sources import xlsx
from tieout.sources.fragments import LOST_CELL_PLACEHOLDER
from tieout.sources.workbooks import (
    ROWS_PER_BATCH,
    decode_files,
    is_leading_record,
    filter_readable,
)

LINKS = [["KUNNR", "KTONR"], *([str(7919 * n % 10007), str(n)] for n in range(400))]
NUMBERED_LINKS = list(enumerate(LINKS, start=1))


def read_first_sheet(content):
    return list(xlsx.iter_first_sheet_rows(content))


def salvage_rows(spark, *contents):
    return [result.rows for result in salvaged(spark, contents)]


def files(spark, **contents):
    contents_by_path = {
        f"3801/{name}.xlsx": content for name, content in contents.items()
    }
    return spark.createDataFrame(
        arrow_table("workbooks", workbook_rows(contents_by_path))
    )


@pytest.mark.parametrize("strings", ["shared", "inline", "formatted"])
def test_preserves_cell_text_and_position(strings):
    wide_row = [None] * 27 + ["past Z"]
    rows = [[], [" a&b <c>\r\n", None, "NULL", ""], ["", None], wide_row]
    assert read_first_sheet(xlsx_bytes(rows, strings)) == [
        (2, [" a&b <c>\r\n", "", "NULL"]),
        (4, [""] * 27 + ["past Z"]),
    ]


def test_normalizes_integer_values_to_plain_digits():
    expected = {
        "7.701234567E+9": "7701234567",
        "12.0": "12",
        "-0": "0",
        "12345678901234567891": "12345678901234567891",
        "1.5": "1.5",
        "1E+999999": "1E+999999",
        "NaN": "NaN",
        "INF": "INF",
    }
    assert read_first_sheet(xlsx_bytes([[*map(NumericCell, expected)]])) == [
        (1, [*expected.values()])
    ]


def test_decodes_mixed_cell_types_without_addresses():
    cells = (
        '<c t="b"><v>1</v></c><c/><c t="str"><f>A1</f><v>1.0</v></c><c t="e"><v>#N/A</v></c>'
        '<c t="s"><v>0</v></c>'
    )
    parts = workbooks.workbook_parts(
        f"<row/><row>{cells}</row>", ["<t>a</t><rPh><t>b</t></rPh>"]
    )
    assert read_first_sheet(zip_bytes(parts)) == [(2, ["1", "", "1.0", "#N/A", "a"])]


def test_scan_reads_multi_batch_sheet_and_only_flags_truncated_sheet(spark, caplog):
    long_sheet = xlsx_bytes([[str(i)] for i in range(2 * ROWS_PER_BATCH + 1)])
    truncated_sheet = workbooks.truncated_sheet_bytes(LINKS, intact_rows=300)
    scanned_df = scan_workbooks(
        files(spark, long=long_sheet, broken=truncated_sheet, blank=xlsx_bytes([]))
    )
    expected_rows = [
        (1000, i + 1, [str(i)], True) for i in range(2 * ROWS_PER_BATCH + 1)
    ]
    assert row_multiset(scanned_df) == row_multiset(
        [*expected_rows, (1001, 0, [], False)]
    )
    assert "file_name='broken.xlsx', file_format='xlsx_zip'" in caplog.text


def test_accepts_out_of_order_rows_but_rejects_duplicate_row_numbers(spark):
    def build_workbook(*row_numbers):
        rows = "".join(f'<row r="{n}"><c><v>{n}</v></c></row>' for n in row_numbers)
        return zip_bytes(workbooks.workbook_parts(rows))

    decoded_df = decode_files(
        files(spark, shuffled=build_workbook(5, 2, 9), repeated=build_workbook(1, 2, 2))
    )
    leading_df = decoded_df.filter(is_leading_record()).select(
        "row_ord", "data_rows", "error"
    )
    assert row_multiset(leading_df) == row_multiset(
        [(2, 2, None), (0, 0, "ValueError: Row 2 is stored twice")]
    )
    assert row_multiset(filter_readable(decoded_df).select("cells")) == row_multiset(
        [(["2"],), (["5"],), (["9"],)]
    )


def test_decoding_million_rows_peaks_below_100_mb(tmp_path):
    n_rows = 1_000_000
    rows = "".join(f'<row><c t="s"><v>{i}</v></c></row>' for i in range(n_rows))
    shared_strings = [f"<t>Customer {i}</t>" for i in range(n_rows)]
    (tmp_path / "long.xlsx").write_bytes(
        zip_bytes(workbooks.workbook_parts(rows, shared_strings))
    )
    command = [
        sys.executable,
        "-m",
        "tests.support.decoding_memory",
        tmp_path / "long.xlsx",
    ]
    output = subprocess.check_output(command, cwd=Path(__file__).parents[1])
    decoded_rows, peak_bytes = map(int, output.split())
    assert decoded_rows == n_rows and peak_bytes < 100_000_000


@pytest.mark.parametrize("count", [11, 1001])
def test_scan_writes_all_unreadable_file_names_to_table(spark, caplog, count):
    scan_workbooks(files(spark, **{str(i): b"junk" for i in range(count)}))
    unreadable_df = spark.read.parquet(
        re.search(r"all listed in (\S+)", caplog.text)[1]
    )
    assert row_multiset(unreadable_df.select("file_name")) == row_multiset(
        (f"{i}.xlsx",) for i in range(count)
    )


def test_memory_error_is_not_treated_as_corruption():
    with pytest.raises(MemoryError), xlsx.noting_damage():
        raise MemoryError


def test_salvages_sheet_when_sheet_list_is_truncated(spark):
    parts = workbooks.sheet_parts(LINKS)
    workbook_path = "xl/workbook.xml"
    other_sheet_path = "xl/worksheets/sheet1.xml"
    trailing_parts = {
        name: parts.pop(name) for name in (other_sheet_path, workbook_path)
    }
    archive = zip_bytes(parts | trailing_parts, zipfile.ZIP_STORED)

    offsets = archive.index(b'<sheet name="Draft"'), archive.index(
        workbook_path.encode()
    )
    resolved, inferred = salvaged(spark, [archive[:offset] for offset in offsets])
    assert (resolved.rows, resolved.recovery) == (NUMBERED_LINKS, "whole")
    assert (inferred.rows, inferred.recovery) == (NUMBERED_LINKS, "partial")
    assert "order of the sheets" in inferred.loss


def test_salvages_truncated_or_malformed_sheet_up_to_last_complete_row(spark):
    parts = workbooks.sheet_parts(LINKS, "inline")
    parts[workbooks.FIRST_SHEET_PATH] = parts[workbooks.FIRST_SHEET_PATH].replace(
        '<c r="B5"', "<<"
    )
    results = salvage_rows(
        spark, workbooks.truncated_sheet_bytes(LINKS, 300), zip_bytes(parts)
    )
    assert results == [NUMBERED_LINKS[:300], NUMBERED_LINKS[:4]]


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_longer_archive_prefix_recovers_more_correct_rows(spark, method):
    archive = zip_bytes(workbooks.sheet_parts(LINKS, "inline"), method)
    results = salvage_rows(
        spark, *(archive[: len(archive) * n // 10 - 1] for n in range(1, 11))
    )
    assert all(rows == NUMBERED_LINKS[: len(rows)] for rows in results)
    assert 0 < len(results[4]) < len(results[7]) < len(results[9]) == len(LINKS)


def test_missing_shared_strings_are_replaced_with_placeholder(spark):
    archive = xlsx_bytes(
        [
            ["KUNNR", "KTONR"],
            [NumericCell("1"), "K2"],
            [NumericCell("3"), NumericCell("4")],
        ]
    )
    (rows,) = salvage_rows(spark, archive[: archive.index(b"xl/sharedStrings.xml")])
    assert rows == [
        (1, [LOST_CELL_PLACEHOLDER] * 2),
        (2, ["1", LOST_CELL_PLACEHOLDER]),
        (3, ["3", "4"]),
    ]


def test_character_references_are_unescaped_once(spark):
    cell = "&#1025;&#x1F600;&#xFEFF;&nbsp;&apos;&amp;lt; R&D &unknown; &#xD800;"
    (rows,) = salvage_rows(spark, f"<table><tr><td>{cell}</td></tr></table>".encode())
    assert rows == [(1, ["Ё😀\ufeff\xa0'&lt; R&D &unknown; &#xD800;"])]


@pytest.mark.parametrize(
    "text",
    [
        ' <html><table><TR><th>SO<br></th><td/><td class="x">Имя</td></TR><tr></tr>'
        "<tr><td>007</td><td></td><td><b>A</b> &amp; B; C</td></tr><tr><td>cut o",
        '<?xml version="1.0"?><Workbook><Table><Row><Cell><Data>SO</Data></Cell>'
        '<Cell ss:Index="3"><Data>Имя</Data></Cell></Row><Row/><Row><Cell><Data>007</Data></Cell>'
        "<Cell/><Cell><Data>A &amp; B; C</Data></Cell></Row></Table>"
        "<Table><Row><Cell>second sheet</Cell></Row></Table></Workbook>",
        'SO;;Имя\r\n\r\n007;;"A & B; C";\r\n',
    ],
    ids=["html", "xml", "delimited"],
)
def test_salvages_markup_and_delimited_text_in_common_encodings(spark, text):
    expected = [(1, ["SO", "", "Имя"]), (3, ["007", "", "A & B; C"])]
    contents = map(text.encode, ["utf-8", "utf-8-sig", "utf-16", "cp1251"])
    assert salvage_rows(spark, *contents) == [expected] * 4


@pytest.mark.parametrize("padding", [0, 5000], ids=["mini stream", "own sectors"])
def test_salvages_legacy_xls_workbook(spark, padding):
    # The second string is rich text and switches from 8-bit to UTF-16 in the CONTINUE record.
    sst_payload = struct.pack("<8xHB5sHBH2s", 5, 0, b"KUNNR", 5, 0x08, 1, b"AO")
    shared_records = biff_record(0x00FC, sst_payload) + biff_record(
        0x003C,
        b"\x01"
        + " Ёж".encode("utf-16-le")
        + bytes(4)
        + struct.pack("<HB1s", 1, 0, b"M"),
    )
    cells = [
        (0x00FD, struct.pack("<HH2xI", 0, 0, 0)),
        (0x0204, struct.pack("<HH2xHB4s", 0, 1, 4, 0, b"Name")),
        (0x0203, struct.pack("<HH2xd", 1, 0, 7701234567)),
        (0x00FD, struct.pack("<HH2xI", 1, 1, 1)),
        (0x00FD, struct.pack("<HH2xI", 1, 2, 2)),
        (0x027E, struct.pack("<HH2xi", 3, 0, 42 << 2 | 2)),
        (0x00BD, struct.pack("<HH2xi2xIH", 3, 2, -150 << 2 | 3, 0x40000000, 3)),
        (0x00EC, bytes(padding)),
    ]
    content = workbooks.xls_bytes(
        shared_records, b"".join(biff_record(*cell) for cell in cells)
    )
    assert salvage_rows(spark, content)[0] == [
        (1, ["KUNNR", "Name"]),
        (2, ["7701234567", "AO Ёж", "M"]),
        (4, ["42", "", "-1.5", "2"]),
    ]


def test_salvage_does_not_raise_on_fuzzed_input(spark):
    rng = Random(0)
    signatures = [b"", b"PK\x03\x04", workbooks.OLE_SIGNATURE, b"<tr>"]
    tokens = [
        b"<td>",
        b"</td>",
        b"<tr>",
        b"</tr>",
        b"&#",
        b"9",
        b";",
        b'"',
        b"\n",
        b"\r",
        b"\0",
    ]
    payloads = [
        b"".join(rng.choices([*tokens, rng.randbytes(3)], k=n // 8)) for n in range(400)
    ]
    results = salvage_rows(
        spark, *(signatures[i % 4] + payload * 30 for i, payload in enumerate(payloads))
    )
    assert len(results) == len(payloads) and all(
        cells[-1] for rows in results for _, cells in rows
    )


def test_recovery_covers_exactly_the_unreadable_files(spark):
    mixed_workbook = xlsx_bytes([[NumericCell("1"), "K2"]])
    files_df = files(
        spark,
        sound=xlsx_bytes(LINKS),
        text=b"KUNNR;KTONR",
        table=b"<table><tr><td>KUNNR</td></tr></table>",
        cut=mixed_workbook[: mixed_workbook.index(b"xl/sharedStrings.xml")],
        empty=b"",
    )
    assert row_multiset(
        recover_workbooks(files_df).select("file_name", "row_ord", "recovery")
    ) == row_multiset(
        [
            ("table.xlsx", 1, "whole"),
            ("text.xlsx", 1, "partial"),
            ("cut.xlsx", 1, "partial"),
            ("empty.xlsx", 0, "none"),
        ]
    )


def test_recovers_rows_from_sample_data(spark, sample_dir):
    recovered_df = damaged_workbook_recovery(spark, sample_dir)
    unreadable_df = workbook_scan(spark, sample_dir).filter("NOT readable")
    assert row_multiset(recovered_df.select("file_id").distinct()) == row_multiset(
        unreadable_df.select("file_id")
    )
    recovered_xlsx_df = recovered_df.filter(
        "recovery != 'none' AND file_format = 'xlsx_zip'"
    )
    assert (
        sum(
            LOST_CELL_PLACEHOLDER not in row.cells
            for row in recovered_xlsx_df.collect()
        )
        > 10
    )

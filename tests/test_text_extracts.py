"""Tests for delimited text extracts. The edge-case and malformed files are synthetic."""

import csv
import io
import os
from datetime import date
from random import Random

import pytest

from tests.support import golden
from tests.support.sessions import explain_plan
from tests.support.tables import row_multiset
from tests.support.workbooks import write_directory
from tieout import settings
from tieout.cli import ExitStatus, main
from tieout.errors import InputError
from tieout.groups import OrgGroups
from tieout.jobs.text_run import run_text_with_lineage
from tieout.plans import text_extracts
from tieout.sinks.reports import GroupReports
from tieout.sources.delimited import Dialect, read_delimited
from tieout.sources.xlsx import iter_first_sheet_rows

GROUPS = OrgGroups.of({golden.GROUP: ["3801", "3803"]})
RUN_DATE = date(2025, 3, 31)
FRAGMENTS = [
    "007",
    " ",
    '"',
    '""',
    ",",
    ";",
    "\\",
    "\n",
    "\r\n",
    "\n\n",
    "#",
    "\0",
    "Ёж",
    "😀",
    "",
]


def to_delimited_text(rows, **dialect) -> str:
    stream = io.StringIO()
    csv.writer(stream, **dialect).writerows(rows)
    return stream.getvalue()


def golden_texts(encoding="utf-8", **dialect) -> dict[str, bytes]:
    sheets = {
        path: [row for _, row in iter_first_sheet_rows(data)]
        for path, data in golden.files().items()
    }
    return {
        path.replace(".xlsx", ".csv"): to_delimited_text(rows, **dialect).encode(
            encoding
        )
        for path, rows in sheets.items()
    }


def read(spark, folder, contents, dialect=Dialect()):
    by_path = {
        f"файл [{number}] 5%+{{a}}.csv": data for number, data in enumerate(contents)
    }
    write_directory(folder, by_path)
    return read_delimited(spark, [f"file:{folder}/{path}" for path in by_path], dialect)


@pytest.mark.parametrize("split_bytes", [700, 2**20])
def test_preserves_cells_and_line_numbers_for_any_split_size(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    rng = Random(0)
    contents = []
    expected = []
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    for sheet_id, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        text = "﻿\n" + to_delimited_text(
            [["OrBlk", "two\nlines", "OrBlk"]], quoting=quoting
        )
        for _ in range(200):
            cells = [
                "".join(rng.choices(FRAGMENTS, k=3)) for _ in range(rng.randint(2, 5))
            ]
            expected.append((sheet_id, text.count("\n") + 1, cells))
            text += to_delimited_text([cells], quoting=quoting)[:-2] + rng.choice(
                ["\n", "\r\n", "\n\r\n"]
            )
        contents.append(text.rstrip("\r\n").encode())
    headers, rows = read(session, tmp_path, contents)
    assert row_multiset(rows) == row_multiset(expected)
    header = ["OrBlk", "two\nlines", "OrBlk"]
    assert row_multiset(headers.select("header_cells", "error")) == row_multiset(
        [(header, None)] * 2
    )


@pytest.mark.parametrize("line_ends", [1, 3, 30])
def test_multiline_rows_add_no_downstream_shuffle(spark, tmp_path, line_ends):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.BROADCAST_ROWS.key, "10")
    input_rows = [["1", "plain"], ["2", "x\n" * line_ends], ["3", "plain"]]
    _, rows = read(
        session, tmp_path, [to_delimited_text([["a", "b"], *input_rows]).encode()]
    )
    assert "hashpartitioning" not in explain_plan(rows)
    assert [row.cells for row in rows.orderBy("row_ord").collect()] == input_rows


def test_keeps_unescaped_quotes_as_text_and_reports_malformed_files(spark, tmp_path):
    long_cell = '"\n' * 20_000
    contents = [
        'a,b\n1,ООО "ТД "Ёж"\n2,"Ёж" и 5" диск\n'.encode(),
        to_delimited_text([["a"], [long_cell]]).encode(),
        b'a,b\n1,2\n3,"never closed\n4,5\n',
        "a,b\n1,Ёж\n".encode("cp1251"),
        b"",
    ]
    headers, rows = read(spark, tmp_path, contents)
    assert row_multiset(rows.filter("sheet_id < 2").select("cells")) == row_multiset(
        [(["1", 'ООО "ТД "Ёж"'],), (["2", '"Ёж" и 5" диск'],), ([long_cell],)]
    )
    errors = [
        None,
        None,
        "the quotes do not pair up from line 3",
        "the file is not utf-8",
    ]
    assert row_multiset(headers.select("sheet_id", "error")) == row_multiset(
        enumerate(errors)
    )
    with pytest.raises(InputError):
        Dialect('"')


def test_text_run_matches_workbook_report_without_python_workers(
    spark, tmp_path, monkeypatch
):
    by_path = golden_texts()
    header, *rows = by_path.pop("3801/Выгрузка Base.csv").splitlines(keepends=True)
    # The first of customer 100's two rows is in the part file whose name sorts first.
    parts = {"b.csv": header + b"".join(rows[1:]), "a.csv": header + rows[0]}
    parts |= dict.fromkeys(["c.csv", "_SUCCESS"], b"")
    by_path |= {
        f"3801/Base in parts.csv/{name}": content for name, content in parts.items()
    }
    by_path["3801/Base old.csv"] = by_path["3801/notes.csv"] = b'"never closed'
    directory = write_directory(tmp_path / "in", by_path)
    os.utime(tmp_path / "in/3801/Base old.csv", (0, 0))

    monkeypatch.setattr(
        spark.sparkContext, "pythonExec", "there is no Python for the tasks"
    )
    lines = run_text_with_lineage(spark, directory, GROUPS, tmp_path / "out", RUN_DATE)
    assert row_multiset(
        lines.drop("group_name", "name", "tax_id", "source_row")
    ) == row_multiset(golden.REPORT_LINES)
    lineage = lines.filter("customer IN ('103', '200')").select(
        "name", "tax_id", "source_row"
    )
    assert row_multiset(lineage) == row_multiset(
        [("Shop 103", "7700000001", 5), ("Shop 200 B", "7700000005", 1)]
    )


def test_malformed_file_fails_only_its_folder(spark, tmp_path):
    by_path = golden_texts("cp1251", delimiter=";") | {
        "3803/PY 2.csv": b'KUNNR;KTONR\n1;"2'
    }
    options = (
        f"--output {tmp_path}/out --run-date {RUN_DATE} --delimiter ; --encoding cp1251"
    )
    command = f"reconcile-text --directory {write_directory(tmp_path / 'in', by_path)} {options}"
    assert (
        main(f"{command} --mode one_pair --group {golden.GROUP}".split())
        == ExitStatus.FAILED
    )

    reports = GroupReports(spark, tmp_path / "out", RUN_DATE).read()
    statuses = reports.summary.select("folder", "load_status", "group_is_partial")
    assert row_multiset(statuses) == row_multiset(
        [("3801", "ok", True), ("3803", "failed", True)]
    )
    expected = [line for line in golden.REPORT_LINES if line[0] == "3801"]
    assert row_multiset(reports.lines().drop("group_name")) == row_multiset(expected)
    assert reports.bill_to.filter("bp_customer = '100'").first().bp_name == "Альфа"


def test_does_not_fall_back_to_older_master_when_latest_is_unusable(
    spark, tmp_path, monkeypatch
):
    master = b"Customer\n007\n"
    latest_files = {
        "empty/Base.csv": b"",
        "hidden/_Base.csv": master,
        "keyless/Base.csv": b"Name\nA\n",
    }
    latest_files |= {
        "growing/Base.csv": master,
        "bare/Base.csv/_SUCCESS": b"",
        "fine/Base.csv": master,
    }
    folders = [path.partition("/")[0] for path in latest_files]
    older_files = {f"{folder}/Base old.csv": master for folder in folders}
    write_directory(
        tmp_path,
        latest_files
        | older_files
        | {"fine/BP.csv": b"Name\nA\n", "Exception.csv": b'"'},
    )
    for path in older_files:
        os.utime(tmp_path / path, (0, 0))

    def read_then_append_row(*args):
        result = read_delimited(*args)
        (tmp_path / "growing/Base.csv").write_bytes(master + b"008\n")
        return result

    monkeypatch.setattr(text_extracts, "read_delimited", read_then_append_row)
    tables = text_extracts.read_text_extracts(
        spark, tmp_path, OrgGroups.of({"all": folders})
    )
    assert tables.failed_folders == sorted(set(folders) - {"fine"})
    assert row_multiset(tables.master_rows.select("folder", "kunnr")) == row_multiset(
        [("fine", "007")]
    )
    assert tables.link_rows.isEmpty() and tables.exception_rows.isEmpty()


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert text_extracts.read_text_extracts(
        spark, tmp_path, GROUPS
    ).master_rows.isEmpty()
    with pytest.raises(InputError):
        text_extracts.read_text_extracts(spark, tmp_path / "nowhere", GROUPS)

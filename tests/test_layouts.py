"""Test detection of field and order block columns in headers that vary between sheets."""

from tieout.operators.layouts import detect_sheet_layouts


def collect_layouts(spark, kind, *headers):
    rows = [(sheet_id, kind, list(header)) for sheet_id, header in enumerate(headers)]
    sheets = spark.createDataFrame(
        rows, "sheet_id int, kind string, header_cells array<string>"
    )
    return detect_sheet_layouts(sheets).orderBy("sheet_id").collect()


def test_blank_and_duplicate_headers_get_labels(spark):
    (sheet,) = collect_layouts(
        spark, "Base", [" SO", None, "so", "SO", "", "SO.1", "NA", "SO"]
    )
    assert sheet.labels == ["SO", "col", "so", "SO.1", "col.1", "SO.1", "NA", "SO.2"]


def test_column_mapping_prefers_first_alias_then_rightmost_column(spark):
    (sheet,) = collect_layouts(
        spark, "PY", ["Customer", "kunnr", "KUNNR", "KUNNR", "PY", "Partner"]
    )
    assert sheet.columns == {"customer": 3, "partner": 6}


def test_some_aliases_are_case_sensitive(spark):
    header = ["CU\N{LATIN SMALL LIGATURE ST}OMER", "name", "NAME1", "vkord"]
    (sheet,) = collect_layouts(spark, "Base", header)
    assert [sheet.columns[field] for field in ("customer", "name", "so")] == [
        1,
        3,
        None,
    ]


def test_detects_order_block_layouts(spark):
    expected = {
        ("OrBlk", "OrBlk"): ("pair", 1, 2),
        ("OrBlk1", "OrBlk"): ("pair", 2, 1),
        ("OrBlk", "OrBlk", "OrBlk2"): ("pair", 1, 3),
        ("OrBlk 2", "OrBlk 1"): ("pair", 2, 1),
        ("OrBlk", "OrBlk1", "OrBlk2"): ("ambiguous", None, None),
        ("OrBlk2",): ("single", None, 1),
        ("orblk",): ("absent", None, None),
    }
    actual = [
        (s.layout, s.first_column, s.second_column)
        for s in collect_layouts(spark, "Base", *expected)
    ]
    assert actual == list(expected.values())


def test_sheet_status_reports_first_applicable_rejection_reason(spark):
    three_blocks = ["OrBlk", "OrBlk1", "OrBlk2"]
    sheets = [
        *collect_layouts(
            spark, "Base", three_blocks, ["KUNNR", *three_blocks], ["KUNNR"]
        ),
        *collect_layouts(spark, "Exception", ["KUNNR"]),
        *collect_layouts(spark, "SH", ["KUNNR", "KTONR"]),
    ]
    assert [sheet.sheet_status for sheet in sheets] == [
        "no_key_columns",
        "ambiguous_blocks",
        "ok",
        "no_key_columns",
        "unknown_kind",
    ]

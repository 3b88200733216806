"""Test the cell-level cleaning functions. All malformed values are synthetic."""

import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support.brute_force import repair
from tieout.functions.files import extract_kinds, file_format, is_extract_name
from tieout.functions.identifiers import (
    as_key,
    customer_key,
    padded,
    repaired,
    repaired_cell,
    repairs_to_blank,
)
from tieout.functions.text import (
    WHITE_SPACE,
    cell_text,
    code,
    contains_any,
    partner_text,
    report_text,
    stripped,
)


def evaluate(spark, values, *expressions):
    """Evaluate expressions on column `v` and return the results keyed by input value."""
    rows = (
        spark.createDataFrame(pa.table({"v": list(values)}))
        .select("v", *expressions)
        .collect()
    )
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}


def test_identifiers_are_repaired_normalized_and_padded(spark):
    unchanged = [
        "12.00",
        "1.5e0",
        "1e5d",
        "1e999",
        "00A1",
        "123456789012",
        "1\te5",
        "1e16",
        "e5",
    ]
    # Parsed as doubles, these would round to integers no larger than 2^53.
    unchanged += [
        "7.70000000001000005e11",
        "9007199254740993e0",
        "4503599627370497.5e0",
    ]
    expected = {
        **dict.fromkeys(
            [None, "", "NaN", "#N/A", " nOnE ", "<na>", "NaT", ".0"], ("", "", "")
        ),
        **{value: (value, value, value) for value in unchanged},
        "0000012345": ("0000012345", "12345", "0000012345"),
        "000": ("000", "0", "0000000000"),
        "00.0": ("00", "0", "0000000000"),
        "0012.0": ("0012", "12", "0000000012"),
        "012.0.0": ("012.0", "012.0", "012.0"),
        "7.701234567E+9": ("7701234567", "7701234567", "7701234567"),
        "1.2\xa0e5": ("120000", "120000", "0000120000"),
        **dict.fromkeys(
            ["1e-7", "-1e-7", "1e-999999999", "0e999"], ("0", "0", "0000000000")
        ),
        "-2.9999999e0": ("-3", "-3", "-3"),
        "\N{BOM}042\n": ("042", "42", "0000000042"),
        "12\xa0\N{EM SPACE}345": ("12 345", "12 345", "12 345"),
        " NULL": ("NULL", "NULL", "NULL"),
        "0\N{ARABIC-INDIC DIGIT ONE}": ("0\N{ARABIC-INDIC DIGIT ONE}",) * 3,
    }
    key = customer_key("v")
    assert evaluate(spark, expected, repaired_cell("v"), key, padded(key)) == expected


PIECES = [
    *"0019.eE+- \t\n\xa0\x85d",
    ".0",
    "nan",
    "NaT",
    "\N{ZERO WIDTH SPACE}",
    str(2**53),
]
MALFORMED_VALUES = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(values=st.lists(MALFORMED_VALUES, min_size=150, max_size=150))
def test_repair_matches_python_reference(spark, values):
    def compute_expected(value):
        text = repair(value)
        key = str(int(text)) if text.isascii() and text.isdigit() else text
        return value.strip(), text, key, text == ""

    expressions = [
        function("v") for function in (stripped, repaired, as_key, repairs_to_blank)
    ]
    assert evaluate(spark, values, *expressions) == {
        value: compute_expected(value) for value in values
    }


def test_whitespace_characters_match_python_isspace():
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


def test_null_markers_differ_by_stage(spark):
    expected = {
        "NULL": ("", "NULL", "NULL"),
        " nan ": (" nan ", "", ""),
        "NAN": ("NAN", "NAN", ""),
        "\tNone": ("\tNone", "", ""),
        "Nancy ": ("Nancy ", "Nancy", "Nancy"),
    }
    stage_exprs = (
        cell_text("v"),
        partner_text(stripped("v")),
        report_text(stripped("v")),
    )
    assert evaluate(spark, expected, *stage_exprs) == expected


def test_code_preserves_invisible_non_whitespace_characters(spark):
    expected = {" m\x1f": "M", "\N{BOM}m": "\N{BOM}M", "пр": "ПР"}
    assert evaluate(spark, expected, code("v")) == expected


def test_contains_any_matches_substrings_literally(spark):
    expected = {"bf_1": (True, False), "bfx": (False, False), "a.c": (True, False)}
    value = col("v")
    matches = contains_any(value, ["bf_", "a."]), contains_any(value, [])
    assert evaluate(spark, expected, *matches) == expected


def test_extract_kinds_are_parsed_from_file_names(spark):
    expected = {
        "3801 BP_PY.xlsx": (True, ["BP", "PY"]),
        "base.xlsx": (True, []),
        "~$Base.xlsx": (False, ["Base"]),
        ".ZY.xlsx": (False, ["ZY"]),
        "ZY.XLSX": (False, ["ZY"]),
    }
    assert (
        evaluate(spark, expected, is_extract_name("v"), extract_kinds("v")) == expected
    )


def test_file_format_is_detected_from_magic_bytes_only(spark):
    expected = {
        b"PK": "xlsx_zip",
        b"\xd0\xcf\x11\xe0": "xls_ole",
        b"\x0b" * 15 + b"<": "html_or_xml",
        b" " * 16 + b"<": "unknown",
        b"\x03\xc0": "unknown",
        b"\xef\xbb\xbf<": "unknown",
        b"": "unknown",
    }
    assert evaluate(spark, expected, file_format("v")) == expected

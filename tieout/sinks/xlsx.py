"""Streaming writer for a single xlsx file of text cells. Runs inside Spark tasks.

The module is pickled by value for the executors, so it imports only the standard library.
"""

import io
import re
import zipfile
from collections.abc import Collection, Iterable, Sequence
from itertools import count
from typing import IO, NamedTuple
from xml.sax.saxutils import quoteattr

MAX_SHEET_ROWS = 1_048_576
MAX_TITLE_LENGTH = 31
INVALID_TITLE_CHARS = re.compile(r"[:\\/?*\[\]\x00-\x1f]")

# Only sheets that might exceed 2 GiB are written as ZIP64, which older programs cannot open.
ZIP64_THRESHOLD_BYTES = 2**31 - 2**24
# Upper bounds on the size of a cell's XML tags and on the escaped size of one byte of text.
CELL_OVERHEAD_BYTES, ESCAPED_BYTES = 80, 7

# Background colours by name. A cell's style ID is the 1-based position of its fill in this dict.
FILL_COLORS = {
    "grey": "E7E6E6",
    "green": "E2EFDA",
    "blue": "DDEBF7",
    "orange": "FCE4D6",
    "violet": "EBE1F5",
    "yellow": "FFF2CC",
}

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STYLE_ID_BY_FILL = {
    fill: style_id for style_id, fill in enumerate(FILL_COLORS, start=1)
}
_INVALID_XML_CODEPOINTS = [*range(0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0xFFFE, 0xFFFF]
_ESCAPES = {code: f"_x{code:04X}_" for code in _INVALID_XML_CODEPOINTS} | str.maketrans(
    {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
)
_NEEDS_ESCAPE = re.compile(f"[{''.join(map(chr, _ESCAPES))}]")
# An empty cell needs only its style, leaving one element to compress and parse instead of three.
_EMPTY_CELL_XML = ' t="inlineStr"><is><t xml:space="preserve"></t></is></c>'


class SheetColumn(NamedTuple):
    header: str
    width: int
    fill: str | None


class Sheet(NamedTuple):
    """A worksheet with its 1-based position in the workbook and an upper bound on its size."""

    number: int
    label: str
    columns: Sequence[SheetColumn]
    rows: Iterable[Sequence[str]]
    bytes_at_most: int


def make_unique_sheet_title(label: str, existing_titles: Collection[str]) -> str:
    """Return a valid, unused sheet title for `label`, suffixing duplicates with ` 2`, ` 3`, etc."""
    sanitized = INVALID_TITLE_CHARS.sub(" ", label).strip()[:MAX_TITLE_LENGTH]
    suffixes = (f" {number}" if number > 1 else "" for number in count(1))
    candidates = (
        sanitized[: MAX_TITLE_LENGTH - len(suffix)] + suffix for suffix in suffixes
    )
    return next(title for title in candidates if title not in existing_titles)


def write_workbook(stream: IO[bytes], sheets: Iterable[Sheet]) -> None:
    """Write the sheets, which may arrive in any order, holding one row in memory at a time."""
    labels = {}
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for sheet in sheets:
            labels[sheet.number] = sheet.label
            name = f"xl/worksheets/sheet{sheet.number}.xml"
            part = archive.open(
                name, "w", force_zip64=sheet.bytes_at_most > ZIP64_THRESHOLD_BYTES
            )
            with io.TextIOWrapper(part, "utf-8", newline="") as writer:
                writer.writelines(_iter_sheet_xml(sheet))

        titles: list[str] = []
        for number in sorted(labels):
            titles.append(make_unique_sheet_title(labels[number], titles))
        for name, content in _build_package_parts(titles).items():
            archive.writestr(name, content)


def build_plain_workbook(rows: Iterable[tuple[int, Sequence[str]]]) -> bytes:
    """Build a workbook with one unstyled sheet from (row number, text cells) pairs."""
    xml_rows = (
        _build_row_template([None] * len(cells), f'<row r="{number}">').format(
            *_escape_cells(cells)
        )
        for number, cells in rows
    )
    sheet_xml = f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, content in _build_package_parts(["Sheet1"]).items():
            archive.writestr(name, content)
        archive.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    return stream.getvalue()


def _iter_sheet_xml(sheet: Sheet) -> Iterable[str]:
    cols_xml = "".join(
        f'<col min="{number}" max="{number}" width="{column.width}" customWidth="1"/>'
        for number, column in enumerate(sheet.columns, start=1)
    )
    yield (
        f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetViews><sheetView workbookViewId="0">'
        '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
        f"</sheetView></sheetViews><cols>{cols_xml}</cols><sheetData>"
    )
    header_template = _build_row_template(
        column.fill or "grey" for column in sheet.columns
    )
    yield header_template.format(
        *_escape_cells([column.header for column in sheet.columns])
    )
    row_template = _build_row_template(column.fill for column in sheet.columns)
    for cells in sheet.rows:
        yield row_template.format(*_escape_cells(cells)).replace(_EMPTY_CELL_XML, "/>")
    yield "</sheetData></worksheet>"


def _escape_cells(cells: Sequence[str]) -> Sequence[str]:
    if _NEEDS_ESCAPE.search("".join(cells)):
        return [cell.translate(_ESCAPES) for cell in cells]
    return cells


def _build_row_template(fills: Iterable[str | None], start_tag: str = "<row>") -> str:
    cell_template = (
        '<c s="{}" t="inlineStr"><is><t xml:space="preserve">{{}}</t></is></c>'
    )
    return f"{start_tag}{''.join(cell_template.format(_STYLE_ID_BY_FILL.get(fill, 0)) for fill in fills)}</row>"


def _build_package_parts(titles: list[str]) -> dict[str, str]:
    """Build the OOXML package parts other than the worksheets, keyed by archive path."""
    part_types = {
        f"worksheets/sheet{number}.xml": "worksheet"
        for number in range(1, len(titles) + 1)
    }
    part_types["styles.xml"] = "styles"
    sheets_xml = "".join(
        f'<sheet name={quoteattr(title)} sheetId="{number}" r:id="rId{number}"/>'
        for number, title in enumerate(titles, start=1)
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{name}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for name, part_type in {"workbook.xml": "sheet.main", **part_types}.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types"><Default Extension="rels" '
            f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides_xml}</Types>"
        ),
        "_rels/.rels": _relations({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _relations(part_types),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            f"<bookViews><workbookView/></bookViews><sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/styles.xml": _build_styles_xml(),
    }


def _relations(targets: dict[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for number, (target, rel_type) in enumerate(targets.items(), start=1)
    )
    namespace = f"{_OOXML_BASE_URI}/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'


def _build_styles_xml() -> str:
    """Build one text cell format (number format 49) per fill. The first two fills are reserved."""
    patterns = ['patternType="none">', 'patternType="gray125">']
    patterns += [
        f'patternType="solid"><fgColor rgb="FF{rgb}"/>' for rgb in FILL_COLORS.values()
    ]
    fills_xml = "".join(
        f"<fill><patternFill {pattern}</patternFill></fill>" for pattern in patterns
    )
    formats_xml = "".join(
        f'<xf numFmtId="49" fontId="0" fillId="{fill_id}" borderId="0" xfId="0" '
        'applyNumberFormat="1" applyFill="1"/>'
        for fill_id in [0, *range(2, len(patterns))]
    )
    return (
        f'<styleSheet xmlns="{_MAIN_NAMESPACE}">'
        '<fonts><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        f"<fills>{fills_xml}</fills><borders><border/></borders>"
        f"<cellStyleXfs><xf/></cellStyleXfs><cellXfs>{formats_xml}</cellXfs>"
        '<cellStyles><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
    )

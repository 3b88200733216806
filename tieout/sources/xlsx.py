"""Read cell values as text from an xlsx file. Runs inside Spark tasks.

This module is pickled by value for the executors, so it imports only the standard library.
"""

import io
import posixpath
import zipfile
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal, InvalidOperation
from functools import cache, cached_property
from typing import IO, NamedTuple
from xml.etree import ElementTree

WORKBOOK_PART = "xl/workbook.xml"
RELATIONSHIPS_PART = "xl/_rels/workbook.xml.rels"
SHEET_DATA_TAG = "{*}sheetData"
CHUNK_BYTES = 2**14
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
MAX_NUMBER_DIGITS = 309

NumberedRow = tuple[int, list[str]]
PartOpener = Callable[[str], IO[bytes]]


class Sheet(NamedTuple):
    title: str
    part: str


class SharedStrings:
    """A workbook's shared string table, which cells reference by index.

    Each string is stored compactly as its UTF-8 bytes plus an 8-byte offset.
    """

    def __init__(self, texts: Iterable[str]):
        self._content = bytearray()
        self._bounds = array("Q", [0])
        for text in texts:
            self._content += text.encode()
            self._bounds.append(len(self._content))

    def __getitem__(self, index: int) -> str:
        if index < 0:
            raise IndexError(f"There is no shared string {index}")
        return self._content[self._bounds[index] : self._bounds[index + 1]].decode()


class Workbook:
    """A streaming xlsx reader. Sheets are in workbook order, which may differ from archive order."""

    def __init__(self, open_part: PartOpener):
        self._open = open_part
        self._relations = list(self._children(RELATIONSHIPS_PART))
        parts_by_id = self.related_parts()
        self.sheets = [
            Sheet(sheet.get("name"), parts_by_id.get(value, ""))
            for sheet in self._children(WORKBOOK_PART, "{*}sheets")
            for name, value in sheet.items()
            if name.endswith("}id")
        ]

    @classmethod
    def of(cls, content: bytes) -> "Workbook":
        if not content.startswith(b"PK"):
            raise zipfile.BadZipFile("File is not a zip file")
        return cls(zipfile.ZipFile(io.BytesIO(content)).open)

    def related_parts(self, kind: str = "") -> dict[str, str]:
        """Map relationship IDs to archive entry names, optionally filtered by relationship type."""
        return {
            relationship.get("Id"): _resolve_part_name(relationship.get("Target"))
            for relationship in self._relations
            if relationship.get("Type", "").endswith(kind)
        }

    def row_count(self, sheet: Sheet) -> int:
        return sum(1 for _ in self._children(sheet.part, SHEET_DATA_TAG))

    def rows(self, sheet: Sheet) -> Iterator[NumberedRow]:
        """Yield the non-empty rows, each with its cells from column A to the last non-empty one."""
        row_number = 0
        parse_column = cache(_parse_column_number)
        for row in self._children(sheet.part, SHEET_DATA_TAG):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_ROWS:
                raise ValueError(f"There is no row {row_number}")
            cells: list[str] = []
            column = 0
            for cell in row:
                address = cell.get("r")
                column = (
                    parse_column(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if text := self._cell_text(cell):
                    cells += [""] * (column - len(cells))
                    cells[column - 1] = text
            if cells:
                yield row_number, cells

    @cached_property
    def _strings(self) -> SharedStrings:
        part = next(
            iter(self.related_parts("sharedStrings").values()), "xl/sharedStrings.xml"
        )
        return SharedStrings(map(_join_text_runs, self._children(part)))

    def _cell_text(self, cell: ElementTree.Element) -> str:
        for child in cell:
            if child.tag.endswith("}v") and child.text:
                cell_type = cell.get("t", "n")
                if cell_type == "s":
                    return self._strings[int(child.text)]
                return _normalize_number(child.text) if cell_type == "n" else child.text
            if child.tag.endswith("}is"):
                return _join_text_runs(child)
        return ""

    def _children(self, part: str, parent: str = ".") -> Iterator[ElementTree.Element]:
        """Stream the children of `parent` as they are parsed, without keeping the tree in memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._open(part) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                try:
                    parser.feed(chunk)
                finally:
                    # Also yield elements parsed before a syntax error, so they can be recovered.
                    for parent_element in document.iterfind(f"*/{parent}"):
                        yield from parent_element[:-1]
                        del parent_element[:-1]
        parser.close()
        yield from document.iterfind(f"*/{parent}/*")


@contextmanager
def noting_damage() -> Iterator[list[str]]:
    """Suppress an exception caused by corrupt content and record it in the yielded list.

    `MemoryError` does not indicate a corrupt file, so it propagates and fails the task.
    """
    errors: list[str] = []
    try:
        yield errors
    except MemoryError:
        raise
    except Exception as exc:
        errors.append(f"{type(exc).__name__}: {exc}")


def iter_first_sheet_rows(content: bytes) -> Iterator[NumberedRow]:
    """Stream the rows of the first sheet. Raises if it is corrupt, possibly after yielding rows."""
    workbook = Workbook.of(content)
    seen_rows = bytearray(MAX_ROWS + 1)
    for row_number, cells in workbook.rows(workbook.sheets[0]):
        if seen_rows[row_number]:
            raise ValueError(f"Row {row_number} is stored twice")
        seen_rows[row_number] = True
        yield row_number, cells


def count_sheet_rows(content: bytes) -> list[tuple[str, int]]:
    """Return the title and stored row count of each sheet."""
    workbook = Workbook.of(content)
    return [(sheet.title, workbook.row_count(sheet)) for sheet in workbook.sheets]


def list_entry_names(content: bytes | None) -> list[str] | None:
    """Return the names in a zip archive's central directory, or None if it is unreadable."""
    with noting_damage():
        return zipfile.ZipFile(io.BytesIO(content)).namelist()
    return None


def _resolve_part_name(target: str) -> str:
    """Resolve an absolute or relative relationship target to an archive entry name."""
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate the rich text runs of a string item, excluding phonetic hints."""
    return "".join(
        _join_text_runs(child) if child.tag.endswith("}r") else child.text or ""
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _normalize_number(text: str) -> str:
    """Format an integer value as plain digits, and return any other value unchanged."""
    try:
        number = Decimal(text)
        is_integer = (
            number.adjusted() < MAX_NUMBER_DIGITS
            and number == number.to_integral_value()
        )
        return str(int(number)) if is_integer else text
    except (InvalidOperation, OverflowError):
        return text


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + int(letter, 36) - 9
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"There is no column {letters!r}")
    return number

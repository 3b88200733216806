"""Decode the recoverable content of a single unreadable extract. Runs inside Spark tasks."""

import codecs
import io
import re
import struct
import zlib
from collections.abc import Iterator
from contextlib import suppress
from xml.etree import ElementTree

from tieout.sources import xls, xlsx

# Placeholder for a cell whose text was stored in a missing part of the file.
LOST_CELL_PLACEHOLDER = "\N{REPLACEMENT CHARACTER}"

ZIP_ENTRY_SIGNATURE = b"PK\x03\x04"
ZIP_ENTRY_HEADER = "<8xH8xI4xHH"
SHEET_PART_PATTERN = re.compile(r"xl/worksheets/[^/]+\.xml")
FIRST_SHEET_ID_PATTERN = re.compile(rb"""<sheet\b[^>]*?:id=["']([^"']+)["']""")
CP1251_DECLARATION_PATTERN = re.compile(
    rb"""(?:encoding|charset)=["']?windows-1251""", re.I
)


class Incomplete(Exception):
    """Raised when a reader has yielded all recoverable rows but they may be incomplete or wrong."""


def extract_fragments(content: bytes) -> Iterator[dict]:
    """Yield xlsx rows, legacy xls cells or the full decoded text, followed by a `loss` record."""
    with xlsx.noting_damage() as errors:
        if content.startswith(b"PK"):
            for row_number, cells in _recover_archive_rows(content):
                yield {"row_ord": row_number, "cells": cells}
        elif content.startswith(b"\xd0\xcf\x11\xe0"):
            for row, column, text in xls.iter_first_sheet_cells(content):
                yield {"row_ord": row + 1, "column_no": column + 1, "text": text}
        else:
            yield {"document": _decode_text(content)}
    yield {"loss": next(iter(errors), None)}


class _DamagedWorkbook(xlsx.Workbook):
    """A workbook whose parts may be missing or truncated."""

    def __init__(self, parts: dict[str, bytes]):
        self._parts = parts
        self._broken_parts = set()
        self._has_lost_cells = False
        super().__init__(lambda name: io.BytesIO(parts[name]))

    def first_sheet_rows(self) -> Iterator[xlsx.NumberedRow]:
        """Yield the first sheet's rows, using the first stored sheet if the order is unknown."""
        declared_part = self._first_sheet_part()
        part = declared_part or next(
            name for name in self._parts if SHEET_PART_PATTERN.fullmatch(name)
        )
        yield from self.rows(xlsx.Sheet("", part))
        if part in self._broken_parts:
            raise Incomplete("the sheet breaks off")
        if self._has_lost_cells:
            raise Incomplete("some shared texts are lost")
        if not declared_part:
            raise Incomplete("the order of the sheets is lost")

    def _first_sheet_part(self) -> str | None:
        sheets = self.related_parts("worksheet")
        if id_match := FIRST_SHEET_ID_PATTERN.search(
            self._parts.get(xlsx.WORKBOOK_PART, b"")
        ):
            return sheets.get(id_match[1].decode())
        has_single_sheet = (
            len(sheets) == 1 and xlsx.RELATIONSHIPS_PART not in self._broken_parts
        )
        return next(iter(sheets.values())) if has_single_sheet else None

    def _children(self, part: str, parent: str = ".") -> Iterator[ElementTree.Element]:
        try:
            yield from super()._children(part, parent)
        except (KeyError, ElementTree.ParseError):
            self._broken_parts.add(part)

    def _cell_text(self, cell: ElementTree.Element) -> str:
        try:
            return super()._cell_text(cell)
        except LookupError:
            self._has_lost_cells = True
            return LOST_CELL_PLACEHOLDER


def _recover_archive_rows(content: bytes) -> Iterator[xlsx.NumberedRow]:
    """Recover rows via ZIP local file headers, as a truncated archive has no central directory."""
    parts = {}
    for match in re.finditer(ZIP_ENTRY_SIGNATURE, content):
        with suppress(struct.error, zlib.error, UnicodeDecodeError):
            name, data = _read_archive_entry(memoryview(content)[match.start() :])
            parts[name] = data
    if not any(SHEET_PART_PATTERN.fullmatch(name) for name in parts):
        raise Incomplete("no sheet is left")
    return _DamagedWorkbook(parts).first_sheet_rows()


def _read_archive_entry(entry: memoryview) -> tuple[str, bytes]:
    compression_method, size, name_size, extra_size = struct.unpack_from(
        ZIP_ENTRY_HEADER, entry
    )
    body = entry[struct.calcsize(ZIP_ENTRY_HEADER) :]
    name = str(body[:name_size], "utf-8")
    data = body[name_size + extra_size :]
    if compression_method:
        return name, zlib.decompressobj(-zlib.MAX_WBITS).decompress(data)
    return name, bytes(data[:size])


def _decode_text(content: bytes) -> str:
    """Decode an export as UTF-16 with a BOM, UTF-8 or Windows-1251."""
    if content.startswith((b"\xff\xfe", b"\xfe\xff")):
        return content.decode("utf-16", "replace")
    if CP1251_DECLARATION_PATTERN.search(content, 0, 1024) and not content.startswith(
        codecs.BOM_UTF8
    ):
        return content.decode("cp1251", "replace")
    try:
        return codecs.getincrementaldecoder("utf-8-sig")().decode(content)
    except UnicodeDecodeError:
        return content.decode("cp1251", "replace")

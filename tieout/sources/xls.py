"""Read the text and number cells of a legacy binary workbook. Runs inside Spark tasks.

Binary layouts follow the compound file ([MS-CFB]) and BIFF8 ([MS-XLS]) specifications.
"""

import io
import struct
from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import accumulate

MINI_SECTOR_BYTES = 64
MINI_STREAM_CUTOFF_BYTES = 4096
DIRECTORY_ENTRY_FORMAT = "<64s52xII4x"

# BIFF record types.
EOF = 0x000A
CONTINUE = 0x003C
BOUND_SHEET = 0x0085
SHARED_STRINGS = 0x00FC
MULTIPLE_RK = 0x00BD
SHARED_LABEL = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
RK = 0x027E


def iter_first_sheet_cells(content: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield each cell's row, column (both 0-based) and text. Raises on reaching truncated data."""
    stream = _read_workbook_stream(content)
    global_records = list(_records(stream, 0))
    sheet_start = next(
        parts[0][:4]
        for record_type, parts in global_records
        if record_type == BOUND_SHEET
    )
    string_tables = [
        parts for record_type, parts in global_records if record_type == SHARED_STRINGS
    ]
    shared_strings = [
        text for parts in string_tables for text in _iter_record_strings(parts, 8)
    ]

    for record_type, parts in _records(stream, int.from_bytes(sheet_start, "little")):
        body = parts[0]
        if record_type == SHARED_LABEL:
            texts = [shared_strings[int.from_bytes(body[6:10], "little")]]
        elif record_type == LABEL:
            texts = _iter_record_strings(parts, 6)
        elif record_type == NUMBER:
            texts = map(_format_number, struct.unpack_from("<d", body, 6))
        elif record_type in (RK, MULTIPLE_RK):
            texts = [
                _format_number(_decode_rk_number(body[offset : offset + 4]))
                for offset in range(6, len(body), 6)
            ]
        else:
            continue
        row, first_column = struct.unpack_from("<HH", body)
        yield from (
            (row, column, text) for column, text in enumerate(texts, first_column)
        )


def _read_workbook_stream(content: bytes) -> bytes:
    sector_size = 1 << content[30]
    sectors = _split_chunks(content[sector_size:], sector_size)
    directory_start, mini_fat_start, difat_sector_id, difat_sector_count = (
        struct.unpack_from("<I8xI4xII", content, 48)
    )
    fat_sector_ids = _unpack_uint32s(content[76:512])
    for _ in range(min(difat_sector_count, len(sectors))):
        *difat_entries, difat_sector_id = _unpack_uint32s(sectors[difat_sector_id])
        fat_sector_ids += difat_entries
    valid_ids = [
        sector_id
        for sector_id in dict.fromkeys(fat_sector_ids)
        if sector_id < len(sectors)
    ]
    fat = _unpack_uint32s(b"".join(sectors[sector_id] for sector_id in valid_ids))

    root, *entries = struct.iter_unpack(
        DIRECTORY_ENTRY_FORMAT, _read_sector_chain(sectors, fat, directory_start)
    )
    _, start, length = next(
        e for e in entries if e[0].startswith("Workbook\0".encode("utf-16-le"))
    )
    if length < MINI_STREAM_CUTOFF_BYTES:
        mini_fat = _unpack_uint32s(_read_sector_chain(sectors, fat, mini_fat_start))
        sectors, fat = (
            _split_chunks(_read_sector_chain(sectors, fat, root[1]), MINI_SECTOR_BYTES),
            mini_fat,
        )
    return _read_sector_chain(sectors, fat, start)[:length]


def _read_sector_chain(
    sectors: Sequence[bytes], table: Sequence[int], sector_id: int
) -> bytes:
    visited: dict[int, bytes] = {}
    while sector_id < min(len(sectors), len(table)) and sector_id not in visited:
        visited[sector_id] = sectors[sector_id]
        sector_id = table[sector_id]
    return b"".join(visited.values())


def _records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each record of a substream as its type and its body, plus any CONTINUE bodies."""
    record = None
    while offset + 4 <= len(stream):
        record_type, length = struct.unpack_from("<HH", stream, offset)
        body = stream[offset + 4 : offset + 4 + length]
        offset = offset + 4 + length
        if record_type == CONTINUE and record:
            record[1].append(body)
            continue
        if record:
            yield record
        if record_type == EOF:
            return
        record = record_type, [body]
    raise EOFError("The workbook breaks off")


def _iter_record_strings(parts: list[bytes], start: int) -> Iterator[str]:
    """Yield the strings in a record.

    A string that spans a CONTINUE boundary declares its character width again after the boundary.
    """
    data = io.BytesIO(b"".join(parts))
    part_ends = list(accumulate(map(len, parts)))
    data.seek(start)
    while data.tell() < part_ends[-1]:
        remaining_chars, flags = struct.unpack("<HB", data.read(3))
        trailer_size = 4 * int.from_bytes(data.read(2), "little") if flags & 0x08 else 0
        trailer_size += int.from_bytes(data.read(4), "little") if flags & 0x04 else 0
        utf16_bytes = b""
        while remaining_chars:
            if data.tell() in part_ends:
                flags = data.read(1)[0]
            char_width = 2 if flags & 0x01 else 1
            chunk = data.read(
                min(
                    remaining_chars * char_width,
                    part_ends[bisect(part_ends, data.tell())] - data.tell(),
                )
            )
            utf16_bytes += (
                chunk
                if char_width == 2
                else chunk.decode("latin-1").encode("utf-16-le")
            )
            remaining_chars -= len(chunk) // char_width
        data.read(trailer_size)
        yield utf16_bytes.decode("utf-16-le", "replace")


def _decode_rk_number(packed: bytes) -> float:
    bits = int.from_bytes(packed, "little", signed=True)
    number = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<ii", 0, bits & ~3))[0]
    )
    return number / 100 if bits & 1 else float(number)


def _format_number(number: float) -> str:
    return str(int(number)) if number.is_integer() else repr(number)


def _split_chunks(data: bytes, size: int) -> list[bytes]:
    return [
        data[offset : offset + size] for offset in range(0, len(data) - size + 1, size)
    ]


def _unpack_uint32s(data: bytes) -> list[int]:
    return [number for (number,) in struct.iter_unpack("<I", data)]

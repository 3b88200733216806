"""Generate small randomized input tables that cover a wide range of edge cases.

All values are synthetic, and many are deliberately corrupted.
"""

import itertools
import random
from collections.abc import Iterator

from tests.support.tables import day, group_rows
from tests.support.workbooks import (
    OLE_SIGNATURE,
    truncated_sheet_bytes,
    xlsx_bytes,
    zip_bytes,
)

GROUPS = {
    "3801_3803": ["3801", "3803", "0381"],
    "3802_3804": ["3804", "3802"],
    "3805_3806": ["3805", "3806"],
    "Юг/2 [a=b]": ["Москва 50%"],
}
FOLDERS = [
    "3801",
    "3801",
    "3801",
    "3802",
    "3803",
    "3804",
    "3805",
    "3807",
    "0381",
    "Москва 50%",
]
HEAD_OFFICE = "7"
NUMBERS = [
    *map(str, range(24)),
    "K9",
    "k9",
    "00A1",
    "12345678901",
    "nan.0",
    "3 .0",
    "1e999",
]
MISSING_VALUES = [
    None,
    "",
    " ",
    "nan",
    "NULL",
    "#N/A",
    " NaN ",
    "NAT",
    "none",
    " None",
    "<na>",
]
PADDING_CHARS = [
    " ",
    "\t",
    "\r\n",
    "\xa0",
    "\x85",
    "\N{EM SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "\N{BOM}",
]
NAMES = [
    "Alpha",
    "alpha",
    "Ёж",
    "Берёза",
    'ООО "Дуб", склад\r\nвторой этаж',
    "C:\\Shop\\ #1",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{DEPARTMENT STORE}",
    "Ґ",
    "BFX",
    "Длинное " * 700,
]
EXCLUDED_NAMES = ["Contest", "BF_1", "СЭМПЛИНГ", "x" * 3000 + "ТЕСТ"]
TAX_IDS = ["7700000001"] * 6 + [
    "07700000001",
    "7.700000001E+9",
    "7700000002",
    "011111111119",
]
MASTER_HEADERS = [
    ["SOrg#", " sorg. ", "SO", "so", "VKORD", "vkord"],
    ["Customer", " CUSTOMER\t", "kunnr", "Cu\N{LATIN SMALL LETTER LONG S}tomer"],
    ["Name", "Name", "NAME1", "name"],
    ["Tax Number 1", "STCD"],
    ["CGrp", "CGRP"],
    ["Grp4", "GROUP4", "Customer.1"],
    ["SDst", "A7", "Search Term 2", None, " ", "NA", "Customer"],
]
BLOCK_HEADERS = [
    *[
        ["OrBlk", "OrBlk"],
        ["OrBlk", "OrBlk1"],
        ["OrBlk 2", "OrBlk 1"],
        ["OrBlk", "OrBlk2"],
    ]
    * 3,
    ["OrBlk", "OrBlk.1", "OrBlk2"],
    ["OrBlk", "OrBlk1", "OrBlk2"],
    ["OrBlk2"],
    ["OrBlk"],
    [],
]
UNREADABLE_CONTENTS = [
    b"",
    b"PK" + bytes(97),
    b"PK" + bytes(200),
    OLE_SIGNATURE + bytes(300),
    b" \r\n<html>" + b" " * 100,
    b"\xef\xbb\xbf<html>" + b" " * 100,
    b" " * 16 + b"<html>" + b" " * 100,
    zip_bytes({"notes/readme.txt": "not a workbook"}),
    truncated_sheet_bytes([["KUNNR", "KTONR"], ["1", "2"], ["3", "4"]], intact_rows=2),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _TableGenerator(seed)
    sheets = [
        gen.sheet(kind) for kind in ["Base", "BP", "PY", "ZY", "Exception", "base"] * 12
    ]
    sheets.append(("Base", [], [["1"]]))
    workbooks = list(gen.workbooks())
    tables = {
        "master_rows": list(gen.master_rows()),
        "partner_links": list(gen.link_rows()),
        "exception_rows": list(gen.exception_rows()),
        "org_groups": group_rows(**GROUPS),
        "workbooks": workbooks,
        "file_stats": list(gen.looks(workbooks)),
        "sheet_headers": [
            {
                "sheet_id": sheet_id,
                "folder": "3801",
                "kind": kind,
                "header_cells": header,
            }
            for sheet_id, (kind, header, _) in enumerate(sheets)
            if sheet_id != 3
        ],
        "sheet_rows": [
            {"sheet_id": sheet_id, "row_ord": 2 * row_number, "cells": cells}
            for sheet_id, (_, _, rows) in enumerate(sheets)
            for row_number, cells in enumerate(rows, start=1)
        ],
    }
    for rows in tables.values():
        gen.shuffle(rows)
    return tables


class _TableGenerator(random.Random):
    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def cell(self, value: str) -> str | None:
        if self.sometimes(0.06):
            return self.choice(MISSING_VALUES)
        if self.sometimes(0.08):
            return self.choice(PADDING_CHARS) + value + self.choice(PADDING_CHARS)
        return value

    def number(self, value: str) -> str | None:
        if value.isdigit():
            value = self.choice(
                ["{}", "{}", "000{}", "0{}.0", "{}e0", "{}0 E-1"]
            ).format(value)
        return self.cell(value)

    def customer(self, folder: str, swap_blocks: bool) -> list[str | None]:
        """Generate a customer master row.

        Fields: sales organisation, number, name, tax ID, customer group, channel, district, blocks.
        """
        blocks = self.choice(
            [("", "")] * 7
            + [("M", "M"), ("m", "M"), ("M", ""), ("M", "E"), ("TS", ""), ("", "pr")]
        )
        values = [
            self.choice(EXCLUDED_NAMES if self.sometimes(0.05) else NAMES),
            self.choice(TAX_IDS),
            "z" if self.sometimes(0.05) else "A",
            "007",
            self.choice(["D1", "d1", "D2"]),
            *(blocks[::-1] if swap_blocks else blocks),
        ]
        so = self.choice([folder] * 5 + ["3806", "3803", "03801", f"{folder}.0"])
        return [
            self.cell(so),
            self.number(self.choice(NUMBERS)),
            *map(self.cell, values),
        ]

    def links(self) -> Iterator[tuple[str, str | None, str | None]]:
        for customer in self.sample(NUMBERS, len(NUMBERS) - 3):
            default = self.choice(
                [customer, customer, HEAD_OFFICE, self.choice([*NUMBERS, "404"])]
            )
            extra_partners = (
                self.sample(NUMBERS, self.randint(1, 3)) if self.sometimes(0.1) else []
            )
            for role in ("BP", "PY", "ZY"):
                primary_partner = (
                    self.choice(NUMBERS) if self.sometimes(0.05) else default
                )
                for partner in [primary_partner, primary_partner, *extra_partners]:
                    yield role, self.number(customer), self.number(partner)

    def exception(self) -> list[str | None]:
        comment = self.choice(["agreed", "closed", ' see "note",\nline two '])
        so = self.choice([*FOLDERS, "3806", "03801", "3801.0"])
        return [
            self.cell(so),
            self.number(self.choice(NUMBERS[:8])),
            self.cell(comment),
        ]

    def master_rows(self) -> Iterator[dict]:
        columns = "so kunnr name1 tax_number1 cgrp grp4 sdst orblk_a orblk_b".split()
        row_ords = iter(self.sample(range(-5000, 5000), 5000))
        for folder in dict.fromkeys(FOLDERS):
            rows, swap_blocks = [], self.sometimes(0.4)
            for name in self.sample(["a", "B", "Я", "b"], self.randint(1, 4)):
                new_rows = [
                    self.customer(folder, swap_blocks)
                    for _ in range(12 if rows else 45)
                ]
                rows = self.sample(rows, 3 * len(rows) // 4) + new_rows
                file = {
                    "folder": folder,
                    "file_name": name,
                    "modified_at": day(self.randint(1, 3)),
                }
                for row in rows:
                    yield dict(zip(columns, row), row_ord=next(row_ords), **file)

    def link_rows(self) -> Iterator[dict]:
        for folder in [*dict.fromkeys(FOLDERS), "3806"]:
            for role, customer, partner in self.links():
                if (folder, role) != ("3805", "ZY"):
                    yield {
                        "folder": folder,
                        "link_role": self.choice([role] * 40 + ["bp", "SH"]),
                        "kunnr": customer,
                        "ktonr": partner,
                        "file_name": self.choice(["a", "B"]),
                        "modified_at": day(self.choice([14, 15, 30])),
                    }

    def exception_rows(self) -> Iterator[dict]:
        for row_ord in range(60):
            source_folder = self.choice([None, None, "3801", "3801/archive", "Я", ""])
            row = zip(("so", "kunnr", "comment_om"), self.exception())
            yield dict(row, row_ord=row_ord, source_folder=source_folder)

    def sheet(
        self, kind: str, folder: str = "3801", links: list | None = None
    ) -> tuple:
        """Generate a sheet as a (kind, header, data rows) tuple."""
        if kind == "Exception":
            aliases = [
                ["SO", "vkorg", "SO", "Org"],
                ["Customer", "KUNNR"],
                ["КОММЕНТАРИЙ", "Note"],
            ]
            header, rows = [*map(self.choice, aliases)], [
                self.exception() for _ in range(8)
            ]
        elif kind in ("BP", "PY", "ZY"):
            aliases = [
                ["KUNNR", "sold-to", "Sold to"],
                ["KTONR", "py", "Partner "] * 4 + ["Other"],
            ]
            header = [*map(self.choice, aliases)]
            rows = [list(link[1:]) for link in links or self.links() if link[0] == kind]
        else:
            swap_blocks = self.sometimes(0.3)
            header = [*map(self.choice, MASTER_HEADERS), *self.choice(BLOCK_HEADERS)]
            header = header[2:-3] if self.sometimes(0.05) else header
            rows = [self.customer(folder, swap_blocks) for _ in range(30)]
        ragged_rows = [
            (row + ["x"])[: self.choice([len(row)] * 20 + [0, 1, 99])] for row in rows
        ]
        return kind, header, [] if self.sometimes(0.05) else ragged_rows

    def workbook(self, kind: str, folder: str, links: list | None = None) -> bytes:
        if self.sometimes(0.05):
            return self.choice([*UNREADABLE_CONTENTS, xlsx_bytes([])])
        _, header, rows = self.sheet(kind, folder, links)
        padding = [[]] * self.choice([0, 0, 2])
        return xlsx_bytes(
            [*padding, header, *rows], self.choice(["shared", "inline", "formatted"])
        )

    def delivery(self) -> Iterator[tuple[str | None, str, bytes]]:
        for folder in self.sample(sorted(set(FOLDERS)), 6):
            links = list(self.links())
            for name in self.sample(
                ["Base.xlsx", "Base 2.xlsx"], self.choice([0, 1, 1, 2, 2, 2])
            ):
                yield folder, name, self.workbook("Base", folder)
            for name in self.choice(
                [["BP", "PY", "ZY", "BP 2"], ["BP_PY", "ZY"], ["PY", "BP"]]
            ):
                yield folder, f"{name}.xlsx", self.workbook(name[:2], folder, links)
            for name in (
                "~$Base.xlsx",
                ".BP.xlsx",
                "Base.xlsx.bak",
                "base.xlsx",
                "ZY.XLSX",
            ):
                yield folder, name, self.choice(UNREADABLE_CONTENTS)
        yield "3806/archive", "Base.xlsx", self.workbook("Base", "3806")
        for folder in (None, "3801", "3801/archive"):
            yield folder, "Exception.xlsx", self.workbook("Exception", "3801")

    def workbooks(self) -> Iterator[dict]:
        unreadable = [
            ("3801", f"BP {idx}.xlsx", content)
            for idx, content in enumerate(UNREADABLE_CONTENTS)
        ]
        deliveries = [
            self.delivery(),
            self.delivery(),
            unreadable,
            [(None, "notes.txt", b"nothing yet")],
        ]
        file_ids = itertools.count(1)
        for delivery_id, files in enumerate(deliveries):
            for file in files:
                ids = {"file_id": next(file_ids), "delivery_id": delivery_id}
                fields = zip(("folder", "file_name", "file_bytes"), file)
                yield dict(
                    fields, modified_at=day(self.choice([1.01, 1.99, 2.5])), **ids
                )

    def looks(self, workbooks: list[dict]) -> Iterator[dict]:
        for file in [*self.sample(workbooks, 40), workbooks[0] | {"file_id": -1}]:
            size = len(file["file_bytes"])
            modified_at = file["modified_at"]
            for minute in self.sample(range(0, 200, 5), self.choice([1, 2, 3, 6, 30])):
                observation = {
                    "file_id": file["file_id"],
                    "seen_at": day(5 + minute / 1440),
                    "size_bytes": self.choice([size] * 8 + [size + 1, None]),
                    "modified_at": self.choice([modified_at] * 8 + [day(4), None]),
                }
                yield from [observation] * self.choice([1, 1, 2])

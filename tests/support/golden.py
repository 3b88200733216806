"""Golden dataset: one small group with hand-computed results for every verdict, status and filter.

All companies and tax IDs are synthetic.
"""

from tests.support.tables import day, group_rows
from tests.support.workbooks import xlsx_bytes

GROUP = "3801_3803"

# Fields: folder, so, customer, name, tax ID, customer group, blocks, and BP, PY and ZY partners.
CUSTOMERS = [
    (
        "3801",
        "3801",
        "0000000100",
        "Alpha LLC",
        "7700000001",
        "A",
        "M",
        "M",
        "100",
        "100",
        "100",
    ),
    ("3801", "3801", "100.0", "Альфа", "7799999999", "A", "", "", "", "", ""),
    ("3801", "3801", "101", "Shop 101", "7700000001", "A", "", "", "101", "101", "101"),
    ("3801", "3801", "102", "Shop 102", "7700000001", "A", "", "", "100", "100", "100"),
    ("3801", "3801", "103", "Shop 103", "7700000001", "A", "", "", "100", "103", "100"),
    ("3801", "3801", "104", "Shop 104", "7700000002", "A", "", "", "100", "104", "100"),
    ("3801", "3801", "105", "Shop 105", "7700000002", "A", "", "", "100", "100", "100"),
    ("3801", "3801", "106", "Shop 106", "", "A", "", "", "999", "999", "999"),
    (
        "3801",
        "3801",
        "107",
        "Office 107",
        "7700000001",
        "A",
        "M",
        "",
        "100",
        "100",
        "100",
    ),
    ("3801", "3801", "108", "Shop 108", "7700000001", "A", "", "", "101", "101", "101"),
    ("3801", "3801", "109", "Office 109", "7700000001", "A", "M", "S", "", "", ""),
    ("3801", "3801", "110", "Contest Ltd", "7700000003", "A", "", "", "", "", ""),
    ("3801", "3801", "111", "Shop 111", "7700000003", "z", "", "", "", "", ""),
    ("3801", "3801", "112", "Shop 112", "011111111119", "A", "", "", "", "", ""),
    ("3801", "", "113", "Shop 113", "7700000003", "A", "", "", "", "", ""),
    ("3801", "3801", "114", "Shop 114", "7700000003", "A", "TS", "", "", "", ""),
    (
        "3801",
        "3801",
        "115",
        "Shop 115",
        "7700000001",
        "A",
        "",
        "",
        "100 107",
        "100 107",
        "100",
    ),
    ("3801", "3801", "116", "Shop 116", "", "A", "", "", "116", "116", "116"),
    ("3801", "3801", "117", "Office 117", "", "A", "M", "M", "117", "117", "117"),
    ("3801", "3801", "200", "Shop 200", "7700000004", "A", "", "", "200", "200", "200"),
    (
        "3803",
        "3803",
        "200",
        "Shop 200 B",
        "7700000005",
        "A",
        "",
        "",
        "200",
        "200",
        "200",
    ),
    (
        "3803",
        "3803",
        "201",
        "Office 201",
        "7700000004",
        "A",
        "M",
        "M",
        "201",
        "201",
        "201",
    ),
    ("3803", "3803", "113", "Shop 113", "7700000003", "A", "", "", "", "", ""),
]
LINKS = [
    (row[0], role, row[2], partner)
    for row in CUSTOMERS
    for role, partners in zip(("BP", "PY", "ZY"), row[8:])
    for partner in partners.split()
] + [("3801", "BP", "900", "114")]
EXCEPTIONS = [
    ("3801", "0113", "old"),
    ("3801.0", "113", "agreed"),
    ("", "105", "no org"),
]

ROLE_MISMATCH = "Несоответствие BP-PY-ZY"
TAX_ID_MISMATCH = "Несоответствие ИНН Cust и BP"

# Fields: folder, sheet, line, customer, partner and outcome.
REPORT_LINES = [
    ("3801", "mismatch", 1, "106", "999", "BP помечен на удаление"),
    ("3801", "mismatch", 2, "107", "100", "Bill-to прикреплён к другому Bill-to"),
    ("3801", "mismatch", 3, "108", "101", "Ship-to прикреплён к BP без OB M"),
    ("3801", "mismatch", 4, "103", "100", ROLE_MISMATCH),
    ("3801", "mismatch", 5, "115", "100", ROLE_MISMATCH),
    ("3801", "mismatch", 6, "115", "107", ROLE_MISMATCH),
    ("3801", "mismatch", 7, "115", "107", ROLE_MISMATCH),
    (
        "3801",
        "mismatch",
        8,
        "104",
        "100",
        f"{ROLE_MISMATCH}; несоответствие ИНН Cust и BP",
    ),
    ("3801", "mismatch", 9, "105", "100", TAX_ID_MISMATCH),
    ("3801", "mismatch", 10, "114", "", TAX_ID_MISMATCH),
    ("3803", "mismatch", 1, "113", "", TAX_ID_MISMATCH),
    ("3803", "mismatch", 2, "200", "200", TAX_ID_MISMATCH),
    ("3801", "bill_to", 1, "116", "117", "active"),
    ("3801", "bill_to", 2, "101", "100", "active"),
    ("3801", "bill_to", 3, "101", "109", "block"),
    ("3801", "bill_to", 4, "101", "107", "Ошибка для OB"),
]


def tables() -> dict[str, list[dict]]:
    """Return the golden dataset as input tables: extract rows and the workbooks of delivery 1."""
    columns = (
        "folder",
        "so",
        "kunnr",
        "name1",
        "tax_number1",
        "cgrp",
        "orblk_a",
        "orblk_b",
    )
    metadata = {"file_name": "extract.xlsx", "modified_at": day(20)}
    return {
        "master_rows": [
            dict(zip(columns, row), row_ord=idx, **metadata)
            for idx, row in enumerate(CUSTOMERS)
        ],
        "partner_links": [
            dict(zip(("folder", "link_role", "kunnr", "ktonr"), link), **metadata)
            for link in LINKS
        ],
        "exception_rows": [
            dict(zip(("so", "kunnr", "comment_om"), row), row_ord=idx)
            for idx, row in enumerate(EXCEPTIONS)
        ],
        "org_groups": group_rows(**{GROUP: ["3801", "3803"]}),
        "workbooks": workbook_rows(files()),
    }


def files() -> dict[str, bytes]:
    """Return the golden dataset as workbooks, keyed by path relative to the input directory."""
    header = ("SOrg.", "Customer", "Name", "Tax Number 1", "CGrp", "OrBlk", "OrBlk")
    contents = {
        "Exception.xlsx": xlsx_bytes([("SO", "Customer", "Comment OM"), *EXCEPTIONS])
    }
    for folder, mode in (("3801", "shared"), ("3803", "inline")):
        master_rows = [row[1:8] for row in CUSTOMERS if row[0] == folder]
        contents[f"{folder}/Выгрузка Base.xlsx"] = xlsx_bytes(
            [header, *master_rows], mode
        )
        for role in ("BP", "PY", "ZY"):
            links = [link[2:] for link in LINKS if link[:2] == (folder, role)]
            contents[f"{folder}/{role} 100%.xlsx"] = xlsx_bytes(
                [("KUNNR", "KTONR"), *links], mode
            )
    return contents


def workbook_rows(
    contents_by_path: dict[str, bytes], delivery_id: int = 1
) -> list[dict]:
    return [
        {
            "file_id": 1000 * delivery_id + idx,
            "delivery_id": delivery_id,
            "folder": path.rpartition("/")[0] or None,
            "file_name": path.rpartition("/")[2],
            "modified_at": day(20),
            "file_bytes": content,
        }
        for idx, (path, content) in enumerate(contents_by_path.items())
    ]

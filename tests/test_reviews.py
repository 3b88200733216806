"""Tests for the review queries against small hand-computed cases. All accounts are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import golden
from tests.support.tables import row_multiset, day, group_rows, write_tables
from tieout.queries import catalog

MASTER_COLUMNS = (
    "folder",
    "so",
    "kunnr",
    "name1",
    "tax_number1",
    "cgrp",
    "orblk_a",
    "orblk_b",
)


def extracts(
    masters_by_day: dict, links: list, exceptions: list = ()
) -> dict[str, list[dict]]:
    """Build input tables for group `g` (folders A and B). Each link row lists partners by role."""
    dated_rows = [
        (day(day_number), row)
        for day_number, rows in masters_by_day.items()
        for row in rows
    ]
    file_metadata = {"file_name": "extract.xlsx", "modified_at": day(1)}
    return {
        "master_rows": [
            dict(
                zip(MASTER_COLUMNS, row),
                **file_metadata | {"modified_at": modified_at},
                row_ord=index,
            )
            for index, (modified_at, row) in enumerate(dated_rows)
        ],
        "partner_links": [
            dict(
                folder=folder,
                link_role=role,
                kunnr=customer,
                ktonr=partner,
                **file_metadata,
            )
            for folder, customer, *partners_by_role in links
            for role, partners in zip(("BP", "PY", "ZY"), partners_by_role)
            for partner in partners.split()
        ],
        "exception_rows": [
            dict(so=so, kunnr=customer, row_ord=index)
            for index, (so, customer) in enumerate(exceptions)
        ],
        "org_groups": group_rows(g=["A", "B"]),
    }


LINKED_ACCOUNTS = [
    ("A", "A", "1", "Head", "0077", "", "M", "M"),
    ("A", "A", "2", "Shop", "0077.0"),
    ("A", "A", "3", "Shop", ""),
    ("A", "A", "4", "Shop", "77"),
    ("A", "B", "5", "Shop", "88"),
    ("A", "A", "6", "Shop", "0077"),
    ("A", "A", "7", "Test shop", "0077", "", "", "S"),
    ("A", "A", "8", "Shop", "99"),
    ("A", "A", "10", "Shop", "0077"),
    ("B", "B", "20", "Shop", "55"),
    ("C", "C", "9", "Elsewhere", "0077"),
]
LINKS = [
    ("A", "1", "1", "1", "1"),
    *(("A", customer, "1") for customer in "2345"),
    ("A", "6", "9", "7", "7"),
    ("A", "10", "1 10", "1 10", "1 10"),
    ("A", "98", "", "97"),
    ("A", "99", "7"),
    ("B", "20", "20", "20", "20"),
]
SELF_LINKS = [("A", customer, customer, customer, customer) for customer in "12345"]
SHARED_BILL_TO_LINKS = [("A", customer, "1", "1", "1") for customer in "123456"]

SCENARIOS = {
    "golden": golden.tables(),
    "links": extracts({1: LINKED_ACCOUNTS}, LINKS),
    "exceptions": extracts(
        {1: [*LINKED_ACCOUNTS, ("B", "A", "10", "Shop", "55")]},
        LINKS,
        [("A", "10"), ("A", "7"), ("A", "1"), ("A", "5")],
    ),
    "versions": extracts(
        {
            1: [
                ("A", "A", "1", "Head", "7.0", "", " m", "M"),
                ("A", "A", "6", "Back", "7"),
            ],
            2: [
                ("A", "A", "1", "Head", "7", "", "M", "M"),
                ("A", "A", "2", "Fixed", "8"),
                ("A", "A", "3", "Open", "8"),
                ("A", "A", "4", "Other", "8"),
                ("A", "A", "5", "Gone", "8"),
            ],
            3: [
                ("A", "A", "001", "Head", "7", "", "M", "M"),
                ("A", "A", "2", "Fixed now", "7"),
                ("A", "A", "3", "Open", "8"),
                ("A", "A", "4", "Other", "7", "", "M"),
                ("A", "A", "6", "Back", "9"),
            ],
        },
        SHARED_BILL_TO_LINKS,
    ),
    "swapped": extracts(
        {
            1: [
                ("A", "A", n, "Shop", "7", "", "", "M" if n == "1" else "")
                for n in "123"
            ]
        },
        [*SHARED_BILL_TO_LINKS, ("A", "3", "", "2 3")],
    ),
    "companies": extracts(
        {
            1: [
                *(
                    ("A", "A", n, "Shop", tax_id)
                    for n, tax_id in zip("1234", ["7", "7.0", "", "8"])
                ),
                ("A", "A", "5", "Head", "7", "", "M", "M"),
                ("A", "A", "6", "Head", "7", "", "M", "S"),
                ("A", "A", "7", "Head", "", "", "M"),
                ("B", "B", "20", "Shop", "7"),
            ]
        },
        [*SELF_LINKS, LINKS[-1]],
    ),
}

T1, T2, T3, T5 = (f"770000000{number}" for number in (1, 2, 3, 5))
ROLE = "role_mismatch"
ROLE_AND_TAX = "role_and_tax_mismatch"
TAX = "tax_mismatch"
ELSEWHERE = "bill_to_linked_elsewhere"
TO_SHIP_TO = "ship_to_linked_to_ship_to"
LOW_LEVELS = ("district", "folder")
MIXED_PARTNERS = [
    (bp, py, zy) for bp in ("1", "10") for py in ("1", "10") for zy in ("1", "10")
][1:-1]

EXPECTED = {
    ("collapsed_findings", "golden"): [
        ("3801", T1, "100", ROLE, "3801", "103", "103", "100", 2),
        ("3801", T1, "107", ROLE, "3801", "115", "100", "100", 2),
        ("3801", T2, "100", ROLE_AND_TAX, "3801", "104", "104", "100", 1),
        ("3801", T2, "100", TAX, "3801", "105", "100", "100", 1),
        ("3801", "", "999", "bp_deleted", "3801", "106", "999", "999", 1),
        ("3801", T1, "100", ELSEWHERE, "3801", "107", "100", "100", 1),
        ("3801", T1, "101", TO_SHIP_TO, "3801", "108", "101", "101", 1),
        ("3801", T3, "", TAX, "3801", "114", "", "", 1),
        ("3803", T5, "200", TAX, "3803", "200", "200", "200", 1),
        ("3803", T3, "", TAX, "3803", "113", "", "", 1),
    ],
    ("verdict_scorecard", "golden"): [
        *(
            (level, golden.GROUP, "3801", "", 14, 8, 10, 8 / 14, ROLE)
            for level in LOW_LEVELS
        ),
        *(
            (level, golden.GROUP, "3803", "", 3, 2, 2, 2 / 3, TAX)
            for level in LOW_LEVELS
        ),
        ("group", golden.GROUP, "", "", 17, 10, 12, 10 / 17, ROLE),
        ("total", "", "", "", 17, 10, 12, 10 / 17, ROLE),
    ],
    ("top_problem_partners", "golden"): [
        (golden.GROUP, 1, "100", True, "Альфа", 5, 5, ROLE),
        (golden.GROUP, 2, "107", True, "Office 107", 1, 2, ROLE),
        (golden.GROUP, 3, "101", True, "Shop 101", 1, 1, TO_SHIP_TO),
        (golden.GROUP, 4, "200", True, "Shop 200", 1, 1, TAX),
        (golden.GROUP, 5, "999", False, "", 1, 1, "bp_deleted"),
    ],
    ("org_sheet_routing", "links"): [
        *(
            ("A", "A", customer, "1", "", "", ROLE_AND_TAX, False)
            for customer in "2345"
        ),
        ("A", "A", "6", "9", "7", "7", ROLE_AND_TAX, False),
        ("A", "A", "8", "", "", "", TAX, False),
        *(("A", "A", "10", *partners, ROLE, False) for partners in MIXED_PARTNERS),
        ("B", "A", "5", "1", "", "", ROLE_AND_TAX, True),
    ],
    ("role_set_check", "links"): [
        ("A", "1", 1, 1, 1, "same_single", 1, 0),
        *(("A", customer, 1, 0, 0, "role_missing", 1, 1) for customer in "2345"),
        ("A", "6", 1, 1, 1, "different", 1, 1),
        ("A", "8", 0, 0, 0, "no_links", 1, 0),
        ("A", "10", 2, 2, 2, "same_multiple", 8, 6),
        ("B", "20", 1, 1, 1, "same_single", 1, 0),
    ],
    ("partner_tax_review", "links"): [
        ("A", "BP", "2", "1", "0077.0", "0077", "spelling"),
        ("A", "BP", "3", "1", "", "0077", "one_blank"),
        ("A", "BP", "4", "1", "77", "0077", "leading_zeros"),
        ("A", "BP", "5", "1", "88", "0077", "different"),
        ("A", "BP", "6", "9", "0077", "", "partner_unknown"),
    ],
    ("out_of_scope_partners", "links"): [
        ("g", "7", True, False, True, False, 0, 1, 1, 1)
    ],
    ("dangling_links", "links"): [
        ("A", "BP", "6", "9", False, True, "C"),
        ("A", "PY", "98", "97", True, True, None),
        ("A", "BP", "99", "7", True, False, None),
    ],
    ("link_correction_plan", "links"): [
        *(("g", "A", customer, "", "", "no_sound_partner") for customer in "234568"),
        ("g", "A", "10", "", "", "several_sound_partners"),
    ],
    ("link_correction_plan", "golden"): [
        (golden.GROUP, *row)
        for row in [
            ("3801", "103", "PY", "103", "remove"),
            ("3801", "103", "PY", "100", "add"),
            *(
                ("3801", str(n), "", "", "no_sound_partner")
                for n in (104, 105, 106, 107, 108, 114)
            ),
            ("3801", "115", "", "", "several_sound_partners"),
            *(
                ("3803", customer, "", "", "no_sound_partner")
                for customer in ("113", "200")
            ),
        ]
    ],
    ("exception_usage", "exceptions"): [
        ("A", "10", 2, 7, "needed"),
        ("A", "7", 1, 0, "out_of_scope"),
        ("A", "1", 1, 0, "not_needed"),
        ("A", "5", 0, 0, "unknown_customer"),
    ],
    ("master_changes", "versions"): [
        ("A", "2", "changed", "name,tax_id"),
        ("A", "4", "changed", "tax_id,block1"),
        ("A", "5", "removed", ""),
        ("A", "6", "added", ""),
    ],
    ("master_history", "versions"): [
        ("A", "1", 1, "7", "M", "M", day(1), None),
        ("A", "2", 1, "8", "", "", day(2), day(3)),
        ("A", "2", 2, "7", "", "", day(3), None),
        ("A", "3", 1, "8", "", "", day(2), None),
        ("A", "4", 1, "8", "", "", day(2), day(3)),
        ("A", "4", 2, "7", "M", "", day(3), None),
        ("A", "5", 1, "8", "", "", day(2), day(3)),
        ("A", "6", 1, "7", "", "", day(1), day(2)),
        ("A", "6", 2, "9", "", "", day(3), None),
    ],
    ("findings_delta", "versions"): [
        ("A", "2", "1", "1", "1", TAX, "clean", "resolved"),
        ("A", "3", "1", "1", "1", TAX, TAX, "open"),
        ("A", "4", "1", "1", "1", TAX, ELSEWHERE, "changed"),
        ("A", "5", "1", "1", "1", TAX, None, "resolved"),
        ("A", "6", "1", "1", "1", None, TAX, "new"),
    ],
    ("swap_repair_effect", "swapped"): [
        ("A", "clean", "clean", 1),
        ("A", TO_SHIP_TO, "clean", 2),
        ("A", ROLE, ROLE, 2),
    ],
    ("tax_id_hotspots", "companies"): [
        ("A", "7", 2, 2, 1, 4, 0.8),
        ("A", "", 1, 1, 0, 1, 0.2),
        ("A", "8", 1, 0, 0, 0, 0.0),
        ("B", "7", 1, 0, 0, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all cases in a thread pool, since a single query on small input leaves cores idle."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in SCENARIOS.items()
    }

    def run_query(query, scenario):
        return row_multiset(catalog()[query](spark, data_dirs[scenario]))

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in EXPECTED}


@pytest.mark.parametrize(("query", "scenario"), EXPECTED)
def test_query_returns_expected_rows(results, query, scenario):
    assert results[query, scenario].result() == row_multiset(EXPECTED[query, scenario])

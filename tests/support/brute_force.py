"""Row-by-row reference implementations of the queries that have no SQL statement."""

import io
import itertools
import re
import zipfile
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property
from xml.dom import minidom

import pyarrow as pa

from tests.support.tables import arrow_table, row_multiset, read_rows, run_sql
from tieout.queries.statements import build_statement

KINDS = ("Base", "BP", "PY", "ZY")


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    return run_sql(build_statement(name), data_dir).to_pylist()


def read_sheets(
    content: bytes, first_only: bool = False
) -> dict[str, dict[int, list[str]]]:
    """Parse a workbook with a DOM parser; return non-empty rows by sheet title and row number."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_all(part, tag):
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data for t in node.getElementsByTagName(tag) for child in t.childNodes
        )

    def get_value(cell):
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if cell_type in ("", "n") and raw and float(raw).is_integer():
            return f"{float(raw):.0f}"
        return (
            get_text(shared[int(raw)], "t")
            if cell_type == "s"
            else get_text(cell, "t") or raw
        )

    def get_column(cell, default):
        letters = re.match("[A-Z]*", cell.getAttribute("r"))[0]
        return (
            sum((ord(c) - 64) * 26**power for power, c in enumerate(letters[::-1]))
            or default
        )

    has_shared = "xl/sharedStrings.xml" in archive.namelist()
    shared = find_all("xl/sharedStrings.xml", "si") if has_shared else []
    relationships = find_all("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_all("xl/workbook.xml", "sheet")[: 1 if first_only else None]:
        rows = sheets[sheet.getAttribute("name")] = {}
        for idx, row in enumerate(
            find_all("xl/" + targets[sheet.getAttribute("r:id")], "row"), 1
        ):
            indexed_cells = enumerate(row.getElementsByTagName("c"), start=1)
            if cells := {
                get_column(c, i): get_value(c) for i, c in indexed_cells if get_value(c)
            }:
                row_number = int(row.getAttribute("r") or idx)
                rows[row_number] = [
                    cells.get(col, "") for col in range(1, max(cells) + 1)
                ]
    return sheets


class WorkbookModel:
    """Expected rows of the workbook queries, exposed as one property per query name."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir
        self._files = {
            file["file_id"]: file for file in read_rows(data_dir, "workbooks")
        }
        self._groups = read_rows(data_dir, "org_groups")
        self._groups.sort(key=lambda row: (row["group_pos"], row["folder"]))
        self._deliveries = sorted(
            {file["delivery_id"] for file in self._files.values()}
        )
        self._manifest = run_reference_query("extract_manifest", data_dir)
        self._scans = {
            file_id: self._first_sheet(file["file_bytes"])
            for file_id, file in self._files.items()
            if re.fullmatch(r"(?!~\$|\.).*\.xlsx", file["file_name"])
        }

    @cached_property
    def workbook_scan(self):
        unreadable = [
            (file, 0, [], False) for file, rows in self._scans.items() if rows is None
        ]
        return unreadable + [
            (file, row_number, cells, True)
            for file, rows in self._scans.items()
            for row_number, cells in (rows or {}).items()
        ]

    @cached_property
    def workbook_audit(self):
        columns = (
            "file_id",
            "kind",
            "delivery_id",
            "folder",
            "file_name",
            "size_bytes",
        )
        return [
            (*map(row.get, columns), self._audit[row["file_id"]])
            for row in self._manifest
        ]

    @cached_property
    def audit_summary(self):
        rows = []
        for delivery, folder, _ in self._folders():
            paths = [
                f["folder"]
                for f in self._files.values()
                if f["delivery_id"] == delivery
            ]
            exists = any(
                f"{path}/".startswith(f"{folder}/") for path in set(paths) - {None}
            )
            for kind in KINDS:
                results = [
                    r[-1]
                    for r in self.workbook_audit
                    if r[1:4] == (kind, delivery, folder)
                ]
                bad_count = len(results) - results.count("ok")
                state = "bad" if bad_count else "ok" if results else "not_found"
                state = state if exists else "no_folder"
                rows.append((delivery, folder, kind, len(results), bad_count, state))
        return rows

    @cached_property
    def workbook_load_status(self):
        masters = [row for row in self._manifest if row["kind"] == "Base"]
        sheets = self._conform("ingest_rejects", masters)
        valid_ids = {
            file["file_id"] for file, sheet in sheets if sheet["sheet_status"] == "ok"
        }
        rows = []
        for delivery, folder, group in self._folders():
            to_read = [row for row in self._manifest if row["to_read"]]
            files = [
                f
                for f in to_read
                if (f["delivery_id"], f["folder"]) == (delivery, folder)
            ]
            master_id = next(
                (row["file_id"] for row in files if row["kind"] == "Base"), None
            )
            if master_id is None:
                rows.append((delivery, folder, group, "no_master", None, 0))
                continue
            bad_ids = {
                row["file_id"] for row in files if self._scans[row["file_id"]] is None
            }
            bad_ids |= {master_id} - valid_ids
            status = (
                "failed"
                if bad_ids
                else "ok" if len(self._scans[master_id]) > 1 else "empty"
            )
            rows.append((delivery, folder, group, status, master_id, len(bad_ids)))
        return rows

    @cached_property
    def workbook_master_scan(self):
        return [
            (file["delivery_id"], file["folder"], *list(row.values())[1:])
            for file, row in self._conform("master_sheet_conform", self._loaded())
        ]

    @cached_property
    def workbook_link_scan(self):
        return {
            (file["delivery_id"], *list(row.values())[2:])
            for file, row in self._conform("link_sheet_conform", self._loaded())
        }

    @cached_property
    def workbook_exception_scan(self):
        files = [
            file
            for file in self._files.values()
            if file["file_name"] == "Exception.xlsx"
        ]
        files.sort(
            key=lambda file: (file["folder"] is None, file["folder"], file["file_id"])
        )
        sheets = [file | {"kind": "Exception"} for file in files]
        latest_comments = {}
        for file, row in self._conform("exception_sheet_conform", sheets):
            key = file["delivery_id"], row["so"], row["customer"]
            latest_comments.pop(key, None)
            latest_comments[key] = row["comment_om"]
        return [(*key, comment) for key, comment in latest_comments.items()]

    @cached_property
    def exception_handover(self):
        rows = []
        for delivery in self._deliveries:
            exceptions = [
                row[1:] for row in self.workbook_exception_scan if row[0] == delivery
            ]
            for fmt in ("xlsx", "text"):
                rows += [
                    (delivery, fmt, idx, *row)
                    for idx, row in enumerate(exceptions, start=1)
                ]
            rows += [] if exceptions else [(delivery, "note", 0, "", "", "")]
        return rows

    @cached_property
    def delivery_run_log(self):
        format_rows = run_reference_query("file_format_detection", self._data_dir)
        formats = {row["file_id"]: row["file_format"] for row in format_rows}
        status = {row[:2]: row[3] for row in self.workbook_load_status}
        events = set()

        def add_event(
            file, event, detail=None, marker_counts=(None, None), dropped=None
        ):
            subject = str(file["file_id"]), file["folder"]
            events.add(
                (file["delivery_id"], event, *subject, detail, *marker_counts, dropped)
            )

        to_read = [row for row in self._manifest if row["to_read"]]
        reject_stats = self._conform("ingest_rejects", to_read)
        sheets = {(file["file_id"], file["kind"]): row for file, row in reject_stats}
        for file in to_read:
            sheet = sheets.get((file["file_id"], file["kind"]), {})
            is_valid = sheet.get("sheet_status") == "ok"
            is_master = file["kind"] == "Base"
            is_bad = self._scans[file["file_id"]] is None or (
                is_master and not is_valid
            )
            match status[file["delivery_id"], file["folder"]]:
                case "failed" if is_bad:
                    add_event(file, "bad_file", formats[file["file_id"]])
                case "ok" if not is_master and sheet.get("rows_dropped"):
                    event = "links_dropped" if is_valid else "no_key_columns"
                    add_event(file, event, dropped=sheet["rows_dropped"])

        masters = [row for row in self._loaded() if row["kind"] == "Base"]
        for file, sheet in self._conform("block_layout", masters):
            if sheet["layout"] == "pair":
                data = [
                    cells
                    for _, cells in sorted(self._scans[file["file_id"]].items())[1:]
                ]
                first_count, second_count = (
                    sum(
                        "".join(cells[col - 1 : col]).strip().upper() == "M"
                        for cells in data
                    )
                    for col in (sheet["first_column"], sheet["second_column"])
                )
                event = (
                    "blocks_exchanged" if second_count > first_count else "blocks_kept"
                )
                add_event(file, event, marker_counts=(first_count, second_count))
        for file in self._files.values():
            if (
                file["file_name"] == "Exception.xlsx"
                and self._scans[file["file_id"]] is None
            ):
                add_event(file, "exception_unreadable", formats[file["file_id"]])

        folders_by_group = defaultdict(list)
        for delivery, folder, group in self._folders():
            folders_by_group[delivery, group].append(folder)
        for (delivery, group), folders in folders_by_group.items():
            if failed := [
                folder for folder in folders if status[delivery, folder] == "failed"
            ]:
                event = "group_failed" if failed == folders else "group_partial"
                events.add(
                    (delivery, event, group, None, ",".join(failed), None, None, None)
                )
        return events

    def unreadable_files(self, delivery: int, folder: str) -> int:
        """Count the unreadable files among those selected for a delivery's folder."""
        to_read = [
            row for row in self._manifest if row["to_read"] and row["folder"] == folder
        ]
        file_ids = {row["file_id"] for row in to_read if row["delivery_id"] == delivery}
        return sum(self._scans[file_id] is None for file_id in file_ids)

    @cached_property
    def stage_extracts(self):
        customers = defaultdict(list)
        for delivery, folder, _, _, customer, *_ in self.workbook_master_scan:
            customers[delivery, folder, "Base"].append(customer)
        for delivery, folder, role, customer, _ in self.workbook_link_scan:
            customers[delivery, folder, role].append(customer)
        return [
            (*key, len(ids), len(set(ids) - {""})) for key, ids in customers.items()
        ]

    @cached_property
    def reconcile_workbooks(self):
        return self._for_each_delivery("reconcile_pairs")

    def _for_each_delivery(self, name: str) -> list[tuple]:
        """Run a statement on each delivery's conformed extracts; prefix rows with the delivery."""
        inputs = {
            "master_conform": (
                self.workbook_master_scan,
                "folder row_ord so customer name tax_id cgrp grp4 search_term2 sdst a7 "
                "block1 block2",
            ),
            "distinct_links": (
                self.workbook_link_scan,
                "folder link_role customer partner",
            ),
            "exception_list": (self.workbook_exception_scan, "so customer comment_om"),
        }

        def build_table(delivery, rows, columns):
            schema = {
                c: pa.int64() if c == "row_ord" else pa.string()
                for c in columns.split()
            }
            delivery_rows = [
                dict(zip(schema, row[1:])) for row in rows if row[0] == delivery
            ]
            return pa.Table.from_pylist(delivery_rows, pa.schema(schema))

        output_rows = []
        for delivery in self._deliveries:
            tables = {
                name: build_table(delivery, *source) for name, source in inputs.items()
            }
            result = run_sql(
                build_statement(name, given=inputs), self._data_dir, **tables
            )
            output_rows += [(delivery, *row) for row in row_multiset(result).elements()]
        return output_rows

    @cached_property
    def finding_source_trace(self):
        def locate(file, row):
            return file["file_id"], row["row_ord"], file["file_name"]

        masters = defaultdict(list)
        links = defaultdict(list)
        for file, row in self._conform("master_sheet_conform", self._loaded()):
            masters[file["delivery_id"], file["folder"], row["customer"]].append(
                locate(file, row)
            )
        for file, row in self._conform("link_sheet_conform", self._loaded()):
            link = row["link_role"], *locate(file, row), row["partner"]
            links[file["delivery_id"], file["folder"], row["customer"]].append(link)

        rows = []
        checks = self._for_each_delivery("partner_checks")
        for delivery, group, folder, customer in {
            row[:4] for row in checks if row[-1] != "clean"
        }:
            key = delivery, folder, customer
            for idx, location in enumerate(masters[key]):
                rows.append((*key, "master_repeat" if idx else "master", *location, ""))
            rows += [(*key, *link) for link in links[key]]
            group_folders = [
                row["folder"] for row in self._groups if row["group_name"] == group
            ]
            for partner in {link[-1] for link in links[key]}:
                matches = [
                    loc for f in group_folders for loc in masters[delivery, f, partner]
                ]
                rows += [
                    (*key, "partner_master", *location, partner)
                    for location in matches[:1]
                ]
        return rows

    @cached_property
    def delivery_summary(self):
        line_counts = Counter(
            (line[0], *line[2:4]) for line in self.reconcile_workbooks
        )
        failed = {
            (row[0], row[2]) for row in self.workbook_load_status if row[3] == "failed"
        }
        counters = defaultdict(lambda: itertools.count(1))
        positions = {
            row["folder"]: next(counters[row["group_name"]]) for row in self._groups
        }
        return [
            (
                delivery,
                group,
                folder,
                positions[folder],
                status,
                (delivery, group) in failed,
            )
            + (
                line_counts[delivery, folder, "mismatch"],
                line_counts[delivery, folder, "bill_to"],
            )
            + (
                "31.03.2025",
                f"{folder} Несоответствия",
                f"{folder} Привязка Bill-to по ИНН",
            )
            for delivery, folder, group, status, *_ in self.workbook_load_status
        ]

    @cached_property
    def report_workbook_export(self):
        exception_counts = Counter(row[0] for row in self.workbook_exception_scan)
        rows = []
        for workbook_key in {row[:2] for row in self.delivery_summary}:
            folders = [row for row in self.delivery_summary if row[:2] == workbook_key]
            sheets = [(row[9], row[6]) for row in folders] + [
                (row[10], row[7]) for row in folders
            ]
            sheets.append(("Exception", exception_counts[workbook_key[0]]))
            seen = Counter()
            for sheet_number, (label, row_count) in enumerate(sheets, start=1):
                title = "".join(" " if c in ":\\/?*[]\n" else c for c in label).strip()[
                    :31
                ]
                seen[title] += 1
                unique_title = (
                    title if seen[title] == 1 else f"{title[:29]} {seen[title]}"
                )
                rows.append((*workbook_key, sheet_number, unique_title, row_count))
        return rows

    @cached_property
    def stream_workbook_intake(self):
        metrics = defaultdict(list)
        for row in self._manifest:
            scan = self._scans[row["file_id"]]
            audit = self._audit[row["file_id"]]
            metrics[row["modified_at"].date(), row["folder"], row["kind"]].append(
                (
                    1,
                    row["size_bytes"],
                    audit != "ok",
                    scan is None,
                    len(scan) - 1 if scan else 0,
                )
            )
        return [
            (*key, *map(sum, zip(*file_metrics)))
            for key, file_metrics in metrics.items()
        ]

    @cached_property
    def _audit(self) -> dict[int, str]:
        results = {}
        for row in run_reference_query("file_format_detection", self._data_dir):
            content = self._files[row["file_id"]]["file_bytes"]
            result = {"xls_ole": "legacy_xls", "unknown": "unknown_format"}.get(
                row["file_format"]
            )
            if row["file_format"] == "xlsx_zip":
                result = "corrupt_zip"
                if zipfile.is_zipfile(io.BytesIO(content)):
                    names = zipfile.ZipFile(io.BytesIO(content)).namelist()
                    result = (
                        "ok"
                        if any(name[:3] == "xl/" for name in names)
                        else "not_workbook"
                    )
            results[row["file_id"]] = (
                "too_small" if len(content) < 100 else result or "html_or_xml"
            )
        return results

    @staticmethod
    def _first_sheet(content: bytes) -> dict[int, list[str]] | None:
        try:
            (rows,) = read_sheets(content, first_only=True).values()
        except Exception:
            return None
        return rows

    def _folders(self):
        for delivery in self._deliveries:
            yield from (
                (delivery, row["folder"], row["group_name"]) for row in self._groups
            )

    def _loaded(self) -> list[dict]:
        loaded_folders = {
            row[:2] for row in self.workbook_load_status if row[3] == "ok"
        }
        to_read = [row for row in self._manifest if row["to_read"]]
        return [
            row
            for row in to_read
            if (row["delivery_id"], row["folder"]) in loaded_folders
        ]

    def _conform(self, name: str, files: list[dict]) -> list[tuple[dict, dict]]:
        """Run a statement on the files' sheets; return (file, row) pairs in file and row order."""
        headers, rows = [], []
        for sheet_id, file in enumerate(files):
            if scan := self._scans[file["file_id"]]:
                (_, header), *data = sorted(scan.items())
                headers.append(file | {"sheet_id": sheet_id, "header_cells": header})
                rows += [
                    {"sheet_id": sheet_id, "row_ord": n, "cells": cells}
                    for n, cells in data
                ]
        result = run_sql(
            build_statement(name),
            sheet_headers=arrow_table("sheet_headers", headers),
            sheet_rows=arrow_table("sheet_rows", rows),
        )
        sorted_rows = sorted(
            result.to_pylist(), key=lambda r: (r["sheet_id"], r.get("row_ord"))
        )
        return [(files[row["sheet_id"]], row) for row in sorted_rows]


class NetworkModel:
    """Expected rows of the graph queries, exposed as one property per query name."""

    def __init__(self, data_dir: str):
        self._group_of = {
            r["folder"]: r["group_name"] for r in read_rows(data_dir, "org_groups")
        }
        self._links = run_reference_query("distinct_links", data_dir)
        self._own = self._records("folder", "master_survivorship", data_dir)
        self._lookup = self._records("group_name", "group_lookup", data_dir)
        self._billed_to = defaultdict(set)
        for link in self._links:
            if link["link_role"] == "BP":
                folder = link["folder"]
                self._billed_to[folder, link["customer"]].add((folder, link["partner"]))

    @property
    def bill_to_chain_ends(self):
        start_nodes = [key for key in self._own if key[0] in self._group_of and key[1]]
        return [(*start, *self._walk(*start)) for start in start_nodes]

    @property
    def billing_rings(self):
        reachable = {
            node: find_reachable(node, self._billed_to)
            for node in list(self._billed_to)
        }
        rows = []
        for start, descendants in reachable.items():
            component = [
                node[1] for node in descendants if start in reachable.get(node, ())
            ]
            if len(component) > 1:
                rows.append((*start, min(component), len(component)))
        return rows

    @property
    def customer_networks(self):
        adjacency = defaultdict(set)
        for link in self._links:
            group = self._group_of.get(link["folder"])
            src = (group, link["customer"])
            dst = (group, link["partner"])
            if src in self._lookup and dst in self._lookup:
                adjacency[src].add(dst)
                adjacency[dst].add(src)
        rows, unvisited = [], set(self._lookup)
        while unvisited:
            component = find_reachable(unvisited.pop(), adjacency)
            tax_ids = {self._lookup[node]["tax"] for node in component} - {""}
            summary = (min(component)[1], len(component), len(tax_ids))
            rows += [(*node, *summary) for node in component]
            unvisited -= component
        return rows

    def _walk(self, folder: str, customer: str) -> tuple:
        visited = set()
        while customer not in visited:
            node = folder, customer
            record = self._own.get(node) or self._lookup.get(
                (self._group_of[folder], customer)
            )
            if record is None or record["is_bill_to"]:
                return "bill_to" if record else "unknown", customer, len(visited)
            next_node = min(self._billed_to.get(node, ()), default=None)
            if next_node in (None, node):
                return "self_billed" if next_node else "no_link", customer, len(visited)
            visited.add(customer)
            customer = next_node[1]
        return "cycle", None, None

    @staticmethod
    def _records(
        scope_column: str, query_name: str, data_dir: str
    ) -> dict[tuple, dict]:
        return {
            (row[scope_column], row["customer"]): {
                "is_bill_to": row["block1"].strip().upper() == "M",
                "tax": repair(row["tax_id"]),
            }
            for row in run_reference_query(query_name, data_dir)
        }


def find_reachable(start, adjacency) -> set:
    visited, stack = {start}, [start]
    while stack:
        new_nodes = set(adjacency.get(stack.pop(), ())) - visited
        visited |= new_nodes
        stack += new_nodes
    return visited


def repair(value: str) -> str:
    """Normalize a malformed identifier in plain Python."""
    invisible_chars = "".join(map(chr, [0xA0, *range(0x2000, 0x200C), 0xFEFF]))
    text = re.sub(f"[{invisible_chars}]+", " ", value).strip()
    compact = text.replace(" ", "")
    if match := re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)e[+-]?\d+", compact, re.A | re.I):
        magnitude = abs(float(match[0]))
        number = Fraction(match[0]) if 1e-300 < magnitude < 1e300 else magnitude
        if abs(number) <= 2**53 and abs(number - round(number)) < Fraction("1e-6"):
            return str(round(number))
    return (
        ""
        if text.lower() in {"nan", "none", "<na>", "nat"}
        else text.removesuffix(".0")
    )

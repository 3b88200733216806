"""Incrementally reconcile only the groups whose input has changed since their last report.

Every report is committed with a fingerprint of its inputs. The next run compares it with the
current input and picks the cheapest action that produces the same report as a full run:

- `keep`: the run date's report is up to date, so nothing is written. Interrupted runs resume
  this way.
- `carry_over`: the lines are still valid and are saved again with the new date or exception list.
- `check`: the lines may differ, or there is no valid fingerprinted report to compare against.
"""

from collections import defaultdict
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql.functions import col

from tieout.jobs.reconcile import (
    MAX_CONCURRENT_GROUPS,
    GroupRun,
    RunOutcome,
    materialize_per_folder,
)
from tieout.notices import log
from tieout.plans.fingerprints import (
    FINGERPRINT_COLUMNS,
    RefreshAction,
    decide,
    compute_group_fingerprints,
)
from tieout.plans.modes import RunRequest
from tieout.rules import DEFAULT_RULES, Rules
from tieout.session import run_concurrently
from tieout.sinks.reports import GroupReports, ReportSet
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import scratch_space

LINE_COUNT_COLUMNS = ["group_name", "folder", "findings", "candidates"]


class RefreshDecision(NamedTuple):
    """The action taken for a group, and what changed since its report dated `basis`."""

    action: RefreshAction
    basis: date | None
    changed: list[str]


class RefreshResult(NamedTuple):
    """The result of a refresh. Kept groups count as `saved` in `outcome`, as their report exists."""

    outcome: RunOutcome
    decisions: dict[str, RefreshDecision]


def refresh(
    tables: ExtractTables,
    reports: GroupReports,
    request: RunRequest = RunRequest(),
    rules: Rules = DEFAULT_RULES,
    groups_at_once: int = MAX_CONCURRENT_GROUPS,
) -> RefreshResult:
    """Produce the same reports as `reconcile_tables`, reusing saved lines that are still valid.

    Each group is compared with its latest report on or before the run date. If that report is
    missing lines or cannot be copied, the group is recomputed and `changed` lists `saved_report`.
    """
    spark = tables.spark
    run = GroupRun(tables, reports, request, rules)

    def save_with_fingerprint(name: str, report: ReportSet) -> None:
        reports.save(
            name,
            report,
            fingerprint=current_fingerprints.filter(col("group_name") == name),
        )

    def reuse_report(name: str) -> None:
        try:
            if decisions[name].action == RefreshAction.CARRY_OVER:
                save_with_fingerprint(name, reusable[name])
        except Exception:
            log.exception("The saved report of group %s cannot be carried over", name)
        else:
            run.outcome.saved.append(name)

    with scratch_space(spark):
        folders = run.folder_states(run.jobs)
        current_fingerprints = materialize_per_folder(
            compute_group_fingerprints(tables, folders, run.exceptions, rules)
        )
        saved_fingerprints = reports.read_last_extra("fingerprint", FINGERPRINT_COLUMNS)
        decisions = {
            row.group_name: RefreshDecision(
                RefreshAction(row.action), row.basis, row.changed
            )
            for row in decide(
                current_fingerprints, saved_fingerprints, reports.run_date
            ).collect()
        }
        reusable = _reusable_reports(run, decisions)
        if reusable:
            run_concurrently(
                spark,
                *(partial(reuse_report, name) for name in reusable),
                at_most=groups_at_once
            )

        pending_groups = sorted(decisions.keys() - run.outcome.saved)
        for name in pending_groups:
            if decisions[name].action != RefreshAction.CHECK:
                decisions[name] = RefreshDecision(
                    RefreshAction.CHECK, decisions[name].basis, ["saved_report"]
                )
        for name, (action, basis_date, changed) in sorted(decisions.items()):
            log.info(
                "Group %s: %s; last report: %s; changed: %s",
                name,
                action,
                basis_date,
                changed,
            )
        if pending_groups:
            run.check(pending_groups, save_with_fingerprint, groups_at_once)
    return RefreshResult(run.outcome, decisions)


def _reusable_reports(
    run: GroupRun, decisions: dict[str, RefreshDecision]
) -> dict[str, ReportSet]:
    """Rebuild reports for the groups that need no recomputation and have complete saved lines."""
    names_by_date, reusable = defaultdict(list), {}
    for name, decision in decisions.items():
        if decision.action != RefreshAction.CHECK:
            names_by_date[decision.basis].append(name)

    for basis_date, group_names in names_by_date.items():
        try:
            reusable |= _rebuild_from_saved(run, basis_date, group_names)
        except Exception:
            log.exception("The saved reports of %s cannot be read", basis_date)
    return reusable


def _rebuild_from_saved(
    run: GroupRun, basis_date: date, group_names: list[str]
) -> dict[str, ReportSet]:
    """Rebuild reports from saved lines, skipping groups whose saved summary has other counts."""
    saved = GroupReports(run.tables.spark, run.reports.output_dir, basis_date).read(
        group_names
    )
    folders = run.folder_states(group_names)
    run_date = run.reports.run_date
    rebuilt = ReportSet.of(
        saved.mismatch, saved.bill_to, run.exceptions, folders, run_date
    )
    rebuilt = rebuilt._replace(summary=materialize_per_folder(rebuilt.summary))
    count_mismatches = rebuilt.summary.join(
        saved.summary, LINE_COUNT_COLUMNS, "left_anti"
    )
    corrupt_groups = {
        row.group_name
        for row in count_mismatches.select("group_name").distinct().collect()
    }
    return {
        name: rebuilt.of_group(name)
        for name in group_names
        if name not in corrupt_groups
    }

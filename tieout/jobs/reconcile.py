"""Reconcile the requested groups from extract tables and save a dated report for each."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.errors import EmptyRequestError
from tieout.groups import MEMBER_SCHEMA, OrgGroups
from tieout.notices import log
from tieout.operators.exceptions import merge_exceptions
from tieout.operators.links import count_pairs, keyed_links, split_counted_pairs
from tieout.operators.master import (
    conform_files,
    summarize_master_files,
    deduplicate_master,
)
from tieout.operators.skew import cache_if_small
from tieout.plans.deliveries import FAILED, STATUS_LOADED, STATUS_NO_MASTER
from tieout.plans.modes import Mode, RunRequest
from tieout.plans.reconciliation import Reconciliation
from tieout.plans.totals import StageMetrics
from tieout.rules import DEFAULT_RULES, Rules
from tieout.session import run_concurrently
from tieout.sinks.reports import GroupReports, ReportSet, save_exceptions
from tieout.sources.tables import ExtractTables
from tieout.storage.scratch import materialize, scratch_space

MAX_CONCURRENT_GROUPS = 6
FOLDER_STATE_SCHEMA = pa.schema(
    [*MEMBER_SCHEMA, ("load_status", pa.string()), ("group_is_partial", pa.bool_())]
)


@dataclass
class RunOutcome:
    """The saved groups, the failed groups with their errors, and the folders that loaded no rows.

    `stage_totals` holds the row count after each stage, summed over all reconciled folders.
    """

    without_master: list[str] = field(default_factory=list)
    failed_folders: list[str] = field(default_factory=list)
    saved: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    stage_totals: Counter[str] = field(default_factory=Counter)

    @property
    def succeeded(self) -> bool:
        return not (self.failed or self.failed_folders)

    @contextmanager
    def saving(self, group_name: str) -> Iterator[None]:
        """Record whether saving a group succeeds. Exceptions are logged and not re-raised."""
        try:
            yield
        except Exception as error:
            log.exception("Group %s failed", group_name)
            self.failed[group_name] = error
        else:
            log.info("Group %s is saved", group_name)
            self.saved.append(group_name)

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ExceptionGroup(
                f"Failed groups: {sorted(self.failed)}", [*self.failed.values()]
            )


class GroupRun:
    """A run in progress. Creating it saves the exception list; `jobs` maps groups to folders."""

    def __init__(
        self,
        tables: ExtractTables,
        reports: GroupReports,
        request: RunRequest,
        rules: Rules,
    ):
        self.tables = tables
        self.reports = reports
        self.rules = rules
        tables.validate()
        self.exceptions, (self.jobs, without_master) = run_concurrently(
            tables.spark,
            partial(
                save_exceptions,
                merge_exceptions(tables.exception_rows),
                reports.output_dir,
            ),
            partial(plan_groups, tables, request),
        )
        self._statuses = dict.fromkeys(without_master, STATUS_NO_MASTER)
        self._statuses |= dict.fromkeys(tables.failed_folders, FAILED)
        no_master_folders = [
            folder
            for folder in without_master
            if self._statuses[folder] == STATUS_NO_MASTER
        ]
        self.outcome = RunOutcome(no_master_folders, tables.failed_folders)

    def check(
        self,
        group_names: Collection[str],
        save: Callable[[str, ReportSet], None],
        groups_at_once: int,
    ) -> None:
        """Reconcile the groups in one plan, or individually if it fails, and `save` each report."""
        spark, stage_counts = self.tables.spark, []

        def reconcile_batch(batch_names: Collection[str]) -> ReportSet:
            groups = OrgGroups.of({name: self.jobs[name] for name in batch_names})
            accounts, pairs, audit_tables = _clean_extracts(self.tables, groups)
            check = Reconciliation.of_pairs(
                accounts, pairs, self.exceptions, rules=self.rules
            )
            folders = self.folder_states(batch_names)
            totals = StageMetrics()
            build_reports = partial(
                _build_reports, check, folders, self.reports.run_date, totals
            )
            result, _ = run_concurrently(
                spark, build_reports, partial(self.reports.save_log, **audit_tables)
            )
            stage_counts.append(totals.report())
            return result

        def save_group(shared_reports: ReportSet | None, name: str) -> None:
            with self.outcome.saving(name):
                save(name, (shared_reports or reconcile_batch([name])).of_group(name))

        with scratch_space(spark):
            try:
                shared_reports = (
                    reconcile_batch(group_names) if len(group_names) > 1 else None
                )
            except Exception:
                log.exception(
                    "The groups cannot be checked together, so each is checked alone"
                )
                shared_reports = None
            save_tasks = [
                partial(save_group, shared_reports, name) for name in group_names
            ]
            run_concurrently(spark, *save_tasks, at_most=groups_at_once)
        for totals in stage_counts:
            self.outcome.stage_totals.update(totals)

    def folder_states(self, group_names: Iterable[str]) -> DataFrame:
        """Return each folder of the given groups with its position in the group and load status."""
        rows = []
        for name in group_names:
            statuses = [
                self._statuses.get(folder, STATUS_LOADED) for folder in self.jobs[name]
            ]
            group = {"group_name": name, "group_is_partial": FAILED in statuses}
            for position, (folder, status) in enumerate(
                zip(self.jobs[name], statuses), start=1
            ):
                rows.append(
                    group
                    | {"group_pos": position, "folder": folder, "load_status": status}
                )
        return self.tables.spark.createDataFrame(
            pa.Table.from_pylist(rows, FOLDER_STATE_SCHEMA)
        )


def reconcile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    request: RunRequest = RunRequest(),
    rules: Rules = DEFAULT_RULES,
    groups_at_once: int = MAX_CONCURRENT_GROUPS,
) -> RunOutcome:
    """Reconcile the extract tables in `input_dir` and save the reports under `output_dir`."""
    tables = ExtractTables(spark, input_dir)
    reports = GroupReports(spark, output_dir, run_date)
    return reconcile_tables(tables, reports, request, rules, groups_at_once)


def reconcile_tables(
    tables: ExtractTables,
    reports: GroupReports,
    request: RunRequest = RunRequest(),
    rules: Rules = DEFAULT_RULES,
    groups_at_once: int = MAX_CONCURRENT_GROUPS,
) -> RunOutcome:
    """Save the merged exception list, then reconcile the requested groups and save their reports.

    All groups share one query plan, so an additional group costs only its writes. Each group is
    committed independently, `groups_at_once` at a time, and an interrupted run is safe to rerun.
    If the shared plan fails, groups are reconciled individually to isolate the failure.

    Raises `InputError` for a malformed table and `EmptyRequestError` if there is nothing to check.
    """
    run = GroupRun(tables, reports, request, rules)
    run.check(run.jobs, reports.save, groups_at_once)
    return run.outcome


def reconcile_available(
    tables: ExtractTables, reports: GroupReports, request: RunRequest = RunRequest()
) -> RunOutcome:
    """Run `reconcile_tables`, raising if a group fails and only warning on an empty request."""
    try:
        outcome = reconcile_tables(tables, reports, request)
    except EmptyRequestError as error:
        log.warning("%s", error)
        return RunOutcome()
    outcome.raise_if_failed()
    return outcome


def plan_groups(
    tables: ExtractTables, request: RunRequest
) -> tuple[dict[str, list[str]], list[str]]:
    """Return the folders of each group to run, and the requested folders that have no master.

    Groups are committed individually, so their names must be collected to the driver.
    """
    has_explicit_folders = request.folders and request.mode in (
        Mode.SINGLE,
        Mode.CUSTOM_GROUP,
    )
    configured = OrgGroups.of({}) if has_explicit_folders else tables.groups
    requested = request.wanted_groups(tables.spark, configured)
    master_folders = requested.restrict(tables.master_rows).select(
        "folder", lit(True).alias("has_master")
    )
    inventory = (
        requested.table(tables.spark)
        .join(master_folders.distinct(), "folder", "left")
        .fillna(False)
    )
    assignments = request.decide(inventory).select(
        *MEMBER_SCHEMA.names, "has_master", "job_name"
    )

    jobs, without_master = {}, []
    for member in sorted(assignments.collect()):
        if member.job_name is not None:
            jobs.setdefault(member.job_name, []).append(member.folder)
        if not member.has_master:
            without_master.append(member.folder)
    if without_master:
        log.warning("Folders without a master: %s", ", ".join(without_master))
    if not jobs:
        reason = (
            "none of its folders has a master" if without_master else "no such group"
        )
        raise EmptyRequestError(f"Nothing to check for '{request}': {reason}")
    return jobs, without_master


def _clean_extracts(
    tables: ExtractTables, groups: OrgGroups
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Return the grouped accounts and pairs, plus cleanup audit tables from the same passes."""

    def build_accounts_and_votes() -> tuple[DataFrame, DataFrame]:
        rows = groups.restrict(tables.master_rows)
        block_votes = materialize_per_folder(
            summarize_master_files(rows).filter(col("recency") == 1).drop("recency")
        )
        return (
            materialize(
                groups.assign(deduplicate_master(conform_files(rows, block_votes)))
            ),
            block_votes,
        )

    def build_pair_counts() -> DataFrame:
        return materialize(count_pairs(keyed_links(groups.restrict(tables.link_rows))))

    (accounts, block_votes), pair_counts = run_concurrently(
        tables.spark, build_accounts_and_votes, build_pair_counts
    )
    pairs, dropped_links = (
        groups.assign(df).drop("group_pos") for df in split_counted_pairs(pair_counts)
    )
    return accounts, pairs, {"block_votes": block_votes, "dropped_links": dropped_links}


def _build_reports(
    check: Reconciliation, folders: DataFrame, run_date: date, totals: StageMetrics
) -> ReportSet:
    """Build the reports for all groups, with the full exception list and a per-folder summary.

    Rows are clustered by group, so saving one group skips the Parquet pages of the others.
    """
    report_lines = check.reports(
        partial(materialize, cluster_by=["group_name"]), totals
    )
    reports = ReportSet.of(*report_lines, check.exceptions, folders, run_date)
    return reports._replace(summary=materialize_per_folder(reports.summary))


def materialize_per_folder(per_folder_df: DataFrame) -> DataFrame:
    """Cache or materialize a DataFrame with one row per folder so it is computed only once."""
    cached_df = cache_if_small(per_folder_df)
    return materialize(per_folder_df) if cached_df is None else cached_df.coalesce(1)

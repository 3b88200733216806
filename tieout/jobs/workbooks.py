"""Reconciliation job for workbook files: checks each delivery independently, in a single pass."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from tieout.groups import OrgGroups
from tieout.jobs.staging import Staging
from tieout.notices import announce, notices_beside
from tieout.operators.manifest import (
    FOLDER_KEY,
    build_folder_inventory,
    find_master_folders,
)
from tieout.operators.master import deduplicate_master
from tieout.operators.skew import SkewedSide, salted_join
from tieout.plans.deliveries import DELIVERY_KEY, FAILED, STATUS_SALVAGED, Deliveries
from tieout.plans.events import build_run_events
from tieout.plans.modes import RunRequest, get_job_folders
from tieout.plans.reconciliation import Reconciliation
from tieout.plans.totals import StageMetrics
from tieout.rules import DEFAULT_RULES, Rules
from tieout.session import run_concurrently
from tieout.sinks.reports import DeliveryReports, ReportSet, build_summary
from tieout.storage.scratch import (
    materialize,
    materialize_concurrently,
    new_output_folder,
    scratch_space,
)


class DeliveryCheckResult(NamedTuple):
    """The outputs of a workbook run, with counts of failed folders and refused deliveries."""

    reports: ReportSet
    exceptions: DataFrame
    events: DataFrame
    failed_folders: int
    refused_deliveries: int
    stage_totals: dict[str, int]

    @property
    def succeeded(self) -> bool:
        return not (self.failed_folders or self.refused_deliveries)


class StagedCheck(NamedTuple):
    """The reconciliation of the staged extracts, the folders to report on, and the loaded data."""

    check: Reconciliation
    folders: DataFrame
    deliveries: Deliveries


@dataclass(frozen=True)
class WorkbookRun:
    """Reconciles all deliveries in `files`, which is a table of files or a directory listing.

    If a file is unreadable or changes while being read, its folder contributes no report lines and
    no partners. The rest of its group is still reported, and the summary marks the group as
    partial. With `salvage`, a corrupt file contributes its recoverable rows, and its group is also
    marked as partial.
    """

    files: DataFrame
    groups: OrgGroups
    run_date: date
    request: RunRequest = RunRequest()
    rules: Rules = DEFAULT_RULES
    salvage: bool = False

    def save(self, output_dir: str) -> DeliveryCheckResult:
        """Write the exception lists, then the reports and event log, and return the saved data."""
        spark = self.files.sparkSession
        store = DeliveryReports(spark, output_dir, self.run_date)
        with scratch_space(spark), notices_beside(output_dir):
            result = self.check(store)
            store.save(result.reports, result.events)
        return result._replace(
            reports=store.read_last_run(), events=store.read_last_log()
        )

    def check(self, store: DeliveryReports | None = None) -> DeliveryCheckResult:
        """Compute the reports without saving them.

        If `store` is given, the exception lists are written to it immediately.
        """
        with self.staged(store and store.output_dir) as (
            reconciliation,
            folders,
            deliveries,
        ):
            failed = folders.filter(col("load_status") == FAILED).select(
                *FOLDER_KEY, "group_name"
            )
            delivery_keys = self.files.select(*DELIVERY_KEY).distinct()
            refused = delivery_keys.join(folders, list(DELIVERY_KEY), "left_anti")
            exceptions = reconciliation.exceptions
            metrics = StageMetrics()
            report_lines, _, *result_fields = run_concurrently(
                self.files.sparkSession,
                partial(reconciliation.reports, totals=metrics),
                deliveries.decoded.announce_problems,
                lambda: (
                    store.save_exceptions(exceptions, self.files)
                    if store
                    else exceptions
                ),
                lambda: materialize(build_run_events(deliveries, folders)),
                partial(
                    announce,
                    failed,
                    "Failed folders, whose groups are reported in part",
                ),
                partial(
                    announce,
                    refused,
                    f"Deliveries for which '{self.request}' is refused",
                ),
            )
        group_exceptions = _exceptions_per_group(exceptions, folders)
        reports = ReportSet.of(
            *report_lines, group_exceptions, folders, self.run_date, DELIVERY_KEY
        )
        return DeliveryCheckResult(reports, *result_fields, metrics.report())

    def summary(self) -> DataFrame:
        """Compute the report summary from counts, without building the report lines."""
        with self.staged() as (reconciliation, folders, deliveries):
            deliveries.decoded.announce_problems()
            counts = (
                reconciliation.findings_per_folder(),
                reconciliation.candidates_per_folder(),
            )
            return materialize(
                build_summary(folders, *counts, self.run_date, DELIVERY_KEY)
            )

    @contextmanager
    def staged(self, output_dir: str | None = None) -> Iterator[StagedCheck]:
        """Decode the workbooks and stage the deduplicated records and links for reconciliation.

        The staging tables are stored under `output_dir`, if given, until the context exits.
        """
        spark = self.files.sparkSession
        requested_groups = self.request.wanted_groups(spark, self.groups)
        deliveries = Deliveries.load(self.files, requested_groups, salvage=self.salvage)
        exceptions, folders = run_concurrently(
            spark,
            lambda: materialize(deliveries.decoded.exceptions()),
            lambda: materialize(_planned_folders(self.request, deliveries.status)),
        )
        with Staging(
            spark, output_dir or new_output_folder(spark, "extracts")
        ) as staging:

            def stage_accounts() -> DataFrame:
                records = deduplicate_master(deliveries.master, DELIVERY_KEY)
                return staging.keep("accounts", _join_groups(records, folders))

            def stage_links() -> DataFrame:
                return staging.keep(
                    "links", _join_groups(deliveries.links, folders).drop("group_pos")
                )

            extracts = run_concurrently(spark, stage_accounts, stage_links)
            reconciliation = Reconciliation(
                *extracts, exceptions, DELIVERY_KEY, self.rules
            )
            yield StagedCheck(reconciliation, folders, deliveries)


def plan_requests(
    files: DataFrame, groups: OrgGroups, requests: Sequence[RunRequest]
) -> DataFrame:
    """Dry run: return the jobs that each request (numbered from 1) would run for each delivery."""
    spark = files.sparkSession
    deliveries, master_folders = materialize_concurrently(
        files.select(*DELIVERY_KEY).distinct(), find_master_folders(files, groups)
    )

    def plan_request(request_no: int, request: RunRequest) -> DataFrame:
        inventory = build_folder_inventory(
            deliveries, request.wanted_groups(spark, groups), master_folders
        )
        return request.decide(inventory, DELIVERY_KEY).withColumn(
            "request_no", lit(request_no)
        )

    plans = materialize(
        reduce(DataFrame.unionByName, starmap(plan_request, enumerate(requests, 1)))
    )
    key = [*DELIVERY_KEY, "request_no"]
    request_numbers = sequence(lit(1), lit(len(requests)))
    without_master = sort_array(collect_list(when(~col("has_master"), col("folder"))))
    problem_requests = (
        deliveries.withColumn("request_no", explode(request_numbers))
        .join(plans, key, "left")
        .groupBy(key)
        .agg(
            (count("job_name") == 0).alias("refused"),
            without_master.alias("without_master"),
        )
        .filter(col("refused") | (size("without_master") > 0))
    )
    announce(problem_requests, "Requests that are refused or lack a master")
    return plans.filter(isnotnull("job_name")).select(
        *key, "job_name", "folder", "job_pos"
    )


def _planned_folders(request: RunRequest, status: DataFrame) -> DataFrame:
    """Return the folders to report on for each delivery, with their group and load status."""
    inventory = status.withColumn("has_master", isnotnull("master_file_id"))
    planned = get_job_folders(request.decide(inventory, DELIVERY_KEY)).drop(
        "master_file_id", "bad_files"
    )
    group_window = Window.partitionBy(*DELIVERY_KEY, "group_name")
    is_incomplete = col("load_status").isin(FAILED, STATUS_SALVAGED)
    return planned.withColumn(
        "group_is_partial", bool_or(is_incomplete).over(group_window)
    )


def _join_groups(df: DataFrame, folders: DataFrame) -> DataFrame:
    folder_groups = folders.select(*FOLDER_KEY, "group_name", "group_pos")
    return salted_join([SkewedSide(df, ["customer"]), folder_groups], FOLDER_KEY)


def _exceptions_per_group(exceptions: DataFrame, folders: DataFrame) -> DataFrame:
    """Replicate each delivery's full exception list for every group in that delivery."""
    groups = folders.groupBy(*DELIVERY_KEY).agg(
        collect_set("group_name").alias("group_names")
    )
    joined = salted_join([SkewedSide(exceptions, ["customer"]), groups], DELIVERY_KEY)
    return joined.withColumn("group_name", explode("group_names")).drop("group_names")

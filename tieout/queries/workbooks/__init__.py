"""Queries on workbook files, covering file listing, auditing, loading and report export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.files import file_format
from tieout.groups import OrgGroups
from tieout.jobs import audit, handover, repair, scan, trace
from tieout.jobs.snapshots import Snapshots
from tieout.jobs.staging import Staging
from tieout.jobs.workbooks import WorkbookRun, plan_requests
from tieout.notices import notices_beside
from tieout.operators import manifest
from tieout.operators.audit import audit_extracts, summarize_audit
from tieout.plans.deliveries import DELIVERY_KEY, DecodedFiles, Deliveries
from tieout.plans.modes import Mode, RunRequest
from tieout.queries.runs import RUN_DATE
from tieout.rules import EXTRACT_KINDS, MASTER_KIND, ROLES
from tieout.sinks.workbooks import export_workbooks, read_sheet_sizes
from tieout.sources.tables import read_groups, read_table
from tieout.storage.scratch import new_output_folder

# One example of each request type that an operator can submit.
TYPICAL_REQUESTS = (
    RunRequest(Mode.PAIRS),
    RunRequest(Mode.PAIRS, ("3802",)),
    RunRequest(Mode.ONE_PAIR, group="3805_3806"),
    RunRequest(Mode.SINGLE),
    RunRequest(Mode.SINGLE, ("3805", "3801")),
    RunRequest(Mode.CUSTOM_GROUP, ("3804", "3805", "3801")),
)


def extract_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each organisation's extract files and indicate which ones a run reads."""
    return manifest.build_manifest(*_read_inputs(spark, data_dir))


def file_format_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's format from its content, regardless of its extension."""
    files = read_table(spark, data_dir, "workbooks")
    return files.select(
        "file_id", "file_name", file_format("file_bytes").alias("file_format")
    )


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extract file is a valid workbook, and report the reason if it is not.

    The `audit` command also accepts a directory, and fails if any file is invalid.
    """
    return audit.audit(*_read_inputs(spark, data_dir)).results


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise valid, invalid and missing extract files per delivery, organisation and kind."""
    files, groups = _read_inputs(spark, data_dir)
    return summarize_audit(files, audit_extracts(files, groups), groups)


def changed_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that were detected as modified after being read.

    Their deliveries are reported as failed, which causes the `guard` command to fail.
    """
    files, stats = (
        read_table(spark, data_dir, table) for table in ("workbooks", "file_stats")
    )
    return audit.detect_changed_files(files, stats).results


def group_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the groups of each delivery as ready, partial or without data."""
    return manifest.readiness(*_read_inputs(spark, data_dir))


def run_plan(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[RunRequest] = TYPICAL_REQUESTS,
) -> DataFrame:
    """Return the planned jobs and their ordered folders for each request and delivery."""
    return plan_requests(*_read_inputs(spark, data_dir), requests)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each workbook's first sheet as rows of text cells, reporting unreadable files."""
    return scan.scan_workbooks(read_table(spark, data_dir, "workbooks"))


def damaged_workbook_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from truncated, corrupt, legacy, markup and text files."""
    return scan.recover_workbooks(read_table(spark, data_dir, "workbooks"))


def workbook_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status per delivery and organisation: loaded, no master, empty or failed."""
    deliveries = Deliveries.load(*_read_inputs(spark, data_dir), rows_of=[])
    deliveries.decoded.announce_problems()
    return deliveries.status.drop("group_pos")


def workbook_master_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest master workbook of each loadable organisation into the fixed schema."""
    return Deliveries.load(*_read_inputs(spark, data_dir), rows_of=[MASTER_KIND]).master


def workbook_link_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct links in all link workbooks, reporting unusable files and dropped rows."""
    deliveries = Deliveries.load(*_read_inputs(spark, data_dir), rows_of=ROLES)
    deliveries.announce_losses()
    return deliveries.links


def workbook_exception_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery's exception workbooks into one list, reporting unusable files."""
    decoded = DecodedFiles.of(
        manifest.filter_exception_files(read_table(spark, data_dir, "workbooks"))
    )
    decoded.announce_problems()
    return decoded.exceptions()


def stage_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the workbooks once into new staging tables and return the tables' contents.

    This query leaves the tables in place. A full run removes its own with `Staging.clean_up`.
    """
    deliveries = Deliveries.load(*_read_inputs(spark, data_dir), rows_of=EXTRACT_KINDS)
    staging = Staging(spark, output_dir or new_output_folder(spark, "extracts"))
    with notices_beside(output_dir):
        return staging.fill(deliveries).contents()


def reconcile_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the workbooks of every delivery end to end and return the saved report lines.

    Unreadable folders are reported and skipped, which causes the `reconcile-workbooks` command to
    fail. The command also accepts a directory, and checks its files for changes while reading them.
    """
    run = WorkbookRun(*_read_inputs(spark, data_dir), RUN_DATE)
    return run.save(output_dir or new_output_folder(spark, "reports")).reports.lines()


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise load status, findings and candidates per delivery and organisation."""
    return WorkbookRun(*_read_inputs(spark, data_dir), RUN_DATE).summary()


def report_workbook_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a report workbook per delivery and group, and return each sheet's row count."""
    reports = WorkbookRun(*_read_inputs(spark, data_dir), RUN_DATE).check().reports
    path = export_workbooks(
        reports, output_dir or new_output_folder(spark, "reports"), RUN_DATE
    )
    return read_sheet_sizes(spark, path, DELIVERY_KEY)


def delivery_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a run and return its log: swapped blocks, dropped links, bad files and failed groups."""
    run = WorkbookRun(*_read_inputs(spark, data_dir), RUN_DATE)
    return run.save(output_dir or new_output_folder(spark, "reports")).events.drop(
        "file_name"
    )


def delivery_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert legacy, markup and damaged files to workbooks and report the recovered organisations.

    The `repair` command also accepts a directory, and fails if any folder still fails.
    """
    files = read_table(spark, data_dir, "mixed_workbooks")
    groups = read_groups(spark, data_dir)
    output_dir = output_dir or new_output_folder(spark, "repair")
    return repair.repair_and_check(files, groups, output_dir, RUN_DATE)[0]


def exception_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each delivery's merged exception list for analysts and return the published lines."""
    output_dir = output_dir or new_output_folder(spark, "exceptions")
    handover.publish_exceptions(read_table(spark, data_dir, "workbooks"), output_dir)
    return handover.read_published_exceptions(spark, output_dir)


def delivery_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot only the files that a run reads, and return each file's selection decision and copy.

    The `snapshot` command also accepts a directory, in which it opens only the selected files. The
    workbook commands take the same snapshot when given `--snapshot`.
    """
    snapshots = Snapshots(spark, output_dir or new_output_folder(spark, "snapshots"))
    snapshots.take(*_read_inputs(spark, data_dir))
    return snapshots.contents()


def finding_source_trace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the source files and sheet rows of each customer with findings."""
    output_dir = output_dir or new_output_folder(spark, "traces")
    trace.save_trace(WorkbookRun(*_read_inputs(spark, data_dir), RUN_DATE), output_dir)
    return trace.read_trace(spark, output_dir)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, OrgGroups]:
    return read_table(spark, data_dir, "workbooks"), read_groups(spark, data_dir)
